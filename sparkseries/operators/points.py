"""Reads, aggregates and window jobs over stored points.

Points are keyed by (tsuid, ts_ms).  One series may hold a large share of all
rows, so no operator here puts a whole series into one task: reductions run on
(tsuid, ts_ms) or (tsuid, time bucket) first, and only small per-series or
per-bucket results are grouped by series alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from sparkseries.functions.numbers import DIGITS_PATTERN, parse_integer, strip_ws
from sparkseries.functions.timeconv import DAY_MS, HOUR_MS, utc_year
from sparkseries.operators.common import (
    SLICE_ROWS,
    InvalidArgumentError,
    count_distinct_times,
    deal_out,
    distinct_points,
    join_in_parts,
    time_slices,
)
from sparkseries.sources.workspace import new_run_dir, write_table

START_NAME = "sys_start_date"
END_NAME = "sys_end_date"
COUNT_NAME = "qual_nb_points"


def check_range(sd: int, ed: int | None) -> None:
    """Raise unless ``sd`` >= 0 and, when given, ``ed`` >= ``sd``."""
    if sd is None or sd < 0 or (ed is not None and (ed < 0 or ed < sd)):
        raise InvalidArgumentError(f"invalid time range [{sd}, {ed}]")


def time_filter(sd: int | None, ed: int | None, col: str = "ts_ms"):
    cond = F.lit(True)
    if sd is not None:
        cond = cond & (F.col(col) >= F.lit(sd))
    if ed is not None:
        cond = cond & (F.col(col) <= F.lit(ed))
    return cond


def ts_fetch_range(points: DataFrame, ids: DataFrame, sd: int, ed: int | None = None) -> DataFrame:
    """Distinct points of the series in ``ids`` with ``sd <= ts_ms <= ed``.

    A missing ``ed`` means no upper bound.  The time bounds are pushed to the
    Parquet scan.
    """
    check_range(sd, ed)
    wanted = ids.select("tsuid").distinct()
    return distinct_points(points.where(time_filter(sd, ed)).join(wanted, "tsuid", "left_semi"))


def stored_bounds(metadata: DataFrame) -> DataFrame:
    """Per tsuid the integer start and end bounds from summary metadata.

    Only entries typed ``date`` or ``number`` count; the value must be a plain
    integer after trimming.
    """
    rows = metadata.where(F.col("name").isin(START_NAME, END_NAME) & F.col("dtype").isin("date", "number"))
    v = parse_integer("value")
    return rows.groupBy("tsuid").agg(
        F.max(F.when(F.col("name") == START_NAME, v)).alias("sd"),
        F.max(F.when(F.col("name") == END_NAME, v)).alias("ed"),
    )


def ts_fetch_default(
    points: DataFrame, metadata: DataFrame, series: DataFrame, sd: int | None = None, ed: int | None = None
) -> DataFrame:
    """Points of every registered series between its bounds.

    A bound that is given applies to every series; an omitted one comes from
    each series' stored start or end date.  A series still missing a bound
    gives no rows.
    """
    check_range(0 if sd is None else sd, ed)
    stored = stored_bounds(metadata)
    bounds = stored.select(
        "tsuid",
        (F.col("sd") if sd is None else F.lit(sd).cast("bigint")).alias("sd"),
        (F.col("ed") if ed is None else F.lit(ed).cast("bigint")).alias("ed"),
    ).where(F.col("sd").isNotNull() & F.col("ed").isNotNull())
    bounds = bounds.join(series.select("tsuid"), "tsuid", "left_semi")
    # Given bounds also reach the Parquet scan as pushed filters.
    joined = join_in_parts(points.where(time_filter(sd, ed)), bounds)
    return distinct_points(joined.where(F.col("ts_ms").between(F.col("sd"), F.col("ed"))))


def series_stats(points: DataFrame, unique: bool = False) -> DataFrame:
    """First time, last time and distinct point times per tsuid.

    ``unique`` says that no series has a time twice, so the points need no shuffle to find repeats.
    """
    per_time = points if unique else points.select("tsuid", "ts_ms").dropDuplicates()
    return per_time.groupBy("tsuid").agg(
        F.min("ts_ms").alias("start_ms"), F.max("ts_ms").alias("end_ms"), F.count(F.lit(1)).alias("nb_points")
    )


def stale_summaries(series: DataFrame, metadata: DataFrame, points: DataFrame) -> DataFrame:
    """Registered series whose stored start, end or count differs from their points or is missing.

    ``nb_missed`` counts the times outside the stored dates, or all of them if a
    date is missing.  Stored values of any type count if they are digits of a 64-bit integer
    once trimmed.  Times are tested one by one and only counted per series, so no
    series has to fit in a task.
    """
    text = strip_ws("value")
    number = F.when(text.rlike(DIGITS_PATTERN), text.try_cast("bigint"))
    named = {START_NAME: "stored_start_ms", END_NAME: "stored_end_ms", COUNT_NAME: "stored_nb_points"}
    entries = metadata.where(F.col("name").isin(*named)).groupBy("tsuid")
    stored = entries.agg(*(F.max(F.when(F.col("name") == n, number)).alias(c) for n, c in named.items()))
    known = series.select("tsuid").join(stored, "tsuid", "left")
    times = points.select("tsuid", "ts_ms").dropDuplicates().join(known, "tsuid")
    within = F.coalesce(F.col("ts_ms").between(F.col("stored_start_ms"), F.col("stored_end_ms")), F.lit(False))
    compared = times.groupBy("tsuid", *named.values()).agg(
        F.min("ts_ms").alias("start_ms"),
        F.max("ts_ms").alias("end_ms"),
        F.count(F.lit(1)).alias("nb_points"),
        F.count_if(~within).alias("nb_missed"),
    )
    fits = F.lit(True)
    for c in named.values():
        fits = fits & F.col(c).eqNullSafe(F.col(c.removeprefix("stored_")))
    return compared.where(~fits)


def summary_rows(stats: DataFrame) -> DataFrame:
    """Summary metadata rows (start, end, count) from ``series_stats`` output."""
    entries = F.array(
        F.struct(F.lit(START_NAME).alias("name"), F.col("start_ms").cast("string").alias("value"), F.lit("date").alias("dtype")),
        F.struct(F.lit(END_NAME).alias("name"), F.col("end_ms").cast("string").alias("value"), F.lit("date").alias("dtype")),
        F.struct(F.lit(COUNT_NAME).alias("name"), F.col("nb_points").cast("string").alias("value"), F.lit("number").alias("dtype")),
    )
    return stats.select("tsuid", F.inline(entries))


def ts_summary(points: DataFrame) -> DataFrame:
    """Summary metadata rows of every tsuid in ``points``."""
    return summary_rows(series_stats(points))


def ts_count_points(series: DataFrame, points: DataFrame) -> DataFrame:
    """Distinct point times per registered series, 0 for series with none."""
    counts = count_distinct_times(points, ["tsuid"])
    return (
        series.select("tsuid")
        .join(counts, "tsuid", "left")
        .select("tsuid", F.coalesce("nb_points", F.lit(0)).cast("bigint").alias("nb_points"))
    )


def ts_count_yearly(points: DataFrame) -> DataFrame:
    """Distinct point times per series per UTC calendar year."""
    with_year = points.select("tsuid", utc_year("ts_ms").alias("year"), "ts_ms")
    return count_distinct_times(with_year, ["tsuid", "year"])


def _bucketed(points: DataFrame, bucket_ms: int) -> DataFrame:
    return points.withColumn("bucket", F.floor(F.col("ts_ms") / F.lit(bucket_ms)).cast("bigint"))


def ts_to_arrays(points: DataFrame, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """One array of distinct (ts_ms, value) pairs per series, ascending (NaN last).

    Sorting runs per (series, time slice) with slices sized by row count;
    the sorted slice arrays are then concatenated in slice order.  The final
    array of a series is one value, so its size is bounded by what one row
    can hold.
    """
    # Slices are cut before de-duplication: a repeated point always falls in
    # the same slice, so after one shuffle on (tsuid, slice) the distinct and
    # the per-slice collection both run without another exchange.
    b = deal_out(time_slices(points.select("tsuid", "ts_ms", "value"), slice_rows), points.count(), "tsuid", "slice")
    b = b.dropDuplicates(["tsuid", "slice", "ts_ms", "value"])
    chunks = b.groupBy("tsuid", "slice").agg(
        F.array_sort(F.collect_list(F.struct("ts_ms", "value"))).alias("chunk")
    )
    joined = chunks.groupBy("tsuid").agg(F.array_sort(F.collect_list(F.struct("slice", "chunk"))).alias("chunks"))
    return joined.select("tsuid", F.flatten(F.transform("chunks", lambda c: c["chunk"])).alias("data"))


def next_points(points: DataFrame, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Each series' distinct times with the next one: ``tsuid, ts_ms, value, next_ms, next_value``.

    Repeated times keep their highest value; the last time of a series has
    nulls.  The window runs per (series, time slice), with slices sized by row
    count; the last point of a slice is paired with the first point of the next
    slice of the same series, found from a small per-slice table.
    """
    # Slices are cut on the raw points and repeats collapse after the shuffle
    # on (tsuid, slice): every repeat of a time lies in one slice, so the
    # collapse, the window and the per-slice firsts share that one exchange.
    sliced = deal_out(time_slices(points.select("tsuid", "ts_ms", "value"), slice_rows), points.count(), "tsuid", "slice")
    pts = sliced.groupBy("tsuid", "slice", "ts_ms").agg(F.max("value").alias("value"))
    w = Window.partitionBy("tsuid", "slice").orderBy("ts_ms")
    inner = pts.withColumn("t2", F.lead("ts_ms").over(w)).withColumn("v2", F.lead("value").over(w))
    firsts = pts.groupBy("tsuid", "slice").agg(
        F.min("ts_ms").alias("first_t"), F.min_by("value", "ts_ms").alias("first_v")
    )
    wb = Window.partitionBy("tsuid").orderBy("slice")
    nexts = firsts.select(
        "tsuid", "slice", F.lead("first_t").over(wb).alias("nt"), F.lead("first_v").over(wb).alias("nv")
    )
    # Only series cut into several slices have any, so these rows are about as few as the slices.
    joined = inner.join(F.broadcast(nexts.where(F.col("nt").isNotNull())), ["tsuid", "slice"], "left")
    last_in_slice = F.col("t2").isNull()
    return joined.select(
        "tsuid",
        "ts_ms",
        "value",
        F.when(last_in_slice, F.col("nt")).otherwise(F.col("t2")).alias("next_ms"),
        F.when(last_in_slice, F.col("nv")).otherwise(F.col("v2")).alias("next_value"),
    )


def ts_slope(points: DataFrame, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Slope per millisecond between consecutive points, stamped at the earlier one.

    Repeated times keep their highest value.
    """
    rise = (F.col("next_value") - F.col("value")) / (F.col("next_ms") - F.col("ts_ms"))
    return next_points(points, slice_rows).where(F.col("next_ms").isNotNull()).select("tsuid", "ts_ms", rise.alias("slope"))


def ts_gaps(points: DataFrame, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Stretches of two or more usual steps without a point, one row each.

    A series' usual step is the most frequent difference between neighbouring
    times, the smallest of equally frequent ones.  ``gap_start_ms`` and
    ``gap_end_ms`` are the times around the gap, and ``nb_missing`` the points that
    would fill it.  Values do not matter.
    """
    times = points.select("tsuid", "ts_ms", F.lit(0.0).alias("value"))
    steps = next_points(times, slice_rows).where(F.col("next_ms").isNotNull())
    steps = steps.select("tsuid", "ts_ms", "next_ms", (F.col("next_ms") - F.col("ts_ms")).alias("step"))
    # The usual step is known only after all differences are counted: keep them for the second use.
    steps = write_table(steps, new_run_dir(points.sparkSession, "time-steps"))
    counts = steps.groupBy("tsuid", "step").agg(F.count(F.lit(1)).alias("n"))
    usual = counts.groupBy("tsuid").agg(F.max_by("step", F.struct("n", -F.col("step"))).alias("step_ms"))
    gaps = join_in_parts(steps, usual).where(F.col("step") >= 2 * F.col("step_ms"))
    return gaps.select(
        "tsuid",
        F.col("ts_ms").alias("gap_start_ms"),
        F.col("next_ms").alias("gap_end_ms"),
        "step_ms",
        F.expr("step div step_ms - 1").alias("nb_missing"),
    )


def ts_downsample(points: DataFrame, width_ms: int = HOUR_MS) -> DataFrame:
    """Average, minimum, maximum and count of distinct non-NaN values per fixed time bucket.

    One shuffle on (tsuid, bucket) serves both the de-duplication and the
    aggregation.
    """
    b = points.select("tsuid", "ts_ms", "value").where(~F.isnan("value"))
    b = b.withColumn("bucket_ms", (F.floor(F.col("ts_ms") / F.lit(width_ms)) * F.lit(width_ms)).cast("bigint"))
    b = deal_out(b, points.count(), "tsuid", "bucket_ms").dropDuplicates(["tsuid", "bucket_ms", "ts_ms", "value"])
    return b.groupBy("tsuid", "bucket_ms").agg(
        F.avg("value").alias("avg_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.count(F.lit(1)).alias("nb_points"),
    )


def approx_value_quantiles(
    points: DataFrame, series: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Approximate median and 95th percentile of distinct non-NaN values per metric.

    ``percentile_approx`` keeps a mergeable sketch per group, so a metric that
    holds most rows is still reduced map-side.  ``nb_points`` is exact.
    """
    pts = distinct_points(points).where(~F.isnan("value"))
    metrics = series.select("tsuid", "metric")
    joined = pts.join(metrics, "tsuid")
    q = F.percentile_approx("value", [0.5, 0.95], accuracy)
    return joined.groupBy("metric").agg(q.alias("q"), F.count(F.lit(1)).alias("nb_points")).select(
        "metric", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), "nb_points"
    )


def ts_concat(points: DataFrame, batch: DataFrame, series: DataFrame) -> DataFrame:
    """Parent's stored points, then its derived child's incoming points, labelled as the parent.

    Pairs are distinct (parent_fid, fid) of the batch whose parent is
    registered.  Nothing is sorted, merged or de-duplicated.
    """
    parents = series.select(F.col("fid").alias("parent_fid"), F.col("tsuid").alias("parent_tsuid"))
    pairs = (
        batch.where(F.col("parent_fid").isNotNull() & F.col("fid").isNotNull())
        .select("parent_fid", F.col("fid").alias("child_fid"))
        .distinct()
        .join(parents, "parent_fid")
    )
    left = points.select("tsuid", "ts_ms", "value").join(pairs, F.col("tsuid") == F.col("parent_tsuid")).select(
        F.col("parent_tsuid").alias("tsuid"),
        F.col("parent_fid").alias("fid"),
        F.lit("left").alias("side"),
        F.col("parent_tsuid").alias("src_id"),
        "ts_ms",
        "value",
    )
    incoming = batch.where((F.col("ts_ms") >= 0) & F.col("value").isNotNull()).select("fid", "ts_ms", "value")
    right = incoming.join(pairs, F.col("fid") == F.col("child_fid")).select(
        F.col("parent_tsuid").alias("tsuid"),
        F.col("parent_fid").alias("fid"),
        F.lit("right").alias("side"),
        F.col("child_fid").alias("src_id"),
        "ts_ms",
        "value",
    )
    return left.unionByName(right)


def ts_write(points: DataFrame, path: str, bucket_ms: int = DAY_MS) -> DataFrame:
    """Write all rows into ``path`` partitioned by ``bucket = floor(ts_ms / bucket_ms)``.

    Rows are range-partitioned on (bucket, tsuid, time) and sorted inside each
    file, so a bucket is written by a few tasks, a busy series is split among
    them, and files carry tight tsuid and time statistics.  Returns first time, last time and row count
    per series, read back from the written files; raises if fewer rows were
    read back than sent.
    """
    rows = _bucketed(points.select("tsuid", "ts_ms", "value"), bucket_ms)
    sent = Observation("sent")
    laid_out = rows.repartitionByRange("bucket", "tsuid", "ts_ms").sortWithinPartitions("bucket", "tsuid", "ts_ms")
    laid_out.observe(sent, F.count(F.lit(1)).alias("n")).write.mode("errorifexists").partitionBy("bucket").parquet(path)
    back = points.sparkSession.read.parquet(path)
    n_sent = sent.get["n"]
    n_back = back.count()
    if n_back != n_sent:
        raise RuntimeError(f"wrote {n_sent} points but {n_back} were stored")
    return back.groupBy("tsuid").agg(
        F.min("ts_ms").alias("first_ms"), F.max("ts_ms").alias("last_ms"), F.count(F.lit(1)).alias("nb_written")
    )
