"""Helpers shared by the operators: skew-safe ordering, point reductions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from sparkseries.sources.workspace import new_run_dir, write_table

# Sequence value given to stored points so that any incoming row outranks them.
STORED_SEQ = -(2**63)
# Target rows per slice for jobs that must order the rows of one series or group.
SLICE_ROWS = 1_000_000
# Target rows per task where rows are dealt out by key.
TASK_ROWS = 500_000
# Series with no more rows than that are never cut into parts.
WHOLE_ROWS = 1_000
# Slices smaller than that are not made in greater numbers, since each is a task.
SMALL_SLICES = 500


class NotFoundError(LookupError):
    """A lookup matched nothing where the caller asked for strict behaviour."""


class InvalidArgumentError(ValueError):
    """A parameter is outside what the operator accepts."""


def explode_each(df: DataFrame, keep: list, arr: Column | str, *names: str, with_pos: bool = False) -> DataFrame:
    """One row per element (or map entry) of ``arr``; none for a null or empty one.

    A plain ``explode`` makes the optimizer infer ``size(arr) > 0`` and push
    that filter below the projections that build ``arr``, so an expensive
    source (a JSON parse) is evaluated once more in the filter.  The outer
    form with a null check on the first generated column (the position, the
    map key, or the element) stays above the generator.  With ``with_pos``
    the first name is the position.
    """
    gen = F.posexplode_outer(arr) if with_pos else F.explode_outer(arr)
    out = df.select(*keep, gen.alias(*names))
    return out.where(F.col(names[0]).isNotNull())


def index_within(df: DataFrame, group_cols: list[str], order_cols: list[str | Column], name: str = "pos") -> DataFrame:
    """Add ``name`` = 0, 1, 2, ... within each group, in ``order_cols`` order.

    Rows are range-partitioned on (group, order), so a group of any size is
    spread over tasks.  They are numbered within their partition and written
    once; the row counts of a group's earlier partitions are then taken from
    the written rows, so both always describe the same partitions.
    """
    order_exprs = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    ranged = df.repartitionByRange(*[F.col(c) for c in group_cols], *order_exprs)
    ranged = ranged.withColumn("_part", F.spark_partition_id())
    local_w = Window.partitionBy("_part", *group_cols).orderBy(*order_exprs)
    local = ranged.withColumn("_local", F.row_number().over(local_w) - 1)
    local = write_table(local, new_run_dir(df.sparkSession, "numbered"))
    gkeys = [f"_g{i}" for i in range(len(group_cols))]
    renamed = [F.col(g).alias(k) for g, k in zip(group_cols, gkeys)]
    counts = local.groupBy(F.col("_part").alias("_p"), *renamed).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*gkeys).orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    cond = F.col("_part") == F.col("_p")
    for g, k in zip(group_cols, gkeys):
        cond = cond & F.col(g).eqNullSafe(F.col(k))
    out = local.join(offsets, cond, "inner")
    return out.select(*df.columns, (F.col("_local") + F.col("_offset")).cast("bigint").alias(name))


def deal_out(rows: DataFrame, nb_rows: int, *keys: str) -> DataFrame:
    """``rows`` shuffled by ``keys``, with partitions in proportion to ``nb_rows``.

    A task then holds about ``TASK_ROWS`` rows, however large the table.  Tables too
    small for that leave the number of partitions to the session.
    """
    parts = -(-nb_rows // TASK_ROWS)
    if parts <= rows.sparkSession.sparkContext.defaultParallelism:
        return rows.repartition(*keys)
    return rows.repartition(parts, *keys)


def keep_step(table: DataFrame, nb_rows: int, *keys: str) -> DataFrame:
    """``table`` dealt out such that a join of ``nb_rows`` rows with it gets tasks in proportion to them.

    A join that shuffles takes the larger number of partitions of its two sides.  One that
    broadcasts ``table`` is left as it is, so the rows are not shuffled for this.
    """
    parts = -(-nb_rows // TASK_ROWS)
    return table if parts <= table.sparkSession.sparkContext.defaultParallelism else table.repartition(parts, *keys)


def find_long_keys(rows: DataFrame, key: str, least: int) -> tuple[DataFrame, int]:
    """Keys with more than ``least`` rows, with their number ``_n``, and the number of all rows.

    Both come from one pass over ``rows``, which may be costly to compute.
    """
    total = Observation()
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).observe(total, F.sum("_n").alias("nb_rows"))
    long_keys = write_table(counts.where(F.col("_n") > least), new_run_dir(rows.sparkSession, "long-keys"))
    return long_keys, total.get["nb_rows"] or 0


def deal_out_series(points: DataFrame) -> DataFrame:
    """``points`` shuffled by series, with ``part``: long series are cut into several, others stay whole.

    A task reduces a whole series to one row, which dealing out by time prevents: with many
    series, hardly two points of one meet in a task then.  Points of equal time share a part.
    """
    counts, nb_rows = find_long_keys(points, "tsuid", WHOLE_ROWS)
    part_rows = max(WHOLE_ROWS, min(nb_rows // 1_000, TASK_ROWS // 10))
    # At most 1,000 series, or one for every TASK_ROWS / 10 points, so few enough to broadcast.
    long_series = counts.where(F.col("_n") > part_rows).select("tsuid", F.ceil(F.col("_n") / part_rows).alias("_parts"))
    part = F.pmod(F.hash("ts_ms"), F.coalesce("_parts", F.lit(1))).alias("part")
    spread = points.join(F.broadcast(long_series), "tsuid", "left").select(*points.columns, part)
    # Series of unequal length fill tasks unevenly: with a quarter more tasks, none gets too large.
    return deal_out(spread, nb_rows + nb_rows // 4, "tsuid", "part")


def join_in_parts(
    rows: DataFrame,
    table: DataFrame,
    key: str = "tsuid",
    how: str = "inner",
    counted: DataFrame | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Join points with a table about their series, long series in parts.

    A plain join sends all rows of a series to one task.  Here the rows of a key
    with more than ``TASK_ROWS`` are spread by time over several parts, and the
    key's rows of ``table`` are repeated for each.  ``counted`` may name a table with the
    same keys that is cheaper to count than ``rows``.  With ``distinct``, equal ``rows`` count
    once; they are found in the shuffle of the join.
    """
    long_keys, nb_rows = find_long_keys(rows if counted is None else counted, key, TASK_ROWS)
    long_keys = long_keys.select(key, F.ceil(F.col("_n") / TASK_ROWS).alias("_parts"))
    if long_keys.isEmpty():
        rows = deal_out(rows, nb_rows, key).dropDuplicates() if distinct else rows
        return rows.join(keep_step(table, nb_rows, key), key, how)
    # One row at most for every TASK_ROWS points, so small enough to broadcast.
    long_keys = F.broadcast(long_keys)
    nb_parts = F.coalesce("_parts", F.lit(1))
    spread = rows.join(long_keys, key, "left").withColumn("_part", F.pmod(F.hash("ts_ms"), nb_parts)).drop("_parts")
    if distinct:
        spread = deal_out(spread, nb_rows, key, "_part").dropDuplicates()
    repeated = table.join(long_keys, key, "left").withColumn("_part", F.explode(F.sequence(F.lit(0), nb_parts - 1))).drop("_parts")
    return spread.join(keep_step(repeated, nb_rows, key, "_part"), [key, "_part"], how).drop("_part")


def time_slices(points: DataFrame, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Add ``slice``: consecutive time ranges of a series that hold about ``slice_rows`` points each.

    Series with more points are range-partitioned by series and time, each partition
    being a slice, and written once, so every use of the result sees the same
    slices.  All points of one time share a slice.  Other series are one slice.
    A small ``slice_rows`` gives ``SMALL_SLICES`` slices at most; beyond that they hold
    more points, up to ``SLICE_ROWS``.
    """
    counts = points.groupBy("tsuid").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > slice_rows)
    long_series = write_table(counts, new_run_dir(points.sparkSession, "long-series"))
    total = long_series.agg(F.sum("_n")).first()[0]
    whole = F.lit(0).cast("bigint")
    if total is None:
        return points.withColumn("slice", whole)
    long_series = long_series.select("tsuid")
    slices = min(-(-total // slice_rows), max(SMALL_SLICES, -(-total // SLICE_ROWS)))
    cut = points.join(long_series, "tsuid", "left_semi").repartitionByRange(slices, "tsuid", "ts_ms")
    cut = write_table(cut.withColumn("slice", F.spark_partition_id().cast("bigint")), new_run_dir(points.sparkSession, "slices"))
    return points.join(long_series, "tsuid", "left_anti").withColumn("slice", whole).unionByName(cut)


def distinct_points(points: DataFrame) -> DataFrame:
    """Points without exact repeats of (tsuid, ts_ms, value)."""
    return points.select("tsuid", "ts_ms", "value").dropDuplicates()


def collapse_points(points: DataFrame) -> DataFrame:
    """One point per (tsuid, ts_ms); stored repeats keep the highest value (NaN highest)."""
    return points.groupBy("tsuid", "ts_ms").agg(F.max("value").alias("value"))


def merge_points(stored: DataFrame, incoming: DataFrame, order_col: str = "seq") -> DataFrame:
    """Merge incoming points into stored ones, one row per (tsuid, ts_ms).

    An incoming point replaces a stored one.  Among incoming rows of one key the
    highest ``order_col`` wins, then the highest value (NaN highest); stored
    repeats collapse to their highest value.  Both sides are shuffled once, by
    series and with long ones in parts.  Both are counted by series first, so they
    should be cheap to read.
    """
    s = stored.select("tsuid", "ts_ms", F.lit(STORED_SEQ).cast("bigint").alias("_ord"), "value")
    b = incoming.select("tsuid", "ts_ms", F.col(order_col).cast("bigint").alias("_ord"), "value")
    both = deal_out_series(s.unionByName(b))
    ranked = both.groupBy("tsuid", "part", "ts_ms", "_ord").agg(F.max("value").alias("value"))
    merged = ranked.groupBy("tsuid", "part", "ts_ms").agg(F.max_by("value", "_ord").alias("value"))
    return merged.drop("part")


def count_distinct_times(points: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct ``ts_ms`` per key, first reduced on (key, ts_ms) so no key lands in one task."""
    per_time = points.select(*keys, "ts_ms").dropDuplicates()
    return per_time.groupBy(*keys).agg(F.count(F.lit(1)).alias("nb_points"))
