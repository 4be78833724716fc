"""Read-only jobs over a store folder: lookups, fetches, aggregates and audits."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkseries.functions.checks import valid_name
from sparkseries.functions.timeconv import epoch_ms
from sparkseries.operators import datasets as ds
from sparkseries.operators import documents as docs
from sparkseries.operators import metadata as md
from sparkseries.operators import points as pt
from sparkseries.operators import results as res
from sparkseries.operators import series as sr
from sparkseries.operators import validate as val
from sparkseries.operators.common import InvalidArgumentError, join_in_parts
from sparkseries.operators.jsonio import ts_import_json
from sparkseries.sources.tables import read_table
from sparkseries.sources.workspace import new_run_dir, write_table

# July 2023, UTC, closed.
JULY_2023 = (1688169600000, 1690847999999)
# June 2023, UTC, closed.
JUNE_2023 = (1685577600000, 1688169599999)
# Calendar year 2023, UTC, closed.
YEAR_2023 = (1672531200000, 1704067199999)
FIND_CONSTRAINT = {"frequency": [1, 2], "flight_phase": [8]}
SEARCH_CONSTRAINT = {"unit": ["degC"], "flight_phase": [4, 5]}


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def list_series(spark: SparkSession, root: str) -> DataFrame:
    """Every registered series as (tsuid, fid)."""
    return sr.ts_list(_t(spark, root, "series"))


def series_with_metric(spark: SparkSession, root: str, metric: str = "VIB_AXIAL") -> DataFrame:
    """Series of one metric."""
    return sr.ts_lookup_metric(_t(spark, root, "series"), metric)


def points_of_metric(spark: SparkSession, root: str, metric: str = "VIB_AXIAL") -> DataFrame:
    """All distinct stored points of the series of one metric."""
    return sr.ts_extract_metric(_t(spark, root, "points"), _t(spark, root, "series"), metric)


def fetch_metric_range(
    spark: SparkSession, root: str, metric: str = "EGT", sd: int = JULY_2023[0], ed: int | None = JULY_2023[1]
) -> DataFrame:
    """Points of the series of one metric in a closed range; a bad range gives no rows."""
    points = _t(spark, root, "points")
    ids = _t(spark, root, "series").where(F.col("metric") == F.lit(metric)).select("tsuid")
    try:
        return pt.ts_fetch_range(points, ids, sd, ed)
    except InvalidArgumentError:
        return points.select("tsuid", "ts_ms", "value").where(F.lit(False))


def fetch_stored_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Points of every series between its stored start and end dates."""
    return pt.ts_fetch_default(_t(spark, root, "points"), _t(spark, root, "metadata"), _t(spark, root, "series"))


def find_by_metadata(
    spark: SparkSession, root: str, constraint: Mapping[str, Sequence] | None = None
) -> DataFrame:
    """Series whose metadata match a constraint, with their fid (null if unregistered)."""
    c = FIND_CONSTRAINT if constraint is None else constraint
    hits = md.ts_find_from_meta(_t(spark, root, "metadata"), c)
    return hits.join(_t(spark, root, "series").select("tsuid", "fid"), "tsuid", "left")


def search_series_ids(spark: SparkSession, root: str, keys: DataFrame, criterion: str = "fid") -> DataFrame:
    """Id pairs for a list of keys; no match at all gives no rows."""
    return sr.ts_search_ids(_t(spark, root, "series"), keys, criterion)


def resolve_batch_names(spark: SparkSession, root: str) -> DataFrame:
    """Storage id of every distinct name of the incoming batch, null when unregistered."""
    return sr.ts_resolve_ids(_t(spark, root, "series"), _t(spark, root, "point_batch"))


def unregister_metric(spark: SparkSession, root: str, metric: str = "ROLL") -> DataFrame:
    """The registry without the series of one metric."""
    series = _t(spark, root, "series")
    return sr.ts_unregister(series, series.where(F.col("metric") == F.lit(metric)))


def attach_tags(spark: SparkSession, root: str) -> DataFrame:
    """Metric and tags of the series of every stored point, long form.

    Ids of points without a registered series are reported in the run folder.
    """
    rows, missing = sr.ts_attach_tags(_t(spark, root, "points"), _t(spark, root, "series"))
    write_table(missing, f"{new_run_dir(spark, 'attach-tags')}/not_found")
    return rows


def batch_series_keys(spark: SparkSession, root: str) -> DataFrame:
    """One series identity per metric and tag set of the incoming batch."""
    return sr.ts_series_key(_t(spark, root, "point_batch"))


def batch_import_tags(spark: SparkSession, root: str) -> DataFrame:
    """Metric and tags to store per incoming row, defaulting to import-time tags."""
    return sr.ts_import_tags(_t(spark, root, "point_batch"))


def check_batch_names(spark: SparkSession, root: str) -> DataFrame:
    return val.validate_names(_t(spark, root, "point_batch"))


def check_batch_epochs(spark: SparkSession, root: str) -> DataFrame:
    return val.validate_epochs(_t(spark, root, "point_batch"))


def check_metadata_requests(spark: SparkSession, root: str) -> DataFrame:
    return val.validate_metadata(_t(spark, root, "md_import"))


def count_points(spark: SparkSession, root: str) -> DataFrame:
    return pt.ts_count_points(_t(spark, root, "series"), _t(spark, root, "points"))


def count_points_yearly(spark: SparkSession, root: str) -> DataFrame:
    return pt.ts_count_yearly(_t(spark, root, "points"))


def summarize_points(spark: SparkSession, root: str) -> DataFrame:
    return pt.ts_summary(_t(spark, root, "points"))


def series_arrays(spark: SparkSession, root: str) -> DataFrame:
    return pt.ts_to_arrays(_t(spark, root, "points"))


def series_slopes(spark: SparkSession, root: str) -> DataFrame:
    return pt.ts_slope(_t(spark, root, "points"))


def downsample_hourly(spark: SparkSession, root: str) -> DataFrame:
    return pt.ts_downsample(_t(spark, root, "points"), pt.HOUR_MS)


def value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return pt.approx_value_quantiles(_t(spark, root, "points"), _t(spark, root, "series"))


def concat_derived(spark: SparkSession, root: str) -> DataFrame:
    return pt.ts_concat(_t(spark, root, "points"), _t(spark, root, "point_batch"), _t(spark, root, "series"))


def lookup_metadata(spark: SparkSession, root: str) -> DataFrame:
    return md.md_lookup(_t(spark, root, "metadata"), _t(spark, root, "series"))


def lookup_typed_metadata(spark: SparkSession, root: str) -> DataFrame:
    return md.md_lookup_typed(_t(spark, root, "metadata"), _t(spark, root, "series"))


def cast_metadata(spark: SparkSession, root: str) -> DataFrame:
    return md.md_cast(_t(spark, root, "metadata"))


def final_metadata_edits(spark: SparkSession, root: str) -> DataFrame:
    actions, _ = md.md_apply_changes(_t(spark, root, "md_changes"))
    return actions


def list_datasets(spark: SparkSession, root: str) -> DataFrame:
    return ds.ds_list(_t(spark, root, "datasets"), _t(spark, root, "members"))


def read_datasets(spark: SparkSession, root: str) -> DataFrame:
    return ds.ds_read(_t(spark, root, "datasets"), _t(spark, root, "members"), _t(spark, root, "series"))


def _two_largest(members: DataFrame) -> tuple[str, str]:
    top = ds.largest_datasets(members, 2).orderBy("rank").collect()
    if not top:
        raise InvalidArgumentError("no dataset has members")
    left = top[0]["dataset"]
    right = top[1]["dataset"] if len(top) > 1 else left
    return left, right


def concat_largest_datasets(
    spark: SparkSession, root: str, left: str | None = None, right: str | None = None
) -> DataFrame:
    """Concatenation of two datasets, by default the two with most members."""
    members = _t(spark, root, "members")
    if left is None or right is None:
        left, right = _two_largest(members)
    return ds.ds_concat(members, left, right)


def largest_dataset(members: DataFrame) -> str | None:
    """Name of the dataset with most member rows, ties to the smallest name."""
    top = ds.largest_datasets(members, 1).collect()
    return top[0]["dataset"] if top else None


def add_derived_to_datasets(spark: SparkSession, root: str) -> DataFrame:
    """Append, per dataset, the parents of derived incoming series that share its first member's metric."""
    members = _t(spark, root, "members")
    series = _t(spark, root, "series")
    batch = _t(spark, root, "point_batch")
    parents = batch.where(F.col("parent_fid").isNotNull()).select(F.col("parent_fid").alias("fid")).distinct()
    candidates = series.join(parents, "fid", "left_semi").select("tsuid", "fid", "metric")
    heads = members.where(F.col("pos") == 0).join(series.select("tsuid", "metric"), "tsuid").select("dataset", "metric")
    additions = heads.join(candidates, "metric").select("dataset", "tsuid", F.col("fid").alias("ord"))
    return ds.ds_add_ts(members, additions)


def audit_documents(spark: SparkSession, root: str) -> DataFrame:
    return docs.table_validate(_t(spark, root, "table_docs"))


def flatten_documents(spark: SparkSession, root: str) -> DataFrame:
    return docs.table_from_json(docs.accepted_documents(_t(spark, root, "table_docs")))


def frame_documents(spark: SparkSession, root: str) -> DataFrame:
    return docs.frame_documents(docs.accepted_documents(_t(spark, root, "table_docs")))


def list_documents(spark: SparkSession, root: str, name: str | None = None, strict: bool = True) -> DataFrame:
    """Stored table documents (valid, one per name) with title, description, rows and column names."""
    return docs.table_list(docs.accepted_documents(_t(spark, root, "table_docs")), name, strict)


def rebuild_documents(spark: SparkSession, root: str) -> DataFrame:
    return docs.table_to_json(flatten_documents(spark, root))


def list_run_results(spark: SparkSession, root: str) -> DataFrame:
    results = _t(spark, root, "results")
    found, _ = res.result_list(results, results.select("pid"))
    return found


def read_run_results(spark: SparkSession, root: str) -> DataFrame:
    out, _ = res.result_read(_t(spark, root, "results"))
    return out


def decode_responses(spark: SparkSession, root: str) -> DataFrame:
    points, _ = ts_import_json(_t(spark, root, "dps_responses"))
    return points


def metadata_search_summary(
    spark: SparkSession,
    root: str,
    constraint: Mapping[str, Sequence] | None = None,
    sd: int = JUNE_2023[0],
    ed: int = JUNE_2023[1],
) -> DataFrame:
    """First time, last time and point count in a range for the series matching a constraint."""
    c = SEARCH_CONSTRAINT if constraint is None else constraint
    series = _t(spark, root, "series")
    hits = md.ts_find_from_meta(_t(spark, root, "metadata"), c).join(series.select("tsuid"), "tsuid", "left_semi")
    pts = pt.ts_fetch_range(_t(spark, root, "points"), hits, sd, ed)
    stats = pt.series_stats(pts)
    return stats.join(series.select("tsuid", "fid"), "tsuid").select(
        "fid", "start_ms", "end_ms", "nb_points"
    )


def dataset_points_in_range(
    spark: SparkSession, root: str, dataset: str | None = None, sd: int = YEAR_2023[0], ed: int = YEAR_2023[1]
) -> DataFrame:
    """Distinct points of a dataset's members in a closed range, with their fid."""
    members = _t(spark, root, "members")
    datasets = _t(spark, root, "datasets")
    if dataset is None:
        dataset = largest_dataset(members)
    wanted = datasets.where(F.col("name") == F.lit(dataset)).select(F.col("name").alias("dataset"))
    ids = members.join(wanted, "dataset", "left_semi").select("tsuid").distinct()
    pts = pt.ts_fetch_range(_t(spark, root, "points"), ids, sd, ed)
    return pts.join(_t(spark, root, "series").select("tsuid", "fid"), "tsuid", "left").select(
        "tsuid", "fid", "ts_ms", "value"
    )


def dataset_fetch_stored_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Points of every dataset's member series, each read between its stored start and end dates.

    This is reading a dataset and then each member's data, done for all
    datasets at once: every member series is fetched once, then paired with
    the datasets that list it (a series listed twice in one dataset counts
    once there).  Members of unknown datasets and unregistered ids are left
    out.
    """
    series = _t(spark, root, "series")
    known = _t(spark, root, "datasets").select(F.col("name").alias("dataset"))
    pairs = _t(spark, root, "members").join(known, "dataset", "left_semi").select("dataset", "tsuid").distinct()
    pairs = pairs.join(series.select("tsuid", "fid"), "tsuid")
    points = _t(spark, root, "points")
    pts = pt.ts_fetch_default(points, _t(spark, root, "metadata"), pairs.select("tsuid").distinct())
    return join_in_parts(pts, pairs, counted=points).select("dataset", "tsuid", "fid", "ts_ms", "value")


def dataset_yearly_counts(spark: SparkSession, root: str) -> DataFrame:
    """Series and distinct points per dataset per UTC year, each member counted once.

    Points are first reduced to one count per (series, year), which is small,
    and only then joined to the memberships.
    """
    per_year = pt.ts_count_yearly(_t(spark, root, "points"))
    members = _t(spark, root, "members").select("dataset", "tsuid").distinct()
    joined = members.join(per_year, "tsuid")
    return joined.groupBy("dataset", "year").agg(
        F.count(F.lit(1)).alias("nb_series"), F.sum("nb_points").cast("bigint").alias("nb_points")
    )


def integrity_audit(spark: SparkSession, root: str) -> DataFrame:
    """References to unknown series (and unknown datasets) with the number of rows carrying them."""
    known = _t(spark, root, "series").select(F.col("tsuid").alias("ref"))
    known_sets = _t(spark, root, "datasets").select(F.col("name").alias("ref"))
    parts = []
    for source, table, col, ref_table in (
        ("points", "points", "tsuid", known),
        ("metadata", "metadata", "tsuid", known),
        ("members", "members", "tsuid", known),
        ("members_dataset", "members", "dataset", known_sets),
    ):
        counts = _t(spark, root, table).groupBy(F.col(col).alias("ref")).agg(F.count(F.lit(1)).alias("nb_rows"))
        parts.append(counts.join(ref_table, "ref", "left_anti").select(F.lit(source).alias("source"), "ref", "nb_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def late_point_report(spark: SparkSession, root: str, max_delay_ms: int = 3_600_000) -> DataFrame:
    """Valid incoming points received over ``max_delay_ms`` late or before their series' stored start."""
    batch = _t(spark, root, "point_batch")
    series = _t(spark, root, "series")
    ok = batch.where(valid_name("fid") & (F.col("ts_ms") >= 0) & F.col("value").isNotNull())
    rows = ok.select("fid", "ts_ms", "seq", (epoch_ms(batch, "recv_ts") - F.col("ts_ms")).alias("delay_ms"))
    starts = _t(spark, root, "points").groupBy("tsuid").agg(F.min("ts_ms").alias("start_ms"))
    reg = series.select("fid", "tsuid").join(starts, "tsuid", "left")
    joined = rows.join(reg, "fid")
    before = F.coalesce(F.col("ts_ms") < F.col("start_ms"), F.lit(False))
    return joined.where((F.col("delay_ms") > max_delay_ms) | before).select(
        "fid", "ts_ms", "seq", "delay_ms", before.alias("before_start")
    )


def series_gap_report(spark: SparkSession, root: str) -> DataFrame:
    """Holes in every stored series, measured against its usual sampling step."""
    return pt.ts_gaps(_t(spark, root, "points"))


def stale_summary_report(spark: SparkSession, root: str) -> DataFrame:
    """Series whose stored summary does not fit their points, and the points that reads between its dates miss."""
    return pt.stale_summaries(_t(spark, root, "series"), _t(spark, root, "metadata"), _t(spark, root, "points"))


def dataset_points_by_year_and_metric(spark: SparkSession, root: str) -> DataFrame:
    """Distinct points per dataset, UTC year and metric, each member series counted once.

    Members that are not registered have a null metric.
    """
    per_year = pt.ts_count_yearly(_t(spark, root, "points"))
    members = _t(spark, root, "members").select("dataset", "tsuid").distinct()
    metrics = _t(spark, root, "series").select("tsuid", "metric")
    joined = members.join(per_year, "tsuid").join(metrics, "tsuid", "left")
    return joined.groupBy("dataset", "year", "metric").agg(F.sum("nb_points").alias("nb_points"))
