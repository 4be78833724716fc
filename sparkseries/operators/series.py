"""The series registry: listing, lookups, registration and identity of series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkseries.functions.checks import valid_name
from sparkseries.functions.timeconv import epoch_ms, utc_import_tags
from sparkseries.operators.common import NotFoundError, distinct_points


def ts_list(series: DataFrame) -> DataFrame:
    """Every registered series as a (tsuid, fid) pair."""
    return series.select("tsuid", "fid")


def ts_lookup_metric(series: DataFrame, metric: str) -> DataFrame:
    """Series whose metric equals ``metric`` exactly."""
    return series.where(F.col("metric") == F.lit(metric)).select("tsuid", "fid", "metric")


def ts_extract_metric(points: DataFrame, series: DataFrame, metric: str) -> DataFrame:
    """Distinct stored points of every series with the given metric."""
    ids = ts_lookup_metric(series, metric).select("tsuid")
    return distinct_points(points.join(ids, "tsuid", "left_semi"))


def ts_search_ids(series: DataFrame, keys: DataFrame, criterion: str = "fid", strict: bool = False) -> DataFrame:
    """Id pairs of the series whose ``criterion`` column is one of ``keys.key``.

    Keys without a series give nothing.  With ``strict``, no match at all
    raises :class:`NotFoundError`.
    """
    if criterion not in ("fid", "tsuid"):
        raise ValueError("criterion must be 'fid' or 'tsuid'")
    wanted = keys.select(F.col("key").alias(criterion)).distinct()
    found = series.join(wanted, criterion, "left_semi").select("tsuid", "fid")
    if strict and found.isEmpty():
        raise NotFoundError("none of the keys names a registered series")
    return found


def ts_resolve_ids(series: DataFrame, fids: DataFrame) -> DataFrame:
    """Storage id for each functional name (exact text), null when unregistered."""
    keys = fids.select("fid").where(F.col("fid").isNotNull()).distinct()
    return keys.join(series.select("fid", "tsuid"), "fid", "left")


def ts_resolve_fids(series: DataFrame, tsuids: DataFrame) -> DataFrame:
    """Functional name for each storage id, null when unregistered."""
    keys = tsuids.select("tsuid").where(F.col("tsuid").isNotNull()).distinct()
    return keys.join(series.select("tsuid", "fid"), "tsuid", "left")


def new_series_from_batch(rows: DataFrame) -> DataFrame:
    """One series per distinct fid of ``rows``, identified by the MD5 of the fid.

    The metric is the latest non-null one (highest ``seq``), else the fid; the
    tags are the latest non-null, non-empty map, else an empty map.
    """
    has_metric = F.col("metric").isNotNull()
    has_tags = F.col("tags").isNotNull() & (F.size("tags") > 0)
    per_fid = rows.groupBy("fid").agg(
        F.max_by("metric", F.when(has_metric, F.struct("seq", "metric"))).alias("metric"),
        F.max_by("tags", F.when(has_tags, F.struct("seq", F.to_json("tags")))).alias("tags"),
    )
    return per_fid.select(
        F.md5(F.col("fid")).alias("tsuid"),
        "fid",
        F.coalesce("metric", "fid").alias("metric"),
        F.coalesce("tags", F.create_map().cast("map<string,string>")).alias("tags"),
    )


def ts_register(series: DataFrame, batch: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Register the valid new names of a batch.

    Returns ``(series_after, created, rejected)``; a name already registered
    is rejected with reason ``conflict`` and changes nothing.
    """
    candidates = batch.where(valid_name("fid")).select("fid", "seq", "metric", "tags")
    names = candidates.select("fid").distinct()
    taken = names.join(series.select("fid"), "fid", "left_semi")
    rejected = taken.withColumn("reason", F.lit("conflict"))
    fresh = candidates.join(series.select("fid"), "fid", "left_anti")
    created = new_series_from_batch(fresh)
    return series.unionByName(created), created, rejected


def ts_unregister(series: DataFrame, ids: DataFrame) -> DataFrame:
    """Series without the given tsuids; points and metadata are not touched."""
    return series.join(ids.select("tsuid").distinct(), "tsuid", "left_anti")


def ts_attach_tags(points: DataFrame, series: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Metric and tags of each point's series, one row per (tsuid, tag key).

    Returns ``(rows, not_found)``.  An empty tag map gives one row with null
    key and value; an unregistered tsuid gives one row with a null metric.
    """
    ids = points.select("tsuid").distinct()
    joined = ids.join(series.select("tsuid", "metric", "tags"), "tsuid", "left")
    rows = joined.select(
        "tsuid", "metric", F.explode_outer("tags").alias("tag_key", "tag_value")
    ).dropDuplicates(["tsuid", "tag_key"])
    not_found = ids.join(series.select("tsuid"), "tsuid", "left_anti").withColumn("reason", F.lit("not_found"))
    return rows, not_found


def series_key_fid(metric, tags):
    """``metric{k=v,...}`` with tags sorted by key and keys and values URL-encoded."""
    entries = F.array_sort(F.map_entries(tags))
    parts = F.transform(
        entries,
        lambda e: F.concat(F.url_encode(e["key"]), F.lit("="), F.url_encode(F.coalesce(e["value"], F.lit("")))),
    )
    return F.concat(metric, F.lit("{"), F.array_join(parts, ","), F.lit("}"))


def ts_series_key(batch: DataFrame) -> DataFrame:
    """One series identity per metric and tag set, whatever the tag order."""
    rows = batch.where(F.col("metric").isNotNull() & F.col("tags").isNotNull() & (F.size("tags") > 0))
    keyed = rows.select(series_key_fid(F.col("metric"), F.col("tags")).alias("key_fid"), "metric")
    return keyed.groupBy("key_fid").agg(
        F.md5("key_fid").alias("tsuid"), F.first("metric").alias("metric"), F.count(F.lit(1)).alias("nb_rows")
    )


def ts_import_tags(batch: DataFrame) -> DataFrame:
    """Metric and tags to store for each batch row, with import-time tags as the default.

    A missing metric becomes the fid.  Missing or empty tags become
    ``import_year``, ``import_month_day`` and ``import_time`` of the receive
    time, read as UTC.
    """
    rows = batch.where(F.col("fid").isNotNull())
    has_tags = F.col("tags").isNotNull() & (F.size("tags") > 0)
    return rows.select(
        "fid",
        "seq",
        F.coalesce("metric", "fid").alias("metric_out"),
        F.when(has_tags, F.col("tags")).otherwise(utc_import_tags(epoch_ms(batch, "recv_ts"))).alias("tags_out"),
    )
