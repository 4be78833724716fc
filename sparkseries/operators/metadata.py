"""Typed metadata: lookups, casts, creates, updates, deletes, edits, inheritance and search.

Metadata stays as text plus a type tag (``string``, ``number``, ``date``,
``complex``) because one name may carry different types on different series;
values are cast on read.  Every change returns the full table after it.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkseries.functions.numbers import DECIMAL_PATTERN, integral_long, parse_decimal, parse_integer
from sparkseries.operators.validate import METADATA_TYPES, metadata_reason

KEY = ["tsuid", "name"]
# Names never copied from a parent series to a derived one (case-sensitive prefixes).
RESERVED_PREFIXES = ("qual", "sys_", "funcId")


def md_cast(metadata: DataFrame) -> DataFrame:
    """Each entry with its value converted according to its type.

    ``number`` gives ``value_double`` and, when integral and within 64 bits,
    ``value_long``; ``date`` gives ``value_date_ms``.  Unparsable text gives
    nulls; other types leave the typed columns null.
    """
    is_number = F.col("dtype") == "number"
    is_date = F.col("dtype") == "date"
    return metadata.select(
        "tsuid",
        "name",
        "dtype",
        F.col("value").alias("value_string"),
        F.when(is_number, parse_decimal("value")).alias("value_double"),
        F.when(is_number, integral_long("value")).alias("value_long"),
        F.when(is_date, parse_integer("value")).alias("value_date_ms"),
    )


def md_lookup(metadata: DataFrame, ids: DataFrame) -> DataFrame:
    """Name-to-value map per requested tsuid; an empty map when it has none."""
    maps = metadata.groupBy("tsuid").agg(F.map_from_entries(F.collect_list(F.struct("name", "value"))).alias("entries"))
    empty = F.create_map().cast("map<string,string>")
    return (
        ids.select("tsuid")
        .distinct()
        .join(maps, "tsuid", "left")
        .select("tsuid", F.coalesce("entries", empty).alias("entries"))
    )


def md_lookup_typed(metadata: DataFrame, ids: DataFrame) -> DataFrame:
    """Name to (value, dtype) map and entry count per requested tsuid."""
    maps = metadata.groupBy("tsuid").agg(
        F.map_from_entries(F.collect_list(F.struct("name", F.struct("value", "dtype")))).alias("entries"),
        F.count(F.lit(1)).alias("nb_entries"),
    )
    empty = F.create_map().cast("map<string,struct<value:string,dtype:string>>")
    return (
        ids.select("tsuid")
        .distinct()
        .join(maps, "tsuid", "left")
        .select(
            "tsuid",
            F.coalesce("entries", empty).alias("entries"),
            F.coalesce("nb_entries", F.lit(0)).cast("bigint").alias("nb_entries"),
        )
    )


def latest_lines(requests: DataFrame) -> DataFrame:
    """Per (tsuid, name) the request with the highest line number."""
    return requests.groupBy(*KEY).agg(
        F.max_by(F.struct("value", "dtype", "line"), "line").alias("r")
    ).select(*KEY, "r.value", "r.dtype", "r.line")


def split_requests(requests: DataFrame, dtype_required: bool = True) -> tuple[DataFrame, DataFrame]:
    """``(accepted, rejected)`` request lines; rejected ones carry a reason."""
    reason = metadata_reason(dtype_required)
    tagged = requests.withColumn("reason", reason)
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())


def md_upsert(metadata: DataFrame, entries: DataFrame) -> DataFrame:
    """Insert or update entries; the stored type never changes.

    ``entries`` holds one row per key with ``value`` and an optional
    ``dtype`` (null means ``string`` for a new entry).
    """
    new = entries.select(*KEY, F.col("value").alias("new_value"), F.col("dtype").alias("new_dtype"))
    joined = metadata.join(new, KEY, "full_outer")
    return joined.select(
        *KEY,
        F.coalesce("new_value", "value").alias("value"),
        F.coalesce("dtype", "new_dtype", F.lit("string")).alias("dtype"),
    )


def md_create(metadata: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Insert new entries; an existing key is a ``conflict`` and changes nothing.

    Returns ``(metadata_after, rejected)``.
    """
    ok, bad = split_requests(requests)
    latest = latest_lines(ok)
    conflicts = latest.join(metadata.select(*KEY), KEY, "left_semi").withColumn("reason", F.lit("conflict"))
    fresh = latest.join(metadata.select(*KEY), KEY, "left_anti").select(
        *KEY, "value", F.coalesce("dtype", F.lit("string")).alias("dtype")
    )
    rejected = bad.select("line", *KEY, "reason").unionByName(conflicts.select("line", *KEY, "reason"))
    return metadata.unionByName(fresh), rejected


def md_update(metadata: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Replace values of existing entries and keep their type; a missing key is ``not_found``.

    The request's type is ignored.  Returns ``(metadata_after, rejected)``.
    """
    ok, bad = split_requests(requests, dtype_required=False)
    latest = latest_lines(ok)
    missing = latest.join(metadata.select(*KEY), KEY, "left_anti").withColumn("reason", F.lit("not_found"))
    updates = latest.select(*KEY, F.col("value").alias("new_value"))
    after = metadata.join(updates, KEY, "left").select(
        *KEY, F.coalesce("new_value", "value").alias("value"), "dtype"
    )
    rejected = bad.select("line", *KEY, "reason").unionByName(missing.select("line", *KEY, "reason"))
    return after, rejected


def md_import(metadata: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Upsert valid request lines (highest line per key); return ``(metadata_after, rejected)``."""
    ok, bad = split_requests(requests)
    return md_upsert(metadata, latest_lines(ok)), bad.select("line", *KEY, "reason")


def md_import_strict(metadata: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Upsert request lines all or nothing per series; return ``(metadata_after, rejected)``.

    One bad line refuses all lines of its series, whose stored entries stay as they
    are.  ``rejected`` holds every refused line: the bad ones with their own
    reason, the others with ``series_refused``.
    """
    ok, bad = split_requests(requests)
    failed = bad.select("tsuid").distinct()
    refused = ok.join(failed, "tsuid", "left_semi").withColumn("reason", F.lit("series_refused"))
    rejected = bad.select("line", *KEY, "reason").unionByName(refused.select("line", *KEY, "reason"))
    return md_upsert(metadata, latest_lines(ok.join(failed, "tsuid", "left_anti"))), rejected


def md_delete(metadata: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Remove entries by key; keys not present come back as ``not_found``."""
    k = keys.select(*KEY).distinct()
    missing = k.join(metadata.select(*KEY), KEY, "left_anti").withColumn("reason", F.lit("not_found"))
    return metadata.join(k, KEY, "left_anti"), missing


def md_apply_changes(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Reduce pending edits to one final action per key.

    Exact repeated edits count once; sets without a value are rejected.  The
    last edit by ``seq`` decides: ``delete`` or ``set`` with its value.  A set
    takes the latest non-null type among the key's edits, else ``string``.
    Returns ``(actions, rejected)``; no window is needed, only one grouping.
    """
    edits = changes.dropDuplicates()
    no_value = (~F.col("deleted")) & (F.col("value").isNull() | (F.length("value") == 0))
    rejected = edits.where(no_value).withColumn("reason", F.lit("empty_value"))
    kept = edits.where(~no_value)
    last = kept.groupBy(*KEY).agg(
        F.max_by(F.struct("deleted", "value"), "seq").alias("last"),
        F.max_by("dtype", F.when(F.col("dtype").isNotNull(), F.col("seq"))).alias("latest_dtype"),
    )
    is_delete = F.col("last.deleted")
    actions = last.select(
        *KEY,
        F.when(is_delete, F.lit("delete")).otherwise(F.lit("set")).alias("action"),
        F.when(~is_delete, F.col("last.value")).alias("value"),
        F.when(~is_delete, F.coalesce("latest_dtype", F.lit("string"))).alias("dtype"),
    )
    return actions, rejected


def apply_actions(metadata: DataFrame, actions: DataFrame) -> DataFrame:
    """Apply final set/delete actions: sets upsert (stored type kept), deletes remove."""
    deletes = actions.where(F.col("action") == "delete").select(*KEY)
    sets = actions.where(F.col("action") == "set").select(*KEY, "value", "dtype")
    kept = metadata.join(deletes, KEY, "left_anti")
    return md_upsert(kept, sets)


def md_inherit(
    metadata: DataFrame, pairs: DataFrame, prefixes: Sequence[str] = RESERVED_PREFIXES, source: DataFrame | None = None
) -> DataFrame:
    """Copy each parent's entries to its child, except names with a reserved prefix.

    ``pairs`` holds ``child_tsuid`` and ``parent_tsuid``.  The parent's value
    replaces the child's; the child's type is kept when it had the name.  One
    hop only: copies are taken from the metadata as given, or from ``source``, an
    earlier state of it that is cheaper to read.
    """
    reserved = F.lit(False)
    for p in prefixes:
        reserved = reserved | F.col("name").startswith(p)
    parent_md = (metadata if source is None else source).where(~reserved).select(
        F.col("tsuid").alias("parent_tsuid"), "name", "value", "dtype"
    )
    copies = pairs.select("child_tsuid", "parent_tsuid").distinct().join(parent_md, "parent_tsuid")
    one = copies.groupBy("child_tsuid", "name").agg(
        F.max_by(F.struct("value", "dtype"), "parent_tsuid").alias("c")
    ).select(F.col("child_tsuid").alias("tsuid"), "name", "c.value", "c.dtype")
    return md_upsert(metadata, one)


def _constraint_frame(spark: SparkSession, constraint: Mapping[str, Sequence]) -> DataFrame:
    """Rows (name, text, num) of the listed values; ``num`` is set for decimal values."""
    rows = []
    for name, values in constraint.items():
        for v in values:
            text = v if isinstance(v, str) else str(v)
            num = float(text.strip()) if re.match(DECIMAL_PATTERN, text.strip()) else None
            rows.append((name, text, num))
    return spark.createDataFrame(rows, "name string, text string, num double")


def ts_find_from_meta(metadata: DataFrame, constraint: Mapping[str, Sequence]) -> DataFrame:
    """Tsuids whose metadata match: any listed value within a name, every name across.

    ``number`` and ``date`` entries compare numerically (``'1.0'`` equals
    1); other types compare as exact text.  An empty constraint matches every
    tsuid with metadata; a name with an empty list matches none.  The
    constraint is a parameter, so its broadcast is bounded by its size.
    """
    if not constraint:
        return metadata.select("tsuid").distinct()
    if any(len(v) == 0 for v in constraint.values()):
        return metadata.select("tsuid").where(F.lit(False))
    wanted = F.broadcast(_constraint_frame(metadata.sparkSession, constraint))
    m = metadata.join(wanted, "name")
    numeric = F.col("dtype").isin("number", "date")
    hit = F.when(numeric, parse_decimal("value") == F.col("num")).otherwise(F.col("value") == F.col("text"))
    per_name = m.where(hit).select("tsuid", "name").distinct()
    return per_name.groupBy("tsuid").agg(F.count(F.lit(1)).alias("n")).where(
        F.col("n") == F.lit(len(constraint))
    ).select("tsuid")
