"""Stored outputs of operator runs: save, list, read and delete.

``results(rid, pid, pos, name, content_type, payload)`` holds one row per
output; ``pid`` is the run id and ``pos`` the output's position in the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkseries.operators.common import index_within

RESULT_COLUMNS = ["rid", "pid", "pos", "name", "content_type", "payload"]


def result_save(results: DataFrame, outputs: DataFrame, pid: str, order_cols: list[str]) -> tuple[DataFrame, DataFrame]:
    """Store ``outputs`` (``name``, ``content_type``, ``payload`` and the order columns) under ``pid``.

    Outputs get ``pos`` 0, 1, 2, ... in ``order_cols`` order and
    ``rid = pid + '_' + pos``.  A pid that already has results is a conflict
    and saves nothing.  Returns ``(results_after, conflict)``.
    """
    existing = results.where(F.col("pid") == F.lit(pid)).select("pid").distinct()
    numbered = index_within(outputs, [], order_cols, "pos")
    new = numbered.select(
        F.concat(F.lit(pid + "_"), F.col("pos").cast("string")).alias("rid"),
        F.lit(pid).alias("pid"),
        "pos",
        "name",
        "content_type",
        F.col("payload").cast("binary").alias("payload"),
    )
    guarded = new.join(existing, "pid", "left_anti")
    conflict = existing.withColumn("reason", F.lit("conflict"))
    return results.select(*RESULT_COLUMNS).unionByName(guarded), conflict


def result_list(results: DataFrame, pids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Results of the requested runs without payloads, with the payload size in bytes."""
    wanted = pids.select("pid").distinct()
    found = results.join(wanted, "pid", "left_semi").select(
        "pid", "rid", "pos", "name", "content_type", F.octet_length("payload").cast("bigint").alias("size")
    )
    missing = wanted.join(results.select("pid"), "pid", "left_anti").withColumn("reason", F.lit("not_found"))
    return found, missing


def result_read(results: DataFrame, rids: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Payloads decoded by content type; invalid UTF-8 gives null text, never an error.

    ``text/plain`` and ``application/json`` payloads are decoded; JSON ones
    also report whether they parse.  Other types give null text.  Every row
    reports the payload length in bytes.
    """
    rows = results if rids is None else results.join(rids.select("rid").distinct(), "rid", "left_semi")
    missing = (
        rids.select("rid").distinct().join(results.select("rid"), "rid", "left_anti").withColumn("reason", F.lit("not_found"))
        if rids is not None
        else results.select("rid").where(F.lit(False)).withColumn("reason", F.lit("not_found"))
    )
    ct = F.col("content_type")
    is_text = ct.isin("text/plain", "application/json")
    text = F.when(is_text, F.try_validate_utf8(F.col("payload").cast("string")))
    parsed = F.when(ct == "application/json", F.coalesce(F.try_parse_json(text).isNotNull(), F.lit(False)))
    out = rows.select(
        "rid", "content_type", text.alias("text"), parsed.alias("parsed"), F.octet_length("payload").cast("bigint").alias("nb_bytes")
    )
    return out, missing


def result_delete(results: DataFrame, rids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Results without the given ids; ids not stored come back as ``not_found``."""
    gone = rids.select("rid").distinct()
    missing = gone.join(results.select("rid"), "rid", "left_anti").withColumn("reason", F.lit("not_found"))
    return results.join(gone, "rid", "left_anti").select(*RESULT_COLUMNS), missing
