"""Validation jobs: split incoming rows into accepted and rejected with a reason."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkseries.functions.checks import epoch_reason, name_reason

METADATA_TYPES = ("string", "number", "date", "complex")


def validate_names(batch: DataFrame, col: str = "fid") -> DataFrame:
    """One row per distinct name (null included): ``accepted`` and the ``reason`` if not."""
    names = batch.select(col).distinct()
    reason = name_reason(col)
    return names.select(col, reason.isNull().alias("accepted"), reason.alias("reason"))


def validate_epochs(batch: DataFrame) -> DataFrame:
    """Every batch row with ``valid`` and ``reason`` (``bad_epoch``) for its time."""
    reason = epoch_reason("ts_ms")
    return batch.select("fid", "ts_ms", "seq", reason.isNull().alias("valid"), reason.alias("reason"))


def _empty(col: str):
    return F.col(col).isNull() | (F.length(col) == 0)


def metadata_reason(dtype_required: bool = True):
    """Reason a metadata write request is refused, checked in a fixed order."""
    reason = (
        F.when(_empty("tsuid"), F.lit("empty_tsuid"))
        .when(_empty("name"), F.lit("empty_name"))
        .when(_empty("value"), F.lit("empty_value"))
    )
    if dtype_required:
        reason = reason.when(
            F.col("dtype").isNotNull() & ~F.col("dtype").isin(*METADATA_TYPES), F.lit("bad_dtype")
        )
    return reason


def validate_metadata(requests: DataFrame) -> DataFrame:
    """Per request line: ``accepted``, ``reason`` and ``dtype_out`` (string when unset)."""
    reason = metadata_reason()
    return requests.select(
        "line",
        reason.isNull().alias("accepted"),
        reason.alias("reason"),
        F.coalesce(F.col("dtype"), F.lit("string")).alias("dtype_out"),
    )


def validate_points(batch: DataFrame) -> DataFrame:
    """Batch rows with a ``reason`` column: bad name, bad epoch or missing value.

    NaN counts as a value.
    """
    reason = F.coalesce(
        name_reason("fid"), epoch_reason("ts_ms"), F.when(F.col("value").isNull(), F.lit("no_value"))
    )
    return batch.withColumn("reason", reason)
