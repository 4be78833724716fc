"""A point store kept in one-day parts, so that a merge renews only the days it touches.

Every save adds a folder with whole days, and a log names the days of each finished save.
The current part of a day is that of the latest save that has it; parts of earlier
saves stay as they were written.  A save that fails is in no log, so readers never see it,
and it can be repeated.  Saves must not run at the same time.

Each stored point carries how its save got it (``change``): ``added`` or ``replaced``
by the incoming points, or null if it was stored before.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkseries.functions.timeconv import DAY_MS
from sparkseries.operators.common import STORED_SEQ
from sparkseries.sources.workspace import path_kind

PART = "tsuid string, ts_ms bigint, value double, change string, day int"
LOG = "folder string, day int, save long"


def day_of(ms: Column | str) -> Column:
    """Days since the epoch (UTC)."""
    return F.floor((F.col(ms) if isinstance(ms, str) else ms) / DAY_MS).cast("int")


def save_log(spark: SparkSession, store: str) -> DataFrame:
    """``save, folder, day`` of every day written by a finished save."""
    if path_kind(spark, f"{store}/log") is None:
        return spark.createDataFrame([], LOG)
    return spark.read.schema(LOG).parquet(f"{store}/log")


def current_parts(spark: SparkSession, store: str) -> DataFrame:
    """``day, folder``: the save folder that holds each stored day."""
    return save_log(spark, store).groupBy("day").agg(F.max_by("folder", "save").alias("folder"))


def save_days(rows: DataFrame, store: str) -> str:
    """Write whole days (``tsuid, ts_ms, value, change``) as their new parts; returns the folder."""
    spark = rows.sparkSession
    folder = f"{store}/parts/{uuid.uuid4().hex}"
    placed = rows.withColumn("day", day_of("ts_ms"))
    ordered = placed.repartitionByRange("day", "tsuid", "ts_ms").sortWithinPartitions("day", "tsuid", "ts_ms")
    ordered.write.partitionBy("day").parquet(folder)
    last = save_log(spark, store).agg(F.max("save")).first()[0]
    written = spark.read.schema(PART).parquet(folder).select("day").distinct()
    written.select(F.lit(folder).alias("folder"), "day").coalesce(1).write.mode("append").parquet(f"{store}/log/save={(last or 0) + 1}")
    return folder


def start_day_store(points: DataFrame, store: str) -> None:
    """Store all rows of ``points`` as they are, repeats included."""
    save_days(points.select("tsuid", "ts_ms", "value", F.lit(None).cast("string").alias("change")), store)


def read_parts(spark: SparkSession, parts: DataFrame) -> DataFrame:
    """Rows of the given ``day, folder`` parts; their number is that of the days, whatever the points."""
    paths = [f"{r.folder}/day={r.day}" for r in parts.collect()]
    if not paths:
        return spark.createDataFrame([], PART)
    rows = [
        spark.read.schema(PART).option("basePath", folder).parquet(*[p for p in paths if p.startswith(f"{folder}/")])
        for folder in sorted({p.rpartition("/")[0] for p in paths})
    ]
    out = rows[0]
    for more in rows[1:]:
        out = out.unionByName(more)
    return out


def read_days(spark: SparkSession, store: str, start_ms: int | None = None, end_ms: int | None = None) -> DataFrame:
    """Stored points with ``start_ms <= ts_ms <= end_ms`` (a missing bound is open); other days are not opened."""
    parts, points = current_parts(spark, store), F.lit(True)
    for bound, holds in ((start_ms, Column.__ge__), (end_ms, Column.__le__)):
        if bound is not None:
            parts = parts.where(holds(F.col("day"), F.lit(bound // DAY_MS)))
            points = points & holds(F.col("day"), F.lit(bound // DAY_MS)) & holds(F.col("ts_ms"), F.lit(bound))
    return read_parts(spark, parts).where(points).select("tsuid", "ts_ms", "value")


def merge_days(spark: SparkSession, store: str, incoming: DataFrame) -> DataFrame:
    """Merge ``incoming`` (``tsuid, ts_ms, value, seq``) into the days it touches; returns their rows as written.

    An incoming point replaces a stored one; among incoming ones of one time the
    highest ``seq`` wins, then the highest value (NaN highest).  Stored repeats on
    those days collapse to their highest value.
    """
    days = incoming.select(day_of("ts_ms").alias("day")).distinct()
    touched = current_parts(spark, store).join(days, "day", "left_semi")
    stored = read_parts(spark, touched).select("tsuid", "ts_ms", F.lit(STORED_SEQ).alias("seq"), "value", F.lit(True).alias("old"))
    new = incoming.select("tsuid", "ts_ms", F.col("seq").cast("bigint"), "value", F.lit(False).alias("old"))
    # Both reductions use the one exchange, which spreads even a single busy series.
    both = stored.unionByName(new).repartition("tsuid", "ts_ms")
    ranked = both.groupBy("tsuid", "ts_ms", "old", "seq").agg(F.max("value").alias("value"))
    merged = ranked.groupBy("tsuid", "ts_ms").agg(
        F.max_by("value", F.struct(~F.col("old"), "seq")).alias("value"), F.max("old").alias("had"), F.min("old").alias("kept")
    )
    change = F.when(~F.col("had"), F.lit("added")).when(~F.col("kept"), F.lit("replaced"))
    folder = save_days(merged.select("tsuid", "ts_ms", "value", change.alias("change")), store)
    return spark.read.schema(PART).parquet(folder)
