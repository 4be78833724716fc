"""Streaming ingest of named points and a continuously maintained per-series summary.

The point store puts no age limit on points, so no watermark is used and
late rows are never dropped.  Streams are stateless where they can be: the
ingest stream validates rows and lands them in an append-only folder keyed by
micro-batch id, and the batch step resolves repeats across micro-batches
exactly as one batch would.  The checkpoint makes a restart neither lose nor
repeat rows; a replayed micro-batch rewrites only its own folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkseries.functions.checks import valid_name
from sparkseries.functions.timeconv import DAY_MS, epoch_ms
from sparkseries.operators.validate import validate_points
from sparkseries.plans.changes import save_batch
from sparkseries.sources.tables import POINT_BATCH, table_path
from sparkseries.sources.workspace import new_run_dir, path_kind
from sparkseries.streaming.change_log import latest_rows, log_changes


def _land(landing: str, quarantine: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        checked = validate_points(batch)
        ok = checked.where(F.col("reason").isNull()).drop("reason")
        bad = checked.where(F.col("reason").isNotNull()).withColumn("status", F.lit("invalid"))
        ok.write.mode("overwrite").parquet(f"{landing}/batch_id={batch_id}")
        bad.write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}")

    return write


def batch_stream(
    spark: SparkSession, source_dir: str, glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream of incoming point rows from the Parquet files landing in ``source_dir``.

    ``glob`` restricts the files read by name; files are taken in arrival
    order, ``max_files_per_trigger`` at a time.
    """
    reader = spark.readStream.schema(POINT_BATCH)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def start_ingest_stream(stream: DataFrame, run: str, available_now: bool = True):
    """Start landing ``stream`` into ``run``; returns the query."""
    writer = stream.writeStream.foreachBatch(_land(f"{run}/landing", f"{run}/quarantine")).option(
        "checkpointLocation", f"{run}/checkpoints/ingest"
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def incoming_stream(spark: SparkSession, root: str) -> DataFrame:
    """The store's ``point_batch`` as a stream, whether it is one file or a folder of files."""
    path = table_path(root, "point_batch")
    if path_kind(spark, path) == "folder":
        return batch_stream(spark, path)
    return batch_stream(spark, root, "point_batch.parquet")


def landed_rows(spark: SparkSession, run: str) -> DataFrame:
    """Accepted rows landed so far, across all micro-batches; none if the stream was empty."""
    if path_kind(spark, f"{run}/landing") is None:
        return spark.createDataFrame([], POINT_BATCH)
    return spark.read.schema(POINT_BATCH + ", batch_id bigint").parquet(f"{run}/landing").drop("batch_id")


def stream_ingest_points(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """Ingest the store's incoming batch read as a stream, then save what landed.

    The stream consumes ``point_batch`` up to its end (resuming from the
    checkpoint when ``run`` names an earlier run folder).  The landed rows
    are then saved as by :func:`sparkseries.plans.changes.save_batch`, so the
    stored points equal those of a batch ingest of the same rows.
    """
    run = run or new_run_dir(spark, "stream-ingest")
    query = start_ingest_stream(incoming_stream(spark, root), run)
    query.awaitTermination()
    return save_batch(spark, root, landed_rows(spark, run), f"{run}/store")


def valid_rows(stream: DataFrame) -> DataFrame:
    return stream.where(valid_name("fid") & (F.col("ts_ms") >= 0) & F.col("value").isNotNull())


def start_summary_streams(stream: DataFrame, run: str):
    """Start the two stateful summary streams; returns both queries.

    One keeps the distinct (fid, ts_ms) keys and aggregates them per fid:
    the de-duplication state is spread over tasks by (fid, ts_ms), and the
    per-fid aggregate is pre-combined map-side.  The other keeps the latest
    receive time per fid over all rows, repeats included.  Both log their
    changed rows per micro-batch.
    """
    rows = valid_rows(stream)
    times = (
        rows.select("fid", "ts_ms")
        .dropDuplicates(["fid", "ts_ms"])
        .groupBy("fid")
        .agg(F.min("ts_ms").alias("first_ms"), F.max("ts_ms").alias("last_ms"), F.count(F.lit(1)).alias("nb_points"))
    )
    recv = rows.groupBy("fid").agg(F.max("recv_ts").alias("last_recv"))
    return [log_changes(times, run, "times", ["fid"]), log_changes(recv, run, "recv", ["fid"])]


def stream_series_summary(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """First time, last time, distinct count and last receive time per valid fid, maintained by streams."""
    run = run or new_run_dir(spark, "stream-summary")
    for q in start_summary_streams(incoming_stream(spark, root), run):
        q.awaitTermination()
    times = latest_rows(spark, f"{run}/times", "fid")
    recv = latest_rows(spark, f"{run}/recv", "fid")
    if times is None or recv is None:  # the stream had no rows
        return spark.createDataFrame(
            [], "fid string, first_ms bigint, last_ms bigint, nb_points bigint, last_recv timestamp_ntz"
        )
    return times.join(recv, "fid").select("fid", "first_ms", "last_ms", "nb_points", "last_recv")


def start_history_streams(stream: DataFrame, run: str):
    """Start the two streams behind :func:`stream_summary_history`; returns both queries.

    One keeps the first day on which each (fid, ts_ms) was received, the other
    the range of times received per fid and day.
    """
    rows = valid_rows(stream).select("fid", "ts_ms", F.floor(epoch_ms(stream, "recv_ts") / DAY_MS).alias("day"))
    seen = rows.groupBy("fid", "ts_ms").agg(F.min("day").alias("day"))
    daily = rows.groupBy("fid", "day").agg(F.min("ts_ms").alias("first_ms"), F.max("ts_ms").alias("last_ms"))
    return [log_changes(seen, run, "seen", ["fid", "ts_ms"]), log_changes(daily, run, "daily", ["fid", "day"])]


def stream_summary_history(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """What was known of each valid fid at the end of every UTC day on which it received points.

    ``first_ms``, ``last_ms`` and ``nb_points`` cover all rows received until then,
    ``nb_new`` the times that no earlier day had received.  Rows that arrive out of
    order correct their own day and all later ones.
    """
    run = run or new_run_dir(spark, "stream-history")
    for q in start_history_streams(incoming_stream(spark, root), run):
        q.awaitTermination()
    return read_history(spark, run)


def read_history(spark: SparkSession, run: str) -> DataFrame:
    """The history as far as the streams of ``run`` have come."""
    seen = latest_rows(spark, f"{run}/seen", "fid", "ts_ms")
    daily = latest_rows(spark, f"{run}/daily", "fid", "day")
    if seen is None or daily is None:  # the stream had no rows
        return spark.createDataFrame([], "fid string, day_ms bigint, first_ms bigint, last_ms bigint, nb_points bigint, nb_new bigint")
    new = seen.groupBy("fid", "day").agg(F.count(F.lit(1)).alias("nb_new"))
    days = daily.join(new, ["fid", "day"], "left").withColumn("nb_new", F.coalesce("nb_new", F.lit(0)).cast("bigint"))
    until = Window.partitionBy("fid").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.select(
        "fid",
        (F.col("day") * DAY_MS).cast("bigint").alias("day_ms"),
        F.min("first_ms").over(until).alias("first_ms"),
        F.max("last_ms").over(until).alias("last_ms"),
        F.sum("nb_new").over(until).alias("nb_points"),
        "nb_new",
    )
