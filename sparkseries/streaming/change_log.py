"""The results of a stateful stream as a log of changed rows, with snapshots that bound what is read.

Each micro-batch writes the rows it changed to a folder of its own, so a replayed
batch rewrites only that.  The log is cut into chapters of ``CHAPTER_BATCHES``
batches.  A chapter opens with a snapshot of the rows as they were before it, so
their present state is one snapshot and the few batches after it, however
long the stream has run and however often it was restarted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkseries.sources.workspace import folder_names, path_kind

CHAPTER_BATCHES = 20


def current_folders(spark: SparkSession, log: str) -> list[str]:
    """The folders that hold the present state: the last finished snapshot and all batches from it on."""
    chapters = folder_names(spark, log)
    finished = [c for c in chapters if path_kind(spark, f"{log}/{c}/snapshot/_SUCCESS")]
    since = [c for c in chapters if not finished or c >= finished[-1]]
    names = [f"{c}/{name}" for c in since for name in folder_names(spark, f"{log}/{c}")]
    return [f"{log}/{n}" for n in names if not n.endswith("/snapshot") or n.rpartition("/")[0] in finished]


def latest_rows(spark: SparkSession, log: str, *keys: str) -> DataFrame | None:
    """The last logged row of each key; None if nothing was logged."""
    folders = current_folders(spark, log)
    if not folders:
        return None
    changes = spark.read.parquet(*folders)
    columns = [c for c in changes.columns if c not in keys and c != "batch"]
    last = changes.groupBy(*keys).agg(F.max_by(F.struct(*columns), "batch").alias("last"))
    return last.select(*keys, "last.*")


def log_changes(state: DataFrame, run: str, name: str, keys: list[str], chapter_batches: int = CHAPTER_BATCHES):
    """Start logging the changed rows of an aggregated stream to ``run/name``, up to the present end of its source.

    Returns the query.  A later call with the same ``run`` and ``name`` goes on where it stopped.
    """
    log = f"{run}/{name}"

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, chapter = batch.sparkSession, f"{log}/{batch_id // chapter_batches:012d}"
        if not path_kind(spark, f"{chapter}/snapshot/_SUCCESS"):
            before = latest_rows(spark, log, *keys)
            if before is not None:
                before.withColumn("batch", F.lit(-1).cast("long")).write.mode("overwrite").parquet(f"{chapter}/snapshot")
        batch.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(f"{chapter}/{batch_id:012d}")

    writer = state.writeStream.outputMode("update").foreachBatch(write)
    return writer.option("checkpointLocation", f"{run}/checkpoints/{name}").trigger(availableNow=True).start()
