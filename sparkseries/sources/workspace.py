"""Where jobs write their results.

Jobs never overwrite a path they read.  Each run writes into a new folder
below the cluster's shared checkpoint folder (``spark.checkpoint.dir``).  On a
local session without that setting, a fresh temporary folder is used instead.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job outputs and stream checkpoints."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
    root = tempfile.mkdtemp(prefix="sparkseries-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder name that no earlier run has used, below the shared root."""
    return f"{shared_root(spark)}/sparkseries/{job}-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, compression: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a new ``path`` and return a DataFrame reading it back.

    Reading the written files cuts the lineage, so later steps do not
    recompute the plan that produced them.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if compression:
        writer = writer.option("compression", compression)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def path_kind(spark: SparkSession, path: str) -> str | None:
    """``file``, ``folder``, or None where nothing is, on any file system that Spark reads."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(place):
        return None
    return "folder" if files.getFileStatus(place).isDirectory() else "file"


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names in the folder ``path``, sorted; none if it does not exist."""
    if path_kind(spark, path) != "folder":
        return []
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark._jsc.hadoopConfiguration())
    return sorted(f.getPath().getName() for f in files.listStatus(place))
