"""A lasting store of JSON table documents, read by name.

The store is a folder of Parquet files.  Each save adds a folder of its own, which
appears whole or not at all, and never changes an earlier one.  A name is stored once:
saving it again is a conflict.  Files are sorted by name and carry a Bloom filter
of the names, so reading a few tables opens few files.  Saves must not run at the
same time, since each checks the names stored before it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkseries.operators.documents import document_summary, load_documents
from sparkseries.sources.workspace import path_kind

STORED = "table_name string, body string, title string, description string, n_rows bigint"


def stored_tables(spark: SparkSession, store: str) -> DataFrame:
    """``table_name, body, title, description, n_rows`` of every stored table; none before the first save."""
    if path_kind(spark, f"{store}/tables") is None:
        return spark.createDataFrame([], STORED)
    return spark.read.schema(f"{STORED}, save string").parquet(f"{store}/tables").drop("save")


def save_tables(docs: DataFrame, store: str) -> tuple[DataFrame, DataFrame]:
    """Add the valid documents of ``docs`` (``table_name, body``) whose names are not stored yet.

    Returns ``(status, invalid)``: for each submitted name whether it was ``stored``,
    is a ``conflict`` or ``invalid``, as judged before the save, and the refused
    bodies with their reason.
    """
    spark = docs.sparkSession
    save = f"{store}/saves/{uuid.uuid4().hex}"
    status, accepted, invalid = load_documents(docs, stored_tables(spark, store))
    status.write.parquet(f"{save}/status")
    invalid.write.parquet(f"{save}/invalid")
    rows = document_summary(accepted).select("table_name", "body", "title", "description", "n_rows")
    (
        rows.repartitionByRange("table_name")
        .sortWithinPartitions("table_name")
        .write.option("parquet.bloom.filter.enabled#table_name", "true")
        .parquet(f"{store}/tables/save={uuid.uuid4().hex}")
    )
    return spark.read.parquet(f"{save}/status"), spark.read.parquet(f"{save}/invalid")


def read_tables(spark: SparkSession, store: str, names: DataFrame) -> DataFrame:
    """One row for each distinct ``names.table_name``: ``found``, title, description, number of rows and body.

    Names match exactly.  Those not stored have ``found`` false and nulls.
    """
    wanted = names.select("table_name").distinct()
    stored = stored_tables(spark, store).withColumn("found", F.lit(True))
    return wanted.join(stored, "table_name", "left").select(
        "table_name", F.coalesce("found", F.lit(False)).alias("found"), "title", "description", "n_rows", "body"
    )
