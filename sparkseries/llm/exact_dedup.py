"""Exact de-duplication through an extendible-hash index on shared files.

The directory starts with one bucket and doubles while a bucket holds more than
``bucket_bytes`` of text: each bucket is named by the shortest prefix of the key
that makes it small enough, so it is a range of keys.  One task owns a bucket.  It
receives the bucket's texts, chains those whose keys collide, tells them apart by
their bytes, and writes an entry for each text to the shared folder.  Documents
then find their entry by key and, in a chain, by digest.

A text that fills more than one part in ``HOT_PARTS`` of the table is combined
before it is sent, so its owner receives few rows of it.

Null and empty texts are equal.  Rows without an id count in their group and
are kept only if no row of it has an id.  A row repeated with the same id and
text is one document: all its copies carry the same decision.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkseries.llm.text import read_text_table
from sparkseries.sources.workspace import new_run_dir, write_table

BUCKET_BYTES = 16 << 20
# The directory has at most 2**MAX_DEPTH buckets; in very large tables they hold more than BUCKET_BYTES.
MAX_DEPTH = 16
# Fewer than this many keys can each have more than one part in HOT_PARTS of all rows.
HOT_PARTS = 10_000


def build_directory(keys: DataFrame, bucket_bytes: int, max_depth: int) -> DataFrame:
    """``cell, bucket``: the bucket of each range of keys that share their first ``max_depth`` bits.

    Every prefix is weighed at every depth, from one bucket for all keys down to
    the cells; a bucket is the shortest prefix that is small enough.
    """
    cells = keys.groupBy("cell").agg(F.sum("bytes").alias("bytes"))
    by_depth = cells.select("cell", "bytes", F.explode(F.sequence(F.lit(0), F.lit(max_depth))).alias("depth"))
    by_depth = by_depth.withColumn("prefix", F.expr(f"shiftright(cell, {max_depth} - depth)"))
    size = by_depth.groupBy("depth", "prefix").agg(F.sum("bytes").alias("size"))
    fits = (F.col("size") <= bucket_bytes) | (F.col("depth") == max_depth)
    return (
        by_depth.join(size.where(fits), ["depth", "prefix"])
        .groupBy("cell")
        .agg(F.min(F.struct("depth", "prefix")).alias("bucket"))
    )


def settle_buckets(text: DataFrame, keys: DataFrame, directory: DataFrame) -> DataFrame:
    """``key, digest, keep_id, group_size`` of every text, found by the owners of the buckets."""
    rows = keys.agg(F.sum("n")).first()[0] or 0
    hot = F.broadcast(keys.where(F.col("n") * HOT_PARTS > rows).select("key"))
    placed = text.join(F.broadcast(directory), "cell")  # at most 2**max_depth rows
    merged = [F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")]
    single = placed.select("bucket", "key", "text", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    combined = single.join(hot, "key", "left_semi").groupBy("bucket", "key", "text").agg(*merged)
    sent = single.join(hot, "key", "left_anti").unionByName(combined).repartition("bucket")
    # Each owner has all of its bucket, so this grouping, which compares whole texts, sends nothing on.
    chains = sent.groupBy("bucket", "key", "text").agg(*merged)
    return chains.select("key", F.unhex(F.sha2("text", 256)).alias("digest"), "keep_id", "group_size")


def find_exact_copies(
    docs: DataFrame,
    bucket_bytes: int = BUCKET_BYTES,
    max_depth: int = MAX_DEPTH,
    key: Column | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256, text_hash``.

    Of equal texts the one with the largest id is kept.  ``key`` is the 64-bit
    hash of column ``text``; another one may be given.
    """
    spark = docs.sparkSession
    text_hash = F.xxhash64(F.col(text_col)).alias("text_hash")
    text = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), text_hash)
    text = text.withColumn("key", F.xxhash64("text") if key is None else key)
    text = text.withColumn("cell", F.shiftrightunsigned("key", 64 - max_depth))

    keys = text.groupBy("key", "cell").agg(F.count(F.lit(1)).alias("n"), F.max(F.octet_length("text")).alias("bytes"))
    keys = write_table(keys, new_run_dir(spark, "text-keys"))
    directory = write_table(build_directory(keys, bucket_bytes, max_depth), new_run_dir(spark, "text-directory"))
    index = write_table(settle_buckets(text, keys, directory), new_run_dir(spark, "text-index"))

    rows = text.select("doc_id", "text_hash", "key", F.unhex(F.sha2("text", 256)).alias("digest"))
    found = rows.join(index, ["key", "digest"])
    return found.select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        "text_hash",
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The decision on every document of the folder."""
    return find_exact_copies(read_text_table(spark, folder, "documents"))
