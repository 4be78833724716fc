"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before kept, written as Parquet and
read again, so a lost executor never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkseries.llm.decontaminate import find_benchmark_text, is_contaminated
from sparkseries.llm.exact_dedup import find_exact_copies
from sparkseries.llm.language_id import UNDETERMINED, has_letters, language, learn_prototypes
from sparkseries.llm.near_dedup import find_near_copies
from sparkseries.llm.packing import pack_documents
from sparkseries.llm.text import number_rows, read_text_table
from sparkseries.sources.workspace import new_run_dir, write_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a recognisable language: those with no letters."""
    prototypes = learn_prototypes(docs)
    if not prototypes:  # nothing is labelled, so any language may be known
        return docs.where(has_letters(F.col("text")))
    found = docs.select(F.struct("*").alias("doc"), language(F.col("text"), prototypes).alias("language"))
    return found.where(F.col("language.lang_pred") != UNDETERMINED).select("doc.*")


def keep_one_of_each(numbered: DataFrame, groups: DataFrame, largest: bool) -> DataFrame:
    """One document of each group in ``groups(row, group)``: that with the largest or smallest id, null ids last."""
    ids = numbered.select("row", F.col("doc.doc_id").alias("doc_id")).join(groups, "row")
    if largest:
        best = F.max(F.struct("doc_id", "row"))  # null is less than any id
    else:
        best = F.min(F.struct(F.col("doc_id").isNull().alias("without_id"), "doc_id", "row"))
    chosen = ids.groupBy("group").agg(best.alias("best")).select("best.row")
    return numbered.join(chosen, "row", "left_semi").select("doc.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text: the one with the largest id, and only one row if ids repeat or are null."""
    numbered = number_rows(docs)
    found = find_exact_copies(numbered.select("row", "doc.text"), id_col="row")
    groups = found.select(F.col("doc_id").alias("row"), F.col("keep_id").alias("group"))
    return keep_one_of_each(numbered, groups, largest=True)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles: the one with the smallest id."""
    numbered = number_rows(docs)
    found = find_near_copies(numbered.select("row", "doc.text"), id_col="row")
    groups = found.select(F.col("doc_id").alias("row"), F.col("component_id").alias("group"))
    return keep_one_of_each(numbered, groups, largest=False)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text."""
    rows = docs.select(F.struct("*").alias("doc"), "text")
    found = find_benchmark_text(rows, read_text_table(spark, folder, "benchmark"))
    return found.where(~is_contaminated()).select("doc.*")


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the token pieces of all documents in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark text", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Packed sequences of the folder's documents."""
    docs = read_text_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, folder), new_run_dir(spark, name.replace(" ", "-")))
    return docs
