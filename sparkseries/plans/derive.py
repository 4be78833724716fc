"""Datasets derived from others: new series for the members, saved with their parents and metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkseries.operators import metadata as md
from sparkseries.operators import points as pt
from sparkseries.operators.common import index_within
from sparkseries.sources.tables import read_table
from sparkseries.sources.workspace import new_run_dir, write_table

HOURLY = "_hourly"


def derive_hourly_datasets(spark: SparkSession, root: str, suffix: str = HOURLY) -> DataFrame:
    """Turn every dataset into a twin of hourly means, named like it with ``suffix``.

    Each registered member is derived once, however many datasets list it.  The new
    tables of the run hold the registry, metadata, datasets and members after
    the change, the derived points (to be added to the stored ones; new series have
    none yet), and ``rejected``: series and dataset names that are taken already.
    Hours without a value other than NaN have no point.  Returns the derived
    points with the ids of their series and its parent.
    """
    run = new_run_dir(spark, "derive-hourly")
    series, metadata, datasets, members = (read_table(spark, root, t) for t in ("series", "metadata", "datasets", "members"))
    members = members.join(datasets.select(F.col("name").alias("dataset")), "dataset", "left_semi")
    parents = series.join(members.select("tsuid"), "tsuid", "left_semi")
    wanted = parents.select(F.col("tsuid").alias("parent_tsuid"), F.concat("fid", F.lit(suffix)).alias("fid"))
    taken = wanted.join(series.select("fid"), "fid", "left_semi")
    # Everything below refers to these pairs: decide them once.
    derived = wanted.join(series.select("fid"), "fid", "left_anti").select(F.md5("fid").alias("tsuid"), "fid", "parent_tsuid")
    derived = write_table(derived, f"{run}/derived_series")
    no_tags = F.create_map().cast("map<string,string>")
    write_table(series.unionByName(derived.select("tsuid", "fid", F.col("fid").alias("metric"), no_tags.alias("tags"))), f"{run}/series")

    # Means are taken before the join by series, so that no task gets all points of a long one.
    means = pt.ts_downsample(read_table(spark, root, "points"), pt.HOUR_MS).select(
        F.col("tsuid").alias("parent_tsuid"), F.col("bucket_ms").alias("ts_ms"), F.col("avg_value").alias("value")
    )
    points = write_table(means.join(derived, "parent_tsuid").select("tsuid", "fid", "parent_tsuid", "ts_ms", "value"), f"{run}/points")

    pairs = derived.select(F.col("tsuid").alias("child_tsuid"), "parent_tsuid")
    write_table(md.md_upsert(md.md_inherit(metadata, pairs), pt.ts_summary(points)), f"{run}/metadata")

    twins = members.join(derived.select(F.col("tsuid").alias("child"), F.col("parent_tsuid").alias("tsuid")), "tsuid")
    twins = twins.select(F.concat("dataset", F.lit(suffix)).alias("dataset"), F.col("pos").alias("old_pos"), F.col("child").alias("tsuid"))
    names = datasets.select(F.concat("name", F.lit(suffix)).alias("name"), "description")
    names = names.join(twins.select(F.col("dataset").alias("name")), "name", "left_semi")
    new_names = names.join(datasets.select("name"), "name", "left_anti")
    write_table(datasets.unionByName(new_names), f"{run}/datasets")
    twins = twins.join(new_names.select(F.col("name").alias("dataset")), "dataset", "left_semi")
    ordered = index_within(twins, ["dataset"], ["old_pos"]).select("dataset", "pos", "tsuid")
    write_table(read_table(spark, root, "members").unionByName(ordered), f"{run}/members")

    refused = taken.select(F.lit("series").alias("kind"), F.col("fid").alias("name")).unionByName(
        names.join(datasets.select("name"), "name", "left_semi").select(F.lit("dataset").alias("kind"), "name")
    )
    write_table(refused.withColumn("reason", F.lit("conflict")), f"{run}/rejected")
    return points
