"""Datasets: named, ordered groups of series.

``datasets(name, description)`` holds one row per dataset and
``members(dataset, pos, tsuid)`` its ordered members; a series may be listed
in several datasets and twice in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkseries.functions.checks import name_reason
from sparkseries.operators.common import index_within


def ds_sizes(members: DataFrame) -> DataFrame:
    """Member rows per dataset, repeats counted."""
    return members.groupBy("dataset").agg(F.count(F.lit(1)).alias("size"))


def ds_list(datasets: DataFrame, members: DataFrame) -> DataFrame:
    """Name, description and true size of every dataset (0 without members)."""
    sizes = ds_sizes(members).withColumnRenamed("dataset", "name")
    return datasets.join(sizes, "name", "left").select(
        "name", "description", F.coalesce("size", F.lit(0)).cast("bigint").alias("size")
    )


def ds_read(datasets: DataFrame, members: DataFrame, series: DataFrame) -> DataFrame:
    """Members of known datasets with the dataset description and each member's fid."""
    known = members.join(datasets.withColumnRenamed("name", "dataset"), "dataset")
    return known.join(series.select("tsuid", "fid"), "tsuid", "left").select(
        "dataset", "description", "pos", "tsuid", "fid"
    )


def largest_datasets(members: DataFrame, k: int) -> DataFrame:
    """The ``k`` datasets with most member rows, ties to the smallest name, with their rank."""
    top = ds_sizes(members).orderBy(F.desc("size"), F.asc("dataset")).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("size"), F.asc("dataset"))))


def ds_judge(datasets: DataFrame, proposals: DataFrame, proposed_members: DataFrame) -> DataFrame:
    """Decide each proposal: one row per proposed name with status, size and description.

    ``proposals`` holds (name, description) and ``proposed_members`` (name,
    pos, tsuid).  A proposal is ``invalid`` with a bad name, no members or a
    member without an id, and a ``conflict`` when its name is taken or
    proposed twice; ``size`` is the member count of created ones, else 0.
    """
    sizes = proposed_members.groupBy("name").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("tsuid").isNull()).alias("n_null")
    )
    props = proposals.groupBy("name").agg(F.count(F.lit(1)).alias("times"), F.first("description").alias("description"))
    taken = datasets.select("name", F.lit(True).alias("taken"))
    judged = props.join(sizes, "name", "left").join(taken, "name", "left")
    status = (
        F.when(
            name_reason("name").isNotNull() | (F.coalesce("n", F.lit(0)) == 0) | (F.col("n_null") > 0),
            F.lit("invalid"),
        )
        .when(F.coalesce("taken", F.lit(False)) | (F.col("times") > 1), F.lit("conflict"))
        .otherwise(F.lit("created"))
    )
    judged = judged.withColumn("status", status)
    return judged.select(
        "name",
        "status",
        F.when(F.col("status") == "created", F.col("n")).otherwise(0).cast("bigint").alias("size"),
        "description",
    )


def ds_add_created(
    datasets: DataFrame, members: DataFrame, judged: DataFrame, proposed_members: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Append the proposals ``ds_judge`` created to the dataset and member tables."""
    created = judged.where(F.col("status") == "created").select("name", "description")
    new_members = proposed_members.join(created.select("name"), "name", "left_semi").select(
        F.col("name").alias("dataset"), F.col("pos").cast("bigint").alias("pos"), "tsuid"
    )
    return datasets.unionByName(created), members.unionByName(new_members)


def ds_create(
    datasets: DataFrame, members: DataFrame, proposals: DataFrame, proposed_members: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Create datasets from proposals (see ``ds_judge``).

    Returns ``(status, datasets_after, members_after)`` where status has one
    row per proposed name with the size of created ones.
    """
    judged = ds_judge(datasets, proposals, proposed_members)
    ds_after, mem_after = ds_add_created(datasets, members, judged, proposed_members)
    return judged.select("name", "status", "size"), ds_after, mem_after


def ds_delete(
    datasets: DataFrame, members: DataFrame, names: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Remove datasets and their memberships, keeping their series.

    Returns ``(datasets_after, members_after, not_found)``.
    """
    gone = names.select("name").distinct()
    not_found = gone.join(datasets.select("name"), "name", "left_anti").withColumn("reason", F.lit("not_found"))
    ds_after = datasets.join(gone, "name", "left_anti")
    mem_after = members.join(gone.withColumnRenamed("name", "dataset"), "dataset", "left_anti")
    return ds_after, mem_after, not_found


def ds_with_members(datasets: DataFrame, members: DataFrame) -> DataFrame:
    """One row per dataset and position; a dataset without members gives one null row."""
    return datasets.withColumnRenamed("name", "dataset").join(members, "dataset", "left").select(
        "dataset", "description", "pos", "tsuid"
    )


def ds_concat(members: DataFrame, left: str, right: str) -> DataFrame:
    """Unnamed concatenation: left members, then right members shifted by the left size."""
    lm = members.where(F.col("dataset") == F.lit(left))
    rm = members.where(F.col("dataset") == F.lit(right))
    left_size = ds_sizes(lm).select(F.lit(right).alias("dataset"), F.col("size").alias("left_size"))
    shifted = rm.join(F.broadcast(left_size), "dataset", "left").select(
        (F.col("pos") + F.coalesce("left_size", F.lit(0))).alias("pos"), "tsuid"
    )
    desc = F.lit(f"Concatenation of {left} and {right}")
    return lm.select("pos", "tsuid").unionByName(shifted).withColumn("description", desc)


def ds_add_ts(members: DataFrame, additions: DataFrame) -> DataFrame:
    """Append ids to datasets in the caller's order, without saving.

    ``additions`` holds (dataset, tsuid, ord); each dataset's new members get
    positions after its current size, in ``ord`` order.  Ids already present
    are appended again.
    """
    sizes = ds_sizes(members)
    numbered = index_within(additions.select("dataset", "tsuid", "ord"), ["dataset"], ["ord", "tsuid"], "k")
    appended = numbered.join(sizes, "dataset", "left").select(
        "dataset", (F.coalesce("size", F.lit(0)) + F.col("k")).cast("bigint").alias("pos"), "tsuid"
    )
    return members.select("dataset", "pos", "tsuid").unionByName(appended)
