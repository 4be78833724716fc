"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkseries.sources.workspace import new_run_dir, write_table


def _star(arcs: DataFrame, larger_only: bool) -> DataFrame:
    """Link each neighbour of a node to the smallest node around it."""
    least = arcs.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    linked = arcs.join(least, "u")
    if larger_only:
        return linked.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return linked.select(F.col("v").alias("u"), F.col("m").alias("v")).union(least.select("u", F.col("m").alias("v")))


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links(a, b)``; the component is its smallest node.

    Alternates two steps that each bring nodes closer to the smallest one
    they can reach, so a chain of n nodes takes about log n rounds.  Every round
    is written to the shared folder, which cuts the lineage.
    """
    spark = links.sparkSession
    arcs = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct()
    before = None
    while True:
        both = arcs.union(arcs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _star(both, True).where("u > v").distinct()
        arcs = write_table(_star(large, False).where("u > v").distinct(), new_run_dir(spark, "components"))
        state = arcs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return arcs.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        arcs.select("v", "v").distinct()
    )
