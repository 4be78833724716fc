"""Job applying a user's function to every series of a dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkseries.operators.common import SLICE_ROWS
from sparkseries.operators.apply import (
    SLICE_SCHEMA,
    dataset_points,
    op_apply_pandas,
    series_stats_from_slices,
    slice_stats,
)
from sparkseries.plans.reads import largest_dataset
from sparkseries.sources.tables import read_table
from sparkseries.sources.workspace import new_run_dir, write_table


def dataset_series_stats(
    spark: SparkSession, root: str, dataset: str | None = None, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Mean, standard deviation, range and span of every member series of a dataset.

    The per-slice function runs in pandas over bounded slices of each series; Spark
    combines the slices per series.  The outputs are written to the run folder.
    """
    members = read_table(spark, root, "members")
    if dataset is None:
        dataset = largest_dataset(members)
    pts = dataset_points(read_table(spark, root, "points"), members, dataset)
    run = new_run_dir(spark, "apply")
    # The combine reads the slice table twice; writing it keeps the pandas function to one run.
    slices = write_table(op_apply_pandas(pts, slice_stats, SLICE_SCHEMA, slice_rows), f"{run}/slices")
    return write_table(series_stats_from_slices(slices), f"{run}/outputs")
