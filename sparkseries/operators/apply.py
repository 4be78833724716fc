"""Running a user's function over every series of a dataset.

Two forms are supported.  A column function takes and returns a DataFrame of
points and runs as ordinary Spark expressions.  A pandas function receives
points of one series, sorted by time, and returns rows of a declared schema.
The caller chooses what it sees: the whole series, which has to fit in a
task's memory, or slices of a given number of rows, whose outputs a Spark
aggregation combines afterwards, as for ``slice_stats``.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkseries.operators.common import time_slices


def dataset_points(points: DataFrame, members: DataFrame, dataset: str) -> DataFrame:
    """Points of the distinct member series of ``dataset``."""
    ids = members.where(F.col("dataset") == F.lit(dataset)).select("tsuid").distinct()
    return points.join(ids, "tsuid", "left_semi")


def op_apply_columns(points: DataFrame, fn: Callable[..., DataFrame], **params) -> DataFrame:
    """Apply a DataFrame-to-DataFrame function with keyword parameters."""
    return points.transform(fn, **params)


def op_apply_pandas(
    points: DataFrame,
    fn: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str,
    slice_rows: int | None,
) -> DataFrame:
    """Apply ``fn`` to each series, or to each slice of about ``slice_rows`` points, sorted by time.

    Without ``slice_rows`` a series is always given whole, whatever its length.
    The group's frame has columns tsuid, ts_ms, value and slice.
    """

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        # np.lexsort sorts by its last key first: time, then value.
        order = np.lexsort((pdf["value"].to_numpy(), pdf["ts_ms"].to_numpy()))
        return fn(pdf.take(order).reset_index(drop=True))

    sliced = points.select("tsuid", "ts_ms", "value")
    sliced = sliced.withColumn("slice", F.lit(0).cast("bigint")) if slice_rows is None else time_slices(sliced, slice_rows)
    # Python work per group outweighs the group's bytes, so adaptive execution
    # would merge these shuffle partitions into a few tasks.  A repartition with
    # an explicit count keeps the groups spread; the grouping reuses it.
    parts = int(sliced.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return sliced.repartition(parts, "tsuid", "slice").groupBy("tsuid", "slice").applyInPandas(run, schema)


SLICE_SCHEMA = "tsuid string, slice bigint, n long, total double, m2 double, lo double, hi double, first_ms long, last_ms long"


def slice_stats(pdf: pd.DataFrame) -> pd.DataFrame:
    """Count, sum, squared deviations from the slice mean, extremes and time span of the non-NaN values."""
    raw = pdf["value"].to_numpy(dtype="float64")
    vals = raw[~np.isnan(raw)]
    times = pdf["ts_ms"].to_numpy()
    n = int(vals.size)
    total = float(vals.sum())
    return pd.DataFrame(
        {
            "tsuid": [pdf["tsuid"].iat[0]],
            "slice": [int(pdf["slice"].iat[0])],
            "n": [n],
            "total": [total],
            "m2": [float(np.square(vals - total / n).sum()) if n else 0.0],
            "lo": [float(vals.min()) if n else float("nan")],
            "hi": [float(vals.max()) if n else float("nan")],
            "first_ms": [int(times[0])],
            "last_ms": [int(times[-1])],
        }
    )


def series_stats_from_slices(slices: DataFrame) -> DataFrame:
    """Combine ``slice_stats`` rows into mean, standard deviation and range per series.

    Squared deviations are merged exactly: each slice adds its own plus
    ``n * (slice mean - series mean)^2``, which avoids the cancellation of
    a sum of squares minus a squared mean.  The slice table is small, so the
    second pass over it is cheap.
    """
    agg = slices.groupBy("tsuid").agg(
        F.sum("n").alias("n"),
        F.sum("total").alias("total"),
        F.min(F.when(F.col("n") > 0, F.col("lo"))).alias("min_value"),
        F.max(F.when(F.col("n") > 0, F.col("hi"))).alias("max_value"),
        F.min("first_ms").alias("first_ms"),
        F.max("last_ms").alias("last_ms"),
    )
    mean = F.col("total") / F.col("n")
    agg = agg.withColumn("mean", F.when(F.col("n") > 0, mean))
    spread = slices.where(F.col("n") > 0).join(agg.select("tsuid", F.col("mean").alias("_mean")), "tsuid")
    shift = F.col("total") / F.col("n") - F.col("_mean")
    m2 = spread.groupBy("tsuid").agg(F.sum(F.col("m2") + F.col("n") * shift * shift).alias("_m2"))
    out = agg.join(m2, "tsuid", "left")
    return out.select(
        "tsuid",
        F.col("n").alias("nb_values"),
        "mean",
        F.when(F.col("n") > 0, F.sqrt(F.greatest(F.lit(0.0), F.col("_m2") / F.col("n")))).alias("std"),
        "min_value",
        "max_value",
        "first_ms",
        "last_ms",
    )
