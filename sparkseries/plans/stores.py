"""Jobs on lasting stores: points kept by day, and table documents kept by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkseries.functions.timeconv import DAY_MS
from sparkseries.plans.changes import batch_points_of_registered
from sparkseries.sources.day_store import merge_days, start_day_store
from sparkseries.sources.table_store import read_tables, save_tables
from sparkseries.sources.tables import read_table
from sparkseries.sources.workspace import new_run_dir


def refresh_daily_store(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Merge the incoming batch into a point store kept by day, and report the days it touched.

    ``store`` names an existing day store; by default a new one is started from
    the stored points.  Only incoming points of registered series count.  Per touched
    day the report gives the points it now holds, how many of them the batch
    added and replaced, and the range of their values other than NaN.
    """
    if store is None:
        store = new_run_dir(spark, "day-store")
        start_day_store(read_table(spark, root, "points"), store)
    incoming = batch_points_of_registered(read_table(spark, root, "point_batch"), read_table(spark, root, "series"))
    number = F.when(~F.isnan("value"), F.col("value"))
    return merge_days(spark, store, incoming).groupBy("day").agg(
        F.count(F.lit(1)).alias("nb_points"),
        F.count_if(F.col("change") == "added").alias("nb_added"),
        F.count_if(F.col("change") == "replaced").alias("nb_replaced"),
        F.min(number).alias("min_value"),
        F.max(number).alias("max_value"),
    ).select((F.col("day").cast("bigint") * DAY_MS).alias("day_ms"), "nb_points", "nb_added", "nb_replaced", "min_value", "max_value")


def read_stored_tables(spark: SparkSession, root: str, names: DataFrame | None = None, store: str | None = None) -> DataFrame:
    """Tables of a document store by name, after saving the submitted documents to it.

    ``store`` names an existing store; names it holds already are not saved again.
    ``names`` defaults to every submitted name and ``no_such_table``.
    """
    docs = read_table(spark, root, "table_docs")
    store = store or new_run_dir(spark, "table-store")
    save_tables(docs, store)
    if names is None:
        names = docs.select("table_name").union(spark.createDataFrame([("no_such_table",)], "table_name string"))
    return read_tables(spark, store, names)
