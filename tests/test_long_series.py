"""Long series are spread over tasks; results stay those of a plain join."""

import json

import pytest
from pyspark.sql import functions as F

from sparkseries.operators import common
from sparkseries.operators import points as pt
from sparkseries.plans import changes


@pytest.fixture
def small_tasks(monkeypatch):
    """Let a task hold 100 rows, so that the made-up series below count as long."""
    monkeypatch.setattr(common, "TASK_ROWS", 100)


@pytest.fixture
def points(spark):
    """Made-up points: one series of 5,000 times, one of 3, each time stored twice."""
    rows = spark.range(5_003).selectExpr("if(id < 5000, 'long', 'short') AS tsuid", "id * 10 AS ts_ms", "CAST(id AS double) AS value")
    return rows.union(rows)


def rows_per_task(df):
    return [r.n for r in df.groupBy(F.spark_partition_id().alias("p")).agg(F.count(F.lit(1)).alias("n")).collect()]


def test_dealt_out_rows_grow_tasks_not_their_size(spark, small_tasks):
    rows = spark.range(20_000).selectExpr("'a' AS tsuid", "id AS ts_ms")
    tasks = rows_per_task(common.deal_out(rows, 20_000, "tsuid", "ts_ms"))
    assert sum(tasks) == 20_000 and len(tasks) == 200 and max(tasks) < 200


@pytest.mark.parametrize("how", ["inner", "left_semi", "left_anti"])
def test_join_in_parts_equals_plain_join(spark, points, small_tasks, how):
    table = spark.createDataFrame([("long", 1), ("long", 2), ("none", 3)], "tsuid string, x int")
    got = common.join_in_parts(points, table, how=how)
    want = points.join(table, "tsuid", how)
    assert got.columns == want.columns
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


@pytest.fixture
def sorted_joins(spark):
    """Joins by shuffle into separate tasks, as with tables too large to broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_a_long_series_is_joined_by_several_tasks(spark, points, small_tasks, sorted_joins):
    table = spark.createDataFrame([("long", 1)], "tsuid string, x int")
    assert max(rows_per_task(common.join_in_parts(points, table))) < 10_000


def test_fetch_gaps_and_summaries_of_long_series(spark, points, small_tasks, sorted_joins):
    series = spark.createDataFrame([("long",), ("short",)], "tsuid string")
    metadata = spark.createDataFrame(
        [("long", "sys_start_date", "10", "date"), ("long", "sys_end_date", "40000", "date")],
        "tsuid string, name string, value string, dtype string",
    )
    assert pt.ts_fetch_default(points, metadata, series).count() == 4_000
    holes = points.where("ts_ms NOT BETWEEN 1000 AND 1020")
    assert [tuple(r) for r in pt.ts_gaps(holes, 500).collect()] == [("long", 990, 1030, 10, 3)]
    after = {(r.tsuid, r.name): r.value for r in changes.upsert_summaries(metadata, points, series.limit(1)).collect()}
    assert after == {("long", "sys_start_date"): "0", ("long", "sys_end_date"): "49990", ("long", "qual_nb_points"): "5000"}


def test_merged_series_stay_whole_and_long_ones_are_spread(spark, monkeypatch, sorted_joins):
    """Made-up points: one series of 5,000 times, 1,000 of 5 times, one without an id, all stored twice."""
    monkeypatch.setattr(common, "TASK_ROWS", 1_000)
    monkeypatch.setattr(common, "WHOLE_ROWS", 100)
    name = "CASE WHEN id < 5000 THEN 'long' WHEN id < 10000 THEN concat('s', id % 1000) END AS tsuid"
    stored = spark.range(10_005).selectExpr(name, "id AS ts_ms", "CAST(id AS double) AS value")
    incoming = spark.createDataFrame([("long", 7, -1.0, 1), (None, 10_001, -1.0, 1), ("new", 1, 0.0, 1)], "tsuid string, ts_ms long, value double, seq long")
    merged = common.merge_points(stored.union(stored), incoming)
    assert merged.count() == 10_006 and merged.agg(F.sum("value")).first()[0] == sum(range(10_005)) - 7 - 10_001 - 2
    tasks = merged.select("tsuid", F.spark_partition_id().alias("p")).groupBy("tsuid").agg(F.countDistinct("p").alias("n"))
    assert {r.tsuid for r in tasks.where("n > 1").collect()} == {"long"}
    assert max(rows_per_task(merged)) < 1_000


def test_summaries_of_merged_points_need_no_shuffle_of_times(spark, points, sorted_joins):
    metadata = spark.createDataFrame([], "tsuid string, name string, value string, dtype string")
    merged = points.dropDuplicates().localCheckpoint()
    after = changes.upsert_summaries(metadata, merged, points, unique=True)
    assert "ts_ms" not in "".join(x for x in after._jdf.queryExecution().executedPlan().toString().split("\n") if "Exchange" in x)
    assert {tuple(r) for r in after.collect()} == {tuple(r) for r in changes.upsert_summaries(metadata, points, points).collect()}


def test_a_rebuild_shuffles_short_series_whole(spark, sorted_joins):
    """Made-up points of 1,000 series, stored twice: repeats are found where a series is whole."""
    rows = spark.range(10_000).selectExpr("CAST(id % 1000 AS string) AS tsuid", "id AS ts_ms")
    metadata = spark.createDataFrame([], "tsuid string, name string, value string, dtype string")
    after = changes.upsert_summaries(metadata, rows.union(rows), rows)
    assert after.where("name = 'qual_nb_points' AND value = '10'").count() == 1_000
    dealt = [x for x in after._jdf.queryExecution().executedPlan().toString().split("\n") if "REPARTITION_BY_COL" in x or "ts_ms" in x and "Exchange" in x]
    assert len(dealt) == 1 and "hashpartitioning(tsuid" in dealt[0] and "part" in dealt[0]


def test_joins_of_many_short_series_grow_tasks_not_their_size(spark, small_tasks, sorted_joins):
    rows = spark.range(20_000).selectExpr("CAST(id % 1000 AS string) AS tsuid", "id AS ts_ms")
    table = spark.range(1_000).selectExpr("CAST(id AS string) AS tsuid")
    tasks = rows_per_task(common.join_in_parts(rows, table))
    assert sum(tasks) == 20_000 and max(tasks) < 500
