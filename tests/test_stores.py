"""The lasting stores: points by day and tables by name."""

import json
import os

import pytest
from pyspark.sql import functions as F

from sparkseries.plans import stores
from sparkseries.sources.day_store import merge_days, read_days, start_day_store
from sparkseries.sources.table_store import read_tables, save_tables, stored_tables
from sparkseries.sources.tables import read_table
from sparkseries.sources.workspace import new_run_dir
from test_plans import plan_text

DAY = 86_400_000
POINTS = "tsuid string, ts_ms bigint, value double"
NAN = float("nan")


def files_below(folder):
    return {
        os.path.join(at, f): os.stat(os.path.join(at, f)).st_mtime_ns
        for at, _, names in os.walk(folder.removeprefix("file:"))
        for f in names
    }


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def day_store(spark):
    """Days 0, 1 and 3, with repeats on days 0 and 1."""
    store = new_run_dir(spark, "test-days")
    points = [("a", 5, 1.0), ("a", 5, 2.0), ("a", DAY, 3.0), ("a", DAY, 4.0), ("b", DAY + 7, 5.0), ("a", 3 * DAY, 6.0)]
    start_day_store(spark.createDataFrame(points, POINTS), store)
    return store


def test_merge_renews_only_touched_days(spark, day_store):
    before = files_below(day_store)
    batch = spark.createDataFrame(
        [("b", DAY + 7, 9.0, 1), ("b", DAY + 7, 8.0, 2), ("c", DAY + 1, NAN, 1), ("a", 2 * DAY, 1.5, 1)],
        POINTS + ", seq bigint",
    )
    first = merge_days(spark, day_store, batch)
    assert rows_of(first.select("day", "tsuid", "value", F.coalesce("change", F.lit(""))).where("tsuid <> 'c'")) == [
        (1, "a", 4.0, ""), (1, "b", 8.0, "replaced"), (2, "a", 1.5, "added")
    ]
    after = files_below(day_store)
    assert all(after[f] == t for f, t in before.items())
    # Untouched days keep their rows, repeats included.
    assert rows_of(read_days(spark, day_store, None, DAY - 1)) == [("a", 5, 1.0), ("a", 5, 2.0)]
    assert rows_of(read_days(spark, day_store, 2 * DAY)) == [("a", 2 * DAY, 1.5), ("a", 3 * DAY, 6.0)]
    again = merge_days(spark, day_store, batch)
    assert again.where("change = 'added'").count() == 0 and again.count() == first.count() == 4
    assert read_days(spark, day_store).count() == 7


def test_days_outside_the_range_are_pruned(spark, day_store):
    plan = plan_text(read_days(spark, day_store, DAY + 3, DAY + 9))
    assert "PartitionFilters: [isnotnull(day" in plan and "GreaterThanOrEqual(ts_ms,86400003)" in plan
    assert "day=3" not in plan and "day=0" not in plan


def test_failed_save_is_not_seen(spark, day_store):
    before = read_days(spark, day_store).count()
    batch = spark.createDataFrame([("a", 9 * DAY, 1.0, 1)], POINTS + ", seq bigint")
    broken = batch.withColumn("value", F.when(F.col("ts_ms") > 0, F.raise_error(F.lit("lost"))).cast("double"))
    with pytest.raises(Exception, match="lost"):
        merge_days(spark, day_store, broken)
    assert read_days(spark, day_store).count() == before


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def test_tables_are_read_back_whole(spark, odd):
    submitted = {}
    for r in read_table(spark, odd, "table_docs").collect():
        submitted.setdefault(r.table_name, set()).add(r.body)
    got = {r.table_name: r for r in stores.read_stored_tables(spark, odd).collect()}
    assert set(got) == {*submitted, "no_such_table"} and not got["no_such_table"].found
    found = [r for r in got.values() if r.found]
    assert 0 < len(found) < len(got)
    for r in found:
        body = json.loads(r.body)
        assert body in [json.loads(b) for b in submitted[r.table_name] if b.endswith("}")]
        desc = body.get("table_desc") or {}
        assert (r.title, r.description, r.n_rows) == (desc.get("title"), desc.get("desc"), len(body["content"]["cells"]))
    assert all(r[2:] == (None,) * 4 for r in got.values() if not r.found)


def test_stored_names_are_refused(spark):
    store = new_run_dir(spark, "test-tables")
    body = lambda x: json.dumps({"content": {"cells": [[x, "1", None], [x]]}})
    docs = lambda *rows: spark.createDataFrame(rows, "table_name string, body string")
    status, _ = save_tables(docs(("one", body(1)), ("one", body(1)), ("two", body(1)), ("two", body(2)), ("bad", "{")), store)
    assert rows_of(status.select("table_name", "status")) == [("bad", "invalid"), ("one", "stored"), ("two", "conflict")]
    before = files_below(f"{store}/tables")
    status, invalid = save_tables(docs(("one", body(9)), ("One ", body(3)), ("bad", "[]")), store)
    assert rows_of(status.select("table_name", "status")) == [("One ", "stored"), ("bad", "invalid"), ("one", "conflict")]
    assert rows_of(invalid.select("table_name", "reason")) == [("bad", "wrong_type")]
    got = rows_of(read_tables(spark, store, docs(("one", None), ("One ", None), ("ONE", None), ("one", None))).select("table_name", "found", "body"))
    assert got == [("ONE", False, None), ("One ", True, body(3)), ("one", True, body(1))]
    after = files_below(f"{store}/tables")
    assert all(after[f] == t for f, t in before.items()) and stored_tables(spark, store).count() == 2
