"""Partial and strict imports, derived datasets and the reports on stored series, on small made-up rows."""

import glob
import hashlib
import os

import pytest
from pyspark.sql import functions as F
from sparkseries.operators import metadata as md
from sparkseries.operators import points as pt
from sparkseries.operators.common import find_long_keys, join_in_parts
from sparkseries.plans import changes, derive
from sparkseries.sources.tables import POINT_BATCH, SCHEMAS, read_table
from sparkseries.sources.workspace import new_run_dir, shared_root

HOUR = 3_600_000
NAN = float("nan")


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def md5(text):
    return hashlib.md5(text.encode()).hexdigest()


def make_store(spark, **tables):
    """Folder of a small store; tables not given are empty."""
    root = new_run_dir(spark, "test-store")
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(tables.get(name, []), schema).write.parquet(f"{root}/{name}.parquet")
    return root


def latest_run(spark, job):
    return max(glob.glob(f"{shared_root(spark).removeprefix('file:')}/sparkseries/{job}-*"), key=os.path.getmtime)


@pytest.mark.parametrize("slice_rows", [2, 1_000_000])
def test_gaps(spark, slice_rows):
    times = {
        "plain": [0, 10, 20, 50, 60],
        "tie": [0, 5, 10, 17, 24, 60],
        "edge": [*range(0, 80, 10), *range(100, 180, 10), 200],
        "even": [1, 2, 3],
        "once": [7, 7],
    }
    points = spark.createDataFrame([(s, t, NAN) for s, ts in times.items() for t in ts + ts[:1]], "tsuid string, ts_ms long, value double")
    assert rows_of(pt.ts_gaps(points, slice_rows)) == [
        ("edge", 70, 100, 10, 2), ("edge", 170, 200, 10, 2), ("plain", 20, 50, 10, 2), ("tie", 24, 60, 5, 6)
    ]


def test_no_summary_is_stale_after_a_rebuild(spark, data_root):
    root = os.path.join(data_root, "odd")
    series, points = read_table(spark, root, "series"), read_table(spark, root, "points")
    assert pt.stale_summaries(series, read_table(spark, root, "metadata"), points).count() > 0
    assert pt.stale_summaries(series, changes.rebuild_series_summaries(spark, root), points).count() == 0


def test_missed_points_are_counted(spark):
    series = spark.createDataFrame([("a",), ("b",), ("c",)], "tsuid string")
    points = spark.createDataFrame([(s, t, 1.0) for s in "abx" for t in (1, 5, 5, 9)], "tsuid string, ts_ms long, value double")
    entries = [("a", pt.START_NAME, " 5 ", "string"), ("a", pt.END_NAME, "8", "date"), ("a", pt.COUNT_NAME, "3", "number"), ("b", pt.END_NAME, "9.0", "date")]
    metadata = spark.createDataFrame(entries, "tsuid string, name string, value string, dtype string")
    assert [tuple(r) for r in pt.stale_summaries(series, metadata, points).orderBy("tsuid").collect()] == [
        ("a", 5, 8, 3, 1, 9, 3, 2), ("b", None, None, None, 1, 9, 3, 3)
    ]


def test_one_bad_line_refuses_the_whole_series(spark):
    stored = [("a", "unit", "m", "string"), ("b", "unit", "m", "string")]
    lines = [
        (1, "a", "unit", "km", None), (2, "a", "mass", "", "number"), (3, "a", "mass", "5", "number"),
        (4, "b", "unit", "km", "number"), (5, "b", "mass", "5", None), (6, "b", "mass", " 6", "number"),
        (7, None, "unit", "x", None), (8, "A", "unit", "x", "String"),
    ]
    metadata = spark.createDataFrame(stored, "tsuid string, name string, value string, dtype string")
    requests = spark.createDataFrame(lines, SCHEMAS["md_import"])
    after, rejected = md.md_import_strict(metadata, requests)
    assert rows_of(after) == [("a", "unit", "m", "string"), ("b", "mass", " 6", "number"), ("b", "unit", "km", "string")]
    assert rows_of(rejected.select("line", "reason")) == [
        (1, "series_refused"), (2, "empty_value"), (3, "series_refused"), (7, "empty_tsuid"), (8, "bad_dtype")
    ]
    assert rows_of(md.md_import_strict(after, requests)[0]) == rows_of(after)


def test_partial_import_leaves_old_summaries(spark):
    batch = [
        ("old_one", 50, 1.0, 1, None, None, "parent_b", None), ("old_one", 50, 1.0, 2, None, None, "parent_a", None),
        ("new_one", 7, NAN, 3, None, None, None, None), ("new_one", 9, 2.0, 4, None, None, None, None), ("x", 1, 1.0, 5, None, None, None, None),
    ]
    metadata = [
        ("o", pt.COUNT_NAME, "1", "number"), ("o", "unit", "m", "number"),
        ("pa", "unit", "km", "string"), ("pa", "sys_start_date", "3", "date"), ("pb", "unit", "cm", "string"),
    ]
    root = make_store(
        spark,
        point_batch=batch,
        series=[("o", "old_one", "m", {}), ("pa", "parent_a", "m", {}), ("pb", "parent_b", "m", {})],
        points=[("o", 1, 1.0), (md5("new_one"), 3, 1.0)],
        metadata=metadata,
    )
    new = md5("new_one")
    got = rows_of(changes.partial_import_points(spark, root))
    assert got == sorted(
        [m for m in metadata if m[:2] != ("o", "unit")]
        + [("o", "unit", "km", "number"), (new, pt.START_NAME, "3", "date"), (new, pt.END_NAME, "9", "date"), (new, pt.COUNT_NAME, "3", "number")]
    )
    run = latest_run(spark, "partial-import")
    assert rows_of(spark.read.parquet(f"{run}/rejected").select("fid", "reason")) == [("x", "too_short")]
    assert spark.read.parquet(f"{run}/points").count() == 5 and spark.read.parquet(f"{run}/series").count() == 4


def test_a_batch_is_counted_and_joined_with_series_once(spark, monkeypatch):
    """Made-up names: known once, known under two ids, and new with and without a metric and tags."""
    joins = []
    monkeypatch.setattr(changes, "join_in_parts", lambda *args: joins.append(args) or join_in_parts(*args))
    rows = [("one", "x", {"k": "x"}), ("two", None, None), ("new_one", "m1", {"k": "1"}), ("new_one", "m2", {}), ("new_two", None, None), ("n", None, None)]
    batch = spark.createDataFrame([(fid, 5, 1.0, i, m, t, None, None) for i, (fid, m, t) in enumerate(rows)], SCHEMAS["point_batch"])
    series = [("a", "one", "m", {}), ("b", "two", "m", {}), ("c", "two", "m", {})]
    accepted, after, points = changes.save_points(spark, make_store(spark, series=series), batch, new_run_dir(spark, "test-save"))
    assert len(joins) == 1
    one, two = md5("new_one"), md5("new_two")
    assert rows_of(accepted.select("fid", "tsuid", "seq")) == [("new_one", one, 2), ("new_one", one, 3), ("new_two", two, 4), ("one", "a", 0), ("two", "b", 1), ("two", "c", 1)]
    assert sorted(map(tuple, after.collect()), key=str) == sorted([*series, (one, "new_one", "m2", {"k": "1"}), (two, "new_two", "new_two", {})], key=str)
    assert {r.tsuid for r in points.collect()} == {"a", "b", "c", one, two}


def test_keys_and_rows_are_counted_in_one_pass(spark):
    seen = spark.sparkContext.accumulator(0)
    rows = spark.sparkContext.parallelize([("a",)] * 5 + [(None,)] * 2 + [("b",)], 2).map(lambda r: seen.add(1) or r)
    long_keys, nb_rows = find_long_keys(spark.createDataFrame(rows, "fid string"), "fid", 2)
    assert (rows_of(long_keys), nb_rows, seen.value) == ([("a", 5)], 8, 8)
    assert find_long_keys(spark.createDataFrame([], "fid string"), "fid", 2)[1] == 0


def test_inherited_entries_of_a_saved_batch(spark):
    """A made-up derived series takes its parent's entries as stored, never the summary."""
    metadata = [("p", "unit", "km", "number"), ("p", "none", "x", None), ("p", pt.COUNT_NAME, "9", "number"), ("c", "unit", "m", None)]
    root = make_store(
        spark,
        series=[("p", "parent", "m", {}), ("c", "child", "m", {})],
        point_batch=[("child", 5, 1.0, 1, None, None, "parent", None)],
        metadata=metadata,
    )
    changes.ingest_point_batch(spark, root)
    after = {(r.tsuid, r.name): (r.value, r.dtype) for r in spark.read.parquet(f"{latest_run(spark, 'ingest')}/metadata").collect()}
    assert after == {
        ("p", "unit"): ("km", "number"), ("p", "none"): ("x", "string"), ("p", pt.COUNT_NAME): ("9", "number"),
        ("c", "unit"): ("km", "string"), ("c", "none"): ("x", "string"),
        ("c", pt.START_NAME): ("5", "date"), ("c", pt.END_NAME): ("5", "date"), ("c", pt.COUNT_NAME): ("1", "number"),
    }


def test_hourly_datasets(spark):
    series = [("a", "alpha", "m", {}), ("b", "beta", "m", {}), ("c", "gamma", "m", {}), ("d", "gamma_hourly", "m", {})]
    root = make_store(
        spark,
        series=series,
        datasets=[("first", "one"), ("second", None), ("second_hourly", None), ("none", None)],
        members=[
            *[("first", i, t) for i, t in enumerate(["b", "ghost", "a", "c", "b"])], ("second", 0, "a"), ("gone", 0, "d"), ("none", 0, "c")
        ],
        points=[("a", 5, 1.0), ("a", 5, 1.0), ("a", 6, 4.0), ("a", 7, NAN), ("a", HOUR, NAN), ("a", 2 * HOUR, 3.0), ("c", 1, 1.0)],
        metadata=[("a", "unit", "m", "string"), ("a", "funcIdX", "m", "string"), ("b", "unit", "km", "string")],
    )
    a, b = md5("alpha_hourly"), md5("beta_hourly")
    got = rows_of(derive.derive_hourly_datasets(spark, root))
    assert got == [(a, "alpha_hourly", "a", 0, 2.5), (a, "alpha_hourly", "a", 2 * HOUR, 3.0)]
    run = latest_run(spark, "derive-hourly")
    table = lambda name: spark.read.parquet(f"{run}/{name}")
    assert rows_of(table("members").where("dataset = 'first_hourly'")) == [("first_hourly", 0, b), ("first_hourly", 1, a), ("first_hourly", 2, b)]
    assert rows_of(table("datasets").where("name LIKE '%hourly'").select("name")) == [("first_hourly",), ("second_hourly",)]
    assert rows_of(table("rejected").select("kind", "name")) == [("dataset", "second_hourly"), ("series", "gamma_hourly")]
    entries = table("metadata").where(F.col("tsuid").isin(a, b)).select("tsuid", "name", "value")
    assert rows_of(entries) == sorted(
        [(a, "unit", "m"), (a, pt.START_NAME, "0"), (a, pt.END_NAME, str(2 * HOUR)), (a, pt.COUNT_NAME, "2"), (b, "unit", "km")]
    )
    assert table("series").count() == 6


def test_metadata_lookups(spark):
    metadata = [("a", "unit", "m", "string"), ("a", "Unit", "3", "number"), ("b", "unit", "km", "string")]
    metadata = spark.createDataFrame(metadata, "tsuid string, name string, value string, dtype string")
    ids = spark.createDataFrame([("a",), ("c",), ("a",)], "tsuid string")
    assert {r.tsuid: r.entries for r in md.md_lookup(metadata, ids).collect()} == {"a": {"unit": "m", "Unit": "3"}, "c": {}}
    typed = {r.tsuid: ({k: tuple(v) for k, v in r.entries.items()}, r.nb_entries) for r in md.md_lookup_typed(metadata, ids).collect()}
    assert typed == {"a": ({"unit": ("m", "string"), "Unit": ("3", "number")}, 2), "c": ({}, 0)}
