"""Small hand-built cases: documented examples and the decisions on unclear behaviour."""

import hashlib
import json
import os

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F
from sparkseries.operators import datasets as ds
from sparkseries.operators import documents as docs
from sparkseries.operators import metadata as md
from sparkseries.operators import points as pt
from sparkseries.operators import series as sr
from sparkseries.operators import validate as val
from sparkseries.operators.common import InvalidArgumentError, NotFoundError, index_within, merge_points

T = 1_000_000_000_000
POINTS = "tsuid string, ts_ms bigint, value double"
MD = "tsuid string, name string, value string, dtype string"


def pts(spark, rows):
    return spark.createDataFrame(rows, POINTS)


def specs(spark, rows):
    return spark.createDataFrame(
        [(i, "GEN_TS", *r) for i, r in enumerate(rows)],
        "spec_id bigint, fid string, sd bigint, ed bigint, nb_points bigint, period bigint",
    )


def test_summary_uses_min_max_and_distinct_count(spark):
    got = pt.ts_summary(pts(spark, [("a", 30, 1.0), ("a", 10, 2.0), ("a", 20, 3.0), ("a", 20, 4.0)]))
    assert {(r.name, r.value, r.dtype) for r in got.collect()} == {
        ("sys_start_date", "10", "date"),
        ("sys_end_date", "30", "date"),
        ("qual_nb_points", "3", "number"),
    }


@pytest.mark.parametrize("sd,ed,n", [(10, 20, 3), (10, 10, 1), (12, 19, 0), (11, None, 2)])
def test_fetch_range_is_closed(spark, sd, ed, n):
    p = pts(spark, [("a", 10, 1.0), ("a", 11, 1.0), ("a", 20, 1.0), ("a", 20, 1.0), ("b", 10, 1.0)])
    ids = spark.createDataFrame([("a",)], "tsuid string")
    assert pt.ts_fetch_range(p, ids, sd, ed).count() == n


@pytest.mark.parametrize("sd,ed", [(-1, 10), (10, 5), (10, -3)])
def test_fetch_range_refuses_bad_bounds(spark, sd, ed):
    with pytest.raises(InvalidArgumentError):
        pt.ts_fetch_range(pts(spark, []), spark.createDataFrame([], "tsuid string"), sd, ed)


def test_upsert_batch_wins_then_highest_seq(spark):
    stored = pts(spark, [("a", 10, 1.0), ("a", 30, 5.0), ("a", 30, 7.0)])
    batch = spark.createDataFrame(
        [("a", 10, 3.0, 1), ("a", 10, 2.0, 2), ("a", 20, 4.0, 3), ("a", 40, 1.0, 4), ("a", 40, float("nan"), 4)],
        "tsuid string, ts_ms bigint, value double, seq bigint",
    )
    once = merge_points(stored, batch)
    got = sorted((r.ts_ms, r.value) for r in once.collect())
    assert got[:3] == [(10, 2.0), (20, 4.0), (30, 7.0)]
    assert got[3][0] == 40 and got[3][1] != got[3][1]
    twice = merge_points(once, batch)
    assert sorted(map(str, twice.collect())) == sorted(map(str, once.collect()))


def test_upsert_keeps_stored_type(spark):
    stored = spark.createDataFrame([("s", "k", "1", "string")], MD)
    new = spark.createDataFrame([("s", "k", "2", "number"), ("s", "n", "3", None)], MD)
    got = {(r.name, r.value, r.dtype) for r in md.md_upsert(stored, new).collect()}
    assert got == {("k", "2", "string"), ("n", "3", "string")}


def test_cast_numbers_and_dates(spark):
    rows = [
        ("s", "a", "42.0", "number"),
        ("s", "b", "x", "number"),
        ("s", "c", " 4 ", "number"),
        ("s", "d", "1e1", "number"),
        ("s", "e", "1d", "number"),
        ("s", "f", "42.5", "number"),
        ("s", "g", "1564856", "date"),
        ("s", "h", "abc", "date"),
        ("s", "i", "42", "string"),
        ("s", "j", "99999999999999999999", "number"),
    ]
    got = {r.name: (r.value_double, r.value_long, r.value_date_ms) for r in md.md_cast(spark.createDataFrame(rows, MD)).collect()}
    assert got["a"] == (42.0, 42, None)
    assert got["b"] == (None, None, None)
    assert got["c"] == (4.0, 4, None)
    assert got["d"] == (10.0, 10, None)
    assert got["e"] == (None, None, None)
    assert got["f"] == (42.5, None, None)
    assert got["g"] == (None, None, 1564856)
    assert got["h"] == (None, None, None)
    assert got["i"] == (None, None, None)
    assert got["j"][1] is None


def test_edits_last_wins_and_type_is_inherited(spark):
    changes = spark.createDataFrame(
        [
            ("s", "k", "1", "number", False, 1),
            ("s", "k", None, None, True, 2),
            ("s", "k", "2", None, False, 3),
            ("s", "k", "2", None, False, 3),
            ("s", "gone", "x", None, False, 1),
            ("s", "gone", None, None, True, 2),
            ("s", "empty", "", "number", False, 1),
        ],
        "tsuid string, name string, value string, dtype string, deleted boolean, seq bigint",
    )
    actions, rejected = md.md_apply_changes(changes)
    got = {r.name: (r.action, r.value, r.dtype) for r in actions.collect()}
    assert got == {"k": ("set", "2", "number"), "gone": ("delete", None, None)}
    assert rejected.count() == 1


def test_inherit_skips_reserved_prefixes(spark):
    meta = spark.createDataFrame(
        [
            ("P", "unit", "m", "string"),
            ("P", "quality", "good", "string"),
            ("P", "funcId2", "x", "string"),
            ("P", "x_funcId", "y", "string"),
            ("P", "Qual", "z", "string"),
            ("P", "my_meta", "42", "number"),
            ("C", "unit", "ft", "complex"),
        ],
        MD,
    )
    pairs = spark.createDataFrame([("C", "P")], "child_tsuid string, parent_tsuid string")
    got = {(r.name, r.value, r.dtype) for r in md.md_inherit(meta, pairs).where("tsuid = 'C'").collect()}
    assert got == {("unit", "m", "complex"), ("x_funcId", "y", "string"), ("Qual", "z", "string"), ("my_meta", "42", "number")}


def test_find_from_meta(spark):
    meta = spark.createDataFrame(
        [
            ("A", "frequency", "1", "number"),
            ("A", "flight_phase", "8", "number"),
            ("B", "frequency", " 2.0 ", "number"),
            ("B", "flight_phase", "8", "number"),
            ("C", "frequency", "3", "number"),
            ("C", "flight_phase", "8", "number"),
            ("D", "frequency", "1", "number"),
            ("E", "frequency", "1", "string"),
            ("E", "flight_phase", "8.0", "string"),
        ],
        MD,
    )
    found = md.ts_find_from_meta(meta, {"frequency": [1, 2], "flight_phase": [8]})
    assert sorted(r.tsuid for r in found.collect()) == ["A", "B"]
    assert md.ts_find_from_meta(meta, {}).count() == 5
    assert md.ts_find_from_meta(meta, {"frequency": []}).count() == 0


def test_concat_keeps_order_and_repeats(spark):
    members = spark.createDataFrame(
        [("L", 0, "A"), ("L", 1, "B"), ("R", 0, "B"), ("R", 1, "C")], "dataset string, pos bigint, tsuid string"
    )
    got = ds.ds_concat(members, "L", "R").orderBy("pos").collect()
    assert [r.tsuid for r in got] == ["A", "B", "B", "C"]
    assert [r.pos for r in got] == [0, 1, 2, 3]
    assert got[0].description == "Concatenation of L and R"


def test_add_appends_after_current_size(spark):
    members = spark.createDataFrame([("D", i, f"T{i}") for i in range(10)], "dataset string, pos bigint, tsuid string")
    adds = spark.createDataFrame([("D", "42", "b"), ("D", "T0", "a")], "dataset string, tsuid string, ord string")
    got = ds.ds_add_ts(members, adds).where("pos >= 10").orderBy("pos").collect()
    assert [(r.pos, r.tsuid) for r in got] == [(10, "T0"), (11, "42")]


def test_create_refuses_bad_proposals(spark):
    datasets = spark.createDataFrame([("Portfolio", "")], "name string, description string")
    members = spark.createDataFrame([], "dataset string, pos bigint, tsuid string")
    props = spark.createDataFrame(
        [("Portfolio", ""), ("DS_TEST", "d"), ("no_members", ""), ("null_member", ""), ("ab", ""), ("a b c", "")],
        "name string, description string",
    )
    pm = spark.createDataFrame(
        [("Portfolio", 0, "x"), ("DS_TEST", 0, "x"), ("DS_TEST", 1, "y"), ("null_member", 0, None), ("ab", 0, "x"), ("a b c", 0, "x")],
        "name string, pos bigint, tsuid string",
    )
    status, ds_after, mem_after = ds.ds_create(datasets, members, props, pm)
    got = {r.name: (r.status, r.size) for r in status.collect()}
    assert got == {
        "Portfolio": ("conflict", 0),
        "DS_TEST": ("created", 2),
        "no_members": ("invalid", 0),
        "null_member": ("invalid", 0),
        "ab": ("invalid", 0),
        "a b c": ("invalid", 0),
    }
    assert ds_after.count() == 2 and mem_after.count() == 2


def test_count_yearly_ignores_session_zone(spark):
    p = pts(spark, [("a", 1704067199999, 1.0), ("a", 1704067200000, 1.0)])
    for zone in ("America/Los_Angeles", "Asia/Tokyo", "UTC"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        assert sorted((r.year, r.nb_points) for r in pt.ts_count_yearly(p).collect()) == [(2023, 1), (2024, 1)]
    spark.conf.unset("spark.sql.session.timeZone")


def test_import_tags_are_utc_wall_clock(spark):
    import datetime as dt

    batch = spark.createDataFrame(
        [("f1", 1, None, None, dt.datetime(2024, 1, 2, 3, 4, 5)), ("f2", 2, "M", {"k": "v"}, dt.datetime(2024, 1, 2))],
        "fid string, seq bigint, metric string, tags map<string,string>, recv_ts timestamp_ntz",
    )
    for zone in ("America/Los_Angeles", "Asia/Kolkata"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        got = {r.fid: (r.metric_out, r.tags_out) for r in sr.ts_import_tags(batch).collect()}
        assert got["f1"] == ("f1", {"import_year": "2024", "import_month_day": "01_02", "import_time": "03_04_05"})
        assert got["f2"] == ("M", {"k": "v"})
    spark.conf.unset("spark.sql.session.timeZone")


def test_extract_with_and_without_row_header(spark):
    bodies = [
        ("t1", {"headers": {"col": {"data": ["id", "a", "b"]}, "row": {"data": [None, "r1", "r2"]}}, "content": {"cells": [[1, 2], [3, 4]]}}),
        ("t2", {"headers": {"col": {"data": ["a", "b"]}}, "content": {"cells": [[1, 2], [3, 4]]}}),
        ("t3", {"headers": {"col": {"data": ["a", "b"]}}, "content": {"cells": [[1, 2], [1, 4]]}}),
    ]
    frame = docs.table_to_frame(docs.table_from_json(spark.createDataFrame([(n, json.dumps(b)) for n, b in bodies], "table_name string, body string")))
    got1, _ = docs.table_extract(frame.where("table_name = 't1'"), "id", ["b"])
    assert sorted((r.obs_id, r.value) for r in got1.collect()) == [("r1", "2"), ("r2", "4")]
    got2, bad = docs.table_extract(frame.where("table_name != 't1'"), "a", ["b"])
    assert sorted((r.table_name, r.obs_id, r.value) for r in got2.collect()) == [("t2", "1", "2"), ("t2", "3", "4")]
    assert [r.table_name for r in bad.collect()] == ["t3"]


def test_frame_short_rows_and_repeated_names(spark):
    body = {"headers": {"col": {"data": ["k", "x", "x"]}}, "content": {"cells": [["a", 1, "1"], ["b"]]}}
    frame = docs.table_to_frame(docs.table_from_json(spark.createDataFrame([("t", json.dumps(body))], "table_name string, body string")))
    got = {(r.row_idx, r.col_name): r.value for r in frame.collect()}
    assert got == {(0, "k"): '"a"', (0, "x"): '"1"', (1, "k"): '"b"', (1, "x"): None}


@pytest.mark.parametrize(
    "body,valid",
    [
        ({"table_desc": {"name": "my_table", "title": "t", "desc": "d"}, "content": {"cells": [[1, 2, 3], [4, 5, 6]]}}, True),
        ({"unknown field": {"name": "my_table", "title": "t", "desc": "d"}, "content": {"cells": [[1]]}}, False),
        ({"table_desc": {"title": "t", "desc": "d"}, "content": {"cells": [[1]]}}, False),
        ({"content": {}}, False),
        ({"headers": {"col": {"links": []}}, "content": {"cells": []}}, False),
        ({"headers": {"col": {"data": [], "default_links": {"type": "x"}}}, "content": {"cells": []}}, False),
        ({"headers": {"row": {"data": [None, "r"], "default_links": {"type": "x", "context": "y"}, "links": [None, 1]}}, "content": {"cells": [[1]]}}, True),
        ([1, 2], False),
    ],
)
def test_validate_documents(spark, body, valid):
    df = spark.createDataFrame([("t", json.dumps(body))], "table_name string, body string")
    row = docs.table_validate(df).collect()[0]
    assert row.valid is valid
    assert (row.reason is None) is valid


def test_cells_keep_their_json_text(spark):
    numbers = ["-2.0", "1.50", "1e3", "1", "1.0", "-0", "12345678901234567890.10", "1E-7"]
    others = ['"1"', "null", "true", '"a \\"-2.0\\" b"', '"\\\\"', '"é 7"', '{"k-1":[1.0,"2.0"]}']
    cells = numbers + others + ['""', "7"]
    header = ", ".join(f'"c{i}"' for i in range(len(cells)))
    body = '{"content": {"cells": [[%s], ["x" , 1.0 ]]}, "headers": {"col": {"data": [%s]}}}' % (" , ".join(cells), header)
    table = spark.createDataFrame([("t", body)], "table_name string, body string")
    flat = docs.table_from_json(table).where("part = 'content' AND row_idx = 0").orderBy("col_idx")
    assert [r.value for r in flat.collect()] == cells
    framed = docs.frame_documents(table).where("row_idx = 0").collect()
    assert {r.col_name: r.value for r in framed} == {f"c{i}": c for i, c in enumerate(cells)}
    keys = '{"content": {"cells": [[1, "a"], [1.0, 2.50], ["x", 0]]}, "headers": {"col": {"data": ["id", "v"]}}}'
    rows, repeated = docs.extract_documents(spark.createDataFrame([("t", keys)], "table_name string, body string"), "id")
    assert sorted((r.obs_id, r.value) for r in rows.collect()) == [("1", '"a"'), ("1.0", "2.50"), ("x", "0")]
    assert repeated.count() == 0


def test_long_documents_of_text_and_numbers(spark):
    row = '["%s", %s]' % ("text " * 50, "1.0, " * 400 + '"x"')
    body = '{"content": {"cells": [%s]}}' % ", ".join([row] * 400 + ['["a", "b"]'] * 20_000)
    table = spark.createDataFrame([("t", body)], "table_name string, body string")
    values = docs.table_from_json(table).groupBy("value").count().collect()
    assert {r["value"]: r["count"] for r in values if r["count"] != 400} == {"1.0": 160_000, '"a"': 20_000, '"b"': 20_000}


def test_validate_reports_unparsable(spark):
    df = spark.createDataFrame([("t", '{"content": {"cells": [[1, 2')], "table_name string, body string")
    assert docs.table_validate(df).collect()[0].reason == "unparsable"


def test_names_and_epochs(spark):
    # Made-up names covering each rule; tab is allowed, only U+0020 is refused.
    batch = spark.createDataFrame(
        [("oil_temp", 8600, 1), ("q", -7, 2), ("", None, 3), ("with space", 0, 4), ("tab\there", 5, 5), (None, 6, 6)],
        "fid string, ts_ms bigint, seq bigint",
    )
    names = {r.fid: r.reason for r in val.validate_names(batch).collect()}
    assert names == {"oil_temp": None, "q": "too_short", "": "too_short", "with space": "space", "tab\there": None, None: "missing"}
    epochs = {r.seq: r.valid for r in val.validate_epochs(batch).collect()}
    assert epochs == {1: True, 2: False, 3: False, 4: True, 5: True, 6: True}


def test_slope_example_and_bucket_edges(spark):
    p = pts(spark, [("a", 0, 1.0), ("a", 1000, 3.0), ("a", 3000, 2.0), ("a", 3000, 1.0), ("a", 9000, 2.0), ("b", 5, 1.0)])
    for rows in (1, 2, 1_000_000):
        got = sorted((r.tsuid, r.ts_ms, r.slope) for r in pt.ts_slope(p, rows).collect())
        assert got == [("a", 0, 0.002), ("a", 1000, -0.0005), ("a", 3000, 0.0)]


def test_index_within_numbers_every_row_once(spark):
    df = spark.range(0, 300_000, 1, 16).select(
        (F.col("id") % 3 == 0).cast("string").alias("g"),
        F.sha2(F.col("id").cast("string"), 256).alias("k"),
        F.repeat(F.lit("x"), 50).alias("payload"),
    )
    flat = index_within(df, [], ["k"]).orderBy("k").select("pos", F.length("payload").alias("n")).toPandas()
    assert flat["pos"].tolist() == list(range(300_000)) and (flat["n"] == 50).all()
    for _, group in index_within(df, ["g"], ["k"]).orderBy("k").select("g", "pos").toPandas().groupby("g"):
        assert group["pos"].tolist() == list(range(len(group)))


def test_search_ids_strict(spark):
    series = spark.createDataFrame([("t1", "f_3", "M", {})], "tsuid string, fid string, metric string, tags map<string,string>")
    keys = spark.createDataFrame([("nope",)], "key string")
    assert sr.ts_search_ids(series, keys).count() == 0
    with pytest.raises(NotFoundError):
        sr.ts_search_ids(series, keys, strict=True)


def test_series_key_ignores_tag_order(spark):
    rows = [("m", {"b": "2", "a": "x y"}), ("m", {"a": "x y", "b": "2"}), ("m", {}), (None, {"a": "1"})]
    got = sr.ts_series_key(spark.createDataFrame(rows, "metric string, tags map<string,string>")).collect()
    assert [(r.key_fid, r.nb_rows) for r in got] == [("m{a=x+y,b=2}", 2)]
    assert got[0].tsuid == hashlib.md5(b"m{a=x+y,b=2}").hexdigest()


def test_fetch_default_fills_only_omitted_bounds(spark):
    points = pts(spark, [("a", T + i, float(i)) for i in range(10)] + [("b", T + i, 1.0) for i in range(10)])
    metadata = spark.createDataFrame(
        [
            ("a", "sys_start_date", str(T + 2), "date"),
            ("a", "sys_end_date", str(T + 6), "date"),
            ("b", "sys_start_date", str(T + 5), "date"),
        ],
        MD,
    )
    series = spark.createDataFrame([("a",), ("b",)], "tsuid string")

    def times(df):
        return sorted((r.tsuid, r.ts_ms - T) for r in df.collect())

    assert times(pt.ts_fetch_default(points, metadata, series)) == [("a", t) for t in range(2, 7)]
    # An end bound given by the caller completes b, whose stored end is missing.
    got = times(pt.ts_fetch_default(points, metadata, series, ed=T + 7))
    assert got == [("a", t) for t in range(2, 8)] + [("b", t) for t in range(5, 8)]
    got = times(pt.ts_fetch_default(points, metadata, series, sd=T + 4))
    assert got == [("a", t) for t in range(4, 7)]
    with pytest.raises(InvalidArgumentError):
        pt.ts_fetch_default(points, metadata, series, sd=-1)


def test_table_delete_reports_missing_names(spark):
    stored = spark.createDataFrame([("t1", "{}"), ("t2", "{}")], "table_name string, body string")
    names = spark.createDataFrame([("t1",), ("t1",), ("nope",)], "table_name string")
    after, missing = docs.table_delete(stored, names)
    assert [r.table_name for r in after.collect()] == ["t2"]
    assert [(r.table_name, r.reason) for r in missing.collect()] == [("nope", "not_found")]


def uneven_series(spark):
    """Made-up points: one far outlier before a dense run, and a series of bursts."""
    late = spark.range(20_001).selectExpr("'late' AS tsuid", "if(id = 0, 0, 1000000000000 + id) AS ts_ms", "CAST(id AS double) AS value")
    bursts = spark.range(20_000).selectExpr(
        "'bursts' AS tsuid", "(id div 5000) * 10000000000 + id % 5000 AS ts_ms", "CAST(id AS double) AS value"
    )
    few = spark.range(10).selectExpr("'few' AS tsuid", "id AS ts_ms", "CAST(id AS double) AS value")
    return late.union(bursts).union(few)


def test_slices_hold_few_rows_whatever_the_times(spark):
    from sparkseries.operators.common import time_slices

    slices = time_slices(uneven_series(spark), 1000).groupBy("tsuid", "slice").agg(
        F.count("*").alias("n"), F.min("ts_ms").alias("lo"), F.max("ts_ms").alias("hi")
    )
    rows = slices.orderBy("tsuid", "slice").collect()
    assert sum(r.n for r in rows) == 40_011
    assert max(r.n for r in rows) <= 2000
    assert [r.n for r in rows if r.tsuid == "few"] == [10]
    assert all(a.hi < b.lo for a, b in zip(rows, rows[1:]) if a.tsuid == b.tsuid)


def test_user_function_sees_whole_series_unless_sliced(spark):
    from sparkseries.operators.apply import op_apply_pandas

    def size(pdf):
        return pdf.head(1)[["tsuid"]].assign(n=len(pdf))

    whole = op_apply_pandas(uneven_series(spark), size, "tsuid string, n long", None)
    assert {r.tsuid: r.n for r in whole.collect()} == {"late": 20_001, "bursts": 20_000, "few": 10}
    sliced = op_apply_pandas(uneven_series(spark), size, "tsuid string, n long", 1000).collect()
    assert sum(r.n for r in sliced) == 40_011 and max(r.n for r in sliced) <= 2000
