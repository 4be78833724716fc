"""Laws and brute-force checks for jobs whose output plain SQL cannot state exactly."""

import json
import math
import os
import tempfile

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import diff
from sparkseries.operators import documents as docs
from sparkseries.operators import points as pt
from sparkseries.operators.common import merge_points
from sparkseries.plans import apply, changes, reads
from sparkseries.sources.tables import read_table
from sparkseries.sources.workspace import new_run_dir
from sparkseries.streaming import change_log, ingest


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def test_table_json_round_trip(spark, odd):
    cells = reads.flatten_documents(spark, odd)
    rebuilt = docs.table_to_json(cells)
    again = docs.table_from_json(rebuilt)
    assert diff(again.collect(), cells.collect()) == ""
    assert docs.table_validate(rebuilt).where("NOT valid").count() == 0


def test_document_loading_status(spark, odd):
    status = changes.load_table_documents(spark, odd).collect()
    table_docs = read_table(spark, odd, "table_docs")
    assert len(status) == table_docs.select("table_name").distinct().count()
    valid = docs.table_validate(table_docs).where("valid")
    per_name = {r.table_name: r.n for r in valid.groupBy("table_name").agg(F.count("*").alias("n")).collect()}
    for r in status:
        n = per_name.get(r.table_name, 0)
        assert r.status == ("invalid" if n == 0 else "stored" if n == 1 else "conflict")
        assert (r.n_rows is not None) == (r.status == "stored")


def test_upsert_is_idempotent(spark, odd):
    once = changes.upsert_batch(spark, odd)
    series = read_table(spark, odd, "series")
    incoming = changes.batch_points_of_registered(read_table(spark, odd, "point_batch"), series)
    twice = merge_points(once, incoming)
    assert diff(twice.collect(), once.collect()) == ""


def test_ingest_does_not_depend_on_row_order(spark, odd):
    batch = read_table(spark, odd, "point_batch")
    shuffled = batch.repartition(13, F.rand(7))
    a = changes.save_batch(spark, odd, batch, new_run_dir(spark, "order-a"))
    b = changes.save_batch(spark, odd, shuffled, new_run_dir(spark, "order-b"))
    assert diff(a.collect(), b.collect()) == ""


def _split_batch(odd, parts):
    table = pq.read_table(os.path.join(odd, "point_batch.parquet"))
    src = tempfile.mkdtemp(prefix="batch-src-")
    n = table.num_rows
    bounds = [n * i // parts for i in range(parts + 1)]
    files = []
    for i in range(parts):
        path = os.path.join(src, f"part-{i:03d}.parquet")
        files.append((path, table.slice(bounds[i], bounds[i + 1] - bounds[i])))
    return src, files


def test_stream_ingest_survives_restart(spark, odd):
    src, files = _split_batch(odd, 4)
    run = new_run_dir(spark, "stream-restart")
    for path, part in files[:2]:
        pq.write_table(part, path)
    ingest.start_ingest_stream(ingest.batch_stream(spark, src, max_files_per_trigger=1), run).awaitTermination()
    for path, part in files[2:]:
        pq.write_table(part, path)
    ingest.start_ingest_stream(ingest.batch_stream(spark, src, max_files_per_trigger=1), run).awaitTermination()
    landed = ingest.landed_rows(spark, run)
    batch = read_table(spark, odd, "point_batch")
    accepted = batch.where(F.col("fid").isNotNull() & (F.char_length("fid") >= 3) & ~F.col("fid").contains(" ") & (F.col("ts_ms") >= 0) & F.col("value").isNotNull())
    assert landed.count() == accepted.count()
    streamed = changes.save_batch(spark, odd, landed, f"{run}/store")
    batched = changes.ingest_point_batch(spark, odd)
    assert diff(streamed.collect(), batched.collect()) == ""


def test_stream_summary_survives_restart(spark, odd):
    src, files = _split_batch(odd, 3)
    run = new_run_dir(spark, "summary-restart")
    pq.write_table(files[0][1], files[0][0])
    for q in ingest.start_summary_streams(ingest.batch_stream(spark, src), run):
        q.awaitTermination()
    for path, part in files[1:]:
        pq.write_table(part, path)
    for q in ingest.start_summary_streams(ingest.batch_stream(spark, src, max_files_per_trigger=1), run):
        q.awaitTermination()
    times = ingest.latest_rows(spark, f"{run}/times", "fid")
    recv = ingest.latest_rows(spark, f"{run}/recv", "fid")
    got = times.join(recv, "fid").select("fid", "first_ms", "last_ms", "nb_points", "last_recv")
    want = ingest.stream_series_summary(spark, odd)
    assert diff(got.collect(), want.collect()) == ""


def test_change_log_reads_stay_bounded(spark, odd):
    """Eight small batches with a restart after each: the state is one snapshot and the batches of one chapter."""
    src, files = _split_batch(odd, 8)
    run = new_run_dir(spark, "log-restart")
    for i, (path, part) in enumerate(files):
        pq.write_table(part, path)
        counts = ingest.batch_stream(spark, src).groupBy("fid").agg(F.count("*").alias("n"), F.max("seq").alias("last"))
        change_log.log_changes(counts, run, "counts", ["fid"], chapter_batches=3).awaitTermination()
        assert len(change_log.current_folders(spark, f"{run}/counts")) <= 4
    want = read_table(spark, odd, "point_batch").groupBy("fid").agg(F.count("*").alias("n"), F.max("seq").alias("last"))
    assert diff(change_log.latest_rows(spark, f"{run}/counts", "fid").collect(), want.collect()) == ""


def test_stream_history_survives_restart(spark, odd):
    src, files = _split_batch(odd, 3)
    run = new_run_dir(spark, "history-restart")
    for path, part in reversed(files):  # the latest rows arrive first
        pq.write_table(part, path)
        for q in ingest.start_history_streams(ingest.batch_stream(spark, src), run):
            q.awaitTermination()
    assert diff(ingest.read_history(spark, run).collect(), ingest.stream_summary_history(spark, odd).collect()) == ""


def test_quantiles_within_rank_bound(spark, odd):
    got = {r.metric: r for r in reads.value_quantiles(spark, odd).collect()}
    p = read_table(spark, odd, "points").dropDuplicates().join(read_table(spark, odd, "series").select("tsuid", "metric"), "tsuid")
    frame = p.where(~F.isnan("value")).toPandas()
    for metric, grp in frame.groupby("metric"):
        vals = np.sort(grp["value"].to_numpy())
        n = len(vals)
        assert got[metric].nb_points == n
        for q, v in ((0.5, got[metric].p50), (0.95, got[metric].p95)):
            exact = math.ceil(q * n)
            lo = np.searchsorted(vals, v, side="left") + 1
            hi = np.searchsorted(vals, v, side="right")
            assert lo - 0.01 * n - 1 <= exact <= hi + 0.01 * n + 1


@pytest.mark.parametrize("rows", [7, 1_000_000])
def test_arrays_are_sorted_and_complete(spark, odd, rows):
    got = {r.tsuid: [(p.ts_ms, p.value) for p in r.data] for r in pt.ts_to_arrays(read_table(spark, odd, "points"), rows).collect()}
    frame = read_table(spark, odd, "points").toPandas().drop_duplicates()
    frame["nan"] = frame["value"].isna()
    for tsuid, grp in frame.groupby("tsuid"):
        want = grp.sort_values(["ts_ms", "nan", "value"])
        got_pairs = got[tsuid]
        assert [t for t, _ in got_pairs] == want["ts_ms"].tolist()
        assert all((a == b) or (a != a and b != b) for (_, a), b in zip(got_pairs, want["value"].tolist()))


def test_export_lines(spark, odd):
    got = changes.export_points_json(spark, odd).collect()
    points = read_table(spark, odd, "points").join(read_table(spark, odd, "series"), "tsuid", "left_semi")
    assert len(got) == points.dropDuplicates().where(~F.isnan("value")).count()
    for r in got[:2000]:
        doc = json.loads(r.line)
        assert set(doc) == {"metric", "timestamp", "value", "tags"}
        assert doc["timestamp"] == r.ts_text == f"{r.ts_ms:013d}"
        assert doc["value"] == r.value and doc["metric"] == r.metric


def test_write_reports_every_row(spark, odd):
    got = {r.tsuid: (r.first_ms, r.last_ms, r.nb_written) for r in changes.write_points(spark, odd, 86_400_000).collect()}
    want = read_table(spark, odd, "points").groupBy("tsuid").agg(F.min("ts_ms"), F.max("ts_ms"), F.count("*")).collect()
    assert got == {r[0]: (r[1], r[2], r[3]) for r in want}


def test_result_save_positions_and_payloads(spark, odd):
    after = changes.save_point_counts(spark, odd, "run_new")
    new = sorted(after.where("pid = 'run_new'").collect(), key=lambda r: r.pos)
    counts = {r.tsuid: r.n for r in read_table(spark, odd, "points").groupBy("tsuid").agg(F.countDistinct("ts_ms").alias("n")).collect()}
    assert [json.loads(bytes(r.payload))["tsuid"] for r in new] == sorted(counts)
    assert all(json.loads(bytes(r.payload))["nb_points"] == counts[json.loads(bytes(r.payload))["tsuid"]] for r in new)
    assert [r.rid for r in new] == [f"run_new_{i}" for i in range(len(new))]
    existing = read_table(spark, odd, "results").select("pid").first().pid
    again = changes.save_point_counts(spark, odd, existing)
    assert again.count() == read_table(spark, odd, "results").count()


def test_user_function_stats_match_pandas(spark, odd):
    got = {r.tsuid: r for r in apply.dataset_series_stats(spark, odd, slice_rows=50).collect()}
    members = read_table(spark, odd, "members")
    top = reads.largest_dataset(members)
    ids = {r.tsuid for r in members.where(F.col("dataset") == top).collect()}
    frame = read_table(spark, odd, "points").toPandas()
    frame = frame[frame["tsuid"].isin(ids)]
    for tsuid, grp in frame.groupby("tsuid"):
        vals = grp["value"].dropna()
        r = got[tsuid]
        assert r.nb_values == len(vals)
        assert math.isclose(r.mean, vals.mean(), rel_tol=1e-9)
        assert math.isclose(r.std, vals.std(ddof=0), rel_tol=1e-6, abs_tol=1e-9)
        assert r.min_value == vals.min() and r.max_value == vals.max()


def test_extract_reports_repeated_keys(spark, odd):
    frame = reads.frame_documents(spark, odd)
    out, bad = docs.table_extract(frame, "flight_id")
    bad_names = {r.table_name for r in bad.collect()}
    keys = frame.where("col_name = 'flight_id'").groupBy("table_name", "value").count().where("count > 1")
    assert bad_names == {r.table_name for r in keys.collect()}
    assert out.where(F.col("table_name").isin(*bad_names) if bad_names else F.lit(False)).count() == 0


# Made-up table documents with odd shapes: short and empty rows, a short row
# header, repeated, numeric and null column names, links, no column header.
ODD_BODIES = [
    ("a", {"headers": {"col": {"data": ["id", "x", "x", 7, None]}, "row": {"data": [None, "r1"]}},
           "content": {"cells": [[1, "2", None], [], [3], [4, 5, 6, 7, 8]]}}),
    ("b", {"headers": {"col": {"data": ["flight_id", "v"]}}, "content": {"cells": [["f1", 1.5], ["f1", 2]]}}),
    ("c", {"headers": {"col": {"data": ["flight_id", "v", "w"]}, "row": {"data": []}},
           "content": {"cells": [["f1", {"k": 1}, [1]], ["f2"], [None, True]], "links": [[{"type": "t", "context": "c"}]]}}),
    ("d", {"content": {"cells": [[1, 2]]}}),
    ("e", {"headers": {"col": {"data": ["flight_id"]}}, "content": {"cells": [[None], [None]]}}),
]


@pytest.mark.parametrize("scale", ["made", "odd", "sf0.01"])
def test_document_framing_matches_cell_route(spark, data_root, scale):
    if scale == "made":
        rows = [(n, json.dumps(b)) for n, b in ODD_BODIES]
        accepted = docs.accepted_documents(spark.createDataFrame(rows, "table_name string, body string"))
    else:
        accepted = docs.accepted_documents(read_table(spark, os.path.join(data_root, scale), "table_docs"))
    by_cells = docs.table_to_frame(docs.table_from_json(accepted))
    assert diff(docs.frame_documents(accepted).collect(), by_cells.collect()) == ""
    for key in ["flight_id", "id"]:
        want_out, want_bad = docs.table_extract(by_cells, key)
        got_out, got_bad = docs.extract_documents(accepted, key)
        assert diff(got_out.collect(), want_out.collect()) == ""
        assert diff(got_bad.collect(), want_bad.collect()) == ""
    got_some, _ = docs.extract_documents(accepted, "flight_id", ["v"])
    want_some, _ = docs.table_extract(by_cells, "flight_id", ["v"])
    assert diff(got_some.collect(), want_some.collect()) == ""


def test_table_list_matches_parsed_documents(spark, odd):
    accepted = docs.accepted_documents(read_table(spark, odd, "table_docs"))
    want = []
    for r in accepted.collect():
        body = json.loads(r.body)
        desc = body.get("table_desc") or {}
        header = (body.get("headers") or {}).get("col")
        names = None
        if header is not None:
            names = [h if isinstance(h, str) else json.dumps(h) for h in header["data"]]
        want.append((r.table_name, desc.get("title"), desc.get("desc"), len(body["content"]["cells"]), names))
    got = [tuple(r) for r in docs.table_list(accepted).collect()]
    assert diff(got, want) == ""


def test_table_list_name_filter(spark):
    body = json.dumps({"content": {"cells": [[1]]}})
    # Made-up names, including regular-expression characters that must match literally.
    names = ["tbl_a_1", "tbl_b_1", "tbl_a_2", "x.y", "xzy"]
    stored = spark.createDataFrame([(n, body) for n in names], "table_name string, body string")

    def listed(name, strict):
        return sorted(r.table_name for r in docs.table_list(stored, name, strict).collect())

    assert listed(None, True) == sorted(names)
    assert listed("tbl_a_1", True) == ["tbl_a_1"]
    assert listed("tbl_*", True) == []
    assert listed("tbl_a_*", False) == ["tbl_a_1", "tbl_a_2"]
    assert listed("*_1", False) == ["tbl_a_1", "tbl_b_1"]
    assert listed("x.y", False) == ["x.y"]


def test_series_stats_stay_exact_for_large_offsets(spark):
    from sparkseries.operators.apply import SLICE_SCHEMA, op_apply_pandas, series_stats_from_slices, slice_stats

    # Made-up readings: a large constant level with a small spread, cut into several slices.
    vals = [1e9 + (i % 7) * 1e-3 for i in range(400)]
    rows = [("s", 1_000 * i, v) for i, v in enumerate(vals)] + [("s", 10, float("nan"))]
    points = spark.createDataFrame(rows, "tsuid string, ts_ms bigint, value double")
    r = series_stats_from_slices(op_apply_pandas(points, slice_stats, SLICE_SCHEMA, 60)).first()
    assert r.nb_values == 400
    assert math.isclose(r.mean, float(np.mean(vals)), rel_tol=1e-12)
    assert math.isclose(r.std, float(np.std(vals)), rel_tol=1e-6)
