"""Physical plan checks: pushed filters, pruned columns, and no Python outside user functions."""

import contextlib
import io
import os

import pytest

from sparkseries.operators.apply import SLICE_SCHEMA, op_apply_pandas, slice_stats
from sparkseries.plans import reads
from sparkseries.sources.tables import read_table


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def root(data_root):
    return os.path.join(data_root, "sf0.001")


def test_range_bounds_reach_the_scan(spark, root):
    plan = plan_text(reads.fetch_metric_range(spark, root))
    assert "GreaterThanOrEqual(ts_ms,1688169600000)" in plan
    assert "LessThanOrEqual(ts_ms,1690847999999)" in plan


def test_metric_filter_reaches_the_registry_scan(spark, root):
    plan = plan_text(reads.points_of_metric(spark, root))
    assert "EqualTo(metric,VIB_AXIAL)" in plan


def test_scans_read_only_needed_columns(spark, root):
    plan = plan_text(reads.count_points_yearly(spark, root))
    assert "ReadSchema: struct<tsuid:string,ts_ms:bigint>" in plan


@pytest.mark.parametrize(
    "job",
    [
        reads.series_slopes,
        reads.series_arrays,
        reads.downsample_hourly,
        reads.value_quantiles,
        reads.metadata_search_summary,
        reads.fetch_stored_bounds,
        reads.dataset_yearly_counts,
        reads.flatten_documents,
        reads.lookup_metadata,
    ],
)
def test_no_python_evaluation(spark, root, job):
    plan = plan_text(job(spark, root))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_user_functions_run_in_arrow_batches(spark, root):
    plan = plan_text(op_apply_pandas(read_table(spark, root, "points"), slice_stats, SLICE_SCHEMA, None))
    assert "FlatMapGroupsInPandas" in plan and "BatchEvalPython" not in plan


def test_document_framing_shuffles_only_to_choose_documents(spark, root):
    from sparkseries.operators import documents as docs

    accepted = docs.accepted_documents(read_table(spark, root, "table_docs"))
    for df in [docs.frame_documents(accepted), docs.extract_documents(accepted, "flight_id")[0]]:
        plan = plan_text(df)
        # One exchange on the table name chooses the documents; framing adds none.
        assert plan.count("Arguments: hashpartitioning(table_name") == 1
        assert plan.count("Exchange (") == 1
