"""Jobs that change the store: each writes new tables into a fresh run folder.

No job overwrites a table it reads.  The returned DataFrame reads the written
files back, which also cuts the lineage of the plan that produced them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkseries.functions.checks import valid_name
from sparkseries.functions.timeconv import DAY_MS
from sparkseries.operators import datasets as ds
from sparkseries.operators import documents as docs
from sparkseries.operators import metadata as md
from sparkseries.operators import points as pt
from sparkseries.operators import results as res
from sparkseries.operators import series as sr
from sparkseries.operators.common import SLICE_ROWS, count_distinct_times, deal_out_series, join_in_parts, merge_points
from sparkseries.operators.generate import ts_generate
from sparkseries.operators.jsonio import check_export, export_points, pair_lines, put_line, text_sum, ts_import_json, write_lines
from sparkseries.operators.validate import validate_points
from sparkseries.plans.reads import largest_dataset
from sparkseries.sources.tables import read_table
from sparkseries.sources.workspace import new_run_dir, write_table


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def register_batch_names(spark: SparkSession, root: str) -> DataFrame:
    """Register the new valid names of the batch; conflicts are written as rejected."""
    run = new_run_dir(spark, "register")
    after, _, rejected = sr.ts_register(_t(spark, root, "series"), _t(spark, root, "point_batch"))
    write_table(rejected, f"{run}/rejected")
    return write_table(after, f"{run}/series")


def batch_points_of_registered(batch: DataFrame, series: DataFrame) -> DataFrame:
    """Valid incoming points of registered series, mapped to their tsuid."""
    rows = batch.where((F.col("ts_ms") >= 0) & F.col("value").isNotNull())
    ids = series.select("fid", "tsuid")
    return rows.join(ids, "fid").select("tsuid", "ts_ms", "value", "seq")


def upsert_batch(spark: SparkSession, root: str) -> DataFrame:
    """Stored points merged with the incoming points of registered series."""
    series = _t(spark, root, "series")
    incoming = batch_points_of_registered(_t(spark, root, "point_batch"), series)
    return merge_points(_t(spark, root, "points"), incoming)


def write_points(spark: SparkSession, root: str, bucket_ms: int = DAY_MS) -> DataFrame:
    """Write every stored row into a new day-bucketed folder and report per series."""
    run = new_run_dir(spark, "write")
    return pt.ts_write(_t(spark, root, "points"), f"{run}/points", bucket_ms)


def _remaining_counts(series: DataFrame, points: DataFrame, metadata: DataFrame, ids: DataFrame) -> DataFrame:
    pts = count_distinct_times(points, ["tsuid"])
    mds = metadata.groupBy("tsuid").agg(F.count(F.lit(1)).alias("nb_metadata"))
    return (
        ids.join(pts, "tsuid", "left")
        .join(mds, "tsuid", "left")
        .select(
            "tsuid",
            F.coalesce("nb_points", F.lit(0)).cast("bigint").alias("nb_points"),
            F.coalesce("nb_metadata", F.lit(0)).cast("bigint").alias("nb_metadata"),
        )
    )


def delete_series(spark: SparkSession, root: str, ids: DataFrame | None = None, metric: str = "FLAP_POS") -> DataFrame:
    """Delete series with their points and metadata, refusing members of any dataset.

    ``ids`` defaults to the series of ``metric``.  Returns one row per tsuid
    left in series, points or metadata with its remaining counts.
    """
    run = new_run_dir(spark, "delete-series")
    series = _t(spark, root, "series")
    members = _t(spark, root, "members")
    if ids is None:
        ids = series.where(F.col("metric") == F.lit(metric)).select("tsuid")
    ids = ids.select("tsuid").distinct()
    refused = ids.join(members.select("tsuid"), "tsuid", "left_semi").withColumn("reason", F.lit("conflict"))
    # Three tables are filtered by the deleted ids: decide them once.
    gone = write_table(ids.join(members.select("tsuid"), "tsuid", "left_anti"), f"{run}/deleted")
    write_table(refused, f"{run}/rejected")
    new_series = write_table(series.join(gone, "tsuid", "left_anti"), f"{run}/series")
    new_points = write_table(_t(spark, root, "points").join(gone, "tsuid", "left_anti"), f"{run}/points")
    new_md = write_table(_t(spark, root, "metadata").join(gone, "tsuid", "left_anti"), f"{run}/metadata")
    all_ids = (
        new_series.select("tsuid").unionByName(new_points.select("tsuid")).unionByName(new_md.select("tsuid")).distinct()
    )
    return _remaining_counts(new_series, new_points, new_md, all_ids)


def _metadata_job(spark: SparkSession, job: str, after: DataFrame, rejected: DataFrame) -> DataFrame:
    run = new_run_dir(spark, job)
    write_table(rejected, f"{run}/rejected")
    return write_table(after, f"{run}/metadata")


def create_metadata(spark: SparkSession, root: str) -> DataFrame:
    after, rejected = md.md_create(_t(spark, root, "metadata"), _t(spark, root, "md_import"))
    return _metadata_job(spark, "md-create", after, rejected)


def update_metadata(spark: SparkSession, root: str) -> DataFrame:
    after, rejected = md.md_update(_t(spark, root, "metadata"), _t(spark, root, "md_import"))
    return _metadata_job(spark, "md-update", after, rejected)


def upsert_metadata(spark: SparkSession, root: str) -> DataFrame:
    after, rejected = md.md_import(_t(spark, root, "metadata"), _t(spark, root, "md_import"))
    return _metadata_job(spark, "md-upsert", after, rejected)


def import_metadata_file(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Bulk import: validate each line, upsert valid entries, quarantine the rest.

    ``path`` may name a CSV file with columns line, tsuid, name, value, dtype;
    by default the store's ``md_import`` table is used.
    """
    if path is None:
        lines = _t(spark, root, "md_import")
    else:
        lines = spark.read.schema("line bigint, tsuid string, name string, value string, dtype string").csv(
            path, header=True
        )
    after, rejected = md.md_import(_t(spark, root, "metadata"), lines)
    return _metadata_job(spark, "md-import", after, rejected.withColumn("status", F.lit("invalid")))


def import_metadata_strict(spark: SparkSession, root: str) -> DataFrame:
    """Bulk import that saves the lines of a series only if all of them are valid; reports every refused line."""
    after, rejected = md.md_import_strict(_t(spark, root, "metadata"), _t(spark, root, "md_import"))
    return _metadata_job(spark, "md-import-strict", after, rejected)


def delete_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Remove every key that has a delete among the pending edits."""
    keys = _t(spark, root, "md_changes").where(F.col("deleted")).select("tsuid", "name")
    after, missing = md.md_delete(_t(spark, root, "metadata"), keys)
    return _metadata_job(spark, "md-delete", after, missing)


def _parent_pairs(batch: DataFrame, series: DataFrame) -> DataFrame:
    """(child_tsuid, parent_tsuid) of the batch's derived series; unknown parents are skipped."""
    pairs = batch.where(F.col("fid").isNotNull() & F.col("parent_fid").isNotNull()).select("fid", "parent_fid").distinct()
    ids = series.select("fid", "tsuid")
    child = pairs.join(ids, "fid", "left").select(
        "parent_fid", F.coalesce("tsuid", F.md5("fid")).alias("child_tsuid")
    )
    parent = ids.select(F.col("fid").alias("parent_fid"), F.col("tsuid").alias("parent_tsuid"))
    return child.join(parent, "parent_fid").select("child_tsuid", "parent_tsuid")


def inherit_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Copy parent metadata to the derived series of the batch."""
    pairs = _parent_pairs(_t(spark, root, "point_batch"), _t(spark, root, "series"))
    after = md.md_inherit(_t(spark, root, "metadata"), pairs)
    run = new_run_dir(spark, "md-inherit")
    return write_table(after, f"{run}/metadata")


def apply_metadata_edits(spark: SparkSession, root: str) -> DataFrame:
    """Apply pending sets and deletes in sequence to stored metadata."""
    actions, rejected = md.md_apply_changes(_t(spark, root, "md_changes"))
    after = md.apply_actions(_t(spark, root, "metadata"), actions)
    return _metadata_job(spark, "md-edits", after, rejected)


def upsert_summaries(metadata: DataFrame, points: DataFrame, ids: DataFrame, unique: bool = False) -> DataFrame:
    """Metadata with start, end and count recomputed for the series in ``ids``.

    ``unique`` says that no series has a time twice in ``points``, as after a merge.
    """
    # Points are reduced to one row per series before they meet the ids: joined
    # by series first, all points of a long one would be in one task.
    times = points if unique else deal_out_series(points.select("tsuid", "ts_ms")).dropDuplicates()
    stats = pt.series_stats(times, unique=True).join(ids.select("tsuid").distinct(), "tsuid", "left_semi")
    return md.md_upsert(metadata, pt.summary_rows(stats))


def rebuild_series_summaries(spark: SparkSession, root: str) -> DataFrame:
    """Recompute the summary entries of every registered series that has points."""
    after = upsert_summaries(_t(spark, root, "metadata"), _t(spark, root, "points"), _t(spark, root, "series"))
    run = new_run_dir(spark, "summaries")
    return write_table(after, f"{run}/metadata")


def save_points(spark: SparkSession, root: str, batch: DataFrame, run: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Validate a batch of named points, register its new series and merge its points; write under ``run``.

    Rows with a bad name, a negative time or no value are quarantined.  New
    names are registered with ``tsuid = md5(fid)``.  Points merge into the
    stored ones (the batch wins; highest seq, then highest value, within it).
    Returns ``(accepted, series_after, points_after)``; accepted rows carry their ``tsuid``.
    """
    series = _t(spark, root, "series")
    checked = validate_points(batch)
    write_table(checked.where(F.col("reason").isNotNull()).withColumn("status", F.lit("invalid")), f"{run}/rejected")
    valid = checked.where(F.col("reason").isNull())
    named = join_in_parts(valid, series.select("fid", "tsuid", F.lit(True).alias("known")), "fid", "left")
    # Metric and tags are kept where a name is new: its series is made from the written rows.
    new = F.col("known").isNull()
    accepted = named.select(
        "fid",
        "parent_fid",
        "ts_ms",
        "value",
        "seq",
        F.when(new, F.md5("fid")).otherwise(F.col("tsuid")).alias("tsuid"),
        F.when(new, F.col("metric")).alias("metric"),
        F.when(new, F.col("tags")).alias("tags"),
        new.alias("new"),
    )
    accepted = write_table(accepted, f"{run}/accepted")
    created = sr.new_series_from_batch(accepted.where("new"))
    series_after = write_table(series.unionByName(created), f"{run}/series")
    accepted = accepted.drop("metric", "tags", "new")
    points_after = write_table(merge_points(_t(spark, root, "points"), accepted), f"{run}/points")
    return accepted, series_after, points_after


def save_batch(spark: SparkSession, root: str, batch: DataFrame, run: str) -> DataFrame:
    """Save a batch of named points into the store read from ``root``; write under ``run``.

    After :func:`save_points`, summaries of touched series are refreshed from all
    their points, and derived series inherit their parent's metadata.  Returns
    the stored points after the save.
    """
    accepted, series_after, points_after = save_points(spark, root, batch, run)
    metadata = _t(spark, root, "metadata")
    summarized = upsert_summaries(metadata, points_after, accepted, unique=True)
    pairs = _parent_pairs(accepted, series_after)
    # Summaries are never inherited, so parents' entries are taken from the metadata before them.
    write_table(md.md_inherit(summarized, pairs, source=metadata), f"{run}/metadata")
    return points_after


def partial_import_points(spark: SparkSession, root: str) -> DataFrame:
    """Save the incoming batch as one part of a longer import; returns the metadata after it.

    Series that were registered before keep their summaries as they are, stale
    or missing, so their older points are not read again for every part; a
    rebuild after the last part brings them up to date.  New series get theirs.
    Derived series inherit from the first of their parents by name.
    """
    run = new_run_dir(spark, "partial-import")
    series, metadata = _t(spark, root, "series"), _t(spark, root, "metadata")
    accepted, series_after, points_after = save_points(spark, root, _t(spark, root, "point_batch"), run)
    new = series_after.join(series.select("tsuid"), "tsuid", "left_anti")
    parents = series.select(F.col("fid").alias("parent_fid"), F.col("tsuid").alias("parent_tsuid"))
    derived = accepted.select(F.col("tsuid").alias("child_tsuid"), "parent_fid").distinct().join(parents, "parent_fid")
    pairs = derived.groupBy("child_tsuid").agg(F.min_by("parent_tsuid", "parent_fid").alias("parent_tsuid"))
    return write_table(upsert_summaries(md.md_inherit(metadata, pairs), points_after, new, unique=True), f"{run}/metadata")


def ingest_point_batch(spark: SparkSession, root: str) -> DataFrame:
    """Save the store's incoming batch: validate, register, merge, summarize, inherit."""
    return save_batch(spark, root, _t(spark, root, "point_batch"), new_run_dir(spark, "ingest"))


def import_query_responses(spark: SparkSession, root: str) -> DataFrame:
    """Decode point-store responses and merge them into stored points; the latest response wins."""
    run = new_run_dir(spark, "import-responses")
    decoded, unparsable = ts_import_json(_t(spark, root, "dps_responses"))
    write_table(unparsable, f"{run}/unparsable")
    decoded = write_table(decoded, f"{run}/decoded")
    merged = merge_points(_t(spark, root, "points"), decoded.withColumnRenamed("req_id", "seq"))
    return write_table(merged, f"{run}/points")


def export_points_json(spark: SparkSession, root: str) -> DataFrame:
    """Write every stored point of a registered series as a put line and read the lines back."""
    run = new_run_dir(spark, "export")
    points = write_table(export_points(_t(spark, root, "points"), _t(spark, root, "series")), f"{run}/expected", compression="zstd")
    exported = pair_lines(write_lines(points, f"{run}/lines"), points)
    written = points.agg(F.count(F.lit(1)).alias("n"), text_sum(put_line()).alias("texts")).first()
    check_export(exported, written["n"], written["texts"])
    return exported


def load_table_documents(spark: SparkSession, root: str, stored_names: DataFrame | None = None) -> DataFrame:
    """Validate submitted documents, store valid ones create-only by name, flatten them to cells."""
    run = new_run_dir(spark, "tables")
    status, stored, invalid = docs.load_documents(_t(spark, root, "table_docs"), stored_names)
    write_table(invalid, f"{run}/invalid")
    write_table(docs.table_from_json(stored), f"{run}/cells")
    return write_table(status, f"{run}/status")


def extract_documents(spark: SparkSession, root: str, obs_id: str = "flight_id") -> DataFrame:
    """Columns of each stored table keyed by ``obs_id``; tables with repeated keys are reported."""
    run = new_run_dir(spark, "extract")
    out, bad = docs.extract_documents(docs.accepted_documents(_t(spark, root, "table_docs")), obs_id)
    write_table(bad, f"{run}/repeated_keys")
    return out


def generate_synthetic_series(spark: SparkSession, root: str, seed: str = "0") -> DataFrame:
    """Generate random walks for the generator requests, register and save them."""
    run = new_run_dir(spark, "generate")
    pts, rejected = ts_generate(_t(spark, root, "gen_specs"), seed)
    write_table(rejected, f"{run}/rejected")
    generated = write_table(pts, f"{run}/generated")
    batch = generated.select(
        "fid",
        "ts_ms",
        "value",
        F.lit(0).cast("bigint").alias("seq"),
        F.lit(None).cast("string").alias("metric"),
        F.lit(None).cast("map<string,string>").alias("tags"),
        F.lit(None).cast("string").alias("parent_fid"),
    )
    save_batch(spark, root, batch, f"{run}/store")
    return generated


def delete_datasets_deep(spark: SparkSession, root: str, names: DataFrame | None = None, prefix: str = "drift_") -> DataFrame:
    """Delete datasets and the member series no remaining dataset lists, with their points and metadata."""
    run = new_run_dir(spark, "delete-deep")
    datasets = _t(spark, root, "datasets")
    members = _t(spark, root, "members")
    if names is None:
        names = datasets.where(F.col("name").startswith(prefix)).select("name")
    ds_after, mem_after, not_found = ds.ds_delete(datasets, members, names)
    write_table(not_found, f"{run}/not_found")
    ds_after = write_table(ds_after, f"{run}/datasets")
    mem_after = write_table(mem_after, f"{run}/members")
    former = members.join(names.select(F.col("name").alias("dataset")).distinct(), "dataset", "left_semi").select("tsuid")
    erased = former.distinct().join(mem_after.select("tsuid"), "tsuid", "left_anti")
    series = write_table(_t(spark, root, "series").join(erased, "tsuid", "left_anti"), f"{run}/series")
    points = write_table(_t(spark, root, "points").join(erased, "tsuid", "left_anti"), f"{run}/points")
    metadata = write_table(_t(spark, root, "metadata").join(erased, "tsuid", "left_anti"), f"{run}/metadata")
    counts = _remaining_counts(series, points, metadata, series.select("tsuid"))
    return counts.join(series.select("tsuid", "fid"), "tsuid").select("tsuid", "fid", "nb_points", "nb_metadata")


def create_datasets(spark: SparkSession, root: str, proposals: DataFrame, proposed_members: DataFrame) -> DataFrame:
    """Create proposed datasets; returns one status row per proposed name."""
    run = new_run_dir(spark, "ds-create")
    datasets = _t(spark, root, "datasets")
    # Both the decision and the new memberships read the proposed members:
    # write them once instead of computing their positions twice.
    proposed_members = write_table(proposed_members, f"{run}/proposed_members")
    judged = write_table(ds.ds_judge(datasets, proposals, proposed_members), f"{run}/judged")
    ds_after, mem_after = ds.ds_add_created(datasets, _t(spark, root, "members"), judged, proposed_members)
    write_table(ds_after, f"{run}/datasets")
    write_table(mem_after, f"{run}/members")
    return judged.select("name", "status", "size")


def delete_datasets(spark: SparkSession, root: str, names: DataFrame) -> DataFrame:
    """Remove datasets and their memberships, keeping their series; unknown names are reported."""
    run = new_run_dir(spark, "ds-delete")
    ds_after, mem_after, not_found = ds.ds_delete(_t(spark, root, "datasets"), _t(spark, root, "members"), names)
    write_table(not_found, f"{run}/not_found")
    ds_after = write_table(ds_after, f"{run}/datasets")
    mem_after = write_table(mem_after, f"{run}/members")
    return ds.ds_with_members(ds_after, mem_after)


def save_point_counts(spark: SparkSession, root: str, pid: str = "run_new") -> DataFrame:
    """Store one JSON result per series with its distinct point count under run ``pid``."""
    run = new_run_dir(spark, "result-save")
    counts = count_distinct_times(_t(spark, root, "points"), ["tsuid"])
    outputs = counts.select(
        "tsuid",
        F.lit("summary").alias("name"),
        F.lit("application/json").alias("content_type"),
        F.encode(F.to_json(F.struct("tsuid", "nb_points")), "UTF-8").alias("payload"),
    )
    after, conflict = res.result_save(_t(spark, root, "results"), outputs, pid, ["tsuid"])
    write_table(conflict, f"{run}/rejected")
    return write_table(after, f"{run}/results")


def delete_results(spark: SparkSession, root: str, rids: DataFrame) -> DataFrame:
    """Remove results by id; unknown ids are reported."""
    run = new_run_dir(spark, "result-delete")
    after, missing = res.result_delete(_t(spark, root, "results"), rids)
    write_table(missing, f"{run}/not_found")
    return write_table(after, f"{run}/results")


def delete_documents(spark: SparkSession, root: str, names: DataFrame) -> DataFrame:
    """Remove stored table documents by name; unknown names are reported.

    Returns the names and bodies of the documents left stored.
    """
    run = new_run_dir(spark, "table-delete")
    after, missing = docs.table_delete(docs.accepted_documents(_t(spark, root, "table_docs")), names)
    write_table(missing, f"{run}/not_found")
    return write_table(after, f"{run}/tables")


def dataset_slope_results(
    spark: SparkSession, root: str, dataset: str | None = None, pid: str = "slope_run", slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Slopes of every member series of a dataset, saved as one JSON result per series.

    Each result's payload holds the series' slopes; a lineage table records
    the parent tsuid of each result id.
    """
    run = new_run_dir(spark, "slope-results")
    members = _t(spark, root, "members")
    if dataset is None:
        dataset = largest_dataset(members)
    ids = members.where(F.col("dataset") == F.lit(dataset)).select("tsuid").distinct()
    pts = _t(spark, root, "points").join(ids, "tsuid", "left_semi")
    slopes = write_table(pt.ts_slope(pts, slice_rows), f"{run}/slopes")
    arrays = pt.ts_to_arrays(slopes.withColumnRenamed("slope", "value"), slice_rows)
    outputs = arrays.select(
        "tsuid",
        F.lit("slopes").alias("name"),
        F.lit("application/json").alias("content_type"),
        F.encode(
            F.to_json(F.struct(F.col("tsuid"), F.transform("data", lambda p: F.array(p["ts_ms"].cast("double"), p["value"])).alias("slopes"))),
            "UTF-8",
        ).alias("payload"),
    )
    after, conflict = res.result_save(_t(spark, root, "results"), outputs, pid, ["tsuid"])
    saved = write_table(after, f"{run}/results")
    lineage = saved.where(F.col("pid") == F.lit(pid)).select(
        "rid", F.get_json_object(F.decode("payload", "UTF-8"), "$.tsuid").alias("parent_tsuid")
    )
    write_table(lineage, f"{run}/lineage")
    write_table(conflict, f"{run}/rejected")
    return slopes
