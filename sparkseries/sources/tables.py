"""Table layout of the store and readers for it.

The store is a folder holding one Parquet dataset per table, named
``<table>.parquet``.  Readers return lazy DataFrames, so column pruning and
filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

POINTS = "tsuid string, ts_ms bigint, value double"
POINT_BATCH = (
    "fid string, ts_ms bigint, value double, seq bigint, metric string, "
    "tags map<string,string>, parent_fid string, recv_ts timestamp_ntz"
)
SERIES = "tsuid string, fid string, metric string, tags map<string,string>"
METADATA = "tsuid string, name string, value string, dtype string"
MD_CHANGES = "tsuid string, name string, value string, dtype string, deleted boolean, seq bigint"
MD_IMPORT = "line bigint, tsuid string, name string, value string, dtype string"
DATASETS = "name string, description string"
MEMBERS = "dataset string, pos bigint, tsuid string"
TABLE_DOCS = "table_name string, body string"
RESULTS = "rid string, pid string, pos bigint, name string, content_type string, payload binary"
DPS_RESPONSES = "req_id bigint, tsuid string, body string"
GEN_SPECS = "spec_id bigint, fid string, sd bigint, ed bigint, nb_points bigint, period bigint"

SCHEMAS = {
    "points": POINTS,
    "point_batch": POINT_BATCH,
    "series": SERIES,
    "metadata": METADATA,
    "md_changes": MD_CHANGES,
    "md_import": MD_IMPORT,
    "datasets": DATASETS,
    "members": MEMBERS,
    "table_docs": TABLE_DOCS,
    "results": RESULTS,
    "dps_responses": DPS_RESPONSES,
    "gen_specs": GEN_SPECS,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Lazy DataFrame over one table of the store folder ``root``."""
    return spark.read.parquet(table_path(root, name))
