"""JSON table documents: validation, flattening to cells, framing, extraction and re-assembly.

A document holds optional ``table_desc {name, title, desc}``, optional
``headers.col`` and ``headers.row`` (each a ``data`` list with optional
``default_links`` and ``links``), and required ``content.cells`` (a list of
rows) with optional ``default_links`` and ``links``.  Cells are parsed as
variants, so ``1`` and ``"1"`` keep their types; flattened cells carry each
value as its JSON text, with numbers written as in the document.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkseries.operators.common import explode_each

TOP_KEYS = ("table_desc", "headers", "content")
DESC_KEYS = ("name", "title", "desc")
HEADER_KEYS = ("col", "row")
PART_KEYS = ("data", "default_links", "links")
CONTENT_KEYS = ("cells", "default_links", "links")
LINK_KEYS = ("type", "context")

CELLS_SCHEMA = "table_name string, part string, row_idx bigint, col_idx bigint, value string, link string"


# What stands before the next number of a JSON text (whole strings, and all else but digits and minus signs), and that number.
_NEXT_NUMBER = r'(\G[^"0-9\-]*+(?:"(?:[^"\\]|\\.)*+"[^"0-9\-]*+)*+)(-?[0-9][0-9.eE+\-]*+)'
_KEPT_NUMBER = r'"\\u0001(-?[0-9][0-9.eE+\-]*+)"'


def parse_exact(body: Column | str) -> Column:
    """A valid JSON text as a variant that keeps the digits of its numbers.

    A parsed number loses its form (``1.50`` becomes ``1.5``), so numbers are kept as
    strings behind a U+0001.  :func:`json_text` writes them as they were.
    """
    return F.parse_json(F.regexp_replace(body, _NEXT_NUMBER, r'$1"\\u0001$2"'))


def json_text(v: Column | str) -> Column:
    """JSON text of a part of a variant from :func:`parse_exact`."""
    return F.regexp_replace(F.to_json(v), _KEPT_NUMBER, "$1")


def _get(v: Column, path: str, typ: str) -> Column:
    return F.try_variant_get(v, path, typ)


def _present(v: Column, path: str) -> Column:
    return _get(v, path, "variant").isNotNull()


def _obj_keys(v: Column, path: str) -> Column:
    return F.map_keys(_get(v, path, "map<string,variant>"))


def _is_obj(v: Column, path: str) -> Column:
    return _get(v, path, "map<string,variant>").isNotNull()


def _is_list(v: Column, path: str) -> Column:
    return _get(v, path, "array<variant>").isNotNull()


def _extra_keys(v: Column, path: str, allowed) -> Column:
    return F.size(F.array_except(_obj_keys(v, path), F.array(*[F.lit(k) for k in allowed]))) > 0


def _lacks(v: Column, path: str, required) -> Column:
    keys = _obj_keys(v, path)
    missing = F.lit(False)
    for k in required:
        missing = missing | ~F.array_contains(keys, F.lit(k))
    return missing


def _links_faults(v: Column, path: str) -> list[tuple[Column, str]]:
    dl = f"{path}.default_links"
    return [
        (_present(v, dl) & ~_is_obj(v, dl), "wrong_type"),
        (_present(v, dl) & _is_obj(v, dl) & _lacks(v, dl, LINK_KEYS), "missing_key"),
        (_present(v, dl) & _is_obj(v, dl) & _extra_keys(v, dl, LINK_KEYS), "unknown_key"),
        (_present(v, f"{path}.links") & ~_is_list(v, f"{path}.links"), "wrong_type"),
    ]


def document_reason(v: Column) -> Column:
    """Why a parsed table document is invalid (``unparsable``, ``unknown_key``,
    ``missing_key``, ``wrong_type``), or null when it is valid.

    ``v`` is the body parsed with ``try_parse_json``; pass it as a column so
    the body is parsed once, not once per check.
    """
    faults: list[tuple[Column, str]] = [
        (v.isNull(), "unparsable"),
        (~_is_obj(v, "$"), "wrong_type"),
        (_extra_keys(v, "$", TOP_KEYS), "unknown_key"),
        (~_present(v, "$.content"), "missing_key"),
        (~_is_obj(v, "$.content"), "wrong_type"),
        (_extra_keys(v, "$.content", CONTENT_KEYS), "unknown_key"),
        (~_present(v, "$.content.cells"), "missing_key"),
        (~_is_list(v, "$.content.cells"), "wrong_type"),
        *_links_faults(v, "$.content"),
        (_present(v, "$.table_desc") & ~_is_obj(v, "$.table_desc"), "wrong_type"),
        (_present(v, "$.table_desc") & _lacks(v, "$.table_desc", DESC_KEYS), "missing_key"),
        (_present(v, "$.table_desc") & _extra_keys(v, "$.table_desc", DESC_KEYS), "unknown_key"),
        (_present(v, "$.headers") & ~_is_obj(v, "$.headers"), "wrong_type"),
        (_present(v, "$.headers") & _extra_keys(v, "$.headers", HEADER_KEYS), "unknown_key"),
    ]
    for part in HEADER_KEYS:
        p = f"$.headers.{part}"
        faults += [
            (_present(v, p) & ~_is_obj(v, p), "wrong_type"),
            (_present(v, p) & _extra_keys(v, p, PART_KEYS), "unknown_key"),
            (_present(v, p) & ~_present(v, f"{p}.data"), "missing_key"),
            (_present(v, p) & _present(v, f"{p}.data") & ~_is_list(v, f"{p}.data"), "wrong_type"),
            *_links_faults(v, p),
        ]
    reason = None
    for cond, why in faults:
        reason = F.when(cond, F.lit(why)) if reason is None else reason.when(cond, F.lit(why))
    return reason


def table_validate(docs: DataFrame) -> DataFrame:
    """One row per distinct (table_name, body) with ``valid`` and a ``reason``."""
    distinct = docs.select("table_name", "body").distinct()
    parsed = distinct.withColumn("_v", F.try_parse_json("body"))
    reason = document_reason(F.col("_v"))
    return parsed.select("table_name", "body", reason.isNull().alias("valid"), reason.alias("reason"))


def accepted_documents(docs: DataFrame) -> DataFrame:
    """Valid documents, one per table name; a name with two different valid bodies is dropped.

    One shuffle on the table name: a name has a single distinct valid body
    exactly when its smallest and largest valid bodies are equal, so exact
    repeats collapse without a distinct count (which would shuffle twice).
    """
    parsed = docs.select("table_name", "body", F.try_parse_json("body").alias("_v"))
    valid = parsed.where(document_reason(F.col("_v")).isNull())
    per_name = valid.groupBy("table_name").agg(F.min("body").alias("body"), F.max("body").alias("_hi"))
    return per_name.where(F.col("body") == F.col("_hi")).select("table_name", "body")


def _json_or_null(v: Column) -> Column:
    return F.when(v.isNull() | F.is_variant_null(v), F.lit(None).cast("string")).otherwise(json_text(v))


def table_from_json(docs: DataFrame) -> DataFrame:
    """Flatten documents (``table_name``, ``body``) into one row per header and content cell.

    ``value`` is the cell's JSON text; ``link`` the JSON text of the link at
    the same position, else null.  Indexes start at 0.
    """
    parsed = docs.select("table_name", parse_exact("body").alias("v"))
    parts = []
    for part in HEADER_KEYS:
        data = _get(F.col("v"), f"$.headers.{part}.data", "array<variant>")
        links = _get(F.col("v"), f"$.headers.{part}.links", "array<variant>")
        h = parsed.select("table_name", data.alias("data"), links.alias("links"))
        h = explode_each(h, ["table_name", "links"], "data", "i", "cell", with_pos=True)
        link = _json_or_null(F.try_element_at("links", (F.col("i") + 1).cast("int")))
        idx = F.col("i").cast("bigint")
        null_idx = F.lit(None).cast("bigint")
        parts.append(
            h.select(
                "table_name",
                F.lit(part).alias("part"),
                (idx if part == "row" else null_idx).alias("row_idx"),
                (idx if part == "col" else null_idx).alias("col_idx"),
                json_text("cell").alias("value"),
                link.alias("link"),
            )
        )
    cells = _get(F.col("v"), "$.content.cells", "array<variant>")
    links = _get(F.col("v"), "$.content.links", "array<variant>")
    rows = parsed.select("table_name", cells.alias("cells"), links.alias("links"))
    rows = explode_each(rows, ["table_name", "links"], "cells", "r", "row", with_pos=True)
    rows = rows.select(
        "table_name",
        "r",
        _get(F.try_element_at("links", (F.col("r") + 1).cast("int")), "$", "array<variant>").alias("row_links"),
        _get(F.col("row"), "$", "array<variant>").alias("row_cells"),
    )
    rows = explode_each(rows, ["table_name", "r", "row_links"], "row_cells", "c", "cell", with_pos=True)
    link = _json_or_null(F.try_element_at("row_links", (F.col("c") + 1).cast("int")))
    parts.append(
        rows.select(
            "table_name",
            F.lit("content").alias("part"),
            F.col("r").cast("bigint").alias("row_idx"),
            F.col("c").cast("bigint").alias("col_idx"),
            json_text("cell").alias("value"),
            link.alias("link"),
        )
    )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cell_text(value_json: Column) -> Column:
    """Text of a JSON cell: a string unquoted, other values as their JSON text."""
    return F.when(value_json.startswith('"'), F.try_variant_get(F.try_parse_json(value_json), "$", "string")).otherwise(
        value_json
    )


def table_to_frame(cells: DataFrame) -> DataFrame:
    """Content rows named by the column header, long form (table_name, row_idx, col_name, value).

    With a row header, column 0 holds the row header entry ``row_idx + 1``
    and cell ``j`` is column ``j + 1``.  Short rows give nulls, cells beyond
    the header are dropped and a repeated column name keeps the last one.
    """
    header = (
        cells.where(F.col("part") == "col")
        .select("table_name", F.col("col_idx").alias("k"), cell_text(F.col("value")).alias("col_name"))
        .where(F.col("col_name").isNotNull() & (F.col("col_name") != "null"))
        .groupBy("table_name", "col_name")
        .agg(F.max("k").alias("k"))
    )
    has_row = cells.where(F.col("part") == "row").select("table_name").distinct().withColumn("has_row", F.lit(True))
    rows = cells.where(F.col("part") == "content").select("table_name", "row_idx").distinct()
    grid = rows.join(header, "table_name").join(has_row, "table_name", "left")
    with_row = F.coalesce("has_row", F.lit(False))
    from_row = with_row & (F.col("k") == 0)
    grid = grid.select(
        "table_name",
        "row_idx",
        "col_name",
        F.when(from_row, F.lit("row")).otherwise(F.lit("content")).alias("src_part"),
        F.when(from_row, F.col("row_idx") + 1).otherwise(F.col("row_idx")).alias("src_row"),
        F.when(from_row, F.lit(-1)).when(with_row, F.col("k") - 1).otherwise(F.col("k")).cast("bigint").alias("src_col"),
    )
    values = cells.where(F.col("part") != "col").select(
        "table_name",
        F.col("part").alias("src_part"),
        F.col("row_idx").alias("src_row"),
        F.coalesce("col_idx", F.lit(-1)).cast("bigint").alias("src_col"),
        "value",
    )
    joined = grid.join(values, ["table_name", "src_part", "src_row", "src_col"], "left")
    return joined.select("table_name", "row_idx", "col_name", "value")


def _document_parts(docs: DataFrame) -> DataFrame:
    """Per document: the deduplicated column header, the row header and the content rows.

    ``hdr`` is an array of (name, k) sorted by name, one entry per column name
    (the last index wins); ``rows`` holds (r, cs) for every content row with
    at least one cell, as flattening would give.  Everything stays in the
    document's row, so framing and extraction need no shuffle.
    """
    parsed = docs.select("table_name", parse_exact("body").alias("v"))
    named = F.filter(
        F.transform(
            _get(F.col("v"), "$.headers.col.data", "array<variant>"),
            lambda h, k: F.struct(cell_text(json_text(h)).alias("name"), k.cast("bigint").alias("k")),
        ),
        lambda e: e["name"].isNotNull() & (e["name"] != "null"),
    )
    rows = F.filter(
        F.transform(
            _get(F.col("v"), "$.content.cells", "array<variant>"),
            lambda row, r: F.struct(r.cast("bigint").alias("r"), _get(row, "$", "array<variant>").alias("cs")),
        ),
        lambda e: F.coalesce(F.array_size(e["cs"]), F.lit(0)) > 0,
    )
    rowh = _get(F.col("v"), "$.headers.row.data", "array<variant>")
    parts = parsed.select(
        "table_name",
        F.array_sort(named).alias("sorted"),
        rowh.alias("rowh"),
        (F.coalesce(F.array_size(rowh), F.lit(0)) > 0).alias("has_row"),
        rows.alias("rows"),
    )
    last_of_name = F.filter(
        "sorted", lambda e, i: F.coalesce(F.try_element_at("sorted", i + 2)["name"] != e["name"], F.lit(True))
    )
    return parts.select("table_name", last_of_name.alias("hdr"), "rowh", "has_row", "rows")


def _frame_value(has_row: Column, rowh: Column, cs: Column, r: Column, k: Column) -> Column:
    """JSON text of framed column ``k`` in content row ``r`` (null past a short row)."""
    return F.when(has_row & (k == 0), json_text(F.try_element_at(rowh, (r + 2).cast("int")))).otherwise(
        json_text(F.try_element_at(cs, (k + 1 - F.when(has_row, 1).otherwise(0)).cast("int")))
    )


def frame_documents(docs: DataFrame) -> DataFrame:
    """``table_to_frame`` straight from accepted documents (``table_name``, ``body``).

    Gives the same rows as flattening and then framing, but each document is
    framed inside its own row with array functions, so there is no join and
    no shuffle.
    """
    parts = _document_parts(docs)
    rows = explode_each(parts, ["table_name", "hdr", "rowh", "has_row"], "rows", "row")
    cells = explode_each(rows, ["table_name", "rowh", "has_row", "row"], "hdr", "h")
    value = _frame_value(F.col("has_row"), F.col("rowh"), F.col("row.cs"), F.col("row.r"), F.col("h.k"))
    return cells.select(
        "table_name", F.col("row.r").alias("row_idx"), F.col("h.name").alias("col_name"), value.alias("value")
    )


def extract_documents(docs: DataFrame, obs_id: str, items: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """``table_extract`` straight from accepted documents, without a shuffle.

    Each document's key cells are gathered in its own row, so a repeated key
    is found with ``array_distinct`` instead of a group-by and a join.  Every
    document yields its output rows and its faults as arrays that are then
    exploded; filtering on the derived columns instead would let the
    optimizer copy the document parse into the filter (see
    ``explode_each``).  Returns ``(rows, repeated)`` as ``table_extract``
    does.
    """
    parts = _document_parts(docs)
    key = F.try_element_at(F.filter("hdr", lambda e: e["name"] == F.lit(obs_id)), F.lit(1))["k"]
    parts = parts.select("table_name", "hdr", "rowh", "has_row", "rows", key.alias("key_k"))
    keys = F.transform(
        "rows", lambda row: cell_text(_frame_value(F.col("has_row"), F.col("rowh"), row["cs"], row["r"], F.col("key_k")))
    )
    parts = parts.select("table_name", "hdr", "rowh", "has_row", "rows", "key_k", keys.alias("keys"))
    repeated = F.col("key_k").isNotNull() & (F.array_size(F.array_distinct("keys")) < F.array_size("keys"))
    usable = F.col("key_k").isNotNull() & ~repeated
    wanted = F.filter("hdr", lambda e: e["name"] != F.lit(obs_id))
    if items is not None:
        wanted = F.filter(wanted, lambda e: e["name"].isin(*items))
    parts = parts.select(
        "table_name",
        "rowh",
        "has_row",
        wanted.alias("items"),
        F.when(usable, F.arrays_zip("rows", "keys")).alias("rk"),
        F.when(repeated, F.array(F.lit("repeated_key"))).alias("faults"),
    )
    bad = explode_each(parts, ["table_name"], "faults", "reason")
    rows = explode_each(parts, ["table_name", "rowh", "has_row", "items"], "rk", "rk")
    cells = explode_each(rows, ["table_name", "rowh", "has_row", "rk"], "items", "h")
    value = _frame_value(F.col("has_row"), F.col("rowh"), F.col("rk.rows.cs"), F.col("rk.rows.r"), F.col("h.k"))
    out = cells.select(
        "table_name", F.col("rk.keys").alias("obs_id"), F.col("h.name").alias("item"), value.alias("value")
    )
    return out, bad


def table_extract(frame: DataFrame, obs_id: str, items: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Chosen columns of each framed table keyed by ``obs_id``.

    Tables without that column are skipped; a table whose keys repeat yields
    no rows and is returned in the second DataFrame.  ``items`` defaults to
    every other column.
    """
    keys = frame.where(F.col("col_name") == F.lit(obs_id)).select(
        "table_name", "row_idx", cell_text(F.col("value")).alias("obs_id")
    )
    repeats = keys.groupBy("table_name", "obs_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    bad = repeats.select("table_name").distinct().withColumn("reason", F.lit("repeated_key"))
    good_keys = keys.join(bad, "table_name", "left_anti")
    vals = frame.where(F.col("col_name") != F.lit(obs_id))
    if items is not None:
        vals = vals.where(F.col("col_name").isin(*items))
    out = good_keys.join(vals, ["table_name", "row_idx"]).select(
        "table_name", "obs_id", F.col("col_name").alias("item"), "value"
    )
    return out, bad


def _json_list(items: Column, field: str) -> Column:
    return F.concat(F.lit("["), F.array_join(F.transform(items, lambda x: F.coalesce(x[field], F.lit("null"))), ","), F.lit("]"))


def table_to_json(cells: DataFrame) -> DataFrame:
    """Assemble flattened cells into one JSON document per table.

    Values are embedded as their JSON text, so parsing and flattening the
    result gives back exactly the input cells.  Content rows with no cells
    are filled in as empty rows to keep row indexes.
    """
    content = cells.where(F.col("part") == "content")
    per_row = content.groupBy("table_name", "row_idx").agg(
        F.array_sort(F.collect_list(F.struct("col_idx", "value", "link"))).alias("cs")
    )
    per_row = per_row.select(
        "table_name",
        "row_idx",
        _json_list(F.col("cs"), "value").alias("row_json"),
        _json_list(F.col("cs"), "link").alias("link_json"),
        F.exists("cs", lambda x: x["link"].isNotNull()).alias("has_link"),
    )
    names = cells.select("table_name").distinct()
    extent = content.groupBy("table_name").agg(F.max("row_idx").alias("max_row"))
    grid = extent.select("table_name", F.explode(F.sequence(F.lit(0).cast("bigint"), "max_row")).alias("row_idx"))
    filled = grid.join(per_row, ["table_name", "row_idx"], "left").select(
        "table_name",
        "row_idx",
        F.coalesce("row_json", F.lit("[]")).alias("row_json"),
        F.coalesce("link_json", F.lit("[]")).alias("link_json"),
        F.coalesce("has_link", F.lit(False)).alias("has_link"),
    )
    tables = filled.groupBy("table_name").agg(
        F.array_sort(F.collect_list(F.struct("row_idx", "row_json", "link_json"))).alias("rs"),
        F.max("has_link").alias("has_link"),
    )
    content_json = tables.select(
        "table_name",
        F.concat(
            F.lit('{"cells":'),
            _json_list(F.col("rs"), "row_json"),
            F.when(F.col("has_link"), F.concat(F.lit(',"links":'), _json_list(F.col("rs"), "link_json"))).otherwise(
                F.lit("")
            ),
            F.lit("}"),
        ).alias("content_json"),
    )
    headers = cells.where(F.col("part").isin(*HEADER_KEYS)).withColumn(
        "idx", F.coalesce("col_idx", "row_idx")
    )
    per_part = headers.groupBy("table_name", "part").agg(
        F.array_sort(F.collect_list(F.struct("idx", "value", "link"))).alias("hs")
    )
    per_part = per_part.select(
        "table_name",
        F.concat(
            F.lit('"'),
            F.col("part"),
            F.lit('":{"data":'),
            _json_list(F.col("hs"), "value"),
            F.when(
                F.exists("hs", lambda x: x["link"].isNotNull()),
                F.concat(F.lit(',"links":'), _json_list(F.col("hs"), "link")),
            ).otherwise(F.lit("")),
            F.lit("}"),
        ).alias("part_json"),
        "part",
    )
    header_json = per_part.groupBy("table_name").agg(
        F.concat(F.lit("{"), F.array_join(F.array_sort(F.collect_list("part_json")), ","), F.lit("}")).alias("headers_json")
    )
    docs = names.join(content_json, "table_name", "left").join(header_json, "table_name", "left")
    body = F.concat(
        F.lit('{"content":'),
        F.coalesce("content_json", F.lit('{"cells":[]}')),
        F.when(F.col("headers_json").isNotNull(), F.concat(F.lit(',"headers":'), F.col("headers_json"))).otherwise(
            F.lit("")
        ),
        F.lit("}"),
    )
    return docs.select("table_name", body.alias("body"))


def document_summary(docs: DataFrame) -> DataFrame:
    """Title, description and number of content rows of each document."""
    v = F.parse_json("body")
    return docs.select(
        "table_name",
        "body",
        F.try_variant_get(v, "$.table_desc.title", "string").alias("title"),
        F.try_variant_get(v, "$.table_desc.desc", "string").alias("description"),
        F.array_size(F.try_variant_get(v, "$.content.cells", "array<variant>")).cast("bigint").alias("n_rows"),
    )


def name_pattern(name: str) -> str:
    """Anchored regular expression for a table name where ``*`` stands for any characters."""
    return "^" + ".*".join(re.escape(part) for part in name.split("*")) + "$"


def table_list(stored: DataFrame, name: str | None = None, strict: bool = True) -> DataFrame:
    """Catalogue of stored documents: title, description, row count and column names.

    ``name`` filters by table name: exactly when ``strict``, else with ``*``
    matching any characters.  Column names are the column header entries as
    text, in header order (null without a header).
    """
    if name is not None:
        cond = F.col("table_name") == F.lit(name) if strict else F.col("table_name").rlike(name_pattern(name))
        stored = stored.where(cond)
    parsed = stored.select("table_name", parse_exact("body").alias("v"))
    header = _get(F.col("v"), "$.headers.col.data", "array<variant>")
    return parsed.select(
        "table_name",
        _get(F.col("v"), "$.table_desc.title", "string").alias("title"),
        _get(F.col("v"), "$.table_desc.desc", "string").alias("description"),
        F.array_size(_get(F.col("v"), "$.content.cells", "array<variant>")).cast("bigint").alias("n_rows"),
        F.transform(header, lambda h: cell_text(json_text(h))).alias("col_names"),
    )


def table_delete(stored: DataFrame, names: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stored documents without the given table names; names not stored come back as ``not_found``."""
    gone = names.select("table_name").distinct()
    missing = gone.join(stored.select("table_name"), "table_name", "left_anti").withColumn("reason", F.lit("not_found"))
    return stored.join(gone, "table_name", "left_anti").select("table_name", "body"), missing


def load_documents(docs: DataFrame, stored_names: DataFrame | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Validate submissions and decide which to store, create-only by name.

    A name with exactly one distinct valid body is ``stored``; a name with
    several different valid bodies, or one already in ``stored_names``, is a
    ``conflict``; otherwise it is ``invalid``.  Returns ``(status, stored,
    invalid)`` where ``stored`` holds (table_name, body) and ``invalid`` the
    refused submissions with their reason.
    """
    checked = table_validate(docs)
    per_name = checked.groupBy("table_name").agg(
        F.count_if("valid").alias("n_valid"), F.max_by("body", F.when(F.col("valid"), F.lit(1))).alias("body")
    )
    taken = F.lit(False)
    if stored_names is not None:
        per_name = per_name.join(
            stored_names.select("table_name", F.lit(True).alias("taken")).distinct(), "table_name", "left"
        )
        taken = F.coalesce("taken", F.lit(False))
    status = F.when(F.col("n_valid") == 0, F.lit("invalid")).when(
        (F.col("n_valid") > 1) | taken, F.lit("conflict")
    ).otherwise(F.lit("stored"))
    per_name = per_name.withColumn("status", status)
    stored = per_name.where(F.col("status") == "stored").select("table_name", "body")
    summary = document_summary(stored).drop("body")
    result = per_name.select("table_name", "status").join(summary, "table_name", "left").select(
        "table_name", "status", "title", "description", "n_rows"
    )
    invalid = checked.where(~F.col("valid")).select("table_name", "body", "reason")
    return result, stored, invalid
