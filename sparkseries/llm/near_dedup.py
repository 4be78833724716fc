"""Near-duplicate documents by MinHash with tensored banding.

Two documents are linked when the sets of their word shingles have a Jaccard
similarity of at least ``similarity``.  Candidates come from ``SKETCHES`` small
MinHash sketches.  Instead of computing new hashes for every table, each table's
key combines two of the sketches: 24 hash values give 66 tables of four, and a
pair of similarity 0.8 shares no table with a probability of about 0.0001.

Documents with equal sets are one node from the start.  The central member of each
table bucket is its pivot, and all nodes that met the same pivot form a group, so
any two candidates share a group.  Groups are cut into blocks of bounded size.  A
task compares the full sets of a block at once, as one matrix product, and returns
no more links than join its components.  Every block holds the pivot, which joins
most copies of a text.  Where a group of several blocks still has more than one
component, its members outside the largest one are compared with all others, again
in blocks.  Links are confirmed on the full sets of 64-bit shingle fingerprints.

Texts without words, and null texts, have an empty set and are linked with
nothing; texts shorter than a shingle are one shingle.  Each row is judged by its
own text, also where ids repeat.  A row without an id belongs to its component
but is kept only if no row of it has an id.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from sparkseries.llm.graph import connected_components
from sparkseries.llm.text import SPACES, bound_batches, mix, read_text_table, words_of
from sparkseries.sources.workspace import new_run_dir, write_table

SKETCHES = 12
HASHES_PER_SKETCH = 2
# Bounds of the sets that one task compares at once.
BLOCK_NODES = 512
BLOCK_SHINGLES = 1_000_000
MATRIX_CELLS = 1 << 20
SKETCH = StructType(
    [StructField("n", LongType()), StructField("node", LongType()), StructField("sketches", ArrayType(LongType()))]
)
SHINGLES = StructType([StructField("node", LongType()), StructField("size", LongType()), StructField("set", BinaryType())])


def shingle_sets(texts: pa.Array, size: int):
    """Sorted distinct shingle fingerprints of each text."""
    for w in words_of(texts, SPACES, True):
        windows = w.windows(size)
        for a, b in zip(w.bounds[:-1].tolist(), w.bounds[1:].tolist()):
            if b - a >= size:
                yield np.unique(windows[a : b - size + 1])
            elif b > a:
                # The number of words is part of a short text's only shingle.
                turned = mix(w.prints[a:b] + np.arange(1, b - a + 1, dtype=np.uint64))
                yield mix(np.array([np.bitwise_xor.reduce(turned) + np.uint64(b - a)]))
            else:
                yield np.zeros(0, np.uint64)


def set_number(s: np.ndarray) -> int:
    """One 64-bit number for a whole set; texts with equal sets have equal numbers."""
    return int(mix(mix(s).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(s))).view(np.int64)[0])


def sketch(text: Column, size: int) -> Column:
    seeds = mix(np.arange(1, SKETCHES * HASHES_PER_SKETCH + 1, dtype=np.uint64)) | np.uint64(1)

    @F.arrow_udf(SKETCH)
    def compute(texts: pa.Array) -> pa.Array:
        n, nodes, rows = [], [], []
        for s in shingle_sets(texts, size):
            n.append(len(s))
            nodes.append(set_number(s) if len(s) else None)
            if len(s):
                least = np.array([(s * seed).min() for seed in seeds]).reshape(SKETCHES, HASHES_PER_SKETCH)
                rows.append(mix(mix(least[:, 0]) + least[:, 1]).view(np.int64).tolist())
            else:
                rows.append(None)
        kinds = [pa.int64(), pa.int64(), pa.list_(pa.int64())]
        return pa.StructArray.from_arrays([pa.array(x, k) for x, k in zip((n, nodes, rows), kinds)], SKETCH.names)

    return compute.asNondeterministic()(text)


def shingle_set(text: Column, size: int) -> Column:
    """The sorted 64-bit fingerprints of a text's shingles, as bytes, with their set's number and size."""

    @F.arrow_udf(SHINGLES)
    def compute(texts: pa.Array) -> pa.Array:
        rows = [(set_number(s), len(s), s.tobytes()) for s in shingle_sets(texts, size)]
        kinds = [pa.int64(), pa.int64(), pa.binary()]
        return pa.StructArray.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], SHINGLES.names)

    return compute.asNondeterministic()(text)


def common_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all pairs of sets."""
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], np.repeat(np.arange(len(sets)), [len(s) for s in sets])[order]
    same = values[1:] == values[:-1]
    repeated = np.append(same, False) | np.append(False, same)
    values, owner = values[repeated], owner[repeated]
    column = np.cumsum(np.append(False, values[1:] != values[:-1])[: len(values)])
    common = np.zeros((len(sets), len(sets)))
    width = MATRIX_CELLS // len(sets) + 1
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [first, first + width])
        has = np.zeros((len(sets), min(width, int(column[-1]) + 1 - first)), np.float32)
        has[owner[a:b], column[a:b] - first] = 1
        common += has @ has.T
    return common


def joining_links(linked: np.ndarray) -> Iterator[tuple[int, int]]:
    """Pairs that join the components of a symmetric link matrix: each component's first member with its others."""
    left = linked.any(axis=1)
    for first in np.flatnonzero(left):
        if left[first]:
            found = np.zeros(len(left), bool)
            found[first] = True
            new = found
            while new.any():
                new = linked[new].any(axis=0) & ~found
                found = found | new
            left &= ~found
            yield from ((int(first), int(x)) for x in np.flatnonzero(found) if x != first)


def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each ``pivot, cell``; they arrive next to each other."""
    key, held = None, []
    for b in batches:
        pivot, cell = b["pivot"].to_numpy(), b["cell"].to_numpy()
        edges = np.flatnonzero((pivot[1:] != pivot[:-1]) | (cell[1:] != cell[:-1])) + 1
        for x, y in zip([0, *edges.tolist()], [*edges.tolist(), len(pivot)]):
            if x == y:
                continue
            if held and key != (pivot[x], cell[x]):
                yield pa.Table.from_batches(held)
                held = []
            key = pivot[x], cell[x]
            held.append(b.slice(x, y - x))
    if held:
        yield pa.Table.from_batches(held)


def compare_cells(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` between different components within each cell of ``pivot, cell, node, component``."""

    def compare(batches):
        for rows in cells(batches):
            if len(rows) < 2:
                continue
            found = [np.frombuffer(x.as_buffer(), np.uint64) for x in rows["set"]]
            node, component = rows["node"].to_numpy(), rows["component"].to_numpy()
            size, common = np.array([len(s) for s in found]), common_shingles(found)
            # Whole numbers decide: 100 * common >= 80 * union.
            linked = 100 * common >= percent * (size[:, None] + size - common)
            pairs = np.array(list(joining_links(linked & (component[:, None] != component))), np.int64).reshape(-1, 2)
            yield pa.record_batch([pa.array(node[pairs[:, 0]]), pa.array(node[pairs[:, 1]])], ["a", "b"])

    rows = members.join(sets.select("node", "set"), "node").select("pivot", "cell", "node", "component", "set")
    return rows.repartition("pivot", "cell").sortWithinPartitions("pivot", "cell").mapInArrow(compare, "a long, b long")


def blocks_for(nodes: Column, shingles: Column) -> Column:
    return F.greatest(F.ceil(nodes / BLOCK_NODES), F.ceil(shingles / BLOCK_SHINGLES), F.lit(1))


def candidate_groups(keys: DataFrame, sizes: DataFrame, similarity: float) -> DataFrame:
    """``pivot, node, size, blocks``: nodes that met the same pivot, without those too long or short for all others."""
    weights = keys.groupBy("node").agg(F.sum("members").alias("weight"))
    pivots = keys.join(weights, "node").groupBy("key").agg(F.max_by("node", F.struct("weight", "node")).alias("pivot"))
    # Sets that are similar enough differ by one size class at most.
    size_class = F.floor(F.log("size") / (log(1 / similarity) + 1e-6))
    groups = keys.join(pivots, "key").select("pivot", "node").distinct().join(sizes, "node").withColumn("class", size_class)
    counts = groups.groupBy("pivot", "class").agg(F.count(F.lit(1)).alias("n"))
    around = counts.select("pivot", F.explode(F.array(*(F.col("class") + d for d in (-1, 0, 1)))).alias("class"), "n")
    matched = around.groupBy("pivot", "class").agg(F.sum("n").alias("n")).where("n > 1").drop("n")
    groups = groups.join(matched, ["pivot", "class"])
    totals = groups.groupBy("pivot").agg(blocks_for(F.count(F.lit(1)), F.sum("size")).alias("blocks"))
    return groups.join(totals, "pivot").select("pivot", "node", "size", "blocks")


def first_cells(groups: DataFrame) -> DataFrame:
    """Each node in one block of its group, the pivot in every block."""
    everywhere = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    own = F.array(F.pmod(F.xxhash64("node"), "blocks"))
    cell = F.explode(F.when(F.col("node") == F.col("pivot"), everywhere).otherwise(own)).alias("cell")
    return groups.select("pivot", cell, "node", F.col("node").alias("component"))


def remaining_cells(groups: DataFrame, components: DataFrame) -> DataFrame:
    """Pairs of blocks that bring members outside a group's largest component together with all others.

    Blocks ``0 .. few - 1`` hold the members outside, the next ``many`` the largest component.
    """
    placed = groups.where("blocks > 1").join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    parts = placed.groupBy("pivot", "component").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("size"))
    largest = parts.groupBy("pivot").agg(
        F.max(F.struct("n", "component", "size")).alias("top"), F.sum("n").alias("n"), F.sum("size").alias("size")
    )
    plan = largest.where("n > top.n").select(
        "pivot",
        F.col("top.component").alias("main"),
        blocks_for(F.col("n") - F.col("top.n"), F.col("size") - F.col("top.size")).alias("few"),
        blocks_for(F.col("top.n"), F.col("top.size")).alias("many"),
    )
    spread = F.xxhash64("node")
    block = F.when(F.col("component") == F.col("main"), F.col("few") + F.pmod(spread, "many")).otherwise(F.pmod(spread, "few"))
    total = F.col("few") + F.col("many")
    as_first = F.when(
        F.col("block") < F.col("few"),
        F.transform(F.sequence(F.col("block"), total - 1), lambda other: F.col("block") * total + other),
    ).otherwise(F.array().cast("array<bigint>"))
    as_second = F.transform(
        F.sequence(F.lit(0).cast("long"), F.least("block", F.col("few") - 1)), lambda other: other * total + F.col("block")
    )
    cell = F.explode(F.array_union(as_first, as_second)).alias("cell")
    return placed.join(plan, "pivot").withColumn("block", block).select("pivot", cell, "node", "component")


def table_keys(nodes: DataFrame) -> DataFrame:
    """``key, node`` for every table in which a node can meet another one.

    A sketch value that no other node has takes part in no shared key, so keys
    are formed only from the values seen at least twice.
    """
    values = nodes.select("node", F.posexplode("sketches").alias("i", "value"))
    seen = values.groupBy("i", "value").agg(F.count(F.lit(1)).alias("times")).where("times > 1").drop("times")
    alive = values.join(seen, ["i", "value"]).groupBy("node").agg(F.sort_array(F.collect_list(F.struct("i", "value"))).alias("s"))
    pairs = F.flatten(
        F.transform(
            "s",
            lambda x: F.transform(
                F.filter("s", lambda y: y["i"] > x["i"]), lambda y: F.xxhash64(x["i"], x["value"], y["i"], y["value"])
            ),
        )
    )
    return alive.where(F.size("s") > 1).select(F.explode(pairs).alias("key"), "node")


def find_near_copies(
    docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept, text_hash``.

    The smallest id of a component is kept.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    text = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    rows = text.select("doc_id", F.xxhash64("text").alias("text_hash"), sketch(F.col("text"), shingle_words).alias("s"))
    rows = rows.select("doc_id", "text_hash", "s.*")
    rows = write_table(rows, new_run_dir(spark, "sketches"))
    # One document with an id stands for all that have the same set.
    nodes = rows.where("n > 0").groupBy("node", "sketches").agg(F.min("doc_id").alias("doc_id"))
    nodes = write_table(nodes, new_run_dir(spark, "distinct-sets"))

    keys = table_keys(nodes)
    met = keys.groupBy("key").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    keys = write_table(keys.join(met, "key"), new_run_dir(spark, "tables"))
    members = nodes.join(keys.select("node").distinct(), "node").select(F.col("node").alias("member"), F.col("doc_id").alias("id"))
    sets = text.join(members, text.doc_id.eqNullSafe(members.id)).select("member", shingle_set(F.col("text"), shingle_words).alias("s"))
    sets = write_table(sets.where("s.node = member").select("s.*").dropDuplicates(["node"]), new_run_dir(spark, "shingles"))

    percent = round(100 * similarity)
    groups = write_table(candidate_groups(keys, sets.select("node", "size"), similarity), new_run_dir(spark, "candidates"))
    links = write_table(compare_cells(first_cells(groups), sets, percent), new_run_dir(spark, "links"))
    components = write_table(connected_components(links), new_run_dir(spark, "groups"))
    remaining = write_table(remaining_cells(groups, components), new_run_dir(spark, "open-groups"))
    if not remaining.isEmpty():
        more = write_table(compare_cells(remaining, sets, percent), new_run_dir(spark, "links"))
        components = write_table(connected_components(links.union(more)), new_run_dir(spark, "groups"))

    placed = nodes.join(components, "node", "left").select("node", "doc_id", F.coalesce("component", "node").alias("component"))
    smallest = placed.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    found = rows.join(placed.join(smallest, "component").select("node", "component_id"), "node", "left")
    component = F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return found.select(
        "doc_id",
        F.col("n").alias("n_shingles"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
        "text_hash",
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Components of the folder's documents that share at least 80 of 100 four-word shingles."""
    return find_near_copies(read_text_table(spark, folder, "documents"), shingle_words=4)
