"""Exact search for the best-matching vectors, with a KD-tree for each shard of the table.

Components are rounded down to whole steps (``scale`` to a unit) and the score of two
vectors is their inner product, so scores are exact integers.  A shard is up to
``SHARD_ROWS`` vectors of one task: medians split it along its widest side, and each
node keeps the tight box around its vectors.  No vector in a box can score higher with
a query than the box's best corner, so queries open their most promising node first
and stop when no node left can reach their ``k``-th best score.

The queries lie in the shared folder, and tasks read them in blocks.  Candidates are
searched in waves of growing size; each wave starts from the scores of those before, so
few results beyond the final ones are kept, however large the table.

Vectors that are null, hold null or non-finite components or have an unusual
length take no part, nor do rows without an id.  A row is not compared with rows
of its own id.  Repeated query rows are answered each.  Equal scores rank by id.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkseries.llm.text import read_text_table
from sparkseries.llm.vectors import matrix, usable_vectors
from sparkseries.sources.workspace import new_run_dir, write_table

SCALE = 64
RESULTS = 20
SHARD_ROWS = 32_768
LEAF_ROWS = 1024
QUERY_ROWS = 4096
FIRST_WAVE_ROWS = 1 << 20
WAVE_GROWTH = 8
FOUND = "query long, vec_id long, score long"


def whole_steps(vectors: np.ndarray, scale: int) -> np.ndarray:
    return np.floor(vectors * scale)


def exact_type(a: np.ndarray, b: np.ndarray):
    """The fastest number type in which inner products of the rows of ``a`` and ``b`` are exact."""
    reach = np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1]
    return np.float32 if reach < 2**24 else np.float64 if reach < 2**53 else object


def as_type(x: np.ndarray, kind) -> np.ndarray:
    return np.vectorize(int, otypes=[object])(x) if kind is object else x.astype(kind)


class KdTree:
    """Vectors in boxes: node ``i`` holds rows ``start[i]:stop[i]`` of ``points``; ``children`` is -1 for a leaf."""

    def __init__(self, points: np.ndarray, ids: np.ndarray, leaf_rows: int):
        order = np.arange(len(points))
        self.start, self.stop, self.children = [0], [len(points)], []
        low, high = [], []
        for node in range(1 << 62):
            if node == len(self.start):
                break
            a, b = self.start[node], self.stop[node]
            mine = points[order[a:b]]
            low.append(mine.min(axis=0))
            high.append(mine.max(axis=0))
            if b - a <= leaf_rows:
                self.children.append(-1)
                continue
            middle = (b - a) // 2
            side = np.argmax(high[-1] - low[-1])
            order[a:b] = order[a:b][np.argpartition(mine[:, side], middle)]
            self.children.append(len(self.start))
            self.start += [a, a + middle]
            self.stop += [a + middle, b]
        self.children = np.array(self.children)
        self.low, self.high = np.array(low), np.array(high)
        self.points, self.ids = points[order], ids[order]

    def search(self, queries: np.ndarray, own: np.ndarray, floor: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query number, id and score of each query's ``k`` best vectors that score at least its ``floor``.

        All queries advance together; each step every query opens its best node.
        """
        kind = exact_type(self.points, queries)
        points, low, high, queries = (as_type(x, kind) for x in (self.points, self.low, self.high, queries))
        up, down = np.maximum(queries, 0), np.minimum(queries, 0)
        lost = -np.inf
        bound = np.full((len(queries), len(low)), lost, kind)
        bound[:, 0] = (up * high[0] + down * low[0]).sum(axis=1)
        best = np.full((len(queries), k), lost, kind)  # the k best scores so far, the least first
        best[:] = floor[:, None]
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, kind))]
        open_ = np.arange(len(queries))
        while len(open_):
            node = bound[open_].argmax(axis=1)
            alive = (bound[open_, node] >= best[open_, 0]) & (bound[open_, node] > lost)
            open_, node = open_[alive], node[alive]
            bound[open_, node] = lost
            child = self.children[node]
            for side in (0, 1):
                q, c = open_[child >= 0], child[child >= 0] + side
                bound[q, c] = (up[q] * high[c] + down[q] * low[c]).sum(axis=1)
            for leaf in np.unique(node[child < 0]):
                q = open_[node == leaf]
                rows = slice(self.start[leaf], self.stop[leaf])
                ids, score = self.ids[rows], queries[q] @ points[rows].T
                same = np.flatnonzero(np.isin(own[q], ids))
                score[same] = np.where(ids[None, :] == own[q[same], None], lost, score[same])
                some = np.flatnonzero(score.max(axis=1) >= best[q, 0])
                q, score = q[some], score[some]
                top = np.partition(score, score.shape[1] - k, axis=1)[:, -k:] if score.shape[1] > k else score
                best[q] = np.sort(np.hstack([best[q], top]), axis=1)[:, -k:]
                i, j = np.nonzero((score >= best[q, :1]) & (score > lost))
                found.append((q[i], ids[j], score[i, j]))
        query, ids, score = (np.concatenate(x) for x in zip(*found))
        good = score >= best[query, 0]
        query, ids, score = query[good], ids[good], score[good]
        order = np.lexsort((ids, -score, query))
        place = np.arange(len(order)) - np.searchsorted(query[order], query[order])
        order = order[place < k]
        return query[order], ids[order], score[order]


def shards(batches, size: int, scale: int, rows: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and whole-step vectors of a task's rows, up to ``rows`` and one batch at a time."""
    ids, parts = [], []
    for b in batches:
        if b.num_rows:
            ids.append(b["id"].to_numpy())
            parts.append(whole_steps(matrix(b["vector"], size), scale))
        if sum(map(len, ids)) >= rows:
            yield np.concatenate(ids), np.concatenate(parts)
            ids, parts = [], []
    if ids:
        yield np.concatenate(ids), np.concatenate(parts)


def query_blocks(files: list[str]) -> Iterator[pa.RecordBatch]:
    for file in files:
        store, place = fs.FileSystem.from_uri(file)
        with store.open_input_file(place) as source:
            yield from pq.ParquetFile(source).iter_batches(QUERY_ROWS)


def search_shards(rows: DataFrame, queries: DataFrame, size: int, scale: int, k: int, leaf_rows: int) -> DataFrame:
    """``FOUND``: the best ``k`` of each shard of ``rows`` for each written query, if they reach its ``floor``."""
    files = queries.inputFiles()

    def search(batches):
        for ids, points in shards(batches, size, scale, SHARD_ROWS):
            tree = KdTree(points, ids, leaf_rows)
            for block in query_blocks(files):
                if not block.num_rows:
                    continue
                wanted = whole_steps(matrix(block["vector"], size), scale)
                floor = block["floor"].cast(pa.float64(), safe=False).fill_null(-np.inf).to_numpy(zero_copy_only=False)
                query, found, score = tree.search(wanted, block["id"].to_numpy(), floor, k)
                if score.dtype == object:
                    score = np.array([max(-(1 << 63), min(int(s), (1 << 63) - 1)) for s in score], np.int64)
                yield pa.record_batch(
                    [block["query"].take(pa.array(query)), pa.array(found), pa.array(score.astype(np.int64))],
                    ["query", "vec_id", "score"],
                )

    return rows.mapInArrow(search, FOUND)


def keep_best(found: DataFrame, k: int) -> DataFrame:
    """``FOUND`` with ``rank``: the ``k`` best of each query."""
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest_vectors(
    table: DataFrame,
    is_query: Column,
    k: int = RESULTS,
    scale: int = SCALE,
    first_wave_rows: int = FIRST_WAVE_ROWS,
    leaf_rows: int = LEAF_ROWS,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` highest inner products of each query row with all other rows.

    ``is_query`` is a condition on ``id``.  Scores beyond 64 bits are given as the nearest such number.
    """
    spark = table.sparkSession
    rows, size = usable_vectors(table, id_col, vector_col)
    rows = rows.where(F.col("id").isNotNull())
    asked = rows.where(is_query).select(F.monotonically_increasing_id().alias("query"), "id", "vector")
    queries = write_table(asked.withColumn("floor", F.lit(None).cast("long")), new_run_dir(spark, "queries"))
    # Each wave takes the rows whose hash falls below its share of all hashes, and no earlier wave took.
    share, shares = 1.0, [1.0]
    n = rows.count()
    while n * share > first_wave_rows:
        share /= WAVE_GROWTH
        shares.append(share)
    chance = F.pmod(F.xxhash64("id"), F.lit(1 << 40)) / float(1 << 40)
    done, waves = 0.0, []
    for share in reversed(shares):
        part = rows if len(shares) == 1 else rows.where((chance >= done) & (chance < share))
        found = search_shards(part, queries, size, scale, k, leaf_rows)
        waves.append(write_table(keep_best(found, k), new_run_dir(spark, "found")))
        done = share
        if share < 1:
            best = keep_best(reduce(DataFrame.union, waves).drop("rank"), k).where(F.col("rank") == k)
            floors = best.select("query", F.col("score").alias("floor"))
            queries = write_table(queries.drop("floor").join(floors, "query", "left"), new_run_dir(spark, "queries"))
    found = waves[0] if len(waves) == 1 else keep_best(reduce(DataFrame.union, waves).drop("rank"), k)
    names = queries.select("query", F.col("id").alias("query_id"))
    return found.join(names, "query").select("query_id", "rank", "vec_id", "score")


def matching_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every embedding whose id is divisible by 20, among all others."""
    return nearest_vectors(read_text_table(spark, folder, "embeddings"), F.col("id") % 20 == 0)
