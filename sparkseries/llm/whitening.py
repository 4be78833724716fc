"""Whitening of embeddings along the leading principal components of their covariance.

The covariance matrix is never built.  The eigenvectors come from its products with
a few vectors at a time; each product is one pass over the centred rows, kept
as blocks of integers in the shared folder, and only sums over all rows reach the driver.

Components are rounded down to whole steps (``scale`` to a unit) and shifted by
``shift`` before anything is fitted, so counts and sums are exact.  Vectors that are
null, hold null or non-finite components or have an unusual length are left
out.  Repeated rows count and are returned as often as they stand in the table.
Components along which nothing varies are not returned.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkseries.llm.eigen import largest_eigenpairs
from sparkseries.llm.text import read_text_table
from sparkseries.llm.vectors import matrix, usable_vectors
from sparkseries.sources.workspace import new_run_dir, write_table

COMPONENTS = 8
SCALE, SHIFT = 1024, 100_000
BLOCK_BYTES = 8 << 20
WHITENED = (
    "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
)


def whole_steps(vectors: np.ndarray, scale: int, shift: int) -> np.ndarray:
    return np.floor(vectors * scale).astype(np.int64) + shift


def write_blocks(rows: DataFrame, size: int, scale: int, shift: int) -> DataFrame:
    """``block``: whole-step vectors of up to ``BLOCK_BYTES`` together, as 64-bit integers."""
    most = max(1, BLOCK_BYTES // (8 * size))

    def pack(batches):
        for b in batches:
            x = whole_steps(matrix(b["vector"], size), scale, shift)
            for at in range(0, len(x), most):
                yield pa.record_batch([pa.array([x[at : at + most].tobytes()], pa.binary())], ["block"])

    return write_table(rows.select("vector").mapInArrow(pack, "block binary"), new_run_dir(rows.sparkSession, "vector-blocks"))


def sum_over_blocks(blocks: DataFrame, size: int, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """Sum of the small matrices ``part(vectors)`` over all blocks."""
    width = part(np.zeros((1, size), np.int64)).shape[1]
    names = [f"c{i}" for i in range(width)]

    def compute(batches):
        total = 0
        for b in batches:
            for x in b["block"]:
                total = total + part(np.frombuffer(x.as_buffer(), np.int64).reshape(-1, size))
        if isinstance(total, np.ndarray):
            yield pa.record_batch([pa.array(np.arange(len(total))), *map(pa.array, total.T)], ["line", *names])

    parts = blocks.mapInArrow(compute, ", ".join(["line long", *(f"{n} {kind}" for n in names)]))
    lines = parts.groupBy("line").agg(*(F.sum(n).alias(n) for n in names)).toPandas().sort_values("line")
    return lines[names].to_numpy()


def exact_deviation(x: np.ndarray, sums: np.ndarray, n: int) -> pa.Array:
    """Sum of ``(n * x - sums)**2`` over each row; null where it passes 64 bits."""
    reach = float(np.abs(n * x.astype(float) - sums).max(initial=0))
    if reach * reach * x.shape[1] < 2.0**62:
        return pa.array(((n * x - sums) ** 2).sum(axis=1))
    total = ((n * x.astype(object) - sums.astype(object)) ** 2).sum(axis=1)
    return pa.array([t if t < 1 << 63 else None for t in total], pa.int64())


def whiten(
    table: DataFrame,
    components: int = COMPONENTS,
    scale: int = SCALE,
    shift: int = SHIFT,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """One row for each usable vector and component.

    ``whitened`` is the centred vector's projection on the component's unit vector over
    its standard deviation, ``explained`` the component's share of the variance,
    ``deviation`` the squared distance from the mean times the squared number
    ``n`` of vectors (null where it passes 64 bits), and ``identity_error`` the
    largest entry of the whitened covariance minus the identity.
    """
    spark = table.sparkSession
    rows, size = usable_vectors(table, id_col, vector_col)
    if not size:
        return spark.createDataFrame([], WHITENED)
    blocks = write_blocks(rows, size, scale, shift)
    first = sum_over_blocks(blocks, size, lambda x: np.stack([x.sum(axis=0), np.full(size, len(x))], axis=1), "long")
    sums, n = first[:, 0].astype(np.int64), int(first[0, 1])
    mean = sums / n

    def covariance_times(v: np.ndarray) -> np.ndarray:
        def part(x):
            centred = x - mean
            return centred.T @ (centred @ v)

        return sum_over_blocks(blocks, size, part) / n

    variance = sum_over_blocks(blocks, size, lambda x: ((x - mean) ** 2).sum(axis=0)[:, None]).sum() / n
    values, vectors = largest_eigenpairs(covariance_times, size, components)
    varies = values > 1e-12 * max(variance, 1e-300)
    values, vectors = values[varies], vectors[:, varies]
    if not len(values):
        return spark.createDataFrame([], WHITENED)
    directions = vectors / np.sqrt(values)

    def spread(x):
        white = (x - mean) @ directions
        return white.T @ white

    identity_error = float(np.abs(sum_over_blocks(blocks, size, spread) / n - np.eye(len(values))).max())
    explained = values / variance

    def project(batches):
        k = len(values)
        for b in batches:
            x = whole_steps(matrix(b["vector"], size), scale, shift)
            each = pa.array(np.repeat(np.arange(len(x)), k))
            columns = [
                b["id"].take(each),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(x) * k, n)),
                exact_deviation(x, sums, n).take(each),
                pa.array(((x - mean) @ directions).reshape(-1)),
                pa.array(np.tile(explained, len(x))),
                pa.array(np.full(len(x) * k, identity_error)),
            ]
            yield pa.record_batch(columns, [c.split()[0] for c in WHITENED.split(", ")])

    return rows.mapInArrow(project, WHITENED)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings along their eight leading components."""
    return whiten(read_text_table(spark, folder, "embeddings"))
