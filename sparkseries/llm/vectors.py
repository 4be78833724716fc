"""Usable vectors of a table, as the operators on embeddings read them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(table: DataFrame, id_col: str, vector_col: str) -> tuple[DataFrame, int]:
    """``id, vector`` of the rows that can be compared, and the number of components.

    Left out are null vectors, those with null or non-finite components, and
    those of another length than the most common one (the greatest of several).
    The length is 0 if nothing is left.
    """
    vector = F.col(vector_col).cast("array<double>")
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = table.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector")).where((F.size("vector") > 0) & ~bad)
    sizes = rows.groupBy(F.size("vector").alias("size")).agg(F.count(F.lit(1)).alias("n"))
    most = sizes.orderBy(F.desc("n"), F.desc("size")).first()
    size = most["size"] if most else 0
    return rows.where(F.size("vector") == size), size


def matrix(vectors: pa.Array, size: int) -> np.ndarray:
    """Vectors of one Arrow list column as the rows of an array."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
