"""Vectorised words and fingerprints of Arrow text columns, and table access shared by the operators.

Fingerprints are 64-bit polynomial sums, so the fingerprint of any run of
bytes or words comes from two entries of one prefix sum.  Everything works on
whole texts; batches are processed in pieces of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkseries.sources.workspace import new_run_dir, write_table

PIECE_BYTES = 128 << 10
# Bytes of rows that Spark hands to Python at a time; executor and worker each hold several copies.
BATCH_BYTES = 4 << 20
_BASE, _WORD_BASE = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F  # odd, so they have inverses modulo 2**64

# Bytes that separate words written with white space: U+0020 and U+0009 to U+000D.
SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
# Bytes outside words of letters and digits; every byte of a non-ASCII character belongs to a word.
PUNCTUATION = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])


def read_text_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def bound_batches(spark: SparkSession) -> None:
    """Keep Arrow batches of long texts small in this session, unless it already has a bound of its own."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    if name not in spark.conf.getAll:
        spark.conf.set(name, str(BATCH_BYTES))


def number_rows(docs: DataFrame) -> DataFrame:
    """``row, doc``: each row with a number of its own, written once so that it stays the same."""
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc"))
    return write_table(numbered, new_run_dir(docs.sparkSession, "numbered"))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a one-to-one mapping)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=8)
def _powers(base: int) -> np.ndarray:
    """Enough for one piece of texts."""
    return _count_powers(base, 2 * PIECE_BYTES)


def _count_powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64, out=out)


def powers(base: int, n: int) -> np.ndarray:
    """``base**0 .. base**(n-1)`` modulo 2**64; only those of a very long text are counted anew."""
    return _powers(base)[:n] if n <= 2 * PIECE_BYTES else _count_powers(base, n)


def run_sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Polynomial fingerprint of ``values[start:end]`` for each pair, independent of where the run lies."""
    prefix = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers(base, len(values)), out=prefix[1:])
    return mix((prefix[ends] - prefix[starts]) * powers(pow(base, -1, 1 << 64), len(values) + 1)[starts])


@lru_cache(maxsize=2)
def _byte_values(fold_case: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    if fold_case:
        values[65:91] = values[97:123]
    return values


@dataclass
class Words:
    """Words of some consecutive texts: ``bounds[i]:bounds[i + 1]`` are the words of text ``first + i``."""

    first: int
    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    prints: np.ndarray

    def windows(self, size: int) -> np.ndarray:
        """Fingerprint of the ``size`` words from each word on; those that cross a text's end mean nothing."""
        n = len(self.prints)
        if n < size:
            return np.zeros(0, dtype=np.uint64)
        at = np.arange(n - size + 1)
        return run_sums(self.prints, at, at + size, _WORD_BASE)


def text_bytes(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the offsets between them; a null text is empty."""
    text = text.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(text.buffers()[1], dtype=np.int64)[text.offset : text.offset + len(text) + 1]
    data = text.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def words_of(text: pa.Array, separators: np.ndarray, fold_case: bool = False) -> Iterator[Words]:
    """Words of each text between ``separators`` (a table of 256 flags), ``PIECE_BYTES`` of texts at a time."""
    if not len(text):
        return
    data, offsets = text_bytes(text)
    i = 0
    while i < len(text):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + PIECE_BYTES, side="right")) - 1)
        piece, edge = data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]
        inside = np.zeros(len(piece) + 2, dtype=bool)
        inside[1:-1] = ~separators[piece]
        new_text = np.zeros(len(piece) + 1, dtype=bool)
        new_text[edge] = True
        starts = np.flatnonzero(inside[1:] & (~inside[:-1] | new_text))
        ends = np.flatnonzero(inside[:-1] & (~inside[1:] | new_text))
        prints = run_sums(_byte_values(fold_case)[piece], starts, ends, _BASE)
        yield Words(i, piece, np.searchsorted(starts, edge), starts, ends, prints)
        i = j
