"""Blocked Bloom filters: approximate sets of 64-bit hashes of bounded size."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from sparkseries.llm.text import mix

BITS_PER_KEY = 16
BLOCK_WORDS = 8
# Larger sets share this many bytes: more keys pass that are not in the set, none is missed.
MOST_BYTES = 16 << 20
_TURNS = np.arange(6, 6 * (BLOCK_WORDS + 1), 6, dtype=np.uint64)


def _places(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """For each hash its block, and the bit it sets in each word of the block."""
    mixed = mix(hashes.view(np.uint64))
    block = ((mixed >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int64)
    bits = np.uint64(1) << ((mix(mixed)[:, None] >> _TURNS[None, :]) & np.uint64(63))
    return block, bits


class BlockedBloom:
    """Each key sets one bit in every word of one 64-byte block, so a test touches one cache line."""

    def __init__(self, words: np.ndarray):
        self.words = words

    @classmethod
    def of(cls, keys: DataFrame, column: str, most_bytes: int = MOST_BYTES) -> BlockedBloom:
        """Filter holding every non-null value of the long ``column``; built by the tasks, merged by word."""
        count = keys.count()
        blocks = max(1, min(count * BITS_PER_KEY // 512 + 1, most_bytes // (8 * BLOCK_WORDS)))

        def fill(batches):
            words = np.zeros((blocks, BLOCK_WORDS), np.uint64)
            for b in batches:
                block, bits = _places(b[0].drop_null().to_numpy(), blocks)
                np.bitwise_or.at(words, block, bits)
            words = words.reshape(-1)
            used = np.flatnonzero(words)
            yield pa.record_batch([pa.array(used), pa.array(words[used].view(np.int64))], ["word", "bits"])

        parts = keys.select(column).mapInArrow(fill, "word long, bits long")
        merged = parts.groupBy("word").agg(F.bit_or("bits").alias("bits")).toPandas()  # most_bytes / 8 rows or fewer
        words = np.zeros(blocks * BLOCK_WORDS, np.uint64)
        words[merged["word"].to_numpy(np.int64)] = merged["bits"].to_numpy(np.int64).view(np.uint64)
        return cls(words.reshape(blocks, BLOCK_WORDS))

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """True for every key of the set, and for few others."""
        block, bits = _places(hashes, len(self.words))
        return ((self.words[block] & bits) == bits).all(axis=1)

    def test(self, hashes: Column) -> Column:
        """Boolean column form of ``may_hold`` for a column without nulls."""

        @F.arrow_udf(BooleanType())
        def check(values: pa.Array) -> pa.Array:
            return pa.array(self.may_hold(values.to_numpy()))

        return check(hashes)
