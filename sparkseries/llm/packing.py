"""Packing documents into training sequences of a fixed number of tokens.

A document longer than a sequence is cut into full pieces; only its first piece
may be shorter.  What remains is bin packing over at most ``capacity`` distinct
lengths, so the plan is made from the histogram of lengths, whose size does not
depend on the number of documents.  Its configuration linear program (how often
to use each way of filling a sequence) is solved by multiplicative weights: a
knapsack dynamic program finds the most valuable fillings, each is used for a
small share of its pieces, and lengths lose value as they are covered, until all
are.  The solution is rounded down; best fit places the rest.

Spark then numbers the pieces of each length and looks up their places.
Null texts hold the end id alone.  Rows that repeat a document id are packed
like any other row.
"""

from __future__ import annotations

import zlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from sparkseries.llm.text import bound_batches, read_text_table
from sparkseries.llm.tokens import token_lists, tokenizer_path
from sparkseries.sources.workspace import new_run_dir, write_table

CAPACITY = 1024
END_ID = 2
# Share of a length covered in one round, how fast covered lengths lose value, and how far below the best a filling may be.
STEP = 0.05
DECAY = 3.0
NEARLY = 0.02

PLACE = StructType([StructField("sequence_id", LongType()), StructField("offset", LongType())])


def cut(total: int, capacity: int) -> list[tuple[int, int]]:
    """``(start, length)`` of a document's pieces; all but the first are full."""
    first = total % capacity or min(total, capacity)
    return [(0, first), *((at, capacity) for at in range(first, total, capacity))]


def most_valuable_fillings(value: np.ndarray, lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, list[int]]:
    """For every room up to ``capacity``: the highest total value that fits, and the position in ``lengths`` to take first.

    Of equal values the longest length is taken, so short ones are left for the gaps; -1 leaves one token free.
    """
    best, taken = np.zeros(capacity + 1), [-1] * (capacity + 1)
    by_length = np.full(capacity + 1, -np.inf)
    by_length[capacity - lengths] = value
    position = np.zeros(capacity + 1, np.int64)
    position[lengths] = np.arange(len(lengths))
    for room in range(1, capacity + 1):
        gain = by_length[capacity - room : capacity] + best[:room]
        rest = int(gain.argmax())
        best[room] = best[room - 1]
        if gain[rest] > best[room]:
            best[room], taken[room] = gain[rest], int(position[room - rest])
    return best, taken


def solve_fillings(lengths: np.ndarray, counts: np.ndarray, capacity: int) -> dict[tuple[tuple[int, int], ...], float]:
    """Fractional solution of the configuration program: how often to use each filling ``(position, pieces), ...``.

    Each round covers at most ``STEP`` of a length, so no filling is used up before the values change.
    """
    size, covered = lengths.tolist(), np.zeros(len(lengths))
    solution: dict[tuple[tuple[int, int], ...], float] = {}
    while (still := np.flatnonzero(covered < counts * (1 - 1e-9))).size:
        # Lengths are worth their tokens at first; the more is covered, the less.
        share = covered[still] / counts[still]
        value = lengths[still] * np.exp(-DECAY * (share - share.min()))
        best, taken = most_valuable_fillings(value, lengths[still], capacity)
        with_own = value + best[capacity - lengths[still]]
        may_add = np.minimum(STEP * counts, counts - covered).tolist()
        place = still.tolist()
        # The best filling around each length, where it is nearly as good as the best of all.
        for own in np.flatnonzero(with_own >= (1 - NEARLY) * best[capacity])[::-1].tolist():
            filling, room = {place[own]: 1}, capacity - size[place[own]]
            while room > 0:
                if taken[room] < 0:
                    room -= 1
                else:
                    i = place[taken[room]]
                    filling[i] = filling.get(i, 0) + 1
                    room -= size[i]
            times = min(may_add[i] / k for i, k in filling.items())
            if times > 0:
                for i, k in filling.items():
                    may_add[i] = max(may_add[i] - k * times, 0.0)
                    covered[i] += k * times
                key = tuple(sorted(filling.items()))
                solution[key] = solution.get(key, 0.0) + times
    return solution


def fullest_filling(lengths: np.ndarray, left: np.ndarray, capacity: int) -> dict[int, int]:
    """The longest piece left with those that best fill the room beside it."""
    have = np.flatnonzero(left)[::-1].tolist()
    room = capacity - int(lengths[have[0]])
    filling, steps, sums = {have[0]: 1}, [], 1  # bit n of ``sums``: some pieces have n tokens together
    for i in have:
        size = int(lengths[i])
        n, k = min(int(left[i]) - (i == have[0]), room // size), 1
        while n > 0 and not sums >> room & 1:
            k = min(k, n)
            steps.append((sums, i, k))
            sums |= (sums << k * size) & ((2 << room) - 1)
            n, k = n - k, 2 * k
    at = sums.bit_length() - 1
    for before, i, k in reversed(steps):
        if not before >> at & 1:
            filling[i] = filling.get(i, 0) + k
            at -= k * int(lengths[i])
    return filling


def plan_sequences(histogram: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """``(number of sequences, {length: pieces in each})`` covering the histogram exactly."""
    plan = [(histogram[capacity], {capacity: 1})] if histogram.get(capacity) else []
    lengths = np.array(sorted(x for x in histogram if x < capacity), dtype=np.int64)
    if not len(lengths):
        return plan
    left = np.array([histogram[int(x)] for x in lengths], dtype=np.int64)

    def use(filling: dict[int, int], most: float) -> None:
        times = int(min(most, *(left[i] // k for i, k in filling.items())))
        if times > 0:
            for i, k in filling.items():
                left[i] -= k * times
            plan.append((times, {int(lengths[i]): k for i, k in filling.items()}))

    for filling, times in solve_fillings(lengths, left.astype(float), capacity).items():
        use(dict(filling), times + 1e-6)  # a whole number may have come out slightly smaller
    while left.any():
        use(fullest_filling(lengths, left, capacity), np.inf)
    return plan


def place_pieces(plan: list[tuple[int, dict[int, int]]]):
    """Column function ``(length, number among that length) -> sequence_id, offset`` of a plan."""
    runs: dict[int, list[tuple[int, int, int, int]]] = {}
    used: dict[int, int] = {}
    sequence = 0
    for times, filling in plan:
        offset = 0
        for length, k in filling.items():
            first = used.get(length, 0)
            runs.setdefault(length, []).append((first, k, sequence, offset))
            used[length] = first + k * times
            offset += k * length
        sequence += times
    tables = {length: np.array(x, dtype=np.int64).T for length, x in runs.items()}

    @F.arrow_udf(PLACE)
    def place(length: pa.Array, number: pa.Array) -> pa.Array:
        length, number = length.to_numpy(), number.to_numpy()
        sequence_id, offset = np.zeros(len(length), np.int64), np.zeros(len(length), np.int64)
        for x in np.unique(length):
            mine = np.flatnonzero(length == x)
            first, k, start, shift = tables[int(x)]
            run = np.searchsorted(first, number[mine], side="right") - 1
            nth = number[mine] - first[run]
            sequence_id[mine], offset[mine] = start[run] + nth // k[run], shift[run] + nth % k[run] * x
        return pa.StructArray.from_arrays([pa.array(sequence_id), pa.array(offset)], ["sequence_id", "offset"])

    return place


def cut_batch(batch: pa.RecordBatch, capacity: int, end_id: int, path: str) -> pa.RecordBatch:
    """``doc_id, piece, start, length, ids_crc32`` of all pieces of a batch of ``doc_id, text``."""
    lists = token_lists(batch["text"], end_id, path)
    ids, offsets = lists.values.to_numpy(), lists.offsets.to_numpy().tolist()
    rows = [
        (row, piece, at, n, zlib.crc32(ids[first + at : first + at + n]))
        for row, (first, last) in enumerate(pairwise(offsets))
        for piece, (at, n) in enumerate(cut(last - first, capacity))
    ]
    row, piece, start, length, crc = np.array(rows, np.int64).reshape(-1, 5).T
    columns = [batch["doc_id"].take(pa.array(row)), pa.array(piece.astype(np.int32)), *map(pa.array, (start, length, crc))]
    return pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])


def pack_documents(
    docs: DataFrame,
    capacity: int = CAPACITY,
    end_id: int = END_ID,
    tokenizer: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``."""
    spark = docs.sparkSession
    bound_batches(spark)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    path = tokenizer_path(tokenizer)

    # One pass cuts and counts, so each task has one Python worker and one tokenizer.
    def cut_and_count(batches):
        part, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for b in (cut_batch(x, capacity, end_id, path) for x in batches):
            length = b["length"].to_numpy()
            order = np.argsort(length, kind="stable")
            found, first, n = np.unique(length[order], return_index=True, return_counts=True)
            nth = np.empty(len(length), np.int64)
            nth[order] = np.arange(len(length)) - np.repeat(first, n) + np.repeat(seen[found], n)
            seen[found] += n
            columns = [*b.columns, pa.array(np.full(len(length), part, np.int32)), pa.array(nth)]
            yield pa.record_batch(columns, [*b.schema.names, "part", "nth"])

    id_type = texts.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long, part int, nth long"
    cuts = write_table(texts.mapInArrow(cut_and_count, schema), new_run_dir(spark, "pieces"))

    counts = cuts.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n"))
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = counts.select("part", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shift"))
    place = place_pieces(plan_sequences(histogram, capacity))
    return (
        cuts.join(shifts, ["part", "length"])
        .withColumn("at", place("length", F.col("shift") + F.col("nth")))
        .select("doc_id", "piece", "start", "length", "ids_crc32", "at.sequence_id", "at.offset")
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document packed into sequences of 1,024 tokens."""
    return pack_documents(read_text_table(spark, folder, "documents"))
