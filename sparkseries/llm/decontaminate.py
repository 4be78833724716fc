"""Finding benchmark passages in documents with an FM-index of each training shard.

A shard is a batch of documents.  Only runs of words that the benchmark also
uses, long enough for a window, can hold a passage; the index covers these runs.
It is made of the Burrows-Wheeler transform in a wavelet matrix, which answers
how often a word occurs before a place, and of sampled suffix positions.  All
windows of the benchmark are searched backwards together, their occurrences
located from the samples, and the spans merged per document.

Words are runs of letters and digits (any non-ASCII character counts as one),
with A to Z lower-cased.  A window is 13 words in a row of an item; a shorter item
is one window.  Null texts have no words.  Items that repeat an id count once.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from sparkseries.llm.text import PUNCTUATION, bound_batches, number_rows, read_text_table, words_of
from sparkseries.sources.workspace import new_run_dir, write_table

WINDOW = 13
SAMPLE_EVERY = 8
# Benchmark text sent to the executors at once; larger benchmarks are searched in several passes.
BENCHMARK_BYTES = 16 << 20

SPAN = StructType([StructField("first", IntegerType()), StructField("last", IntegerType())])
FOUND = StructType(
    [
        StructField("n_words", LongType()),
        StructField("n_hit", LongType()),
        StructField("items", ArrayType(StringType())),
        StructField("spans", ArrayType(SPAN)),
    ]
)


@dataclass
class Phrases:
    """Distinct windows of benchmark items: word numbers (0 behind short ones), and the items that have each."""

    vocabulary: np.ndarray
    words: np.ndarray
    sizes: np.ndarray
    items: list[list[str]]


def benchmark_phrases(items: list[tuple[str, str]], window: int) -> Phrases:
    texts = pa.array([text for _, text in items], pa.string())
    prints = [w.prints[a:b] for w in words_of(texts, PUNCTUATION, True) for a, b in zip(w.bounds[:-1], w.bounds[1:])]
    vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *prints]))
    owners: dict[tuple, set[str]] = {}
    for (name, _), p in zip(items, prints):
        numbers = (np.searchsorted(vocabulary, p) + 1).tolist()
        for at in range(max(1, len(numbers) - window + 1) if numbers else 0):
            owners.setdefault(tuple(numbers[at : at + window]), set()).add(name)
    words = np.zeros((len(owners), window), np.int64)
    for i, x in enumerate(owners):
        words[i, : len(x)] = x
    return Phrases(vocabulary, words, (words > 0).sum(axis=1), [sorted(x) for x in owners.values()])


def sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Suffix array by prefix doubling; every 0 in ``text`` ends its suffixes and sorts by place."""
    ends = np.cumsum(text == 0)
    rank = np.where(text == 0, ends - 1, text + ends[-1])
    step = 1
    while True:
        behind = np.zeros(len(rank), np.int64)
        behind[:-step] = rank[step:] + 1
        order = np.lexsort((behind, rank))
        new = np.ones(len(rank), bool)
        new[1:] = (rank[order][1:] != rank[order][:-1]) | (behind[order][1:] != behind[order][:-1])
        rank[order] = np.cumsum(new) - 1
        if new.all() or 2 * step >= len(rank):
            return order
        step *= 2


class ShardIndex:
    """FM-index of a sequence of word numbers in which 0 ends each run."""

    def __init__(self, text: np.ndarray):
        order = sort_suffixes(text)
        last = text[order - 1]  # the word before each suffix; a 0 before the first word of a run
        top = int(text.max())
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=top + 1))])
        self.levels = []
        self.bits = max(1, top.bit_length())
        symbols = last
        for level in reversed(range(self.bits)):
            bit = (symbols >> level) & 1
            ones = np.concatenate([[0], np.cumsum(bit)]).astype(np.int32)
            self.levels.append((level, ones, len(bit) - int(ones[-1])))
            symbols = np.concatenate([symbols[bit == 0], symbols[bit == 1]])
        sampled = (order % SAMPLE_EVERY == 0) | (last == 0)
        self.last, self.sampled = last, sampled
        self.sample_rank, self.samples = np.cumsum(sampled) - 1, order[sampled]

    def rank(self, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often ``word`` stands in the transform before place ``at``."""
        start = np.zeros(len(at), np.int64)
        for level, ones, zeros in self.levels:
            one = (word >> level) & 1 == 1
            start = np.where(one, zeros + ones[start], start - ones[start])
            at = np.where(one, zeros + ones[at], at - ones[at])
        return at - start

    def find(self, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the phrases that occur and the places where, one entry for each occurrence."""
        which = np.flatnonzero(phrases.words.max(axis=1, initial=0) < len(self.before) - 1)
        low, high = np.zeros(len(which), np.int64), np.full(len(which), len(self.last))
        for back in range(phrases.words.shape[1]):
            place = phrases.sizes[which] - 1 - back
            word = np.where(place >= 0, phrases.words[which, np.maximum(place, 0)], 0)
            low = np.where(place >= 0, self.before[word] + self.rank(word, low), low)
            high = np.where(place >= 0, self.before[word] + self.rank(word, high), high)
            some = high > low
            which, low, high = which[some], low[some], high[some]
        count = high - low
        row = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        steps, walking = np.zeros(len(row), np.int64), np.arange(len(row))
        while len(walking := walking[~self.sampled[row[walking]]]):
            word = self.last[row[walking]]
            row[walking] = self.before[word] + self.rank(word, row[walking])
            steps[walking] += 1
        return np.repeat(which, count), self.samples[self.sample_rank[row]] + steps


def find_phrases(phrases: Phrases, texts: pa.Array) -> pa.Array:
    """``FOUND`` for each text."""
    out = []
    shortest = int(phrases.sizes.min(initial=1 << 30))
    for w in words_of(texts, PUNCTUATION, True):
        n = np.diff(w.bounds)
        at = np.searchsorted(phrases.vocabulary, w.prints)
        known = np.zeros(len(at), bool)
        if len(phrases.vocabulary):
            known = phrases.vocabulary[np.minimum(at, len(phrases.vocabulary) - 1)] == w.prints
        # Runs of benchmark words within a text, and those long enough for a window.
        edge = np.zeros(len(at) + 1, bool)
        edge[w.bounds] = True
        padded = np.concatenate([[False], known, [False]])
        first = np.flatnonzero(padded[1:-1] & (~padded[:-2] | edge[:-1]))
        stop = np.flatnonzero(padded[1:-1] & (~padded[2:] | edge[1:])) + 1
        long = stop - first >= shortest
        first, stop = first[long], stop[long]
        cover, owners = np.zeros(len(at) + 1, np.int64), {}
        if len(first):
            size = stop - first + 1  # with the 0 behind each run
            begin = np.cumsum(size) - size
            source = np.repeat(first - begin, size) + np.arange(size.sum())
            text = np.where(source == np.repeat(stop, size), 0, at[np.minimum(source, len(at) - 1)] + 1)
            which, place = ShardIndex(text).find(phrases)
            place = source[place]
            np.add.at(cover, place, 1)
            np.add.at(cover, place + phrases.sizes[which], -1)
            doc = np.searchsorted(w.bounds, place, side="right") - 1
            for d, p in set(zip(doc.tolist(), which.tolist())):
                owners.setdefault(d, set()).update(phrases.items[p])
        hit = np.cumsum(cover[:-1]) > 0
        for d in range(len(n)):
            spans = []
            if d in owners:
                mine = np.diff(np.concatenate([[0], hit[w.bounds[d] : w.bounds[d + 1]].astype(np.int8), [0]]))
                spans = [{"first": a, "last": b - 1} for a, b in zip(np.flatnonzero(mine > 0).tolist(), np.flatnonzero(mine < 0).tolist())]
            n_hit = sum(x["last"] - x["first"] + 1 for x in spans)
            out.append({"n_words": int(n[d]), "n_hit": n_hit, "items": sorted(owners.get(d, ())), "spans": spans})
    span = pa.struct([("first", pa.int32()), ("last", pa.int32())])
    kind = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())), ("spans", pa.list_(span))])
    return pa.array(out, kind)


def phrase_search(phrases: Phrases, text: Column) -> Column:
    @F.arrow_udf(FOUND)
    def search(texts: pa.Array) -> pa.Array:
        return find_phrases(phrases, texts)

    return search.asNondeterministic()(text)


def benchmark_blocks(benchmark: DataFrame, most_bytes: int, id_col: str, text_col: str):
    """Lists of ``(item id, text)`` of bounded size; only one is held at a time."""
    block, size = [], 0
    for item, text in benchmark.select(F.col(id_col).cast("string"), text_col).toLocalIterator():
        if text:
            block.append((item or "", text))
            size += len(text)
            if size >= most_bytes:
                yield block
                block, size = [], 0
    if block:
        yield block


def find_benchmark_text(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    block_bytes: int = BENCHMARK_BYTES,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    name: str = "found",
) -> DataFrame:
    """``docs`` with a struct ``name``: ``n_words, n_hit, items, spans`` (first and last word of each hit passage).

    A benchmark of more than ``block_bytes`` is searched block by block, each in a pass that is written before the next.
    """
    bound_batches(docs.sparkSession)
    size = benchmark.agg(F.sum(F.length(item_text_col))).first()[0] or 0
    blocks = benchmark_blocks(benchmark, block_bytes, item_col, item_text_col)
    if size <= block_bytes:
        return docs.select("*", phrase_search(benchmark_phrases(next(blocks, []), window), F.col(text_col)).alias(name))
    numbered = number_rows(docs)
    passes = []
    for block in blocks:
        search = phrase_search(benchmark_phrases(block, window), F.col(f"doc.{text_col}"))
        found = numbered.select("row", search.alias("found"))
        if passes:  # the first pass has every row
            found = found.where("found.n_hit > 0")
        passes.append(write_table(found, new_run_dir(docs.sparkSession, "benchmark-pass")))
        del block, search, found
    found = reduce(DataFrame.union, passes).groupBy("row").agg(F.collect_list("found").alias("found"))
    # Passages found in several passes may overlap: join the spans, then count their words.
    docs = numbered.join(found, "row").select("doc.*", F.col("found").alias(name))
    spans = F.array_sort(F.flatten(F.col(f"{name}.spans")))
    first, last = (lambda x: x["first"]), (lambda x: x["last"])
    merged = F.aggregate(
        spans,
        F.array().cast(ArrayType(SPAN)),
        lambda done, x: F.when(
            (F.size(done) > 0) & (first(x) <= last(F.element_at(done, -1)) + 1),
            F.concat(
                F.slice(done, 1, F.size(done) - 1),
                F.array(F.struct(first(F.element_at(done, -1)).alias("first"), F.greatest(last(F.element_at(done, -1)), last(x)).alias("last"))),
            ),
        ).otherwise(F.concat(done, F.array(x))),
    )
    hits = F.aggregate(merged, F.lit(0).cast("long"), lambda n, x: n + last(x) - first(x) + 1)
    items = F.array_sort(F.array_distinct(F.flatten(F.col(f"{name}.items"))))
    n_words = F.col(name)[0]["n_words"]
    return docs.withColumn(name, F.struct(n_words.alias("n_words"), hits.alias("n_hit"), items.alias("items"), merged.alias("spans")))


def is_contaminated(found: str = "found") -> Column:
    """At least one hit, and one word in twenty or more hit."""
    return (F.col(f"{found}.n_hit") > 0) & (20 * F.col(f"{found}.n_hit") >= F.col(f"{found}.n_words"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark words and items found in every document."""
    docs = read_text_table(spark, folder, "documents").select("doc_id", "text")
    found = find_benchmark_text(docs, read_text_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "found.n_words",
        "found.n_hit",
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )
