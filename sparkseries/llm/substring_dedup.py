"""Removing passages that repeat anywhere in the corpus, by fingerprints of word windows.

A window of ``window`` words repeats when two suffixes of the corpus meet in a
suffix-tree node at least that deep.  No tree is built for this.  Suffixes
are dealt to subtrees by a short prefix; a prefix with more than
``subtree_leaves`` suffixes is extended to the whole window, so that every
subtree fits in memory.  The leaves of a subtree are sorted by the fingerprint of
their first ``window`` words: neighbours that agree meet in a deep node, and runs
of such suffixes in a document are its maximal repeats.  Suffixes that already
meet within a task's own texts are settled there; only one of them is dealt out
as a witness for the rest of the corpus, so a passage that stands in a third of
all documents sends one leaf from each piece of the input.

The short prefix of a window's subtree is its anchor: the phrase of
``anchor_words`` words in it with the lowest fingerprint.  Equal windows have
equal anchors, so a window whose anchor stands nowhere else is unique and is not
dealt out.  Consecutive windows mostly share an anchor, which makes anchors few.
A Bloom filter of bounded size tells the tasks which anchors repeat.

Words are runs without white space, compared as they are.  Null texts have none.
Windows are judged on the whole input, so all copies of a passage go, not all but
one.  Each row is a document of its own, also where ids repeat.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from sparkseries.llm.bloom import BlockedBloom
from sparkseries.llm.text import SPACES, Words, mix, read_text_table, words_of
from sparkseries.sources.workspace import new_run_dir, write_table

WINDOW = 35
ANCHOR_WORDS = 12
SUBTREE_LEAVES = 100_000

# Suffixes starting at ``count`` words in a row from ``first``; without a subtree they are known to repeat.
LEAVES = StructType(
    [
        StructField("subtree", LongType()),
        StructField("first", IntegerType()),
        StructField("count", IntegerType()),
        StructField("prints", ArrayType(LongType())),
    ]
)
KEPT = StructType([StructField("n_words", LongType()), StructField("n_removed", LongType()), StructField("text", StringType())])


def lowest(values: np.ndarray, span: int) -> np.ndarray:
    """Smallest of each ``span`` values in a row."""
    done, out = 1, values
    while done < span:
        step = min(done, span - done)
        out = np.minimum(out[:-step], out[step:])
        done += step
    return out


def anchor_runs(w: Words, window: int, anchor_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one anchor, over the texts of ``w``: text, anchor, first window and number of windows."""
    n, texts = len(w.prints), np.repeat(np.arange(len(w.bounds) - 1), np.diff(w.bounds))
    if n < window:
        return (np.zeros(0, np.int64),) * 4
    phrases = w.windows(anchor_words)
    # The high bits order the phrases, the low ones say where each stands; the first of equal ones counts.
    place = np.uint64((1 << 28) - 1)
    ordered = (phrases & ~place) | (np.arange(len(phrases), dtype=np.uint64) & place)
    at = (lowest(ordered, window - anchor_words + 1) & place).astype(np.int64)
    inside = np.flatnonzero(np.arange(n - window + 1) + window <= w.bounds[1:][texts[: n - window + 1]])
    if not len(inside):
        return (np.zeros(0, np.int64),) * 4
    at = at[inside]
    new = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
    first = inside[new]
    return texts[first], phrases[at[new]].view(np.int64), first, np.diff(np.append(new, len(at)))


def list_offsets(texts: np.ndarray, n: int) -> np.ndarray:
    """Where each of ``n`` texts begins in rows sorted by text."""
    return np.searchsorted(texts, np.arange(n + 1))


def anchor_column(text: Column, window: int, anchor_words: int) -> Column:
    """Anchors of each text, one for each place where an anchor stands."""

    @F.arrow_udf(ArrayType(LongType()))
    def compute(texts: pa.Array) -> pa.Array:
        owner, anchors = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for w in words_of(texts, SPACES):
            doc, anchor, _, _ = anchor_runs(w, window, anchor_words)
            owner.append(doc + w.first)
            anchors.append(anchor)
        offsets = list_offsets(np.concatenate(owner), len(texts))
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(anchors)))

    return compute.asNondeterministic()(text)


def consecutive(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and size of the runs in which the first column grows by one and the others stay the same."""
    at, others = columns[0], columns[1:]
    new = np.append(True, at[1:] != at[:-1] + 1)[: len(at)]
    for x in others:
        new[1:] |= x[1:] != x[:-1]
    start = np.flatnonzero(new)
    return start, np.diff(np.append(start, len(at)))


def leaf_column(text: Column, repeated: BlockedBloom, crowded: BlockedBloom, window: int, anchor_words: int) -> Column:
    """Suffixes of each text that may repeat, as runs with the fingerprints of their first ``window`` words."""

    @F.arrow_udf(ArrayType(LEAVES))
    def compute(texts: pa.Array) -> pa.Array:
        parts = [[np.zeros(0, np.int64)] * 5]
        for w in words_of(texts, SPACES):
            _, anchor, first, size = anchor_runs(w, window, anchor_words)
            keep = repeated.may_hold(anchor)
            anchor, first, size = anchor[keep], first[keep], size[keep]
            if not len(anchor):
                continue
            at = np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())
            prints = w.windows(window).view(np.int64)[at]
            subtree = np.repeat(anchor, size)
            wide = np.repeat(crowded.may_hold(anchor), size)
            subtree[wide] = mix(subtree[wide].view(np.uint64) + prints[wide].view(np.uint64)).view(np.int64)
            order = np.argsort(prints, kind="stable")
            same = np.zeros(len(at) + 1, bool)
            same[1:-1] = prints[order][1:] == prints[order][:-1]
            settled, witness = np.zeros(len(at), bool), np.zeros(len(at), bool)
            settled[order], witness[order] = same[1:] | same[:-1], ~same[:-1]
            known, sent = at[settled], at[witness]
            doc = np.searchsorted(w.bounds, known, side="right") - 1
            start, n = consecutive(known, doc)
            parts.append([doc[start] + w.first, np.zeros(len(n), np.int64), known[start] - w.bounds[doc[start]], n, np.zeros(0, np.int64)])
            start, n = consecutive(sent, subtree[witness])
            doc = np.searchsorted(w.bounds, sent[start], side="right") - 1
            parts.append([doc + w.first, subtree[witness][start], sent[start] - w.bounds[doc], n, prints[witness]])
        doc, subtree, first, n, prints = (np.concatenate(x) for x in zip(*parts))
        is_known = np.concatenate([np.full(len(x[0]), not len(x[4])) for x in parts])
        ends = np.cumsum(np.where(is_known, 0, n))
        # Rows by text; the fingerprints follow their rows.
        order = np.argsort(doc, kind="stable")
        sizes = np.where(is_known, 0, n)[order]
        source = np.repeat((ends - np.where(is_known, 0, n))[order] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        prints = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(prints[source]))
        subtree = pa.array(subtree[order], mask=is_known[order])
        columns = [subtree, pa.array(first[order], pa.int32()), pa.array(n[order], pa.int32()), prints]
        leaves = pa.StructArray.from_arrays(columns, LEAVES.names)
        return pa.ListArray.from_arrays(pa.array(list_offsets(doc[order], len(texts)), pa.int32()), leaves)

    return compute.asNondeterministic()(text)


def deep_leaves(rows: np.ndarray, firsts: np.ndarray, anchors: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
    """``row, first, count`` of the suffixes that meet another one of their subtree at window depth."""
    order = np.lexsort((prints, anchors))
    same = np.zeros(len(order) + 1, bool)
    same[1:-1] = (prints[order][1:] == prints[order][:-1]) & (anchors[order][1:] == anchors[order][:-1])
    deep = order[same[1:] | same[:-1]]
    deep = deep[np.lexsort((firsts[deep], rows[deep]))]
    start, n = consecutive(firsts[deep], rows[deep])
    columns = [pa.array(rows[deep][start]), pa.array(firsts[deep][start], pa.int32()), pa.array(n, pa.int32())]
    return pa.record_batch(columns, ["row", "first", "count"])


def walk_subtrees(most_leaves: int):
    """Task function over leaves sorted by subtree; holds whole subtrees, about ``most_leaves`` leaves at a time."""

    def walk(batches):
        held: list[tuple[np.ndarray, ...]] = []
        for b in batches:
            lists = b["prints"]
            at = lists.offsets.to_numpy()
            size = np.diff(at).astype(np.int64)
            firsts = np.repeat(b["first"].to_numpy() - np.cumsum(size) + size, size) + np.arange(size.sum())
            row, anchor = np.repeat(b["row"].to_numpy(), size), np.repeat(b["subtree"].to_numpy(), size)
            held.append((row, firsts, anchor, lists.values.to_numpy()[at[0] : at[-1]]))
            if sum(len(x[0]) for x in held) >= most_leaves:
                columns = [np.concatenate(x) for x in zip(*held)]
                whole = int(np.searchsorted(columns[2], columns[2][-1]))  # the last subtree may go on
                if whole:
                    yield deep_leaves(*(x[:whole] for x in columns))
                held = [tuple(x[whole:] for x in columns)]
        if held:
            yield deep_leaves(*(np.concatenate(x) for x in zip(*held)))

    return walk


def without_windows(text: Column, spans: Column, window: int) -> Column:
    """``KEPT``: word counts, and the words outside the given windows joined by single spaces."""

    @F.arrow_udf(KEPT)
    def compute(texts: pa.Array, wanted: pa.Array) -> pa.Array:
        n, removed, kept, at = [], [], [], 0
        for w in words_of(texts, SPACES):
            data = w.data.tobytes()
            for a, b in zip(w.bounds[:-1].tolist(), w.bounds[1:].tolist()):
                keep = np.ones(b - a, bool)
                if wanted[at].is_valid:
                    spans = wanted[at].values
                    first, count = spans.field("first").to_numpy(), spans.field("count").to_numpy()
                    cover = np.zeros(b - a + 1, np.int64)
                    np.add.at(cover, first, 1)
                    np.add.at(cover, first + count - 1 + window, -1)
                    keep = np.cumsum(cover[:-1]) == 0
                left = np.flatnonzero(keep) + a
                n.append(b - a)
                removed.append(b - a - len(left))
                kept.append(b" ".join([data[i:j] for i, j in zip(w.starts[left].tolist(), w.ends[left].tolist())]).decode())
                at += 1
        return pa.StructArray.from_arrays([pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())], KEPT.names)

    return compute.asNondeterministic()(text, spans)


def remove_repeats(
    docs: DataFrame,
    window: int = WINDOW,
    anchor_words: int = ANCHOR_WORDS,
    subtree_leaves: int = SUBTREE_LEAVES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document: ``doc_id, n_words, n_removed, text`` with every repeated window cut out."""
    spark = docs.sparkSession
    text = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    text = text.withColumn("row", F.xxhash64("text"))  # copies of a text share their spans

    anchors = text.select(F.explode(anchor_column(F.col("text"), window, anchor_words)).alias("anchor"))
    repeated = anchors.groupBy("anchor").agg(F.count(F.lit(1)).alias("places")).where("places > 1")
    repeated = write_table(repeated, new_run_dir(spark, "anchors"))
    # An anchor leads to at most window - anchor_words + 1 suffixes from each place.
    crowded = repeated.where(F.col("places") * (window - anchor_words + 1) > subtree_leaves)
    filters = BlockedBloom.of(repeated, "anchor"), BlockedBloom.of(crowded, "anchor")
    leaves = text.select("row", F.explode(leaf_column(F.col("text"), *filters, window, anchor_words)).alias("x")).select("row", "x.*")
    leaves = write_table(leaves, new_run_dir(spark, "leaves"))

    dealt = leaves.where("subtree IS NOT NULL").select("row", "subtree", "first", "prints")
    dealt = dealt.repartition("subtree").sortWithinPartitions("subtree")
    repeats = dealt.mapInArrow(walk_subtrees(subtree_leaves), "row long, first int, count int")
    repeats = repeats.union(leaves.where("subtree IS NULL").select("row", "first", "count"))
    spans = repeats.distinct().groupBy("row").agg(F.collect_list(F.struct("first", "count")).alias("spans"))

    kept = text.join(spans, "row", "left").select("doc_id", without_windows(F.col("text"), F.col("spans"), window).alias("kept"))
    return kept.select("doc_id", "kept.*")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts and the digest of what is left of every document."""
    left = remove_repeats(read_text_table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
