"""Phrases whose words belong together, found with a word-level FM-index of each shard of the texts.

A phrase is 2 to 4 words in a row within a piece of text (see ``phrase_index``), and
everything is counted for each language by itself.  Each shard lists its phrases with
their counts, which are summed over all shards.  A phrase can be frequent only if all its
parts are, so lengths are counted one after the other, and shards leave out phrases with a
part that is known to be rare.

The score compares a phrase's count with those of its two parts at the weakest cut.
Phrases that mostly stand inside one longer frequent phrase are dropped.  Null texts are
empty, and a null language is ``und``.  Repeated rows count as often as they stand.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkseries.llm.bloom import BlockedBloom
from sparkseries.llm.phrase_index import DEPTH, WORD_BITS, PhraseIndex, encode_words, suffix_order
from sparkseries.llm.text import mix, read_text_table
from sparkseries.operators.common import index_within
from sparkseries.sources.workspace import new_run_dir, write_table

LEAST_COUNT = 30
MOST_PHRASES = 2000
SHARD_BYTES = 4 << 20
SLICE_ROWS = 256
OUTPUT_ROWS = 1 << 17
TESTED_ROWS = 1 << 15
SHARDS_IN_TASK = 32
PHRASE = ["first", "second"]  # the packed words


def store_arrays(folder: str, *arrays: np.ndarray) -> str:
    """Write arrays to a new file in the shared ``folder``; files of lost tasks are never referred to."""
    path = f"{folder}/{uuid.uuid4().hex}"
    store, place = fs.FileSystem.from_uri(path)
    store.create_dir(place.rpartition("/")[0], recursive=True)
    with store.open_output_stream(place) as out:
        for a in arrays:
            np.save(out, a)
    return path


def load_arrays(path: str, count: int) -> list[np.ndarray]:
    store, place = fs.FileSystem.from_uri(path)
    with store.open_input_file(place) as source:
        return [np.load(source) for _ in range(count)]


def spread(rows: DataFrame) -> DataFrame:
    """Few small rows that each stand for a whole shard, dealt over enough tasks."""
    shards = rows.count()
    tasks = max(4 * rows.sparkSession.sparkContext.defaultParallelism, shards // SHARDS_IN_TASK)
    return rows.repartition(max(1, min(shards, tasks)))


def encode_shards(docs: DataFrame, shard_bytes: int) -> DataFrame:
    """``shard, lang, words, counts, text`` of runs of documents in one language, each small enough for one index.

    ``text`` names the file with the shard's word numbers.
    """
    folder = new_run_dir(docs.sparkSession, "word-shards")

    def encode(batches):
        held: dict[str, list[pa.Array]] = {}
        size: dict[str, int] = {}
        shard = TaskContext.get().partitionId() << 32

        def flush(lang):
            nonlocal shard
            words, text = encode_words(pa.concat_arrays(held.pop(lang)))
            del size[lang]
            counts = np.bincount(text, minlength=len(words) + 1)[1:]
            columns = [[shard], [lang], [words], [counts], [store_arrays(f"{folder}/texts", text)]]
            kinds = [pa.int64(), pa.string(), pa.list_(pa.string()), pa.list_(pa.int64()), pa.string()]
            shard += 1
            return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], ["shard", "lang", "words", "counts", "text"])

        for b in filter(len, batches):
            for at in range(0, b.num_rows, SLICE_ROWS):
                few = b.slice(at, SLICE_ROWS)
                for lang in few["lang"].unique():
                    texts = few["text"].filter(pc.equal(few["lang"], lang)).cast(pa.large_string())
                    held.setdefault(lang.as_py(), []).append(texts)
                    size[lang.as_py()] = size.get(lang.as_py(), 0) + texts.nbytes
                while size and (max(size.values()) >= shard_bytes or sum(size.values()) >= 4 * shard_bytes):
                    yield flush(max(size, key=size.get))
            del b, few, texts  # free this batch before the next one is read
        for lang in list(held):
            yield flush(lang)

    schema = "shard long, lang string, words array<string>, counts array<long>, text string"
    return write_table(docs.mapInArrow(encode, schema), f"{folder}/shards")


def build_indexes(shards: DataFrame, words: DataFrame) -> DataFrame:
    """``index``: the file with the index of each shard over its frequent words, numbered alike in all shards."""
    folder = new_run_dir(shards.sparkSession, "phrase-index")
    known = words.groupBy("shard").agg(F.collect_list("place").alias("places"), F.collect_list("word_id").alias("ids"))

    def index(places: np.ndarray, ids: np.ndarray, text: np.ndarray) -> str:
        local = np.zeros(int(places.max()) + 2, np.int32)
        local[places + 1] = np.arange(1, len(places) + 1)
        text = np.where(text < len(local), local[np.minimum(text, len(local) - 1)], 0)
        # Words without a neighbour are in no phrase, and one 0 is enough between two pieces.
        keep = np.zeros(len(text), bool)
        keep[1:-1] = (text[1:-1] > 0) & ((text[:-2] > 0) | (text[2:] > 0))
        keep[1:] |= keep[:-1]
        text = np.concatenate([np.zeros(1, np.int32), text[keep], np.zeros(DEPTH, np.int32)])
        return store_arrays(f"{folder}/files", text, np.append(0, ids), suffix_order(text))

    def build(batches):
        for b in batches:
            for places, ids, text in zip(b["places"], b["ids"], b["text"]):
                path = index(places.values.to_numpy(), ids.values.to_numpy(), *load_arrays(text.as_py(), 1))
                yield pa.record_batch([pa.array([path])], ["index"])

    joined = shards.select("shard", "text").join(known, "shard").select("places", "ids", "text")
    return write_table(spread(joined).mapInArrow(build, "index string"), f"{folder}/indexes")


def phrase_hash(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (mix(first.view(np.uint64)) + second.view(np.uint64)).view(np.int64)


def hash_filter(phrases: DataFrame) -> BlockedBloom:
    """Bounded filter that holds all ``phrases``."""

    def hashes(batches):
        for b in batches:
            yield pa.record_batch([pa.array(phrase_hash(b["first"].to_numpy(), b["second"].to_numpy()))], ["hash"])

    return BlockedBloom.of(phrases.select(PHRASE).mapInArrow(hashes, "hash long"), "hash")


def count_phrases(indexes: DataFrame, size: int, filters: list[BlockedBloom], least: int) -> DataFrame:
    """``first, second, f``: phrases of ``size`` words that stand ``least`` times or more in all shards together."""

    def tested(known: BlockedBloom):
        def test(first, second):
            parts = range(0, len(first), TESTED_ROWS)
            hashes = (phrase_hash(first[i : i + TESTED_ROWS], second[i : i + TESTED_ROWS]) for i in parts)
            return np.concatenate([np.zeros(0, bool), *map(known.may_hold, hashes)])

        return test

    frequent = [tested(f) for f in filters]

    def listed(batches):
        for b in batches:
            for path in b["index"].to_pylist():
                columns = PhraseIndex(*load_arrays(path, 3)).phrases(size, frequent)
                for at in range(0, len(columns[0]), OUTPUT_ROWS):
                    yield pa.record_batch([pa.array(c[at : at + OUTPUT_ROWS]) for c in columns], [*PHRASE, "n"])

    counts = spread(indexes).mapInArrow(listed, "first long, second long, n long").groupBy(PHRASE).agg(F.sum("n").alias("f"))
    return write_table(counts.where(F.col("f") >= least), new_run_dir(indexes.sparkSession, f"phrases-{size}"))


def packed(words: list[Column]) -> Column:
    """The ``first`` and ``second`` number of a phrase."""
    full = words + [F.lit(0).cast("long")] * (DEPTH - len(words))
    halves = [F.shiftleft(a, WORD_BITS).bitwiseOR(b) for a, b in (full[:2], full[2:])]
    return F.struct(halves[0].alias("first"), halves[1].alias("second"))


def word_columns(size: int) -> list[Column]:
    low = F.lit((1 << WORD_BITS) - 1)
    halves = [x for p in PHRASE for x in (F.shiftright(p, WORD_BITS), F.col(p).bitwiseAND(low))]
    return halves[:size]


def cohesion(a: str, left: str, right: str) -> Column:
    """A million times twice the phrase's count over the sum of its parts' counts, rounded down; exact at any size."""
    big = "decimal(20,0)"
    return F.expr(f"(CAST({a} AS {big}) * 2000000BD) DIV (CAST({left} AS {big}) + CAST({right} AS {big}))")


def score_phrases(words: DataFrame, phrases: dict[int, DataFrame]) -> DataFrame:
    """``first, second, size, a, l, r, score`` of the phrases that no longer one stands for, cut where they score lowest."""
    parts = words.select(packed([F.col("word_id")]).alias("part"), "f")
    cuts, inner = [], []
    for size, found in phrases.items():
        w = word_columns(size)
        parts = parts.union(found.select(F.struct(*PHRASE), "f"))
        ways = [F.struct(F.lit(k).alias("k"), packed(w[:k]).alias("left"), packed(w[k:]).alias("right")) for k in range(1, size)]
        cuts.append(found.select(F.struct(*PHRASE).alias("phrase"), F.lit(size).alias("size"), F.col("f").alias("a"), F.explode(F.array(*ways)).alias("cut")))
        inside = [packed(w[i : i + n]) for n in range(2, size) for i in range(size - n + 1)]
        if inside:
            inner.append(found.select(F.explode(F.array(*inside)).alias("phrase"), "f"))
    cut = cuts[0]
    for more in cuts[1:]:
        cut = cut.union(more)
    cut = cut.select("phrase", "size", "a", "cut.*")
    cut = cut.join(parts.select(F.col("part").alias("left"), F.col("f").alias("l")), "left")
    cut = cut.join(parts.select(F.col("part").alias("right"), F.col("f").alias("r")), "right")
    lowest = F.min(F.struct(cohesion("a", "l", "r").alias("score"), "k", "l", "r"))
    scored = cut.groupBy("phrase").agg(F.first("size").alias("size"), F.first("a").alias("a"), lowest.alias("cut"))
    longer = inner[0]
    for more in inner[1:]:
        longer = longer.union(more)
    longer = longer.groupBy("phrase").agg(F.max("f").alias("longer"))
    # A longer phrase stands for this one if it makes up four fifths of its occurrences.
    own = scored.join(longer, "phrase", "left").where(F.col("longer").isNull() | (5 * F.col("longer") < 4 * F.col("a")))
    return own.select("phrase.*", "size", "a", "cut.l", "cut.r", "cut.score")


def find_collocations(
    docs: DataFrame,
    least: int = LEAST_COUNT,
    most: int = MOST_PHRASES,
    shard_bytes: int = SHARD_BYTES,
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``most`` best-scoring phrases of each language.

    ``a`` counts the phrase, ``l`` and ``r`` its parts at the weakest cut and ``n`` all words of the language.
    """
    lang = F.coalesce(F.col(lang_col), F.lit("und"))
    shards = encode_shards(docs.select(lang.alias("lang"), F.col(text_col).alias("text")), shard_bytes)
    local = shards.select("shard", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("place", "w"))
    local = local.select("shard", "lang", "place", F.col("w.words").alias("word"), F.col("w.counts").alias("count"))
    counts = local.groupBy("lang", "word").agg(F.sum("count").alias("f"))
    words = index_within(counts.where(F.col("f") >= least), [], ["lang", "word"], "word_id")
    words = write_table(words.withColumn("word_id", F.col("word_id") + 1), new_run_dir(docs.sparkSession, "frequent-words"))
    if words.count() >= 1 << WORD_BITS:
        raise ValueError("too many different words: raise the least count")
    indexes = build_indexes(shards, local.join(words, ["lang", "word"]).select("shard", "place", "word_id"))
    phrases: dict[int, DataFrame] = {}
    filters: list[BlockedBloom] = []
    for size in range(2, DEPTH + 1):
        phrases[size] = count_phrases(indexes, size, filters, least)
        if size < DEPTH:
            filters.append(hash_filter(phrases[size]))
    scored = write_table(score_phrases(words, phrases), new_run_dir(docs.sparkSession, "scored-phrases"))
    ids = F.filter(F.array(*word_columns(DEPTH)), lambda x: x > 0)
    spelled = scored.select(*PHRASE, F.posexplode(ids).alias("place", "word_id")).join(words.select("word_id", "lang", "word"), "word_id")
    spelled = spelled.groupBy(PHRASE).agg(
        F.first("lang").alias("lang"), F.array_sort(F.collect_list(F.struct("place", "word"))).alias("words")
    )
    spelled = spelled.select(*PHRASE, "lang", F.array_join("words.word", " ").alias("phrase"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = scored.join(spelled, PHRASE).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    totals = shards.select("lang", F.aggregate("counts", F.lit(0).cast("long"), lambda n, x: n + x).alias("n"))
    return best.join(totals.groupBy("lang").agg(F.sum("n").alias("n")), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of each language in all documents."""
    return find_collocations(read_text_table(spark, folder, "documents"))
