"""Token ids of documents, kept in Parquet files that allow selective reads.

``write_token_table`` encodes documents and writes one row per document in
ascending id order.  Ids are a list column of 32-bit integers; the writer keeps
their dictionary, so a vocabulary of up to 65,536 ids costs two bytes an id
before compression.  Row groups and pages are small and indexed, so a reader of
few documents, or of the counts alone, touches few bytes.

Null texts are empty and get the end id alone.  Rows that repeat a document id
are all kept, next to each other.  Documents without an id come first.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from tokenizers import Tokenizer

from sparkseries.llm.text import read_text_table, text_bytes
from sparkseries.sources.workspace import new_run_dir

VOCABULARY = "byte_bpe_50k.json"
CACHED_WORDS = 150_000
CACHED_PIECES = 50_000
CACHED_LENGTH = 100
TEXT_BYTES = 2 << 20
ROW_GROUP_BYTES = 16 << 20
PAGE_BYTES = 256 << 10
BATCH_ROWS = 1000

# How the byte-level tokenizer splits a text before it merges; merges never cross these pieces.
_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

_BYTES = np.arange(256)
_LETTER = np.isin(_BYTES, [*range(0x41, 0x5B), *range(0x61, 0x7B)])
_SIGN = (_BYTES < 0x80) & ~_LETTER
# Bytes with which a white-space character can begin; behind ASCII there are some from U+0085 to U+3000.
_MAY_BE_SPACE = np.isin(_BYTES, [*range(0x09, 0x0E), 0x20, 0xC2, 0xE1, 0xE2, 0xE3])


def _visible_bytes() -> dict[int, int]:
    """The character that stands for each byte in the vocabulary: itself if printable, else one from U+0100 on."""
    hidden = [b for b in range(256) if not (0x21 <= b <= 0x7E or 0xA1 <= b <= 0xFF and b != 0xAD)]
    return {b: 0x100 + i for i, b in enumerate(hidden)}


def tokenizer_path(path: str | None = None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def word_edges(data: np.ndarray) -> np.ndarray:
    """For each byte of UTF-8 text, whether the tokenizer surely splits before it.

    It splits behind a letter that no letter follows, before the last space of a
    run, and behind a line break that is the only white space there.  Edges next to
    other characters are left out where the bytes alone do not settle them.
    """
    edges = np.zeros(len(data), bool)
    edges[1:] = _LETTER[data[:-1]] & _SIGN[data[1:]]
    space = np.flatnonzero(data[:-1] == 0x20)
    edges[space[~_MAY_BE_SPACE[data[space + 1]]]] = True
    line = np.flatnonzero(data[1:-1] == 0x0A) + 1
    alone = (data[line - 1] < 0x80) & ~_MAY_BE_SPACE[data[line - 1]] & ~_MAY_BE_SPACE[data[line + 1]]
    edges[line[alone] + 1] = True
    return edges


class Encoder:
    """Encodes texts with a byte-level tokenizer, remembering the ids of words.

    Such a tokenizer splits a text into words, each with the space before it, and
    never merges across them.  So the texts of a batch are cut into words together,
    each distinct word is encoded once, and the ids are put in the words' places.
    Texts with special tokens are encoded in one piece.

    Words are kept in two generations of ``CACHED_WORDS``; a full one becomes the
    older, and only words still in use move on, so memory is bounded.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.merge = self.tokenizer.model.tokenize
        self.special = [x.content for x in self.tokenizer.get_added_tokens_decoder().values()]
        self.visible = _visible_bytes()
        self.space = chr(self.visible[0x20])
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.repeated = lru_cache(CACHED_PIECES)(self._piece)  # parts of words, such as commas, recur in many

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _piece(self, piece: str) -> bytes:
        shown = piece.encode().decode("latin-1")
        shown = shown.replace(" ", self.space) if shown.isprintable() else shown.translate(self.visible)
        return array("I", [t.id for t in self.merge(shown)]).tobytes()

    def _word(self, word: str) -> bytes:
        if word.isalpha() or word[0] == " " and word[1:].isalpha():
            return self._piece(word)
        if any(x in word for x in self.special):
            return self._whole(word)
        return b"".join(map(self.repeated, _PIECES.findall(word)))

    def _words(self, words: list[str]) -> list[bytes]:
        """Ids of distinct words."""
        out = list(map(self.known.get, words))
        for i in [i for i, ids in enumerate(out) if ids is None]:
            word = words[i]
            out[i] = ids = self.older.get(word) or self._word(word)
            if len(word) <= CACHED_LENGTH:
                if len(self.known) >= CACHED_WORDS:
                    self.known, self.older = {}, self.known
                self.known[word] = ids
        return out

    def _encode_few(self, texts: pa.Array, end: bytes) -> pa.ListArray:
        data, offsets = text_bytes(texts)
        edges = np.append(word_edges(data), True)
        for special in self.special:
            for i in np.flatnonzero(pc.match_substring(texts, special).fill_null(False).to_numpy(zero_copy_only=False)):
                edges[offsets[i] : offsets[i + 1]] = False
        edges[offsets] = True
        edges = np.flatnonzero(edges)
        buffers = [None, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(data)]
        words = pa.Array.from_buffers(pa.large_string(), len(edges) - 1, buffers).dictionary_encode()
        # The ids of distinct words, and the end of a text as one more.
        ids = [*self._words(words.dictionary.to_numpy(zero_copy_only=False).tolist()), end]
        sizes = np.cumsum([0, *map(len, ids)]) // 4
        lists = pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))
        behind = np.searchsorted(edges, offsets[1:])
        placed = lists.take(pa.array(np.insert(words.indices.to_numpy(), behind, len(ids) - 1)))
        bounds = np.append(0, behind + np.arange(1, len(behind) + 1))
        return pa.ListArray.from_arrays(placed.offsets.take(pa.array(bounds)), placed.values)

    def encode_texts(self, texts: pa.Array, end: bytes = b"") -> Iterator[pa.ListArray]:
        """Ids of each text with ``end`` behind them, for ``TEXT_BYTES`` of texts at a time; a null text is empty."""
        offsets, i = text_bytes(texts)[1], 0
        while i < len(texts):
            j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + TEXT_BYTES, side="right")) - 1)
            yield self._encode_few(texts.slice(i, j - i), end)
            i = j

    def encode(self, text: str | None) -> bytes:
        """Ids of ``text`` as little-endian unsigned 32-bit integers."""
        return b"".join(x.values.to_numpy().tobytes() for x in self.encode_texts(pa.array([text], pa.string())))


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
    return Encoder(path)


def token_lists(texts: pa.Array, end_id: int, path: str) -> pa.ListArray:
    """The token ids of each text and ``end_id`` behind them."""
    found = encoder(path).encode_texts(texts, np.array([end_id], dtype="<u4").tobytes())
    return pa.concat_arrays([pa.array([], pa.list_(pa.int32())), *found])


@F.arrow_udf(LongType())
def ids_crc32(ids: pa.Array) -> pa.Array:
    """Unsigned CRC-32 of each list as little-endian 32-bit integers."""
    values, at = ids.values.to_numpy(zero_copy_only=False), ids.offsets.to_numpy()
    return pa.array([zlib.crc32(values[a:b].astype("<u4").tobytes()) for a, b in zip(at[:-1], at[1:])], pa.int64())


def write_token_table(
    docs: DataFrame, path: str, end_id: int = 0, tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Write ``doc_id, part, local_start, n_tokens, ids`` to the new folder ``path``, in ascending id order.

    ``local_start`` counts the ids before the document in its range of ids
    (``part``); ``read_token_table`` adds the ranges before.
    """
    ordered = (
        docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    path_of_tokenizer = tokenizer_path(tokenizer)

    def encode(batches):
        part, before = TaskContext.get().partitionId(), 0
        for b in batches:
            for at in range(0, b.num_rows, BATCH_ROWS):
                few = b.slice(at, BATCH_ROWS)
                ids = token_lists(few["text"], end_id, path_of_tokenizer)
                sizes = np.diff(ids.offsets.to_numpy()).astype(np.int64)
                starts = before + np.cumsum(sizes) - sizes
                before += int(sizes.sum())
                yield pa.record_batch(
                    [few["doc_id"], pa.array(np.full(len(sizes), part, np.int32)), pa.array(starts), pa.array(sizes), ids],
                    ["doc_id", "part", "local_start", "n_tokens", "ids"],
                )

    id_type = ordered.schema["doc_id"].dataType.simpleString()
    placed = ordered.mapInArrow(encode, f"doc_id {id_type}, part int, local_start long, n_tokens long, ids array<int>")
    (
        placed.write.option("parquet.enable.dictionary", "true")
        .option("parquet.dictionary.page.size", str(1 << 20))
        .option("parquet.block.size", str(ROW_GROUP_BYTES))
        .option("parquet.page.size", str(PAGE_BYTES))
        .option("compression", "zstd")
        .parquet(path)
    )


def read_token_table(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of a written table; ``start`` counts the ids of all documents before.

    The totals per range of ids read the small count column only.
    """
    table = spark.read.parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = table.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    shifts = totals.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shift"))
    joined = table.join(F.broadcast(shifts), "part")  # one row per file range
    return joined.select("doc_id", (F.col("shift") + F.col("local_start")).alias("start"), "n_tokens", "ids")


def documents_as_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Place, size and checksum of every document's ids, read back from the written token table."""
    path = new_run_dir(spark, "tokens")
    write_token_table(read_text_table(spark, folder, "documents"), path)
    return read_token_table(spark, path).select("doc_id", "start", "n_tokens", ids_crc32("ids").alias("ids_crc32"))
