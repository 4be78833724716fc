"""Language identification with hyperdimensional profiles.

Each letter gets a random vector of +1 and -1.  The vectors of three letters in
a row, each permuted by its place, are multiplied (bound) into the vector of that
trigram, and the trigram vectors of a text are added (bundled) into its profile.
A language's prototype is the same sum over all its training texts, less what
all languages share.  A text belongs to the language whose prototype its profile
meets at the smallest angle.

As profiles are sums, the training pass counts trigrams per language in Spark and
adds their vectors once.  Texts that are null or have no letter are ``und``.
Repeated rows are each judged, and each count in training.  If two prototypes fit
equally well, the language that sorts first is given.
Case is ignored; digits, punctuation and white space all separate words.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from sparkseries.llm.text import PIECE_BYTES, bound_batches, read_text_table

DIMENSIONS = 1024
# Symbols: 0 separates words, a to z, and the other letters dealt to the places left.
SYMBOLS = 64
UNDETERMINED = "und"
LANGUAGE = StructType([StructField("lang_pred", StringType()), StructField("score", DoubleType())])


@lru_cache(maxsize=1)
def letter_symbols() -> np.ndarray:
    """Symbol of every code point."""
    symbols = np.zeros(0x110000, dtype=np.uint8)
    for c in range(0x110000):
        x = chr(c)
        if x.isalpha():
            low = ord(x.lower()[0])
            symbols[c] = low - 96 if 97 <= low <= 122 else 27 + low % (SYMBOLS - 27)
    return symbols


@lru_cache(maxsize=1)
def pair_and_letter_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Bound vectors of every pair of symbols, and the vectors of a third symbol behind them."""
    letters = np.random.default_rng(7).choice(np.array([-1, 1], np.int8), (SYMBOLS, DIMENSIONS))
    pairs = letters[:, None, :] * np.roll(letters, 1, axis=1)[None, :, :]
    return pairs.reshape(SYMBOLS * SYMBOLS, DIMENSIONS), np.roll(letters, 2, axis=1)


def bundle(trigrams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum of the trigrams' vectors, each as often as counted."""
    pairs, thirds = pair_and_letter_vectors()
    out = np.zeros(DIMENSIONS, np.float32)
    for at in range(0, len(trigrams), 4096):
        t = trigrams[at : at + 4096]
        out += counts[at : at + 4096].astype(np.float32) @ (pairs[t // SYMBOLS] * thirds[t % SYMBOLS]).astype(np.float32)
    return out


def count_trigrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct trigrams of a text and their counts; none if it has no letter."""
    total = None
    for at in range(0, len(text or ""), PIECE_BYTES):  # pieces overlap by the two letters a trigram needs
        codes = np.frombuffer(text[max(0, at - 2) : at + PIECE_BYTES].encode("utf-32-le", "replace"), "<u4")
        s = letter_symbols()[codes].astype(np.int32)
        s = np.concatenate([[0], s, [0]]) if at == 0 else np.append(s, 0)
        s = s[np.append(True, (s[1:] > 0) | (s[:-1] > 0))]  # one separator between words
        if s.any():
            n = np.bincount((s[:-2] * SYMBOLS + s[1:-1]) * SYMBOLS + s[2:], minlength=1)
            if total is None:
                total = n
            else:
                total = np.pad(total, (0, max(0, len(n) - len(total))))
                total[: len(n)] += n
    if total is None:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    found = np.flatnonzero(total)
    return found, total[found]


def learn_prototypes(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, np.ndarray]:
    """Unit prototype vector of each language, from all rows with a text and a label."""
    bound_batches(labelled.sparkSession)

    def count(batches):
        sums: dict[str, np.ndarray] = {}
        for b in batches:
            for text, lang in zip(b["text"], b["lang"]):
                trigrams, n = count_trigrams(text.as_py())
                total = sums.setdefault(lang.as_py(), np.zeros(SYMBOLS**3, np.float64))
                if len(n):
                    total[trigrams] += n / np.sqrt((n * n).sum())  # each text weighs the same
        for lang, total in sums.items():
            found = np.flatnonzero(total)
            yield pa.record_batch(
                [pa.array([lang] * len(found), pa.string()), pa.array(found), pa.array(total[found])], ["lang", "trigram", "n"]
            )

    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("lang IS NOT NULL")
    counts = rows.mapInArrow(count, "lang string, trigram long, n double").groupBy("lang", "trigram").agg(F.sum("n").alias("n"))
    # At most SYMBOLS**3 rows for each language, whatever the size of the corpus.
    counts = counts.orderBy("lang", "trigram").toPandas()
    profiles = {}
    for lang, x in counts.groupby("lang"):
        profile = bundle(x["trigram"].to_numpy(), x["n"].to_numpy())
        profiles[lang] = profile / max(np.linalg.norm(profile), 1e-9)
    shared = np.mean(list(profiles.values()), axis=0) if len(profiles) > 1 else 0
    return {lang: (p - shared) / max(np.linalg.norm(p - shared), 1e-9) for lang, p in profiles.items()}


def language(text: Column, prototypes: dict[str, np.ndarray]) -> Column:
    """Struct column ``lang_pred, score``; the score is the cosine with the prototype, at least 0."""
    names = sorted(prototypes)
    matrix = np.array([prototypes[x] for x in names], dtype=np.float32).reshape(len(names), DIMENSIONS)

    @F.arrow_udf(LANGUAGE)
    def predict(texts: pa.Array) -> pa.Array:
        langs, scores = [], []
        for text in texts:
            trigrams, n = count_trigrams(text.as_py())
            if len(n) and names:
                profile = bundle(trigrams, n)
                cosines = matrix @ profile / max(float(np.linalg.norm(profile)), 1e-9)
                best = int(cosines.argmax())
                langs.append(names[best])
                scores.append(float(min(1.0, max(0.0, cosines[best]))))
            else:
                langs.append(UNDETERMINED)
                scores.append(0.0)
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    return predict.asNondeterministic()(text)


def has_letters(text: Column) -> Column:
    """False for the texts that are ``und`` whatever the prototypes."""

    @F.arrow_udf("boolean")
    def check(texts: pa.Array) -> pa.Array:
        return pa.array([any(map(str.isalpha, x.as_py() or "")) for x in texts], pa.bool_())

    return check(text)


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the quarter of documents that is never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the labelled ones that are not held out."""
    docs = read_text_table(spark, folder, "documents")
    prototypes = learn_prototypes(docs.where(~held_out()))
    found = docs.select("doc_id", held_out().alias("held_out"), language(F.col("text"), prototypes).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")
