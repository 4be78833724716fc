"""Phrases, whitening and vector search against plain versions, on small made-up rows with odd cases."""

import random

import numpy as np
import plain
import pytest
from pyspark.sql import functions as F

from sparkseries.llm import collocations, eigen, nearest, whitening

NAN, INF = float("nan"), float("inf")
VECTORS = "vec_id long, embedding array<float>, id string, query int"


def phrase_rows():
    """Texts of few different words, so phrases repeat; with nulls, copies, other scripts and long texts."""
    rng = random.Random(7)
    words = ["a", "B", "b", "été", "ÉTÉ", "новый", "c-d", "|", "don't", "x" * 300]
    text = lambda n: "".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ", ", ".", "\n", " "]) for _ in range(n))
    langs = ["en", "de", None, ""]
    rows = [(rng.choice(langs), text(rng.randint(0, 60))) for _ in range(150)]
    return rows + rows[:20] + [("en", None), (None, None), ("fr", " . "), ("en", text(5000)), ("de", "one two three four " * 40)]


@pytest.mark.parametrize("least,most,shard_bytes", [(5, 25, 1), (30, 2000, 1 << 20)])
def test_phrases(spark, least, most, shard_bytes):
    rows = phrase_rows()
    docs = spark.createDataFrame(rows, "lang string, text string").withColumn("word", F.lit(1)).repartition(5)
    got = collocations.find_collocations(docs, least, most, shard_bytes)
    assert sorted(map(tuple, got.collect())) == sorted(plain.collocations(rows, least, most))


def test_scores_of_huge_counts_are_exact(spark):
    row = spark.createDataFrame([(3 * 10**18, 4 * 10**18, 5 * 10**18)], "a long, l long, r long")
    assert row.select(collocations.cohesion("a", "l", "r")).first()[0] == 2_000_000 * 3 // 9


@pytest.mark.parametrize("size,count", [(1, 3), (5, 8), (150, 8)])
def test_eigenvectors(size, count):
    half = np.random.default_rng(size).standard_normal((size, size + 3))
    whole = half @ half.T
    values, vectors = eigen.largest_eigenpairs(lambda v: whole @ v, size, count)
    assert np.allclose(values, np.linalg.eigvalsh(whole)[::-1][:count], rtol=1e-11)
    assert np.allclose(whole @ vectors, vectors * values, atol=1e-10 * values[0])


def vector_rows(n=300, size=12):
    rng = np.random.default_rng(3)
    vectors = np.round(rng.standard_normal((n, size)) * np.linspace(0.2, 1, size), 2).astype(np.float32).tolist()
    odd = [None, [], [None] * size, [NAN] + [0.0] * (size - 1), [INF] * size, [1.0] * (size + 1)]
    rows = list(enumerate(vectors)) + [(n + i, vectors[i]) for i in range(30)] + [(2 * n + i, v) for i, v in enumerate(odd)]
    return rows, [r for r in rows if r[1] and len(r[1]) == size and None not in r[1] and np.isfinite(r[1]).all()]


def vector_table(spark, rows):
    return spark.createDataFrame([(i, v, "x", 1) for i, v in rows], VECTORS).repartition(4)


def test_whitening(spark):
    rows, good = vector_rows()
    got = whitening.whiten(vector_table(spark, rows)).toPandas()
    x = np.floor(1024 * np.array([v for _, v in good], float)).astype(np.int64) + 100_000
    centred, n = x - x.mean(axis=0), len(x)
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    want = centred @ vectors[:, :8] / np.sqrt(values[:8])
    white = got.pivot(index="vec_id", columns="component", values="whitened").loc[[i for i, _ in good]].to_numpy()
    assert len(got) == 8 * n and np.allclose(white * np.sign((white * want).sum(axis=0)), want, atol=1e-8)
    assert np.allclose(got.groupby("component").explained.first(), values[:8] / values.sum(), rtol=1e-10)
    assert got.identity_error.max() < 1e-10 and set(got.n) == {n}
    deviation = dict(zip([i for i, _ in good], ((n * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()))
    assert got.groupby("vec_id").deviation.first().to_dict() == deviation


def test_deviation_beyond_64_bits_is_null():
    x = np.array([[1 << 40, 0], [0, 1]])
    assert whitening.exact_deviation(x, x.sum(axis=0), 2).to_pylist() == [None, None]
    assert whitening.exact_deviation(x // (1 << 20), x.sum(axis=0) // (1 << 20), 2).to_pylist() == [2**40, 2**40]


def test_whitening_without_variance(spark):
    for rows in [], [(1, None)], [(1, [0.5, 0.5])], [(1, [0.5, 0.5]), (2, [0.5, 0.5])]:
        assert whitening.whiten(vector_table(spark, rows)).collect() == []
    flat = whitening.whiten(vector_table(spark, [(1, [0.5, 0.5]), (2, [0.5, 0.25])])).collect()
    assert sorted((r.vec_id, r.component, round(abs(r.whitened), 9)) for r in flat) == [(1, 1, 1.0), (2, 1, 1.0)]


def best_matches(good, k, scale=64):
    steps = [(i, [int(np.floor(scale * float(c))) for c in v]) for i, v in good]
    out = []
    for q, v in steps:
        if q % 20 == 0:
            scores = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in steps if i != q)
            out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("wave,leaf,k", [(1 << 20, 1024, 20), (40, 8, 5)])
def test_best_matches(spark, wave, leaf, k):
    rows, good = vector_rows()
    table = vector_table(spark, rows + [(None, good[0][1])])
    got = nearest.nearest_vectors(table, F.col("id") % 20 == 0, k, first_wave_rows=wave, leaf_rows=leaf)
    assert sorted(map(tuple, got.collect())) == best_matches(good, k)


def test_few_large_and_no_vectors(spark):
    few = [(20, [2.0**70, 1.0]), (1, [1.0, 1.0]), (2, [-1.0, 2.0])]
    got = nearest.nearest_vectors(vector_table(spark, few), F.col("id") % 20 == 0)
    assert [(r.vec_id, r.score) for r in got.orderBy("rank").collect()] == [(1, 2**63 - 1), (2, -(2**63))]
    assert nearest.nearest_vectors(vector_table(spark, []), F.col("id") % 20 == 0).collect() == []
    assert collocations.find_collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
