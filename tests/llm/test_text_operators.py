"""Each text operator against its plain version, on small made-up rows with odd cases and on sample tables."""

import gc
import os
import random
import re
import weakref
import zlib
from collections import Counter, defaultdict

import numpy as np
import plain
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from sparkseries.llm import decontaminate, exact_dedup, language_id, near_dedup, packing, pii, substring_dedup, tokens, url_filter, warc

DOCS = "doc_id long, text string, lang string, source string, n_chars long, key string, row string"


def made_up_texts():
    """Invented texts: copies, near copies, shared passages, nulls, empty, spaced, very long and repeated ones."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 6))) for _ in range(400)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    base, passage = text(120), text(45)
    texts = [None, None, "", " ", "one", "One", "a b c", " a  b\tc ", "x" * 50_000, "1" * 3000, "a.b" * 900, "q " * 90, text(9000)]
    for i in range(12):
        near = base.split(" ")
        near[i * 9] = "edited"
        texts += [base, " ".join(near), text(60) + " " + passage + "\n" + text(i)]
    return texts


@pytest.fixture(scope="module")
def rows():
    texts = made_up_texts()
    ids = [None if i == 20 else i // 2 if i > 40 else i for i in range(len(texts))]
    return [*zip(ids, texts), (ids[-1], texts[-1])]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, "en", "s", 1, "k", "r") for i, t in rows], DOCS)


def same(df, want):
    order = lambda row: tuple((x is None, str(x)) for x in row)
    assert sorted((tuple(r) for r in df.collect()), key=order) == sorted(want, key=order)


def test_exact_copies(docs, rows):
    columns = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    same(exact_dedup.find_exact_copies(docs).select(columns), plain.exact_copies(rows))
    # Two keys for all texts make long chains; small buckets make a deep directory.
    weak = exact_dedup.find_exact_copies(docs, bucket_bytes=2, max_depth=4, key=F.length("text") % 2)
    same(weak.select(columns), plain.exact_copies(rows))


def test_bucket_owners_settle_rare_and_common_texts(spark, docs, rows, monkeypatch):
    """The same groups whether no text, some texts or all texts are combined before they are sent."""
    for parts in (1, 10, 10_000):
        monkeypatch.setattr(exact_dedup, "HOT_PARTS", parts)
        found = exact_dedup.find_exact_copies(docs, bucket_bytes=1000)
        same(found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256"), plain.exact_copies(rows))


def test_directory_splits_full_buckets(spark):
    keys = spark.createDataFrame([(0, 5), (1, 5), (2, 1), (7, 1)], "cell long, bytes long")
    found = {r.cell: tuple(r.bucket) for r in exact_dedup.build_directory(keys, 6, 3).collect()}
    assert found == {0: (3, 0), 1: (3, 1), 2: (2, 1), 7: (1, 1)}


def test_near_copies(docs, rows):
    found = near_dedup.find_near_copies(docs, shingle_words=4)
    same(found.select("doc_id", "n_shingles", "component_id", "kept"), plain.near_copies(rows, 4, 80))


def test_near_copies_in_many_blocks(spark, monkeypatch):
    """A large group in which many texts are linked with few others, or none, whatever the size of blocks."""
    rng = random.Random(3)
    base = [f"w{i}" for i in range(150)]
    rows = []
    for i in range(150):
        words = base.copy()
        for at in rng.sample(range(150), rng.randint(1, 9)):
            words[at] = f"edit{i}"
        rows.append((i, " ".join(words)))
    want = plain.near_copies(rows, 4, 80)
    assert 10 < len({component for _, _, component, _ in want}) < 140
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for nodes in (1024, 20):
        monkeypatch.setattr(near_dedup, "BLOCK_NODES", nodes)
        found = near_dedup.find_near_copies(docs, shingle_words=4)
        same(found.select("doc_id", "n_shingles", "component_id", "kept"), want)


def test_passages_removed(docs, rows):
    for leaves in (100_000, 30):  # the second makes every shared prefix a crowded one
        left = substring_dedup.remove_repeats(docs, subtree_leaves=leaves)
        same(left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256)), plain.without_repeats(rows, 35))


def test_benchmark_text_found(spark, docs, rows):
    texts = [t for _, t in rows]
    items = [(1, texts[13][:200]), (2, "A b"), (3, None), (4, ""), (5, texts[15][50:400].upper()), (5, "a b")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for size in (1 << 20, 100):  # one pass, and several whose spans are merged
        found = decontaminate.find_benchmark_text(docs, benchmark, block_bytes=size)
        digest = F.sha2(F.array_join("found.items", ","), 256)
        got = found.select("doc_id", "found.n_words", "found.n_hit", F.size("found.items"), digest, decontaminate.is_contaminated())
        same(got, plain.benchmark_words(rows, items, 13))


def test_one_benchmark_block_held_at_a_time(spark, monkeypatch):
    made, make = [], decontaminate.benchmark_phrases

    def counted(items, window):
        gc.collect()
        assert not any(x() for x in made)
        phrases = make(items, window)
        made.append(weakref.ref(phrases))
        return phrases

    monkeypatch.setattr(decontaminate, "benchmark_phrases", counted)
    items = spark.createDataFrame([(i, f"item {i} of some") for i in range(4)], "item_id long, text string")
    docs = spark.createDataFrame([(1, "has item 2 of some and item 3 of some")], "row long, text string")
    found = decontaminate.find_benchmark_text(docs, items, block_bytes=10).select("row", "found.n_hit", "found.items").collect()
    assert len(made) == 4 and [tuple(r) for r in found] == [(1, 8, ["2", "3"])]


def test_personal_data(spark):
    # Invented identifiers in the shapes that the patterns know, and near misses.
    texts = [
        None, "", "a@b.co_x@y.de é+1 (555) 010-0000 1.2.3.4.5.6.7.8 999.1.1.1", "4111 1111 1111 1111 and 4111-1111-1111-1112",
        "9" * 4000, "a" * 50_000, "a@" * 500, "a@" + "b." * 3000, "+1" + "(" * 900, "1 " * 3000, "😀 me@x.org",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = pii.find_personal_data(docs).select("doc_id", pii.span_text(F.col("fixed")))
    same(got, [(i, ",".join(plain.personal_data(t))) for i, t in enumerate(texts)])


def test_contexts_find_unseen_identifiers(spark):
    # Invented card numbers behind the same words; the last one fails the check digit.
    numbers = [f"41111111111{i:04}" for i in range(100)]
    cards = [x for x in numbers if plain.luhn(x)][:9]
    wrong = next(x for x in numbers if not plain.luhn(x))
    texts = [f"some words, card number {c} was used" for c in [*cards, wrong]] + ["built in 123456 parts"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    added = {r.doc_id: r.added for r in pii.find_personal_data(docs).collect() if r.added}
    assert {i: [(x.start, x.end) for x in a] for i, a in added.items()} == {9: [(24, 39)]}


def test_languages(spark):
    # Two invented languages with different letters.
    rng = random.Random(1)
    make = lambda letters: " ".join("".join(rng.choices(letters, k=5)) for _ in range(30))
    rows = [(make("abcdef"), "xx") for _ in range(40)] + [(make("defuvw"), "yy") for _ in range(40)] + [(None, "xx"), ("12 !", None)]
    df = spark.createDataFrame(rows, "text string, lang string")
    prototypes = language_id.learn_prototypes(df.limit(60))
    got = df.select("lang", "text", language_id.language(F.col("text"), prototypes).alias("x")).collect()
    assert all(r.x.lang_pred == r.lang for r in got[:80]) and all(0 <= r.x.score <= 1 for r in got)
    assert [r.x.lang_pred for r in got[80:]] == ["und", "und"]
    assert df.limit(1).select(language_id.language(F.col("text"), {}).alias("x")).first().x.lang_pred == "und"


def test_languages_with_equal_texts(spark):
    df = spark.createDataFrame([("one text", "xx"), ("one text", "yy")], "text string, lang string")
    prototypes = language_id.learn_prototypes(df)
    assert all(np.isfinite(p).all() for p in prototypes.values())
    found = df.select(language_id.language(F.col("text"), prototypes).alias("x")).first().x
    assert found.lang_pred in ("xx", "yy") and 0 <= found.score <= 1


def plain_ids(text, end):
    tokenizer = Tokenizer.from_file(tokens.tokenizer_path())
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [end]


def test_token_table(spark, tmp_path, rows):
    texts = [*(t for _, t in rows), "a   b", "a \n b ", "it's <|endoftext|> x", "日本 語  x"]
    tokens.write_token_table(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), f"{tmp_path}/t")
    start = 0
    for i, r in enumerate(tokens.read_token_table(spark, f"{tmp_path}/t").orderBy("doc_id").collect()):
        assert (r.doc_id, r.start, r.ids) == (i, start, plain_ids(texts[i], 0))
        start += r.n_tokens


def test_packing(spark, docs, rows):
    pieces, used = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs, capacity=64).collect():
        pieces[r.doc_id].append((r.piece, r.start, r.length, r.ids_crc32))
        used[r.sequence_id].append((r.offset, r.length))
    want = defaultdict(list)
    for i, text in rows:
        ids = np.array(plain_ids(text, 2), "<u4")
        want[i] += [(k, a, n, zlib.crc32(ids[a : a + n].tobytes())) for k, (a, n) in enumerate(packing.cut(len(ids), 64))]
    assert {k: sorted(v) for k, v in pieces.items()} == {k: sorted(v) for k, v in want.items()}
    total = 0
    for places in used.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
        total += at
    assert len(used) <= 1.1 * total / 64 + 1


def test_few_sequences_for_many_pieces():
    """Lengths that fill sequences only in the right company leave almost nothing free."""
    rng = random.Random(2)
    histograms = [({256: 400, 768: 400}, 0), ({24: 1000, 400: 1000, 600: 1000}, 0), (Counter(rng.randint(1, 1023) for _ in range(50_000)), 0.01)]
    for histogram, spare in histograms:
        plan, placed = packing.plan_sequences(histogram, 1024), Counter()
        for times, filling in plan:
            assert sum(length * k for length, k in filling.items()) <= 1024
            placed.update({length: times * k for length, k in filling.items()})
        assert placed == histogram
        least = -(-sum(length * n for length, n in histogram.items()) // 1024)
        assert sum(times for times, _ in plan) <= (1 + spare) * least


def test_archive_round_trip(spark, tmp_path):
    pages = [(1, "http://a/ b\n", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "u", None), (4, "u", ""), (None, "u", "x"), (5, "u", "y\r\n\r\nz")]
    index = warc.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{tmp_path}/w")
    got = warc.read_records(index).select("page_id", "record_type", "refers_to", "payload_bytes", "payload_digest").collect()
    stored = {1: 2, 3: 4}
    size = lambda x: len((x or "").encode())
    digest = lambda x: warc.sha1_base32((x or "").encode())
    same_rows = [(i, "revisit" if i in stored else "response", stored.get(i), size(h), digest(h)) for i, _, h in pages]
    assert sorted(map(tuple, got), key=str) == sorted(same_rows, key=str)
    one = warc.read_records(index.where("page_id = 5")).first()
    assert (one.url, bytes(one.payload)) == ("u", b"y\r\n\r\nz")


def test_url_rules(spark):
    cases = {
        "http://www.Example.com/en/x?q": ("www.example.com", "/en/x", "www.example.com/en/", "allow"),
        "http://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", "block"),
        "https://example.com": ("example.com", "", None, "allow"),
        "http://a.net/fr/#x": ("a.net", "/fr/", "net/fr/", "block"),
        "http://xcom/": ("xcom", "/", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string")
    rules = spark.createDataFrame(url_filter.CRAWL_RULES, "host string, path string, verdict string")
    same(url_filter.judge_urls(pages, rules), [(i, *x) for i, x in enumerate(cases.values())])


def test_empty_tables(spark, docs):
    none = docs.where("false")
    assert exact_dedup.find_exact_copies(none).count() == near_dedup.find_near_copies(none).count() == 0
    assert substring_dedup.remove_repeats(none).count() == packing.pack_documents(none).count() == 0
    assert pii.find_personal_data(none).count() == 0 and language_id.learn_prototypes(none) == {}


def test_texts_without_letters_dropped_without_labels(spark):
    rows = [(1, None), (2, ""), (3, "12 !"), (4, "é 1"), (5, "words")]
    docs = spark.createDataFrame([(i, t, None, "s", 1, "k", "r") for i, t in rows], DOCS)
    same(corpus_pipeline.keep_known_languages(spark, docs, "").select("doc_id", "text"), rows[3:])


def test_one_document_left_of_each_group(spark):
    """Rows that repeat an id, or have none, are copies like any other."""
    base = [f"w{i}" for i in range(100)]
    text, near, other = " ".join(base), " ".join([*base[:-1], "edited"]), "another text of a few words"
    rows = [(1, text), (1, text), (2, text), (2, text), (None, text), (None, other), (None, other), (4, None), (4, ""), (4, "")]
    docs = spark.createDataFrame([(i, t, "en", "s", 1, "k", "r") for i, t in rows], DOCS)
    left = corpus_pipeline.drop_exact_copies(spark, docs, "")
    assert left.columns == docs.columns
    same(left.select("doc_id", F.coalesce("text", F.lit(""))), [(2, text), (None, other), (4, "")])
    rows = [(3, text), (3, near), (3, text), (None, near), (5, near), (None, other), (None, other + " x"), (None, other)]
    docs = spark.createDataFrame([(i, t, "en", "s", 1, "k", "r") for i, t in rows], DOCS)
    left = corpus_pipeline.drop_near_copies(spark, docs, "").select("doc_id", "text").collect()
    assert sorted((r.doc_id or 0, r.text in (text, near)) for r in left) == [(0, False), (0, False), (3, True)]


def test_pipeline(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count()
    assert corpus_pipeline.run(spark, folder).count() > 0


def test_encoder_merges_recurring_parts_of_words_once(monkeypatch):
    encoder, merged = tokens.Encoder(tokens.tokenizer_path()), []
    merge = encoder.merge
    monkeypatch.setattr(encoder, "merge", lambda x: merged.append(x) or merge(x))
    text = "Then one, two, three, and one; four, five."
    assert encoder.encode(text) == encoder._whole(text)
    assert merged.count(",") == 1


def test_packing_cuts_and_counts_in_one_pass(spark, docs, monkeypatch):
    """Each task then needs one Python worker, so one tokenizer in memory."""
    plans, write = [], packing.write_table
    monkeypatch.setattr(packing, "write_table", lambda df, path: plans.append(df._jdf.queryExecution().executedPlan().toString()) or write(df, path))
    packing.pack_documents(docs)
    assert len(re.findall("ArrowEvalPython|MapInArrow", plans[0])) == 1


def test_encoder_knows_words_beside_any_sign(monkeypatch):
    """Words that meet in ever new pairs across a full stop and a line break are not encoded for each pair."""
    encoder, encoded = tokens.Encoder(tokens.tokenizer_path()), []
    word = encoder._word
    monkeypatch.setattr(encoder, "_word", lambda x: encoded.append(x) or word(x))
    names = [a + b for a in "bdfgk" for b in ("ane", "ore", "ill", "ust")]
    text = " ".join(f"{a}.\n{b}" for a in names for b in names)
    assert encoder.encode(text) == encoder._whole(text)
    assert len(encoded) <= 2 * len(names) + 5


def test_encoder_agrees_with_the_tokenizer_on_odd_texts():
    """Made-up texts of white space, signs, letters and special tokens in any order."""
    parts = ["a", "é", "Z", " ", " ", "\n", "\t", "\r\n", "\u0085", "\u00a0", "\u2003", "\u3000", "\x1c", "'s", "'", "1", "²", "."]
    parts += ["日本", "слово", "😀", "\u0308", "\u200b", "\x00", "<|endoftext|>", "<|", "|>"]
    rng = random.Random(1)
    texts = [None, "", *("".join(rng.choices(parts, k=rng.randint(1, 14))) for _ in range(20_000))]
    got = tokens.token_lists(pa.array(texts, pa.string()), 0, tokens.tokenizer_path()).to_pylist()
    tokenizer = Tokenizer.from_file(tokens.tokenizer_path())
    assert got == [tokenizer.encode(x or "", add_special_tokens=False).ids + [0] for x in texts]
