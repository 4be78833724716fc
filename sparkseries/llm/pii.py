"""Personal data in texts: fixed patterns, and bootstrapped contexts that find what the patterns miss.

E-mail addresses, IP addresses, payment cards and phone numbers are found by
pattern and checked.  They then serve as seeds.  The one or two words before an
identifier-like token are a lexical pattern; patterns and the tokens behind them
form a graph.  A pattern is trusted for a kind as far as the tokens behind it
are, and a token as far as the patterns before it are.  After ``ROUNDS`` of such
scoring, patterns that are trusted and stand before enough different seeds mark
the other tokens behind them as that kind.

Everything runs as SQL functions; texts do not leave the scan, and the graph is
shuffled as hashes, pre-aggregated.  Null texts are empty.  Positions count code
points; ends are exclusive.  Each row is searched by its own text, also where ids
repeat; copies of a text share what the contexts find in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkseries.llm.text import read_text_table
from sparkseries.sources.workspace import new_run_dir, write_table

KINDS = ("email", "ip", "card", "phone")
ROUNDS = 3
MIN_SEEDS = 5
MIN_TRUST = 0.8

# Possessive repeats and the look behind a run's start keep the search linear in
# very long runs; they match what the plain patterns do, from left to right.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# A sign that a text without any match can be passed over.
NEEDED = {"email": "@", "ip": ".", "card": "", "phone": "+"}
# A token with a digit or an @; groups of digits may be spaced.
IDENTIFIER = r"(?<![^\s,;])[^\s,;0-9@]*+[0-9@](?:[^\s,;]| (?=[0-9(]))*+"
SHORTEST_IDENTIFIER = 6


def digits_of(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Check digit of payment cards: every second digit from the right is doubled, its digits added."""
    right_first = F.reverse(digits)
    doubled = F.translate(right_first, "0123456789", "0246813579")
    total = F.aggregate(
        F.sequence(F.lit(1), F.length(digits)),
        F.lit(0),
        lambda sum_, i: sum_ + F.when(i % 2 == 1, right_first.substr(i, F.lit(1))).otherwise(doubled.substr(i, F.lit(1))).cast("int"),
    )
    return total % 10 == 0


def is_valid(kind: str, match: Column) -> Column:
    """Whether a match of the kind's pattern is an entity."""
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
        return match.rlike(rf"^{part}(?:\.{part}){{3}}$")
    n = F.length(digits_of(match))
    if kind == "card":
        return F.when(n.between(14, 19), passes_luhn(digits_of(match))).otherwise(False)
    return n.between(10, 15) if kind == "phone" else F.lit(True)


def matches(text: Column, pattern: str, wanted, describe) -> Column:
    """Array of ``describe(start, end, match, text before it)`` for the ``wanted`` matches of a pattern.

    The texts between matches and the matches themselves give the positions.
    """
    between, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    steps = F.zip_with(between, found, lambda gap, m: F.struct(gap.alias("gap"), m.alias("m")))
    empty = F.filter(F.array(describe(F.lit(0), F.lit(0), F.lit(""), F.lit(""))), lambda _: F.lit(False))

    def step(done: Column, x: Column) -> Column:
        start = done["at"] + F.length(x["gap"])
        end = start + F.coalesce(F.length(x["m"]), F.lit(0))
        new = F.array(describe(start, end, x["m"], x["gap"]))
        hit = x["m"].isNotNull() & wanted(x["m"])
        return F.struct(end.alias("at"), F.when(hit, F.concat(done["found"], new)).otherwise(done["found"]).alias("found"))

    start = F.struct(F.lit(0).alias("at"), empty.alias("found"))
    return F.aggregate(steps, start, step, lambda done: done["found"])


def span(kind: int | Column, start: Column, end: Column) -> Column:
    kind = F.lit(kind) if isinstance(kind, int) else kind
    return F.struct(start.alias("start"), kind.alias("kind"), end.alias("end"))


def fixed_spans(text: Column, kind: str) -> Column:
    """Entities of a kind: ``start, kind, end``."""
    number = KINDS.index(kind)
    found = matches(text, PATTERNS[kind], lambda m: is_valid(kind, m), lambda a, b, m, gap: span(number, a, b))
    none = F.filter(F.array(span(number, F.lit(0), F.lit(0))), lambda _: F.lit(False))
    return F.when(text.contains(NEEDED[kind]), found).otherwise(none)


def mentions_in(texts: DataFrame) -> DataFrame:
    """``row, start, end, token, seed, patterns`` of every identifier-like token with words before it."""

    def describe(start: Column, end: Column, m: Column, gap: Column) -> Column:
        before = F.lower(F.substring(gap, -64, 64))
        return F.struct(start.alias("start"), end.alias("end"), m.alias("entity"), before.alias("before"))

    found = matches(F.col("text"), IDENTIFIER, lambda m: F.length(m) >= SHORTEST_IDENTIFIER, describe)
    rows = texts.where(F.col("text").rlike("[0-9@]")).select("row", F.explode(found).alias("x")).select("row", "x.*")
    token = F.regexp_replace("entity", r"[.:!?)\]]+$", "")
    seed = F.lit(None).cast("int")
    for number, kind in reversed(list(enumerate(KINDS))):
        seed = F.when(token.rlike(f"^(?:{PATTERNS[kind]})$") & is_valid(kind, token), number).otherwise(seed)
    one = F.regexp_extract("before", r"(\S++)\s++$", 1)
    two = F.regexp_extract("before", r"(?<!\S)(\S++\s++\S++)\s++$", 1)
    patterns = F.filter(F.array(one, two), lambda x: x != "")
    return rows.select(
        "row",
        "start",
        (F.col("start") + F.length(token)).alias("end"),
        F.xxhash64(F.lower(token)).alias("token"),
        seed.alias("seed"),
        F.transform(patterns, lambda x: F.xxhash64(x)).alias("patterns"),
    )


def trusted_patterns(mentions: DataFrame, rounds: int, min_seeds: int, min_trust: float) -> DataFrame:
    """``pattern, kind`` of the contexts that stand before one kind of personal data."""
    spark = mentions.sparkSession
    edges = (
        mentions.select("token", "seed", F.explode("patterns").alias("pattern"))
        .groupBy("pattern", "token")
        .agg(F.count(F.lit(1)).alias("n"), F.max("seed").alias("seed"))
    )
    edges = write_table(edges, new_run_dir(spark, "contexts"))
    sizes = edges.groupBy("pattern").agg(F.sum("n").alias("total"))
    seeds = edges.where("seed IS NOT NULL").select("token", F.col("seed").alias("kind"), F.lit(1.0).alias("trust")).distinct()
    tokens = seeds
    for _ in range(rounds):
        scored = edges.join(tokens, "token").groupBy("pattern", "kind")
        scored = scored.agg(F.sum(F.col("n") * F.col("trust")).alias("sum"), F.count(F.when(F.col("seed") == F.col("kind"), 1)).alias("seeds"))
        patterns = scored.where(F.col("seeds") >= min_seeds).join(sizes, "pattern")
        patterns = patterns.select("pattern", "kind", (F.col("sum") / F.col("total")).alias("trust"))
        patterns = write_table(patterns, new_run_dir(spark, "patterns"))
        # A token that is no seed is trusted as its contexts are on average, unknown ones counting as 0.
        known = edges.where("seed IS NULL").join(patterns, "pattern").groupBy("token", "kind").agg(F.sum(F.col("n") * F.col("trust")).alias("sum"))
        uses = edges.where("seed IS NULL").groupBy("token").agg(F.sum("n").alias("uses"))
        tokens = seeds.union(known.join(uses, "token").select("token", "kind", F.col("sum") / F.col("uses")))
    return patterns.where(F.col("trust") >= min_trust).select("pattern", "kind")


def find_personal_data(
    docs: DataFrame,
    rounds: int = ROUNDS,
    min_seeds: int = MIN_SEEDS,
    min_trust: float = MIN_TRUST,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document: ``doc_id, fixed, added``, two arrays of ``start, kind, end`` (kind: place in ``KINDS``)."""
    text = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    text = text.withColumn("row", F.xxhash64("text"))
    mentions = write_table(mentions_in(text.select("row", "text")), new_run_dir(docs.sparkSession, "identifiers"))
    trusted = trusted_patterns(mentions, rounds, min_seeds, min_trust)
    unseen = mentions.where("seed IS NULL").select("row", "start", "end", F.explode("patterns").alias("pattern"))
    added = unseen.join(trusted, "pattern").groupBy("row", "start", "end").agg(F.min("kind").alias("kind"))
    added = added.groupBy("row").agg(F.collect_list(span(F.col("kind"), F.col("start"), F.col("end"))).alias("added"))

    fixed = F.array_sort(F.concat(*[fixed_spans(F.col("text"), kind) for kind in KINDS]))
    found = text.select("doc_id", "row", fixed.alias("fixed")).join(added, "row", "left")
    apart = F.filter(
        F.coalesce("added", F.slice("fixed", 1, 0)),
        lambda x: ~F.exists("fixed", lambda y: (x["start"] < y["end"]) & (y["start"] < x["end"])),
    )
    return found.select("doc_id", "fixed", apart.alias("added"))


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of spans in order, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    one = lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"], x["end"])
    return F.array_join(F.transform(F.array_sort(spans), one), ",")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and digest of the fixed patterns, and all spans."""
    found = find_personal_data(read_text_table(spark, folder, "documents"))
    kinds = F.transform("fixed", lambda x: x["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{k}") for i, k in enumerate(KINDS)]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(span_text(F.col("fixed")), 256).alias("base_sha256"),
        span_text(F.concat("fixed", "added")).alias("spans"),
        F.size("added").cast("long").alias("n_added"),
    )
