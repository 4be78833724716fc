"""Allow and block rules for URLs, looked up through a blocked Bloom filter.

A rule is a canonical URL without scheme: a host and the beginning of a path.  It
fits its host, all subdomains, and every path that begins so; the longest fitting
rule decides.  Each URL is turned into the few rules that could fit it.  A Bloom
filter of bounded size drops those that are surely not listed, and an exact join
removes the false positives among the rest, so the list may be of any size.

A URL that is null or has no ``://`` has an empty host and path.  URLs that no
rule fits are not listed and get the verdict ``allow``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkseries.llm.bloom import BlockedBloom
from sparkseries.llm.text import read_text_table

# Rules for the crawled pages: host, beginning of the path, verdict.
CRAWL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    at = F.instr(url, "://")
    rest = F.when(at > 0, url.substr(at + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*+", 0), UPPER, LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*+([^?#]*+)", 1)


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", id_col: str = "page_id") -> DataFrame:
    """``page_id, host, path, rule, verdict`` of every row; ``rules`` has ``host, path, verdict``."""
    rules = rules.select(F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), "verdict").dropDuplicates(["rule_host", "rule_path"])
    key = lambda host, path: F.xxhash64(host, path)
    listed = BlockedBloom.of(rules.select(key(F.col("rule_host"), F.col("rule_path")).alias("key")), "key")
    # Rules share few shapes: so many host labels, so many characters of path.
    shapes = rules.select(F.size(F.split("rule_host", r"\.")).alias("labels"), F.length("rule_path").alias("chars")).distinct().collect()

    host, path = host_and_path(F.col(url_col))
    rows = pages.select(F.col(id_col).alias("page_id"), F.coalesce(host, F.lit("")).alias("host"), F.coalesce(path, F.lit("")).alias("path"))
    dots = F.length("host") - F.length(F.replace(F.col("host"), F.lit("."), F.lit("")))
    could_fit = [
        F.when(
            (dots >= s["labels"] - 1) & (F.length("path") >= s["chars"]),
            F.struct(
                F.substring_index("host", ".", -s["labels"]).alias("rule_host"), F.substring("path", 1, s["chars"]).alias("rule_path")
            ),
        )
        for s in shapes
    ]
    urls = rows.select("host", "path").where("host != ''").distinct()
    tried = urls.select("host", "path", F.explode(F.array_compact(F.array(*could_fit))).alias("x")).select("host", "path", "x.*")
    passed = tried.where(listed.test(key(F.col("rule_host"), F.col("rule_path"))))
    rule = F.concat("rule_host", "rule_path")
    longest = F.max(F.struct(F.length(rule).alias("n"), F.length("rule_host").alias("m"), rule.alias("rule"), "verdict")).alias("r")
    decided = passed.join(rules, ["rule_host", "rule_path"]).groupBy("host", "path").agg(longest)
    return rows.join(decided, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("r.rule").alias("rule"), F.coalesce("r.verdict", F.lit("allow")).alias("verdict")
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's URL under the crawl rules."""
    rules = spark.createDataFrame(CRAWL_RULES, "host string, path string, verdict string")
    return judge_urls(read_text_table(spark, folder, "pages"), rules)
