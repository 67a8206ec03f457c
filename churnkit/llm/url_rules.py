"""Judging page addresses by a list of hosts and paths that are blocked or allowed.

A rule fits a url if it names the url's host or a domain above it, and the url's path
starts with the rule's path.  So the list entries that may fit a url are known from the url
alone: one for each of its domains and each length that a listed path has.  A blocked Bloom
filter tells which of these candidates may be on the list.  Only those are joined to the
list itself, which removes the filter's false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.sources.tables import read_table

#: The rules that crawled pages are judged by.
PAGE_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]
#: Verdict on urls that no rule fits.
UNLISTED = "allow"

#: Bits that each list entry sets in its block of 64.
BITS_PER_RULE = 4
#: Blocks that the filter has at most: 2^20 rows of 16 bytes, whatever the size of the list.
MOST_BLOCKS = 1 << 20

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or end, A to Z in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _bits(key: Column) -> Column:
    """The bits of a list entry within its block, taken from other parts of the hash than the block number."""
    bits = F.lit(0).cast("long")
    for k in range(BITS_PER_RULE):
        bits = bits.bitwiseOR(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(entry_hash, {40 + 6 * k}) & 63 as int))"))
    return bits


def bloom_filter(entries: DataFrame, n_blocks: int) -> DataFrame:
    """The filter over the column ``entry``: the ``listed_bits`` of each ``block`` that has any."""
    return (
        entries.select(F.xxhash64("entry").alias("entry_hash"))
        .select(_block(n_blocks), _bits(F.col("entry_hash")).alias("bits"))
        .groupBy("block").agg(F.bit_or("bits").alias("listed_bits"))
    )


def _block(n_blocks: int) -> Column:
    return F.pmod(F.col("entry_hash"), F.lit(n_blocks)).alias("block")


def judge_urls(pages: DataFrame, rules: DataFrame, unlisted: str = UNLISTED) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for every row of ``pages``.

    ``rules`` has ``host``, ``path`` and ``verdict``.  If several rules fit a url, the
    longest wins (host and path together), then the one with the longer host.  Urls that no
    rule fits get a null ``rule`` and the verdict ``unlisted``.

    A null url, or one without ``://``, has an empty host and path, and no rule fits it.
    Rules with a null host or path fit nothing; of rules with the same host and path but
    different verdicts, ``block`` counts.  Repeated pages, and null or repeated ``page_id``
    values, each keep a row of their own.  Empty tables give empty results, or leave every
    url unlisted.  Other columns than ``page_id`` and ``url`` are not read.
    """
    rules = (
        rules.select(F.translate("host", UPPER, LOWER).alias("rule_host"), F.col("path").alias("rule_path"), "verdict")
        .where("rule_host is not null and rule_path is not null")
        .groupBy("rule_host", "rule_path").agg(F.max("verdict").alias("verdict"))
        .withColumn("entry", F.concat_ws("\n", "rule_host", "rule_path"))
    )
    size = rules.agg(F.count("*").alias("n"), F.collect_set(F.length("rule_path")).alias("lengths")).first()
    n_blocks = min(MOST_BLOCKS, max(1, size["n"] // 4))
    blocks = bloom_filter(rules, n_blocks)

    urls = pages.select("page_id", "url").select(
        "page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path")
    )
    # Domains of a.b.c: a.b.c, b.c and c.
    labels = F.split("host", r"\.", -1)
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, 2_000), "."))
    prefixes = F.array_distinct(F.transform(
        F.filter(F.array(*map(F.lit, sorted(size["lengths"]))).cast("array<int>"), lambda n: n <= F.length("path")),
        lambda n: F.substr("path", F.lit(1), n),
    ))
    matched = (
        urls.select("host", "path").distinct()
        .select("host", "path", F.explode(domains).alias("domain"), prefixes.alias("prefixes"))
        .select("host", "path", "domain", F.explode("prefixes").alias("prefix"))
        .select("host", "path", F.concat_ws("\n", "domain", "prefix").alias("entry"))
        .withColumn("entry_hash", F.xxhash64("entry"))
        .withColumn("block", _block(n_blocks))
        .join(F.broadcast(blocks), "block")  # at most MOST_BLOCKS rows
        .where(F.col("listed_bits").bitwiseAND(_bits(F.col("entry_hash"))) == _bits(F.col("entry_hash")))
        .select("host", "path", "entry")
        .join(rules, "entry")
        .groupBy("host", "path")
        .agg(F.max(F.struct(
            (F.length("rule_host") + F.length("rule_path")).alias("length"), F.length("rule_host").alias("host_length"),
            F.concat("rule_host", "rule_path").alias("rule"), "verdict",
        )).alias("best"))
    )
    return urls.join(matched, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(unlisted)).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Judge the url of every row of ``pages`` by ``PAGE_RULES``."""
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, root, "pages"), rules)
