"""Screening of crawled pages by host and path rules and by a list of blocked URLs.

Rules decide first; the longest fitting rule wins. A page that no rule fits is
blocked when its canonical URL is on the list. The list can be as large as the
crawl, so a blocked Bloom filter, sent to every task, lets only possible hits go
on to an exact join with the list, which removes the filter's false positives.
The filter grows with the list up to ``MAX_BLOCKS``; a longer list only sends more
pages to the join.

A URL that is null or has no ``://`` has an empty host, path and canonical
form, fits no rule, is never listed and is allowed. Repeated pages each keep a
row; columns other than the id and URL are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from squall.config import read_table
from squall.llm.storage import saved

# (host and path, verdict) of the crawl's standing rules
CRAWL_RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))
# Words that put all pages of a host on the block list where they stand as a whole part of its name, between dots and hyphens.
SPAM_HOST_WORDS = ("casino", "pills", "ads")

LANES = 4  # of 64 bits in a filter block
BLOCK_KEYS = 8  # listed keys for each block, about
MAX_BLOCKS = 1 << 20  # 40 MB

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?`` or ``#``, A-Z in lower case."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, _CAPITALS, _SMALL)


def url_path(url: Column) -> Column:
    """The part after the host up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def canonical_url(host: Column, path: Column) -> Column:
    """Host without ``www.`` or ``m.``, and path without a page suffix or closing slashes."""
    bare = F.regexp_replace(host, r"^(www|m)\.", "")
    return F.concat(bare, F.regexp_replace(path, r"(\.html?)?/*$", ""))


def winning_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, or null. A rule covers its host and every subdomain."""
    found = F.lit(None).cast("string")
    for rule, _ in sorted(rules, key=lambda r: len(r[0])):  # a later branch wins
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _filter_bits(key: Column, blocks: int) -> tuple[Column, list[Column]]:
    """Block of a key, and one bit in each of the block's 64-bit lanes."""
    spread = F.xxhash64(key, F.lit("bits"))
    bits = [F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(spread, 8 * i).bitwiseAND(F.lit(63)).cast("int")) for i in range(LANES)]
    return F.pmod(F.xxhash64(key), F.lit(blocks)), bits


def blocked_bloom_filter(keys: DataFrame, key: str, blocks: int) -> DataFrame:
    """One row per filter block in use, at most ``blocks``: ``block`` and its lanes."""
    block, bits = _filter_bits(F.col(key), blocks)
    return keys.select(block.alias("block"), *[b.alias(f"lane{i}") for i, b in enumerate(bits)]).groupBy("block").agg(
        *[F.bit_or(f"lane{i}").alias(f"lane{i}") for i in range(LANES)]
    )


def in_list(rows: DataFrame, key: str, listed: DataFrame) -> DataFrame:
    """``rows`` with ``is_listed``: whether ``key`` stands in the one column of ``listed``."""
    listed = saved(listed.toDF("listed_key").where("listed_key <> ''").distinct(), "listed-keys")
    blocks = min(MAX_BLOCKS, listed.count() // BLOCK_KEYS + 1)
    block, bits = _filter_bits(F.col(key), blocks)
    possible = F.lit(True)
    for i, bit in enumerate(bits):
        possible = possible & (F.col(f"lane{i}").bitwiseAND(bit) != 0)
    probed = rows.withColumn("block", block).join(F.broadcast(blocked_bloom_filter(listed, "listed_key", blocks)), "block", "left")
    probed = probed.withColumn("possible", F.coalesce(possible, F.lit(False)))
    hits = probed.where("possible").join(listed, F.col(key) == F.col("listed_key"), "left")
    cleared = probed.where("not possible").select(*rows.columns, F.lit(False).alias("is_listed"))
    return cleared.unionByName(hits.select(*rows.columns, F.col("listed_key").isNotNull().alias("is_listed")))


def screen_pages(pages: DataFrame, rules: Sequence[tuple[str, str]], listed: DataFrame) -> DataFrame:
    """Verdict per page: ``page_id, host, path, rule, verdict, is_listed``."""
    at = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    at = at.withColumn("canonical", canonical_url(F.col("host"), F.col("path"))).withColumn("rule", winning_rule(F.col("host"), F.col("path"), rules))
    by_rule = F.lit(None).cast("string")
    for rule, verdict in rules:
        by_rule = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(by_rule)
    return in_list(at, "canonical", listed).select(
        "page_id", "host", "path", "rule", F.coalesce(by_rule, F.when(F.col("is_listed"), "block").otherwise("allow")).alias("verdict"), "is_listed"
    )


def spam_urls(pages: DataFrame, words: Sequence[str] = SPAM_HOST_WORDS) -> DataFrame:
    """Canonical URLs of all pages on hosts that have one of ``words`` as a part of their name."""
    host = url_host(F.col("url"))
    return pages.where(host.rlike(rf"(^|[.-])({'|'.join(words)})([.-]|$)")).select(canonical_url(host, url_path(F.col("url"))).alias("url"))


def crawl_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages of the crawl may be used, by its standing rules and the URLs of its spam hosts."""
    pages = read_table(spark, data_dir, "pages")
    return screen_pages(pages, CRAWL_RULES, spam_urls(pages))
