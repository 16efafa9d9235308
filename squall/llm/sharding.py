"""A uniform random shuffle into shards of exact sizes.

Rows lie in blocks. For each block the number of rows that go to each shard is
drawn from the hypergeometric distribution, as if the whole table had been
permuted at once, so shard sizes are exact by construction and known before
any row moves. Each block is permuted, its rows are exchanged by those counts,
and each shard is permuted again in pieces of bounded size.

A row's block and random order come from a hash of all its columns, so a
recomputed task repeats its choices. Repeated rows count as separate rows;
nulls are values like any other; an empty table gives empty shards.
"""

from __future__ import annotations

import math
import random

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from squall.config import read_table
from squall.llm.storage import saved

ROWS_PER_BLOCK = 10_000


def hypergeometric(rng: random.Random, good: int, bad: int, drawn: int) -> int:
    """How many of ``drawn`` items taken without replacement are good ones; exact for any size.

    Inverts the distribution outwards from its mode, in about as many steps as
    its standard deviation.
    """
    low, high = max(0, drawn - bad), min(good, drawn)
    if low == high:
        return low
    mode = min(max((drawn + 1) * (good + 1) // (good + bad + 2), low), high)

    def log_choose(n: int, k: int) -> float:
        return math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)

    at_mode = math.exp(log_choose(good, mode) + log_choose(bad, drawn - mode) - log_choose(good + bad, drawn))
    left = rng.random() - at_mode
    below, above, p_below, p_above = mode, mode, at_mode, at_mode
    while left > 0 and (below > low or above < high):
        if above < high:
            p_above *= (good - above) * (drawn - above) / ((above + 1) * (bad - drawn + above + 1))
            above += 1
            left -= p_above
            if left <= 0:
                return above
        if below > low:
            p_below *= below * (bad - drawn + below) / ((good - below + 1) * (drawn - below + 1))
            below -= 1
            left -= p_below
            if left <= 0:
                return below
    return mode


def exchange_matrix(block_rows: list[int], n_shards: int, seed: int) -> list[list[int]]:
    """Rows that each block sends to each shard; column sums differ by one at most."""
    rng = random.Random(seed)
    total = sum(block_rows)
    room = [total // n_shards + (s < total % n_shards) for s in range(n_shards)]
    out = []
    for rows in block_rows:
        counts, left, free = [], rows, sum(room)
        for s in range(n_shards):
            free -= room[s]
            counts.append(hypergeometric(rng, room[s], free, left))
            left -= counts[-1]
        room = [r - c for r, c in zip(room, counts, strict=True)]
        out.append(counts)
    return out


def shuffle_into_shards(df: DataFrame, n_shards: int, seed: int = 42, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """All columns of ``df`` with ``shard`` and ``slot``, the row's place in its shard from 0 without gaps."""
    spark, own = df.sparkSession, df.columns
    rows = df.toDF(*[f"c{i}" for i in range(len(own))])  # names of its own cannot clash with helper columns
    rows = rows.withColumn("key", F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\0null")) for c in rows.columns]))
    n_blocks = max(1, math.ceil(df.count() / rows_per_block))
    rows = rows.withColumn("block", F.pmod(F.xxhash64("key", F.lit(seed)), F.lit(n_blocks)))
    counts = {r["block"]: r["count"] for r in rows.groupBy("block").count().toLocalIterator()}
    blocks = sorted(counts)
    matrix = exchange_matrix([counts[b] for b in blocks], n_shards, seed)
    ends = []
    for b, sent in zip(blocks, matrix, strict=True):
        ends.append((b, [sum(sent[: s + 1]) for s in range(n_shards)]))
    ends = spark.createDataFrame(ends, "block long, ends array<long>")
    ranked = rows.withColumn("rank", F.row_number().over(Window.partitionBy("block").orderBy(F.xxhash64("key", F.lit(seed + 1)))))
    dealt = ranked.join(F.broadcast(ends), "block").withColumn("shard", F.size(F.filter("ends", lambda e: e < F.col("rank"))))
    pieces = max(1, math.ceil(n_blocks / n_shards))
    dealt = dealt.withColumn("piece", F.pmod(F.xxhash64("block", "rank", F.lit(seed + 2)), F.lit(pieces)))
    # which piece a place in a block goes to depends on counts alone, so equal rows cannot change these sums
    sizes = saved(dealt.groupBy("shard", "piece").count(), "shard-pieces")
    before = F.sum("count").over(Window.partitionBy("shard").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("shard", "piece", F.coalesce(before, F.lit(0)).alias("offset"))
    place = F.row_number().over(Window.partitionBy("shard", "piece").orderBy(F.xxhash64("block", "rank", F.lit(seed + 3))))
    placed = dealt.withColumn("place", place).join(F.broadcast(offsets), ["shard", "piece"])
    return placed.select(*[F.col(f"c{i}").alias(c) for i, c in enumerate(own)], "shard", (F.col("offset") + F.col("place") - 1).alias("slot"))


def document_shards(spark: SparkSession, data_dir: str, n_shards: int = 8) -> DataFrame:
    """Where each document lies after a uniform shuffle into shards whose row counts differ by one at most."""
    placed = shuffle_into_shards(read_table(spark, data_dir, "documents"), n_shards)
    text = F.coalesce("text", F.lit(""))
    return placed.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.lit("rows").alias("law"), F.col("shard").cast("int").alias("shard"), F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )
