"""Exact, seeded, partition-independent sampling: stratified split, undersampling, folds.

Each row gets a pseudo-random position from a hash of the seed and its row
key, and a class is ordered by that hash. The hash's top 16 bits put rows into
65,536 buckets in the same order, whatever the data size. Bucket counts tell in
which bucket a class reaches its quota, so row numbers are needed in that one
alone; earlier buckets are wholly in and later ones out. The result is that of
a plain ranking by hash, and depends only on the rows and the seed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TRAIN, TEST = "train", "test"


def _keyed(df: DataFrame, key_cols: Sequence[str], seed: int, salt: str) -> DataFrame:
    h = F.xxhash64(F.lit(seed), F.lit(salt), *[F.col(c) for c in key_cols])
    return df.withColumn("_h", h).withColumn("_b", F.shiftright("_h", 48))


def class_counts(df: DataFrame, label: str) -> dict:
    return {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}


def take_first(
    df: DataFrame, label: str, key_cols: Sequence[str], quota: dict, seed: int, salt: str
) -> DataFrame:
    """Add ``_take``: true for the first ``quota[class]`` rows of each class in seeded hash order.

    Ties of the hash are broken by the key columns, so the order is total.
    """
    keyed = _keyed(df, key_cols, seed, salt)
    sizes = keyed.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("n")).collect()
    per_class: dict = {}
    for r in sizes:
        per_class.setdefault(r[label], []).append((r["_b"], r["n"]))
    before, at, need = F.lit(False), F.lit(False), F.lit(0)
    for cls, buckets in per_class.items():
        left = quota.get(cls, 0)
        own = F.col(label).eqNullSafe(F.lit(cls))
        for b, n in sorted(buckets):
            if n > left:  # the quota ends inside this bucket
                before = before | (own & (F.col("_b") < b))
                at = at | (own & (F.col("_b") == b))
                need = F.when(own, F.lit(left)).otherwise(need)
                break
            left -= n
        else:
            before = before | own
    inside = Window.partitionBy(label, "_b").orderBy("_h", *key_cols)
    whole = keyed.where(~at).withColumn("_take", before)
    edge = keyed.where(at).withColumn("_take", F.row_number().over(inside) <= need)
    return whole.unionByName(edge).drop("_h", "_b")


def split_sizes(counts: dict[str, int], test_share: float = 0.2) -> dict[str, int]:
    """Train rows per class for an exact stratified split.

    Test size T = ceil(share x n), train size N = n - T. Each class gets
    floor(N x n_c / n) train rows; remaining train slots go to the classes with
    the larger fractional parts, ties to the class that sorts first.
    """
    n = sum(counts.values())
    if n == 0:
        return {c: 0 for c in counts}
    test = math.ceil(round(test_share * n, 9))
    train = n - test
    exact = {c: train * k / n for c, k in counts.items()}
    sizes = {c: math.floor(v) for c, v in exact.items()}
    left = train - sum(sizes.values())
    for c in sorted(counts, key=lambda c: (-(exact[c] - sizes[c]), c))[:left]:
        sizes[c] += 1
    return sizes


def stratified_split(
    df: DataFrame, label: str, key_cols: Sequence[str], test_share: float = 0.2, seed: int = 42
) -> DataFrame:
    """Add ``split`` ('train' or 'test') with exact per-class sizes; every row lands in one split."""
    counts = class_counts(df, label)
    taken = take_first(df, label, key_cols, split_sizes(counts, test_share), seed, "split")
    return taken.withColumn("split", F.when(F.col("_take"), F.lit(TRAIN)).otherwise(F.lit(TEST))).drop("_take")


def undersample(df: DataFrame, label: str, key_cols: Sequence[str], seed: int = 42, per_class: int | None = None) -> DataFrame:
    """Keep exactly ``per_class`` rows of each class (default: the smallest class count).

    Rows are chosen without replacement by a seeded order salted apart from
    the split, so the sample does not follow the split order. An absent
    class counts as 0, so a one-class input yields no rows.
    """
    counts = class_counts(df, label)
    if per_class is None:
        per_class = min(counts.values()) if len(counts) > 1 else 0
    taken = take_first(df, label, key_cols, {c: per_class for c in counts}, seed, "undersample")
    return taken.where("_take").drop("_take")


def stratified_folds(df: DataFrame, label: str, key_cols: Sequence[str], folds: int = 3, seed: int = 42) -> DataFrame:
    """Add ``fold`` (0..folds-1): near-equal folds, each holding both classes when it can.

    A row's fold is its rank in its class modulo ``folds``; the rank is its
    bucket's offset plus its row number inside the bucket.
    """
    keyed = _keyed(df, key_cols, seed, "folds")
    sizes = keyed.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_bn"))
    before = Window.partitionBy(label).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_bn").over(before), F.lit(0))).select(label, "_b", "_off")
    inner = Window.partitionBy(label, "_b").orderBy("_h", *key_cols)
    ranked = keyed.join(F.broadcast(offsets), [label, "_b"]).withColumn(
        "_rank", F.col("_off") + F.row_number().over(inner) - 1
    )
    return ranked.withColumn("fold", (F.col("_rank") % F.lit(folds)).cast("int")).drop("_h", "_b", "_off", "_rank")
