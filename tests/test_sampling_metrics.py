"""Exact stratified splits, undersampling, folds, classification metrics and AUC."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from squall.config import read_table
from squall.operators import curation, sampling
from squall.operators.cleaning import valid_readings


def _examples(spark, n_no=80, n_yes=20):
    rows = [(i, "no") for i in range(n_no)] + [(1000 + i, "yes") for i in range(n_yes)]
    return spark.createDataFrame(rows, "obs_id long, label string")


def _counts(df, *cols):
    return {tuple(r[:-1]): r[-1] for r in df.groupBy(*cols).count().collect()}


def test_split_sizes_rule():
    assert sampling.split_sizes({"no": 80, "yes": 20}) == {"no": 64, "yes": 16}
    # n=7: T=ceil(1.4)=2, N=5; no 5*4/7=2.86, yes 5*3/7=2.14 -> floors 2+2, the spare slot to 'no'
    assert sampling.split_sizes({"no": 4, "yes": 3}) == {"no": 3, "yes": 2}
    assert sampling.split_sizes({"no": 1, "yes": 1}) == {"no": 1, "yes": 0}


def test_stratified_split_is_exact_and_partition_independent(spark):
    df = _examples(spark)
    a = sampling.stratified_split(df, "label", ["obs_id"])
    assert _counts(a, "label", "split") == {("no", "test"): 16, ("yes", "test"): 4, ("no", "train"): 64, ("yes", "train"): 16}
    b = sampling.stratified_split(df.repartition(7), "label", ["obs_id"])
    def assignment(d):
        return sorted((r["obs_id"], r["split"]) for r in d.collect())

    assert assignment(a) == assignment(b)
    assert a.count() == 100 and a.select("obs_id").distinct().count() == 100


def test_undersample_to_minority(spark):
    split = sampling.stratified_split(_examples(spark), "label", ["obs_id"])
    train = split.where(F.col("split") == "train")
    sample = sampling.undersample(train, "label", ["obs_id"])
    assert _counts(sample, "label") == {("no",): 16, ("yes",): 16}
    assert sample.join(train, "obs_id", "left_anti").count() == 0
    again = sampling.undersample(train.repartition(3), "label", ["obs_id"])
    assert sorted(r[0] for r in sample.select("obs_id").collect()) == sorted(r[0] for r in again.select("obs_id").collect())


def test_folds_hold_both_classes(spark):
    folds = sampling.stratified_folds(_examples(spark, 16, 16), "label", ["obs_id"], 3)
    c = _counts(folds, "fold", "label")
    assert all(c.get((k, lab), 0) >= 5 for k in range(3) for lab in ("no", "yes"))
    assert sum(c.values()) == 32


def _predictions(spark, tp=3, fn=1, fp=2, tn=4):
    rows = [("yes", "yes")] * tp + [("yes", "no")] * fn + [("no", "yes")] * fp + [("no", "no")] * tn
    return spark.createDataFrame(rows, "label string, pred string")


def test_upsert_is_order_and_rerun_independent(spark):
    cols = "obs_id long, station_id string, ts timestamp, loaded_at timestamp, wdir double, wspd double, gst double, wvht double, pres double, atmp double, wtmp double"
    t0 = dt.datetime(2024, 1, 1, 0, 0)
    rows = [
        (1, "a", t0, dt.datetime(2024, 1, 2), 10.0, 1.0, 2.0, None, 1000.0, 10.0, 12.0),
        (2, "a", t0, dt.datetime(2024, 1, 3), 20.0, 1.5, 2.5, None, 1001.0, 10.0, 12.0),
        (3, "a", t0, dt.datetime(2024, 1, 3), 30.0, 1.5, 2.5, None, 1002.0, 10.0, 12.0),
        (4, "b", t0, dt.datetime(2024, 1, 2), 40.0, 1.0, 2.0, None, 1003.0, 10.0, 12.0),
    ]
    df = spark.createDataFrame(rows, cols).withColumn("ts", F.col("ts").cast("timestamp_ntz")).withColumn(
        "loaded_at", F.col("loaded_at").cast("timestamp_ntz")
    )
    once = curation.upsert_readings(None, df)
    first, second = df.where("obs_id IN (3, 4)"), df.where("obs_id IN (1, 2)")
    split = curation.upsert_readings(curation.upsert_readings(None, first), second)
    rerun = curation.upsert_readings(once, df)

    def view(t):
        return sorted(tuple(r) for r in curation.curated_view(t).collect())

    assert view(once) == view(split) == view(rerun)
    winner = {r["station_id"]: r for r in curation.curated_view(once).collect()}
    assert winner["a"]["obs_id"] == 3 and winner["a"]["versions"] == 3 and winner["b"]["versions"] == 1


def test_merge_into_table_rerun_leaves_it_unchanged(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="squall-curated-") + "/readings"
    valid = valid_readings(read_table(spark, sf0001, "readings"))
    first = curation.curated_view(curation.merge_into_table(spark, folder, valid))
    again = curation.curated_view(curation.merge_into_table(spark, folder, valid))
    assert first.exceptAll(again).count() == 0 and again.exceptAll(first).count() == 0
    assert first.count() == valid.select("station_id", "ts").distinct().count()
