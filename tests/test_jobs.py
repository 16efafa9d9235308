"""Job-level laws and quality floors for the jobs whose output SQL cannot state exactly."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from squall.operators import sampling
from squall.plans import serving, storms, training

FEATURE_COLS = ("wdir", "wspd", "gst", "pres", "atmp")


def test_message_encode_round_trips_snapshot_clean(spark, sf001):
    clean = {(r["snapshot_id"], r["line_no"]): r for r in serving.snapshot_clean(spark, sf001).collect()}
    encoded = serving.message_encode(spark, sf001).collect()
    assert len(encoded) == len(clean)
    for r in encoded:
        obj = json.loads(r["value"])
        assert list(obj) == ["WDIR", "WSPD", "GST", "PRES", "ATMP"]
        row = clean[(r["snapshot_id"], r["line_no"])]
        assert [obj[k.upper()] for k in FEATURE_COLS] == [row[k] for k in FEATURE_COLS]


def test_published_messages_equal_encoded_rows(spark, sf001):
    published = serving.snapshot_publish(spark, sf001).select("snapshot_id", "line_no", "value")
    encoded = serving.message_encode(spark, sf001)
    assert published.exceptAll(encoded).count() == 0 and encoded.exceptAll(published).count() == 0


def test_split_and_sample_sizes_follow_the_rule(spark, sf001):
    ex = storms.labelled_examples(spark, sf001)
    counts = {r["label"]: r["count"] for r in ex.groupBy("label").count().collect()}
    train = sampling.split_sizes(counts)
    split = {(r["label"], r["split"]): r["rows"] for r in training.stratified_split(spark, sf001).collect()}
    for label, n in counts.items():
        assert split[(label, "train")] == train[label] and split[(label, "test")] == n - train[label]
    sample = {(r["label"], r["split"]): r["rows"] for r in training.training_undersample(spark, sf001).collect()}
    m = min(train.values())
    assert sample[("no", "train")] == sample[("yes", "train")] == m
    assert sample[("no", "test")] == split[("no", "test")] and sample[("yes", "test")] == split[("yes", "test")]


def test_forest_and_gbt_meet_the_quality_floor(spark, sf001):
    for job in (training.random_forest_model, training.gbt_model):
        r = job(spark, sf001).first()
        assert r["auc"] >= 0.75, r
        assert 0 <= r["accuracy"] <= 1 and 0 <= r["weighted_f1"] <= 1


def test_batch_scoring_separates_the_classes(spark, sf001):
    scored = training.batch_scoring(spark, sf001)
    honest = storms.labelled_examples_dedup(spark, sf001).select("obs_id", "label")
    means = {r["label"]: r["p"] for r in scored.join(honest, "obs_id").groupBy("label").agg(F.avg("probability").alias("p")).collect()}
    assert means["yes"] > means["no"]
    assert scored.where((F.col("prediction") == 1.0) != (F.col("probability") > 0.5)).count() == 0


def test_tuning_picks_exactly_one_setting(spark, sf001):
    rows = training.hyperparameter_tuning(spark, sf001).collect()
    assert len(rows) == 9 and sum(r["best"] for r in rows) == 1
    best = [r for r in rows if r["best"]][0]
    assert best["mean_auc"] == max(r["mean_auc"] for r in rows) and best["mean_auc"] >= 0.75


def test_alerts_are_the_scored_rows_above_threshold(spark, sf0001):
    scored = serving.message_scoring(spark, sf0001)
    alerts = serving.storm_alerts(spark, sf0001, 0.5)
    want = scored.where(F.col("probability") > 0.5).select("partition", "offset")
    assert alerts.select("partition", "offset").exceptAll(want).count() == 0
    assert want.exceptAll(alerts.select("partition", "offset")).count() == 0
    assert serving.storm_alerts(spark, sf0001, 0.8).count() <= alerts.count()


def test_live_serving_scores_every_complete_clean_row(spark, sf0001):
    live = serving.live_storm_serving(spark, sf0001)
    clean = serving.snapshot_clean(spark, sf0001)
    complete = clean.dropna(subset=list(FEATURE_COLS)).select("snapshot_id", "line_no", *FEATURE_COLS)
    got = live.select("snapshot_id", "line_no", *FEATURE_COLS)
    assert got.exceptAll(complete).count() == 0 and complete.exceptAll(got).count() == 0
    assert live.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0


@pytest.mark.parametrize("job", ["random_forest_model"])
def test_training_rows_are_the_balanced_split(spark, sf001, job):
    r = getattr(training, job)(spark, sf001).first()
    sample = {(x["label"], x["split"]): x["rows"] for x in training.training_undersample(spark, sf001).collect()}
    assert r["train_rows"] == sample[("no", "train")] + sample[("yes", "train")]
    assert r["test_rows"] == sample[("no", "test")] + sample[("yes", "test")]


def test_model_comparison_ranks_three_models_above_the_floor(spark, sf001):
    rows = sorted(training.model_comparison(spark, sf001).collect(), key=lambda r: r["rank"])
    assert [r["rank"] for r in rows] == [1, 2, 3]
    assert {r["model"] for r in rows} == {"random_forest", "gbt", "boosted_trees"}
    assert len({(r["train_rows"], r["test_rows"]) for r in rows}) == 1
    for a, b in zip(rows, rows[1:]):
        assert (a["weighted_f1"], b["model"]) >= (b["weighted_f1"], a["model"])
    for r in rows:
        assert r["auc"] >= 0.75, r
        assert r["weighted_recall"] == pytest.approx(r["accuracy"])
        assert r["test_error"] == pytest.approx(1 - r["weighted_f1"])


def test_feature_importances_are_shares(spark, sf001):
    rows = training.model_feature_importance(spark, sf001).collect()
    by_model = {}
    for r in rows:
        by_model.setdefault(r["model"], []).append(r)
    assert set(by_model) == {"random_forest", "gbt", "boosted_trees"}
    for m, rs in by_model.items():
        assert [r["feature"] for r in rs] == list(FEATURE_COLS)
        assert sum(r["importance"] for r in rs) == pytest.approx(1.0)
        assert min(r["rank"] for r in rs) == 1
