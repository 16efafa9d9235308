"""Storm labels and lead windows worked out by hand; the training job's written reports and saved models."""

from __future__ import annotations

import datetime as dt

import pytest

from squall.operators import labeling
from squall.plans import training
from squall.schemas import FEATURES
from squall.sources.storms import with_begin_hour

READING = "obs_id long, station_id string, ts timestamp, " + ", ".join(f"{f} double" for f in FEATURES)


@pytest.fixture(scope="module")
def readings(spark):
    """Made-up readings: station a at 10:00, 10:50 and 11:00, station b at 10:00."""
    times = [("a", 10, 0), ("a", 10, 50), ("a", 11, 0), ("b", 10, 0)]
    return spark.createDataFrame(
        [(i, s, dt.datetime(2022, 1, 5, h, m), 90.0, 5.0 + i, 6.0, 1010.0, 12.0) for i, (s, h, m) in enumerate(times)],
        READING,
    )


@pytest.fixture(scope="module")
def reports(spark):
    """Made-up reports: two storms that begin within the hour of 10:00."""
    return with_begin_hour(spark.createDataFrame(
        [(1, "01/05/2022", 1015, "High Wind"), (2, "01/05/2022", 1040, "Flood")],
        "event_id long, begin_date string, begin_time int, event_type string",
    ))


def _labels(df):
    return {r["label"]: r["count"] for r in df.groupBy("label").count().collect()}


def test_two_storms_label_two_readings(readings, reports):
    examples = labeling.labelled_examples(readings, labeling.storm_rows(reports))
    assert _labels(examples) == {"yes": 8, "no": 2}
    assert _labels(labeling.labelled_readings(readings, reports)) == {"yes": 2, "no": 2}
    assert _labels(labeling.labelled_readings(readings, reports, "hour")) == {"yes": 3, "no": 1}


def test_a_reading_weighs_once_per_storm_in_the_lead_profile(readings, reports):
    later = with_begin_hour(reports.sparkSession.createDataFrame(
        [(3, "01/05/2022", 1200, "Hail")], "event_id long, begin_date string, begin_time int, event_type string"
    ))
    rows = {r["hours_before"]: r for r in labeling.storm_lead_profile(readings, reports.unionByName(later)).collect()}
    assert {h: (r["storms"], r["readings"]) for h, r in rows.items()} == {0: (2, 6), 1: (1, 1), 2: (1, 3)}
    assert rows[0]["mean_wspd"] == pytest.approx((5 + 6 + 8) / 3)
    assert rows[1]["mean_wspd"] == 7.0


def test_training_job_writes_reports_that_agree(spark, sf0001, monkeypatch):
    folders = []
    new_folder = training.run_dir
    monkeypatch.setattr(training, "run_dir", lambda *a: folders.append(new_folder(*a)) or folders[-1])
    result = training.storm_model_training(spark, sf0001).collect()
    assert sorted(r["model"] for r in result) == sorted(training.MODEL_NAMES)
    assert [r["weighted_f1"] for r in sorted(result, key=lambda r: r["rank"])] == sorted(
        (r["weighted_f1"] for r in result), reverse=True
    )
    reports = f"{folders[0]}/reports"
    before = {r["label"]: r["rows"] for r in spark.read.parquet(f"{reports}/classes_before_sampling").collect()}
    after = {(r["label"], r["split"]): r["rows"] for r in spark.read.parquet(f"{reports}/classes_after_sampling").collect()}
    assert after["yes", "train"] == after["no", "train"] == min(before.values()) - round(0.2 * min(before.values()))
    assert {r["train_rows"] for r in result} == {2 * after["yes", "train"]}
    assert {r["test_rows"] for r in result} == {after["yes", "test"] + after["no", "test"]}
    missing = spark.read.parquet(f"{reports}/missing_after")
    assert missing.count() > 0


def test_saved_models_score_alike_after_reload(spark, sf0001):
    rows = {r["model"]: r for r in training.model_persistence(spark, sf0001).collect()}
    assert sorted(rows) == sorted(training.MODEL_NAMES)
    assert all(r["reload_matches"] and r["refuses_existing"] != r["overwrites"] for r in rows.values())


def test_leakage_report_counts_copies_on_both_sides(spark, sf0001):
    report = {r["label"]: r for r in training.split_leakage_report(spark, sf0001).collect()}
    split = training.prepare(spark, sf0001).split
    for label, r in report.items():
        sides = {}
        for x in split.select("obs_id", "split", "label").collect():
            sides.setdefault(x["obs_id"], []).append((x["split"], x["label"]))
        mine = [v for v in sides.values() if ("yes" if any(lab == "yes" for _, lab in v) else "no") == label]
        assert r["readings"] == len(mine)
        assert r["readings_in_both_splits"] == sum(len({s for s, _ in v}) == 2 for v in mine)
