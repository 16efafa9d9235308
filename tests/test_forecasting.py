"""Storm forecasts: labels of the next hours, the cut by time and replayed alerts, worked out by hand or by brute force."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from squall.operators import forecasting
from squall.plans import forecasting as jobs

NOON = datetime(2020, 5, 1, 12)
READINGS = "obs_id bigint, ts timestamp_ntz"
STORMS = "event_id bigint, begin_hour timestamp_ntz, event_type string"


def _readings(spark, times):
    return spark.createDataFrame(list(enumerate(times)), READINGS)


def test_label_looks_ahead_by_at_most_the_horizon(spark):
    storms = forecasting.forecast_storms(spark.createDataFrame(
        [(1, NOON, "Gale"), (1, NOON, "Gale"), (2, NOON + timedelta(days=1), "no"), (3, NOON + timedelta(days=2), None), (4, None, "Gale")], STORMS))
    assert storms.count() == 1
    minutes = {-181: "no", -180: "yes", -179: "yes", -60: "yes", -1: "yes", 0: "no", 30: "no", 24 * 60 - 60: "no", 48 * 60 - 60: "no"}
    rows = forecasting.label_upcoming_storms(_readings(spark, [NOON + timedelta(minutes=m) for m in minutes]), storms).collect()
    assert {round((r["ts"] - NOON).total_seconds() / 60): r["label"] for r in rows} == minutes


@pytest.mark.parametrize("times", [[0], [0, 0, 0, 0, 5], [0, 1, 2, 3, 4], [0, 1, 1, 1, 1, 1, 9, 9, 9, 9], list(range(0, 50_000, 731))])
def test_cutoff_is_the_earliest_time_with_four_fifths_of_the_rows(spark, times):
    stamps = sorted(NOON + timedelta(minutes=t) for t in times)
    expected = next(t for t in stamps if 100 * sum(s <= t for s in stamps) >= 80 * len(stamps))
    assert forecasting.time_cutoff(_readings(spark, stamps)) == expected
    assert forecasting.time_cutoff(_readings(spark, [])) is None


def test_backtest_equals_pairing_every_storm_with_every_reading(spark):
    rng = random.Random(3)
    rows = [(NOON + timedelta(minutes=rng.randrange(6000)), rng.choice(("yes", "no")), rng.choice((0.1, 0.3, 0.55, rng.random()))) for _ in range(60)]
    storms = [(i, NOON + timedelta(hours=rng.randrange(110))) for i in range(25)]
    scored = spark.createDataFrame(rows, "ts timestamp_ntz, label string, probability double")
    table = spark.createDataFrame(storms, "event_id bigint, begin_hour timestamp_ntz")
    result = {r["threshold_percent"]: tuple(r)[1:] for r in forecasting.backtest(scored, scored, table).collect()}
    assert sorted(result) == list(range(10, 100, 10))
    for percent, found in result.items():
        before = [[p for t, _, p in rows if t < begin <= t + timedelta(hours=3)] for _, begin in storms]
        alerts = [label for _, label, p in rows if p > percent / 100]
        assert found == (25, sum(map(bool, before)), sum(any(p > percent / 100 for p in ps) for ps in before), len(alerts), alerts.count("no"))
    without = forecasting.backtest(None, scored.drop("probability"), table).collect()
    assert {tuple(r)[1:] for r in without} == {(25, result[10][1], None, None, None)}


def test_training_and_replay_agree_and_keep_time_order(spark, sf001):
    done = jobs.train_forecast(spark, sf001)
    assert done.test.agg({"ts": "min"}).first()[0] > done.cutoff
    row = jobs.storm_forecast_training(spark, sf001).first()
    assert row["cutoff"] == done.cutoff and row["train_rows"] == done.train_rows and row["test_rows"] == done.test.count()
    assert row["auc"] is None or 0 <= row["auc"] <= 1
    replay = sorted(jobs.storm_forecast_backtest(spark, sf001).collect())
    for r in replay:
        assert r["announced"] <= r["observed"] <= r["storms"] and r["false_alerts"] <= r["alerts"]
    for earlier, later in zip(replay[:-1], replay[1:], strict=True):
        assert all(later[c] <= earlier[c] for c in ("announced", "alerts", "false_alerts"))
