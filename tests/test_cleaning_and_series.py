"""Hand-computed cases for masking, pruning, calendars, bands, interpolation and decomposition."""

from __future__ import annotations

import datetime as dt

import pytest

from squall.config import read_table
from squall.operators import cleaning, profiling
from squall.schemas import MEASURES

READING_SCHEMA = (
    "obs_id bigint, station_id string, yr int, mo int, dy int, hr int, mi int, "
    + ", ".join(f"{m} double" for m in MEASURES)
)


def readings(spark, rows):
    """Rows of (obs_id, station, yr, mo, dy, hr, mi, {measure: value}); unlisted measures are 1.0."""
    out = []
    for obs_id, st, yr, mo, dy, hr, mi, values in rows:
        out.append((obs_id, st, yr, mo, dy, hr, mi, *[values.get(m, 1.0) for m in MEASURES]))
    return spark.createDataFrame(out, READING_SCHEMA)


def test_sentinels_are_masked_by_value_only(spark):
    vals = [99.0, 999.0, 9999.0, 99.5, 0.0, float("nan"), None]
    df = readings(spark, [(i, "a", 2022, 1, 5, 10, 0, {"pres": v}) for i, v in enumerate(vals)])
    got = [r["pres"] for r in cleaning.mask_sentinels(df).orderBy("obs_id").collect()]
    assert got == [None, None, 9999.0, 99.5, 0.0, None, None]


def test_pruning_counts_present_values(spark):
    # 10 rows: wvht present in 6, vis in 5 -> wvht kept, vis dropped
    rows = [(i, "a", 2022, 1, 5, 10, i, {"wvht": 1.0 if i < 6 else 99.0, "vis": 1.0 if i < 5 else None}) for i in range(10)]
    prof = {r["measure"]: r for r in cleaning.sparse_column_profile(readings(spark, rows)).collect()}
    assert prof["wvht"]["present"] == 6 and prof["wvht"]["kept"]
    assert prof["vis"]["present"] == 5 and not prof["vis"]["kept"]


def test_pruned_column_then_incomplete_rows(spark):
    # 5 rows: wtmp missing in one, vis missing in all -> vis dropped, 4 rows remain
    rows = [(i, "a", 2022, 1, 5, 10, i, {"wtmp": 999.0 if i == 2 else 12.0, "vis": 99.0}) for i in range(5)]
    cleaned, kept = cleaning.clean_readings(readings(spark, rows))
    assert "vis" not in kept and "vis" not in cleaned.columns
    assert cleaned.count() == 4


def test_invalid_times_are_quarantined(spark):
    rows = [
        (1, "a", 2023, 2, 29, 0, 0, {}),   # not a leap year
        (2, "a", 2024, 2, 29, 0, 0, {}),   # leap day
        (3, "a", 2024, 4, 31, 0, 0, {}),
        (4, "a", 2024, 4, 30, 24, 0, {}),
        (5, "a", 2024, 13, 1, 0, 0, {}),
        (6, "a", 2024, 4, 30, 23, 59, {}),
    ]
    bad = sorted(r["obs_id"] for r in cleaning.invalid_reading_times(readings(spark, rows)).collect())
    assert bad == [1, 3, 4, 5]


def test_feature_pruning_fails_clearly(spark):
    rows = [(i, "a", 2022, 1, 5, 10, i, {"gst": 99.0}) for i in range(5)]
    with pytest.raises(cleaning.FeaturePrunedError, match="gst"):
        cleaning.complete_readings(readings(spark, rows))


def _series(spark, values, station="a", start=dt.date(2024, 1, 1)):
    rows = [(station, start + dt.timedelta(days=i), None if v is None else float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "station_id string, day date, value double")


def test_exact_quartiles_interpolate(spark):
    df = spark.createDataFrame([("x", v) for v in (1.0, 2.0, 4.0, 10.0, None)], "k string, v double")
    q = profiling.exact_quantiles(df, ["k"], "v", [0.25, 0.5, 0.75]).first()
    assert (q["q25"], q["q50"], q["q75"]) == (1.75, 3.0, 5.5)


def test_measure_summary_approx_within_rank_tolerance(spark, sf001):
    cleaned, kept = cleaning.clean_readings(read_table(spark, sf001, "readings"))
    approx = {r["measure"]: r for r in profiling.measure_summary(cleaned, kept, approx=True).collect()}
    for m in kept:
        values = sorted(r[0] for r in cleaned.select(m).collect())
        n = len(values)
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            v = approx[m][col]
            ranks = [i for i, x in enumerate(values) if x == v]
            assert ranks, (m, col, v)
            target = (n - 1) * q
            assert min(abs(i - target) for i in ranks) <= 0.01 * n + 1
        assert approx[m]["min"] <= approx[m]["p25"] and approx[m]["p75"] <= approx[m]["max"]
        assert approx[m]["count"] == n


def test_rename_measures_to_descriptive_names(spark):
    df = spark.createDataFrame([(1.0, 2.0, 3.0, 2024)], "wspd double, PRES double, other double, yr int")
    out = cleaning.rename_measures(df, {"wspd": "wind speed", "yr": "year", "absent": "x"})
    assert out.columns == ["wind speed", "PRES", "other", "year"]
