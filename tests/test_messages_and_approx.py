"""Message decoding against a brute-force Python decoder; approximate jobs against exact answers."""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

import oracle
from squall.operators.cleaning import valid_readings
from squall.operators.profiling import approx_station_days
from squall.plans import readings, serving
from squall.sources.messages import decode_messages

FEATURES = ("WDIR", "WSPD", "GST", "PRES", "ATMP")
TS = re.compile(r"^([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})$")


def _decode_one(value: bytes):
    """(reason, features, station, reading_ts) for one message value, the slow obvious way."""
    try:
        obj = json.loads(value.decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return "malformed", [None] * 5, None, None
    if not isinstance(obj, dict):
        return "malformed", [None] * 5, None, None
    feats = []
    for k in FEATURES:
        v = obj.get(k)
        ok = isinstance(v, (int, float)) and not isinstance(v, bool) and math.isfinite(v)
        feats.append(float(v) if ok else None)
    reason = None if all(f is not None for f in feats) else "missing_feature"
    stn = obj.get("STN") if isinstance(obj.get("STN"), str) else None
    ts = None
    if isinstance(obj.get("TS"), str) and TS.match(obj["TS"]):
        try:
            ts = dt.datetime(*map(int, TS.match(obj["TS"]).groups()))
        except ValueError:
            ts = None
    return reason, feats, stn, ts


def _brute(path):
    rows = pq.read_table(f"{path}/messages.parquet").to_pylist()
    return {(r["partition"], r["offset"]): (r, *_decode_one(r["value"])) for r in rows}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_message_decode_matches_brute_force(spark, data_root, which):
    path = f"{data_root}/{which}"
    want = _brute(path)
    got = {(r["partition"], r["offset"]): r for r in serving.message_decode(spark, path).collect()}
    assert set(got) == set(want)
    for key, (_, reason, feats, stn, ts) in want.items():
        r = got[key]
        assert r["reason"] == reason and r["valid"] == (reason is None), key
        assert [r["wdir"], r["wspd"], r["gst"], r["pres"], r["atmp"]] == feats, key
        assert r["station_id"] == stn and r["reading_ts"] == ts, key


def test_quarantine_and_late_reports_match_brute_force(spark, sf001):
    want = _brute(sf001)
    by_reason = defaultdict(list)
    late = set()
    for (part, off), (row, reason, _, _, ts) in want.items():
        if reason:
            by_reason[reason].append(row)
        if ts is not None and (row["timestamp"] - ts) // dt.timedelta(minutes=1) > 180:
            late.add((part, off))
    got = {r["reason"]: r for r in serving.message_quarantine_report(spark, sf001).collect()}
    assert set(got) == set(by_reason)
    for reason, rows in by_reason.items():
        assert got[reason]["messages"] == len(rows)
        assert got[reason]["distinct_values"] == len({r["value"] for r in rows})
        assert got[reason]["first_time"] == min(r["timestamp"] for r in rows)
    assert {(r["partition"], r["offset"]) for r in serving.message_late_readings(spark, sf001).collect()} == late


EXACT_STATION_DAYS = """
WITH v AS (
  SELECT station_id,
         CASE WHEN mo BETWEEN 1 AND 12 AND hr BETWEEN 0 AND 23 AND mi BETWEEN 0 AND 59 AND dy >= 1
               AND dy <= day(last_day(make_date(yr, CASE WHEN mo BETWEEN 1 AND 12 THEN mo ELSE 1 END, 1)))
              THEN make_date(yr, mo, dy) END AS day
  FROM readings
)
SELECT year(day), count(DISTINCT (station_id, day)) FROM v WHERE day IS NOT NULL GROUP BY 1
"""


def test_approx_station_days(spark, sf001):
    con = oracle.duck(sf001)
    exact = dict(con.sql(EXACT_STATION_DAYS).fetchall())
    got = {r["year"]: r for r in readings.approx_station_days(spark, sf001).collect()}
    assert set(got) == set(exact)
    for year, n in exact.items():
        if n < 1000:
            assert got[year]["station_days"] == n
        else:
            assert abs(got[year]["station_days"] - n) <= 0.05 * n


def test_approx_daily_quantiles_within_rank_tolerance(spark, sf001):
    clean = readings.complete_readings(spark, sf001).collect()
    values = defaultdict(list)
    for r in clean:
        values[(r["station_id"], r["ts"].date())].append(r["wspd"])
    got = {(r["station_id"], r["day"]): r for r in readings.approx_daily_wind_quantiles(spark, sf001).collect()}
    assert set(got) == set(values)
    for key, vs in values.items():
        vs.sort()
        r = got[key]
        assert r["readings"] == len(vs) and r["min_wspd"] == vs[0] and r["max_wspd"] == vs[-1]
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            ranks = [i for i, v in enumerate(vs) if v == r[col]]
            assert ranks and min(abs(i - (len(vs) - 1) * q) for i in ranks) <= max(1, 0.01 * len(vs))


def test_station_days_are_exact_in_every_year(spark, sf001):
    exact = dict(oracle.duck(sf001).sql(EXACT_STATION_DAYS).fetchall())
    valid = valid_readings(spark.read.parquet(f"{sf001}/readings.parquet"))
    assert {r["year"]: r["station_days"] for r in approx_station_days(valid).collect()} == exact


def test_message_decode_tells_objects_and_texts_apart(spark):
    # made-up values: a good message with text around it, and stations that look like other kinds
    good = '{"WDIR":1,"WSPD":2,"GST":3,"PRES":4,"ATMP":5}'
    values = [f(good) for f in (
        str, "{} ] {{}}".format, "{} }} {{".format, '{},"w":{{}}'.format, "{},{{}}".format, "{}{{}}".format, "[{}]".format, " {} \n".format, "{}}}".format, "{} x".format,
        '{}}},{{"v":{{}}'.format, "x{}".format)]
    stations = ['"[72001]"', '"{x"', '"{}"', '"NaN"', "NaN", '"72001"', "72001", '"true"', "true", '["a"]', '{"a":1}', "null", '"-"', '" b "', '"Infinity"', '"-5 x"', '""']
    values += [good[:-1] + f',"STN":{s}}}' for s in stations]
    rows = [(0, i, v.encode()) for i, v in enumerate(values)]
    decoded = decode_messages(spark.createDataFrame(rows, "partition int, offset bigint, value binary")).orderBy("offset").collect()
    assert [(r["reason"], r["station_id"]) for r in decoded] == [(w[0], w[2]) for w in (_decode_one(v.encode()) for v in values)]
