"""Tables and streams that stay right however rows arrive, against results worked out in plain Python."""

from __future__ import annotations

import itertools
import os
import random
from datetime import datetime, timedelta

import pytest

from squall.config import read_table
from squall.operators import curation, history
from squall.operators.cleaning import valid_readings
from squall.operators.episodes import episode_conditions
from squall.plans import history as history_jobs
from squall.plans import serving
from squall.streaming import warnings, waves
from squall.streaming.sources import SNAPSHOT_LINE_SCHEMA

EVE = datetime(2024, 1, 31, 22, 0)


def _at(minutes: float) -> datetime:
    return EVE + timedelta(minutes=minutes)


def _expected_warnings(alerts, gap):
    best: dict = {}
    for station, at, p in alerts:
        best[station.strip().upper(), at] = max(p, best.get((station.strip().upper(), at), 0))
    out = []
    for (station, at), p in sorted(best.items()):
        if out and out[-1][0] == station and at - out[-1][2] <= timedelta(minutes=gap):
            out[-1] = [station, out[-1][1], at, out[-1][3] + 1, max(out[-1][4], p)]
        else:
            out.append([station, at, at, 1, p])
    return [tuple(w) for w in out]


def _alerts(spark, rows):
    return spark.createDataFrame([(0, i, s, t, p) for i, (s, t, p) in enumerate(rows)], "partition int, offset bigint, station_id string, reading_ts timestamp_ntz, probability double")


def test_every_arrival_order_gives_the_same_warnings(spark, tmp_path):
    rows = [("a", _at(0), 0.6), ("a ", _at(60), 0.7), ("A", _at(181), 0.9), ("a", _at(121), 0.8)]
    assert [w[3] for w in _expected_warnings(rows[:3], 60)] == [2, 1]  # exactly the gap belongs, a minute more does not
    for n, order in enumerate(itertools.permutations(range(4))):
        if n % 5:  # five of the orders
            continue
        folder = str(tmp_path / str(n))
        for i in order:
            warnings.merge_alerts(spark, folder, _alerts(spark, [rows[i]]))
        assert sorted(map(tuple, warnings.read_warnings(spark, folder).collect())) == _expected_warnings(rows, 60)


def test_warnings_go_on_after_a_restart(spark, tmp_path):
    rng = random.Random(5)
    rows = [(rng.choice("ab"), _at(rng.randrange(0, 6000, 20)), round(rng.random(), 3)) for _ in range(120)]
    source, folder, checkpoint = (str(tmp_path / d) for d in ("alerts", "warnings", "checkpoint"))
    for part in (rows[:50], rows[50:51], rows[40:]):  # the last part repeats some
        _alerts(spark, part).write.mode("append").parquet(source)
        warnings.start_warnings(spark, source, folder, checkpoint, available_now=True).awaitTermination()
    found = sorted(map(tuple, warnings.read_warnings(spark, folder).collect()))
    assert found == _expected_warnings(rows, 60)
    assert sum(w[3] for w in found) == len({r[:2] for r in rows})


def _line(station, at, wave):
    return f"{station} 30 -120 {at:%Y %m %d %H %M} 90 5 6 {wave} MM MM MM 1010 MM 12 MM MM MM MM"


def test_waves_are_judged_by_their_first_poll_once(spark, tmp_path):
    usual = spark.createDataFrame([("A", 3.0), ("B", None)], "station_id string, usual_high double")
    stations = spark.createDataFrame([("a", True), ("b ", True), ("c", False)], "station_id string, serve boolean")
    source, folder, checkpoint = (str(tmp_path / d) for d in ("lines", "waves", "checkpoint"))

    def land(poll, lines):
        rows = [(f"poll-{poll}", _at(poll), i, line) for i, line in enumerate(lines, 1)]
        spark.createDataFrame(rows, SNAPSHOT_LINE_SCHEMA).write.mode("append").parquet(source)
        waves.start_wave_alerts(spark, source, stations, usual, folder, checkpoint, available_now=True).awaitTermination()
        return sorted(tuple(r) for r in waves.wave_alerts(spark, folder).collect())

    first = land(10, [_line("A", EVE, 3.1), _line("A", _at(9), 3.0), _line("B", EVE, 30.0), _line("C", EVE, 9.0), _line("A", _at(5), "MM")])
    assert first == [("A", EVE, 3.1, 3.0, True), ("A", _at(9), 3.0, 3.0, False), ("B", EVE, 30.0, None, False)]
    assert land(15, [_line("A", EVE, 2.0)]) == first
    assert land(5, [_line("A", EVE, 2.5)])[0] == ("A", EVE, 2.5, 3.0, False)  # an earlier poll that came late


def test_a_batch_rewrites_only_its_months(spark, sf0001, tmp_path):
    valid = valid_readings(read_table(spark, sf0001, "readings"))
    table = curation.MonthlyTable(spark, str(tmp_path), curation.CURATED_SCHEMA)
    curation.merge_into_table(spark, str(tmp_path), valid)
    before, rows = table.months(), table.read().count()
    month = sorted(before)[3]
    curation.merge_into_table(spark, str(tmp_path), valid.where(f"year(ts) * 100 + month(ts) = {month}"))
    after = table.months()
    assert {m for m in before if before[m] != after[m]} == {month} and after.keys() == before.keys()
    assert table.read().count() == rows and len(before) > 10


def test_history_takes_the_best_row_in_any_order(spark, sf0001, tmp_path):
    result = history_jobs.station_history_merge(spark, sf0001, str(tmp_path / "a"))
    again = history_jobs.station_history_merge(spark, sf0001, str(tmp_path / "a"))
    assert result.exceptAll(again).isEmpty() and again.exceptAll(result).isEmpty()
    assert result.groupBy("station_id", "ts").count().where("count > 1").isEmpty()
    # made-up rows of the three sources at one station and time
    measures = ", ".join(f"{m} double" for m in history.HISTORY_MEASURES)
    loaded = spark.createDataFrame([(7, "x", EVE, EVE, 99.0, 1.0, 1.0, None, 1.0, 1.0), (8, "x", EVE, EVE, 10.0, 2.0, 2.0, None, 2.0, 2.0)], f"obs_id bigint, station_id string, ts timestamp_ntz, loaded_at timestamp_ntz, {measures}")
    archive = spark.createDataFrame([("Sep/x.txt", n, "x", t, 20.0, 999.0, 3.0, None, 3.0, 3.0) for n, t in ((3, EVE), (4, _at(1)), (5, _at(1)))], f"file_name string, line_no int, station_id string, ts timestamp_ntz, {measures}")
    live = spark.createDataFrame([("p1", 1, _at(5), " X", t, 99.0, 4.0, 4.0, None, 4.0, 4.0) for t in (EVE, _at(2), None)], f"snapshot_id string, line_no int, fetched_at timestamp_ntz, station_id string, reading_ts timestamp_ntz, {measures}")
    parts = [history.loaded_rows(loaded), history.archive_rows(archive), history.live_rows(live)]
    for n, order in enumerate(((0, 1, 2), (2, 1, 0), (1, 2, 0, 1))):
        table = history.history_table(spark, str(tmp_path / f"b{n}"))
        for i in order:
            table.merge(parts[i], history.merge_rows)
        found = [tuple(r) for r in history.history_view(table.read()).orderBy("ts").collect()]
        assert found == [
            ("x", EVE, "loaded", 10.0, 2.0, 2.0, None, 2.0, 2.0, 4),
            ("x", _at(1), "archive", 20.0, None, 3.0, None, 3.0, 3.0, 2),
            ("x", _at(2), "live", 99.0, 4.0, 4.0, None, 4.0, 4.0, 1),
        ]


def test_episode_conditions_equal_pairing_episodes_with_readings(spark):
    rng = random.Random(9)
    readings = [(i, rng.choice("abc"), _at(rng.randrange(0, 9000, 7)), rng.choice((99.0, 5.0, rng.random())), rng.choice((None, rng.random())), rng.choice((9999.0, rng.random()))) for i in range(400)]
    table = spark.createDataFrame([(i, s, t.year, t.month, t.day, t.hour, t.minute, g, w, p) for i, s, t, g, w, p in readings],
                                  "obs_id bigint, station_id string, yr int, mo int, dy int, hr int, mi int, gst double, wvht double, pres double")
    events = []
    for i in range(40):
        start = _at(60 * rng.randrange(0, 140))
        end = start + timedelta(minutes=rng.choice((-60, 0, 14, 59, 60, 61, 500, 1440, 1500, 4000)))
        events += [(i, i // 2, start, f"{end:%m/%d/%Y}", end.hour * 100 + end.minute, end)] * rng.choice((1, 2))
    reports = spark.createDataFrame([e[:5] for e in events], "event_id bigint, episode_id bigint, begin_hour timestamp_ntz, end_date string, end_time int")
    expected = {}
    for episode in {e[1] for e in events}:
        usable = [e for e in events if e[1] == episode and e[5] >= e[2]]
        if usable:
            start, end = min(e[2] for e in usable), max(e[5] for e in usable)
            here = [r for r in readings if start <= r[2] <= end]
            known = [[r[k] for r in here if r[k] not in (None, 99.0, 9999.0)] for k in (3, 4, 5)]
            expected[episode] = (start, end, len({e[0] for e in usable}), len(here), len({r[1] for r in here}), *[pick(v, default=None) for pick, v in zip((max, max, min), known, strict=True)])
    found = {r[0]: tuple(r)[1:] for r in episode_conditions(reports, table).collect()}
    assert found == expected and len(found) > 10


@pytest.mark.parametrize("job", [serving.storm_warnings, serving.live_wave_alerts])
def test_serving_jobs_run_on_landed_tables(spark, sf0001, job):
    rows = job(spark, sf0001)
    assert rows.count() == rows.select("station_id", rows.columns[1]).distinct().count() > 0
    assert os.path.basename(sf0001) == "sf0.001"
