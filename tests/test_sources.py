"""Parsers of raw archive text, snapshots, storm reports and feature messages."""

from __future__ import annotations

import json

import pytest

from squall.functions.timeparts import storm_begin_hour
from squall.sources.archive import ArchiveLayoutError, parse_archive, validate_files
from squall.sources.messages import decode_messages, encode_features
from squall.sources.snapshots import parse_snapshots

# Made-up archive file in the standard layout, with dirt: a CR line end, tabs,
# a repeated header, a blank line, a truncated line, an HTML line, bad time.
ARCHIVE = [
    "#YY  MM DD hh mm WDIR WSPD GST  WVHT   DPD   APD MWD   PRES  ATMP  WTMP  DEWP  VIS  TIDE",
    "#yr  mo dy hr mn degT m/s  m/s     m   sec   sec degT   hPa  degC  degC  degC  nmi    ft",
    "2022 01 05 10 00 310  7.5  9.1  2.10 11.00  7.20 295 1013.2  11.4  12.0   8.3 99.0 99.00\r",
    "2022\t01\t05\t10 50 999 99.0 99.0 99.00 99.00 99.00 999 9999.0 999.0  12.1 999.0 99.0 99.00",
    "2022 01 05 11 00  99  0.0  0.4  1.90 10.00  6.80 290  999.0  11.1  12.1   8.0 99.0 99.00",
    "",
    "#YY  MM DD hh mm WDIR WSPD GST  WVHT   DPD   APD MWD   PRES  ATMP  WTMP  DEWP  VIS PTDY  TIDE",
    "2022 01 05 12 00 310  7.5  9.1  MM MM MM MM 1013.2  11.4  12.0   8.3 MM +0.3 MM",
    "2022 01 05 12 10 310  7.5",
    "<html><body>503 Service Unavailable</body></html>",
    "2022 02 30 12 00 310  7.5  9.1  MM MM MM MM 1013.2  11.4  12.0   8.3 MM +0.3 MM",
    "2022 01 05 11 00  99  0.0  0.4  1.90 10.00  6.80 290  999.0  11.1  12.1   8.0 99.0 99.00",
]


def _lines(spark, lines, name="Sep/46013.txt"):
    return spark.createDataFrame([(name, i + 1, t) for i, t in enumerate(lines)], "file_name string, line_no int, line string")


def test_archive_parse_layouts_and_rejects(spark):
    ok, bad = parse_archive(_lines(spark, ARCHIVE))
    rows = {r["line_no"]: r for r in ok.collect()}
    assert sorted(rows) == [3, 4, 5, 8]
    assert rows[3]["station_id"] == "46013" and rows[3]["pres"] == 1013.2 and rows[3]["ptdy"] is None
    assert rows[4]["wdir"] == 999.0 and rows[4]["pres"] == 9999.0  # sentinels kept as written
    assert rows[4]["mo"] == 1 and rows[4]["mi"] == 50
    assert rows[8]["ptdy"] == 0.3 and rows[8]["wvht"] is None and rows[8]["tide"] is None
    reasons = {r["line_no"]: r["reason"] for r in bad.collect()}
    assert reasons == {9: "field_count", 10: "field_count", 11: "invalid_time", 12: "field_count"}


def test_archive_validation_law(spark):
    v = validate_files(_lines(spark, ARCHIVE)).first()
    assert v["layout"] == "standard"
    assert v["header_lines"] + v["blank_lines"] + v["data_lines"] + v["rejected_lines"] == v["lines"] == len(ARCHIVE)
    assert (v["header_lines"], v["blank_lines"], v["data_lines"], v["rejected_lines"]) == (3, 1, 4, 4)


def test_archive_unknown_header_fails_clearly(spark):
    with pytest.raises(ArchiveLayoutError, match="46013"):
        parse_archive(_lines(spark, ["#YY MM DD hh mm WSPD", "2022 01 05 10 00 5.0"]))[0].count()


# Made-up snapshot: three serving stations and one unknown, an MM token,
# bad numeric text and a short line.
SNAPSHOT = [
    "#STN  LAT   LON     YYYY MM DD hh mm WDIR WSPD GST WVHT DPD APD MWD PRES   PTDY ATMP WTMP DEWP VIS TIDE",
    "#text deg   deg     yr   mo day hr mn degT m/s m/s m  sec sec degT hPa  hPa degC degC degC nmi ft",
    "46011 35.0  -121.0  2023 11 20 18 00 300  4.0  6.0 MM   MM  MM  MM  1015.0 MM   MM   14.0 MM   MM  MM",
    "46013 38.2  -123.3  2023 11 20 18 00 MM   N/A  8.0 MM   MM  MM  MM  1017.0 MM   MM   12.0 MM   MM  MM",
    "46026 37.8  -122.8  2023 11 20 17 50 320  7.0  9.0 MM   MM  MM  MM  7.5.1  MM   MM   13.0 MM   MM  MM",
    "zzzz1 10.0  -100.0  2023 11 20 18 00 10   30.0 40  MM   MM  MM  MM  990.0  MM   25.0 26.0 MM   MM",
]


def test_snapshot_parse(spark):
    lines = spark.createDataFrame(
        [("s1", None, i + 1, t) for i, t in enumerate(SNAPSHOT)], "snapshot_id string, fetched_at timestamp_ntz, line_no int, line string"
    )
    ok, bad = parse_snapshots(lines)
    rows = {r["station_id"]: r for r in ok.collect()}
    assert set(rows) == {"46011", "46013", "46026"}
    assert rows["46013"]["wdir"] is None and rows["46013"]["wspd"] is None and rows["46013"]["gst"] == 8.0
    assert rows["46026"]["pres"] is None and rows["46026"]["reading_ts"].minute == 50
    assert [r["line_no"] for r in bad.collect()] == [6]


def test_storm_begin_hour(spark):
    cases = [
        ("01/05/2022", 5, "2022-01-05 00:00:00"),
        ("1/5/2022", 130, "2022-01-05 01:00:00"),
        ("01/05/2022", 245, "2022-01-05 02:00:00"),
        ("01/05/2022", 930, "2022-01-05 09:00:00"),
        ("01/05/2022", 2359, "2022-01-05 23:00:00"),
        ("01/05/2022", 2400, None),
        ("01/05/2022", 1160, None),
        ("01/05/2022", None, None),
        ("02/30/2022", 100, None),
    ]
    df = spark.createDataFrame([(d, t) for d, t, _ in cases], "begin_date string, begin_time int")
    got = [r[0] for r in df.select(storm_begin_hour().cast("string")).collect()]
    assert got == [c[2] for c in cases]


# Made-up message values covering each verdict.
MESSAGES = [
    (b'{"WDIR": 310.0, "WSPD": 7.5, "GST": 9.1, "PRES": 1013.2, "ATMP": 11.4}', None, "yes"),
    (b'{"STN": "46013", "TS": "2024-01-01T02:10:00", "WDIR": 1, "WSPD": 2, "GST": 3, "PRES": 4, "ATMP": 5, "X": 1}', "46013", "yes"),
    (b'{"WDIR": 310.0, "WSPD": null, "GST": 9.1, "PRES": 1013.2, "ATMP": 11.4}', None, "missing_feature"),
    (b'{"WDIR": 310.0, "WSPD": "7.5", "GST": 9.1, "PRES": 1013.2, "ATMP": 11.4}', None, "missing_feature"),
    (b'{"STN": "46013", "WDIR": 310.0, "WSPD": 7.5, "GST": 9.1, "PRES": NaN, "ATMP": 11.4}', "46013", "missing_feature"),
    (b'{"wdir": 310.0, "WSPD": 7.5, "GST": 9.1, "PRES": 1013.2, "ATMP": 11.4}', None, "missing_feature"),
    (b'{"STN": 5, "WDIR": 1, "WSPD": 2, "GST": 3, "PRES": 4, "ATMP": 5}', None, "yes"),
    (b"{bad", None, "malformed"),
    (b"", None, "malformed"),
    (b"null", None, "malformed"),
    (b"[1, 2]", None, "malformed"),
    (b'\xff\xfe{"WSPD": 3}', None, "malformed"),
]


def test_message_decode_verdicts(spark):
    df = spark.createDataFrame([(0, i, v) for i, (v, _, _) in enumerate(MESSAGES)], "partition int, offset long, value binary")
    out = {r["offset"]: r for r in decode_messages(df).collect()}
    for i, (_, station, verdict) in enumerate(MESSAGES):
        r = out[i]
        if verdict == "yes":
            assert r["valid"] and r["reason"] is None, i
        else:
            assert not r["valid"] and r["reason"] == verdict, i
        assert r["station_id"] == station, i
    assert out[0]["pres"] == 1013.2
    assert out[1]["reading_ts"].hour == 2 and out[1]["reading_ts"].minute == 10
    assert out[4]["pres"] is None and out[4]["wspd"] == 7.5
    assert out[3]["wspd"] is None


def test_encode_round_trips_exact_doubles(spark):
    df = spark.createDataFrame([(310.0, 7.5, None, 1013.2, -0.1)], "wdir double, wspd double, gst double, pres double, atmp double")
    value = df.select(encode_features(df).alias("v")).first()["v"]
    obj = json.loads(value)
    assert list(obj) == ["WDIR", "WSPD", "GST", "PRES", "ATMP"]
    assert obj == {"WDIR": 310.0, "WSPD": 7.5, "GST": None, "PRES": 1013.2, "ATMP": -0.1}
    back = decode_messages(
        spark.createDataFrame([(0, 0, value.encode())], "partition int, offset long, value binary")
    ).first()
    assert back["pres"] == 1013.2 and back["gst"] is None and back["reason"] == "missing_feature"
