"""Inputs that look nearly right: messages, archive headers, and settings that must not change results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from squall.functions.timeparts import hour_start
from squall.operators.sampling import take_first
from squall.schemas import ARCHIVE_STANDARD_HEADER
from squall.sources.archive import ArchiveLayoutError, parse_archive
from squall.sources.messages import decode_messages

# Made-up messages of a station feed.
GOOD = '{"WDIR": 1, "WSPD": 2, "GST": 3, "PRES": 4, "ATMP": 5, "STN": "72001"}'


@pytest.mark.parametrize("value, valid, station", [
    (GOOD, True, "72001"),
    (GOOD + " \n", True, "72001"),
    (GOOD.replace('"', "'"), False, None),
    (GOOD + " more", False, None),
    (GOOD + " " + GOOD, False, None),
    (GOOD + "," + GOOD, False, None),
    (GOOD + "]", False, None),
    ("[" + GOOD + "]", False, None),
    ("5", False, None),
    (GOOD.replace('"72001"', '5, "more": {"STN": "inner"}'), True, None),
    (GOOD.replace('"72001"', "true"), True, None),
])
def test_only_single_json_objects_decode(spark, value, valid, station):
    rows = spark.createDataFrame([(0, 1, value.encode())], "partition int, offset long, value binary")
    row = decode_messages(rows).first()
    assert (row["valid"], row["station_id"]) == (valid, station)


def test_swapped_archive_columns_are_refused(spark):
    names = list(ARCHIVE_STANDARD_HEADER)
    data = "2024 09 01 00 00 " + " ".join("1.0" for _ in names[5:])
    rows = [("Sep/1.txt", 1, " ".join(names)), ("Sep/1.txt", 2, data)]
    assert parse_archive(spark.createDataFrame(rows, "file_name string, line_no int, line string"))[0].count() == 1
    names[5], names[6] = names[6], names[5]
    rows[0] = ("Sep/1.txt", 1, " ".join(names))
    with pytest.raises(ArchiveLayoutError, match="1 files"):
        parse_archive(spark.createDataFrame(rows, "file_name string, line_no int, line string"))


def test_hours_do_not_follow_the_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        row = spark.sql("select timestamp_ntz'2024-03-10 02:30:15' ts").select(hour_start(F.col("ts")).cast("string").alias("h")).first()
        assert row["h"] == "2024-03-10 02:00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_sampling_equals_a_plain_ranking_by_hash(spark):
    rows = spark.range(5000).selectExpr("id", "if(id % 10 = 0, 'yes', 'no') label")
    taken = {r["id"] for r in take_first(rows, "label", ["id"], {"yes": 120, "no": 3000}, 7, "x").where("_take").collect()}
    order = rows.withColumn("h", F.xxhash64(F.lit(7), F.lit("x"), "id")).orderBy("h", "id").collect()
    assert taken == {r["id"] for label, k in (("yes", 120), ("no", 3000)) for r in [r for r in order if r["label"] == label][:k]}
