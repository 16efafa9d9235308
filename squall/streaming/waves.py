"""Warnings of enormous waves: live wave heights against what is usual at their station.

A reading is polled many times. Its first poll counts, also when that arrives
later than another one: each batch is merged by station and reading time into a
table kept by month, so polling again or replaying a batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from squall.operators.joins import broadcast_if_small
from squall.operators.snapshots import kept_rows
from squall.operators.timeseries import wave_rows
from squall.sources.snapshots import parse_snapshots
from squall.streaming.sources import stream_snapshots
from squall.tables import MonthlyTable

POLL = "struct<fetched_at:timestamp_ntz,snapshot_id:string,line_no:int>"
WAVE_SCHEMA = f"station_id string, reading_ts timestamp_ntz, poll {POLL}, wvht double, usual_high double, alert boolean"


def usual_heights(readings: DataFrame) -> DataFrame:
    """Per station, the mean wave height plus two sample deviations; null with fewer than two wave readings."""
    high = F.avg("wvht") + 2 * F.stddev_samp("wvht")
    return wave_rows(readings).groupBy(F.upper(F.trim("station_id")).alias("station_id")).agg(F.when(F.count("*") > 1, high).alias("usual_high"))


def first_polls(rows: DataFrame) -> DataFrame:
    """The earliest poll of each station reading."""
    return rows.groupBy("station_id", "reading_ts").agg(F.min_by(F.struct("poll", "wvht", "usual_high", "alert"), "poll").alias("first")).select("station_id", "reading_ts", "first.*")


def judge_waves(lines: DataFrame, stations: DataFrame, usual: DataFrame) -> DataFrame:
    """Wave heights of serving-list stations in snapshot lines, with ``alert`` when above the station's usual high."""
    parsed, _ = parse_snapshots(lines)
    waves = kept_rows(parsed, stations).where(F.col("reading_ts").isNotNull() & F.col("wvht").isNotNull())
    polls = waves.select("station_id", "reading_ts", F.struct("fetched_at", "snapshot_id", "line_no").alias("poll"), "wvht")
    judged = polls.join(usual, "station_id", "left")
    return judged.select(*polls.columns, "usual_high", F.coalesce(F.col("wvht") > F.col("usual_high"), F.lit(False)).alias("alert"))


def wave_table(spark: SparkSession, folder: str) -> MonthlyTable:
    return MonthlyTable(spark, folder, WAVE_SCHEMA, "reading_ts")


def start_wave_alerts(
    spark: SparkSession,
    snapshot_source: str | DataFrame,
    stations: DataFrame,
    usual: DataFrame,
    folder: str,
    checkpoint: str,
    available_now: bool = False,
    trigger_interval: str = "300 seconds",
) -> StreamingQuery:
    """Judge live waves as snapshots land; the result is :func:`wave_alerts` of ``folder``.

    ``usual`` is a stored table of :func:`usual_heights`.
    """
    listed, levels = stations.cache(), broadcast_if_small(usual)

    def take_in(batch: DataFrame, batch_id: int) -> None:
        judged = first_polls(judge_waves(batch, listed, levels)).persist()
        wave_table(spark, folder).merge(judged, lambda held, new: first_polls(held.unionByName(new)))
        judged.unpersist()

    writer = stream_snapshots(spark, snapshot_source).writeStream.foreachBatch(take_in).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger_interval)
    return writer.start()


def wave_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Every live wave reading so far, judged."""
    return wave_table(spark, folder).read().drop("poll")
