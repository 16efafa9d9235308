"""One warning per storm: successive alerts of a station joined as they stream in.

A batch of alerts is merged by station and reading time into a table kept by
month, and the warnings of the touched months are derived anew from it. Alerts
can come late, twice or in any order: the table holds the same alerts in the end.
A replayed batch changes nothing, so a restart neither loses nor repeats one.

Warnings are stored per month. One that runs past the end of a month lies there in
parts, which :func:`read_warnings` joins by the same rule as alerts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from squall.streaming.scoring import ALERT_SCHEMA
from squall.tables import MonthlyTable, month_of

GAP_MINUTES = 60
STATION_ALERT_SCHEMA = "station_id string, reading_ts timestamp_ntz, probability double"
WARNING_SCHEMA = "station_id string, started timestamp_ntz, ended timestamp_ntz, readings bigint, peak_probability double"


def station_alerts(alerts: DataFrame) -> DataFrame:
    """Alerts with a station and a reading time, once per station and time with their highest probability."""
    known = alerts.where(F.col("station_id").isNotNull() & F.col("reading_ts").isNotNull())
    return known.groupBy(F.upper(F.trim("station_id")).alias("station_id"), "reading_ts").agg(F.max("probability").alias("probability"))


def join_spans(spans: DataFrame, gap_minutes: int, *within: str) -> DataFrame:
    """Join a station's spans (columns of :data:`WARNING_SCHEMA`) that begin at most the gap after the one before ends."""
    by = Window.partitionBy("station_id", *within).orderBy("started")
    apart = F.timestamp_diff("MICROSECOND", F.lag("ended").over(by), F.col("started")) > gap_minutes * 60_000_000
    opens = F.when(apart, 1).otherwise(0)
    numbered = spans.withColumn("_opens", opens).withColumn("_span", F.sum("_opens").over(by.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("station_id", *within, "_span").agg(
        F.min("started").alias("started"), F.max("ended").alias("ended"), F.sum("readings").alias("readings"), F.max("peak_probability").alias("peak_probability")
    ).drop("_span", *within)


def monthly_warnings(alerts: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Warnings from distinct station alerts, cut at the end of each month."""
    single = alerts.select(
        "station_id", F.col("reading_ts").alias("started"), F.col("reading_ts").alias("ended"), F.lit(1).cast("bigint").alias("readings"),
        F.col("probability").alias("peak_probability"), month_of("reading_ts").alias("_in"),
    )
    return join_spans(single, gap_minutes, "_in")


def _tables(spark: SparkSession, folder: str) -> tuple[MonthlyTable, MonthlyTable]:
    alerts = MonthlyTable(spark, os.path.join(folder, "alerts"), STATION_ALERT_SCHEMA, "reading_ts")
    return alerts, MonthlyTable(spark, os.path.join(folder, "warnings"), WARNING_SCHEMA, "started")


def merge_alerts(spark: SparkSession, folder: str, batch: DataFrame, gap_minutes: int = GAP_MINUTES) -> None:
    """Take a batch of alerts into the tables under ``folder``."""
    alerts, warnings = _tables(spark, folder)
    months = alerts.merge(station_alerts(batch), lambda held, new: station_alerts(held.unionByName(new)))
    warnings.replace(monthly_warnings(alerts.read(months), gap_minutes), months)


def start_warnings(
    spark: SparkSession,
    alerts_folder: str,
    folder: str,
    checkpoint: str,
    gap_minutes: int = GAP_MINUTES,
    available_now: bool = False,
    trigger_interval: str = "10 seconds",
) -> StreamingQuery:
    """Read the alert sink as a stream and keep the warnings under ``folder`` up to date."""
    stream = spark.readStream.schema(ALERT_SCHEMA).parquet(alerts_folder)

    def take_in(batch: DataFrame, batch_id: int) -> None:
        kept = batch.persist()
        merge_alerts(spark, folder, kept, gap_minutes)
        kept.unpersist()

    writer = stream.writeStream.foreachBatch(take_in).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger_interval)
    return writer.start()


def read_warnings(spark: SparkSession, folder: str, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """All warnings so far, whole across the ends of months."""
    return join_spans(_tables(spark, folder)[1].read(), gap_minutes)
