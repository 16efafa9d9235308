"""Storm event reports: begin hour, trimmed type, and unusable rows set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squall.functions.timeparts import storm_begin_hour


def with_begin_hour(reports: DataFrame) -> DataFrame:
    """Every report row (repeats kept) with its begin hour, null when unusable."""
    return reports.withColumn("begin_hour", storm_begin_hour("begin_date", "begin_time"))


def ingest_storms(reports: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row per event id as (storm table, rows without a usable begin hour).

    Rows sharing an event id are identical exports and collapse to one. The
    event type is trimmed of surrounding blanks with its case kept.
    """
    events = with_begin_hour(reports.dropDuplicates(["event_id"]))
    table = events.select(
        "event_id",
        "episode_id",
        "begin_hour",
        F.trim("event_type").alias("event_type"),
        F.col("begin_hour").isNotNull().alias("valid"),
    )
    quarantine = events.where(F.col("begin_hour").isNull()).select(
        "event_id", "episode_id", "begin_date", "begin_time", "event_type",
        F.lit("unusable_begin_hour").alias("reason"),
    )
    return table, quarantine
