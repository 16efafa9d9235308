"""Stateful stream: each station reading once, with when it was first seen and how often re-sent.

Snapshots repeat unchanged readings poll after poll. A streaming aggregation
keyed by (station, reading time) keeps, in the checkpointed state store, the
first poll, the set of snapshots and the earliest line's features. Each
micro-batch emits only the keys it changed (update mode), and those are merged
by key into their months of the table, so a stop and restart emits no reading twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from squall.operators.snapshots import kept_rows
from squall.schemas import FEATURES
from squall.sources.snapshots import parse_snapshots
from squall.streaming.sources import stream_snapshots
from squall.tables import MonthlyTable

KEY = ("station_id", "reading_ts")
TABLE_SCHEMA = (
    "station_id string, reading_ts timestamp_ntz, first_seen timestamp_ntz, polls bigint, "
    "wdir double, wspd double, gst double, pres double, atmp double"
)


def seen_table(spark: SparkSession, folder: str) -> MonthlyTable:
    """The merged table, kept by month of the reading."""
    return MonthlyTable(spark, folder, TABLE_SCHEMA, ts="reading_ts")


def latest_table(spark: SparkSession, folder: str) -> DataFrame:
    """The merged table as it is now (empty before the first batch)."""
    return seen_table(spark, folder).read()


def replace_keys(current: DataFrame, updates: DataFrame) -> DataFrame:
    """``current`` with the updated keys replaced, which a replayed batch repeats without effect."""
    return current.join(updates.select(*KEY), list(KEY), "left_anti").unionByName(updates)


def first_seen_stream(lines: DataFrame, stations: DataFrame, state_horizon: str | None = None) -> DataFrame:
    """Streaming aggregate of serving-list lines by (station, reading time).

    With ``state_horizon`` (e.g. ``"30 days"``) the reading time carries a
    watermark: a reading older than the newest one seen minus the horizon is
    treated as late and dropped, and its state is evicted, which bounds the
    state store. Without it every reading is kept forever (exact).
    """
    parsed, _ = parse_snapshots(lines)
    kept = kept_rows(parsed, stations).where(F.col("reading_ts").isNotNull())
    keys = list(KEY)
    if state_horizon:
        # watermarks need a zoned timestamp: the same instant read as UTC, with no zone conversion
        epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
        kept = kept.withColumn("_event", F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, F.col("reading_ts"))))
        kept = kept.withWatermark("_event", state_horizon)
        keys.append("_event")
    earliest = F.struct("fetched_at", "snapshot_id", "line_no")
    agg = kept.groupBy(*keys).agg(
        F.min("fetched_at").alias("first_seen"),
        F.size(F.collect_set("snapshot_id")).cast("bigint").alias("polls"),
        F.min_by(F.struct(*FEATURES), earliest).alias("_f"),
    )
    return agg.select(*KEY, "first_seen", "polls", *[F.col(f"_f.{f}").alias(f) for f in FEATURES])


def start_first_seen(
    spark: SparkSession,
    snapshot_source: str | DataFrame,
    stations: DataFrame,
    table_folder: str,
    checkpoint: str,
    available_now: bool = False,
    trigger_interval: str = "300 seconds",
    state_horizon: str | None = None,
) -> StreamingQuery:
    """Start the deduplicating stream; the result is :func:`latest_table` of ``table_folder``."""
    lines = stream_snapshots(spark, snapshot_source)
    agg = first_seen_stream(lines, stations.cache(), state_horizon)

    def merge(batch: DataFrame, batch_id: int) -> None:
        updates = batch.persist()
        seen_table(spark, table_folder).merge(updates, replace_keys)
        updates.unpersist()

    writer = agg.writeStream.outputMode("update").foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger_interval)
    return writer.start()
