"""Streaming producer: landed snapshots to one JSON feature message per serving-list line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from squall.operators.snapshots import clean_snapshots, kept_rows
from squall.sources.messages import encode_features
from squall.sources.snapshots import parse_snapshots
from squall.streaming.sources import read_batches, stream_snapshots, write_batch

POLL_INTERVAL = "300 seconds"
PUBLISHED_SCHEMA = "snapshot_id string, line_no int, station_id string, reading_ts timestamp_ntz, value string"


def publish_frame(lines: DataFrame, stations: DataFrame) -> DataFrame:
    """Messages for a set of snapshot lines: parse, keep serving stations, median-fill, encode.

    Each snapshot is cleaned on its own (medians are per ``snapshot_id``),
    and unchanged readings are published again with every snapshot.
    """
    parsed, _ = parse_snapshots(lines)
    cleaned = clean_snapshots(kept_rows(parsed, stations))
    return cleaned.select("snapshot_id", "line_no", "station_id", "reading_ts", encode_features(cleaned).alias("value"))


def start_publisher(
    spark: SparkSession,
    snapshot_source: str | DataFrame,
    stations: DataFrame,
    out_folder: str,
    checkpoint: str,
    available_now: bool = False,
    poll_interval: str = POLL_INTERVAL,
    kafka: dict | None = None,
) -> StreamingQuery:
    """Start the producer stream.

    Every trigger (each ``poll_interval``, or once over everything landed
    with ``available_now``) takes the newly landed snapshot files, cleans and
    encodes them, and writes the messages to ``out_folder`` as one folder per
    micro-batch; a replayed batch that was already committed is skipped, so a
    snapshot is published exactly once across restarts. An empty poll writes
    nothing. With ``kafka={"servers": ..., "topic": ...}``
    the messages also go to the message bus, keyed by station (at least once).
    """
    stations = stations.cache()
    stream = stream_snapshots(spark, snapshot_source)

    def publish(batch: DataFrame, batch_id: int) -> None:
        messages = publish_frame(batch, stations)
        write_batch(messages, out_folder, batch_id)
        if kafka:
            (
                messages.select(F.col("station_id").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
                .write.format("kafka")
                .option("kafka.bootstrap.servers", kafka["servers"])
                .option("topic", kafka["topic"])
                .save()
            )

    writer = stream.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=poll_interval)
    return writer.start()


def published(spark: SparkSession, out_folder: str) -> DataFrame:
    """Every message the producer has written so far."""
    return read_batches(spark, out_folder, PUBLISHED_SCHEMA)
