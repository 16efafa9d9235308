"""Streaming consumer: decode feature messages, score valid ones, quarantine the rest, raise alerts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from squall.operators import models
from squall.schemas import FEATURES
from squall.sources.messages import decode_messages
from squall.streaming.sources import read_batches

PREDICTION_SCHEMA = (
    "partition int, offset bigint, station_id string, reading_ts timestamp_ntz, "
    "wdir double, wspd double, gst double, pres double, atmp double, probability double, prediction double"
)
QUARANTINE_SCHEMA = "partition int, offset bigint, reason string, value binary, timestamp timestamp_ntz"
ALERT_SCHEMA = "partition int, offset bigint, station_id string, reading_ts timestamp_ntz, probability double"


def score_decoded(decoded: DataFrame, model) -> DataFrame:
    """Score valid decoded rows; works the same on a batch or a streaming frame."""
    valid = decoded.where("valid")
    return models.score(model, valid)


def start_scorer(
    spark: SparkSession,
    messages: DataFrame,
    model,
    out_folder: str,
    checkpoint: str,
    available_now: bool = False,
    trigger_interval: str = "10 seconds",
    keep=("partition", "offset"),
    output=("partition", "offset", "station_id", "reading_ts"),
) -> list[StreamingQuery]:
    """Start the consumer over a message source (file or message bus).

    The model is loaded by the caller once, before the stream starts. Two
    queries share the decoded stream: valid messages are scored into
    ``out_folder/predictions`` and rejected ones go with their reason to
    ``out_folder/quarantine``; a bad message never stops either. Both are
    file sinks with their own checkpoints, so a restart neither loses nor
    repeats a row.
    """
    extra = tuple(c for c in ("timestamp", "value") if c in messages.columns)
    decoded = decode_messages(messages, keep=tuple(dict.fromkeys((*keep, *extra))))
    scored = score_decoded(decoded, model).select(*output, *FEATURES, "probability", "prediction")
    rejected = decoded.where(~F.col("valid")).select(*keep, "reason", *extra)
    queries = []
    for name, frame in (("predictions", scored), ("quarantine", rejected)):
        writer = (
            frame.writeStream.format("parquet")
            .option("checkpointLocation", os.path.join(checkpoint, name))
            .outputMode("append")
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger_interval)
        queries.append(writer.start(os.path.join(out_folder, name)))
    return queries


def predictions(spark: SparkSession, out_folder: str, schema: str = PREDICTION_SCHEMA) -> DataFrame:
    """Committed predictions of a consumer run."""
    return read_batches(spark, os.path.join(out_folder, "predictions"), schema)


def quarantined(spark: SparkSession, out_folder: str, schema: str = QUARANTINE_SCHEMA) -> DataFrame:
    """Committed quarantined messages of a consumer run, with their reason."""
    return read_batches(spark, os.path.join(out_folder, "quarantine"), schema)


def start_alerts(
    spark: SparkSession,
    predictions_folder: str,
    alerts_folder: str,
    checkpoint: str,
    threshold: float = 0.5,
    available_now: bool = False,
    trigger_interval: str = "10 seconds",
) -> StreamingQuery:
    """Alert stream: every scored message with probability strictly above ``threshold``.

    Reads the consumer's prediction folder as a stream and appends to a file
    sink, which with its checkpoint writes each alert exactly once.
    """
    stream = spark.readStream.schema(PREDICTION_SCHEMA).parquet(predictions_folder)
    alerts = stream.where(F.col("probability") > F.lit(threshold)).select(
        "partition", "offset", "station_id", "reading_ts", "probability"
    )
    writer = alerts.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger_interval)
    return writer.start(alerts_folder)
