"""Live snapshot cleaning: serving-list filter, per-snapshot median fill, freshness."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from squall.functions.timeparts import minutes_between
from squall.operators.joins import broadcast_if_small
from squall.schemas import FEATURES

STALE_AFTER_MINUTES = 60


def serve_list(stations: DataFrame) -> DataFrame:
    """Upper-cased, trimmed ids of the stations on the serving list."""
    return stations.where("serve").select(F.upper(F.trim("station_id")).alias("_sid")).distinct()


def kept_rows(parsed: DataFrame, stations: DataFrame) -> DataFrame:
    """Parsed snapshot rows of serving-list stations (a semi join against the small list)."""
    listed = broadcast_if_small(serve_list(stations))
    return parsed.join(listed, parsed["station_id"] == listed["_sid"], "left_semi")


def feature_medians(kept: DataFrame) -> DataFrame:
    """Per snapshot: kept lines and the exact median of each feature over rows with a value."""
    return kept.groupBy("snapshot_id").agg(
        F.count(F.lit(1)).alias("lines"), *[F.median(f).alias(f"median_{f}") for f in FEATURES]
    )


def clean_snapshots(kept: DataFrame) -> DataFrame:
    """Fill each null feature with its snapshot's median; a feature no row has stays null.

    The median is a window aggregate over one snapshot (a few dozen lines), so
    every snapshot is cleaned on its own even when several arrive together.
    """
    w = Window.partitionBy("snapshot_id")
    filled = {f: F.coalesce(F.col(f), F.median(f).over(w)) for f in FEATURES}
    return kept.select(
        "snapshot_id", "line_no", "station_id", "reading_ts", *[filled[f].alias(f) for f in FEATURES]
    )


def stale_lines(parsed: DataFrame, max_age_minutes: int = STALE_AFTER_MINUTES) -> DataFrame:
    """Lines whose reading is more than ``max_age_minutes`` older than the poll that fetched it."""
    age = minutes_between("reading_ts", "fetched_at")
    return (
        parsed.where(F.col("reading_ts").isNotNull())
        .withColumn("age_minutes", age)
        .where(F.col("age_minutes") > max_age_minutes)
        .select("snapshot_id", "line_no", "station_id", "reading_ts", "fetched_at", "age_minutes")
    )


def station_presence(parsed: DataFrame, stations: DataFrame) -> DataFrame:
    """Per serving-list station: snapshots carrying it, first and last poll seen."""
    seen = parsed.groupBy("station_id").agg(
        F.count_distinct("snapshot_id").alias("snapshots"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    )
    listed = stations.where("serve").select("station_id", F.upper(F.trim("station_id")).alias("_sid"))
    out = listed.join(seen.withColumnRenamed("station_id", "_sid"), "_sid", "left")
    return out.select(
        "station_id",
        F.coalesce("snapshots", F.lit(0)).cast("bigint").alias("snapshots"),
        "first_seen",
        "last_seen",
    )


def first_seen_readings(kept: DataFrame) -> DataFrame:
    """One row per (station, reading time): first poll, poll count and the earliest line's features."""
    earliest = F.struct("fetched_at", "snapshot_id", "line_no")
    feats = F.struct(*FEATURES)
    agg = kept.where(F.col("reading_ts").isNotNull()).groupBy("station_id", "reading_ts").agg(
        F.min("fetched_at").alias("first_seen"),
        F.count_distinct("snapshot_id").alias("polls"),
        F.min_by(feats, earliest).alias("_f"),
    )
    return agg.select("station_id", "reading_ts", "first_seen", "polls", *[F.col(f"_f.{f}").alias(f) for f in FEATURES])
