"""Reports over decoded feature messages: quarantine, duplicates, late readings, drift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squall.functions.timeparts import minutes_between
from squall.operators.profiling import exact_quantiles
from squall.schemas import FEATURES

LATE_AFTER_MINUTES = 180


def quarantine_report(decoded: DataFrame) -> DataFrame:
    """Per rejection reason: messages, distinct values, first and last producer time."""
    return (
        decoded.where(~F.col("valid"))
        .groupBy("reason")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_distinct("value").alias("distinct_values"),
            F.min("timestamp").alias("first_time"),
            F.max("timestamp").alias("last_time"),
        )
    )


def duplicate_messages(messages: DataFrame) -> DataFrame:
    """(partition, key, value) groups delivered more than once; bytes compared exactly."""
    return (
        messages.groupBy("partition", "key", "value")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
        )
        .where(F.col("copies") > 1)
    )


def late_messages(decoded: DataFrame, max_lag_minutes: int = LATE_AFTER_MINUTES) -> DataFrame:
    """Messages whose reading time is more than ``max_lag_minutes`` older than the message time."""
    lag = minutes_between("reading_ts", "timestamp")
    return (
        decoded.where(F.col("reading_ts").isNotNull())
        .withColumn("lag_minutes", lag)
        .where(F.col("lag_minutes") > max_lag_minutes)
        .select("partition", "offset", "station_id", "reading_ts", "timestamp", "lag_minutes")
    )


def feature_drift(train: DataFrame, serve: DataFrame) -> DataFrame:
    """Per feature: count, mean and exact median on each side, and the shift of the means."""

    def side(df: DataFrame, prefix: str) -> DataFrame:
        long = df.select(*FEATURES).unpivot([], list(FEATURES), "feature", "v")
        stats = long.groupBy("feature").agg(F.count("v").alias(f"{prefix}_count"), F.avg("v").alias(f"{prefix}_mean"))
        med = exact_quantiles(long, ["feature"], "v", [0.5], [f"{prefix}_median"])
        return stats.join(med, "feature", "left")

    names = train.sparkSession.createDataFrame([(f,) for f in FEATURES], "feature string")
    out = names.join(side(train, "train"), "feature", "left").join(side(serve, "serve"), "feature", "left")
    return out.select(
        "feature",
        F.coalesce("train_count", F.lit(0)).cast("bigint").alias("train_count"),
        "train_mean",
        "train_median",
        F.coalesce("serve_count", F.lit(0)).cast("bigint").alias("serve_count"),
        "serve_mean",
        "serve_median",
        (F.col("serve_mean") - F.col("train_mean")).alias("mean_shift"),
    )
