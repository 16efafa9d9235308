"""Curated readings: one row per station and time, duplicates and late loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squall.functions.timeparts import days_between_floor
from squall.schemas import MEASURES
from squall.tables import MonthlyTable

UPSERT_COLUMNS = ("obs_id", "loaded_at", "wdir", "wspd", "gst", "wvht", "pres", "atmp", "wtmp")

# 366 days in minutes: a reading loaded later than this counts as late.
LATE_AFTER_MINUTES = 527_040


def _collapse(rows: DataFrame) -> DataFrame:
    """Aggregate candidate rows per (station_id, ts) into the curated shape.

    The winner has the latest ``loaded_at``, ties to the larger ``obs_id``;
    ``max_by`` over a struct key is a plain aggregate, so Spark combines it
    on the map side and a hot station-time costs no more than any other.
    ``obs_ids`` remembers which loads were merged, so a load applied twice
    does not count twice.
    """
    rank_key = F.struct("loaded_at", "obs_id")
    payload = F.struct(*UPSERT_COLUMNS)
    merged = rows.groupBy("station_id", "ts").agg(
        F.max_by(payload, rank_key).alias("w"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("obs_ids")))).alias("obs_ids"),
    )
    return merged.select("station_id", "ts", *[F.col(f"w.{c}").alias(c) for c in UPSERT_COLUMNS], "obs_ids")


def upsert_readings(curated: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a batch of valid readings (with ``ts``) into a curated table.

    The result does not depend on how the input is split into batches or in
    which order the batches arrive, and merging the same batch again leaves
    the table unchanged.
    """
    incoming = batch.select(
        "station_id", "ts", *UPSERT_COLUMNS, F.array(F.col("obs_id")).alias("obs_ids")
    )
    if curated is not None:
        incoming = curated.select(incoming.columns).unionByName(incoming)
    return _collapse(incoming)


def curated_view(curated: DataFrame) -> DataFrame:
    """The curated table as users see it: one row per station and time with a version count."""
    return curated.select(
        "station_id", "ts", *UPSERT_COLUMNS, F.size("obs_ids").cast("bigint").alias("versions")
    )


def duplicate_readings(valid: DataFrame) -> DataFrame:
    """Station-times with more than one row: copies, distinct measure versions, load span.

    Versions compare the 13 measures as stored, null equal to null and NaN to NaN.
    """
    return (
        valid.groupBy("station_id", "ts")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(F.struct(*MEASURES)).alias("versions"),
            F.min("loaded_at").alias("first_loaded"),
            F.max("loaded_at").alias("last_loaded"),
        )
        .where(F.col("copies") > 1)
        .withColumn("conflicting", F.col("versions") > 1)
        .select("station_id", "ts", "copies", "versions", "conflicting", "first_loaded", "last_loaded")
    )


def late_readings(valid: DataFrame) -> DataFrame:
    """Per station and reading year: rows, rows loaded over 366 days late, largest lag in days."""
    lag_us = F.timestamp_diff("MICROSECOND", F.col("ts"), F.col("loaded_at"))
    late = lag_us > F.lit(LATE_AFTER_MINUTES * 60_000_000)
    return valid.groupBy("station_id", F.year("ts").alias("year")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late).alias("late_rows"),
        F.max(days_between_floor("ts", "loaded_at")).alias("max_lag_days"),
    ).select("station_id", F.col("year").cast("int"), "rows", "late_rows", "max_lag_days")


CURATED_SCHEMA = (
    "station_id string, ts timestamp_ntz, obs_id bigint, loaded_at timestamp_ntz, wdir double, wspd double, "
    "gst double, wvht double, pres double, atmp double, wtmp double, obs_ids array<bigint>"
)


def merge_into_table(spark, folder: str, batch: DataFrame) -> DataFrame:
    """Merge a batch of valid readings into the curated table under ``folder`` and return the whole table.

    Only months that the batch has readings in are rewritten. An interrupted
    merge leaves the table as it was; a rerun with the same input produces the
    same table.
    """
    table = MonthlyTable(spark, folder, CURATED_SCHEMA)
    table.merge(batch, upsert_readings)
    return table.read()
