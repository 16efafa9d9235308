"""Jobs over the historical readings table: cleaning, profiles and curation.

Each job takes a session and the folder holding the landed tables and returns
a lazy DataFrame; nothing is collected except the one-row pruning decision.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squall.config import read_table, run_dir
from squall.operators import cleaning, curation, profiling
from squall.schemas import FEATURES, MEASURES, TIME_PARTS


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "readings")


def sentinel_masking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading with its 13 measures masked (null, NaN, 99, 999 become NULL)."""
    df = cleaning.mask_sentinels(_readings(spark, data_dir))
    return df.select("obs_id", "station_id", *TIME_PARTS, *MEASURES)


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per measure before and after masking."""
    return cleaning.missing_profile(_readings(spark, data_dir))


def sparse_column_pruning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which measures keep at least 60 percent of values after masking."""
    return cleaning.sparse_column_profile(_readings(spark, data_dir))


def complete_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned readings with the five model features.

    Writes the missing-value report before and after cleaning to a run
    folder; fails naming any model feature that pruning removes.
    """
    readings = _readings(spark, data_dir)
    cleaned, kept = cleaning.clean_readings(readings)
    cleaning.require_features(kept)
    reports = run_dir(spark, "complete-readings")
    cleaning.missing_profile(readings).write.parquet(os.path.join(reports, "missing_before"))
    cleaning.missing_profile(cleaned, kept).write.parquet(os.path.join(reports, "missing_after"))
    return cleaned.select("obs_id", "station_id", "ts", *FEATURES)


def invalid_reading_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings whose time parts form no valid date-time."""
    return cleaning.invalid_reading_times(_readings(spark, data_dir))


def measure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics with exact interpolated quartiles of each kept measure."""
    cleaned, kept = cleaning.clean_readings(_readings(spark, data_dir))
    return profiling.measure_summary(cleaned, kept)


def measure_summary_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics with approximate quartiles, for very large inputs."""
    cleaned, kept = cleaning.clean_readings(_readings(spark, data_dir))
    return profiling.measure_summary(cleaned, kept, approx=True)


def stations_after_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: raw rows, rows left after cleaning, and whether any survive."""
    readings = _readings(spark, data_dir)
    cleaned, _ = cleaning.clean_readings(readings)
    return profiling.stations_after_cleaning(readings, cleaned)


def station_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and measure, the share of readings missing after masking."""
    return profiling.station_missing_profile(_readings(spark, data_dir))


def readings_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five cleaned readings by station, time and id."""
    clean = cleaning.complete_readings(_readings(spark, data_dir))
    top = profiling.preview(clean, ["station_id", "ts", "obs_id"], 5)
    return top.select(F.col("rank").cast("int"), "obs_id", "station_id", "ts", "wspd", "pres")


def station_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and year, how many days of its span have readings."""
    return profiling.station_completeness(cleaning.valid_readings(_readings(spark, data_dir)))


def approx_station_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct station-days per year, exact below a small count."""
    return profiling.approx_station_days(cleaning.valid_readings(_readings(spark, data_dir)))


def approx_daily_wind_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate daily median and 90th percentile of wind speed per station."""
    clean = cleaning.complete_readings(_readings(spark, data_dir))
    return profiling.approx_daily_quantiles(clean, "wspd")


def readings_upsert(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Curated readings: one row per station and time, latest load wins.

    The readings are merged into the curated table under ``table`` (a new
    one in a run folder by default); merging the same input again leaves it
    unchanged.
    """
    valid = cleaning.valid_readings(_readings(spark, data_dir))
    folder = table or os.path.join(run_dir(spark, "curated"), "readings")
    return curation.curated_view(curation.merge_into_table(spark, folder, valid))


def duplicate_readings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-times reported more than once, and whether the copies conflict."""
    return curation.duplicate_readings(cleaning.valid_readings(_readings(spark, data_dir)))


def late_readings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and year, readings loaded more than a year after they were taken."""
    return curation.late_readings(cleaning.valid_readings(_readings(spark, data_dir)))

