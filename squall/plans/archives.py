"""Archive jobs: ingest raw station text, validate files, and the two exploration jobs.

The exploration jobs start from raw archive lines of the stations on the
exploration list and write their side reports (availability, missing
counts, summaries, day-by-hour matrices, long series) to a run folder under
the work folder before returning the daily table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squall.config import read_table, run_dir
from squall.operators import cleaning, profiling, timeseries
from squall.operators.joins import broadcast_if_small
from squall.plans.exploration import HOURS
from squall.schemas import ARCHIVE_MEASURES, TIME_PARTS, WAVE_MEASURES
from squall.sources.archive import ACCEPTED_COLUMNS, load_report, parse_archive, parsed_lines, validate_files


def archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings parsed from raw archive lines; rejected lines quarantined with a reason.

    Writes the typed table and the quarantine to a run folder and returns the
    typed table as written.
    """
    parsed = parsed_lines(read_table(spark, data_dir, "archive_lines"))
    run = run_dir(spark, "archive-ingest")
    status = F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("quarantined"))
    # one parse, written once: typed readings and quarantined lines are two partitions
    tagged = parsed.withColumn("status", status)
    tagged.write.partitionBy("status").parquet(os.path.join(run, "lines"))
    written = spark.read.schema(tagged.schema).parquet(os.path.join(run, "lines"))
    return written.where(F.col("status") == "accepted").select(*ACCEPTED_COLUMNS)


def archive_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every exploration-list station: archive files found, data lines, availability."""
    return load_report(read_table(spark, data_dir, "stations"), read_table(spark, data_dir, "archive_lines"))


def archive_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per archive file: layout, header repeats, blank, parsed, rejected and repeated lines."""
    return validate_files(read_table(spark, data_dir, "archive_lines"))


def explore_station_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed archive readings of the stations on the exploration list."""
    accepted, _ = parse_archive(read_table(spark, data_dir, "archive_lines"))
    listed = read_table(spark, data_dir, "stations").where("explore").select(
        F.lower(F.trim("station_id")).alias("_sid")
    )
    keyed = accepted.withColumn("_sid", F.lower(F.trim("station_id")))
    return keyed.join(broadcast_if_small(listed), "_sid", "left_semi").drop("_sid")


def _write(df: DataFrame, folder: str, name: str) -> None:
    df.write.parquet(os.path.join(folder, name))


def wind_exploration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw archives of listed stations to cleaned daily wind with anomaly bands and decomposition.

    Cleaning order: mask NaN, 99 and 999; keep measures (ptdy included)
    present in at least 60 percent of rows; drop rows missing any kept value.
    Fails naming wspd or gst if either is pruned.
    """
    rows = explore_station_rows(spark, data_dir).cache()
    run = run_dir(spark, "wind-exploration")
    reports = os.path.join(run, "reports")
    _write(archive_load_report(spark, data_dir).where(~F.col("available")), reports, "stations_without_files")
    _write(cleaning.missing_profile(rows, ARCHIVE_MEASURES), reports, "missing_before")
    cleaned, kept = cleaning.clean_readings(rows, ARCHIVE_MEASURES)
    cleaning.require_features(kept, ("wspd", "gst"))
    cleaned = cleaned.cache()
    _write(cleaning.missing_profile(cleaned, kept), reports, "missing_after")
    _write(profiling.measure_summary(cleaned, kept), reports, "summary")
    _write(timeseries.daily_means(cleaned, kept), reports, "daily_means")
    _write(timeseries.hour_pivot(cleaned, "wspd"), reports, "wind_hour_matrix")
    series_cols = [m for m in ("wspd", "gst", "pres") if m in kept]
    _write(timeseries.long_series(timeseries.daily_means(cleaned, series_cols), series_cols), reports, "series")

    cal = timeseries.daily_calendar(cleaned, ["wspd", "gst"])
    band = timeseries.rolling_band(cal.withColumn("value", F.col("wspd")), "value")
    filled = timeseries.interpolate_linear(band, "wspd", out="filled")
    dec = timeseries.decompose_additive(filled, "filled")
    out = dec.select(
        "station_id", "day", "wspd", "gst", "rolling_mean", "rolling_std", "anomaly", "trend", "seasonal", "residual"
    )
    _write(out, run, "daily")
    rows.unpersist()
    cleaned.unpersist()
    return spark.read.parquet(os.path.join(run, "daily"))


def wave_exploration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw archives of listed stations to daily wave height with anomaly bands.

    Only the four wave measures and time are kept; rows missing any of them
    after masking are dropped, with no column pruning.
    """
    rows = explore_station_rows(spark, data_dir).select("station_id", *TIME_PARTS, *WAVE_MEASURES).cache()
    run = run_dir(spark, "wave-exploration")
    reports = os.path.join(run, "reports")
    _write(archive_load_report(spark, data_dir).where(~F.col("available")), reports, "stations_without_files")
    _write(cleaning.missing_profile(rows, WAVE_MEASURES), reports, "missing_before")
    waves, _ = cleaning.clean_readings(rows, WAVE_MEASURES, kept=list(WAVE_MEASURES))
    waves = waves.cache()
    _write(cleaning.missing_profile(waves, WAVE_MEASURES), reports, "missing_after")
    _write(timeseries.hour_pivot(waves, "wvht").select("station_id", "day", *HOURS), reports, "wave_hour_matrix")
    series_cols = ["wvht", "dpd", "apd"]
    _write(timeseries.long_series(timeseries.daily_means(waves, series_cols), series_cols), reports, "series")
    cal = timeseries.daily_calendar(waves, series_cols)
    band = timeseries.rolling_band(cal.withColumn("value", F.col("wvht")), "value")
    out = band.select("station_id", "day", "wvht", "dpd", "apd", "rolling_mean", "rolling_std", "anomaly")
    _write(out, run, "daily")
    rows.unpersist()
    waves.unpersist()
    return spark.read.parquet(os.path.join(run, "daily"))


def archive_quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected archive lines per file and reason, with the first and last rejected line number.

    Reasons: no_header (no names line above), field_count, time_not_integer,
    invalid_time, bad_measure; for monitoring what archive landing drops.
    """
    _, rejected = parse_archive(read_table(spark, data_dir, "archive_lines"), strict=False)
    return rejected.groupBy("file_name", "reason").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("line_no").alias("first_line"),
        F.max("line_no").alias("last_line"),
    )
