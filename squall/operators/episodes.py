"""Conditions during storm episodes: an interval join through whole hours and days.

Episodes and readings carry no common key but time. Readings are first reduced
to one row per station and hour, and those to one per station and day. An
episode is then cut into whole days, the hours before and after them, and its
last, unfinished hour. Each part is an equality join. Only in the last hour are
single readings looked at, once for each distinct end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squall.functions.timeparts import day_start, hour_start, storm_minute
from squall.operators.cleaning import mask_sentinels, valid_readings
from squall.operators.joins import broadcast_if_small

NO_PRESSURE = 9999.0
EXTREMES = {"max_gst": F.max, "max_wvht": F.max, "min_pres": F.min}


def episodes(reports_with_hour: DataFrame) -> DataFrame:
    """``episode_id, started, ended, events`` over events whose end is known and not before their begin."""
    usable = reports_with_hour.withColumn("_end", storm_minute("end_date", "end_time")).where(F.col("_end") >= F.col("begin_hour"))
    return usable.groupBy("episode_id").agg(
        F.min("begin_hour").alias("started"), F.max("_end").alias("ended"), F.count_distinct("event_id").alias("events")
    )


def _totals(rows: DataFrame, *by: Column | str) -> DataFrame:
    return rows.groupBy(*by, "station_id").agg(F.sum("readings").alias("readings"), *[how(c).alias(c) for c, how in EXTREMES.items()])


def _steps(first: Column, last: Column, unit: str) -> Column:
    """Starts of all units from ``first`` up to, without, ``last``."""
    step = F.make_dt_interval(days=F.lit(1)) if unit == "day" else F.make_dt_interval(hours=F.lit(1))
    return F.when(first < last, F.sequence(first, last - step, step)).otherwise(F.array().cast("array<timestamp_ntz>"))


def episode_conditions(reports_with_hour: DataFrame, readings: DataFrame) -> DataFrame:
    """Per episode, its readings, their stations and the extremes measured from begin to end, both included."""
    spans = episodes(reports_with_hour)
    single = mask_sentinels(valid_readings(readings)).select(
        "station_id", "ts", hour_start(F.col("ts")).alias("at"), F.lit(1).alias("readings"),
        F.col("gst").alias("max_gst"), F.col("wvht").alias("max_wvht"), F.when(F.col("pres") != NO_PRESSURE, F.col("pres")).alias("min_pres"),
    )
    hourly = _totals(single, "at").withColumn("unit", F.lit("hour"))
    daily = _totals(hourly.withColumn("at", day_start(F.col("at"))), "at").withColumn("unit", F.lit("day"))
    ends = spans.select("ended", hour_start(F.col("ended")).alias("at")).distinct()
    last = _totals(single.join(broadcast_if_small(ends), "at").where(F.col("ts") <= F.col("ended")), "ended")
    last = last.withColumnRenamed("ended", "at").withColumn("unit", F.lit("end"))

    stop = hour_start(F.col("ended"))
    dawn = day_start(F.col("started") + F.make_dt_interval(hours=F.lit(23)))  # the first midnight not before the start
    dusk = F.greatest(day_start(stop), dawn)
    whole = {"hour": F.concat(_steps(F.col("started"), F.least(dawn, stop), "hour"), _steps(dusk, stop, "hour")), "day": _steps(dawn, dusk, "day"), "end": F.array("ended")}
    parts = F.explode(F.map_from_arrays(F.array(*map(F.lit, whole)), F.array(*whole.values()))).alias("unit", "starts")
    cut = spans.select("episode_id", parts).select("episode_id", "unit", F.explode("starts").alias("at"))
    met = cut.join(hourly.unionByName(daily).unionByName(last), ["unit", "at"])
    during = met.groupBy("episode_id").agg(
        F.sum("readings").alias("readings"), F.count_distinct("station_id").alias("stations"), *[how(c).alias(c) for c, how in EXTREMES.items()]
    )
    return spans.join(during, "episode_id", "left").select(
        "episode_id", "started", "ended", "events", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("readings", "stations")], *EXTREMES
    )
