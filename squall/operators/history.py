"""One history per station from loaded readings, archive text and live snapshots.

Every source is brought to the same shape: station, time, one comparable
``rank`` and the measures. The highest rank of a station and time wins, whatever
arrives first. ``seen`` remembers which rows were merged, so rows that arrive
again neither count again nor change the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squall.operators.cleaning import mask_sentinels
from squall.tables import MonthlyTable

HISTORY_MEASURES = ("wdir", "wspd", "gst", "wvht", "pres", "atmp")
RANK = "struct<priority:int,at:timestamp_ntz,load:bigint,name:string,line:int>"
HISTORY_SCHEMA = (
    f"station_id string, ts timestamp_ntz, rank {RANK}, source string, "
    + ", ".join(f"{m} double" for m in HISTORY_MEASURES) + ", seen array<string>"
)


def _source(rows: DataFrame, source: str, ts: str, priority: int, at: Column, load: Column, name: Column, line: Column) -> DataFrame:
    rank = F.struct(F.lit(priority).alias("priority"), at.alias("at"), load.cast("bigint").alias("load"), name.cast("string").alias("name"), line.cast("int").alias("line"))
    key = F.concat_ws("\t", F.lit(source), load.cast("string"), name, line.cast("string"))
    return rows.where(F.col(ts).isNotNull()).select(
        F.lower(F.trim("station_id")).alias("station_id"), F.col(ts).alias("ts"), rank.alias("rank"), F.lit(source).alias("source"),
        *HISTORY_MEASURES, F.array(key).alias("seen"),
    )


def loaded_rows(readings: DataFrame) -> DataFrame:
    """Loaded readings with a valid time ``ts``; the latest load wins among them, then the largest id."""
    none = F.lit(None)
    return _source(mask_sentinels(readings), "loaded", "ts", 3, F.col("loaded_at"), F.col("obs_id"), none, none)


def archive_rows(accepted: DataFrame) -> DataFrame:
    """Parsed archive lines; the greatest file name wins among them, then the last line."""
    none = F.lit(None)
    return _source(mask_sentinels(accepted), "archive", "ts", 2, none.cast("timestamp_ntz"), none, F.col("file_name"), F.col("line_no"))


def live_rows(parsed: DataFrame) -> DataFrame:
    """Parsed snapshot lines; the latest poll wins among them, then the greatest snapshot and line."""
    return _source(parsed, "live", "reading_ts", 1, F.col("fetched_at"), F.lit(None), F.col("snapshot_id"), F.col("line_no"))


def merge_rows(history: DataFrame, rows: DataFrame) -> DataFrame:
    """The best row of each station and time from both, and every row ever merged there."""
    best = F.max_by(F.struct("rank", "source", *HISTORY_MEASURES), F.col("rank")).alias("best")
    seen = F.array_sort(F.array_distinct(F.flatten(F.collect_list("seen")))).alias("seen")
    return history.unionByName(rows).groupBy("station_id", "ts").agg(best, seen).select("station_id", "ts", "best.*", "seen")


def history_table(spark, folder: str) -> MonthlyTable:
    return MonthlyTable(spark, folder, HISTORY_SCHEMA)


def history_view(history: DataFrame) -> DataFrame:
    """The history as users see it, with ``copies``, the number of rows behind each station and time."""
    return history.select("station_id", "ts", "source", *HISTORY_MEASURES, F.size("seen").cast("bigint").alias("copies"))
