"""The merged station history, kept up to date as readings, archives and snapshots arrive."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from squall.config import read_table, run_dir
from squall.operators import cleaning, history
from squall.sources.archive import parse_archive
from squall.sources.snapshots import parse_snapshots


def station_history_merge(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Every station and time found in any source, from its best row: loaded before archive before live.

    Each source is merged into the history under ``table`` (a new one by
    default), which rewrites only the months that the source has rows in.
    Sources can come in any order, in parts, and again.
    """
    kept = history.history_table(spark, table or os.path.join(run_dir(spark, "history"), "stations"))
    accepted, _ = parse_archive(read_table(spark, data_dir, "archive_lines"))
    parsed, _ = parse_snapshots(read_table(spark, data_dir, "snapshot_lines"))
    readings = cleaning.valid_readings(read_table(spark, data_dir, "readings"))
    for rows in (history.loaded_rows(readings), history.archive_rows(accepted), history.live_rows(parsed)):
        kept.merge(rows, history.merge_rows)
    return history.history_view(kept.read())
