"""Written intermediate tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squall.config import run_dir

# Largest side, in rows of a few numbers each, that a join may ship to every executor.
BROADCAST_ROWS = 1_000_000


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back: later steps reread it after a lost executor."""
    path = run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small(df: DataFrame) -> DataFrame:
    """Mark a saved table of narrow rows for broadcast if its row count allows; else Spark joins by shuffle."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df
