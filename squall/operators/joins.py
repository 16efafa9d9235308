"""Join helpers: broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that a join may ship to every executor. Dimension
# tables of this package (station lists, storm hours, header ranges) stay far
# below it; anything larger is joined by a shuffle on the key, where adaptive
# execution splits skewed partitions.
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    The check runs one count over ``df`` (meant for small derived tables),
    summed from each task's own count; beyond the bound the frame is returned
    unchanged and Spark plans a shuffle join.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df
