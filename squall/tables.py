"""Tables kept by month, where an update rewrites only the months it touches.

Each update writes its months into a new folder and then a short index that
tells where every month lies now. The finished index is what makes the update
count: readers never see half of one, and after a crash the table is as before.
Nothing that is already written is changed or removed, so readers of an older
index are not disturbed either. A table has one writer at a time.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MONTH = "_month"


def month_of(ts: str) -> F.Column:
    """The month as a number such as 202401."""
    return (F.year(ts) * 100 + F.month(ts)).cast("int")


class MonthlyTable:
    """A table of rows with a time ``ts``, stored under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, schema: str, ts: str = "ts"):
        self.spark, self.folder, self.schema, self.ts = spark, folder, schema, ts

    def _indexes(self) -> list[str]:
        """Names of the finished indexes, oldest first."""
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.folder, "index")
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        names = sorted(s.getPath().getName() for s in fs.listStatus(path)) if fs.exists(path) else []
        return [n for n in names if fs.exists(jvm.org.apache.hadoop.fs.Path(path, f"{n}/_SUCCESS"))]

    def months(self) -> dict[int, str]:
        """Where each month lies."""
        done = self._indexes()
        if not done:
            return {}
        return dict(self.spark.read.parquet(os.path.join(self.folder, "index", done[-1])).select("month", "path").collect())

    def read(self, months: Iterable[int] | None = None) -> DataFrame:
        """The whole table, or only the given months."""
        held = self.months()
        paths = [held[m] for m in sorted(held if months is None else held.keys() & set(months))]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[os.path.join(self.folder, p) for p in paths])

    def touched(self, batch: DataFrame) -> list[int]:
        """Months that ``batch`` has rows in."""
        return [r[0] for r in batch.select(month_of(self.ts)).distinct().collect()]

    def replace(self, rows: DataFrame, months: Iterable[int]) -> None:
        """Put ``rows`` in place of all rows of these months, each of which they have rows in."""
        months = list(months)
        if not months:
            return
        done, held = self._indexes(), self.months()
        name = f"{int(done[-1].split('-')[0]) + 1 if done else 0:09d}-{uuid.uuid4().hex[:8]}"
        by_month = rows.withColumn(MONTH, month_of(self.ts)).hint("rebalance", MONTH)
        by_month.write.partitionBy(MONTH).parquet(os.path.join(self.folder, "data", name))
        held |= {m: f"data/{name}/{MONTH}={m}" for m in months}
        index = self.spark.createDataFrame(sorted(held.items()), "month int, path string")
        index.coalesce(1).write.parquet(os.path.join(self.folder, "index", name))

    def merge(self, batch: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame]) -> list[int]:
        """Bring the months of ``batch`` up to date with ``combine(rows there, batch)``; returns these months.

        ``batch`` is read twice, first for its months alone.
        """
        months = self.touched(batch)
        self.replace(combine(self.read(months), batch), months)
        return months
