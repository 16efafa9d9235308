"""Stream sources and idempotent micro-batch sinks shared by the streaming jobs."""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The feature message log as a message-bus source delivers it.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Landed live snapshots, one row per text line.
SNAPSHOT_LINE_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_id", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)


def stream_parquet(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over landed Parquet: a folder, or a single landed file.

    A single file is read through a one-file glob with its folder as base
    path, since the file source lists folders.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.endswith(".parquet") and not _is_dir(spark, path):
        folder, name = os.path.split(path)
        pattern = re.sub(r"([.\[\]{}*?])", r"[\1]", name)
        return reader.option("basePath", folder).parquet(os.path.join(folder, pattern))
    return reader.parquet(path)


def stream_snapshots(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    """Snapshot lines as a stream: landed Parquet at a path, or a stream of lines read from text files."""
    return source if isinstance(source, DataFrame) else stream_parquet(spark, source, SNAPSHOT_LINE_SCHEMA)


def stream_kafka(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "earliest") -> DataFrame:
    """The message bus source: same columns as :data:`MESSAGE_SCHEMA` (needs the Kafka connector)."""
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .load()
    )


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one micro-batch to ``folder/batch_id=<id>`` exactly once.

    A batch replayed after a failure is skipped when its earlier write was
    committed (its ``_SUCCESS`` marker exists), and otherwise rewritten; an
    uncommitted write leaves its files in a hidden temporary folder that file
    readers ignore. So the folder holds every batch once, and a file stream
    reading it downstream never sees a batch twice.
    """
    target = os.path.join(folder, f"batch_id={batch_id}")
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(target, "_SUCCESS")
    if marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker):
        return
    df.write.mode("overwrite").parquet(target)


def read_batches(spark: SparkSession, folder: str, schema: T.StructType | str) -> DataFrame:
    """All micro-batches written by :func:`write_batch` (empty when none were)."""
    if not _is_dir(spark, folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folder)
