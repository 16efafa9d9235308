"""Session settings, table access and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a job session should carry; callers may override any of them.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "squall", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the package defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


# Private work folders of local-mode sessions that have no shared folder set, by application.
_LOCAL_WORK: dict[str, str] = {}


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, side outputs and stream state.

    It is the cluster's ``spark.checkpoint.dir`` (or the checkpoint folder set
    on the context). Only a local-mode session may fall back to a fresh
    private folder, because a machine-local path is not visible to executors
    on other hosts.
    """
    app = spark.sparkContext.applicationId
    if app in _LOCAL_WORK:
        return _LOCAL_WORK[app]
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if path:
        return path
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    _LOCAL_WORK[app] = tempfile.mkdtemp(prefix="squall-work-")
    spark.sparkContext.setCheckpointDir(os.path.join(_LOCAL_WORK[app], "rdd-checkpoints"))
    return _LOCAL_WORK[app]


def run_dir(spark: SparkSession, label: str) -> str:
    """A new, empty folder under the work folder for one job run."""
    base = work_dir(spark)
    path = os.path.join(base, "runs", f"{label}-{uuid.uuid4().hex[:12]}")
    return path


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` usable and return its folder."""
    path = work_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(path, "rdd-checkpoints"))
    return path
