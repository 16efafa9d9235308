"""Serving jobs: live snapshots, the feature message log, streaming scoring and alerts.

The streaming jobs run their queries with an available-now trigger over what
has landed, write to checkpointed sinks in a run folder under the work folder,
and return what the sinks hold. In production the same functions run with a
processing-time trigger (300 s polls for snapshots).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squall.config import read_table, run_dir
from squall.operators import cleaning, models, snapshots
from squall.operators import messages as message_ops
from squall.plans.training import _fit_forest, _save, prepare
from squall.schemas import FEATURES
from squall.sources.messages import decode_messages, encode_features
from squall.sources.snapshots import parse_snapshots
from squall.streaming import first_seen, publish, scoring, warnings, waves
from squall.streaming.sources import MESSAGE_SCHEMA, stream_parquet


def _path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed, _ = parse_snapshots(read_table(spark, data_dir, "snapshot_lines"))
    return parsed


def _kept(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshots.kept_rows(_parsed(spark, data_dir), read_table(spark, data_dir, "stations"))


def _decoded(spark: SparkSession, data_dir: str, keep=("partition", "offset")) -> DataFrame:
    return decode_messages(read_table(spark, data_dir, "messages"), keep=keep)


# -- snapshots ---------------------------------------------------------------

def snapshot_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed station rows of landed snapshot text; lines with a wrong field count are quarantined."""
    parsed, rejected = parse_snapshots(read_table(spark, data_dir, "snapshot_lines"))
    rejected.write.parquet(os.path.join(run_dir(spark, "snapshot-parse"), "quarantine"))
    return parsed


def snapshot_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serving-list rows of each snapshot with missing features filled by the snapshot median."""
    return snapshots.clean_snapshots(_kept(spark, data_dir))


def snapshot_feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot, the exact median of each feature across serving-list stations."""
    return snapshots.feature_medians(_kept(spark, data_dir))


def message_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned snapshot rows as JSON message values with explicit nulls."""
    clean = snapshot_clean(spark, data_dir)
    return clean.select("snapshot_id", "line_no", encode_features(clean).alias("value"))


def snapshot_stale_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot lines whose reading is more than an hour older than their poll."""
    return snapshots.stale_lines(_parsed(spark, data_dir))


def serve_station_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per serving-list station: snapshots carrying it and when it was first and last seen."""
    return snapshots.station_presence(_parsed(spark, data_dir), read_table(spark, data_dir, "stations"))


def snapshot_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """The producer stream over landed snapshots; returns every message it published."""
    run = run_dir(spark, "publish")
    out = os.path.join(run, "messages")
    q = publish.start_publisher(
        spark, _path(data_dir, "snapshot_lines"), read_table(spark, data_dir, "stations"),
        out, os.path.join(run, "checkpoint"), available_now=True,
    )
    q.awaitTermination()
    return publish.published(spark, out).select("snapshot_id", "line_no", "station_id", "value")


def snapshot_new_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each serving-list station reading once, with its first poll and how many polls carried it."""
    run = run_dir(spark, "first-seen")
    table = os.path.join(run, "table")
    q = first_seen.start_first_seen(
        spark, _path(data_dir, "snapshot_lines"), read_table(spark, data_dir, "stations"),
        table, os.path.join(run, "checkpoint"), available_now=True,
    )
    q.awaitTermination()
    return first_seen.latest_table(spark, table)


# -- feature messages ----------------------------------------------------------

def message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message decoded into features, marked valid or invalid with a reason."""
    return _decoded(spark, data_dir)


def message_quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected messages counted by reason."""
    return message_ops.quarantine_report(_decoded(spark, data_dir, keep=("partition", "offset", "value", "timestamp")))


def message_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages delivered more than once with identical key and value."""
    return message_ops.duplicate_messages(read_table(spark, data_dir, "messages"))


def message_late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages carrying a reading more than three hours older than the message."""
    return message_ops.late_messages(_decoded(spark, data_dir, keep=("partition", "offset", "timestamp")))


def train_serve_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature distributions of cleaned training readings against valid live messages."""
    train = cleaning.complete_readings(read_table(spark, data_dir, "readings"))
    serve = _decoded(spark, data_dir).where("valid")
    return message_ops.feature_drift(train, serve)


# -- streaming scoring -----------------------------------------------------------

def _saved_forest(spark: SparkSession, data_dir: str, model_path: str | None = None):
    """The saved storm forest at ``model_path``; without one, train it on the data set and save it first."""
    if model_path:
        return models.load_model(model_path)
    p = prepare(spark, data_dir)
    path = _save(spark, "random_forest", _fit_forest(p), p.folder)
    return models.load_model(path)


def _run_scorer(spark: SparkSession, data_dir: str, model, run: str) -> str:
    stream = stream_parquet(spark, _path(data_dir, "messages"), MESSAGE_SCHEMA)
    out = os.path.join(run, "scored")
    for q in scoring.start_scorer(spark, stream, model, out, os.path.join(run, "checkpoint"), available_now=True):
        q.awaitTermination()
    return out


def message_scoring(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """The consumer stream: valid messages scored with the saved forest; invalid ones quarantined."""
    model = _saved_forest(spark, data_dir, model_path)
    run = run_dir(spark, "scoring")
    return scoring.predictions(spark, _run_scorer(spark, data_dir, model, run))


def _alert_sink(spark: SparkSession, data_dir: str, run: str, threshold: float, model_path: str | None) -> str:
    """Score the messages, raise alerts, and return the folder that holds them."""
    scored = _run_scorer(spark, data_dir, _saved_forest(spark, data_dir, model_path), run)
    alerts = os.path.join(run, "alerts")
    q = scoring.start_alerts(
        spark, os.path.join(scored, "predictions"), alerts, os.path.join(run, "alert-checkpoint"),
        threshold, available_now=True,
    )
    q.awaitTermination()
    return alerts


def storm_alerts(spark: SparkSession, data_dir: str, threshold: float = 0.5, model_path: str | None = None) -> DataFrame:
    """Alerts for scored live messages whose storm probability exceeds the threshold."""
    alerts = _alert_sink(spark, data_dir, run_dir(spark, "alerts"), threshold, model_path)
    return spark.read.schema(scoring.ALERT_SCHEMA).parquet(alerts)


def storm_warnings(
    spark: SparkSession, data_dir: str, gap_minutes: int = warnings.GAP_MINUTES, threshold: float = 0.5, model_path: str | None = None
) -> DataFrame:
    """One warning per storm and station: alerts at most ``gap_minutes`` apart joined as they stream in."""
    run = run_dir(spark, "warnings")
    alerts, folder = _alert_sink(spark, data_dir, run, threshold, model_path), os.path.join(run, "warnings")
    warnings.start_warnings(
        spark, alerts, folder, os.path.join(run, "warning-checkpoint"), gap_minutes, available_now=True
    ).awaitTermination()
    return warnings.read_warnings(spark, folder, gap_minutes)


def live_wave_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each live wave reading of the serving list once, with an alert when it is above its station's usual high."""
    run = run_dir(spark, "waves")
    usual = waves.usual_heights(read_table(spark, data_dir, "readings"))
    usual.write.parquet(os.path.join(run, "usual"))
    usual, folder = spark.read.parquet(os.path.join(run, "usual")), os.path.join(run, "alerts")
    waves.start_wave_alerts(
        spark, _path(data_dir, "snapshot_lines"), read_table(spark, data_dir, "stations"), usual,
        folder, os.path.join(run, "checkpoint"), available_now=True,
    ).awaitTermination()
    return waves.wave_alerts(spark, folder)


LIVE_SCHEMA = (
    "snapshot_id string, line_no int, station_id string, wdir double, wspd double, gst double, "
    "pres double, atmp double, probability double, prediction double"
)


def live_storm_serving(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Landed snapshots cleaned and published as messages, then decoded and scored, both as streams.

    Messages stay traceable to their snapshot line; rows with a feature still
    missing after median filling are quarantined as 'missing_feature'.
    """
    model = _saved_forest(spark, data_dir, model_path)
    run = run_dir(spark, "live")
    published = os.path.join(run, "messages")
    q = publish.start_publisher(
        spark, _path(data_dir, "snapshot_lines"), read_table(spark, data_dir, "stations"),
        published, os.path.join(run, "publish-checkpoint"), available_now=True,
    )
    q.awaitTermination()
    messages = spark.readStream.schema(publish.PUBLISHED_SCHEMA).parquet(published)
    out = os.path.join(run, "scored")
    keys = ("snapshot_id", "line_no", "station_id")
    for sq in scoring.start_scorer(
        spark, messages, model, out, os.path.join(run, "score-checkpoint"), available_now=True,
        keep=keys, output=keys,
    ):
        sq.awaitTermination()
    return scoring.predictions(spark, out, LIVE_SCHEMA).select(
        "snapshot_id", "line_no", "station_id", *FEATURES, "probability", F.col("prediction")
    )


def snapshot_quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot: lines parsed, lines set aside for a wrong field count, and their share."""
    lines = read_table(spark, data_dir, "snapshot_lines")
    parsed, rejected = parse_snapshots(lines)
    ok = parsed.groupBy("snapshot_id").agg(F.count(F.lit(1)).alias("parsed_lines"))
    bad = rejected.groupBy("snapshot_id").agg(F.count(F.lit(1)).alias("rejected_lines"))
    out = ok.join(bad, "snapshot_id", "full").select(
        "snapshot_id",
        F.coalesce("parsed_lines", F.lit(0)).alias("parsed_lines"),
        F.coalesce("rejected_lines", F.lit(0)).alias("rejected_lines"),
    )
    return out.withColumn("rejected_share", F.col("rejected_lines") / (F.col("parsed_lines") + F.col("rejected_lines")))
