"""Storm report jobs: ingest, readings matched to storms, labelled examples and class checks."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squall.config import read_table, run_dir
from squall.operators import cleaning, labeling
from squall.operators.episodes import episode_conditions
from squall.operators.metrics import confusion, exact_auc, weighted_metrics
from squall.plans.exploration import wind_anomaly_frame
from squall.schemas import FEATURES
from squall.sources.storms import ingest_storms, with_begin_hour


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.complete_readings(read_table(spark, data_dir, "readings"))


def _reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_begin_hour(read_table(spark, data_dir, "storm_reports"))


def _storm_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return labeling.storm_rows(_reports(spark, data_dir))


def storm_reports_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per storm event with its begin hour, trimmed type and validity.

    Writes the storm table and the quarantine of rows without a usable begin
    hour to a run folder and returns the table as written.
    """
    table, quarantine = ingest_storms(read_table(spark, data_dir, "storm_reports"))
    run = run_dir(spark, "storm-ingest")
    table.write.parquet(os.path.join(run, "storms"))
    quarantine.write.parquet(os.path.join(run, "quarantine"))
    return spark.read.parquet(os.path.join(run, "storms"))


def storm_hour_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every storm report row with the cleaned readings taken at its begin hour."""
    return labeling.storm_hour_readings(_clean(spark, data_dir), _reports(spark, data_dir))


def readings_with_storms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned reading with any storm beginning at its time, 'no' when none."""
    return labeling.readings_with_storms(_clean(spark, data_dir), _reports(spark, data_dir))


def labelled_examples_frame(spark: SparkSession, data_dir: str, readings: DataFrame | None = None) -> DataFrame:
    """Labelled examples with their full row key (obs_id, event_id, dup, copy)."""
    readings = read_table(spark, data_dir, "readings") if readings is None else readings
    clean = cleaning.complete_readings(readings)
    return labeling.labelled_examples(clean, _storm_rows(spark, data_dir))


def labelled_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training examples as the two stacked outer joins give them, label 'yes' or 'no'.

    The table is written with its full row keys (obs_id, event_id, dup, copy).
    """
    path = os.path.join(run_dir(spark, "labelled"), "examples")
    labelled_examples_frame(spark, data_dir).write.parquet(path)
    return spark.read.parquet(path).select("obs_id", "event_id", "copy", *FEATURES, "label")


def labelled_examples_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per cleaned reading, 'yes' when a typed storm begins exactly at its time."""
    return labeling.labelled_readings(_clean(spark, data_dir), _reports(spark, data_dir), "exact")


def labelled_examples_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per cleaned reading, 'yes' when a typed storm begins in its clock hour."""
    return labeling.labelled_readings(_clean(spark, data_dir), _reports(spark, data_dir), "hour")


def label_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per class in the three labelling modes, 0 for an absent class."""
    clean = _clean(spark, data_dir)
    reports = _reports(spark, data_dir)
    modes = {
        labeling.KEEP: labeling.labelled_examples(clean, labeling.storm_rows(reports)),
        labeling.DROP: labeling.labelled_readings(clean, reports, "exact"),
        labeling.HOUR: labeling.labelled_readings(clean, reports, "hour"),
    }
    parts = [labeling.class_counts(df).select(F.lit(m).alias("mode"), "label", "rows") for m, df in modes.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def minority_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """The less frequent class of the labelled examples; 'no' on a tie."""
    return labeling.minority_class(labelled_examples_frame(spark, data_dir))


def storm_match_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, storm events finding a reading at their exact begin time or within the hour."""
    return labeling.storm_match_coverage(_clean(spark, data_dir), _reports(spark, data_dir))


def storm_hour_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average conditions of storm-labelled and other readings."""
    return labeling.condition_means(labelled_examples_dedup(spark, data_dir))


def storm_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Storm events and report rows per year and case-insensitive event type."""
    return labeling.storm_type_counts(_reports(spark, data_dir))


def anomaly_storm_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wind anomaly days with the number of storm events that began that day."""
    return labeling.anomaly_storm_days(wind_anomaly_frame(_clean(spark, data_dir)), _reports(spark, data_dir))


# Stand-in predictor and score used to check the metric definitions on real labels.
RULE_GUST = 15.0


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts and weighted metrics of the rule 'yes when gust >= 15' on honest labels."""
    ex = labelled_examples_dedup(spark, data_dir)
    pred = ex.withColumn("_rule", F.when(F.col("gst") >= RULE_GUST, "yes").otherwise("no"))
    return weighted_metrics(confusion(pred, "label", "_rule"))


def rule_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of gust speed as a score for the honest storm label (ties count half)."""
    ex = labelled_examples_dedup(spark, data_dir)
    return exact_auc(ex, "gst", F.col("label") == "yes")


def station_storm_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean wind, gust and pressure in each of the six clock hours before storms begin, and at the start.

    Shows whether the features move ahead of a storm, which a forecast (not
    just a storm-hour flag) would need. A reading counts once per storm whose
    lead window holds it.
    """
    return labeling.storm_lead_profile(_clean(spark, data_dir), _reports(spark, data_dir))


def storm_episode_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What all stations measured during each storm episode: strongest gust, highest wave, lowest pressure."""
    return episode_conditions(_reports(spark, data_dir), read_table(spark, data_dir, "readings"))
