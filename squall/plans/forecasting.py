"""Forecast jobs: a forest that sees storms coming, tested on later readings, and its alerts replayed."""

from __future__ import annotations

import datetime
import os
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squall.config import read_table, run_dir
from squall.operators import cleaning, forecasting, models, sampling
from squall.operators.forecasting import HORIZON_HOURS
from squall.sources.storms import with_begin_hour


@dataclass
class Forecast:
    """A trained forecast with its examples; without both classes in training there is no model."""

    model: PipelineModel | None
    path: str | None
    cutoff: datetime.datetime | None
    train_rows: int
    test: DataFrame
    storms: DataFrame


def train_forecast(spark: SparkSession, data_dir: str, horizon: int = HORIZON_HOURS, seed: int = 42) -> Forecast:
    """Label readings by the storms of the next hours, train on the earlier ones and save the forest.

    The first 80 percent of readings in time are for training, balanced to the
    smaller class; the test keeps every later one.
    """
    folder = run_dir(spark, "forecast")
    storms = forecasting.forecast_storms(with_begin_hour(read_table(spark, data_dir, "storm_reports")))
    clean = cleaning.complete_readings(read_table(spark, data_dir, "readings"))
    forecasting.label_upcoming_storms(clean, storms, horizon).write.parquet(os.path.join(folder, "examples"))
    examples = spark.read.parquet(os.path.join(folder, "examples"))
    cutoff = forecasting.time_cutoff(examples)
    limit = F.lit(cutoff).cast("timestamp_ntz")
    earlier = examples.where(F.col("ts") <= limit)
    sampling.undersample(earlier, "label", ("obs_id",), seed).write.parquet(os.path.join(folder, "train"))
    train = spark.read.schema(examples.schema).parquet(os.path.join(folder, "train"))
    rows, model, path = train.count(), None, None
    if rows:
        path = os.path.join(folder, "model")
        model = models.fit(models.forest(), train)
        models.save_model(model, path)
    return Forecast(model, path, cutoff, rows, examples.where(F.col("ts") > limit), storms.where(F.col("begin_hour") > limit))


def storm_forecast_training(spark: SparkSession, data_dir: str, horizon: int = HORIZON_HOURS) -> DataFrame:
    """A forest that forecasts storms of the next hours, with its metrics on later readings.

    Metrics are null when training lacks a class or no reading is left to test
    on; the area under the curve also when the test lacks a class.
    """
    done = train_forecast(spark, data_dir, horizon)
    test = done.test.agg(F.count("*").alias("rows"), F.count_if(F.col("label") == "yes").alias("yes")).first()
    metrics = {}
    if done.model and test["rows"]:
        scored = models.score(done.model, done.test).select("label", "probability", "prediction").cache()
        metrics = models.evaluate(scored)
        scored.unpersist()
    schema = "cutoff timestamp_ntz, train_rows bigint, test_rows bigint, test_yes bigint, auc double, accuracy double, weighted_f1 double"
    row = (done.cutoff, done.train_rows, test["rows"], test["yes"], *[metrics.get(m) for m in ("auc", "accuracy", "weighted_f1")])
    return spark.createDataFrame([row], schema)


def storm_forecast_backtest(spark: SparkSession, data_dir: str, horizon: int = HORIZON_HOURS) -> DataFrame:
    """Per alert threshold: the held-out period's storms, those announced in time, and alerts that no storm followed."""
    done = train_forecast(spark, data_dir, horizon)
    scored = models.score(done.model, done.test).select("ts", "label", "probability").cache() if done.model else None
    return forecasting.backtest(scored, done.test.select("ts", "label"), done.storms, horizon)
