"""Training jobs: split, balance, fit the three storm models, evaluate, tune and persist.

The prepared inputs (labelled examples with row keys, the split assignment and
the balanced training rows) are written as tables in a run folder under the work folder and
read back, which cuts lineage and lets every model read the same rows.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squall.config import read_table, run_dir
from squall.operators import cleaning, labeling, models, sampling
from squall.operators.boosting import BoostedTreesModel, BoostParams, train_boosted_trees
from squall.operators.joins import broadcast_if_small
from squall.operators.metrics import exact_auc
from squall.plans.storms import labelled_examples_frame
from squall.schemas import FEATURES

EXAMPLE_KEY = ("obs_id", "event_id", "dup", "copy")
RESULT_SCHEMA = "model string, train_rows bigint, test_rows bigint, auc double, accuracy double, weighted_f1 double"
COMPARISON_SCHEMA = (
    "model string, rank int, train_rows bigint, test_rows bigint, auc double, accuracy double, "
    "weighted_precision double, weighted_recall double, weighted_f1 double, test_error double"
)
MODEL_NAMES = ("random_forest", "gbt", "boosted_trees")


@dataclass
class Prepared:
    """Inputs shared by every model of one training run."""

    folder: str
    examples: DataFrame
    split: DataFrame
    train: DataFrame
    test: DataFrame


def train_station_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings of stations on the training list (ids compared lower-cased and trimmed)."""
    readings = read_table(spark, data_dir, "readings")
    listed = read_table(spark, data_dir, "stations").where("train").select(
        F.lower(F.trim("station_id")).alias("_sid")
    )
    keyed = readings.withColumn("_sid", F.lower(F.trim("station_id")))
    return keyed.join(broadcast_if_small(listed), "_sid", "left_semi").drop("_sid")


def prepare(spark: SparkSession, data_dir: str, readings: DataFrame | None = None, seed: int = 42) -> Prepared:
    """Labelled examples, their 80/20 stratified split and the balanced training rows."""
    folder = run_dir(spark, "training")
    examples = labelled_examples_frame(spark, data_dir, readings)
    examples.write.parquet(os.path.join(folder, "labelled_examples"))
    examples = spark.read.parquet(os.path.join(folder, "labelled_examples"))
    split = sampling.stratified_split(examples, "label", EXAMPLE_KEY, 0.2, seed)
    split.write.parquet(os.path.join(folder, "split"))
    split = spark.read.parquet(os.path.join(folder, "split"))
    train = sampling.undersample(split.where(F.col("split") == sampling.TRAIN), "label", EXAMPLE_KEY, seed)
    train.write.parquet(os.path.join(folder, "train"))
    train = spark.read.parquet(os.path.join(folder, "train"))
    test = split.where(F.col("split") == sampling.TEST)
    return Prepared(folder, examples, split, train, test)


def split_counts(split: DataFrame) -> DataFrame:
    """Rows per label and split, 0 included."""
    grid = split.sparkSession.createDataFrame(
        [(lab, s) for lab in ("no", "yes") for s in (sampling.TRAIN, sampling.TEST)], "label string, split string"
    )
    counts = split.groupBy("label", "split").agg(F.count(F.lit(1)).alias("rows"))
    return grid.join(F.broadcast(counts), ["label", "split"], "left").select(
        "label", "split", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per label and split, the rows of the exact 80/20 stratified split."""
    return split_counts(prepare(spark, data_dir).split)


def training_undersample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per label and split, rows after balancing the training split to the minority count."""
    p = prepare(spark, data_dir)
    return split_counts(p.train.unionByName(p.test))


def _fit_forest(p: Prepared, num_trees: int = 40, max_depth: int = 3):
    return models.fit(models.forest(num_trees, max_depth), p.train)


def _fit_gbt(p: Prepared):
    return models.fit(models.gbt(), p.train)


def _fit_boosted(p: Prepared, params: BoostParams | None = None) -> BoostedTreesModel:
    return train_boosted_trees(models.with_label_index(p.train), models.LABEL_INDEX, FEATURES, params)


def _scored(model, test: DataFrame) -> DataFrame:
    if isinstance(model, BoostedTreesModel):
        return model.transform(test)
    return models.score(model, test)


def _result(name: str, p: Prepared, model) -> dict:
    scored = _scored(model, p.test).select("label", "probability", "prediction").cache()
    metrics = models.evaluate(scored)
    scored.unpersist()
    return {"model": name, "train_rows": p.train.count(), "test_rows": p.test.count(), **metrics}


def _save(spark: SparkSession, name: str, model, folder: str, overwrite: bool = False) -> str:
    path = os.path.join(folder, "models", name)
    if isinstance(model, BoostedTreesModel):
        model.save(spark, path, overwrite=True)
    else:
        models.save_model(model, path, overwrite=overwrite)
    return path


def _row_frame(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    names = [f.split()[0] for f in schema.split(",")]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def random_forest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest of 40 depth-3 trees on the balanced split, evaluated on the test split."""
    p = prepare(spark, data_dir)
    model = _fit_forest(p)
    _save(spark, "random_forest", model, p.folder)
    return _row_frame(spark, [_result("random_forest", p, model)], RESULT_SCHEMA)


def gbt_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted trees (50 rounds) on the balanced split, evaluated on the test split."""
    p = prepare(spark, data_dir)
    model = _fit_gbt(p)
    _save(spark, "gbt", model, p.folder)
    return _row_frame(spark, [_result("gbt", p, model)], RESULT_SCHEMA)


def boosted_trees_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second-order boosted trees (0.0 as missing) on the balanced split."""
    p = prepare(spark, data_dir)
    model = _fit_boosted(p)
    _save(spark, "boosted_trees", model, p.folder, overwrite=True)
    return _row_frame(spark, [_result("boosted_trees", p, model)], RESULT_SCHEMA)


def compare(spark: SparkSession, p: Prepared, save: bool = True) -> DataFrame:
    """The three models on one split, ranked by weighted F1 (ties by name)."""
    fitted = {"random_forest": _fit_forest(p), "gbt": _fit_gbt(p), "boosted_trees": _fit_boosted(p)}
    rows = []
    for name, model in fitted.items():
        if save:
            _save(spark, name, model, p.folder, overwrite=name == "boosted_trees")
        rows.append(_result(name, p, model))
    rows.sort(key=lambda r: (-(r["weighted_f1"] or 0.0), r["model"]))
    for i, r in enumerate(rows, 1):
        r["rank"] = i
    return _row_frame(spark, rows, COMPARISON_SCHEMA)


def model_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and feature, the share of the model's splitting power the feature carries.

    Forest and gradient-boosted trees report MLlib's impurity-based
    importances; the second-order booster reports total split gain. Each
    model's shares sum to 1, so the models can be compared feature by feature.
    """
    p = prepare(spark, data_dir)
    shares = {
        "random_forest": list(_fit_forest(p).stages[-1].featureImportances.toArray()),
        "gbt": list(_fit_gbt(p).stages[-1].featureImportances.toArray()),
        "boosted_trees": _fit_boosted(p).feature_importances(),
    }
    rows = [
        {"model": m, "feature": f, "importance": float(v[i]),
         "rank": 1 + sum(1 for w in v if w > v[i])}
        for m, v in shares.items() for i, f in enumerate(FEATURES)
    ]
    return _row_frame(spark, rows, "model string, feature string, importance double, rank int")


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest, gradient-boosted and second-order boosted models compared on one test split."""
    return compare(spark, prepare(spark, data_dir))


def batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned reading scored with the trained forest: probability of 'yes' and class."""
    p = prepare(spark, data_dir)
    model = _fit_forest(p)
    clean = cleaning.complete_readings(read_table(spark, data_dir, "readings"))
    return models.score(model, clean).select("obs_id", "probability", "prediction")


def model_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the three models, reload each, and check the reloaded ones score the test rows alike.

    The forest and gradient-boosted models refuse an existing path unless
    overwrite is asked; the boosted trees overwrite.
    """
    p = prepare(spark, data_dir)
    fitted = {"random_forest": _fit_forest(p), "gbt": _fit_gbt(p), "boosted_trees": _fit_boosted(p)}
    rows = []
    for name, model in fitted.items():
        overwrite = name == "boosted_trees"
        path = _save(spark, name, model, p.folder, overwrite=overwrite)
        refused = False
        if not overwrite:
            try:
                models.save_model(model, path, overwrite=False)
            except Exception:
                refused = True
        if isinstance(model, BoostedTreesModel):
            again = BoostedTreesModel.load(spark, path)
        else:
            again = models.load_model(path)
        a = _scored(model, p.test).select(*EXAMPLE_KEY, "probability", "prediction")
        b = _scored(again, p.test).select(*EXAMPLE_KEY, "probability", "prediction")
        diff = a.exceptAll(b).limit(1).count() + b.exceptAll(a).limit(1).count()
        rows.append({
            "model": name, "path": path, "overwrites": overwrite,
            "refuses_existing": refused, "reload_matches": diff == 0,
        })
    schema = "model string, path string, overwrites boolean, refuses_existing boolean, reload_matches boolean"
    return _row_frame(spark, rows, schema)


def hyperparameter_tuning(
    spark: SparkSession, data_dir: str, trees=(20, 40, 80), depths=(3, 5, 7), folds: int = 3, parallel: int = 4
) -> DataFrame:
    """Forest size and depth chosen by stratified three-fold cross-validation on the balanced rows.

    The winner (highest mean AUC, ties to fewer trees then smaller depth) is
    refitted on all balanced training rows and saved.
    """
    p = prepare(spark, data_dir)
    data = sampling.stratified_folds(p.train, "label", EXAMPLE_KEY, folds, 42).cache()
    grid = [(t, d) for t in trees for d in depths]

    def fold_auc(task):
        (t, d), k = task
        model = models.fit(models.forest(t, d), data.where(F.col("fold") != k))
        scored = models.score(model, data.where(F.col("fold") == k)).select("label", "probability").cache()
        auc = exact_auc(scored, "probability", F.col("label") == "yes").first()["auc"]
        scored.unpersist()
        return (t, d), auc

    tasks = [(g, k) for g in grid for k in range(folds)]
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        results = list(pool.map(fold_auc, tasks))
    per_point: dict = {}
    for g, auc in results:
        per_point.setdefault(g, []).append(auc)
    means = {g: (sum(a for a in v if a is not None) / len([a for a in v if a is not None])
                 if any(a is not None for a in v) else None) for g, v in per_point.items()}
    best = max(grid, key=lambda g: (means[g] if means[g] is not None else float("-inf"), -g[0], -g[1]))
    final = models.fit(models.forest(*best), p.train)
    _save(spark, "tuned_forest", final, p.folder)
    data.unpersist()
    rows = [{"num_trees": t, "max_depth": d, "mean_auc": means[(t, d)], "best": (t, d) == best} for t, d in grid]
    return _row_frame(spark, rows, "num_trees int, max_depth int, mean_auc double, best boolean")


def split_leakage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per label: readings in the split, and how many have copies on both sides of it.

    Copies of one reading (matched storms give two or more rows) that land in
    both train and test let a model see test readings while training.
    """
    split = prepare(spark, data_dir).split
    per_reading = split.groupBy("obs_id").agg(
        F.max(F.col("label") == "yes").alias("_yes"),
        F.count(F.lit(1)).alias("copies"),
        F.count_if(F.col("split") == sampling.TRAIN).alias("in_train"),
        F.count_if(F.col("split") == sampling.TEST).alias("in_test"),
    )
    out = per_reading.groupBy(F.when(F.col("_yes"), "yes").otherwise("no").alias("label")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("copies") > 1).alias("readings_with_copies"),
        F.count_if((F.col("in_train") > 0) & (F.col("in_test") > 0)).alias("readings_in_both_splits"),
        F.sum(F.when(F.col("in_train") > 0, F.col("in_test")).otherwise(0)).alias("leaked_test_rows"),
    )
    return out.withColumn("leaked_share", F.col("readings_in_both_splits") / F.col("readings"))


def storm_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training job end to end on the training-list stations, with its reports written.

    Writes missing-value counts before and after cleaning, the labelled
    examples and split with row keys, class counts before and after sampling,
    the three saved models and the metric table; returns the comparison.
    """
    readings = train_station_readings(spark, data_dir)
    p = prepare(spark, data_dir, readings)
    reports = os.path.join(p.folder, "reports")
    cleaning.missing_profile(readings).write.parquet(os.path.join(reports, "missing_before"))
    clean, kept = cleaning.clean_readings(readings)
    cleaning.require_features(kept)
    cleaning.missing_profile(clean, [m for m in kept]).write.parquet(os.path.join(reports, "missing_after"))
    labeling.class_counts(p.examples).write.parquet(os.path.join(reports, "classes_before_sampling"))
    split_counts(p.train.unionByName(p.test)).write.parquet(os.path.join(reports, "classes_after_sampling"))
    result = compare(spark, p)
    result.write.parquet(os.path.join(reports, "metrics"))
    return spark.read.parquet(os.path.join(reports, "metrics"))
