"""Scored table -> split, tuned and fitted models, evaluation and a saved bundle.

The bundle (classifier, regressor, feature order, best setting, metrics) and
the tables (leaderboard, metrics, parameters) are saved as Parquet and JSON.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.operators import ml
from wayfarer.operators.scoring import KEYS, feature_columns
from wayfarer.sources.tables import write_table


@dataclass
class TrainingResult:
    split: DataFrame
    folds: DataFrame
    fold_scores: DataFrame
    search: DataFrame
    leaderboard: DataFrame
    bundle: ml.ModelBundle
    predictions: DataFrame
    metrics: DataFrame
    path: str | None = None


def _prediction_table(scored: DataFrame, split: DataFrame, bundle: ml.ModelBundle) -> DataFrame:
    data = scored.join(split.select(*KEYS, "split"), list(KEYS))
    pred = ml.predict(bundle, data)
    return pred.select(
        *KEYS, "split", F.col("experience_class").alias("label"), "prediction", "prediction_label", *ml.PROB_COLS, "confidence",
        F.col("experience_score").alias("score"), "predicted_score",
    )


def metrics_long(pred: DataFrame) -> DataFrame:
    cls = ml.classification_metrics(pred)
    reg = ml.regression_metrics(pred)
    c_names = ["accuracy", "f1_macro", "f1_weighted", "precision_weighted", "recall_weighted"]
    r_names = ["r2", "rmse", "mae"]
    c_long = cls.select("split", F.inline(F.array(*[F.struct(F.lit(n).alias("metric"), F.col(n).cast("double").alias("value")) for n in c_names])))
    r_long = reg.select("split", F.inline(F.array(*[F.struct(F.lit(n).alias("metric"), F.col(n).cast("double").alias("value")) for n in r_names])))
    return c_long.unionByName(r_long)


def train_models(
    scored: DataFrame,
    n_iter: int = 50,
    k: int = 5,
    seed: int = 42,
    output: str | None = None,
) -> TrainingResult:
    """Split (60/20/20 per class), random search by k-fold accuracy on train, fit the
    classifier and the regressor on train with the best setting, evaluate on every split,
    and save everything under ``output`` when given."""
    from wayfarer.plans.preprocess import materialize

    features = feature_columns(scored)
    split = materialize(ml.stratified_split(scored, seed))
    folds = materialize(ml.stratified_folds(split, k, seed, ("train",)))
    data = scored.join(split.select(*KEYS, "split"), list(KEYS))
    train = data.where(F.col("split") == "train")
    settings = ml.sample_settings(n_iter, seed)
    fold_scores = materialize(ml.cross_fold_scores(train, folds, features, settings, k, seed))
    search = ml.search_results(fold_scores, settings)
    board = ml.leaderboard(fold_scores, search)
    best = ml.best_setting(search, settings)
    classifier = ml.fit_classifier(train, features, best, seed=seed)
    regressor = ml.fit_regressor(train, features, best, seed=seed)
    bundle = ml.ModelBundle(features, classifier, regressor, best)
    pred = materialize(_prediction_table(scored, split, bundle))
    metrics = materialize(metrics_long(pred))
    bundle.metrics = {f"{r['split']}.{r['metric']}": r["value"] for r in metrics.collect()}
    result = TrainingResult(split, folds, fold_scores, search, board, bundle, pred, metrics)
    if output:
        save_training(result, output)
        check_reload(scored, result)
    return result


RELOAD_TOLERANCE = 1e-12


def check_reload(scored: DataFrame, result: TrainingResult) -> None:
    """Reload the saved bundle, rescore every row and require the same probabilities and scores."""
    reloaded = ml.ModelBundle.load(scored.sparkSession, f"{result.path}/models")
    again = ml.predict(reloaded, scored).select(
        *KEYS, *[F.col(c).alias(f"__{c}") for c in (*ml.PROB_COLS, "predicted_score")]
    )
    diffs = again.join(result.predictions, list(KEYS)).agg(
        *[F.max(F.abs(F.col(f"__{c}") - F.col(c))).alias(c) for c in (*ml.PROB_COLS, "predicted_score")]
    ).first()
    worst = max((v or 0.0) for v in diffs)
    if worst > RELOAD_TOLERANCE:
        raise RuntimeError(f"reloaded models differ from the fitted ones by {worst}")


def save_training(result: TrainingResult, output: str) -> str:
    spark = result.split.sparkSession
    result.bundle.save(spark, f"{output}/models")
    write_table(result.leaderboard, f"{output}/tuning_leaderboard")
    write_table(result.search, f"{output}/search")
    write_table(result.metrics, f"{output}/metrics")
    params = spark.createDataFrame([(json.dumps(result.bundle.setting.as_dict()),)], "best_parameters string")
    write_table(params, f"{output}/best_parameters")
    result.path = output
    return output


def cross_validate(scored: DataFrame, split: DataFrame, setting: ml.Setting, k: int = 5, seed: int = 42) -> DataFrame:
    """Accuracy per fold over train + validation rows, and one summary row (fold NULL) with
    mean, population std and mean -/+ 2 std."""
    features = feature_columns(scored)
    folds = ml.stratified_folds(split, k, seed, ("train", "validation"))
    data = scored.join(split.select(*KEYS, "split"), list(KEYS))
    scores = ml.cross_fold_scores(data, folds, features, [setting], k, seed)
    sizes = folds.groupBy("fold").agg(F.count(F.lit(1)).alias("rows"))
    per = scores.join(sizes, "fold").select(
        F.col("fold").cast("int"), F.col("rows").cast("bigint"), F.col("test_accuracy").alias("accuracy"),
        *[F.lit(None).cast("double").alias(c) for c in ("mean", "std", "low", "high")],
    )
    summary = scores.agg(F.avg("test_accuracy").alias("mean"), F.stddev_pop("test_accuracy").alias("std")).select(
        F.lit(None).cast("int").alias("fold"), F.lit(None).cast("bigint").alias("rows"), F.lit(None).cast("double").alias("accuracy"),
        "mean", "std", (F.col("mean") - 2 * F.col("std")).alias("low"), (F.col("mean") + 2 * F.col("std")).alias("high"),
    )
    return per.unionByName(summary)
