"""Splits, folds, model outputs, bundle persistence and tree Shapley values."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from wayfarer.operators import ml
from wayfarer.operators.boosting import Ensemble, Setting
from wayfarer.plans import queries as q


def test_split_sizes_and_determinism(spark, sf001):
    scored = q.scored_table(spark, sf001)
    split = ml.stratified_split(scored, seed=42)
    again = ml.stratified_split(scored.repartition(5), seed=42)
    a = {(r[0], r[1]): r[3] for r in split.collect()}
    b = {(r[0], r[1]): r[3] for r in again.collect()}
    assert a == b and len(a) == scored.count()
    counts = split.groupBy("experience_class").pivot("split", ["train", "validation", "test"]).count().na.fill(0).collect()
    total = sum(r["train"] + r["validation"] + r["test"] for r in counts)
    for r in counts:
        n = r["train"] + r["validation"] + r["test"]
        assert abs(r["test"] - 0.2 * n) <= 1 and abs(r["validation"] - 0.2 * n) <= 1
    assert abs(sum(r["test"] for r in counts) - 0.2 * total) <= 1


def test_folds_are_balanced(spark, sf001):
    split = ml.stratified_split(q.scored_table(spark, sf001))
    folds = ml.stratified_folds(split, k=5)
    sizes = folds.groupBy("experience_class", "fold").count().groupBy("experience_class").agg(F.max("count") - F.min("count")).collect()
    assert all(r[1] <= 1 for r in sizes)
    assert folds.count() == split.where("split = 'train'").count()


def test_models_beat_baselines_and_reload(spark, sf001):
    t = q.trained(spark, sf001)
    pred = t.predictions
    probs = pred.select((F.col("p_poor") + F.col("p_average") + F.col("p_good") + F.col("p_excellent")).alias("s")).agg(F.min("s"), F.max("s")).first()
    assert abs(probs[0] - 1) < 1e-9 and abs(probs[1] - 1) < 1e-9
    test = pred.where("split = 'test'")
    acc = test.agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0]
    majority = pred.where("split = 'train'").groupBy("label").count().agg(F.max("count")).first()[0] / pred.where("split = 'train'").count()
    assert acc >= majority
    r2 = ml.regression_metrics(test).first()["r2"]
    assert r2 > 0
    reloaded = ml.ModelBundle.load(spark, f"{t.path}/models")
    again = ml.predict(reloaded, q.scored_table(spark, sf001)).select("destination", "district", F.col("p_good").alias("p2"), F.col("predicted_score").alias("s2"))
    diff = again.join(pred, ["destination", "district"]).agg(
        F.max(F.abs(F.col("p2") - F.col("p_good"))), F.max(F.abs(F.col("s2") - F.col("predicted_score")))
    ).first()
    assert diff[0] < 1e-12 and diff[1] < 1e-12


def _path_value(model: Ensemble, root: int, x: np.ndarray, known: set[int]) -> float:
    """E[f(x) | x_S] by cover weighting at splits on features outside S."""

    def walk(j: int) -> float:
        left = model.left[j]
        if left < 0:
            return model.value[j]
        f = int(model.feature[j])
        if f in known:
            return walk(left if x[f] <= model.threshold[j] else left + 1)
        lc, rc = model.cover[left], model.cover[left + 1]
        return (lc * walk(left) + rc * walk(left + 1)) / (lc + rc)

    return walk(root)


@pytest.mark.parametrize("name", ["classification_metrics", "classification_report", "confusion_matrix", "cross_validate", "tuning_leaderboard"])
def test_model_reports_are_consistent(spark, sf001, name):
    df = getattr(q, name)(spark, sf001)
    rows = df.collect()
    assert rows
    if name == "confusion_matrix":
        assert len(rows) == 16
        by_actual: dict = {}
        for r in rows:
            by_actual.setdefault(r["actual"], 0.0)
            by_actual[r["actual"]] += r["row_share"]
        assert all(abs(v - 1) < 1e-9 or v == 0 for v in by_actual.values())
    if name == "cross_validate":
        summary = [r for r in rows if r["fold"] is None][0]
        folds = [r for r in rows if r["fold"] is not None]
        assert len(folds) == 5 and abs(summary["mean"] - sum(r["accuracy"] for r in folds) / 5) < 1e-12
    if name == "tuning_leaderboard":
        for r in rows:
            assert abs(sum(r["fold_scores"]) / len(r["fold_scores"]) - r["mean_test"]) < 1e-12
