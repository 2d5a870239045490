"""Splits, boosted-tree models, search, prediction and metrics.

* Splits and folds are pseudo-random from a seed and the row key (an MD5
  of both), never from row order or partitioning, and exact in size per
  class: ranks come from range-partitioned numbering, not a window over a
  whole class.
* The models themselves are grown in ``boosting``.
* The target is a formula of six of the features, which stay among the
  inputs: accuracy measures how well trees recover that formula, not real
  visitor experience.
"""

from __future__ import annotations

import json
import math
import time
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfarer.operators.boosting import (
    NODE_SCHEMA,
    TASK_ROWS,
    Bins,
    Ensemble,
    Setting,
    binned,
    blocks,
    feature_values,
    find_bins,
    fit_and_outputs,
    fit_group,
    fit_spread,
    softmax,
    unpacked,
)
from wayfarer.operators.scoring import CATEGORIES, KEYS

CLASS_LABELS = {code: name for name, code in CATEGORIES}
NUM_CLASSES = 4
PROB_COLS = ("p_poor", "p_average", "p_good", "p_excellent")
EARLY_STOP_FRACTION = 0.1


def hash_key(seed: int | str, *cols: str) -> Column:
    """Deterministic pseudo-random key of a row: MD5 of the seed and the key columns."""
    return F.md5(F.concat_ws("\u001f", F.lit(str(seed)), *[F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in cols]))


def rank_within(df: DataFrame, group: str, order: Column, name: str = "rank", buckets: int = 64) -> DataFrame:
    """1-based rank of each row within ``group`` by ``order`` (a unique string key).

    Rows are bucketed by the first hex digits of the order key, ranked within
    (group, bucket) and shifted by the sizes of the earlier buckets, so a
    large group is spread over many tasks instead of one window partition.
    """
    digits = max(1, math.ceil(math.log(max(buckets, 2), 16)))
    b = df.withColumn("__ord", order).withColumn("__bucket", F.substring("__ord", 1, digits))
    sizes = b.groupBy(group, "__bucket").agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.select(
        group, "__bucket",
        F.coalesce(F.sum("__n").over(Window.partitionBy(group).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__off"),
    )
    within = F.row_number().over(Window.partitionBy(group, "__bucket").orderBy("__ord"))
    return (
        b.withColumn("__rn", within)
        .join(F.broadcast(offsets), [group, "__bucket"])
        .withColumn(name, (F.col("__off") + F.col("__rn")).cast("int"))
        .drop("__ord", "__bucket", "__rn", "__off")
    )


def _largest_remainder(counts: dict[int, int], share: float, cap: dict[int, int] | None = None) -> dict[int, int]:
    """Integer allocation near ``share * n`` per class whose total is the rounded total."""
    total = int(math.floor(share * sum(counts.values()) + 0.5))
    base = {c: int(math.floor(share * n)) for c, n in counts.items()}
    if cap:
        base = {c: min(v, cap[c]) for c, v in base.items()}
    rest = total - sum(base.values())
    order = sorted(counts, key=lambda c: (-(share * counts[c] - math.floor(share * counts[c])), c))
    for c in order:
        if rest <= 0:
            break
        if cap is None or base[c] < cap[c]:
            if base[c] + 1 <= counts[c]:
                base[c] += 1
                rest -= 1
    return base


def stratified_split(scored: DataFrame, seed: int = 42, test: float = 0.2, validation: float = 0.2, label: str = "experience_class") -> DataFrame:
    """Key, class and split (train / validation / test) of every row; exact per-class sizes."""
    ranked = rank_within(scored.select(*KEYS, label), label, hash_key(seed, *KEYS))
    counts = {r[0]: r[1] for r in ranked.groupBy(label).count().collect()}
    n_test = _largest_remainder(counts, test)
    n_val = _largest_remainder(counts, validation, {c: counts[c] - n_test[c] for c in counts})
    limits = F.create_map(*[x for c in sorted(counts) for x in (F.lit(c), F.array(F.lit(n_test[c]), F.lit(n_test[c] + n_val[c])))])
    lim = F.element_at(limits, F.col(label))
    split = F.when(F.col("rank") <= lim[0], "test").when(F.col("rank") <= lim[1], "validation").otherwise("train")
    return ranked.select(*KEYS, F.col(label).cast("int").alias(label), split.alias("split"))


def stratified_folds(split: DataFrame, k: int = 5, seed: int = 42, rows: Sequence[str] = ("train",), label: str = "experience_class") -> DataFrame:
    """Fold 0..k-1 per chosen row, balanced within each class (sizes differ by at most 1)."""
    chosen = split.where(F.col("split").isin(list(rows)))
    ranked = rank_within(chosen, label, hash_key(f"{seed}-folds", *KEYS))
    return ranked.select(*KEYS, label, ((F.col("rank") - 1) % k).cast("int").alias("fold"))


# Models ---------------------------------------------------------------------


def sample_settings(n_iter: int = 50, seed: int = 42) -> list[Setting]:
    """Settings drawn from the search space: rate U[0.01, 0.30], rounds 100..399, depth 3..11,
    leaf size 2..29, bins 63 / 127 / 255."""
    rng = np.random.default_rng(seed)
    out = []
    for _ in range(n_iter):
        out.append(
            Setting(
                float(rng.uniform(0.01, 0.30)), int(rng.integers(100, 400)), int(rng.integers(3, 12)),
                int(rng.integers(2, 30)), int(rng.choice([63, 127, 255])),
            )
        )
    return out


@dataclass
class ModelBundle:
    """The class model, the score model and the feature order."""

    features: list[str]
    classifier: Ensemble
    regressor: Ensemble
    setting: Setting
    metrics: dict = field(default_factory=dict)

    def save(self, spark: SparkSession, path: str) -> str:
        """Writes the nodes of both models and a line of JSON with everything else."""
        for name, model in (("classifier", self.classifier), ("regressor", self.regressor)):
            spark.createDataFrame(model.nodes, NODE_SCHEMA).write.parquet(f"{path}/{name}")
        meta = {
            "features": self.features, "setting": self.setting.as_dict(), "metrics": self.metrics,
            "classifier_base": self.classifier.base.tolist(), "regressor_base": self.regressor.base.tolist(),
        }
        spark.createDataFrame([(json.dumps(meta),)], "meta string").write.text(f"{path}/meta")
        return path

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ModelBundle:
        meta = json.loads(spark.read.text(f"{path}/meta").first()[0])
        models = []
        for name in ("classifier", "regressor"):
            nodes = spark.read.schema(NODE_SCHEMA).parquet(f"{path}/{name}").toPandas()
            models.append(Ensemble(np.array(meta[f"{name}_base"]), nodes.sort_values("node", ignore_index=True)))
        return cls(meta["features"], *models, Setting(**meta["setting"]), meta["metrics"])


def _training_rows(df: DataFrame, features: Sequence[str], bins: Bins, label: str, seed: int) -> DataFrame:
    """``bins``, ``y`` and the flag of the rows held back for early stopping, beside the other columns."""
    part = F.conv(F.substring(hash_key(f"{seed}-early", *KEYS), 1, 6), 16, 10).cast("double") / float(16**6)
    return binned(df, features, bins).withColumns({"y": F.col(label).cast("double"), "holdout": part < EARLY_STOP_FRACTION})


def _fit(train: DataFrame, features: Sequence[str], setting: Setting, label: str, classes: int | None, seed: int) -> Ensemble:
    train = train.where(F.col(label).isNotNull())
    bins = find_bins(train, features)
    rows = _training_rows(train, features, bins, label, seed).select("bins", "y", "holdout")
    if train.count() > TASK_ROWS:
        return fit_spread(rows, classes, setting, bins)

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        x, y, holdout, _ = unpacked(pdf)
        model = fit_group(x, y, holdout, classes, setting, bins)
        base = pd.DataFrame({"node": -1 - np.arange(len(model.base)), "value": model.base})
        return pd.concat([base, model.nodes]).reindex(columns=model.nodes.columns).fillna(0)

    found = blocks(rows.withColumn("fold", F.lit(0))).groupBy().applyInPandas(grow, NODE_SCHEMA).toPandas().sort_values("node", ignore_index=True)
    base = found[found["node"] < 0]["value"].to_numpy()[::-1]
    return Ensemble(base if len(base) else np.zeros(classes or 1), found[found["node"] >= 0].reset_index(drop=True))


def fit_classifier(train: DataFrame, features: Sequence[str], setting: Setting, label: str = "experience_class", seed: int = 42) -> Ensemble:
    """Boosted trees on a softmax loss shared by the four classes."""
    return _fit(train, features, setting, label, NUM_CLASSES, seed)


def fit_regressor(train: DataFrame, features: Sequence[str], setting: Setting, target: str = "experience_score", seed: int = 42) -> Ensemble:
    return _fit(train, features, setting, target, None, seed)


def model_outputs(model: Ensemble, columns: Sequence[Column]) -> Column:
    """Class probabilities, or the predicted number, as an array."""

    @F.pandas_udf("array<double>")
    def outputs(x: pd.Series) -> pd.Series:
        if not len(x):
            return pd.Series([], dtype=object)
        margin = model.margins(np.stack(x.to_numpy()))
        return pd.Series(list(margin if margin.shape[1] == 1 else softmax(margin)))

    return outputs(F.array(*columns))


def class_probabilities(df: DataFrame, classifier: Ensemble, features: Sequence[str]) -> DataFrame:
    """Adds p_poor .. p_excellent, prediction (most probable class, the lower on a tie) and confidence."""
    out = df.withColumn("__p", model_outputs(classifier, feature_values(df, features)))
    pred = (F.array_position("__p", F.array_max("__p")) - 1).cast("int")
    probabilities = {name: F.col("__p")[c] for c, name in enumerate(PROB_COLS)}
    return out.withColumns({**probabilities, "prediction": pred, "confidence": F.array_max("__p")}).drop("__p")


def regress(df: DataFrame, regressor: Ensemble, features: Sequence[str], out: str = "predicted_score") -> DataFrame:
    return df.withColumn(out, model_outputs(regressor, feature_values(df, features))[0])


def predict(bundle: ModelBundle, df: DataFrame) -> DataFrame:
    """Class, label, four probabilities, confidence and unclamped predicted score."""
    out = class_probabilities(df, bundle.classifier, bundle.features)
    labels = F.create_map(*[x for c, n in sorted(CLASS_LABELS.items()) for x in (F.lit(c), F.lit(n))])
    out = out.withColumn("prediction_label", F.element_at(labels, F.col("prediction")))
    return regress(out, bundle.regressor, bundle.features)


# Search ---------------------------------------------------------------------

FOLD_SCORES = "setting_id int, fold int, test_accuracy double, train_accuracy double, fit_seconds double, score_seconds double"


def cross_fold_scores(data: DataFrame, folds: DataFrame, features: Sequence[str], settings: Sequence[Setting], k: int, seed: int = 42) -> DataFrame:
    """Held-out and training accuracy, fit and score seconds of every (setting, fold).

    Features are binned once.  Up to ``TASK_ROWS`` rows, each pair of setting and fold is a task of
    its own, so all fits run side by side in one job.  Larger tables are fitted pair by pair, each
    over all tasks.
    """
    label = "experience_class"
    joined = data.join(folds.select(*KEYS, "fold"), list(KEYS)).where(F.col(label).isNotNull())
    bins = find_bins(joined, features)
    rows = _training_rows(joined, features, bins, label, seed)
    if joined.count() > TASK_ROWS:
        return _spread_fold_scores(rows, features, settings, k, bins)
    spark = data.sparkSession
    # Small steps need many rounds, so these fits start first and no long one is left at the end.
    slow_first = sorted(range(len(settings)), key=lambda i: settings[i].learning_rate)
    order = [(at, i + 1, f) for at, (i, f) in enumerate((i, f) for i in slow_first for f in range(k))]
    pairs = spark.createDataFrame(order, "task int, setting_id int, held_fold int")

    def fit_and_score(pdf: pd.DataFrame) -> pd.DataFrame:
        setting_id, fold = int(pdf["setting_id"].iloc[0]), int(pdf["held_fold"].iloc[0])
        x, y, holdout, folds_of = unpacked(pdf)
        test = folds_of == fold
        start = time.perf_counter()
        model, outputs = fit_and_outputs(x[~test], y[~test], holdout[~test], NUM_CLASSES, settings[setting_id - 1], bins)
        fitted = time.perf_counter()
        hit = model.margins(bins.representatives(x[test])).argmax(axis=1) == y[test]
        scored = time.perf_counter()
        seen = outputs.argmax(axis=1) == y[~test]
        accuracy = [float(h.mean()) if len(h) else 0.0 for h in (hit, seen)]
        return pd.DataFrame([(setting_id, fold, *accuracy, fitted - start, scored - fitted)], columns=[c.split()[0] for c in FOLD_SCORES.split(", ")])

    def each_pair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [pdf for pdf in batches if len(pdf)]
        if parts:
            for _, pair in pd.concat(parts, ignore_index=True).groupby("task"):
                yield fit_and_score(pair)

    slim = blocks(rows).crossJoin(F.broadcast(pairs)).repartitionById(len(order), F.col("task"))
    scores = slim.mapInPandas(each_pair, FOLD_SCORES)
    # Means are added up in the order of the rows: a fixed one, so that equal settings always rank alike.
    return scores.repartition(4 * spark.sparkContext.defaultParallelism, "setting_id", "fold").sortWithinPartitions("setting_id", "fold")


def _spread_fold_scores(rows: DataFrame, features: Sequence[str], settings: Sequence[Setting], k: int, bins: Bins) -> DataFrame:
    rows = rows.checkpoint()
    results = []
    for i, setting in enumerate(settings):
        for fold in range(k):
            start = time.perf_counter()
            model = fit_spread(rows.where(F.col("fold") != fold), NUM_CLASSES, setting, bins)
            fitted = time.perf_counter()
            right = (F.col("prediction") == F.col("y")).cast("double")
            test = F.col("fold") == fold
            accuracy = class_probabilities(rows, model, features).agg(F.avg(F.when(test, right)), F.avg(F.when(~test, right))).first()
            results.append((i + 1, fold, accuracy[0] or 0.0, accuracy[1] or 0.0, fitted - start, time.perf_counter() - fitted))
    return rows.sparkSession.createDataFrame(results, FOLD_SCORES)


def search_results(fold_scores: DataFrame, settings: Sequence[Setting]) -> DataFrame:
    """One row per setting: its parameters, mean and population std of held-out accuracy, rank."""
    spark = fold_scores.sparkSession
    params = spark.createDataFrame(
        [(i + 1, s.learning_rate, s.max_iter, s.max_depth, s.min_leaf, s.max_bins) for i, s in enumerate(settings)],
        "setting_id int, learning_rate double, max_iter int, max_depth int, min_leaf int, max_bins int",
    )
    agg = fold_scores.groupBy("setting_id").agg(
        F.avg("test_accuracy").alias("mean_accuracy"), F.stddev_pop("test_accuracy").alias("std_accuracy")
    )
    w = Window.orderBy(F.desc("mean_accuracy"))
    return params.join(agg, "setting_id").withColumn("rank", F.rank().over(w).cast("int"))


def leaderboard(fold_scores: DataFrame, results: DataFrame, top: int = 20) -> DataFrame:
    per = fold_scores.groupBy("setting_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("fold", "test_accuracy"))), lambda s: s["test_accuracy"]).alias("fold_scores"),
        F.avg("test_accuracy").alias("mean_test"), F.stddev_pop("test_accuracy").alias("std_test"),
        F.avg("train_accuracy").alias("mean_train"), F.stddev_pop("train_accuracy").alias("std_train"),
        F.avg("fit_seconds").alias("mean_fit_seconds"), F.avg("score_seconds").alias("mean_score_seconds"),
    )
    j = per.join(results.select("setting_id", "rank"), "setting_id").orderBy("rank", "setting_id").limit(top)
    return j.select("setting_id", "rank", "fold_scores", "mean_test", "std_test", "mean_train", "std_train", "mean_fit_seconds", "mean_score_seconds")


def best_setting(results: DataFrame, settings: Sequence[Setting]) -> Setting:
    row = results.orderBy("rank", "setting_id").first()
    return settings[row["setting_id"] - 1]


# Metrics --------------------------------------------------------------------

def _safe(num: Column, den: Column) -> Column:
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def per_class_counts(pred: DataFrame, by: str = "split", label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Per (split, class) over classes seen in labels or predictions: tp, support, predicted, rows."""
    conf = pred.groupBy(by, label, prediction).agg(F.count(F.lit(1)).alias("n"))
    as_label = conf.select(by, F.col(label).alias("cls"), "n", (F.col(label) == F.col(prediction)).alias("hit"), F.lit(True).alias("is_label"))
    as_pred = conf.select(by, F.col(prediction).alias("cls"), "n", F.lit(False).alias("hit"), F.lit(False).alias("is_label"))
    both = as_label.unionByName(as_pred)
    per = both.groupBy(by, "cls").agg(
        F.sum(F.when(F.col("hit"), F.col("n")).otherwise(0)).alias("tp"),
        F.sum(F.when(F.col("is_label"), F.col("n")).otherwise(0)).alias("support"),
        F.sum(F.when(~F.col("is_label"), F.col("n")).otherwise(0)).alias("predicted"),
    )
    rows = pred.groupBy(by).agg(F.count(F.lit(1)).alias("rows"))
    p = _safe(F.col("tp"), F.col("predicted"))
    r = _safe(F.col("tp"), F.col("support"))
    return per.join(rows, by).withColumns({"precision": p, "recall": r}).withColumn(
        "f1", _safe(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    )


def classification_metrics(pred: DataFrame, by: str = "split") -> DataFrame:
    per = per_class_counts(pred, by)
    return per.groupBy(by).agg(
        F.first("rows").alias("rows"),
        (F.sum("tp") / F.first("rows")).alias("accuracy"),
        F.avg("f1").alias("f1_macro"),
        _safe(F.sum(F.col("f1") * F.col("support")), F.sum("support")).alias("f1_weighted"),
        _safe(F.sum(F.col("precision") * F.col("support")), F.sum("support")).alias("precision_weighted"),
        _safe(F.sum(F.col("recall") * F.col("support")), F.sum("support")).alias("recall_weighted"),
    )


def regression_metrics(pred: DataFrame, by: str = "split", y: str = "score", p: str = "predicted_score") -> DataFrame:
    err = F.col(y) - F.col(p)
    return pred.groupBy(by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.when(F.var_pop(y) > 0, 1 - F.avg(err * err) / F.var_pop(y)).alias("r2"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
    )


def _weighted(c: str) -> Column:
    return _safe(F.sum(F.col(c) * F.col("support")), F.sum("support"))


def classification_report(pred: DataFrame) -> DataFrame:
    """Per-class rows named by category, then accuracy, macro avg and weighted avg (one split)."""
    one = pred.withColumn("__s", F.lit(1))
    per = per_class_counts(one, "__s")
    labels = F.create_map(*[x for c, n in sorted(CLASS_LABELS.items()) for x in (F.lit(c), F.lit(n))])
    classes = per.select(
        F.element_at(labels, F.col("cls")).alias("row_name"), "precision", "recall", "f1", F.col("support").cast("bigint"), F.col("cls").alias("__o")
    )
    acc = per.agg((F.sum("tp") / F.first("rows")).alias("f1"), F.first("rows").cast("bigint").alias("support")).select(
        F.lit("accuracy").alias("row_name"), F.lit(None).cast("double").alias("precision"), F.lit(None).cast("double").alias("recall"), "f1", "support", F.lit(10).alias("__o")
    )
    macro = per.agg(F.avg("precision").alias("precision"), F.avg("recall").alias("recall"), F.avg("f1").alias("f1"), F.sum("support").cast("bigint").alias("support")).select(
        F.lit("macro avg").alias("row_name"), "precision", "recall", "f1", "support", F.lit(11).alias("__o")
    )
    weighted = per.agg(_weighted("precision").alias("precision"), _weighted("recall").alias("recall"), _weighted("f1").alias("f1"), F.sum("support").cast("bigint").alias("support")).select(
        F.lit("weighted avg").alias("row_name"), "precision", "recall", "f1", "support", F.lit(12).alias("__o")
    )
    return classes.unionByName(acc).unionByName(macro).unionByName(weighted).orderBy("__o").drop("__o")


def confusion_matrix(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    spark = pred.sparkSession
    grid = spark.createDataFrame([(a, p) for a in range(NUM_CLASSES) for p in range(NUM_CLASSES)], "actual int, predicted int")
    counts = pred.groupBy(F.col(label).alias("actual"), F.col(prediction).alias("predicted")).agg(F.count(F.lit(1)).alias("rows"))
    j = grid.join(counts, ["actual", "predicted"], "left").withColumn("rows", F.coalesce("rows", F.lit(0)).cast("bigint"))
    tot = F.sum("rows").over(Window.partitionBy("actual"))
    return j.withColumn("row_share", _safe(F.col("rows").cast("double"), tot))
