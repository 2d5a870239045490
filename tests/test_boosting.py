"""Boosted trees: first gradients and splits by hand, both ways of growing, and explanation sweeps."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from wayfarer.operators import boosting, ml
from wayfarer.operators.boosting import (
    Bins,
    Ensemble,
    OpenRows,
    RowSplitter,
    Setting,
    best_splits,
    binned,
    find_bins,
    fit_group,
    fit_spread,
    gradients,
    node_sums,
    packed_matrix,
)


def numbers(n: int, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Made-up rows with four features and a target that is not linear in them."""
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 4))
    return x, np.sin(x[:, 0]) + x[:, 1] * x[:, 2] + 0.1 * x[:, 3]


def layout_of(x: np.ndarray) -> Bins:
    distinct = [np.unique(np.quantile(c, np.linspace(0, 1, 255), method="nearest")) for c in x.T]
    return Bins([(d[:-1] + d[1:]) / 2 for d in distinct])


def fitted(x: np.ndarray, y: np.ndarray, classes: int | None, setting: Setting) -> Ensemble:
    layout = layout_of(x)
    return fit_group(layout.place(x), y, np.zeros(len(y), bool), classes, setting, layout)


def test_first_gradients_of_the_shared_class_loss():
    first, second = gradients(np.log([[0.5, 0.25, 0.25]]), np.array([1.0]))
    assert np.allclose(first, [[0.5, -0.75, 0.25]], atol=1e-8)
    assert np.allclose(second, [[0.25, 0.1875, 0.1875]], atol=1e-8)


def test_one_split_by_hand():
    # Mean 4; the residuals -4, -4, 8 are best parted between 2 and 9.
    model = fitted(np.array([[1.0], [2.0], [9.0]]), np.array([0.0, 0.0, 12.0]), None, Setting(0.5, 1, 1, 1, 255))
    assert model.base[0] == 4.0 and model.threshold[0] == 5.5
    assert model.value.tolist() == [0.0, -2.0, 4.0] and model.cover.tolist() == [3.0, 2.0, 1.0]
    assert model.margins(np.array([[5.5], [5.6]]))[:, 0].tolist() == [2.0, 8.0]


def test_settings_bound_leaves_depth_and_edges():
    x, y = numbers(300)
    model = fitted(x, y, None, Setting(0.3, 5, 3, 20, 63))
    leaves = model.left < 0
    assert model.cover[leaves].min() >= 20
    assert max(np.bincount(model.tree[leaves])) <= 8
    full = layout_of(x)
    assert [int(full.usable(63)[full.feature == f].sum()) for f in range(4)] == [62] * 4


def test_classes_are_learned():
    x, y = numbers(600)
    label = np.digitize(y, [-0.5, 0.0, 0.5]).astype(float)
    model = fitted(x[:450], label[:450], 4, Setting(0.2, 60, 4, 5, 255))
    assert (model.margins(x[450:]).argmax(axis=1) == label[450:]).mean() > 0.6


def test_spread_rows_grow_the_same_trees(spark):
    x, y = numbers(400)
    label = np.digitize(y, [-0.5, 0.5]).astype(float)
    rows = [(*map(float, r), float(t), float(c), i % 10 == 0) for i, (r, t, c) in enumerate(zip(x, y, label))]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double, target double, label double, holdout boolean")
    bins = find_bins(df, ["a", "b", "c", "d"])
    for column, classes in (("target", None), ("label", 3)):
        table = binned(df, ["a", "b", "c", "d"], bins).withColumn("y", F.col(column)).repartition(3)
        local = table.select("bins", "y", "holdout").toPandas()
        setting = Setting(0.3, 2, 3, 5, 127)
        one = fit_group(packed_matrix(local["bins"]), local["y"].to_numpy(), local["holdout"].to_numpy(), classes, setting, bins)
        many = fit_spread(table, classes, setting, bins)
        assert len(one.nodes) > 4 and one.nodes.equals(many.nodes) and (one.base == many.base).all()


def test_spread_rows_may_lie_in_nodes_without_a_split(spark):
    # Made-up rows: after the first split one side is constant and the other can be split again.
    x = np.array([[0.0, 0.0]] * 10 + [[1.0, float(i % 2)] for i in range(20)])
    y = x[:, 0] * 5 + x[:, 0] * x[:, 1]
    df = spark.createDataFrame([(*map(float, r), float(t), False) for r, t in zip(x, y)], "a double, b double, y double, holdout boolean")
    bins = find_bins(df, ["a", "b"])
    local = binned(df, ["a", "b"], bins).toPandas()
    setting = Setting(0.5, 2, 4, 2, 255)
    one = fit_group(packed_matrix(local["bins"]), local["y"].to_numpy(), local["holdout"].to_numpy(), None, setting, bins)
    many = fit_spread(binned(df, ["a", "b"], bins), None, setting, bins)
    assert len(one.nodes) == 10 and one.nodes.equals(many.nodes)


def test_joined_columns_give_the_splits_of_single_features(monkeypatch):
    monkeypatch.setattr(boosting, "FEW_CELLS", 0)
    # Made-up districts: the last three features depend on the district alone.
    x, y = numbers(500)
    district = np.random.default_rng(5).integers(0, 12, size=500)
    x = np.column_stack([x, district % 3, district // 3, district]).astype(float)
    y = y + district % 4
    layout = layout_of(x)
    bins, setting = layout.place(x), Setting(0.3, 1, 3, 4, 255)
    splitter = RowSplitter(bins, setting, layout)
    assert [len(c.cells) for c in splitter.columns][-1] == 3 + 4 + 12 and splitter.columns[-1].size == 12
    g, h = gradients(np.zeros((500, 1)), y)
    slot = (x[:, 0] > 0).astype(int)
    rows = OpenRows(np.arange(500), np.arange(500), slot, g[:, 0], h[:, 0])
    found = splitter.splits(rows, 2, None)
    sums = node_sums(bins, slot[:, None], g, h, 2, layout).reshape(3, -1)
    at = np.flatnonzero(sums[2])
    wanted = best_splits(at, sums[:, at], layout, layout.usable(255), 4)
    assert (found.cell == wanted.cell).all() and (found.left == wanted.left).all() and (found.total == wanted.total).all()


def test_counts_and_sums_of_one_pass_are_exact(monkeypatch):
    x, y = numbers(9_000)
    layout = layout_of(x)
    bins, setting = layout.place(x), Setting(0.3, 1, 3, 4, 255)
    g, h = gradients(np.zeros((9_000, 3)), np.digitize(y, [-0.5, 0.5]).astype(float))
    rows = OpenRows(np.arange(9_000), np.arange(9_000), (x[:, 0] > 1).astype(int), g[:, 0], h[:, 0])
    splitter = RowSplitter(bins, setting, layout)
    counted = list(splitter._sums(rows, 2))
    monkeypatch.setattr(boosting, "COUNTED_ROWS", 0)
    assert all((a == b).all() for a, b in zip(counted, splitter._sums(rows, 2), strict=True))
    assert all(sums[2].sum() == 9_000 and sums[1].sum() == h[:, 0].sum() for sums in counted)


def test_outputs_of_a_fit_are_those_of_its_model():
    x, y = numbers(600)
    layout, holdout = layout_of(x), np.arange(600) % 10 == 0
    label = np.digitize(y, [-0.5, 0.5]).astype(float)
    model, outputs = boosting.fit_and_outputs(layout.place(x), label, holdout, 3, Setting(0.3, 200, 4, 3, 127), layout)
    assert len(model.root) < 600, "growth should have ended early"
    assert (outputs == model.margins(x)).all()


def test_large_and_small_tables_grow_the_same_trees(monkeypatch):
    x, y = numbers(600)
    x = np.column_stack([x, np.arange(600) % 5, np.arange(600) % 5 // 2])
    label = np.digitize(y, [-0.5, 0.5]).astype(float)
    for target, classes in ((y, None), (label, 3)):
        at_once = fitted(x, target, classes, Setting(0.3, 6, 7, 3, 127))
        with monkeypatch.context() as changed:
            changed.setattr(boosting, "FEW_CELLS", 0)
            by_column = fitted(x, target, classes, Setting(0.3, 6, 7, 3, 127))
        assert len(at_once.nodes) > 100 and at_once.nodes.equals(by_column.nodes)


def test_every_fit_of_a_search_is_a_task_of_its_own(spark):
    rows = [(f"d{i}", "x", float(i % 10), i % 10 // 3, i % 3) for i in range(90)]
    data = spark.createDataFrame(rows, "destination string, district string, a double, experience_class int, fold int")
    settings = [Setting(rate, 5, 3, 2, 255) for rate in (0.3, 0.1, 0.2)]
    spark.sparkContext.setJobGroup("search", "search")
    try:
        got = [(r["setting_id"], r["fold"]) for r in ml.cross_fold_scores(data.drop("fold"), data, ["a"], settings, 3).collect()]
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert sorted(got) == [(s, f) for s in (1, 2, 3) for f in range(3)]
    status = spark.sparkContext.statusTracker()
    stages = [status.getStageInfo(s) for j in status.getJobIdsForGroup("search") for s in status.getJobInfo(j).stageIds]
    assert 9 in [s.numTasks for s in stages if s]
