"""Gradient-boosted trees on binned features, for classes and for numbers.

A classifier grows one tree per class and round on a shared softmax loss; a
regressor grows one tree per round on squared error.  Trees grow level by level
from sums of gradients per (open node, feature, bin).

* Features are binned once per table.  A setting with fewer bins searches only a
  subset of the bin edges.
* ``fit_group`` grows a whole model inside one task and serves tables of up to
  ``TASK_ROWS`` rows, where many settings and folds are fitted side by side.
  ``fit_spread`` serves larger tables: the rows stay where they are, each level is
  one Spark aggregation, and only the chosen splits reach the driver.
* Gradients and leaf values are rounded to multiples of a power of two, so their
  sums are exact.  Both ways therefore grow the same trees, whatever the order or
  the partitioning of the rows.
* A tenth of the rows is held back.  Growth ends after ``PATIENCE`` rounds without
  a lower loss on them, and the rounds after the best one are dropped.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TASK_ROWS = 600_000
MAX_BINS = 255
PATIENCE = 10
MIN_HESSIAN = 1e-3
GRADIENT_UNIT = 2.0**-28
LEAF_UNIT = 2.0**-36
# Open nodes whose sums are held by a task at the same time.
NODES_PER_PASS = 256
# Combinations of bins up to which features are summed together.
JOINED_CODES = 64
# Values up to which all features are searched at once.
FEW_CELLS = 50_000
# Sums of a level that are kept for the next one, at most.
KEPT_CELLS = 4_000_000
# A row's part in a sum of second derivatives that also counts rows. Up to ``COUNTED_ROWS`` rows, such a sum
# is exact: 25 bits before the point, and 28 after it as in ``GRADIENT_UNIT``.
COUNT_UNIT = 8192.0
COUNTED_ROWS = 4000
ROUNDS_PER_CHECKPOINT = 20
BLOCK_TYPES = {"y": "float64", "holdout": "bool", "fold": "int32"}
NODE_SCHEMA = "node int, tree int, output int, feature int, threshold double, left int, value double, cover double"


@dataclass(frozen=True)
class Setting:
    learning_rate: float
    max_iter: int
    max_depth: int
    min_leaf: int
    max_bins: int

    def as_dict(self) -> dict:
        return dict(self.__dict__)


def _rounded(values: np.ndarray, unit: float) -> np.ndarray:
    return np.round(values / unit) * unit


# Binning --------------------------------------------------------------------


@dataclass
class Bins:
    """Edges between the bins of every feature.  A value is left of an edge when it does not exceed it."""

    edges: list[np.ndarray]

    def __post_init__(self) -> None:
        sizes = np.array([len(e) + 1 for e in self.edges])
        self.start = np.concatenate([[0], np.cumsum(sizes)])
        self.feature = np.repeat(np.arange(len(self.edges)), sizes)
        self.varying = np.flatnonzero(sizes > 1)

    def place(self, x: np.ndarray) -> np.ndarray:
        """Bin of every value (rows x features)."""
        cols = [np.searchsorted(e, x[:, i], side="left") for i, e in enumerate(self.edges)]
        return np.column_stack(cols).astype(np.uint8) if cols else np.zeros((len(x), 0), np.uint8)

    def representatives(self, bins: np.ndarray) -> np.ndarray:
        """A value inside each bin, which every tree sends the same way as the original value."""
        cols = [np.append(e, np.inf)[bins[:, i]] for i, e in enumerate(self.edges)]
        return np.column_stack(cols) if cols else np.zeros((len(bins), 0))

    def usable(self, max_bins: int) -> np.ndarray:
        """For every cell (feature and bin), whether a setting may split after it."""
        parts = []
        for e in self.edges:
            size = len(e) + 1
            step = np.arange(size) * min(max_bins, size) // size
            parts.append(np.append(step[1:] != step[:-1], False))
        return np.concatenate(parts)


def feature_values(df: DataFrame, features: Sequence[str]) -> list:
    """The model inputs in order; absent features and missing values count as 0.0."""
    return [F.coalesce(F.col(f).cast("double"), F.lit(0.0)) if f in df.columns else F.lit(0.0) for f in features]


def find_bins(df: DataFrame, features: Sequence[str]) -> Bins:
    """Edges halfway between neighbouring quantiles, in one aggregation for all features."""
    points = F.array(*[F.lit(i / (MAX_BINS - 1)) for i in range(MAX_BINS)])
    row = df.agg(*[F.percentile_approx(c, points, 10_000).alias(f"q{i}") for i, c in enumerate(feature_values(df, features))]).first()
    edges = []
    for quantiles in row:
        distinct = np.unique(np.array(quantiles or [0.0]))
        edges.append((distinct[:-1] + distinct[1:]) / 2)
    return Bins(edges)


def binned(df: DataFrame, features: Sequence[str], bins: Bins) -> DataFrame:
    """Replaces the features by ``bins``, one byte per feature."""

    @F.pandas_udf("binary")
    def pack(x: pd.Series) -> pd.Series:
        return pd.Series([r.tobytes() for r in bins.place(np.stack(x.to_numpy()))] if len(x) else [], dtype=object)

    return df.withColumn("bins", pack(F.array(*feature_values(df, features))))


def packed_matrix(packed: Sequence[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(packed), np.uint8).reshape(len(packed), -1)


def blocks(rows: DataFrame) -> DataFrame:
    """Packs ``bins``, ``y``, ``holdout`` and ``fold`` of some thousand rows into one, so that copies for
    many fits cost little."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                numbers = {c: batch.column(c).to_numpy(zero_copy_only=False).astype(t).tobytes() for c, t in BLOCK_TYPES.items()}
                yield pa.RecordBatch.from_pydict({"bins": [b"".join(batch.column("bins").to_pylist())]} | {c: [v] for c, v in numbers.items()})

    return rows.select("bins", *BLOCK_TYPES).mapInArrow(pack, "bins binary, " + ", ".join(f"{c} binary" for c in BLOCK_TYPES))


def unpacked(packed: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bins, label, held-back flag and fold of the rows in some blocks."""
    numbers = [np.frombuffer(b"".join(packed[c]), t) for c, t in BLOCK_TYPES.items()]
    return np.frombuffer(b"".join(packed["bins"]), np.uint8).reshape(len(numbers[0]), -1), *numbers


# Losses ---------------------------------------------------------------------


def softmax(margin: np.ndarray) -> np.ndarray:
    e = np.exp(margin - margin.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def gradients(margin: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and second derivative of the loss by each output."""
    if margin.shape[1] == 1:
        return _rounded(margin - y[:, None], GRADIENT_UNIT), np.ones_like(margin)
    p = softmax(margin)
    first = p - (y[:, None] == np.arange(margin.shape[1]))
    return _rounded(first, GRADIENT_UNIT), _rounded(p * (1 - p), GRADIENT_UNIT)


def losses(margin: np.ndarray, y: np.ndarray) -> np.ndarray:
    if margin.shape[1] == 1:
        return (margin[:, 0] - y) ** 2
    return -np.log(np.maximum(softmax(margin)[np.arange(len(y)), y.astype(int)], 1e-300))


def first_margin(total: float, per_class: Sequence[float] | None, y_sum: float) -> np.ndarray:
    """The best constant: log class shares, or the mean."""
    if per_class is None:
        return _rounded(np.array([y_sum / max(total, 1)]), LEAF_UNIT)
    share = (np.asarray(per_class, float) + 1e-3) / (total + 1e-3 * len(per_class))
    return _rounded(np.log(share), LEAF_UNIT)


# Growing --------------------------------------------------------------------


@dataclass
class Splits:
    """Best split of each open node that has one, with the sums of its left side and of the whole."""

    slot: np.ndarray
    cell: np.ndarray
    left: np.ndarray
    total: np.ndarray


def node_sums(bins: np.ndarray, slot: np.ndarray, g: np.ndarray, h: np.ndarray, slots: int, layout: Bins) -> np.ndarray:
    """Sums of gradient, second derivative and rows per (open node, cell)."""
    row, output = np.nonzero(slot >= 0)
    width = len(layout.feature)
    cells = bins[:, layout.varying].astype(np.int64) + layout.start[layout.varying]
    at = (slot[row, output][:, None] * width + cells[row]).ravel()
    reps = len(layout.varying)
    size = slots * width
    return np.stack([
        np.bincount(at, np.repeat(g[row, output], reps), size),
        np.bincount(at, np.repeat(h[row, output], reps), size),
        np.bincount(at, minlength=size).astype(float),
    ])


def best_splits(at: np.ndarray, sums: np.ndarray, layout: Bins, usable: np.ndarray, min_leaf: int) -> Splits:
    """Picks the split with the largest drop in loss for each open node.

    ``at`` numbers the occupied (node, cell) pairs in ascending order and ``sums`` (3 x pairs) holds
    their sums.  Ties go to the first feature and bin.
    """
    width = len(layout.feature)
    slot, cell = at // width, at % width
    part = slot * len(layout.edges) + layout.feature[cell]
    first = np.flatnonzero(np.append(True, part[1:] != part[:-1])) if len(at) else np.zeros(0, int)
    length = np.diff(np.append(first, len(at)))
    running = np.cumsum(sums, axis=1)
    before = running[:, first] - sums[:, first]
    left = running - np.repeat(before, length, axis=1)
    total = np.repeat(left[:, first + length - 1], length, axis=1)
    right = total - left
    ok = usable[cell] & (np.minimum(left[2], right[2]) >= min_leaf) & (np.minimum(left[1], right[1]) >= MIN_HESSIAN)
    keep = np.flatnonzero(ok)
    left, total, right = left[:, keep], total[:, keep], right[:, keep]
    gain = left[0] ** 2 / left[1] + right[0] ** 2 / right[1] - total[0] ** 2 / total[1]
    order = np.lexsort((at[keep], -gain, slot[keep]))
    lead = order[np.flatnonzero(np.append(True, np.diff(slot[keep][order]) > 0))] if len(order) else order
    lead = lead[gain[lead] > 1e-12]
    return Splits(slot[keep][lead], cell[keep][lead], left[:, lead], total[:, lead])


@dataclass
class Column:
    """Features that are summed together: ``codes`` numbers the combinations of their bins in the rows.

    ``cells`` are the cells of its features, and ``feature`` counts the features along them.  For joined
    features, ``order`` lists the combinations cell by cell, and each cell begins at ``first``.  ``most`` is
    the number of rows with the commonest combination."""

    codes: np.ndarray
    size: int
    cells: np.ndarray
    feature: np.ndarray
    order: np.ndarray | None = None
    first: np.ndarray | None = None

    def __post_init__(self) -> None:
        self.most = int(np.bincount(self.codes, minlength=1).max())

    def by_cell(self, sums: np.ndarray) -> np.ndarray:
        """Sums per cell from sums per combination."""
        return sums if self.order is None else np.add.reduceat(sums[..., self.order], self.first, axis=-1)


def joined_columns(bins: np.ndarray, layout: Bins) -> list[Column]:
    """Joins neighbouring features while their bins occur in few combinations.

    Figures of a district, for example, come in as many combinations as there are districts.  Nothing
    is lost, as the sums of each feature follow from those of the combinations."""
    groups: list[tuple[list[int], np.ndarray, np.ndarray]] = []
    for f in layout.varying:
        own = bins[:, f]
        if len(layout.edges[f]) < JOINED_CODES and groups:
            features, codes, seen = groups[-1]
            key = codes.astype(np.int64) * 256 + own
            found = np.flatnonzero(np.bincount(key, minlength=1))
            if len(found) <= JOINED_CODES:
                number = np.zeros(int(found[-1]) + 1 if len(found) else 1, np.uint8)
                number[found] = np.arange(len(found))
                groups[-1] = ([*features, f], number[key], np.column_stack([seen[found // 256], found % 256]))
                continue
        groups.append(([f], np.ascontiguousarray(own), np.arange(len(layout.edges[f]) + 1)[:, None]))
    out = []
    for features, codes, seen in groups:
        if len(features) == 1:
            out.append(Column(codes, len(seen), layout.start[features[0]] + seen[:, 0], np.zeros(len(seen), int)))
            continue
        order = np.argsort(seen, axis=0, kind="stable").T.ravel()
        cells = np.sort(layout.start[features] + seen, axis=0).T.ravel()
        first = np.flatnonzero(np.append(True, np.diff(cells) > 0))
        out.append(Column(codes, len(seen), cells[first], first // len(seen), order, first))
    return out


@dataclass
class OpenRows:
    """Rows in open nodes, once per tree: their place among all (output, row) pairs, the number of the node
    and the gradients."""

    place: np.ndarray
    row: np.ndarray
    slot: np.ndarray
    g: np.ndarray
    h: np.ndarray

    def where(self, wanted: np.ndarray) -> OpenRows:
        at = np.flatnonzero(wanted)
        if len(at) == len(wanted):
            return replace(self)
        return OpenRows(*[getattr(self, f).take(at) for f in ("place", "row", "slot", "g", "h")])


class RowSplitter:
    """Finds the splits of open nodes over rows held in memory, one column at a time.

    Gives the same splits as ``node_sums`` and ``best_splits``.  Of two sibling nodes only the smaller one is
    summed; the sums of the other one are what is left of their parent's."""

    def __init__(self, bins: np.ndarray, setting: Setting, layout: Bins):
        self.layout, self.min_leaf = layout, setting.min_leaf
        self.bins = np.ascontiguousarray(bins.T)
        self.usable = layout.usable(setting.max_bins)
        self.columns = joined_columns(bins, layout)
        self.width = sum(c.size for c in self.columns)
        self.kept: list[np.ndarray] | None = None

    def _sums(self, rows: OpenRows, slots: int) -> Iterator[np.ndarray]:
        """Sums per open node and combination, column by column.

        Both derivatives are added in one pass, as the parts of a complex number. Where few enough rows
        meet in a sum, the same pass counts them."""
        largest = int(np.bincount(rows.slot, minlength=1).max())
        plain, counting = rows.g + 1j * rows.h, rows.g + 1j * (rows.h + COUNT_UNIT)
        for column in self.columns:
            key, size = rows.slot * column.size + column.codes.take(rows.row), slots * column.size
            counted = min(largest, column.most) <= COUNTED_ROWS
            both = np.zeros(size, complex)
            np.add.at(both, key, counting if counted else plain)
            n = np.floor(both.imag / COUNT_UNIT) if counted else np.bincount(key, minlength=size)
            h = both.imag - n * COUNT_UNIT if counted else both.imag
            yield np.stack([both.real, h, n]).reshape(3, slots, column.size)

    def splits(self, rows: OpenRows, slots: int, smaller: tuple[OpenRows, np.ndarray, np.ndarray, np.ndarray] | None) -> Splits:
        """Best split of each open node.

        ``smaller`` has the rows of the smaller child of each split parent, numbered by parent, the
        parents' former numbers, and for each open node its parent and whether it is the smaller child.
        Few rows are summed for all features at once."""
        if len(rows.row) * len(self.layout.varying) <= FEW_CELLS:
            self.kept = None
            return self._splits_at_once(rows, slots)
        total = np.stack([np.bincount(rows.slot, rows.g, slots), np.bincount(rows.slot, rows.h, slots), np.bincount(rows.slot, minlength=slots)])
        best, cell, left = np.full(slots, 1e-12), np.full(slots, -1), np.zeros((3, slots))
        keep = slots * self.width <= min(KEPT_CELLS, len(rows.row) * len(self.columns))
        before, self.kept = self.kept, [] if keep else None
        whole = before is None or smaller is None
        for i, (column, sums) in enumerate(zip(self.columns, self._sums(rows, slots) if whole else self._sums(smaller[0], len(smaller[1])))):
            if not whole:
                _, former, parent, small = smaller
                sums = sums[:, parent]
                large = np.flatnonzero(~small)
                sums[:, large] = before[i][:, former[parent[large]]] - sums[:, large]
            if self.kept is not None:
                self.kept.append(sums)
            self._search(column, column.by_cell(sums), total, best, cell, left)
        found = np.flatnonzero(cell >= 0)
        return Splits(found, cell[found], left[:, found], total[:, found])

    def _splits_at_once(self, rows: OpenRows, slots: int) -> Splits:
        varying, width = self.layout.varying, len(self.layout.feature)
        key = (self.bins[varying[:, None], rows.row] + self.layout.start[varying, None] + rows.slot * width).ravel()
        n = np.bincount(key, minlength=slots * width)
        at = np.flatnonzero(n)
        g, h = (np.bincount(key, np.tile(w, len(varying)), slots * width)[at] for w in (rows.g, rows.h))
        return best_splits(at, np.stack([g, h, n[at]]), self.layout, self.usable, self.min_leaf)

    def _search(self, column: Column, sums: np.ndarray, total: np.ndarray, best: np.ndarray, cell: np.ndarray, left: np.ndarray) -> None:
        """Puts the splits of a column that beat the best ones so far in their place."""
        many, width = int(column.feature[-1]) + 1, len(column.cells)
        totals = np.repeat(total, many, axis=1)
        before = np.cumsum(totals, axis=1) - totals
        g, h, n = sums.reshape(3, -1)
        at = np.flatnonzero(n)
        node = at // width
        on = at - node * width
        part = node if many == 1 else node * many + column.feature[on]
        count = np.cumsum(n[at]) - before[2][part]
        keep = np.flatnonzero((np.minimum(count, totals[2][part] - count) >= self.min_leaf) & self.usable[column.cells][on])
        part, node, on, count = part[keep], node[keep], column.cells[on[keep]], count[keep]
        g0 = np.cumsum(g[at])[keep] - before[0][part]
        h0 = np.cumsum(h[at])[keep] - before[1][part]
        g1, h1 = total[0][node] - g0, total[1][node] - h0
        with np.errstate(divide="ignore", invalid="ignore"):
            gain = g0**2 / h0 + g1**2 / h1 - (total[0] ** 2 / total[1])[node]
        better = (gain > best[node]) | ((gain == best[node]) & (on < cell[node]))
        lead = np.flatnonzero(better & (np.minimum(h0, h1) >= MIN_HESSIAN))
        lead = lead[np.lexsort((on[lead], -gain[lead], node[lead]))]
        lead = lead[np.append(True, np.diff(node[lead]) > 0)] if len(lead) else lead
        won = node[lead]
        best[won], cell[won] = gain[lead], on[lead]
        left[:, won] = g0[lead], h0[lead], count[lead]


class Round:
    """The trees of one boosting round while they grow, one per output."""

    def __init__(self, outputs: int, setting: Setting, layout: Bins):
        self.setting, self.layout = setting, layout
        self.output = np.arange(outputs)
        self.feature = np.full(outputs, -1)
        self.cut = np.zeros(outputs, int)
        self.left = np.full(outputs, -1)
        self.value, self.cover = np.zeros(outputs), np.zeros(outputs)
        self.open = np.arange(outputs)
        self.depth = 0

    def step(self, bins: np.ndarray, node: np.ndarray) -> np.ndarray:
        """Moves rows one level down."""
        right = np.take_along_axis(bins, np.maximum(self.feature[node], 0), axis=1) > self.cut[node]
        return np.where(self.left[node] >= 0, self.left[node] + right, node)

    def leaves(self, bins: np.ndarray) -> np.ndarray:
        node = np.tile(np.arange(int(self.output.max()) + 1), (len(bins), 1))
        for _ in range(self.depth):
            node = self.step(bins, node)
        return node

    def _leaf_value(self, sums: np.ndarray) -> np.ndarray:
        return _rounded(-self.setting.learning_rate * sums[0] / np.maximum(sums[1], MIN_HESSIAN), LEAF_UNIT)

    def split(self, found: Splits) -> None:
        """Splits open nodes; their children are open where they can still be divided."""
        node = self.open[found.slot]
        child = len(self.left) + 2 * np.arange(len(node))
        feature = self.layout.feature[found.cell]
        self.feature[node], self.left[node] = feature, child
        self.cut[node] = found.cell - self.layout.start[feature]
        self.cover[node] = found.total[2]
        sums = np.stack([found.left, found.total - found.left], axis=2).reshape(3, -1)
        new = sums.shape[1]
        self.output = np.append(self.output, np.repeat(self.output[node], 2))
        self.feature = np.append(self.feature, np.full(new, -1))
        self.cut = np.append(self.cut, np.zeros(new, int))
        self.left = np.append(self.left, np.full(new, -1))
        self.value = np.append(self.value, self._leaf_value(sums))
        self.cover = np.append(self.cover, sums[2])
        self.depth += 1
        divisible = sums[2] >= 2 * self.setting.min_leaf
        self.open = (len(self.left) - new + np.arange(new))[divisible if self.depth < self.setting.max_depth else np.zeros(new, bool)]


@dataclass
class Ensemble:
    """A fitted model.  Nodes lie in flat arrays, the right child follows the left one, and node
    values include the learning rate."""

    base: np.ndarray
    nodes: pd.DataFrame

    def __post_init__(self) -> None:
        n = self.nodes
        self.feature, self.left = n["feature"].to_numpy(), n["left"].to_numpy()
        self.threshold, self.value, self.cover = (n[c].to_numpy() for c in ("threshold", "value", "cover"))
        tree = n["tree"].to_numpy()
        self.root = np.flatnonzero(np.append(True, tree[1:] != tree[:-1])) if len(n) else np.zeros(0, int)
        self.tree = np.cumsum(np.isin(np.arange(len(n)), self.root)) - 1
        self.output = n["output"].to_numpy()[self.root]

    def trees_with(self, feature: int) -> np.ndarray:
        """Trees that split on a feature."""
        return np.unique(self.tree[self.feature == feature])

    def leaf_values(self, x: np.ndarray, trees: np.ndarray | None = None) -> np.ndarray:
        """Value that each tree, or each of the given trees, gives each row (rows x trees)."""
        node = np.tile(self.root if trees is None else self.root[trees], (len(x), 1))
        while node.shape[1]:
            inner = self.left[node] >= 0
            if not inner.any():
                break
            right = np.take_along_axis(x, np.maximum(self.feature[node], 0), axis=1) > self.threshold[node]
            node = np.where(inner, self.left[node] + right, node)
        return self.value[node]

    def margins(self, x: np.ndarray) -> np.ndarray:
        """Raw outputs (rows x outputs)."""
        out = np.tile(self.base, (len(x), 1))
        for at in range(0, len(x), 512):
            values = self.leaf_values(x[at : at + 512])
            for k in range(len(self.base)):
                out[at : at + 512, k] += values[:, self.output == k].sum(axis=1)
        return out


def _ensemble(base: np.ndarray, rounds: Sequence[Round], layout: Bins) -> Ensemble:
    """Joins the trees of all rounds, each tree's nodes together and root first."""
    parts, offset, tree = [], 0, 0
    for r in rounds:
        for k in range(len(base)):
            own = np.flatnonzero(r.output == k)
            place = np.full(len(r.output), -1)
            place[own] = offset + np.arange(len(own))
            inner = r.left[own] >= 0
            feature = np.where(inner, r.feature[own], -1)
            cut = [layout.edges[f][c] if f >= 0 else 0.0 for f, c in zip(feature, r.cut[own])]
            left = np.where(inner, place[np.maximum(r.left[own], 0)], -1)
            parts.append(pd.DataFrame({
                "node": place[own], "tree": tree, "output": k, "feature": feature, "threshold": cut,
                "left": left, "value": r.value[own], "cover": r.cover[own],
            }))
            offset, tree = offset + len(own), tree + 1
    columns = [c.split()[0] for c in NODE_SCHEMA.split(", ")]
    kinds = {"feature": "int64", "left": "int64", "output": "int64", "tree": "int64", "node": "int64", "threshold": "float64", "value": "float64", "cover": "float64"}
    nodes = pd.concat(parts, ignore_index=True) if parts else pd.DataFrame(columns=columns)
    return Ensemble(base, nodes.astype(kinds))


class _Stopper:
    """Counts rounds without a lower loss on the rows held back."""

    def __init__(self) -> None:
        self.best, self.rounds = np.inf, 0

    def done(self, loss: float | None, rounds: int) -> bool:
        if loss is None or loss < self.best - 1e-7:
            self.best, self.rounds = (self.best if loss is None else loss), rounds
        return rounds - self.rounds >= PATIENCE


def fit_group(bins: np.ndarray, y: np.ndarray, holdout: np.ndarray, classes: int | None, setting: Setting, layout: Bins) -> Ensemble:
    """Fits one model to rows held in memory.  ``classes`` is None for a regressor."""
    return fit_and_outputs(bins, y, holdout, classes, setting, layout)[0]


def fit_and_outputs(
    bins: np.ndarray, y: np.ndarray, holdout: np.ndarray, classes: int | None, setting: Setting, layout: Bins
) -> tuple[Ensemble, np.ndarray]:
    """The model of ``fit_group``, and its raw outputs for the same rows (rows x outputs)."""
    train = np.flatnonzero(~holdout)
    held = np.flatnonzero(holdout)
    y, y_held, bins_held = y[train], y[held], bins[held]
    counts = None if classes is None else np.bincount(y.astype(int), minlength=classes)
    base = first_margin(len(train), counts, float(_rounded(y, GRADIENT_UNIT).sum()))
    margin, margin_held = np.tile(base, (len(train), 1)), np.tile(base, (len(held), 1))
    splitter = RowSplitter(bins[train], setting, layout)
    rounds: list[Round] = []
    stop = _Stopper()
    stop.done(float(losses(margin_held, y_held).mean()) if len(held) else None, 0)
    outputs = np.tile(base, (len(holdout), 1))
    while len(rounds) < setting.max_iter:
        grown, node = _grow(splitter, *gradients(margin, y), setting)
        if not grown.depth:
            break
        rounds.append(grown)
        margin += grown.value[node]
        if len(held):
            margin_held += grown.value[grown.leaves(bins_held)]
        if stop.done(float(losses(margin_held, y_held).mean()) if len(held) else None, len(rounds)):
            break
        if stop.rounds == len(rounds):
            outputs[train], outputs[held] = margin, margin_held
    return _ensemble(base, rounds[: stop.rounds], layout), outputs


def _grow(splitter: RowSplitter, g: np.ndarray, h: np.ndarray, setting: Setting) -> tuple[Round, np.ndarray]:
    """The trees of one round, and the leaf of every row in each of them (rows x outputs).

    Only rows in open nodes are looked at again on the next level."""
    count, outputs = g.shape
    grown = Round(outputs, setting, splitter.layout)
    node = np.repeat(np.arange(outputs), count)
    rows = OpenRows(np.arange(count * outputs), np.tile(np.arange(count), outputs), node, g.T.ravel(), h.T.ravel())
    smaller = None
    node, bins = node.copy(), splitter.bins.ravel()
    while len(grown.open):
        found = splitter.splits(rows, len(grown.open), smaller)
        if not len(found.slot):
            break
        parent = grown.open
        grown.split(found)
        rows = rows.where((grown.left[parent] >= 0).take(rows.slot))
        own = grown.feature[parent].take(rows.slot) * count + rows.row
        at = grown.left[parent].take(rows.slot) + (bins.take(own) > grown.cut[parent].take(rows.slot))
        node[rows.place] = at
        first = len(grown.left) - 2 * len(found.slot)
        pair, right = (grown.open - first) // 2, (grown.open - first) % 2
        small_right = 2 * (found.total[2] - found.left[2]) < found.total[2]
        wanted = np.zeros(2 * len(found.slot), bool)
        wanted[2 * pair + small_right[pair]] = True
        few = replace(rows, slot=(at - first) // 2).where(wanted.take(at - first))
        smaller = few, found.slot, pair, right == small_right[pair]
        slot_of = np.full(2 * len(found.slot), -1)
        slot_of[grown.open - first] = np.arange(len(grown.open))
        rows.slot = slot_of.take(at - first)
        rows = rows.where(rows.slot >= 0)
    splitter.kept = None
    return grown, node.reshape(outputs, count).T


# Growing over spread rows -----------------------------------------------------


def _with_rounds(batch: pa.RecordBatch, pending: Sequence[Round]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bins, label, held-back flag and margin of a batch, with the latest rounds applied."""
    bins = packed_matrix(batch.column("bins").to_pylist())
    y = batch.column("y").to_numpy(zero_copy_only=False)
    holdout = batch.column("holdout").to_numpy(zero_copy_only=False).astype(bool)
    margin = np.array(batch.column("margin").to_pylist(), float)
    for r in pending:
        margin += r.value[r.leaves(bins)]
    return bins, y, holdout, margin


def _level_splits(rows: DataFrame, pending: Sequence[Round], grown: Round, nodes: np.ndarray, usable: np.ndarray) -> Splits:
    """Best splits of some open nodes from one aggregation over all rows."""
    layout, setting = grown.layout, grown.setting
    width = len(layout.feature)

    def partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slot_of = np.full(len(grown.left), -1)
        slot_of[nodes] = np.arange(len(nodes))
        sums = np.zeros((3, len(nodes) * width))
        for batch in batches:
            if not batch.num_rows:
                continue
            bins, y, holdout, margin = _with_rounds(batch, pending)
            bins, y, margin = bins[~holdout], y[~holdout], margin[~holdout]
            g, h = gradients(margin, y)
            sums += node_sums(bins, slot_of[grown.leaves(bins)], g, h, len(nodes), layout)
        at = np.flatnonzero(sums[2])
        yield pa.RecordBatch.from_pydict({"slot": at // width, "at": at, "g": sums[0, at], "h": sums[1, at], "n": sums[2, at]})

    def pick(sums: pd.DataFrame) -> pd.DataFrame:
        sums = sums.sort_values("at")
        found = best_splits(sums["at"].to_numpy(), sums[["g", "h", "n"]].to_numpy().T, layout, usable, setting.min_leaf)
        # Typed as objects, as a node without a split leaves the lists empty.
        sides = {name: pd.Series(list(values.T), dtype=object) for name, values in (("left", found.left), ("total", found.total))}
        return pd.DataFrame({"slot": found.slot, "cell": found.cell, **sides})

    sums = rows.mapInArrow(partial_sums, "slot long, at long, g double, h double, n double")
    sums = sums.groupBy("slot", "at").agg(F.sum("g").alias("g"), F.sum("h").alias("h"), F.sum("n").alias("n"))
    found = sums.groupBy("slot").applyInPandas(pick, "slot long, cell long, left array<double>, total array<double>")
    got = sorted(found.collect(), key=lambda r: r["slot"])
    return Splits(
        np.array([r["slot"] for r in got], int), np.array([r["cell"] for r in got], int),
        np.array([r["left"] for r in got], float).reshape(-1, 3).T, np.array([r["total"] for r in got], float).reshape(-1, 3).T,
    )


def _applied(rows: DataFrame, pending: Sequence[Round]) -> DataFrame:
    """Rows with the latest rounds added to their margins, cut off from their lineage."""
    pending = list(pending)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                margin = _with_rounds(batch, pending)[3]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("bins"), batch.column("y"), batch.column("holdout"), pa.array(margin.tolist(), pa.list_(pa.float64()))],
                    ["bins", "y", "holdout", "margin"],
                )

    return rows.mapInArrow(add, "bins binary, y double, holdout boolean, margin array<double>").checkpoint()


def _held_loss(rows: DataFrame, pending: Sequence[Round]) -> float | None:
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                _, y, _, margin = _with_rounds(batch, pending)
                yield pa.RecordBatch.from_pydict({"loss": losses(margin, y)})

    return rows.where("holdout").mapInArrow(partial, "loss double").agg(F.avg("loss")).first()[0]


def fit_spread(rows: DataFrame, classes: int | None, setting: Setting, layout: Bins) -> Ensemble:
    """Fits one model to a table with ``bins``, ``y`` and ``holdout`` of any size.

    Each tree level is one aggregation.  The margins of the rows are stored every
    ``ROUNDS_PER_CHECKPOINT`` rounds; rounds since then travel with the tasks.
    """
    known = rows.where("not holdout").agg(
        F.count(F.lit(1)), F.sum(F.rint(F.col("y") / GRADIENT_UNIT) * GRADIENT_UNIT), *[F.count_if(F.col("y") == c) for c in range(classes or 0)]
    ).first()
    base = first_margin(known[0], None if classes is None else known[2:], known[1] or 0.0)
    state = _applied(rows.select("bins", "y", "holdout", F.array(*[F.lit(float(b)) for b in base]).alias("margin")), [])
    usable = layout.usable(setting.max_bins)
    rounds: list[Round] = []
    pending: list[Round] = []
    stop = _Stopper()
    stop.done(_held_loss(state, []), 0)
    while len(rounds) < setting.max_iter:
        grown = Round(len(base), setting, layout)
        while len(grown.open):
            parts = []
            for at in range(0, len(grown.open), NODES_PER_PASS):
                part = _level_splits(state, pending, grown, grown.open[at : at + NODES_PER_PASS], usable)
                part.slot = part.slot + at
                parts.append(part)
            found = Splits(*[np.concatenate([getattr(p, f) for p in parts], axis=-1) for f in ("slot", "cell", "left", "total")])
            if not len(found.slot):
                break
            grown.split(found)
        if not grown.depth:
            break
        rounds.append(grown)
        pending.append(grown)
        if len(pending) == ROUNDS_PER_CHECKPOINT:
            state, pending = _applied(state, pending), []
        if stop.done(_held_loss(state, pending), len(rounds)):
            break
    return _ensemble(base, rounds[: stop.rounds], layout)
