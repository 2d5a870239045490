"""A small gradient-boosted tree classifier for features in a few integer bins."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    """Complete trees of one depth: node ``i`` splits ``feature[i]`` at ``<= cut[i]`` into ``2i+1`` and ``2i+2``."""

    base: float
    features: np.ndarray  # trees x inner nodes
    cuts: np.ndarray
    leaves: np.ndarray  # trees x leaves

    def log_odds(self, bins: np.ndarray) -> np.ndarray:
        """Log odds of label 1 for each row of binned features."""
        rows = np.arange(len(bins))
        out = np.full(len(bins), self.base)
        for features, cuts, leaves in zip(self.features, self.cuts, self.leaves):
            node = np.zeros(len(bins), np.int64)
            while node.size and node[0] < len(features):
                node = 2 * node + 1 + (bins[rows, features[node]] > cuts[node])
            if node.size:
                out += leaves[node - len(features)]
        return out


def fit_boosted_trees(
    bins: np.ndarray, labels: np.ndarray, rounds: int = 40, depth: int = 4, rate: float = 0.3, penalty: float = 1.0
) -> BoostedTrees:
    """Fits trees to the logistic loss by second-order gradients summed per bin."""
    n_bins = int(bins.max(initial=0)) + 1
    n, width = bins.shape
    cells = bins + np.arange(width) * n_bins
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    score = np.full(n, np.log(share / (1 - share)))
    base = float(score[0])
    inner = 2**depth - 1
    trees = []
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-score))
        gradient, weight = labels - chance, chance * (1 - chance)
        feature, cut, node = np.zeros(inner, np.int64), np.full(inner, n_bins), np.zeros(n, np.int64)
        for place in range(inner):
            own = np.flatnonzero(node == place)
            if len(own) > 1:
                flat = cells[own].ravel()
                total = lambda x: np.cumsum(np.bincount(flat, np.repeat(x[own], width), width * n_bins).reshape(width, n_bins), axis=1)
                g, w = total(gradient), total(weight)
                gain = g**2 / (w + penalty) + (g[:, -1:] - g) ** 2 / (w[:, -1:] - w + penalty)
                best = int(gain.argmax())
                if gain.ravel()[best] > g[0, -1] ** 2 / (w[0, -1] + penalty) + 1e-6:
                    feature[place], cut[place] = divmod(best, n_bins)
            node[own] = 2 * place + 1 + (bins[own, feature[place]] > cut[place])
        leaf = node - inner
        value = rate * np.bincount(leaf, gradient, inner + 1) / (np.bincount(leaf, weight, inner + 1) + penalty)
        score += value[leaf]
        trees.append((feature, cut, value))
    return BoostedTrees(base, *(np.array(x) for x in zip(*trees)))
