"""Gradient-boosted trees for binary labels, in numpy.

Features are cut into equal-count bins once; every tree is grown level by level
from histograms of gradients, and all trees have the same depth, so predicting
is a few array steps per level.
"""

from __future__ import annotations

import numpy as np

TREES = 60
DEPTH = 4
BINS = 32
RATE = 0.2


class BoostedTrees:
    """``base`` log odds plus, per tree, split features and limits of the inner
    nodes and values of the leaves."""

    def __init__(self, base: float, features: np.ndarray, limits: np.ndarray, leaves: np.ndarray) -> None:
        self.base, self.features, self.limits, self.leaves = base, features, limits, leaves

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        """Log odds of label 1 for each row of ``x``."""
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        inner = self.features.shape[1]
        for features, limits, leaves in zip(self.features, self.limits, self.leaves):
            node = np.zeros(len(x), dtype=np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, features[node]] > limits[node])
            total += leaves[node - inner] if len(node) else 0
        return total


def fit_trees(
    x: np.ndarray, y: np.ndarray, trees: int = TREES, depth: int = DEPTH, bins: int = BINS, rate: float = RATE, ridge: float = 1.0
) -> BoostedTrees:
    """Fit log loss. Without rows, or with one label only, the trees are empty
    and the base alone decides."""
    n, width = x.shape
    share = (y.sum() + 0.5) / (n + 1.0)
    base = float(np.log(share / (1 - share)))
    inner = (1 << depth) - 1
    if n == 0 or y.min() == y.max():
        return BoostedTrees(base, np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, inner + 1)))
    cuts = [np.unique(np.quantile(x[:, k], np.linspace(0, 1, bins + 1)[1:-1], method="lower")) for k in range(width)]
    cells = np.stack([np.searchsorted(cut, x[:, k], "left") for k, cut in enumerate(cuts)], axis=1)
    cells += np.arange(width) * bins
    total = np.full(n, base)
    made = []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        gradient, curve = y - p, p * (1 - p)
        features, limits = np.zeros(inner, np.int64), np.full(inner, np.inf)
        node = np.zeros(n, dtype=np.int64)
        for level in range(depth):
            first, count = (1 << level) - 1, 1 << level
            place = ((node - first)[:, None] * (width * bins) + cells).ravel()
            shape = (count, width, bins)
            g = np.bincount(place, np.repeat(gradient, width), count * width * bins).reshape(shape).cumsum(axis=2)
            h = np.bincount(place, np.repeat(curve, width), count * width * bins).reshape(shape).cumsum(axis=2)
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + ridge) + (all_g - g) ** 2 / (all_h - h + ridge) - all_g**2 / (all_h + ridge)
            best = gain.reshape(count, -1).argmax(axis=1)
            for k, (feature, cell) in enumerate(zip(best // bins, best % bins)):
                if gain[k, feature, cell] > 1e-9 and cell < len(cuts[feature]):
                    features[first + k], limits[first + k] = feature, cuts[feature][cell]
            node = 2 * node + 1 + (x[np.arange(n), features[node]] > limits[node])
        g = np.bincount(node - inner, gradient, inner + 1)
        h = np.bincount(node - inner, curve, inner + 1)
        leaves = rate * g / (h + ridge)
        total += leaves[node - inner]
        made.append((features, limits, leaves))
    return BoostedTrees(base, *(np.stack(part) for part in zip(*made)))
