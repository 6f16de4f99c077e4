"""Histogram gradient-boosted trees for two classes, kept as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees of one depth: arrays of shape (trees, nodes), children of node i at 2i+1 and 2i+2.

    A row goes right where its feature is above the threshold. `value` holds
    what the last level's nodes add to the log-odds.
    """

    start: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    depth: int

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row, all trees and rows walked at once, level by level."""
        trees = np.arange(len(self.feature))
        which = np.arange(len(rows))[:, None]
        node = np.zeros((len(rows), len(trees)), np.int64)
        for _ in range(self.depth):
            right = rows[which, self.feature[trees, node]] > self.threshold[trees, node]
            node = 2 * node + 1 + right
        return 1 / (1 + np.exp(-self.start - self.value[trees, node].sum(axis=1)))


def train(
    rows: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 60,
    depth: int = 4,
    bins: int = 64,
    rate: float = 0.15,
    ridge: float = 1.0,
    min_rows: int = 10,
) -> BoostedTrees:
    """Fit trees to logistic loss. Features are cut at quantiles; splits are read from histograms of gradients."""
    n, n_features = rows.shape
    edges = np.full((n_features, bins - 1), np.inf)
    binned = np.zeros((n, n_features), np.int64)
    for f in range(n_features):
        cuts = np.unique(np.quantile(rows[:, f], np.linspace(0, 1, bins + 1)[1:-1])) if n else np.zeros(0)
        edges[f, : len(cuts)] = cuts
        binned[:, f] = np.searchsorted(cuts, rows[:, f])  # bin b holds values above cut b-1, up to cut b
    share = np.clip((labels.sum() + 1) / (n + 2), 1e-6, 1 - 1e-6)
    start = float(np.log(share / (1 - share)))
    inner, leaves = 2**depth - 1, 2**depth
    feature = np.zeros((n_trees, inner + leaves), np.int64)
    threshold = np.full((n_trees, inner + leaves), np.inf)
    value = np.zeros((n_trees, inner + leaves))
    odds, offsets = np.full(n, start), np.arange(n_features) * bins
    for tree in range(n_trees):
        chance = 1 / (1 + np.exp(-odds))
        slope, curve = labels - chance, chance * (1 - chance)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            cell = ((node - first)[:, None] * n_features * bins + offsets + binned).ravel()

            def histogram(weights: np.ndarray | None) -> np.ndarray:
                each = None if weights is None else np.repeat(weights, n_features)
                summed = np.bincount(cell, each, minlength=count * n_features * bins)
                return summed.reshape(count, n_features, bins).cumsum(axis=2)

            g, h, m = histogram(slope), histogram(curve), histogram(None)
            all_g, all_h, all_m = g[:, :1, -1:], h[:, :1, -1:], m[:, :1, -1:]
            gain = g**2 / (h + ridge) + (all_g - g) ** 2 / (all_h - h + ridge) - all_g**2 / (all_h + ridge)
            gain[(m < min_rows) | (all_m - m < min_rows)] = 0
            best = gain.reshape(count, -1).argmax(axis=1)
            useful = gain.reshape(count, -1)[np.arange(count), best] > 1e-6
            places = first + np.flatnonzero(useful)
            feature[tree, places] = best[useful] // bins
            threshold[tree, places] = edges[best[useful] // bins, np.minimum(best[useful] % bins, bins - 2)]
            node = 2 * node + 1 + (rows[np.arange(n), feature[tree, node]] > threshold[tree, node])
        leaf = node - inner
        step = np.bincount(leaf, slope, leaves) / (np.bincount(leaf, curve, leaves) + ridge)
        value[tree, inner:] = rate * step
        odds += value[tree, node]
    return BoostedTrees(start, feature, threshold, value, depth)
