"""Gradient-boosted regression trees for yes/no labels, grown and scored with numpy.

Features are cut into quantile bins; every level of a tree is grown at once from gradient
histograms.  A feature may be declared monotone: a split on it is taken only if the scores on
both sides keep the order, and what lies below stays on its side of their midpoint.  A trained
forest is a few flat arrays, so a batch of rows goes down all trees with array lookups.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Forest:
    """Complete binary trees: node i has children 2i+1 and 2i+2, leaves come last."""

    feature: np.ndarray  # trees x inner nodes
    threshold: np.ndarray  # rows with a larger value go right
    leaf: np.ndarray  # trees x leaves
    start: float

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        total, each = np.full(len(rows), self.start), np.arange(len(rows))
        inner = self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf, strict=True):
            node = np.zeros(len(rows), dtype=np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (rows[each, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def fit(
    rows: np.ndarray,
    labels: np.ndarray,
    monotone: np.ndarray,
    trees: int = 60,
    depth: int = 3,
    rate: float = 0.15,
    bins: int = 64,
    penalty: float = 2.0,
) -> Forest:
    """Fit to ``labels`` (0 or 1).  ``monotone``: per feature 1 (never falls), -1 (never rises) or 0.

    Without rows, or with one label only, every row scores that label's smoothed share.
    """
    n, width = rows.shape
    share = (labels.sum() + 0.5) / (n + 1)
    start = float(np.log(share / (1 - share)))
    inner, leaves = 2**depth - 1, 2**depth
    out = Forest(np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, leaves)), start)
    if n == 0 or labels.min() == labels.max():
        return out
    edges = np.quantile(rows, np.linspace(0, 1, bins + 1)[1:-1], axis=0)
    binned = np.stack([np.searchsorted(edges[:, f], rows[:, f], "left") for f in range(width)], axis=1)
    score, grown = np.full(n, start), []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-score))
        gradient, weight = labels - p, p * (1 - p)
        feature, threshold = np.zeros(inner, int), np.full(inner, np.inf)
        low, high = np.full(inner + leaves, -np.inf), np.full(inner + leaves, np.inf)
        node = np.zeros(n, dtype=np.int64)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            slot = ((node - first)[:, None] * width + np.arange(width)) * bins + binned
            size = count * width * bins
            shape = (count, width, bins)
            g = np.bincount(slot.ravel(), np.repeat(gradient, width), size).reshape(shape).cumsum(axis=2)
            h = np.bincount(slot.ravel(), np.repeat(weight, width), size).reshape(shape).cumsum(axis=2)
            g_all, h_all = g[:, :, -1:], h[:, :, -1:]
            left, right = g / (h + penalty), (g_all - g) / (h_all - h + penalty)
            gain = g * left + (g_all - g) * right - g_all**2 / (h_all + penalty)
            gain[(right - left) * monotone[None, :, None] < 0] = 0
            gain[(h < 1) | (h_all - h < 1)] = 0
            gain[:, :, -1] = 0
            best = gain.reshape(count, -1).argmax(axis=1)
            for k in range(count):
                here, f, b = first + k, best[k] // bins, best[k] % bins
                low[[2 * here + 1, 2 * here + 2]], high[[2 * here + 1, 2 * here + 2]] = low[here], high[here]
                if gain[k, f, b] <= 1e-9:
                    continue
                feature[here], threshold[here] = f, edges[b, f]
                if monotone[f]:
                    middle = np.clip((left[k, f, b] + right[k, f, b]) / 2, low[here], high[here])
                    below, above = (2 * here + 1, 2 * here + 2)[:: int(monotone[f])]
                    high[below] = low[above] = middle
            node = 2 * node + 1 + (rows[np.arange(n), feature[node]] > threshold[node])
        g, h = np.bincount(node - inner, gradient, leaves), np.bincount(node - inner, weight, leaves)
        leaf = rate * np.clip(g / (h + penalty), low[inner:], high[inner:])
        score += leaf[node - inner]
        grown.append((feature, threshold, leaf))
    return Forest(*(np.stack(x) for x in zip(*grown, strict=True)), start)
