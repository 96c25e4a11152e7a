"""Gradient-boosted trees on histograms, in numpy.

For models with some tens of features and a bounded number of training rows.
Features are cut into bins once; each level of a tree then sums gradients by
node and bin.  All trees have the same depth and are kept as flat arrays, so
scoring walks every row down every tree at once, one level a step.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BINS = 64


@dataclass
class Trees:
    """Node ``n`` of a tree has children ``2n + 1`` and ``2n + 2``."""

    feature: np.ndarray  # trees x inner nodes
    cut: np.ndarray  # trees x inner nodes; larger values go right
    leaf: np.ndarray  # trees x leaves
    base: float
    #: Slope and intercept that turn a raw score into a calibrated one.
    scale: tuple[float, float] = (1.0, 0.0)

    def raw(self, x: np.ndarray) -> np.ndarray:
        n_trees, inner = self.feature.shape
        rows, trees = np.arange(len(x))[:, None], np.arange(n_trees)[None, :]
        node = np.zeros((len(x), n_trees), dtype=np.int32)
        for _ in range(int(np.log2(inner + 1))):
            node = 2 * node + 1 + (x[rows, self.feature[trees, node]] > self.cut[trees, node])
        return self.base + self.leaf[trees, node - inner].sum(axis=1)

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Score from 0 to 1 of each row of ``x`` (rows x features)."""
        if not len(x):
            return np.zeros(0)
        x = np.nan_to_num(np.asarray(x, dtype=np.float32))
        raw = np.concatenate([self.raw(x[i : i + 4096]) for i in range(0, len(x), 4096)])
        return _sigmoid(self.scale[0] * raw + self.scale[1])


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit_trees(x: np.ndarray, y: np.ndarray, n_trees: int = 80, depth: int = 4, rate: float = 0.15, smooth: float = 5.0) -> Trees:
    """Trees for labels ``y`` (0 or 1) by logistic loss.  The result depends
    on the rows alone, not on their order or on chance.  Labels that are all
    alike, or no rows, give a constant score."""
    x = np.nan_to_num(np.asarray(x, dtype=np.float32))
    y = np.asarray(y, dtype=np.float64)
    n, n_features = x.shape
    mean = (y.sum() + 1) / (n + 2)
    base = float(np.log(mean / (1 - mean)))
    inner = 2**depth - 1
    feature = np.zeros((n_trees, inner), dtype=np.int32)
    cut = np.full((n_trees, inner), np.inf, dtype=np.float32)
    leaf = np.zeros((n_trees, inner + 1))
    if n == 0 or y.min() == y.max():
        return Trees(feature, cut, leaf, base)
    edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, BINS + 1)[1:-1]).astype(np.float32)) for f in range(n_features)]
    bins = np.stack([np.searchsorted(e, x[:, f], side="left") for f, e in enumerate(edges)], axis=1)
    flat = bins + np.arange(n_features) * BINS
    score = np.full(n, base)
    for t in range(n_trees):
        p = _sigmoid(score)
        gradient, weight = y - p, p * (1 - p)
        node = np.zeros(n, dtype=np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            at = (node - first)[:, None] * (n_features * BINS) + flat
            size = width * n_features * BINS
            g, h = (
                np.bincount(at.ravel(), np.repeat(v, n_features), size).reshape(width, n_features, BINS).cumsum(axis=2)
                for v in (gradient, weight)
            )
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + smooth) + (all_g - g) ** 2 / (all_h - h + smooth) - all_g**2 / (all_h + smooth)
            best = gain.reshape(width, -1).argmax(axis=1)
            for k in range(width):
                f, b = divmod(int(best[k]), BINS)
                if gain[k, f, b] > 1e-9 and b < len(edges[f]):
                    feature[t, first + k], cut[t, first + k] = f, edges[f][b]
            node = 2 * node + 1 + (x[np.arange(n), feature[t, node]] > cut[t, node])
        at = node - inner
        leaf[t] = rate * np.bincount(at, gradient, inner + 1) / (np.bincount(at, weight, inner + 1) + smooth)
        score += leaf[t][at]
    return Trees(feature, cut, leaf, base)


def calibrated(trees: Trees, x: np.ndarray, y: np.ndarray, steps: int = 50) -> Trees:
    """``trees`` with scores fitted to ``y`` on rows not used for training,
    by Newton's method on slope and intercept."""
    raw = trees.raw(np.nan_to_num(np.asarray(x, dtype=np.float32)))
    z, w = np.stack([raw, np.ones_like(raw)], axis=1), np.array([1.0, 0.0])
    for _ in range(steps):
        p = _sigmoid(z @ w)
        # A weak pull towards slope 1 keeps perfectly separated rows finite.
        slope = z.T @ (p - y) + (w - [1.0, 0.0])
        w -= np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + np.eye(2), slope)
    return Trees(trees.feature, trees.cut, trees.leaf, trees.base, (float(w[0]), float(w[1])))
