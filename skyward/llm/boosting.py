"""Histogram gradient-boosted trees for two classes, held in flat arrays.

Training takes a bounded sample and runs in numpy. The trees are complete binary trees of one depth, so
the children of node i are 2i + 1 and 2i + 2 and a whole batch of rows goes down a level in one step.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass
class Trees:
    """Node ``[t, i]`` sends a row right if feature ``feature[t, i]`` is over ``limit[t, i]``."""

    feature: np.ndarray
    limit: np.ndarray
    leaf: np.ndarray
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of class 1 for every row of ``x``."""
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        for feature, limit, leaf in zip(self.feature, self.limit, self.leaf):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < len(feature):  # all rows are at the same depth
                node = 2 * node + 1 + (x[rows, feature[node]] > limit[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))

    def expression(self, columns: list[Column]) -> Column:
        """The same probability as nested Spark conditions."""

        def branch(t: int, i: int) -> Column:
            if i >= self.feature.shape[1]:
                return F.lit(float(self.leaf[t, i - self.feature.shape[1]]))
            if not np.isfinite(self.limit[t, i]):  # a node that wasn't divided
                return branch(t, 2 * i + 1)
            return F.when(columns[self.feature[t, i]] > float(self.limit[t, i]), branch(t, 2 * i + 2)).otherwise(branch(t, 2 * i + 1))

        total = F.lit(float(self.base))
        for t in range(len(self.feature)):
            total = total + branch(t, 0)
        return 1 / (1 + F.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2, bins: int = 64, least: int = 20, ridge: float = 1.0) -> Trees:
    """Trees for labels ``y`` (0 or 1). No rows, or rows of one class, give that class's share for all."""
    nodes = (1 << depth) - 1
    share = (y.sum() + 1) / (len(y) + 2)
    model = Trees(np.zeros((0, nodes), np.int64), np.zeros((0, nodes)), np.zeros((0, nodes + 1)), float(np.log(share / (1 - share))))
    if len(y) == 0 or y.min() == y.max():
        return model
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T]
    binned = np.stack([np.searchsorted(c, v, "left") for c, v in zip(cuts, x.T)])  # bin b holds values up to cut b
    total = np.full(len(y), model.base)
    features, limits, leaves = [], [], []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        gradient, weight = y - p, np.maximum(p * (1 - p), 1e-6)
        feature, limit, node = np.zeros(nodes, np.int64), np.full(nodes, np.inf), np.zeros(len(y), np.int64)
        for level in range(depth):
            first, n = (1 << level) - 1, 1 << level
            best = np.full(n, 1e-6)
            chosen = np.full((n, 2), -1)
            for f, b in enumerate(binned):
                place = (node - first) * bins + b
                g, h, c = (np.cumsum(np.bincount(place, w, n * bins).reshape(n, bins), axis=1) for w in (gradient, weight, None))
                gain = g**2 / (h + ridge) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + ridge) - g[:, -1:] ** 2 / (h[:, -1:] + ridge)
                gain[(c < least) | (c[:, -1:] - c < least)] = 0
                gain[:, len(cuts[f]) :] = 0
                top = gain.argmax(axis=1)
                better = gain[np.arange(n), top] > best
                best[better] = gain[np.arange(n), top][better]
                chosen[better] = np.stack([np.full(n, f), top], axis=1)[better]
            for i in np.flatnonzero(chosen[:, 0] >= 0):
                feature[first + i], limit[first + i] = chosen[i, 0], cuts[chosen[i, 0]][chosen[i, 1]]
            node = 2 * node + 1 + (x[np.arange(len(y)), feature[node]] > limit[node])
        leaf = rate * np.bincount(node - nodes, gradient, nodes + 1) / (np.bincount(node - nodes, weight, nodes + 1) + ridge)
        total += leaf[node - nodes]
        features.append(feature)
        limits.append(limit)
        leaves.append(leaf)
    return Trees(np.array(features), np.array(limits), np.array(leaves), model.base)
