"""Small gradient-boosted trees for binary labels, fitted on a bounded sample and applied inside tasks."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    """Complete trees of equal depth; a row's margin is the sum of the leaves it reaches."""

    features: np.ndarray  # (trees, inner nodes)
    cuts: np.ndarray  # a row goes right if its feature exceeds the cut
    leaves: np.ndarray  # (trees, leaves)
    base: float

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, rounds: int = 40, depth: int = 4, rate: float = 0.3, bins: int = 32) -> BoostedTrees:
        """Trees for the log-odds of ``y``, by Newton boosting on binned features; both classes weigh alike."""
        inner, outer = 2**depth - 1, 2**depth
        empty = cls(np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, outer)), 0.0)
        if not len(y) or y.min() == y.max():
            empty.base = 4.0 * (float(y[0]) * 2 - 1) if len(y) else 0.0
            return empty
        edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1], method="lower")) for c in x.T]
        binned = np.column_stack([np.searchsorted(e, c, "left") for e, c in zip(edges, x.T)])
        weight = np.where(y == 1, 0.5 / y.sum(), 0.5 / (1 - y).sum()) * len(y)
        margin, found = np.zeros(len(y)), []
        for _ in range(rounds):
            p = 1 / (1 + np.exp(-margin))
            slope, bend = weight * (y - p), weight * p * (1 - p)
            node, feature, cut = np.zeros(len(y), int), np.zeros(inner, int), np.full(inner, np.inf)
            for level in range(depth):
                first, width = 2**level - 1, 2**level
                best = np.full(width, 1e-6)
                for j, column in enumerate(binned.T):
                    if not edges[j].size:
                        continue
                    cell = (node - first) * bins + column
                    g = np.bincount(cell, slope, width * bins).reshape(width, bins).cumsum(axis=1)
                    h = np.bincount(cell, bend, width * bins).reshape(width, bins).cumsum(axis=1)
                    left, right = (g, h), (g[:, -1:] - g, h[:, -1:] - h)
                    gain = sum(a**2 / (b + 1) for a, b in (left, right)) - g[:, -1:] ** 2 / (h[:, -1:] + 1)
                    gain = np.where((left[1] > 1) & (right[1] > 1), gain, 0)[:, : edges[j].size]
                    top = gain.argmax(axis=1)
                    better = gain[np.arange(width), top] > best
                    best = np.where(better, gain[np.arange(width), top], best)
                    feature[first : first + width][better] = j
                    cut[first : first + width][better] = edges[j][top[better]]
                node = 2 * node + 1 + (x[np.arange(len(y)), feature[node]] > cut[node])
            leaf = node - inner
            value = rate * np.bincount(leaf, slope, outer) / (np.bincount(leaf, bend, outer) + 1)
            margin += value[leaf]
            found.append((feature, cut, value))
        return cls(*(np.array(part) for part in zip(*found)), 0.0)

    def margin(self, x: np.ndarray) -> np.ndarray:
        """The log-odds of each row of ``x``."""
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        for feature, cut, value in zip(self.features, self.cuts, self.leaves):
            node = np.zeros(len(x), int)
            while len(x) and node[0] < len(feature):
                node = 2 * node + 1 + (x[rows, feature[node]] > cut[node])
            total += value[node - len(feature)] if len(x) else 0
        return total
