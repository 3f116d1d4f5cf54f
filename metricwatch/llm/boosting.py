"""Gradient-boosted trees for two classes, for small training sets that fit in memory."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

DEPTH = 3
BINS = 32


@dataclass
class BoostedTrees:
    """Full trees of ``DEPTH`` levels: the feature and threshold of every inner node, the value of every leaf."""

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Log odds of the positive class for every row."""
        out, rows = np.full(len(x), self.base), np.arange(len(x))
        for feature, threshold, leaf in zip(self.features, self.thresholds, self.leaves, strict=True):
            node = np.zeros(len(x), dtype=np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            out += leaf[node - (2**DEPTH - 1)]
        return out


def fit(x: np.ndarray, y: np.ndarray, trees: int = 25, rate: float = 0.4, shrink: float = 5.0) -> BoostedTrees:
    """Fit trees to the rows ``x`` with classes ``y`` (0 or 1) by second-order boosting of the log loss."""
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(e, column, side="left") for e, column in zip(edges, x.T, strict=True)], axis=1)
    mean = np.clip(y.mean(), 0.01, 0.99)
    model = BoostedTrees(float(np.log(mean / (1 - mean))), *(np.empty((0, n)) for n in (2**DEPTH - 1, 2**DEPTH - 1,
                                                                                       2**DEPTH)))
    out, found = np.full(len(x), model.base), []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-out))
        slope, curve = y - p, p * (1 - p)
        feature, threshold = np.zeros(2**DEPTH - 1, dtype=np.int64), np.full(2**DEPTH - 1, np.inf)
        node = np.zeros(len(x), dtype=np.int64)
        for i in range(2**DEPTH - 1):
            here = node == i
            if here.any():
                best = max(((*_best_cut(binned[here, f], slope[here], curve[here], len(edges[f]), shrink), f)
                            for f in range(x.shape[1])), key=lambda c: c[0])
                if best[0] > 1e-6:
                    feature[i], threshold[i] = best[2], edges[best[2]][best[1]]
            node[here] = 2 * i + 1 + (x[here, feature[i]] > threshold[i])
        place = node - (2**DEPTH - 1)
        leaf = rate * np.bincount(place, slope, 2**DEPTH) / (np.bincount(place, curve, 2**DEPTH) + shrink)
        out += leaf[place]
        found.append((feature, threshold, leaf))
    return BoostedTrees(model.base, *(np.stack(part) for part in zip(*found, strict=True)))


def _best_cut(bins: np.ndarray, slope: np.ndarray, curve: np.ndarray, n: int, shrink: float) -> tuple[float, int]:
    """Gain and last lower bin of the best cut of one feature."""
    g, h = (np.cumsum(np.bincount(bins, v, n + 1)) for v in (slope, curve))
    gain = g**2 / (h + shrink) + (g[-1] - g) ** 2 / (h[-1] - h + shrink) - g[-1] ** 2 / (h[-1] + shrink)
    best = int(np.argmax(gain[:n]))
    return float(gain[best]), best
