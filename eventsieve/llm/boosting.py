"""Gradient-boosted trees on histograms, for a few dozen numeric columns.

Columns are cut into bins once, so the search for a split only adds up gradients per
bin. Trees are complete and stored as flat arrays: the children of node i are 2i + 1 and
2i + 2, and all rows walk down one level at a time in numpy.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Trees:
    base: float
    columns: np.ndarray  # (trees, inner nodes): the column that a node looks at
    limits: np.ndarray  # (trees, inner nodes): rows above go right
    leaves: np.ndarray  # (trees, leaves)

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Of label 1, for each row."""
        total = np.full(len(rows), self.base)
        every = np.arange(len(rows))
        inner = self.columns.shape[1]
        for columns, limits, leaves in zip(self.columns, self.limits, self.leaves):
            at = np.zeros(len(rows), np.int64)
            while len(at) and at[0] < inner:
                at = 2 * at + 1 + (rows[every, columns[at]] > limits[at])
            total += leaves[at - inner] if len(at) else 0
        return 1 / (1 + np.exp(-total))


def fit(rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, bins: int = 64, ridge: float = 1.0) -> Trees:
    """Trees for the logistic loss. With one kind of label, or none, there is nothing to
    split, and every row gets the share of label 1 (a half if there are no rows)."""
    share = float(np.clip((labels.sum() + 0.5) / (len(labels) + 1), 1e-6, 1 - 1e-6))
    inner = 2**depth - 1
    base = float(np.log(share / (1 - share)))
    columns, limits, leaves = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1))
    if len(np.unique(labels)) < 2:
        return Trees(base, columns, limits, leaves)
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in rows.T]
    binned = np.column_stack([np.searchsorted(e, c, "left") for e, c in zip(edges, rows.T)])
    total = np.full(len(rows), base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, bend = labels - p, p * (1 - p)
        at = np.zeros(len(rows), np.int64)
        for level in range(depth):
            first, nodes = 2**level - 1, 2**level
            best = np.zeros(nodes)
            for c, e in enumerate(edges):
                place = (at - first) * bins + binned[:, c]
                g, h = (np.bincount(place, w, nodes * bins).reshape(nodes, bins).cumsum(1) for w in (slope, bend))
                g_all, h_all = g[:, -1:], h[:, -1:]
                gain = g**2 / (h + ridge) + (g_all - g) ** 2 / (h_all - h + ridge) - g_all**2 / (h_all + ridge)
                gain = gain[:, : len(e)]
                if not gain.shape[1]:
                    continue
                split = gain.argmax(1)
                better = gain[np.arange(nodes), split] > best + 1e-9
                best = np.where(better, gain[np.arange(nodes), split], best)
                node = first + np.flatnonzero(better)
                columns[t, node], limits[t, node] = c, e[split[better]]
            at = 2 * at + 1 + (rows[np.arange(len(rows)), columns[t, at]] > limits[t, at])
        g, h = (np.bincount(at - inner, w, inner + 1) for w in (slope, bend))
        leaves[t] = rate * g / (h + ridge)
        total += leaves[t, at - inner]
    return Trees(base, columns, limits, leaves)
