"""Gradient-boosted trees with monotonic constraints, for two classes.

The trees are kept as flat numpy arrays of nodes, so a whole batch of rows
walks down one level of every tree at a time. A feature may be constrained to
raise (+1) or lower (-1) the score: a split against the sign is not made, and
the leaves on each side of an allowed one stay on their side of its middle.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class Trees(NamedTuple):
    """A leaf points at itself, with an infinite threshold."""
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    base: float
    depth: int


def fit(rows: np.ndarray, labels: np.ndarray, signs: Sequence[int], trees: int = 60, depth: int = 4,
        rate: float = 0.2, bins: int = 64, penalty: float = 1.0, least_weight: float = 1.0) -> Trees:
    """Boosted trees for the log odds of label 1, from a bounded sample held in memory."""
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(e, c) for e, c in zip(edges, rows.T, strict=True)], axis=1)
    share = np.clip(labels.mean(), 1e-4, 1 - 1e-4)
    score = np.full(len(labels), base := float(np.log(share / (1 - share))))
    nodes: list[list] = []
    roots = []

    def grow(members: np.ndarray, low: float, high: float, level: int) -> int:
        at = len(nodes)
        g, h = slope[members], weight[members]
        total_g, total_h = g.sum(), h.sum()
        value = float(np.clip(total_g / (total_h + penalty), low, high))
        nodes.append([0, np.inf, at, at, rate * value])
        best = (1e-6, None)
        for f in range(rows.shape[1] if level < depth else 0):
            if not len(edges[f]):
                continue
            gs = np.cumsum(np.bincount(binned[members, f], g, len(edges[f]) + 1))[:-1]
            hs = np.cumsum(np.bincount(binned[members, f], h, len(edges[f]) + 1))[:-1]
            down, up = gs / (hs + penalty), (total_g - gs) / (total_h - hs + penalty)
            gain = gs * down + (total_g - gs) * up - total_g ** 2 / (total_h + penalty)
            gain[(hs < least_weight) | (total_h - hs < least_weight) | (signs[f] * (up - down) < 0)] = 0
            if gain.max() > best[0]:
                cut = int(gain.argmax())
                best = (gain[cut], (f, cut, down[cut], up[cut]))
        if best[1]:
            f, cut, down, up = best[1]
            middle = float(np.clip((down + up) / 2, low, high))
            under = binned[members, f] <= cut
            bounds = {0: ((low, high), (low, high)), 1: ((low, middle), (middle, high)),
                      -1: ((middle, high), (low, middle))}[signs[f]]
            left = grow(members[under], *bounds[0], level + 1)
            right = grow(members[~under], *bounds[1], level + 1)
            nodes[at][:4] = [f, edges[f][cut], left, right]
        return at

    for _ in range(trees):
        chance = 1 / (1 + np.exp(-score))
        slope, weight = labels - chance, chance * (1 - chance)
        roots.append(grow(np.arange(len(labels)), -np.inf, np.inf, 0))
        flat = Trees(np.array(roots[-1:]), *map(np.array, zip(*nodes, strict=True)), 0.0, depth)
        score = score + predict(flat, rows)
    return Trees(np.array(roots), *map(np.array, zip(*nodes, strict=True)), base, depth)


def predict(trees: Trees, rows: np.ndarray) -> np.ndarray:
    """Log odds of label 1 for each row."""
    at = np.tile(trees.roots, (len(rows), 1))
    index = np.arange(len(rows))[:, None]
    for _ in range(trees.depth):
        at = np.where(rows[index, trees.feature[at]] > trees.threshold[at], trees.right[at], trees.left[at])
    return trees.base + trees.value[at].sum(axis=1)
