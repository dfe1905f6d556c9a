"""Shapley values of boosted trees: how far each feature moved one row's score.

A feature that is not known is averaged over the training rows, by the shares of them that went
each way at a split. In a tree, a leaf is then reached with a product of one factor per feature on
its path: 1 or 0 for a known feature that fits the path or doesn't, the share for an unknown one.
The mean effect of each feature over all orders only depends on which features fit, so every leaf
has a small table of effects, and a row needs one look-up per leaf.
"""

from __future__ import annotations

from math import factorial

import numpy as np


def _effects(shares: np.ndarray, value: float) -> np.ndarray:
    """Shapley values [pattern, feature] of a leaf; bit j of a pattern says that feature j fits its path."""
    d = len(shares)
    fits = (np.arange(2**d)[:, None] >> np.arange(d)) & 1
    out = np.zeros((2**d, d))
    for i in range(d):
        # By number of known features: the sum over all sets of that size of the others.
        sums = np.zeros((d, 2**d))
        sums[0] = 1
        for j in (j for j in range(d) if j != i):
            sums[1:] = sums[1:] * shares[j] + sums[:-1] * fits[:, j]
            sums[0] *= shares[j]
        weights = np.array([factorial(k) * factorial(d - k - 1) / factorial(d) for k in range(d)])
        out[:, i] = value * (fits[:, i] - shares[i]) * (weights @ sums)
    return out


class TreeExplainer:
    """Explains scores of trees given as node arrays (``BoostedTreesModel.nodes``). ``column_of`` names the
    feature that each slot of the encoded row belongs to."""

    def __init__(self, nodes: dict[str, np.ndarray], column_of: np.ndarray, columns: int):
        self._columns = columns
        self.base_value = float(nodes["base"])
        #: Per leaf: its features, each one's tests (slot, threshold, whether the path goes left), and the effects.
        self._leaves: list[tuple[list[int], list[list[tuple[int, float, bool]]], np.ndarray]] = []
        for root in nodes["roots"]:
            paths = [(int(root), {})]
            while paths:
                node, path = paths.pop()
                slot = int(nodes["slot"][node])
                if slot < 0:
                    self._add_leaf(path, float(nodes["value"][node]))
                    continue
                column, cover = int(column_of[slot]), nodes["cover"][node]
                for side in ("left", "right"):
                    child = int(nodes[side][node])
                    share, tests = path.get(column, (1.0, []))
                    share = share * (nodes["cover"][child] / cover if cover else 0.5)
                    test = slot, float(nodes["threshold"][node]), side == "left"
                    paths.append((child, path | {column: (share, [*tests, test])}))

    def _add_leaf(self, path: dict[int, tuple[float, list]], value: float) -> None:
        shares = np.array([share for share, _ in path.values()])
        self.base_value += value * float(np.prod(shares))
        if path:
            self._leaves.append((list(path), [tests for _, tests in path.values()], _effects(shares, value)))

    def contributions(self, features: np.ndarray) -> np.ndarray:
        """One row per row of ``features``, one column per feature; with ``base_value`` they add up to the score."""
        out = np.zeros((len(features), self._columns))
        for columns, tests, effects in self._leaves:
            pattern = np.zeros(len(features), np.int64)
            for bit, found in enumerate(tests):
                fits = np.ones(len(features), bool)
                for slot, threshold, left in found:
                    fits &= (features[:, slot] <= threshold) == left
                pattern |= fits.astype(np.int64) << bit
            out[:, columns] += effects[pattern]
        return out
