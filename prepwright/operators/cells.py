"""A k-d tree of cells with bounding boxes, which tells where a point's neighbours can lie.

Distances are Euclidean over the features that two points both have, scaled up for the missing ones:
``sqrt(width / m * sum of squared differences)`` over ``m`` common features.  A missing value is NaN.
The tree is cut from a bounded sample and holds at most ``MAX_CELLS`` cells, so it is small enough for
every task; the points themselves stay in a distributed table, one row per cell.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Largest number of cells; with more points the cells grow instead.
MAX_CELLS = 32_768
#: Sampled points to a cell.
SAMPLE_TO_CELL = 16


class Cells:
    """Splits of the tree; after ``measure`` also the box, row count and known features of every node."""

    def __init__(self, sample: np.ndarray, cells: int, width: int) -> None:
        self.width = width
        self.axis, self.cut, self.child, self.cell = [], [], [], []
        self.count = 0
        self._split(sample, max(1, -(-len(sample) // max(1, cells))))
        self.axis, self.cut = np.array(self.axis), np.array(self.cut)
        self.child, self.cell = np.array(self.child), np.array(self.cell)

    def _split(self, points: np.ndarray, leaf: int) -> int:
        node = len(self.axis)
        for values, value in ((self.axis, -1), (self.cut, np.nan), (self.child, (-1, -1)), (self.cell, -1)):
            values.append(value)
        found = self._best_cut(points, leaf) if len(points) > leaf else None
        if found is None:
            self.cell[node], self.count = self.count, self.count + 1
            return node
        self.axis[node], self.cut[node] = found
        right = self._right(points[:, found[0]], found[1])
        self.child[node] = (self._split(points[~right], leaf), self._split(points[right], leaf))
        return node

    @staticmethod
    def _right(values: np.ndarray, cut) -> np.ndarray:
        """A NaN cut parts missing values (left) from known ones; others part at the value, missing ones left."""
        return np.where(np.isnan(cut), ~np.isnan(values), values > cut)

    @staticmethod
    def _best_cut(points: np.ndarray, leaf: int) -> tuple[int, float] | None:
        """Known and missing values are parted first, then the widest feature at its median."""
        known = (~np.isnan(points)).sum(axis=0)
        mixed = np.minimum(known, len(points) - known)
        if mixed.max() >= leaf:
            return int(mixed.argmax()), np.nan
        spread = [np.nanstd(points[:, j]) if known[j] else 0.0 for j in range(points.shape[1])]
        for j in np.argsort(spread)[::-1]:
            values = points[:, j][~np.isnan(points[:, j])]
            if len(values) and values.min() < values.max():
                middle = np.partition(values, len(values) // 2)[len(values) // 2]
                return int(j), float(middle if middle < values.max() else values[values < middle].max())
        return None

    def locate(self, points: np.ndarray) -> np.ndarray:
        """The cell of each point."""
        node = np.zeros(len(points), dtype=int)
        while (inner := np.flatnonzero(self.axis[node] >= 0)).size:
            at = node[inner]
            right = self._right(points[inner, self.axis[at]], self.cut[at])
            node[inner] = self.child[at, right.astype(int)]
        return self.cell[node]

    def measure(self, cell: np.ndarray, rows: np.ndarray, known: np.ndarray, low: np.ndarray, high: np.ndarray) -> None:
        """Take each cell's row count and, per feature, its known values and their range; inner nodes follow."""
        nodes, features = len(self.axis), known.shape[1]
        self.rows, self.known = np.zeros(nodes, dtype=int), np.zeros((nodes, features), dtype=int)
        self.low, self.high = np.full((nodes, features), np.inf), np.full((nodes, features), -np.inf)
        place = np.zeros(self.count, dtype=int)
        place[self.cell[self.cell >= 0]] = np.flatnonzero(self.cell >= 0)
        at = place[cell]
        self.rows[at], self.known[at] = rows, known
        self.low[at], self.high[at] = np.where(known > 0, low, np.inf), np.where(known > 0, high, -np.inf)
        for node in range(nodes - 1, -1, -1):  # children come after their parents
            if self.axis[node] >= 0:
                pair = self.child[node]
                self.rows[node], self.known[node] = self.rows[pair].sum(), self.known[pair].sum(axis=0)
                self.low[node], self.high[node] = self.low[pair].min(axis=0), self.high[pair].max(axis=0)

    def _bound(self, points: np.ndarray, node, sure: bool = False) -> np.ndarray:
        """No row of the node is nearer than this; with ``sure``, infinite unless all its rows can be compared."""
        has = ~np.isnan(points)
        always = has & (self.known[node] == np.expand_dims(self.rows[node], -1)) & (self.known[node] > 0)
        with np.errstate(invalid="ignore"):
            gap = np.where(always, np.maximum(0.0, np.maximum(self.low[node] - points, points - self.high[node])), 0.0)
        common = (has & (self.known[node] > 0)).sum(axis=1)
        bound = np.sqrt(self.width / np.maximum(common, 1) * (gap * gap).sum(axis=1)) * (1 - 1e-12)
        return np.where(always.any(axis=1) if sure else common > 0, bound, np.inf)

    def home(self, points: np.ndarray) -> np.ndarray:
        """A cell near each point whose rows can be compared with it, to start the search from."""
        node = np.zeros(len(points), dtype=int)
        while (inner := np.flatnonzero(self.axis[node] >= 0)).size:
            left, right = self.child[node[inner]].T
            a, b = self._bound(points[inner], left, sure=True), self._bound(points[inner], right, sure=True)
            node[inner] = np.where((b < a) | ((a == b) & (self.rows[right] > self.rows[left])), right, left)
        return self.cell[node]

    def within(self, points: np.ndarray, reach: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Each cell that lies within reach of some points, with the positions of these points."""
        waiting = [(0, np.arange(len(points)))]
        while waiting:
            node, at = waiting.pop()
            at = at[self._bound(points[at], node) <= reach[at]]
            if at.size and self.axis[node] < 0:
                yield int(self.cell[node]), at
            elif at.size:
                waiting += [(child, at) for child in self.child[node]]
