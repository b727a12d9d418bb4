"""A balanced kd-tree with batched queries."""

from math import ceil, log2
from typing import NamedTuple, Self

import numpy as np

LEAF_SIZE = 128


class KdTree(NamedTuple):
    """Array-backed kd-tree. Node n has children 2n + 1 and 2n + 2, a span of ``points``, and their bounding box."""

    points: np.ndarray
    spans: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray) -> tuple[Self, np.ndarray]:
        """Build a tree by median splits on the widest axis. Returns it with the permutation applied to the points."""
        num_nodes = 2 ** (max(0, ceil(log2(len(points) / LEAF_SIZE))) + 1) - 1
        order = np.arange(len(points))
        spans = np.tile([0, len(points)], (num_nodes, 1))
        lows, highs = np.empty((2, num_nodes, points.shape[1]))
        for node, (start, stop) in enumerate(spans):
            node_points = points[order[start:stop]]
            lows[node], highs[node] = node_points.min(axis=0), node_points.max(axis=0)
            if 2 * node + 1 < num_nodes:
                mid = len(node_points) // 2
                split_axis = np.argmax(highs[node] - lows[node])
                order[start:stop] = order[start:stop][
                    np.argsort(node_points[:, split_axis], kind="stable")
                ]
                spans[2 * node + 1], spans[2 * node + 2] = (start, start + mid), (
                    start + mid,
                    stop,
                )
        return cls(points[order], spans, lows, highs), order

    def in_own_leaf(self, queries: np.ndarray) -> np.ndarray:
        """Return a (queries, points) mask of the points in the leaf that each query falls into."""
        nodes = np.zeros(len(queries), np.int64)
        while 2 * nodes[0] + 1 < len(self.spans):
            left = 2 * nodes + 1
            nodes = left + (
                self._to_box(queries, left + 1) < self._to_box(queries, left)
            )
        indices = np.arange(len(self.points))
        return (indices >= self.spans[nodes, :1]) & (indices < self.spans[nodes, 1:])

    def within(self, queries: np.ndarray, squared_radii: np.ndarray) -> np.ndarray:
        """Return a (queries, points) mask of the points within each query's radius, pruning out-of-range subtrees."""
        mask = np.zeros((len(queries), len(self.points)), bool)
        cutoffs = squared_radii - np.square(queries).sum(axis=1)
        stack = [(0, np.arange(len(queries)))]
        while stack:
            node, active = stack.pop()
            active = active[
                self._to_box(queries[active], node) <= squared_radii[active]
            ]
            if not len(active):
                continue
            if 2 * node + 1 < len(self.spans):
                stack += [(2 * node + 1, active), (2 * node + 2, active)]
            else:
                span = slice(*self.spans[node])
                leaf = self.points[span]
                mask[active, span] = (
                    np.square(leaf).sum(axis=1) - 2 * queries[active] @ leaf.T
                    <= cutoffs[active, None]
                )
        return mask

    def _to_box(self, queries: np.ndarray, nodes: int | np.ndarray) -> np.ndarray:
        return np.square(
            queries - queries.clip(self.lows[nodes], self.highs[nodes])
        ).sum(axis=1)
