"""A multiway hyperplane tree over integer vectors, searched by inner product.

Each node has a few split points, and a vector belongs to the one nearest to it. For every
split point the node also stores how near and how far the vectors below each of its
siblings are. A search for scores between two bounds is a search in an annulus around the query:
a subtree whose distances to some split point cannot meet the annulus is left out. Leaves are
compared exactly.

Inner products become distances by one more component, which gives all stored vectors the same
length; a query has 0 there.

The split points come from a sample of bounded size. All vectors are placed by them, and the
stored distances are taken over all vectors, so no partner is lost, however good the sample is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np

SPLIT_POINTS = 8


@dataclass
class Node:
    points: np.ndarray  # split points, with their additional component
    children: list[int]  # a node, or -1 - leaf
    near: np.ndarray = field(init=False)  # [i, j]: least distance from point i to what is below point j
    far: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        n = len(self.points)
        self.near, self.far = np.full((n, n), np.inf), np.full((n, n), -np.inf)


class Tree:
    """``square``: largest squared length of a vector."""

    def __init__(self, sample: np.ndarray, square: int, leaf_size: int):
        self.square, self.nodes, self.leaves = float(square), [], 0
        self.slack = 1e-6 * (self.square**0.5 + 1)  # for rounding
        self._grow(self._lifted(np.unique(sample, axis=0)) if len(sample) else np.empty((0, 1)), leaf_size)

    def _lifted(self, vectors: np.ndarray) -> np.ndarray:
        v = vectors.astype(np.float64)
        return np.column_stack([v, np.sqrt(np.maximum(0, self.square - (v * v).sum(axis=1)))])

    def _distances(self, points: np.ndarray, lifted: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(0, 2 * self.square - 2 * (lifted @ points.T)))

    def _grow(self, vectors: np.ndarray, leaf_size: int) -> int:
        """Add a subtree for ``vectors``; returns its node, or -1 - leaf."""
        if len(vectors) <= max(leaf_size, SPLIT_POINTS):
            self.leaves += 1
            return -self.leaves
        chosen = [0]  # then always the vector farthest from those chosen
        nearest = self._distances(vectors[:1], vectors)[:, 0]
        while len(chosen) < SPLIT_POINTS:
            chosen.append(int(nearest.argmax()))
            nearest = np.minimum(nearest, self._distances(vectors[chosen[-1:]], vectors)[:, 0])
        node = Node(vectors[chosen], [])
        place = len(self.nodes)
        self.nodes.append(node)
        own = self._distances(node.points, vectors).argmin(axis=1)
        node.children += [self._grow(vectors[own == i], leaf_size) for i in range(SPLIT_POINTS)]
        return place

    def _descend(self, vectors: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Node by node: the rows that reach it, their distances to its split points, and their own split point."""
        lifted = self._lifted(vectors)
        waiting = [(0, np.arange(len(vectors)))] if self.nodes else []
        while waiting:
            node, rows = waiting.pop()
            distances = self._distances(self.nodes[node].points, lifted[rows])
            own = distances.argmin(axis=1)
            yield node, rows, distances, own
            for i, child in enumerate(self.nodes[node].children):
                if child >= 0 and (own == i).any():
                    waiting.append((child, rows[own == i]))

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        leaf = np.zeros(len(vectors), np.int32)
        for node, rows, _, own in self._descend(vectors):
            child = np.array(self.nodes[node].children)[own]
            leaf[rows[child < 0]] = -1 - child[child < 0]
        return leaf

    def widen(self, vectors: np.ndarray) -> None:
        """Let the stored distances cover ``vectors``."""
        for node, _, distances, own in self._descend(vectors):
            at = self.nodes[node]
            for j in np.unique(own).tolist():
                at.near[:, j] = np.minimum(at.near[:, j], distances[own == j].min(axis=0))
                at.far[:, j] = np.maximum(at.far[:, j], distances[own == j].max(axis=0))

    def reached(self, queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """For each query whether each leaf may hold a vector whose score is from ``low`` to ``high``."""
        q = queries.astype(np.float64)
        around = self.square + (q * q).sum(axis=1)
        inner, outer = (np.sqrt(np.maximum(0, around - 2.0 * bound)) for bound in (high, low))
        out = np.zeros((len(q), self.leaves), bool)
        alive = {0: np.ones(len(q), bool)}
        if not self.nodes:
            return ~out
        for number, node in enumerate(self.nodes):  # parents come before their children
            mine = np.flatnonzero(alive[number])
            d = np.sqrt(np.maximum(0, around[mine, None] - 2 * (q[mine] @ node.points[:, :-1].T)))
            least = np.maximum(inner[mine, None] - d, d - outer[mine, None]) - self.slack
            most = d + outer[mine, None] + self.slack
            meets = ((node.near <= most[:, :, None]) & (node.far >= least[:, :, None])).all(axis=1)
            for i, child in enumerate(node.children):
                if child < 0:
                    out[mine, -1 - child] = meets[:, i]
                else:
                    alive[child] = np.zeros(len(q), bool)
                    alive[child][mine] = meets[:, i]
        return out
