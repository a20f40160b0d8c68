"""Approximate nearest neighbour search: a kd-tree over Gaussian projections, with chi-square early termination.

The method is SRS, from Sun, Wang, Qin, Zhang and Lin, "SRS: Solving c-Approximate Nearest Neighbor
Queries in High Dimensional Euclidean Space with a Tiny Index" (2014). Gaussian projections are
2-stable: with m of them, the ratio of projected to true squared distance is chi-square distributed with m
degrees of freedom. A vector that is distant in the projected space is therefore unlikely to be a true neighbour.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np

POINTS_PER_LEAF = 64


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the chi-square quantile at ``probability`` by bisection. The degrees of freedom must be even."""

    def cdf(x: float) -> float:
        terms = ((x / 2) ** k / math.factorial(k) for k in range(dof // 2))
        return 1 - math.exp(-x / 2) * sum(terms)

    low, high = 0.0, 100.0 + 10 * dof
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (mid, high) if cdf(mid) < probability else (low, mid)
    return high


def make_gaussian_projection(
    dimension: int, n_projections: int, seed: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that applies a Gaussian random projection to row vectors of length ``dimension``."""
    projection_matrix = np.random.default_rng(seed).standard_normal(
        (n_projections, dimension)
    )
    # Unlike matmul, einsum gives bitwise-identical projections for identical vectors.
    return lambda vectors: np.einsum("nd,md->nm", vectors, projection_matrix)


class KdTreePartitioner:
    """The top ``depth`` levels of a global kd-tree, fitted on a sample. Each leaf is a ``cell``.

    Node 1 is the root, and node n has children 2n and 2n + 1.
    """

    def __init__(self, sample: np.ndarray, depth: int) -> None:
        self._depth = depth
        self._axes = np.zeros(2**depth, np.int64)
        self._cuts = np.zeros(2**depth)
        self._lows, self._highs = (
            np.full((2 * 2**depth, sample.shape[1]), bound)
            for bound in (np.inf, -np.inf)
        )
        points_by_node = {1: sample}
        for node in range(1, 2**depth):
            if len(points := points_by_node.pop(node)):
                self._axes[node] = points.var(axis=0).argmax()
                self._cuts[node] = np.median(points[:, self._axes[node]])
            is_above = points[:, self._axes[node]] > self._cuts[node]
            points_by_node |= {
                2 * node: points[~is_above],
                2 * node + 1: points[is_above],
            }

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the cell id of each point."""
        nodes = np.ones(len(points), np.int64)
        for _ in range(self._depth):
            nodes = 2 * nodes + (
                points[np.arange(len(points)), self._axes[nodes]] > self._cuts[nodes]
            )
        return nodes

    def enclose(
        self, cells: np.ndarray, lower_bounds: np.ndarray, upper_bounds: np.ndarray
    ) -> None:
        """Expand the bounding boxes of ``cells`` and their ancestors to include the given bounds."""
        for level in range(self._depth + 1):
            np.minimum.at(self._lows, cells >> level, lower_bounds)
            np.maximum.at(self._highs, cells >> level, upper_bounds)

    def within(
        self, points: np.ndarray, squared_radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of point indices (ascending) and cells with a bounding box within the radius."""
        rows = np.arange(len(points))
        nodes = np.ones(len(points), np.int64)
        for _ in range(self._depth):
            rows = np.repeat(rows, 2)
            nodes = (2 * nodes[:, None] + [0, 1]).ravel()
            axis_distances = np.maximum(
                self._lows[nodes] - points[rows], points[rows] - self._highs[nodes]
            ).clip(min=0)
            in_radius = _squared_norms(axis_distances) <= squared_radii[rows]
            rows, nodes = rows[in_radius], nodes[in_radius]
        return rows, nodes


class KdTree:
    """A kd-tree that splits at the median of the widest axis until leaves have at most ``POINTS_PER_LEAF`` points."""

    def __init__(self, points: np.ndarray) -> None:
        self._points, self._leaves = points, []
        stack = [np.arange(len(points))]
        while stack:
            rows = stack.pop()
            if len(rows) <= POINTS_PER_LEAF:
                self._leaves.append(rows)
                continue
            axis = np.ptp(points[rows], axis=0).argmax()
            mid = len(rows) // 2
            stack += np.split(rows[np.argpartition(points[rows, axis], mid)], [mid])
        self._lows = np.array([points[rows].min(axis=0) for rows in self._leaves])
        self._highs = np.array([points[rows].max(axis=0) for rows in self._leaves])

    def nearest_first(
        self, query: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield growing batches of row indices and their squared distances from ``query``, nearest first.

        Leaves are visited in order of bounding-box distance. A point is yielded once no unvisited
        leaf can contain a closer one.
        """
        box_distances = _squared_norms(np.clip(query, self._lows, self._highs) - query)
        order = np.argsort(box_distances)
        rows, distances, n_visited = np.empty(0, np.int64), np.empty(0), 0
        while n_visited < len(order):
            new_rows = np.concatenate(
                [self._leaves[leaf] for leaf in order[n_visited : 2 * n_visited + 2]]
            )
            n_visited = 2 * n_visited + 2
            rows = np.concatenate([rows, new_rows])
            distances = np.concatenate(
                [distances, _squared_norms(self._points[new_rows] - query)]
            )
            is_ready = distances <= (
                box_distances[order[n_visited]] if n_visited < len(order) else np.inf
            )
            ready_indices = np.flatnonzero(is_ready)[np.argsort(distances[is_ready])]
            for batch in np.array_split(
                ready_indices, len(ready_indices) // (8 * POINTS_PER_LEAF) + 1
            ):
                yield rows[batch], distances[batch]
            rows = rows[~is_ready]
            distances = distances[~is_ready]


class ProjectedIndex:
    """An index of one shard's vectors, backed by a kd-tree over ``n_projections`` random projections."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, n_projections: int, seed: int
    ) -> None:
        self._ids, self._vectors = ids, vectors
        self._project = make_gaussian_projection(vectors.shape[1], n_projections, seed)
        self._tree = KdTree(self._project(vectors))

    def search(
        self,
        query: np.ndarray,
        k: int,
        quantile: float,
        excluded_id: int | None,
        radius: float = math.inf,
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the ids and distances of the ``k`` nearest vectors found, and the number of candidates verified.

        Candidates are verified in order of projected distance, until the next projected squared distance
        exceeds ``quantile`` times the true squared distance of the current k-th nearest. If other shards
        have already returned ``k`` vectors within ``radius``, that distance is the initial bound.
        """
        ids = np.empty(0, np.int64)
        top_distances = np.empty(0)
        bound = radius * radius
        n_verified = 0
        for rows, projected_distances in self._tree.nearest_first(
            self._project(query[None])[0]
        ):
            is_candidate = projected_distances <= quantile * bound
            rows = rows[is_candidate & (self._ids[rows] != excluded_id)]
            n_verified += len(rows)
            exact = _squared_norms(self._vectors[rows] - query)
            in_bound = exact <= bound
            ids = np.append(ids, self._ids[rows[in_bound]])
            top_distances = np.append(top_distances, exact[in_bound])
            top_k = np.lexsort((ids, np.sqrt(top_distances)))[:k]
            ids = ids[top_k]
            top_distances = top_distances[top_k]
            bound = top_distances[-1] if len(top_distances) == k else bound
            if not is_candidate.all():
                break
        return ids, np.sqrt(top_distances), n_verified


def _squared_norms(rows: np.ndarray) -> np.ndarray:
    return np.einsum("nd,nd->n", rows, rows)
