"""Hierarchical k-means tree with best-bin-first leaf traversal.

Based on Muja and Lowe, "Scalable Nearest Neighbor Algorithms for High Dimensional Data" (2014).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush
from itertools import count

import numpy as np

_ITERATIONS = 10
_SEED = 0
# Nodes at this depth become leaves regardless of size. Only heavily skewed data reaches it.
_MAX_DEPTH = 32


@dataclass(frozen=True)
class _Fork:
    """An internal node with one child per centroid: either another internal node or a leaf id."""

    centres: np.ndarray
    children: list["_Fork | int"]


@dataclass(frozen=True)
class KMeansTree:
    """A k-means tree with leaves numbered depth-first from 0, so a subtree's ids are contiguous."""

    root: _Fork | int
    leaves: int

    @classmethod
    def fit(cls, sample: np.ndarray, branching: int, leaf_size: int) -> "KMeansTree":
        """Split a sample until each leaf has at most ``leaf_size`` points or only identical ones."""
        leaf_ids = count()
        rng = np.random.default_rng(_SEED)

        def build_node(points: np.ndarray, depth: int) -> _Fork | int:
            if len(points) <= leaf_size or depth == _MAX_DEPTH:
                return next(leaf_ids)
            centroids = _kmeans(
                points, min(branching, -(-2 * len(points) // leaf_size)), rng
            )
            labels = _nearest(points, centroids)
            clusters = np.unique(labels)
            if len(clusters) == 1:
                return next(leaf_ids)
            return _Fork(
                centroids[clusters],
                [build_node(points[labels == i], depth + 1) for i in clusters],
            )

        return cls(build_node(sample, 0), next(leaf_ids))

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by following the nearest centroid at every level."""
        leaf_ids = np.empty(len(vectors), np.int32)
        stack = [(self.root, np.arange(len(vectors)))]
        while stack:
            node, indices = stack.pop()
            if isinstance(node, _Fork):
                labels = _nearest(vectors[indices], node.centres)
                stack += [
                    (node.children[i], indices[labels == i]) for i in np.unique(labels)
                ]
            else:
                leaf_ids[indices] = node
        return leaf_ids

    def best_bin_first(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf ids in best-bin-first order.

        Each descent follows the nearest centroids and pushes the other branches onto a priority
        queue keyed by distance. The next descent starts from the nearest queued branch.
        """
        tiebreaker = count()
        queue = [(0.0, next(tiebreaker), self.root)]
        while queue:
            node = heappop(queue)[2]
            while isinstance(node, _Fork):
                distances = np.square(node.centres - query).sum(axis=1).tolist()
                nearest, *unexplored = sorted(zip(distances, tiebreaker, node.children))
                for branch in unexplored:
                    heappush(queue, branch)
                node = nearest[2]
            yield node


def _nearest(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (np.square(centroids).sum(axis=1) - 2 * points @ centroids.T).argmin(axis=1)


def _kmeans(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Run Lloyd's algorithm with k-means++ initialisation, which never picks a point twice."""
    seeds = []
    min_sq_dists = np.full(len(points), np.inf)
    while len(seeds) < n_clusters and min_sq_dists.any():
        seeds.append(
            points[np.argmax(min_sq_dists / rng.exponential(size=len(points)))]
        )
        min_sq_dists = np.minimum(
            min_sq_dists, np.square(points - seeds[-1]).sum(axis=1)
        )
    centroids = np.array(seeds)
    for _ in range(_ITERATIONS):
        labels = _nearest(points, centroids)
        centroids = np.array(
            [points[labels == i].mean(axis=0) for i in np.unique(labels)]
        )
    return centroids
