"""A forest of random-projection trees over the vectors of one shard (Dasgupta and Freund, 2008)."""

import heapq
import math
from dataclasses import dataclass

import numpy as np

from wardledger.llm.batches import expand_ranges, sorted_distinct


@dataclass(frozen=True)
class ForestSettings:
    """Forest size parameters and the total number of leaves a query searches across all trees."""

    trees: int = 48
    leaf_size: int = 32
    leaves_searched: int = 256
    seed: int = 0

    def __post_init__(self):
        if min(self.trees, self.leaves_searched) < 1 or self.leaf_size < 2:
            raise ValueError(
                "A forest needs a tree, a leaf to search, and room for 2 vectors in a leaf."
            )


class RandomProjectionForest:
    """Balanced trees over unit vectors. Each level has a random direction, and each node splits at its median.

    Nodes use binary heap indexing: the root is 1, and the children of ``n`` are ``2n`` and ``2n + 1``.
    """

    def __init__(self, unit_vectors: np.ndarray, settings: ForestSettings):
        size, dimensions = unit_vectors.shape
        rng = np.random.default_rng(settings.seed)
        self._settings = settings
        self._depth = max(0, math.ceil(math.log2(size / settings.leaf_size)))
        self._directions = np.array(
            [_directions(rng, self._depth, dimensions) for _ in range(settings.trees)]
        )
        self._leaf_bounds = np.arange(2**self._depth + 1) * size >> self._depth
        trees = [
            _build_tree(directions @ unit_vectors.T) for directions in self._directions
        ]
        self._members = np.concatenate([order for order, _ in trees])
        self._splits = [splits for _, splits in trees]
        self._size = size

    def candidates(self, query_vector: np.ndarray, min_candidates: int) -> np.ndarray:
        """Return vector indices from the leaves nearest the query: at least ``min_candidates``, if that many exist."""
        projections = (self._directions @ query_vector).tolist()
        num_leaves = self._settings.leaves_searched
        while True:
            trees, leaves = np.array(self._nearest_leaves(projections, num_leaves)).T
            starts = self._leaf_bounds[leaves]
            ends = self._leaf_bounds[leaves + 1]
            indices = sorted_distinct(
                self._members[expand_ranges(trees * self._size + starts, ends - starts)]
            )
            if len(indices) >= min(min_candidates, self._size):
                return indices
            num_leaves *= 2

    def _nearest_leaves(
        self, projections: list[list[float]], num_leaves: int
    ) -> list[tuple[int, int]]:
        """Search all trees with one priority queue, ordering unvisited branches by squared distance to the query."""
        queue = [(0.0, tree, 1) for tree in range(self._settings.trees)]
        leaves = []
        while queue and len(leaves) < num_leaves:
            distance, tree, node = heapq.heappop(queue)
            splits = self._splits[tree]
            for projection in projections[tree][node.bit_length() - 1 :]:
                margin = projection - splits[node]
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (distance + margin * margin, tree, node ^ 1))
            leaves.append((tree, node - 2**self._depth))
        return leaves


def _directions(rng: np.random.Generator, count: int, dimensions: int) -> np.ndarray:
    """Sample random unit vectors, mutually orthogonal if ``count`` does not exceed ``dimensions``."""
    samples = rng.standard_normal((dimensions, count))
    return (
        np.linalg.qr(samples).Q
        if 0 < count <= dimensions
        else samples / np.linalg.norm(samples, axis=0)
    ).T


def _build_tree(projections: np.ndarray) -> tuple[np.ndarray, list[float]]:
    """Build a tree level by level, returning the vector indices in leaf order and each internal node's threshold."""
    size = projections.shape[1]
    order = np.arange(size, dtype=np.int32)
    splits = [math.nan]
    for level, values in enumerate(projections):
        bounds = np.arange(2 ** (level + 1) + 1) * size >> level + 1
        nodes = np.repeat(np.arange(2**level), np.diff(bounds[::2]))
        # Projections lie in [-1, 1], so an offset of 4 per node sorts vectors within each node.
        order = order[np.argsort(4 * nodes + values[order])]
        midpoints = bounds[1::2]
        splits += (
            (values[order[midpoints - 1]] + values[order[midpoints]]) / 2
        ).tolist()
    return order, splits
