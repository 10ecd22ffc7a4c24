"""A vantage-point tree (Yianilos, 1993) over 64-bit fingerprints, using Hamming distance.

Each node routes a point to its inner or outer child by distance from the node's vantage point. By
the triangle inequality, a query's distance to the boundary is a lower bound on its distance to any
point on the other side. Each level measures distance on a disjoint band of bits, so the bounds
along a path are additive: every boundary crossing reduces the query's remaining radius (its slack),
and a branch is pruned when the slack would become negative.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from twinsight.llm.kernels.arrays import (
    expand_ranges,
    lengths_to_offsets,
    chunk_by_size,
)

# Candidate vantage points per node; the one with the most balanced split is chosen.
N_VANTAGE_CANDIDATES = 4

# Block sizes for tree traversal (in queries) and distance computation (in comparisons).
QUERY_BLOCK_SIZE = 1024
COMPARISON_BLOCK_SIZE = 1 << 18


class TreeLevel(NamedTuple):
    """A level's band mask, and the vantage point and radius of each of its nodes."""

    band: np.uint64
    vantage: np.ndarray
    radius: np.ndarray


def make_band_masks(depth: int) -> list[np.uint64]:
    """Split the 64 bits round-robin into ``depth`` disjoint masks, one per level."""
    return [
        np.uint64(sum(1 << bit for bit in range(level, 64, depth)))
        for level in range(depth)
    ]


def build_tree(points: np.ndarray, band_masks: Sequence[np.uint64]) -> list[TreeLevel]:
    """Build a complete tree with one level per band, balanced for ``points``."""
    rng, levels = np.random.default_rng(0), []
    node_ids = np.zeros(len(points), np.int64)
    for band in band_masks:
        n_nodes = 1 << len(levels)
        n_distances = int(band).bit_count() + 1
        best = TreeLevel(band, np.zeros(n_nodes, np.uint64), np.zeros(n_nodes, np.int8))
        min_imbalance = np.full(n_nodes, len(points) + 1)
        for _ in range(N_VANTAGE_CANDIDATES):
            vantage = np.zeros(n_nodes, np.uint64)
            permutation = rng.permutation(len(points))
            vantage[node_ids[permutation]] = points[permutation]
            bin_ids = node_ids * n_distances + _hamming_distance(
                points, vantage[node_ids], band
            )
            counts = np.bincount(bin_ids, minlength=n_nodes * n_distances)
            n_inside = counts.reshape(n_nodes, n_distances).cumsum(axis=1)
            imbalance = np.abs(2 * n_inside - n_inside[:, -1:])
            is_better = imbalance.min(axis=1) < min_imbalance
            min_imbalance[is_better] = imbalance.min(axis=1)[is_better]
            best.vantage[is_better] = vantage[is_better]
            best.radius[is_better] = imbalance.argmin(axis=1)[is_better]
        levels.append(best)
        node_ids = 2 * node_ids + (
            _hamming_distance(points, best.vantage[node_ids], band)
            > best.radius[node_ids]
        )
    return levels


def reach(
    levels: Sequence[TreeLevel], points: np.ndarray, slack: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ``(point, leaf, remaining slack)`` for every leaf that may hold a match within ``slack``.

    The first ``len(points)`` entries are the points' own leaves.
    """
    point_ids = np.arange(len(points))
    node_ids = np.zeros(len(points), np.int64)
    for level in levels:
        margin = (
            _hamming_distance(points[point_ids], level.vantage[node_ids], level.band)
            - level.radius[node_ids]
        )
        is_outside = margin > 0
        remaining_slack = slack - np.where(is_outside, margin, 1 - margin)
        crossing_indices = np.flatnonzero(remaining_slack >= 0)
        node_ids = 2 * node_ids + is_outside
        point_ids = np.concatenate([point_ids, point_ids[crossing_indices]])
        node_ids = np.concatenate([node_ids, node_ids[crossing_indices] ^ 1])
        slack = np.concatenate([slack, remaining_slack[crossing_indices]])
    return point_ids, node_ids, slack


class Subtree:
    """The lower levels of the tree, with the fingerprints of one shard in their leaves."""

    def __init__(self, points: np.ndarray, band_masks: Sequence[np.uint64]):
        self._levels = build_tree(points, band_masks)
        _, leaves, _ = reach(self._levels, points, np.zeros(len(points), np.int8))
        self._points = points[np.argsort(leaves)]
        self._sizes = np.bincount(leaves, minlength=1 << len(band_masks))
        self._starts = lengths_to_offsets(self._sizes)

    def pairs(
        self, queries: np.ndarray, slack: np.ndarray, radius: int
    ) -> Iterator[np.ndarray]:
        """Yield ``[2, pair]`` blocks pairing each query with every other fingerprint within ``radius``."""
        for start in range(0, len(queries), QUERY_BLOCK_SIZE):
            block = slice(start, start + QUERY_BLOCK_SIZE)
            query_ids, leaves, _ = reach(self._levels, queries[block], slack[block])
            probes = queries[block][query_ids]
            sizes = self._sizes[leaves]
            for chunk in chunk_by_size(sizes, COMPARISON_BLOCK_SIZE):
                probe_ids, point_ids = expand_ranges(
                    self._starts[leaves[chunk]], sizes[chunk]
                )
                left = probes[chunk][probe_ids]
                right = self._points[point_ids]
                matches = np.flatnonzero(
                    (np.bitwise_count(left ^ right) <= radius) & (left != right)
                )
                yield np.stack([left[matches], right[matches]])


def _hamming_distance(
    points: np.ndarray, vantage: np.ndarray, band: np.uint64
) -> np.ndarray:
    return np.bitwise_count((points ^ vantage) & band).astype(np.int8)
