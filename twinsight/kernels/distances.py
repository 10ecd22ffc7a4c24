"""Exact k-nearest-neighbour search between two bounded blocks of vectors.

A distance is the sum of absolute differences, each multiplied by its dimension's sign. With all
signs +1 this is the L1 distance; a trained head may also reward a difference, giving a sign of -1.
"""

from collections.abc import Iterable, Iterator

import numpy as np

LEAF_ROWS = 256
LEAF_ITERATIONS = 4
BLOCK_VALUES = 2**17

# Exceeds the worst-case float32 rounding error of a sum over 64 values scaled to [-1, 1].
FILTER_TOLERANCE = 2e-3


def distance(left: np.ndarray, right: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Compute sign-weighted L1 distances along the last axis."""
    diffs = left - right
    return np.einsum("...d,d->...", np.abs(diffs, out=diffs), signs)


def widen_bounds(bounds: np.ndarray) -> np.ndarray:
    """Add a small tolerance to the bounds so that floating-point error cannot drop a tie."""
    return bounds + 1e-9 * (1 + np.abs(bounds))


def blocks(n_rows: int, values_per_row: int) -> Iterator[slice]:
    """Return row slices small enough for their temporary arrays to fit in the CPU cache."""
    step = max(1, BLOCK_VALUES // values_per_row)
    return (slice(start, start + step) for start in range(0, n_rows, step))


def euclidean_nearest(
    queries: np.ndarray, points: np.ndarray, count: int
) -> np.ndarray:
    """Return the unordered indexes of each query's ``count`` nearest points by L2 distance."""
    count = min(count, len(points))
    half_sq_norms = np.square(points).sum(axis=1) / 2
    nearest = np.empty((len(queries), count), np.int32)
    for block in blocks(len(queries), min(len(points), 2048)):
        costs = half_sq_norms - queries[block] @ points.T
        if count == 1:
            nearest[block] = costs.argmin(axis=1, keepdims=True)
        else:
            nearest[block] = costs.argpartition(count - 1, axis=1)[:, :count]
    return nearest


class TopKNeighbors:
    """Accumulates the ``count`` nearest points of each query, breaking ties by smaller id."""

    def __init__(self, queries: np.ndarray, count: int, signs: np.ndarray):
        self._queries = queries
        self._count = count
        self._signs = signs
        self.bounds = np.full(len(queries), np.inf)
        self._found = []
        self._n_new = 0

    def search(self, query_idx: np.ndarray, point_blocks: Iterable[tuple]) -> None:
        """Search blocks of (ascending ids, points, leaf ids) for the queries at ``query_idx``."""
        for ids, points, leaf_ids in point_blocks if len(query_idx) else ():
            queries = self._queries[query_idx]
            bounds = self.bounds[query_idx]
            matches = nearest_in_block(
                queries, points, self._count, bounds, self._signs, leaf_ids
            )
            self._found.append((query_idx[matches[0]], ids[matches[1]], matches[2]))
            self._n_new += len(matches[0])
            if self._n_new >= len(self.bounds) or np.isinf(bounds).any():
                self.result()

    def result(self) -> tuple[np.ndarray, ...]:
        """Return query indexes, point ids, distances and 1-based ranks, and tighten ``bounds``."""
        query_idx, point_ids, dists, ranks = _best(self._found, self._count)
        self._found, self._n_new = [(query_idx, point_ids, dists)], 0
        self.bounds[query_idx[ranks == self._count]] = dists[ranks == self._count]
        return query_idx, point_ids, dists, ranks


def nearest_in_block(
    queries, points, count: int, bounds, signs, leaf_ids=None
) -> tuple[np.ndarray, ...]:
    """Find each query's ``count`` nearest points within its bound, breaking ties by point index.

    Returns exact results as query indexes, point indexes and distances. ``leaf_ids`` assigns the
    points to small clusters, and affects only performance.
    """
    leaf_ids = assign_leaves(points) if leaf_ids is None else leaf_ids
    if len(points) > count and np.isinf(bounds).any():
        seeds = euclidean_nearest(queries, points, count).T
        seed_bounds = np.max(
            [distance(queries, points[seed], signs) for seed in seeds], axis=0
        )
        bounds = np.minimum(bounds, seed_bounds)
    bounds = widen_bounds(bounds)
    matches = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    for query_idx, point_idx in _candidates(queries, points, bounds, signs, leaf_ids):
        dists = distance(
            queries.take(query_idx, axis=0), points.take(point_idx, axis=0), signs
        )
        in_bound = dists <= bounds[query_idx]
        matches.append((query_idx[in_bound], point_idx[in_bound], dists[in_bound]))
    return _best(matches, count)[:3]


def assign_leaves(points: np.ndarray) -> np.ndarray:
    """Cluster the points with k-means into leaves of about ``LEAF_ROWS`` points each."""
    points = np.float32(points / max(np.abs(points).max(), 1e-30))
    centres = points[::LEAF_ROWS]
    for _ in range(LEAF_ITERATIONS):
        leaf_ids = euclidean_nearest(points, centres, 1)[:, 0]
        centres = np.array([points[leaf].mean(axis=0) for leaf in _members(leaf_ids)])
    return leaf_ids


def _best(matches: list[tuple], count: int) -> tuple[np.ndarray, ...]:
    """Merge (query, point, distance) batches and return each query's top ``count`` with ranks."""
    query_idx, point_idx, dists = map(np.concatenate, zip(*matches))
    order = np.lexsort((point_idx, dists, query_idx))
    ranks = np.arange(1, len(order) + 1) - np.searchsorted(
        query_idx[order], query_idx[order]
    )
    top_k = order[ranks <= count]
    return query_idx[top_k], point_idx[top_k], dists[top_k], ranks[ranks <= count]


def _candidates(
    queries, points, bounds, signs, leaf_ids
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield query and point indexes of pairs whose float32 distance is within the query's bound.

    A leaf's radius prunes most queries. For the rest, ``|q - x| >= s(q - x)`` holds for any
    sign ``s``. Taking ``s`` from the leaf's centre gives a tight lower bound at the cost of
    one matrix multiplication.
    """
    scale = max(queries.max(), -queries.min(), points.max(), -points.min(), 1e-30)
    queries, points = (np.float32(vectors / scale) for vectors in (queries, points))
    limits = np.float32((bounds / scale).clip(-1e30, 1e30) + FILTER_TOLERANCE)
    signs = np.float32(signs)
    negative_dims = np.flatnonzero(signs < 0)
    leaves = list(_members(leaf_ids))
    centres = np.array([points[leaf].mean(axis=0) for leaf in leaves])
    for leaf, centre, centre_dists in zip(
        leaves, centres, _pairwise_distances(centres, queries, signs)
    ):
        leaf_points = points[leaf]
        margins = centre_dists - limits
        offsets = np.ascontiguousarray((leaf_points - centre).T)
        offsets[negative_dims] = np.abs(offsets[negative_dims])
        nearby_idx = np.flatnonzero(margins <= np.abs(offsets).sum(axis=0).max())
        # The signs below are +/-0.5 rather than +/-1, so halve the margins to match.
        margins = margins[nearby_idx] / 2
        for block in blocks(len(nearby_idx), len(leaf) + len(centre)):
            block_queries = queries.take(nearby_idx[block], axis=0)
            half_signs = np.float32(block_queries > centre)
            half_signs[:, negative_dims] = 1
            half_signs -= 0.5
            pair_idx = np.flatnonzero(half_signs @ offsets >= margins[block, None])
            for pair_block in blocks(len(pair_idx), 2 * len(centre)):
                query_idx, point_idx = np.divmod(pair_idx[pair_block], len(leaf))
                approx_dists = distance(
                    block_queries.take(query_idx, axis=0),
                    leaf_points.take(point_idx, axis=0),
                    signs,
                )
                query_idx = nearby_idx[block][query_idx]
                if (in_bound := approx_dists <= limits[query_idx]).any():
                    yield query_idx[in_bound], leaf[point_idx[in_bound]]


def _pairwise_distances(
    centres: np.ndarray, queries: np.ndarray, signs: np.ndarray
) -> np.ndarray:
    """Compute the ``[centre, query]`` distance matrix.

    Uses ``|a - b| = 2 max(a, b) - a - b`` so that each distance takes a single pass.
    """
    max_sums = np.empty((len(centres), len(queries)), queries.dtype)
    for block in blocks(len(queries), 2 * len(signs)):
        buffer = np.empty_like(queries[block])
        for row, centre in zip(max_sums, centres):
            buffer[...] = centre
            row[block] = np.maximum(queries[block], buffer, out=buffer) @ signs
    return 2 * max_sums - queries @ signs - (centres @ signs)[:, None]


def _members(leaf_ids: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the point indexes of each leaf, splitting oversized leaves."""
    order = leaf_ids.argsort(kind="stable")
    for leaf in np.split(order, np.flatnonzero(np.diff(leaf_ids[order])) + 1):
        yield from np.array_split(leaf, 1 + len(leaf) // (4 * LEAF_ROWS))
