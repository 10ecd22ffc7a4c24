"""Suffix array construction and search for a single shard of symbols."""

import numpy as np

from twinsight.llm.kernels.arrays import changes, lengths_to_offsets, run_starts


def suffix_array(symbols: np.ndarray, depth: int | None = None) -> np.ndarray:
    """Return the start positions of all suffixes of non-negative ``symbols`` in lexicographic order.

    If ``depth`` is set, suffixes that share a prefix of that length may appear in any order. Uses
    prefix doubling (Manber and Myers, 1993), skipping suffixes whose rank is already final.
    """
    n = len(symbols)
    if n == 0:
        return np.empty(0, np.int64)
    index_bits = n.bit_length()
    symbol_bits = (int(symbols.max()) + 1).bit_length()
    prefix_length = max(1, (63 - index_bits) // symbol_bits)
    padded = np.concatenate(
        [symbols.astype(np.int64) + 1, np.zeros(prefix_length, np.int64)]
    )
    keys = np.zeros(n, np.int64)
    for offset in range(prefix_length):
        keys = keys << symbol_bits | padded[offset : offset + n]

    # Ranks are 1-based so that the empty suffix at the end sorts first.
    order = np.arange(n)
    rank = np.zeros(n + 1, np.int64)
    active_rows = np.arange(n)
    while True:
        keys, permutation = _sort_with_indices(keys)
        starts = order[active_rows[permutation]]
        order[active_rows] = starts
        is_first = changes(keys)
        tied = np.flatnonzero(~(is_first & np.append(is_first[1:], True)))
        if not len(tied) or (depth and prefix_length >= depth):
            return order
        rank[starts] = active_rows[run_starts(is_first)] + 1
        active_rows = active_rows[tied]
        starts = starts[tied]
        keys = (
            np.cumsum(is_first[tied]) << index_bits
            | rank[np.minimum(starts + prefix_length, n)]
        )
        prefix_length *= 2


def find_ranges(
    symbols: np.ndarray,
    order: np.ndarray,
    query: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the range of the suffix array ``order`` matching each ``query[start : start + length]``.

    All patterns are searched together, one symbol at a time, starting from the bucket of their
    first symbol. A pattern containing a negative symbol gets an empty range. ``symbols`` must end
    with a sentinel that appears in no pattern.
    """
    buckets = lengths_to_offsets(np.bincount(symbols))
    first_symbols = query[starts]
    low = buckets.take(first_symbols, mode="clip")
    high = buckets.take(first_symbols + 1, mode="clip")
    cumulative_negatives = lengths_to_offsets(query < 0)
    high = np.where(
        cumulative_negatives[starts + lengths] > cumulative_negatives[starts], low, high
    )
    active = np.arange(len(starts))
    for depth in range(1, lengths.max(initial=0)):
        active = active[(low[active] < high[active]) & (depth < lengths[active])]
        targets = query[starts[active] + depth]
        shifted_symbols = symbols[depth:]
        low[active] = _lower_bound(
            shifted_symbols, order, targets, low[active], high[active]
        )
        high[active] = _lower_bound(
            shifted_symbols, order, targets + 1, low[active], high[active]
        )
    return low, high


def _lower_bound(symbols, order, targets, low, high) -> np.ndarray:
    """Binary search each range for the first row whose symbol is at least the target."""
    active = np.flatnonzero(low < high)
    while len(active):
        middle = (low[active] + high[active]) // 2
        is_below = symbols[order[middle]] < targets[active]
        low[active] = np.where(is_below, middle + 1, low[active])
        high[active] = np.where(is_below, high[active], middle)
        active = active[low[active] < high[active]]
    return low


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys and their original indices; twice as fast if both pack into an int64."""
    index_bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + index_bits > 63:
        indices = np.argsort(keys)
        return keys[indices], indices
    packed = np.sort(keys << index_bits | np.arange(len(keys)))
    return packed >> index_bits, packed & ((1 << index_bits) - 1)
