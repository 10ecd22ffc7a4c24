"""Index arithmetic for ragged arrays, stored as flat arrays of variable-length runs."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np


def changes(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask that is true at the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def run_starts(mask: np.ndarray) -> np.ndarray:
    """Return, for each position, the index of the last true element at or before it."""
    return np.maximum.accumulate(np.arange(len(mask)) * mask)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each concatenated run, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the run index of each element of the concatenated runs."""
    return np.repeat(np.arange(len(lengths)), lengths)


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges into parallel arrays of range indices and the values in each range."""
    range_ids = lengths_to_run_ids(lengths)
    return (
        range_ids,
        np.arange(len(range_ids))
        + (starts - lengths_to_offsets(lengths)[:-1])[range_ids],
    )


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into consecutive slices, each smaller than ``limit`` excluding its last item."""
    starts = np.flatnonzero(changes(lengths_to_offsets(sizes)[:-1] // limit))
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(sizes)]))


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their counts."""
    values = np.sort(values)
    starts = np.flatnonzero(changes(values))
    return values[starts], np.diff(starts, append=len(values))
