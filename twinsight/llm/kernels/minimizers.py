"""Split texts into segments so that identical windows land in segments with the same anchor.

A window's anchor is its minimizer: the fixed-length substring with the lowest hash (Roberts et al.,
2004). It depends only on the window's own bytes, and adjacent windows usually share it.
"""

from typing import NamedTuple

import numpy as np

from twinsight.llm.kernels.arrays import changes

# Windows processed per block, so that the working arrays fit in the CPU cache.
BLOCK_WINDOWS = 32_768

# Periodic text can keep the same anchor indefinitely, so cap segments at about this many windows.
MAX_SEGMENT_WINDOWS = 1024

# An odd multiplier that mixes bits well: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITION_MASK = np.uint64(0xFFFFFF)


class Segments(NamedTuple):
    """Runs of consecutive windows that share an anchor.

    ``echoes`` is true if the anchor occurs at multiple positions in the segment.
    """

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    echoes: np.ndarray


def cut(
    data: np.ndarray, offsets: np.ndarray, window: int, anchor_length: int
) -> Segments:
    """Split texts into segments that together cover every window exactly once."""
    blocks = [Segments(*[np.empty(0, np.int64)] * 4, np.empty(0, bool))]
    for block_start in range(0, len(data) - window + 1, BLOCK_WINDOWS):
        hashes = _substring_hashes(
            data[block_start : block_start + BLOCK_WINDOWS + window - 1], anchor_length
        )
        blocks.append(
            _segment_block(hashes, offsets - block_start, window, anchor_length)
        )
    return Segments(*map(np.concatenate, zip(*blocks, strict=True)))


def _segment_block(
    hashes: np.ndarray, offsets: np.ndarray, window: int, anchor_length: int
) -> Segments:
    indexed_hashes = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    minimizers = _sliding_minimum(indexed_hashes, window - anchor_length + 1)
    is_run_start = changes(minimizers)
    boundaries = np.concatenate([offsets, offsets - window + 1])
    is_run_start[boundaries[(boundaries >= 0) & (boundaries < len(is_run_start))]] = (
        True
    )

    run_starts = np.flatnonzero(is_run_start)
    text_idx = np.searchsorted(offsets, run_starts, side="right") - 1
    start = run_starts - offsets[text_idx]
    in_bounds = run_starts + window <= offsets[text_idx + 1]
    anchors = hashes[minimizers[run_starts] & _POSITION_MASK].view(np.int64)
    is_new_segment = changes(anchors) | changes(text_idx) | changes(in_bounds)
    first_runs = np.flatnonzero(is_new_segment | changes(start // MAX_SEGMENT_WINDOWS))
    n_windows = np.diff(run_starts[first_runs], append=len(is_run_start))
    has_repeated_anchor = np.diff(first_runs, append=len(run_starts)) > 1
    columns = (
        text_idx[first_runs],
        start[first_runs],
        n_windows,
        anchors[first_runs],
        has_repeated_anchor,
    )
    return Segments(*(column[in_bounds[first_runs]] for column in columns))


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of ``length`` bytes by repeatedly combining hashes of shorter ones."""
    span = 8 if length >= 8 else 1
    hashes = np.ndarray(len(data) - span + 1, f"<u{span}", data, strides=1).astype(
        np.uint64
    )
    while span < length:
        step = min(span, length - span)
        combined = hashes[:-step] * _HASH_MULTIPLIER
        combined ^= combined >> np.uint64(29)
        combined += hashes[step:]
        hashes, span = combined, span + step
    return hashes * _HASH_MULTIPLIER


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span = span + step
    return values
