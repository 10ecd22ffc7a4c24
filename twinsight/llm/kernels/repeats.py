"""Find repeated windows in a bounded set of byte strings by merging Burrows-Wheeler transforms."""

import numpy as np
import pyarrow as pa

from twinsight.llm.kernels import bwt, minimizers
from twinsight.llm.kernels.arrays import (
    distinct,
    expand_ranges,
    lengths_to_offsets,
    lengths_to_run_ids,
    chunk_by_size,
)
from twinsight.llm.kernels.batches import Batches, flatten_bytes

# Bytes per BWT shard, small enough for the sort to fit in the CPU cache.
SHARD_BYTES = 16 << 10

# A strip is a segment of consecutive windows that share a minimizer (``core``). ``places`` holds
# the offsets of the windows that represent an LCP interval. ``n_strips`` is the partition's strip
# count for that minimizer on the first such strip, and 0 on the rest. A strip is ``settled`` if all
# its representative windows repeat within its own partition; it is then only needed to detect
# repeats in other partitions.
STRIP_SCHEMA = "struct<data: binary, places: array<int>, core: long, n_strips: long, settled: boolean>"


def merge_pieces(pieces: pa.RecordBatch, window: int) -> Batches:
    """Yield the strips of the ``divided`` pieces, then the spans that repeat within ``pieces``.

    Each input row holds the ``data`` at offset ``start`` of the text ``key``, which occurs
    ``copies`` times. Output rows have ``key``, ``start``, ``end`` and ``strip``, which is null for
    repeated spans.
    """
    # Deduplicate the pieces before the BWT and weight each by its occurrence count.
    encoded = pieces["data"].dictionary_encode()
    # Shuffle so that similar strings land in different shards, which keeps the shard sorts fast.
    permutation = np.random.default_rng(0).permutation(len(encoded.dictionary))
    string_ids = np.argsort(permutation)[encoded.indices.to_numpy()]
    weights = np.bincount(string_ids, pieces["copies"].to_numpy())
    strings = encoded.dictionary.take(permutation)
    string_offsets, is_repeated, is_representative = _find_lcp_intervals(
        strings, weights, window
    )

    def build_span_batch(
        rows: np.ndarray,
        first_windows: np.ndarray,
        last_windows: np.ndarray,
        strips: pa.Array,
    ):
        shift = pieces["start"].to_numpy()[rows] - string_offsets[string_ids[rows]]
        return pa.record_batch(
            {
                "key": pieces["key"].take(rows),
                "start": (first_windows + shift).astype(np.int32),
                "end": (last_windows + shift + window).astype(np.int32),
                "strip": strips,
            }
        )

    string_to_row = np.empty(len(strings), np.int64)
    string_to_row[string_ids] = np.arange(len(string_ids))
    divided_ids = np.flatnonzero(pieces["divided"].take(string_to_row))
    segments, strips = _build_strips(
        strings.take(divided_ids),
        string_offsets[divided_ids],
        is_representative,
        is_repeated,
        window,
    )
    first_windows = string_offsets[divided_ids[segments.text]] + segments.start
    yield build_span_batch(
        string_to_row[divided_ids[segments.text]],
        first_windows,
        first_windows + segments.windows - 1,
        strips,
    )

    edges = np.flatnonzero(np.diff(is_repeated, prepend=False))
    first_windows, last_windows = edges[::2], edges[1::2] - 1
    span_offsets = np.searchsorted(first_windows, string_offsets)
    rows, span_ids = expand_ranges(
        span_offsets[string_ids], np.diff(span_offsets)[string_ids]
    )
    yield build_span_batch(
        rows,
        first_windows[span_ids],
        last_windows[span_ids],
        pa.nulls(len(rows), strips.type),
    )


def _find_lcp_intervals(
    strings: pa.Array, weights: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Return the terminated strings' offsets and two masks: whether each position's window repeats,
    and whether it is the first position in its LCP interval (the suffixes sharing a full window).
    """
    data, offsets = flatten_bytes(strings)
    symbols = bwt.to_terminated_symbols(data, offsets)
    sizes = np.diff(offsets) + 1
    string_offsets = lengths_to_offsets(sizes)
    shards = [
        bwt.transform(
            symbols[string_offsets[shard.start] : string_offsets[shard.stop]],
            string_offsets[shard.start],
        )
        for shard in chunk_by_size(sizes, SHARD_BYTES)
    ]
    merged, lcp = bwt.merge(shards, window)

    is_interval_start = lcp < window
    string_ids = lengths_to_run_ids(sizes)
    interval_ids = np.cumsum(is_interval_start) - 1
    occurrences = np.bincount(interval_ids, weights[string_ids[merged.starts]])
    is_repeated, is_representative = np.zeros((2, len(symbols)), bool)
    is_repeated[merged.starts] = (occurrences > 1)[interval_ids]
    is_representative[
        np.minimum.reduceat(merged.starts, np.flatnonzero(is_interval_start))
    ] = True
    has_full_window = (string_offsets[1:] - window)[string_ids] > np.arange(
        len(symbols)
    )
    return string_offsets, is_repeated & has_full_window, is_representative


def _build_strips(
    strings: pa.Array,
    string_offsets: np.ndarray,
    is_representative: np.ndarray,
    is_repeated: np.ndarray,
    window: int,
) -> tuple[minimizers.Segments, pa.StructArray]:
    """Build the strips containing representative windows of ``strings``, which start at ``string_offsets``."""
    data, offsets = flatten_bytes(strings)
    segments = minimizers.cut(data, offsets, window, window - window // 16)
    strip_ids, window_offsets = expand_ranges(
        np.zeros_like(segments.start), segments.windows
    )
    positions = (string_offsets[segments.text] + segments.start)[
        strip_ids
    ] + window_offsets
    is_selected = is_representative[positions]
    selected_ids, n_selected = distinct(strip_ids[is_selected])
    segments = minimizers.Segments(*(column[selected_ids] for column in segments))

    _, first_indices, counts = np.unique(
        segments.anchor, return_index=True, return_counts=True
    )
    n_strips = np.zeros(len(selected_ids), np.int64)
    n_strips[first_indices] = counts
    starts = offsets[segments.text] + segments.start
    sizes = segments.windows + window - 1
    fields = {
        "data": pa.array(
            [
                data[start : start + size].tobytes()
                for start, size in zip(starts, sizes)
            ],
            "binary",
        ),
        "places": pa.ListArray.from_arrays(
            lengths_to_offsets(n_selected), window_offsets[is_selected].astype(np.int32)
        ),
        "core": segments.anchor,
        "n_strips": n_strips,
        "settled": ~np.isin(
            selected_ids, strip_ids[is_selected & ~is_repeated[positions]]
        ),
    }
    return segments, pa.StructArray.from_arrays(list(fields.values()), list(fields))
