"""Build and merge Burrows-Wheeler transforms (BWTs) of collections of byte strings.

A BWT has one row per suffix of its strings, in sorted order, and stores the symbol preceding each
suffix. BWTs are merged by refining their interleave (Holt and McMillan, 2014), which also yields
the longest common prefix (LCP) array (Egidi and Manzini, 2017). Merging does not need the strings.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from twinsight.llm.kernels.arrays import changes, expand_ranges, lengths_to_offsets
from twinsight.llm.kernels.suffix_array import suffix_array

# String terminator, which matches no symbol, including itself. Bytes are encoded as value + 1.
END = 0


class BurrowsWheelerTransform(NamedTuple):
    """The preceding symbol (``before``) and start position (``starts``) of each sorted suffix."""

    before: np.ndarray
    starts: np.ndarray


def to_terminated_symbols(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Encode concatenated byte strings as symbols, appending ``END`` to each string."""
    return np.insert(data.astype(np.uint16) + 1, offsets[1:], END)


def transform(symbols: np.ndarray, offset: int = 0) -> BurrowsWheelerTransform:
    """Build the BWT of a shard from ``to_terminated_symbols``, with positions from ``offset``."""
    # Remap to a dense alphabet so that more symbols fit into each sort key.
    order = suffix_array(np.cumsum(np.bincount(symbols) > 0)[symbols])
    return BurrowsWheelerTransform(symbols[order - 1], order + offset)


def merge(
    shards: Sequence[BurrowsWheelerTransform], depth: int, max_stride: int = 8
) -> tuple[BurrowsWheelerTransform, np.ndarray]:
    """Return the merged BWT, sorted by the first ``depth`` symbols, and its LCP array.

    The interleave has one block per prefix of h symbols. Stepping every row back by one stride
    within its own shard extends that order to prefixes one stride longer, and a boundary that first
    appears in that pass marks an LCP of h. Only rows that just moved to a new block can split
    another block, so each pass reads only those rows.

    Each LCP value is relative to the previous row, capped at ``depth`` and rounded down to whole
    strides. The stride is the largest divisor of ``depth`` that is at most ``max_stride`` and whose
    symbols fit in a 64-bit word.
    """
    before, starts = map(np.concatenate, zip(*shards, strict=True))
    codes = (np.cumsum(np.bincount(before) > 0) - 1).astype(np.uint64)
    symbol_bits = max(int(codes[-1]).bit_length(), 1)
    stride = max(
        n for n in range(1, min(max_stride, 64 // symbol_bits) + 1) if depth % n == 0
    )
    last_symbol_mask = (1 << symbol_bits) - 1

    # Per shard, decode the first stride of each row and find the row one stride earlier.
    prefixes = np.empty(len(before), np.uint64)
    predecessors = np.full(len(before), -1)
    for shard, base in zip(
        shards, lengths_to_offsets([len(s.before) for s in shards]), strict=False
    ):
        shard_prefixes, successors = _pack_prefix_symbols(
            shard.before, codes, symbol_bits, stride
        )
        (full_rows,) = (shard_prefixes & last_symbol_mask).nonzero()
        (
            prefixes[base : base + len(successors)],
            predecessors[base + successors[full_rows]],
        ) = (shard_prefixes, base + full_rows)

    # Each shard is already sorted, so a stable sort only has to merge the runs.
    rows = prefixes.argsort(kind="stable")
    prefixes = prefixes[rows]
    is_run_start = changes(prefixes) | (prefixes & last_symbol_mask == END)
    source_blocks = np.zeros(len(rows), np.int64)
    interleave = _Interleave(len(rows), depth)
    for prefix_length in range(0, depth, stride):
        rows, source_blocks = interleave.divide(
            rows, is_run_start, source_blocks, prefix_length
        )
        rows = predecessors[rows]
        unresolved = interleave.by_block(rows)
        if not len(unresolved):
            break
        rows = rows[unresolved]
        source_blocks = source_blocks[unresolved]
        is_run_start = changes(source_blocks)

    order = interleave.rows_in_order()
    return BurrowsWheelerTransform(before[order], starts[order]), interleave.common[:-1]


def _pack_prefix_symbols(
    before: np.ndarray, codes: np.ndarray, symbol_bits: int, n_symbols: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's first ``n_symbols`` symbols as a packed word, and the row following them."""
    next_rows = before.argsort(kind="stable")
    first_codes = codes[before[next_rows]]
    n_terminators = np.count_nonzero(before == END)
    next_rows[:n_terminators] = np.arange(n_terminators)
    packed, rows = first_codes, next_rows
    for _ in range(n_symbols - 1):
        packed = packed << np.uint64(symbol_bits) | first_codes[rows]
        rows = next_rows[rows]
    return packed, rows


class _Interleave:
    """The partially resolved merge order: blocks of rows, each covering a range of positions."""

    def __init__(self, n_rows: int, depth: int):
        self._block_of = np.zeros(n_rows, np.int64)
        self._n_blocks = 1
        self._depth = depth
        self._start = np.zeros(n_rows, np.int64)
        self._size = np.full(n_rows, n_rows)
        # True if a block sorts after the block it was split from, false if before.
        self._left_upwards = np.zeros(n_rows, bool)
        self.common = np.full(n_rows + 1, depth, np.int32)
        self.common[[0, n_rows]] = 0

    def by_block(self, rows: np.ndarray) -> np.ndarray:
        """Return the indices of ``rows`` in multi-row blocks, sorted by block. Skips rows of -1."""
        blocks = self._block_of[rows]
        (indices,) = ((rows >= 0) & (self._size[blocks] > 1)).nonzero()
        return np.sort(blocks[indices] << 32 | indices) & 0xFFFFFFFF

    def divide(
        self,
        rows: np.ndarray,
        is_run_start: np.ndarray,
        source_blocks: np.ndarray,
        prefix_length: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split each run of ``rows`` off its block, in the direction its source block moved.

        The remaining rows keep the block id; if none remain, the largest run keeps it. Returns the
        rows of the new blocks in order, with their block ids.
        """
        old_blocks = self._block_of[rows]
        (run_offsets,) = (is_run_start | changes(old_blocks)).nonzero()
        sizes = np.concatenate([run_offsets[1:], [len(rows)]]) - run_offsets
        moves_up = self._left_upwards[source_blocks[run_offsets]]
        old_blocks = old_blocks[run_offsets]
        is_first_run = changes(old_blocks)
        (first_runs,), group_ids = is_first_run.nonzero(), is_first_run.cumsum() - 1
        blocks = old_blocks[first_runs]
        base = self._start[blocks]
        n_remaining = self._size[blocks] - np.add.reduceat(sizes, first_runs)

        starts = (
            (base - run_offsets[first_runs])[group_ids]
            + run_offsets
            + n_remaining[group_ids] * moves_up
        )
        n_below = sizes * ~moves_up
        self.common[starts + n_below] = np.minimum(
            self.common[starts + n_below], prefix_length
        )

        largest_runs = (
            np.maximum.reduceat(sizes << 32 | np.arange(len(sizes)), first_runs)
            & 0xFFFFFFFF
        )
        retained_starts = np.where(
            n_remaining,
            base + np.add.reduceat(n_below, first_runs),
            starts[largest_runs],
        )
        self._start[blocks], self._size[blocks] = retained_starts, np.where(
            n_remaining, n_remaining, sizes[largest_runs]
        )

        shifts = starts - retained_starts[group_ids]
        (moved_runs,) = shifts.nonzero()
        new_blocks = slice(self._n_blocks, self._n_blocks + len(moved_runs))
        self._start[new_blocks], self._size[new_blocks] = (
            starts[moved_runs],
            sizes[moved_runs],
        )
        self._left_upwards[new_blocks], self._n_blocks = (
            shifts[moved_runs] > 0,
            new_blocks.stop,
        )
        run_ids, row_indices = expand_ranges(
            run_offsets[moved_runs], self._size[new_blocks]
        )
        rows = rows[row_indices]
        blocks = new_blocks.start + run_ids
        self._block_of[rows] = blocks
        return rows, blocks

    def rows_in_order(self) -> np.ndarray:
        """Return the row at each position, placing one row at each block start and then the rest."""
        rows = np.arange(len(self._block_of))
        block_starts = self._start[self._block_of]
        order = np.empty_like(rows)
        order[block_starts] = rows
        unplaced = np.flatnonzero(order[block_starts] != rows)
        order[self.common[:-1] == self._depth] = unplaced[
            np.argsort(block_starts[unplaced])
        ]
        return order
