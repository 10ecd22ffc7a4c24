"""Find n-gram overlap between a shard of documents and blocks of benchmark items.

Windows are deduplicated within each block before searching. A summary therefore uses memory
proportional to the number of items plus occurrences, even when many items share a passage that a
document repeats many times.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from twinsight.llm.kernels.arrays import (
    distinct,
    expand_ranges,
    lengths_to_offsets,
    chunk_by_size,
)
from twinsight.llm.kernels.suffix_array import find_ranges, suffix_array
from twinsight.llm.kernels.words import ALPHANUMERIC_TABLE, split_words

# Number of (item, document match) pairs processed per chunk.
PAIR_BLOCK_SIZE = 1 << 20

# Sentinels that never match: one separates documents, the other separates items and stands for
# their out-of-vocabulary words.
_DOCUMENT_EDGE, _NO_WORD = 0, -1


class BenchmarkBlock:
    """A block of benchmark items concatenated into ``words``, with the suffixes to search for.

    Per suffix, ``item`` is the item index, ``starts`` is the position, and ``lengths`` and
    ``window`` are the length and ID of its first window. ``examples`` holds one representative
    suffix per distinct window.
    """

    def __init__(self, items: pa.RecordBatch, width: int):
        words, counts = split_words(items["text"], ALPHANUMERIC_TABLE)
        encoded = words.dictionary_encode()
        self.ids = items["item_id"]
        self.vocabulary = encoded.dictionary
        self.words, self.firsts = _join_with_separators(
            encoded.indices.to_numpy(), counts, _NO_WORD
        )

        window_lengths = np.minimum(counts, width)
        self.item, self.starts = expand_ranges(
            self.firsts[:-1], (counts - window_lengths + 1) * (counts > 0)
        )
        self.lengths = self.window = window_lengths[self.item]
        for offset in range(width):
            word = self.words[self.starts + np.minimum(offset, self.lengths - 1)]
            self.window = pd.factorize(self.window * len(self.vocabulary) + word)[0]
        self.examples = np.unique(self.window, return_index=True)[1]
        window_ids, self._holders = np.divmod(
            distinct(self.window << 32 | self.item)[0], 2**32
        )
        self._n_holders = np.bincount(window_ids)

    def spelled_in(self, vocabulary: pa.Array) -> np.ndarray:
        """Re-encode the words as the symbols of a shard with the given vocabulary."""
        shard_symbols = pc.add(pc.index_in(self.vocabulary, value_set=vocabulary), 1)
        return np.append(shard_symbols.fill_null(_NO_WORD).to_numpy(), _NO_WORD)[
            self.words
        ]

    def holding(
        self, doc_idx: np.ndarray, window: np.ndarray
    ) -> tuple[np.ndarray, pa.Array]:
        """Join documents to items on window and return the distinct (document, item ID) pairs."""
        doc_idx, window = np.divmod(distinct(doc_idx << 32 | window)[0], 2**32)
        offsets = lengths_to_offsets(self._n_holders)[window]
        sizes = self._n_holders[window]
        completed, pairs = [], np.empty(0, np.int64)
        for chunk in chunk_by_size(sizes, PAIR_BLOCK_SIZE):
            row, pos = expand_ranges(offsets[chunk], sizes[chunk])
            is_complete = pairs >> 32 < doc_idx[chunk.start]
            completed.append(pairs[is_complete])
            new_pairs = doc_idx[chunk][row] << 32 | self._holders[pos]
            pairs = distinct(np.append(pairs[~is_complete], new_pairs))[0]
        doc_idx, item_idx = np.divmod(np.concatenate([*completed, pairs]), 2**32)
        return doc_idx, self.ids.take(item_idx)


class CorpusShard:
    """Concatenated documents, indexed by a suffix array sorted on the first ``width`` words."""

    def __init__(self, texts: pa.Array, width: int):
        words, self._counts = split_words(texts, ALPHANUMERIC_TABLE)
        encoded = words.dictionary_encode()
        self._width = width
        symbols = encoded.indices.to_numpy() + 1
        self._symbols, self._firsts = _join_with_separators(
            symbols, self._counts, _DOCUMENT_EDGE
        )
        self._vocabulary, self._order = encoded.dictionary, suffix_array(
            self._symbols, width
        )

    def summary(self, blocks: Iterable[BenchmarkBlock]) -> pa.StructArray:
        """Return each document's word count, matched spans, matched item IDs and longest match."""
        match_lengths = np.zeros(len(self._symbols), np.int64)
        doc_indices = [np.empty(0, np.int64)]
        item_ids = [pa.array([], pa.string())]
        for block in blocks:
            low, high = self._ranges(block, block.spelled_in(self._vocabulary))
            window, row = expand_ranges(low, high - low)
            pos = self._order[row]
            length = block.lengths[block.examples[window]]
            full_width = np.flatnonzero(length == self._width)
            full_width = full_width[np.argsort(pos[full_width])]
            has_match = (low < high)[block.window]
            sides = (pos[full_width], window[full_width]), (
                block.starts[has_match],
                block.window[has_match],
            )
            length[full_width] += _longest_match_lengths(*sides) - 1
            np.maximum.at(match_lengths, pos, length)
            for acc, values in zip(
                (doc_indices, item_ids), block.holding(self._document(pos), window)
            ):
                acc.append(values)
        doc_indices = np.concatenate(doc_indices)
        item_ids = self._lists(
            doc_indices, pa.concat_arrays(item_ids).take(np.argsort(doc_indices))
        )
        fields = {"n_words": self._counts, "item_ids": item_ids} | self._hits(
            match_lengths
        )
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    def matches(self, block: BenchmarkBlock) -> Iterator[tuple[np.ndarray, dict]]:
        """Yield all maximal matches as (document indices, match columns), in chunks of items."""
        query = block.spelled_in(self._vocabulary)
        low, high = (bound[block.window] for bound in self._ranges(block, query))
        item_offsets = np.searchsorted(block.item, np.arange(len(block.ids) + 1))
        for chunk in chunk_by_size(
            np.diff(lengths_to_offsets(high - low)[item_offsets]), PAIR_BLOCK_SIZE
        ):
            rows = slice(item_offsets[chunk.start], item_offsets[chunk.stop])
            starts = block.starts[rows]
            lengths = block.lengths[rows]
            item_idx = block.item[rows]
            pos, length, suffix = self._chains(
                query, starts, lengths, low[rows], high[rows]
            )
            doc_idx = self._document(pos)
            columns = {
                "start": pos - self._firsts[doc_idx],
                "length": length,
                "item_id": block.ids.take(item_idx[suffix]),
                "item_start": starts[suffix] - block.firsts[item_idx[suffix]],
            }
            yield doc_idx, columns

    def _ranges(
        self, block: BenchmarkBlock, query: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        starts = block.starts[block.examples]
        lengths = block.lengths[block.examples]
        return find_ranges(self._symbols, self._order, query, starts, lengths)

    def _chains(self, query, starts, lengths, low, high) -> tuple[np.ndarray, ...]:
        """Merge runs of occurrences into maximal matches, storing only each run's endpoints."""
        heads = [np.empty((2, 0), np.int64)]
        tails = [np.empty((2, 0), np.int64)]
        for chunk in chunk_by_size(high - low, PAIR_BLOCK_SIZE):
            suffix, row = expand_ranges(low[chunk], high[chunk] - low[chunk])
            occurrences = np.stack([self._order[row], suffix + chunk.start])
            pos, start, length = (
                occurrences[0],
                starts[occurrences[1]],
                lengths[occurrences[1]],
            )
            heads.append(occurrences[:, self._symbols[pos - 1] != query[start - 1]])
            tails.append(
                occurrences[:, self._symbols[pos + length] != query[start + length]]
            )

        def sort_by_diagonal(chunks: list[np.ndarray]) -> np.ndarray:
            pos, suffix = occurrences = np.hstack(chunks)
            return occurrences[:, np.lexsort((pos, pos - starts[suffix]))]

        (pos, suffix), (last_pos, _) = sort_by_diagonal(heads), sort_by_diagonal(tails)
        return pos, last_pos - pos + lengths[suffix], suffix

    def _hits(self, match_lengths: np.ndarray) -> dict:
        """Compute per-document hit columns from the longest match starting at each position."""
        positions = np.arange(len(match_lengths))
        is_hit = np.maximum.accumulate(positions + match_lengths) > positions
        bounds = np.flatnonzero(np.diff(is_hit)).reshape(-1, 2).T + 1
        doc_idx = self._document(bounds[0])
        spans = pa.StructArray.from_arrays(
            bounds - self._firsts[doc_idx], ["start", "end"]
        )
        doc_starts = self._firsts[:-1]
        neg_length, pos = np.divmod(
            np.minimum.reduceat(positions - match_lengths * 2**32, doc_starts), 2**32
        )
        return {
            "n_hit": np.add.reduceat(is_hit, doc_starts, dtype=np.int64),
            "spans": self._lists(doc_idx, spans),
            "longest_match": -neg_length,
            "longest_start": pa.array(pos - doc_starts, mask=neg_length == 0),
        }

    def _document(self, places: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._firsts, places, "right") - 1

    def _lists(self, doc_indices: np.ndarray, values: pa.Array) -> pa.ListArray:
        sizes = np.bincount(doc_indices, minlength=len(self._counts))
        return pa.ListArray.from_arrays(
            lengths_to_offsets(sizes).astype(np.int32), values
        )


def _longest_match_lengths(own: tuple, reference: tuple) -> np.ndarray:
    """For each suffix of ``own``, return the length of its longest prefix found in ``reference``.

    Each argument is a pair of ascending positions and their symbols, where a gap in the positions
    ends a run. All suffixes are ranked by prefix doubling, so the best match for each is one of
    its two neighbours among the sorted ``reference`` suffixes.
    """
    (positions, symbols), n_own = np.hstack([own, reference]), len(own[0])
    if not n_own:
        return np.empty(0, np.int64)
    index = np.arange(len(positions))
    is_run_end = np.append(np.diff(positions) != 1, True) | (index == n_own - 1)
    run_ends = (
        np.minimum.accumulate(np.where(is_run_end, index, len(index))[::-1])[::-1] + 1
    )

    def rank_at(ranks: np.ndarray, start: np.ndarray, offset) -> np.ndarray:
        """Look up ranks at ``start + offset``. Past a run's end, each side has its own sentinel."""
        shifted_ranks = ranks.take(start + offset, mode="clip") + 2
        return np.where(start + offset < run_ends[start], shifted_ranks, start < n_own)

    levels = [symbols]
    while 2 ** (len(levels) - 1) < (run_ends - index)[n_own:].max():
        rank_pairs = np.int64(levels[-1]) << 32 | rank_at(
            levels[-1], index, 2 ** (len(levels) - 1)
        )
        levels.append(np.unique(rank_pairs, return_inverse=True)[1].astype(np.int32))
    candidates = n_own + np.argsort(levels[-1][n_own:])
    insert_idx = np.searchsorted(levels[-1][candidates], levels[-1][:n_own])
    candidates = candidates.take([insert_idx - 1, insert_idx], mode="clip")
    lcp = 0
    for level, ranks in reversed(list(enumerate(levels))):
        is_equal = rank_at(ranks, index[:n_own], lcp) == rank_at(ranks, candidates, lcp)
        lcp = lcp + is_equal * 2**level
    return lcp.max(axis=0)


def _join_with_separators(
    words: np.ndarray, counts: np.ndarray, separator: int
) -> tuple[np.ndarray, np.ndarray]:
    """Insert ``separator`` before, between and after texts, and also return their start offsets."""
    return (
        np.insert(words, lengths_to_offsets(counts), separator),
        lengths_to_offsets(counts + 1) + 1,
    )
