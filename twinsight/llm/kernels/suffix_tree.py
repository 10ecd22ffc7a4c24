"""64-bit n-gram hashing for a probabilistic suffix tree (Ron, Singer and Tishby, 1996).

Texts are concatenated into one token stream with ``END`` before, between and after them. ``END``
marks the end of a text as a next token, and the start of a text as a context.

Level n holds the n-grams of n + 1 tokens. An n-gram's key is derived from two n-grams one level
below: its context (without the last token) and its suffix (without the first token).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from twinsight.llm.kernels.arrays import changes, expand_ranges, lengths_to_offsets
from twinsight.llm.kernels.batches import flatten_bytes
from twinsight.llm.kernels.words import split_words

# Words are never empty, so the empty string is safe to use as the end-of-text token.
END = ""

# Shifts that extract a key's ``BloomFilter`` word index and its bit positions within that word.
WORD_SHIFT, BIT_SHIFTS = 24, (0, 6, 12, 18)

_PREFIX_BYTE_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64).view(np.int64)


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter. It has no false negatives, and its false positive rate grows as it fills."""

    words: np.ndarray

    def passes(self, keys: np.ndarray) -> np.ndarray:
        words = self.words[(keys >> WORD_SHIFT) % len(self.words)]
        matches = 1
        for shift in BIT_SHIFTS:
            matches = matches & (words >> (keys >> shift & 63))
        return matches.astype(bool)

    def false_rate(self) -> float:
        """Estimate the false positive rate."""
        fill_ratios = np.bitwise_count(self.words.view(np.uint64)) / 64
        return float(np.mean(fill_ratios ** len(BIT_SHIFTS)))


class TokenStream:
    """Tokenized texts, with each token's hash key, ``text`` index and 1-based position (``place``)."""

    def __init__(self, texts: pa.Array):
        words, n_words = split_words(texts)
        (end_key,) = hash_tokens(pa.array([END]))
        self.keys = np.insert(
            hash_tokens(words), lengths_to_offsets(n_words)[1:], end_key
        )
        self.n_tokens = n_words + 1
        self.text, self.place = expand_ranges(np.ones_like(n_words), self.n_tokens)

    def runs(self, depth: int) -> Iterator[np.ndarray]:
        """Yield the keys of the n-grams ending at each token, for levels 0 to ``depth``.

        Where ``place`` is less than the level, the n-gram crosses a text boundary and is invalid.
        """
        yield (keys := self.keys)
        for _ in range(depth):
            yield (keys := hash_ngrams(lag_values(keys), keys))


def lag_values(values: np.ndarray) -> np.ndarray:
    """Lag values by one token, wrapping around so that the final ``END`` starts the first text."""
    return np.roll(values, 1)


def hash_tokens(tokens: pa.Array) -> np.ndarray:
    """Hash tokens of up to 16 bytes from their length and two 8-byte halves; use SipHash otherwise."""
    data, offsets = flatten_bytes(tokens)
    starts, lengths = offsets[:-1], np.diff(offsets)
    int64_windows = np.ndarray(len(data) + 9, "<i8", np.pad(data, (0, 16)), 0, 1)
    keys = lengths + 1
    for offset in (0, 8):
        keys = hash_ngrams(
            keys,
            int64_windows[starts + offset]
            & _PREFIX_BYTE_MASKS[(lengths - offset).clip(0, 8)],
        )
    long_indices = np.flatnonzero(lengths > 16)
    long_tokens = (
        tokens.take(long_indices).cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    )
    keys[long_indices] = pd.util.hash_array(long_tokens, categorize=False).view(
        np.int64
    )
    return keys


def hash_ngrams(contexts: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Combine context and suffix keys (order-sensitive), then apply the SplitMix64 finalizer."""
    keys = contexts.view(np.uint64) * 0x9E3779B97F4A7C15 + suffixes.view(np.uint64)
    keys = (keys ^ keys >> 30) * 0xBF58476D1CE4E5B9
    keys = (keys ^ keys >> 27) * 0x94D049BB133111EB
    return (keys ^ keys >> 31).view(np.int64)


def range_partition_ids(keys: np.ndarray, n_parts: int) -> np.ndarray:
    """Assign each key to one of ``n_parts`` equal-width range partitions."""
    return ((keys >> 32) + 2**31) * n_parts >> 32


def sum_ngram_counts(
    contexts: np.ndarray, suffixes: np.ndarray, counts: np.ndarray
) -> list[np.ndarray]:
    """Return the key, context, suffix and total count of each distinct n-gram, sorted by key."""
    keys = hash_ngrams(contexts, suffixes)
    order = np.argsort(keys)
    group_starts = np.flatnonzero(changes(keys[order]))
    unique_rows = order[group_starts]
    return [
        keys[unique_rows],
        contexts[unique_rows],
        suffixes[unique_rows],
        np.add.reduceat(counts[order], group_starts),
    ]
