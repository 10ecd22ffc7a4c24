"""Document-level text features, transformed so that each is roughly Gaussian within a class."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from twinsight.llm.kernels.arrays import changes, lengths_to_run_ids, chunk_by_size
from twinsight.llm.kernels.batches import byte_lengths, flatten_bytes
from twinsight.llm.kernels.words import split_words
from twinsight.llm.stop_words import STOP_WORDS

BLOCK_BYTES = 1 << 20

# Character classes, each measured as a fraction of a text's bytes.
CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "punctuation": ".,;:",
    "exclamations": "!?",
    "symbols": "#$%&*<>\\^`{|}~",
}

FEATURE_NAMES = (
    "words",
    "word_length",
    "line_length",
    "stop_words",
    "doubled_words",
    "repeated_words",
    "repeated_pairs",
    *CHARACTER_CLASSES,
)

# Pseudocounts that smooth the ratios, as if every text had this much extra ordinary content. They
# keep a single capital or symbol from making a very short text an outlier.
PRIOR_WORDS = 20
PRIOR_BYTES = 120
PRIOR_STOP_WORDS = 6


def compute_text_features(texts: pa.Array) -> np.ndarray:
    """Return a ``[text, feature]`` matrix of log sizes and arcsine-sqrt ratios for non-null texts."""
    blocks = [
        _compute_block_features(texts[rows])
        for rows in chunk_by_size(byte_lengths(texts), BLOCK_BYTES)
    ]
    return np.vstack([np.empty((0, len(FEATURE_NAMES))), *blocks])


def _compute_block_features(texts: pa.Array) -> np.ndarray:
    data, offsets = flatten_bytes(texts)
    n_bytes = np.diff(offsets) + PRIOR_BYTES
    words, counts = split_words(texts)
    n_words = counts + PRIOR_WORDS
    encoded = words.dictionary_encode()
    text_ids = lengths_to_run_ids(counts)
    word_ids = encoded.indices.to_numpy().astype(np.int64)
    vocab_size = len(encoded.dictionary)

    def count_chars(char_class: str) -> np.ndarray:
        is_in_class = data.tobytes().translate(
            bytes(chr(byte) in char_class for byte in range(256))
        )
        return np.diff(
            np.searchsorted(np.flatnonzero(np.frombuffer(is_in_class, bool)), offsets)
        )

    def count_per_text(mask: np.ndarray) -> np.ndarray:
        return np.bincount(text_ids[mask], minlength=len(texts))

    # The text ID leads the composite key, so sorting keeps each word within its text.
    text_word_keys = text_ids * vocab_size + word_ids
    prev_word_ids = np.where(changes(text_ids), vocab_size, np.roll(word_ids, 1))
    is_stop_word = pc.is_in(encoded.dictionary, pa.array(STOP_WORDS, pa.large_string()))
    word_counts = [
        count_per_text(is_stop_word.to_numpy(zero_copy_only=False)[word_ids])
        + PRIOR_STOP_WORDS,
        count_per_text(word_ids == prev_word_ids),
        count_per_text(~changes(np.sort(text_word_keys))),
        count_per_text(
            ~changes(np.sort(text_word_keys * (vocab_size + 1) + prev_word_ids))
        ),
    ]
    sizes = [n_words, n_bytes / n_words, n_words / (count_chars("\n") + 1)]
    ratios = [count / n_words for count in word_counts]
    ratios += [
        count_chars(char_class) / n_bytes for char_class in CHARACTER_CLASSES.values()
    ]
    return np.vstack([np.log(sizes), np.arcsin(np.sqrt(ratios))]).T
