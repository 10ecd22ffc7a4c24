"""Token counting with a public tokenizer, using an Arrow UDF that returns only the counts.

Texts are split at boundaries that no token can cross: between words, and inside very long words.
Each distinct segment is encoded once, in batches of similar byte size. Very long texts are
processed in chunks, so a task needs little memory beyond the text itself. There is no shuffle, and
token ids never leave the task.
"""

import os
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import make_valid_utf8, octet_length

from twinsight.arrow import batch_udf
from twinsight.llm.columns import text_or_empty
from twinsight.llm.kernels.arrays import chunk_by_size
from twinsight.llm.kernels.batches import byte_lengths, flatten_bytes
from twinsight.llm.kernels.encoders import (
    DUMMY_PREFIX,
    LOADERS_BY_EXTENSION,
    Encoder,
    TokenizerFile,
    encoder_of,
)
from twinsight.session import apply_defaults, qualify_location
from twinsight.storage import Folder

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Limit the size of the tokenizer file, since it is broadcast to every executor.
MAX_FILE_BYTES = 64 << 20

# Bytes of text split into words at a time. Splitting uses several times this much memory.
CHUNK_BYTES = 4 << 20

# The standard pre-tokenization pattern for byte-level BPE.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


def read_tokenizer(
    spark: SparkSession,
    name: str,
    folder: str | None = None,
    split_pattern: str = SPLIT_PATTERN,
) -> TokenizerFile:
    """Read the tokenizer file ``name`` from ``folder``, which defaults to ``$TOKENIZER_DIR``.

    The extension selects the library: sentencepiece for ``.model``, tokenizers for ``.json``, and
    tiktoken, with ``split_pattern``, for ``.tiktoken``. Executors do not need a local copy.
    """
    tokenizer_dir = Folder(
        qualify_location(spark, folder) if folder else os.environ[TOKENIZER_DIR_ENV_VAR]
    )
    suffix = os.path.splitext(name)[1]
    if suffix not in LOADERS_BY_EXTENSION:
        raise ValueError(
            f"a tokenizer file must end in one of {list(LOADERS_BY_EXTENSION)}"
        )
    if (tokenizer_dir.details([name])[0].size or 0) > MAX_FILE_BYTES:
        raise ValueError(f"{name} is too large to send to the executors")
    return TokenizerFile(suffix, tokenizer_dir.read(name), split_pattern)


def count_tokens(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    batch_bytes: int = 256 << 10,
    segment_chars: int = 16 << 10,
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens``, equivalent to encoding each ``text`` in a single call.

    No BOS or EOS token is added and nothing is truncated. Special token strings in the text get the
    library's default handling. ``batch_bytes`` sets the encoding batch size, and words longer than
    ``segment_chars`` are split further; neither affects the counts.

    Null or empty text has zero bytes and tokens, and long text is counted in full. Invalid UTF-8 is
    tokenized with replacement characters. Duplicate rows get the same counts, and empty input gives
    empty output. Other columns pass through unless an output column replaces them.
    """
    apply_defaults(docs.sparkSession)
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def token_count(texts: pa.Array) -> pa.Array:
        return pa.array(
            compute_token_counts(
                texts, encoder_of(tokenizer_bc.value), batch_bytes, segment_chars
            )
        )

    n_tokens = batch_udf(token_count, "bigint")(make_valid_utf8(text_or_empty()))
    n_bytes = octet_length(text_or_empty()).cast("long")
    return docs.withColumns({"n_bytes": n_bytes, "n_tokens": n_tokens})


def compute_token_counts(
    texts: pa.Array,
    encoder: Encoder,
    batch_bytes: int,
    segment_chars: int,
    stretch_bytes: int = CHUNK_BYTES,
) -> np.ndarray:
    """Return the token count of each text in an in-memory Arrow array with no nulls."""
    (data, offsets), totals = flatten_bytes(texts), np.zeros(len(texts), np.int64)
    get_lengths = partial(_encoded_lengths, encoder, batch_bytes, segment_chars)
    for boundaries in _find_word_boundaries(data, offsets, encoder, stretch_bytes):
        words = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, *map(pa.py_buffer, (boundaries, data))
        )
        text_idx = np.searchsorted(offsets, boundaries[:-1], "right") - 1
        is_first = offsets[text_idx] == boundaries[:-1]
        for prefix, mask in (("", is_first), (DUMMY_PREFIX, ~is_first)):
            encoded = words.filter(mask).dictionary_encode()
            lengths = get_lengths(
                [prefix, *(prefix + word for word in encoded.dictionary.to_pylist())]
            )
            np.add.at(
                totals,
                text_idx[mask],
                (lengths[1:] - lengths[0])[encoded.indices.to_numpy()],
            )
    return totals


def _find_word_boundaries(
    data: np.ndarray, offsets: np.ndarray, encoder: Encoder, stretch_bytes: int
) -> Iterator[np.ndarray]:
    """For each chunk of ``data``, yield the safe split offsets around the words that end in it."""
    last_boundary = 0
    for start in range(0, len(data), stretch_bytes):
        end = min(start + stretch_bytes, len(data))
        is_boundary = np.zeros(end - start + 1, bool)
        is_boundary[encoder.word_cuts(data[start : end + 1])] = True
        is_boundary[offsets[(start < offsets) & (offsets <= end)] - start] = True
        boundaries = np.concatenate(
            [[last_boundary], start + np.flatnonzero(is_boundary)]
        )
        if len(boundaries) > 1:
            yield boundaries
        last_boundary = boundaries[-1]


def _encoded_lengths(
    encoder: Encoder, batch_bytes: int, segment_chars: int, words: list[str]
) -> np.ndarray:
    def count_in_batches(segments: list[str]) -> np.ndarray:
        batches = chunk_by_size(
            byte_lengths(pa.array(segments, pa.large_string())), batch_bytes
        )
        lengths = (
            len(ids) for rows in batches for ids in encoder.encode(segments[rows])
        )
        return np.fromiter(lengths, np.int64, len(segments))

    long_words = {i: word for i, word in enumerate(words) if len(word) > segment_chars}
    lengths = count_in_batches(
        ["" if len(word) > segment_chars else word for word in words]
    )
    for i, word in long_words.items():
        segments, signs = zip(*encoder.segments(word, segment_chars))
        lengths[i] = count_in_batches(list(segments)) @ signs
    return lengths
