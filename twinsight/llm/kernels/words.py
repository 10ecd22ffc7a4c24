"""Vectorized word tokenization: the batch equivalent of the per-row splitting in ``columns``."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from twinsight.llm.kernels.arrays import lengths_to_offsets
from twinsight.llm.kernels.batches import byte_lengths, flatten_bytes

# Byte translation tables. Both lowercase A-Z; the second also maps non-alphanumeric ASCII to spaces.
LOWERCASE_TABLE = bytes(range(256)).lower()
ALPHANUMERIC_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in LOWERCASE_TABLE
)


def split_words(
    texts: pa.Array, translation_table: bytes = LOWERCASE_TABLE
) -> tuple[pa.Array, np.ndarray]:
    """Split non-null ``texts`` into a flat array of words, and return it with per-text word counts."""
    data, offsets = flatten_bytes(texts)
    buffers = pa.py_buffer(offsets), pa.py_buffer(
        data.tobytes().translate(translation_table)
    )
    tokens = pc.ascii_split_whitespace(
        pa.LargeStringArray.from_buffers(len(texts), *buffers)
    )
    is_word = byte_lengths(tokens.values) > 0
    return tokens.values.filter(is_word), np.diff(
        lengths_to_offsets(is_word)[tokens.offsets.to_numpy()]
    )
