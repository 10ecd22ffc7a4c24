"""Helpers for splitting and concatenating the Arrow batches that a task receives."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from twinsight.llm.kernels.arrays import chunk_by_size

Batches = Iterator[pa.RecordBatch]


def byte_lengths(values: pa.Array) -> np.ndarray:
    return pc.binary_length(values).to_numpy().astype(np.int64)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of a string or binary array without nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def rebatch_by_size(batches: Batches, column: str, limit: int) -> Batches:
    """Regroup rows into batches holding about ``limit`` bytes of ``column`` each."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        lengths = byte_lengths(batch[column])
        for rows in chunk_by_size(lengths, limit):
            if buffer and buffered_bytes + lengths[rows].sum() > limit:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
            buffer.append(batch[rows])
            buffered_bytes += lengths[rows].sum()
    if buffer:
        yield pa.concat_batches(buffer)


def rebatch_by_key(batches: Batches, key: str) -> Batches:
    """Regroup sorted batches so that all rows with the same ``key`` are in the same batch."""
    buffer = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_key_start = int(np.argmax(keys == keys[-1]))
        if last_key_start or (buffer and buffer[-1][key][0].as_py() != keys[0]):
            yield pa.concat_batches([*buffer, batch[:last_key_start]])
            buffer = []
        buffer.append(batch[last_key_start:])
    if buffer:
        yield pa.concat_batches(buffer)
