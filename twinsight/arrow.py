"""Arrow helpers for passing data between DataFrames and the NumPy code that runs on executors."""

from collections.abc import Callable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from twinsight.session import ship_package

Batches = Iterator[pa.RecordBatch]


def map_batches(df: DataFrame, func: Callable[[Batches], Batches], schema) -> DataFrame:
    """Ship this package to the executors and apply ``func`` with ``mapInArrow``."""
    ship_package()
    return df.mapInArrow(func, schema)


def batch_udf(func: Callable[..., pa.Array], return_type: str) -> Callable[..., Column]:
    """Ship this package to the executors and wrap ``func`` as a vectorised Arrow UDF."""
    ship_package()
    return arrow_udf(func, return_type)


def group_batches_by_key(batches: Batches, key: str) -> Iterator[tuple[int, Batches]]:
    """Yield each key value with an iterator of its batches. Rows must be sorted by the integer ``key``."""

    def split_by_key() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in filter(len, batches):
            keys = batch[key].to_numpy()
            for start, end in pairwise(
                [0, *np.flatnonzero(keys[1:] != keys[:-1]) + 1, len(keys)]
            ):
                yield int(keys[start]), batch[start:end]

    return (
        (value, map(itemgetter(1), group))
        for value, group in groupby(split_by_key(), itemgetter(0))
    )


def binary_to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert non-null, equal-length binary values to a ``[row, byte]`` matrix."""
    if isinstance(column, pa.ChunkedArray):
        return np.concatenate(
            [binary_to_matrix(chunk) for chunk in column.chunks if len(chunk)]
        )
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(
        offsets, np.int64 if column.type == pa.large_binary() else np.int32
    )
    start = offsets[column.offset]
    end = offsets[column.offset + len(column)]
    return np.frombuffer(data, np.uint8)[start:end].reshape(len(column), -1)


def to_binary_array(array: np.ndarray) -> pa.Array:
    """Convert a NumPy array to an Arrow binary array with one value per entry of the first axis."""
    array = np.ascontiguousarray(array)
    offsets = np.arange(len(array) + 1) * array[0].nbytes
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(array.ravel())]
    return pa.Array.from_buffers(pa.large_binary(), len(array), buffers)


def list_array_to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert non-null, equal-length lists to a ``[row, element]`` matrix of doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return (
        column.flatten()
        .to_numpy()
        .astype(np.float64, copy=False)
        .reshape(len(column), -1)
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
