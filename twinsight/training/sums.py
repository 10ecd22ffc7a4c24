"""Tree aggregation of model-sized arrays, avoiding collecting all partial sums on the driver."""

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, LongType, StructType

from twinsight.arrow import Batches, map_batches

# Number of partial sums merged at each node of the aggregation tree.
FAN_IN = 128

Blocks = Iterator[pa.Table]

_PARTIAL_SUM_SCHEMA = StructType().add("task", LongType()).add("total", BinaryType())


def tree_sum_partitions(
    df: DataFrame, n_tasks: int, partition_fn: Callable[[Batches], np.ndarray]
) -> np.ndarray:
    """Sum ``partition_fn`` over the ``n_tasks`` partitions of ``df`` using tree aggregation."""

    def compute_partial_sum(batches: Batches) -> Batches:
        if np.ndim(total := partition_fn(batches)):
            yield _build_partial_sum_batch(total)

    partials_df = map_batches(df, compute_partial_sum, _PARTIAL_SUM_SCHEMA)
    while n_tasks > FAN_IN:
        n_tasks = ceil(n_tasks / FAN_IN)
        partials_df = map_batches(
            partials_df.repartition(n_tasks, "task"),
            _merge_partial_sums,
            _PARTIAL_SUM_SCHEMA,
        )
    return sum(np.frombuffer(row["total"]) for row in partials_df.collect())


def iter_blocks(batches: Batches, size: int) -> Blocks:
    """Rechunk batches into blocks of ``size`` rows, so results do not depend on Spark's batching."""
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += len(batch)
        while n_rows >= size:
            table = pa.Table.from_batches(buffer)
            yield table[:size]
            buffer = table[size:].to_batches()
            n_rows = n_rows - size
    if n_rows:
        yield pa.Table.from_batches(buffer)


def _merge_partial_sums(batches: Batches) -> Batches:
    rows = sorted(tuple(row.values()) for batch in batches for row in batch.to_pylist())
    if rows:
        yield _build_partial_sum_batch(sum(np.frombuffer(total) for _, total in rows))


def _build_partial_sum_batch(values: np.ndarray) -> pa.RecordBatch:
    total_bytes = np.asarray(values, np.float64).tobytes()
    return pa.record_batch(
        {"task": [TaskContext.get().partitionId()], "total": [total_bytes]}
    )
