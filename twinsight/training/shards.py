"""Training pairs cached in fixed-size shards and processed in one or more rounds."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, closing, contextmanager
from functools import cached_property, partial
from math import ceil, isqrt
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, pmod, xxhash64

from twinsight.arrow import Batches, group_batches_by_key
from twinsight.functions.names import SPLITS
from twinsight.operators.digests import table_checksum
from twinsight.session import checkpoint, parallelism, run_concurrently, get_task_slots
from twinsight.sources.parts import PartitionedScratchTable
from twinsight.training.sums import Blocks, iter_blocks, tree_sum_partitions

# Pairs each local model trains on between model averaging steps: 24 mini-batches of 32 pairs.
LOCAL_PAIRS = 768

# Default ratio of shards per round to rounds per epoch.
SHARDS_TO_ROUNDS_RATIO = 16

# Once every core has a task, each task processes multiple shards, up to about this many rows.
TASK_ROWS = 16_384

# Rows per block (16 MB at the default image size). A task holds one block in memory at a time.
BLOCK_ROWS = 2048


class PairDataset(Protocol):
    """A dataset of ``n_rows`` pairs that supports a distributed sum of a function over its blocks."""

    n_rows: int

    def sum_blocks(self, block_fn: Callable[[pa.Table], np.ndarray]) -> np.ndarray: ...


def shard_count(n_rows: int, local_pairs: int = LOCAL_PAIRS) -> int:
    """Return the number of shards. It is independent of cluster size to keep results reproducible."""
    if local_pairs < 1:
        raise ValueError("local_pairs must be at least 1")
    return max(1, ceil(n_rows / local_pairs))


def round_count(n_shards: int, exchanges: int | None = None) -> int:
    """Return the number of rounds, which is ``exchanges`` if given.

    The default lets both the number of updates and the parallelism grow with the dataset.
    """
    if exchanges is not None and exchanges < 1:
        raise ValueError("exchanges must be at least 1")
    return exchanges or max(1, isqrt(n_shards // SHARDS_TO_ROUNDS_RATIO))


def compute_task_count(n_rows: int, n_shards: int, cores: int) -> int:
    """Return the number of tasks to pack shards into. This affects runtime, not training results."""
    return min(n_shards, max(cores, ceil(n_rows / TASK_ROWS)))


def compute_wave_aligned_task_count(n_rows: int, n_shards: int, cores: int) -> int:
    """Round ``compute_task_count`` up to fill the last task wave, which blocks the next round."""
    return min(
        n_shards, ceil(compute_task_count(n_rows, n_shards, cores) / cores) * cores
    )


class ShardedDataset:
    """``n_rows`` rows, sharded and shuffled by a hash of their unique ``pair_id``.

    Each of the ``n_rounds`` rounds reads only its own equal-sized range of consecutive shards.
    Rows are cached until ``close`` and also written to shared storage, in case an executor and its
    cache are lost. With ``single_pass``, already stored rows are neither cached nor stored again.
    Each group of ``together`` consecutive IDs is assigned to the same shard.
    """

    def __init__(
        self,
        df: DataFrame,
        n_rows: int,
        local_pairs: int = LOCAL_PAIRS,
        exchanges: int | None = None,
        single_pass: bool = False,
        together: int = 1,
    ):
        self.spark = df.sparkSession
        self.n_rows = n_rows
        self._cleanup = ExitStack()
        self.n_rounds = round_count(shard_count(n_rows, local_pairs), exchanges)
        rows_per_round = ceil(n_rows / self.n_rounds)
        shards_per_round = shard_count(rows_per_round, local_pairs)
        self.n_shards = shards_per_round * self.n_rounds
        # Task startup costs about as much as training on one shard and is incurred in every round.
        cores = min(parallelism(self.spark), get_task_slots(self.spark))
        self.n_tasks = compute_wave_aligned_task_count(
            rows_per_round, shards_per_round, cores
        )
        self._lot = xxhash64(
            "pair_id" if together == 1 else expr(f"pair_id div {together}")
        )
        df = df.withColumn("shard", pmod(self._lot, self.n_shards))
        if self.n_rounds == 1:
            self._all = self._dealt(df) if single_pass else checkpoint(self._dealt(df))
            self._rounds = [self._all]
        else:
            df = df.withColumn("round", expr(f"shard div {shards_per_round}"))
            partitioned_df = df.repartition("round", col("shard") % self.n_tasks)
            scratch = self._cleanup.enter_context(
                closing(PartitionedScratchTable(partitioned_df, col("round")))
            )
            self._all = scratch.read_all()
            self._rounds = [
                self._dealt(scratch.read(number)) for number in range(self.n_rounds)
            ]
        for round_df in () if single_pass else self._rounds:
            self._cleanup.callback(round_df.persist().unpersist)

    @cached_property
    def digest(self) -> str:
        """Checksum of the IDs, labels and pixels of all pairs, independent of sharding."""
        return table_checksum(self._all.drop("shard", "round"))

    @property
    def schedule(self) -> str:
        return f"{self.n_shards} local models in {self.n_rounds} rounds"

    def sizes(self) -> DataFrame:
        """Return the row ``count`` for each ``shard``."""
        return self._all.groupBy("shard").count()

    def sum_blocks(
        self,
        block_fn: Callable[[pa.Table], np.ndarray],
        finish: Callable[[int], None] | None = None,
    ) -> np.ndarray:
        """Sum ``block_fn(block)`` over all blocks of all shards."""
        return sum(
            self.sum_round(
                number, lambda _, blocks: sum(map(block_fn, blocks)), finish=finish
            )
            for number in range(self.n_rounds)
        )

    def sum_round(
        self,
        number: int,
        shard_fn: Callable[[int, Blocks], np.ndarray],
        row_multiple: int = 1,
        finish: Callable[[int], None] | None = None,
    ) -> np.ndarray:
        """Sum ``shard_fn(shard_id, blocks)`` over a round's shards, or return 0 if all are empty.

        Every block except a shard's last has a multiple of ``row_multiple`` rows. Each task calls
        ``finish`` with the round number after processing its last shard.
        """
        block_rows = ceil(BLOCK_ROWS / row_multiple) * row_multiple

        def sum_partition(batches: Batches) -> np.ndarray:
            shards = group_batches_by_key(batches, "shard")
            total = sum(
                shard_fn(shard_id, iter_blocks(group, block_rows))
                for shard_id, group in shards
            )
            if finish:
                finish(number)
            return total

        return tree_sum_partitions(self._rounds[number], self.n_tasks, sum_partition)

    def close(self) -> None:
        self._cleanup.close()

    def _dealt(self, df: DataFrame) -> DataFrame:
        partitioned_df = df.repartitionById(
            self.n_tasks, (col("shard") % self.n_tasks).cast("int")
        )
        return partitioned_df.sortWithinPartitions("shard", self._lot, "pair_id")


@contextmanager
def sharded(
    samples: DataFrame,
    splits: Sequence[str] = SPLITS,
    local_pairs: int = LOCAL_PAIRS,
    exchanges: int | None = None,
    together: int = 1,
) -> Iterator[list[ShardedDataset]]:
    """Yield a ``ShardedDataset`` for each split of ``samples``, and close them on exit.

    Rows are counted first; column pruning keeps pixels out of any upstream joins for that count.
    Test pairs do not train local models, so they use a single round of block-sized shards, which
    increases image reuse within each block.
    """
    counts = dict(
        samples.filter(col("split").isin(*splits)).groupBy("split").count().collect()
    )

    def shard_split(split: str) -> ShardedDataset:
        shard_args = (BLOCK_ROWS, 1) if split == "test" else (local_pairs, exchanges)
        return ShardedDataset(
            select_split_pairs(samples, split),
            counts.get(split, 0),
            *shard_args,
            together=together,
        )

    datasets = run_concurrently(
        samples.sparkSession, *(partial(shard_split, split) for split in splits)
    )
    with ExitStack() as stack:
        yield [stack.enter_context(closing(dataset)) for dataset in datasets]


def select_split_pairs(samples: DataFrame, split: str) -> DataFrame:
    """Filter samples to one split and drop the columns not needed for training."""
    return samples.filter(col("split") == split).drop("split", "left_id", "right_id")
