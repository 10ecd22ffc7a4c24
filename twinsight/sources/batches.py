"""Parquet tables written incrementally in numbered batches, with idempotent replays."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from math import inf

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by, struct
from pyspark.sql.types import StructType

from twinsight.functions import ColumnOrName
from twinsight.session import create_small_df
from twinsight.sources.outputs import (
    get_current_version,
    list_partition_numbers,
    write_table,
)

# Resolving each batch folder takes several requests to remote storage, so do it concurrently.
PROBE_THREADS = 32


class BatchTable:
    """A table partitioned by batch. Batches are visible once committed and replaced on replay."""

    def __init__(self, folder: str, name: str, schema: str):
        self.columns = StructType.fromDDL(schema).names
        self._location = f"{folder}/{name}"
        self._schema = f"{schema}, batch_no bigint"

    def write(self, df: DataFrame, batch_no: int) -> None:
        write_table(
            df.selectExpr(*self.columns), self._location, f"batch_no={batch_no}"
        )

    def last_batch(self, before: float = inf) -> int:
        """Return the latest committed batch number below ``before``, or -1 if there is none."""
        batch_numbers = reversed(list_partition_numbers(self._location, "batch_no"))
        return next((n for n in batch_numbers if n < before and self._path(n)), -1)

    def read(
        self, spark: SparkSession, start: int = 0, before: float = inf
    ) -> DataFrame:
        """Read the committed batches in ``[start, before)``, including the ``batch_no`` column."""
        batch_numbers = [
            n
            for n in list_partition_numbers(self._location, "batch_no")
            if start <= n < before
        ]
        with ThreadPoolExecutor(PROBE_THREADS) as pool:
            paths = list(filter(None, pool.map(self._path, batch_numbers)))
        if not paths:
            return create_small_df(spark, [], self._schema)
        reader = spark.read.schema(self._schema).option("basePath", self._location)
        return reader.parquet(*paths).selectExpr(*self.columns, "batch_no")

    def _path(self, batch_no: int) -> str | None:
        return get_current_version(self._location, f"batch_no={batch_no}")


class KeyedTable:
    """A merge-on-read table with one row per key, updated by upserts.

    An upsert writes only the batch's rows, so its cost is independent of table size. Reads merge
    those changes with the latest snapshot, and every ``snapshot_every`` batches they are compacted
    into a new snapshot. For duplicate keys, the row with the greatest ``newest_by`` values is kept,
    with ties broken by the latest batch.
    """

    def __init__(
        self,
        folder: str,
        name: str,
        schema: str,
        keys: Sequence[str],
        newest_by: Sequence[str] = (),
        snapshot_every: int = 16,
    ):
        self._changes = BatchTable(folder, f"{name}/changes", schema)
        self._snapshots = BatchTable(folder, f"{name}/snapshots", schema)
        self._keys = keys
        self._newest_by = newest_by
        self._snapshot_every = snapshot_every
        self.columns = self._changes.columns

    def upsert(self, df: DataFrame, batch_no: int) -> None:
        self._changes.write(df, batch_no)
        if batch_no - self._snapshots.last_batch() >= self._snapshot_every:
            self._snapshots.write(
                self.read(df.sparkSession, before=batch_no + 1), batch_no
            )

    def read(
        self,
        spark: SparkSession,
        values: Sequence[ColumnOrName] = (),
        before: float = inf,
    ) -> DataFrame:
        """Read the current table state, or its state just before batch number ``before``.

        ``values`` selects the non-key columns. The projection is applied before the merge, so
        unselected wide columns are never shuffled.
        """
        snapshot_no = self._snapshots.last_batch(before)
        df = self._changes.read(spark, snapshot_no + 1, before)
        if snapshot_no >= 0:
            df = df.union(self._snapshots.read(spark, snapshot_no, snapshot_no + 1))
        values = values or [name for name in self.columns if name not in self._keys]
        return get_latest_per_key(
            df, self._keys, [*self._newest_by, "batch_no"], values
        )


def get_latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    newest_by: Sequence[str],
    values: Sequence[ColumnOrName] = (),
) -> DataFrame:
    """Return the row with the greatest ``newest_by`` per key, using map-side aggregation."""
    values = values or [name for name in df.columns if name not in keys]
    latest_row = max_by(struct(*values), struct(*newest_by)).alias("newest")
    return df.groupBy(*keys).agg(latest_row).selectExpr(*keys, "newest.*")
