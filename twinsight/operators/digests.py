"""Row hashes and table checksums for change detection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, lit, xxhash64


def row_hash(columns: Sequence[str], seed: int = 0) -> Column:
    """Return a 64-bit hash of ``columns``, including null flags because Spark's hash skips nulls."""
    return xxhash64(lit(seed), *columns, *map(isnull, columns))


def table_checksum(df: DataFrame) -> str:
    """Return the row count and a 128-bit checksum, independent of row order and partitioning.

    Row hashes are summed, so duplicate rows all contribute and each task returns only three sums.
    """
    hashes = (row_hash(sorted(df.columns), seed).cast("decimal(28)") for seed in (1, 2))
    n_rows, *hash_sums = df.agg(count("*"), *map(F.sum, hashes)).first()
    return f"{n_rows}:" + "".join(
        f"{int(total or 0) % 2**64:016x}" for total in hash_sums
    )
