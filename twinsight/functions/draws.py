"""Deterministic random sampling from a seed and row values, independent of partitioning and row order.

A retried task therefore produces exactly the same values as the failed attempt.
"""

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import lit, max_by, min_by, xxhash64

from twinsight.arrow import batch_udf
from twinsight.functions import ColumnOrName

FEISTEL_ROUNDS = 8

# Shifts and multipliers of the SplitMix64 finaliser (Steele, Lea and Flood, 2014).
SPLITMIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))


def random_key(seed: int, salt: str, *columns: ColumnOrName) -> Column:
    """Hash the columns to a uniform 64-bit integer. Different salts give independent values."""
    return xxhash64(lit(f"{salt}:{seed}"), *columns)


def random_pair(seed: int, id_col: str) -> tuple[Column, Column]:
    """Return ``left_id`` and ``right_id`` aggregates: a group's first and last ID in random order.

    Every ordered pair of distinct IDs is equally likely. Both are simple min/max aggregates, so
    partial results merge across tasks and micro-batches regardless of group size.
    """
    sort_key = random_key(seed, "pair", id_col)
    return min_by(id_col, sort_key).alias("left_id"), max_by(id_col, sort_key).alias(
        "right_id"
    )


def permute_index(index: ColumnOrName, size: int, seed: int, salt: str) -> Column:
    """Map ``index`` through a random permutation of ``range(size)``.

    Indexes 0 to n - 1 therefore give n samples without replacement, without materialising the
    other candidates. Uses a Feistel network with cycle walking (Black and Rogaway, 2002).
    """
    half_bits = max(2, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half_bits) - 1
    rng = np.random.default_rng([seed % 2**64, zlib.crc32(salt.encode())])
    round_keys = rng.integers(2**64, size=FEISTEL_ROUNDS, dtype=np.uint64)

    def permute(indexes: pa.Array) -> pa.Array:
        values = indexes.to_numpy().astype(np.uint64)
        pending = np.ones(len(values), bool)
        while pending.any():
            high = values[pending] >> half_bits
            low = values[pending] & mask
            for round_key in round_keys:
                high, low = low, high ^ (_splitmix64(low + round_key) & mask)
            values[pending] = high << half_bits | low
            pending = values >= size
        return pa.array(values.astype(np.int64))

    return batch_udf(permute, "bigint")(index)


def _splitmix64(values: np.ndarray) -> np.ndarray:
    for shift, multiplier in SPLITMIX_STEPS:
        values = (values ^ (values >> shift)) * np.uint64(multiplier)
    return values
