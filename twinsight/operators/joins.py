"""Join helpers that salt hot keys to handle data skew, and that prefilter wide rows to avoid
shuffling them when few match."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    bit_or,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    map_entries,
    octet_length,
    pmod,
    sequence,
    shiftright,
    struct,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from twinsight.session import checkpoint, parallelism, create_small_df

# Broadcast thresholds: row count, and bytes of variable-width data (text, pixels and vectors).
MAX_BROADCAST_ROWS = 500_000
MAX_BROADCAST_BYTES = 48 * 2**20
BYTES_PER_SLOT = 8

# A key is hot if it has more than ROWS_PER_SALT rows. Salting the SHARES_PER_TASK hottest keys per
# task leaves any other key with under a quarter of a task's rows, regardless of cluster size.
ROWS_PER_SALT = 10_000
SHARES_PER_TASK = 4

# Bloom filter sizing: one 64-bit word per KEYS_PER_WORD keys, capped at 32 MB.
KEYS_PER_WORD = 4
MAX_FILTER_WORDS = 2**21

PAIR_SIDES = {"left_id": "left_", "right_id": "right_"}


def is_small(rows: DataFrame) -> bool:
    """Return whether ``rows`` is within the broadcast thresholds. The input should be materialized.

    Byte size is only computed if the row count is within its limit, so large tables cost one count.
    """
    if rows.count() > MAX_BROADCAST_ROWS:
        return False
    sizes = _variable_width_sizes(struct("*"), rows.schema)
    totals = rows.agg(*map(F.sum, sizes)).first() if sizes else ()
    return sum(filter(None, totals)) <= MAX_BROADCAST_BYTES


def fits_broadcast(rows: DataFrame) -> Column:
    """Return ``is_small`` as an aggregate expression, for jobs that already scan narrow ``rows``."""
    sizes = _variable_width_sizes(struct("*"), rows.schema)
    total_bytes = sum((coalesce(F.sum(size), lit(0)) for size in sizes), lit(0))
    return (F.count("*") <= MAX_BROADCAST_ROWS) & (total_bytes <= MAX_BROADCAST_BYTES)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Hint a broadcast join if ``rows`` is small, and a sort-merge join otherwise."""
    return _with_join_hint(rows, is_small(rows))


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    prefixes: Mapping[str, str] = PAIR_SIDES,
    key: str = "image_id",
    how: str = "inner",
    small: bool = False,
    keys_like: DataFrame | None = None,
    counted: str | None = None,
    scatter_by: Sequence[str] = (),
) -> DataFrame:
    """Join the lookup ``table``, which must be unique on ``key``, once per foreign key column.

    ``prefixes`` maps each foreign key column in ``rows`` to the prefix for its joined columns.

    If ``small`` is true, ``table`` is broadcast. Otherwise both sides are shuffled and hot keys,
    including null, are salted: their rows are spread over a number of salts based on their count,
    and the matching ``table`` row is replicated to each salt.

    Key frequencies are computed from ``rows``, or from ``keys_like``, a cheaper DataFrame with a
    similar key distribution. If ``table`` already holds the frequencies, pass that column's name as
    ``counted``. Each row's salt is a hash of the ``scatter_by`` columns (all columns by default).
    """
    key_type = table.schema[key].dataType.simpleString()

    def hash_key(column: str) -> Column:
        return xxhash64(col(column).cast(key_type))

    if counted:
        key_counts = table.select(
            hash_key(key).alias("key"), col(counted).alias("count")
        )
    else:
        foreign_key_hashes = explode(array(*map(hash_key, prefixes))).alias("key")
        key_counts = (
            (keys_like or rows).select(foreign_key_hashes).groupBy("key").count()
        )
    hot_keys = None if small else _compute_hot_key_salts(key_counts)
    value_cols = [name for name in table.columns if name != key]
    salt_hash = xxhash64(*(scatter_by or rows.columns))

    def add_salt(
        df: DataFrame, column: str, salt_fn: Callable[[Column], Column]
    ) -> DataFrame:
        if hot_keys is None:
            return df
        df = df.join(broadcast(hot_keys), hash_key(column) == col("_hot"), "left")
        return df.withColumn("_salt", salt_fn(coalesce("_salts", lit(1)))).drop(
            *hot_keys.columns
        )

    table = _with_join_hint(
        add_salt(table, key, lambda n: explode(sequence(lit(0), n - 1))), small
    )
    for column, prefix in prefixes.items():
        lookup_df = table.withColumnsRenamed(
            {key: column} | {name: prefix + name for name in value_cols}
        )
        rows = add_salt(rows, column, lambda n: pmod(salt_hash, n).cast("int"))
        rows = rows.join(
            lookup_df, column if hot_keys is None else [column, "_salt"], how
        ).drop("_salt")
    return rows


def sparse_join(
    rows: DataFrame, table: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Inner, semi or left join wide ``rows`` to a materialized ``table`` that few of them match.

    A small table is broadcast. Otherwise a size-capped Bloom filter of its keys is broadcast, and
    only the rows that pass the filter are shuffled. In that case a left join scans ``rows`` twice.
    """
    if is_small(table):
        return rows.join(broadcast(table), key, how)
    key_hash = xxhash64(key)
    n_words = min(ceil(table.count() / KEYS_PER_WORD), MAX_FILTER_WORDS)
    word_index = pmod(shiftright(key_hash, 24), n_words)
    bits = (
        expr(f"shiftleft(1L, int(xxhash64({key}) >> {6 * n} & 63))") for n in range(4)
    )
    mask = reduce(Column.bitwiseOR, bits)
    bloom_filter = broadcast(
        table.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    might_match = (word_index == bloom_filter["_word"]) & (
        bloom_filter["_bits"].bitwiseAND(mask) == mask
    )
    joined_df = rows.join(bloom_filter, might_match, "semi").join(
        table.hint("merge"), key, how
    )
    if how != "left":
        return joined_df
    return joined_df.unionByName(
        rows.join(bloom_filter, might_match, "anti"), allowMissingColumns=True
    )


def prefilter_by_pairs(
    table: DataFrame,
    pairs: DataFrame,
    key: str = "image_id",
    id_cols: Sequence[str] = (*PAIR_SIDES,),
) -> DataFrame:
    """Filter ``table`` to the rows referenced by ``pairs``, if there are fewer pairs than rows."""
    if pairs.count() >= table.count():
        return table
    return semi_join_pairs(table, pairs, key, id_cols)


def semi_join_pairs(
    table: DataFrame,
    pairs: DataFrame,
    key: str = "image_id",
    id_cols: Sequence[str] = (*PAIR_SIDES,),
) -> DataFrame:
    """Return the rows of ``table`` referenced by ``pairs``, prefiltering to avoid shuffling the rest."""
    referenced_keys = checkpoint(
        pairs.select(explode(array(*id_cols)).alias(key)).distinct()
    )
    return sparse_join(table, referenced_keys, key, "semi")


def filter_skewed_keys(key_counts: DataFrame) -> DataFrame:
    """Return the hottest keys with a ``count`` above ``ROWS_PER_SALT``, limited to a few per task."""
    hot_keys = key_counts.filter(f"count > {ROWS_PER_SALT}").orderBy(
        desc("count"), "key"
    )
    return hot_keys.limit(parallelism(key_counts.sparkSession) * SHARES_PER_TASK)


def _with_join_hint(rows: DataFrame, small: bool) -> DataFrame:
    """Add a broadcast or sort-merge join hint.

    Without a hint, Spark relies on compressed file size, a poor estimate for pixels and vectors.
    """
    return broadcast(rows) if small else rows.hint("merge")


def _variable_width_sizes(value: Column, kind: DataType) -> list[Column]:
    """Return a byte size expression for each variable-width part of ``value``."""
    if isinstance(kind, StringType | BinaryType):
        return [octet_length(value).cast("long")]
    if isinstance(kind, ArrayType):
        return [_array_bytes(value, kind.elementType)]
    if isinstance(kind, MapType):
        entry_type = StructType().add("key", kind.keyType).add("value", kind.valueType)
        return [_array_bytes(map_entries(value), entry_type)]
    if isinstance(kind, StructType):
        return [
            size
            for field in kind
            for size in _variable_width_sizes(value[field.name], field.dataType)
        ]
    return []


def _array_bytes(values: Column, element_type: DataType) -> Column:
    def add_element_bytes(acc: Column, value: Column) -> Column:
        return sum(
            (
                coalesce(size, lit(0))
                for size in _variable_width_sizes(value, element_type)
            ),
            acc,
        )

    fixed_bytes = (
        array_size(values).cast("long") * _count_slots(element_type) * BYTES_PER_SLOT
    )
    return (
        aggregate(values, fixed_bytes, add_element_bytes)
        if _variable_width_sizes(values[0], element_type)
        else fixed_bytes
    )


def _count_slots(kind: DataType) -> int:
    """Count a type's fixed-width slots: one for the value, plus those of any struct fields."""
    fields = kind.fields if isinstance(kind, StructType) else ()
    return 1 + sum(_count_slots(field.dataType) for field in fields)


def _compute_hot_key_salts(key_counts: DataFrame) -> DataFrame | None:
    """Return each hot key's hash (``_hot``) and salt count (``_salts``), or None if no key is hot."""
    n_tasks = parallelism(key_counts.sparkSession)
    salt_counts = [
        (key, min(ceil(count / ROWS_PER_SALT), n_tasks) * SHARES_PER_TASK)
        for key, count in filter_skewed_keys(key_counts).collect()
    ]
    return (
        create_small_df(key_counts.sparkSession, salt_counts, "_hot long, _salts int")
        if salt_counts
        else None
    )
