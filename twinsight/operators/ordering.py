"""Row numbers and prefix sums over arbitrarily large groups.

A window over a whole group would run in a single task. Instead, rows are split into ordered ranges
that are summed independently, and the group-level window processes only one total per range.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
)

from twinsight.functions import ColumnOrName
from twinsight.session import checkpoint, parallelism

# Up to this rank, Spark pushes a window's group limit down to each task before the shuffle.
MAX_GROUP_LIMIT = 1000

# monotonically_increasing_id stores a row's position within its partition in this many low bits.
_POSITION_BITS = 33


def top_n_per_group(
    df: DataFrame,
    groups: Sequence[ColumnOrName],
    order: Sequence[ColumnOrName],
    count: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``count`` rows of each group, with a 1-based rank in ``rank_column``.

    Safe for skewed groups as long as ``count`` is at most ``MAX_GROUP_LIMIT``.
    """
    ranked = df.withColumn(
        rank_column, row_number().over(Window.partitionBy(*groups).orderBy(*order))
    )
    return ranked.filter(col(rank_column) <= count)


def with_global_row_number(df: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Add a 0-based global row number. The ``order`` columns must uniquely identify each row."""
    ranged = _range_partition(df, order).sortWithinPartitions(*order)
    position = monotonically_increasing_id() % 2**_POSITION_BITS
    ranged = checkpoint(ranged.withColumn(name, position))
    range_sizes = ranged.groupBy("_range").count()
    offset = F.sum("count").over(Window.orderBy("_range")) - col("count")
    range_offsets = broadcast(range_sizes.select("_range", offset.alias("_start")))
    joined = ranged.join(range_offsets, "_range")
    return joined.select(*df.columns, (col(name) + col("_start")).alias(name))


def with_prefix_sums(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[str],
    totals: Mapping[str, str],
) -> DataFrame:
    """Add an exclusive prefix sum within each group for every SQL expression in ``totals``."""
    return _accumulate(
        checkpoint(_range_partition(df, [*groups, *order])), groups, order, totals
    )


def with_prefix_sums_by_range(
    df: DataFrame,
    groups: Sequence[str],
    range_id: Column,
    order: Sequence[str],
    totals: Mapping[str, str],
) -> DataFrame:
    """Like ``with_prefix_sums``, but ``range_id`` gives the ordered ranges, avoiding a checkpoint."""
    return _accumulate(df.withColumn("_range", range_id), groups, order, totals)


def with_random_order_prefix_sums(
    df: DataFrame,
    groups: Sequence[str],
    key: Column,
    tie_breakers: Sequence[str],
    totals: Mapping[str, str],
) -> DataFrame:
    """Like ``with_prefix_sums``, ordered by a random key whose high bits give balanced ranges."""
    range_bits = parallelism(df.sparkSession).bit_length() + 2
    ranged = df.withColumns({"_key": key, "_range": shiftright(key, 64 - range_bits)})
    return _accumulate(ranged, groups, ["_key", *tie_breakers], totals).drop("_key")


def with_random_row_number(
    df: DataFrame,
    groups: Sequence[str],
    key: Column,
    tie_breakers: Sequence[str],
    name: str,
) -> DataFrame:
    """Add a 0-based row number within each group, ordered by a random key."""
    return with_random_order_prefix_sums(df, groups, key, tie_breakers, {name: "1"})


def _range_partition(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition by ``order`` and add the partition id as ``_range``.

    Range bounds are sampled, so the result must be checkpointed before it is read more than once.
    """
    ranged = df.repartitionByRange(parallelism(df.sparkSession), *order)
    return ranged.withColumn("_range", spark_partition_id())


def _accumulate(
    ranged: DataFrame, groups, order, totals: Mapping[str, str]
) -> DataFrame:
    columns = [name for name in ranged.columns if name != "_range"]
    # A struct join key keeps the join null-safe when a group column is null.
    ranged = ranged.selectExpr(
        *columns, f"struct({', '.join([*groups, '_range'])}) AS _part"
    )
    sums = ranged.groupBy("_part").agg(
        *(expr(f"sum({v}) AS {n}") for n, v in totals.items())
    )
    group_cols = [f"_part.{name}" for name in groups]
    offsets = [
        f"{_prefix_sum_sql(name, group_cols, ['_part._range'])} AS _{name}"
        for name in totals
    ]
    prefix_sums = [
        f"_{n} + {_prefix_sum_sql(v, ['_part'], order)} AS {n}"
        for n, v in totals.items()
    ]
    return ranged.join(sums.selectExpr("_part", *offsets), "_part").selectExpr(
        *columns, *prefix_sums
    )


def _prefix_sum_sql(
    value: str, partition_cols: Sequence[str], order: Sequence[str]
) -> str:
    partition_by = f"PARTITION BY {', '.join(partition_cols)}" if partition_cols else ""
    return f"""coalesce(sum({value}) OVER (
        {partition_by} ORDER BY {", ".join(order)}
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)"""
