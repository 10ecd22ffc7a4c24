"""Helpers for joining results onto documents without column name collisions."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, to_json, try_add, xxhash64

from twinsight.llm.columns import text_or_empty
from twinsight.operators.joins import is_small, lookup_join, sparse_join
from twinsight.session import checkpoint, get_shared_folder, temporary_defaults
from twinsight.storage import UniqueFolder

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True
}


def row_key(*extra_cols: Column | str) -> Column:
    """Build a join key from ``doc_id`` and a hash of the text and ``extra_cols``.

    The hash distinguishes documents whose ids are null or duplicated.
    """
    # Checkpointed keys are read back as nullable. A non-nullable key would make the join add a
    # cast and an extra shuffle.
    nullable_digest = try_add(xxhash64(text_or_empty(), *extra_cols), lit(0))
    return struct("doc_id", nullable_digest.alias("digest"))


def key_field_ddl(rows: DataFrame) -> str:
    """Return the DDL schema fragment for the ``key`` column."""
    return f"key {rows.schema['key'].dataType.simpleString()}"


def stored(rows: DataFrame) -> DataFrame:
    """Create a reliable checkpoint and clean up the shuffle files used to compute it."""
    with temporary_defaults(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return checkpoint(rows.select("*"))


@contextmanager
def scratch_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` as a Parquet table under the shared folder, and delete it on exit."""
    folder = UniqueFolder(get_shared_folder(rows.sparkSession), "scratch")
    try:
        rows.write.parquet(f"{folder.location}/rows")
        yield rows.sparkSession.read.schema(rows.schema).parquet(
            f"{folder.location}/rows"
        )
    finally:
        folder.discard()


def join_lookup_table(
    rows: DataFrame, table: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a checkpointed ``table`` that is unique on ``key``: broadcast if small, else salted."""
    return lookup_join(rows, table, {key: ""}, key=key, how=how, small=is_small(table))


def unused_column_name(rows: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with a column of ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Compute a struct once per row, and add or replace a column for each of its fields."""
    temp_name = unused_column_name(rows, "result")
    rows = rows.withColumn(temp_name, struct_col)
    fields = rows.schema[temp_name].dataType.names
    return rows.withColumns({field: col(temp_name)[field] for field in fields}).drop(
        temp_name
    )


def attach(
    rows: DataFrame,
    key: Column,
    table: DataFrame,
    name: str,
    how: str,
    sparse: bool = False,
) -> DataFrame:
    """Join on ``table.key``, and add the matching row of ``table`` as the struct column ``name``.

    Set ``sparse`` if ``table`` is checkpointed and few rows match, to avoid shuffling the rest.
    """
    key_name = unused_column_name(rows, f"{name}_key")
    struct_df = table.select(col("key").alias(key_name), struct("*").alias(name))
    keyed_df = rows.withColumn(key_name, key)
    join = partial(sparse_join, keyed_df) if sparse else keyed_df.join
    return join(struct_df, key_name, how).drop(key_name)


def join_and_deduplicate(
    rows: DataFrame, key: Column, table: DataFrame, name: str
) -> DataFrame:
    """Inner join like ``attach``, deterministically keeping one row of ``rows`` per key."""
    key_name = unused_column_name(rows, f"{name}_key")
    rank_name = unused_column_name(rows, f"{name}_rank")
    other_columns = to_json(struct("*").dropFields("text"))
    row_number = F.row_number().over(Window.partitionBy(key_name).orderBy(rank_name))
    rows = rows.withColumns({key_name: key, rank_name: xxhash64(other_columns)})
    rows = rows.withColumn(rank_name, row_number).filter(col(rank_name) == 1)
    struct_df = table.select(col("key").alias(key_name), struct("*").alias(name))
    return rows.join(struct_df.hint("merge"), key_name).drop(key_name, rank_name)
