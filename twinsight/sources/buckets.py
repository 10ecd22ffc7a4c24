"""Hash-bucketed copies of wide tables for key lookups in streaming and batch jobs.

Lookup keys arrive unordered, so without bucketing every batch would scan the whole table, and a
large batch would also shuffle it. With bucketing, a small batch uses partition pruning and a large
batch is shuffled to match the buckets. The table itself is shuffled once, when it is copied.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import cached_property, reduce
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    isnull,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from twinsight.operators.digests import row_hash
from twinsight.operators.joins import (
    PAIR_SIDES,
    fits_broadcast,
    filter_skewed_keys,
    is_small,
    lookup_join,
    sparse_join,
)
from twinsight.session import checkpoint
from twinsight.storage import Folder

BUCKET_BYTES = 32 * 2**20

# Spark's bucket limit. It also bounds the number of bucket IDs a lookup collects to the driver.
MAX_BUCKETS = 100_000

# New rows are appended as separate layers up to this limit, after which the copy is rebuilt.
MAX_LAYERS = 8

_LAYERS_FILE = "layers.json"


class BucketedCopy:
    """A copy of ``table`` at ``location``, bucketed by its unique ``key``.

    An existing copy is refreshed: new rows are appended as a layer, and the copy is rebuilt if any
    row was deleted or differs in ``hash_cols`` (all columns by default). ``row_bytes`` estimates
    each row's size to determine the bucket count. ``transform`` modifies values and is applied only
    to the rows being written.
    """

    def __init__(
        self,
        table: DataFrame,
        key: str,
        location: str,
        row_bytes: Column,
        hash_cols: Sequence[str] = (),
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self._key, folder = key, Folder(location)
        df = table.withColumn("_stamp", row_hash(hash_cols or table.columns))

        def make_layer(name: str, n_buckets: int) -> _Layer:
            return _Layer(
                df.sparkSession, df.schema, key, f"{location}/{name}", n_buckets
            )

        manifest = (
            json.loads(folder.read(_LAYERS_FILE)) if folder.exists(_LAYERS_FILE) else {}
        )
        self._layers = [make_layer(*entry) for entry in manifest.items()]
        if manifest:
            changes_df = self._changes(df)
            if changes_df.isEmpty():
                return
            if len(manifest) < MAX_LAYERS and changes_df.filter("NOT is_new").isEmpty():
                df = sparse_join(df, changes_df.select(key), key, "semi")
            else:
                manifest, self._layers = {}, []
        name = f"layer-{uuid.uuid4().hex}"
        manifest[name] = _compute_bucket_count(df, row_bytes)
        self._layers.append(make_layer(name, manifest[name]))
        self._layers[-1].write(transform(df))
        folder.write(_LAYERS_FILE, json.dumps(manifest).encode())

    @property
    def rows(self) -> DataFrame:
        """All stored rows across layers, without internal columns."""
        return _union(layer.rows for layer in self._layers).drop("_stamp", "bucket")

    def fetch(self, keys_df: DataFrame) -> DataFrame:
        """Inner join the table with ``keys_df``, which must have narrow rows and unique keys."""
        keys_df = checkpoint(keys_df)
        bucket_aggs = (collect_set(layer.bucket) for layer in self._layers)
        can_broadcast, *bucket_ids = keys_df.agg(
            fits_broadcast(keys_df), *bucket_aggs
        ).first()
        if can_broadcast:
            layer_dfs, keys_df = map(_Layer.only, self._layers, bucket_ids), broadcast(
                keys_df
            )
        else:
            layer_dfs, keys_df = (
                layer.by_bucket for layer in self._layers
            ), keys_df.hint("merge")
        return _union(
            keys_df.join(layer_df.drop("_stamp"), self._key) for layer_df in layer_dfs
        )

    def named_by(self, pairs_df: DataFrame) -> DataFrame:
        """Return the rows referenced by either side of any pair."""
        return self.fetch(
            pairs_df.select(explode(array(*PAIR_SIDES)).alias(self._key)).distinct()
        )

    def attach(
        self,
        df: DataFrame,
        prefixes: Mapping[str, str] = PAIR_SIDES,
        view: Callable[[DataFrame], DataFrame] = lambda table: table,
    ) -> DataFrame:
        """Run an inner ``lookup_join`` against a ``view`` that may filter and project the table.

        ``df`` is shuffled once per foreign key column to match the buckets. On the table side, only
        appended layers are shuffled. Rows with a skewed key are spread across all buckets and
        matched by a broadcast join. If those matches are too large to broadcast, this falls back
        to ``lookup_join``, which salts the keys.
        """
        key = self._key
        key_type = self.rows.schema[self._key].dataType
        df = df.dropna(subset=list(prefixes))
        foreign_keys = explode(
            array(*(col(fk_col).cast(key_type) for fk_col in prefixes))
        )
        skewed_df = filter_skewed_keys(
            df.select(foreign_keys.alias("key")).groupBy("key").count()
        )
        skewed_df = checkpoint(skewed_df.select(col("key").alias(key)))
        value_cols = [name for name in view(self.rows).columns if name != key]

        def pack_values(table: DataFrame) -> DataFrame:
            return view(table).select(key, struct(*value_cols).alias("match"))

        base_df, *delta_dfs = (
            pack_values(layer.by_bucket.drop("_stamp")) for layer in self._layers
        )
        lookup_dfs = {"_first": base_df} | (
            {"_later": _union(delta_dfs)} if delta_dfs else {}
        )
        matches_df = (
            base_df.limit(0)
            if skewed_df.isEmpty()
            else pack_values(self.fetch(skewed_df))
        )
        skewed_df = checkpoint(
            skewed_df.join(matches_df.hint("merge"), key, "left").toDF(
                "_hot_key", "_hot"
            )
        )
        if not is_small(skewed_df):
            added_cols = (
                prefix + name for prefix in prefixes.values() for name in value_cols
            )
            return lookup_join(df, view(self.rows), prefixes, key).select(
                *df.columns, *added_cols
            )

        salt = xxhash64(*df.columns) % 2**31
        is_not_skewed = isnull("_hot_key")
        for fk_col, prefix in prefixes.items():
            input_cols = df.columns
            df = df.join(broadcast(skewed_df), col(fk_col) == col("_hot_key"), "left")
            join_key = when(is_not_skewed, col(fk_col).cast(key_type)).otherwise(
                salt.cast(key_type)
            )
            df = df.select(*input_cols, join_key.alias("_probe"))
            for name, lookup_df in lookup_dfs.items():
                lookup_df = lookup_df.toDF("_key", name).hint("merge")
                df = df.join(lookup_df, col("_probe") == col("_key"), "left").drop(
                    "_key"
                )
            # Join skewed keys' values after the shuffle to avoid shuffling a copy for every pair.
            df = df.join(broadcast(skewed_df), col(fk_col) == col("_hot_key"), "left")
            match = when(is_not_skewed, coalesce(*lookup_dfs)).otherwise(col("_hot"))
            prefixed_cols = (match[name].alias(prefix + name) for name in value_cols)
            df = df.filter(match.isNotNull()).select(*input_cols, *prefixed_cols)
        return df

    def _changes(self, df: DataFrame) -> DataFrame:
        """Return the keys of inserted, updated and deleted rows. ``is_new`` flags the inserts."""
        stored_df = _union(layer.rows for layer in self._layers)
        stored_df = stored_df.select(self._key, col("_stamp").alias("_stored")).hint(
            "merge"
        )
        joined_df = df.select(self._key, "_stamp").join(stored_df, self._key, "full")
        changed_df = joined_df.filter("NOT _stamp <=> _stored")
        return checkpoint(
            changed_df.select(self._key, isnull("_stored").alias("is_new"))
        )


def as_dataframe(table: DataFrame | BucketedCopy) -> DataFrame:
    """Return ``table`` as a DataFrame for scanning, whether or not it is bucketed."""
    return table.rows if isinstance(table, BucketedCopy) else table


class _Layer:
    """A set of Parquet files that is both bucketed by key and partitioned by bucket ID."""

    def __init__(
        self,
        spark: SparkSession,
        schema: StructType,
        key: str,
        location: str,
        size: int,
    ):
        self._spark = spark
        self._schema = schema.toNullable()
        self._key = key
        self._location, self._n_buckets = location, size
        self.bucket = pmod(F.hash(col(key).cast(schema[key].dataType)), size)

    def write(self, df: DataFrame) -> None:
        bucketed_df = df.withColumn("bucket", self.bucket).repartitionById(
            self._n_buckets, "bucket"
        )
        writer = bucketed_df.write.partitionBy("bucket").bucketBy(
            self._n_buckets, self._key
        )
        with self._table_name() as name:
            writer.saveAsTable(name, "parquet", path=self._location)

    @cached_property
    def rows(self) -> DataFrame:
        schema = f"{self._schema.toDDL()}, bucket int"
        return self._spark.read.schema(schema).parquet(self._location)

    def only(self, bucket_ids: Sequence[int]) -> DataFrame:
        in_list = ", ".join(map(str, sorted(bucket_ids))) or "NULL"
        return self.rows.filter(f"bucket IN ({in_list})").drop("bucket")

    @cached_property
    def by_bucket(self) -> DataFrame:
        """All rows as a bucketed table, so Spark knows they are already hash-partitioned by key."""
        location = self._location.replace("\\", "\\\\").replace("'", "\\'")
        with self._table_name() as name:
            self._spark.sql(
                f"""CREATE TABLE {name} ({self._schema.toDDL()})
                USING parquet OPTIONS (recursiveFileLookup true)
                CLUSTERED BY ({self._key}) INTO {self._n_buckets} BUCKETS LOCATION '{location}'"""
            )
            return self._spark.table(name)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary catalog table name, which bucketing requires.

        The table is external, so dropping it on exit does not delete the files.
        """
        name = f"twinsight_buckets_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {name}")


def _union(parts: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def _compute_bucket_count(df: DataFrame, row_bytes: Column) -> int:
    (total_bytes,) = df.agg(F.sum(row_bytes.cast("double"))).first()
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return min(max(ceil((total_bytes or 0) / BUCKET_BYTES), num_cores), MAX_BUCKETS)
