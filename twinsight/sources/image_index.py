"""Image tables bucketed by ``image_id`` for jobs that join pairs to them.

Pair sets change much more often than the images do. With an index, the images are shuffled once at
write time, and later joins shuffle only the pairs. The index also caches resized copies for models
with other input shapes, so the same resize is not repeated.
"""

from functools import partial
from math import prod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from twinsight.functions.images import IMAGE_COLUMNS, Shape, is_well_formed
from twinsight.operators.images import normalise
from twinsight.session import qualify_location
from twinsight.sources.buckets import BucketedCopy
from twinsight.sources.tables import read_table

# SQL expression for the size in bytes of each indexed table's payload column.
PAYLOAD_BYTES_SQL = {
    "images": "length(pixels)",
    "image_vectors": "4L * array_size(embedding)",
}

# Estimated bytes per row for the non-payload columns, used when sizing buckets.
_NARROW_ROW_BYTES = 64


def payload_bytes(table_name: str) -> Column:
    return expr(f"bigint(coalesce({PAYLOAD_BYTES_SQL[table_name]}, 0))")


def open_index(
    spark: SparkSession, data_dir: str, table_name: str, index_dir: str
) -> BucketedCopy:
    """Open a table's bucketed copy in ``index_dir``, creating or refreshing it as needed.

    Every row is compared with its stored hash, so no job reads a stale image. This requires a full
    table scan but shuffles only IDs and hashes.
    """
    df = read_table(spark, data_dir, table_name)
    location = f"{qualify_location(spark, index_dir)}/{table_name}"
    return BucketedCopy(
        df, "image_id", location, payload_bytes(table_name) + _NARROW_ROW_BYTES
    )


def open_normalised_index(
    spark: SparkSession, data_dir: str, shape: Shape, index_dir: str
) -> BucketedCopy:
    """Open an index of all well-formed images, normalised to one height, width and channel count.

    Each stored image keeps the hash of its source row, so change detection requires no resizing.
    """
    images_df = read_table(spark, data_dir, "images").select("image_id", *IMAGE_COLUMNS)
    location = (
        f"{qualify_location(spark, index_dir)}/images-{'x'.join(map(str, shape))}"
    )
    row_bytes = lit(prod(shape) + _NARROW_ROW_BYTES)
    transform = partial(normalise, shape=shape)
    return BucketedCopy(
        images_df.filter(is_well_formed()),
        "image_id",
        location,
        row_bytes,
        (),
        transform,
    )


def read_by_id(
    spark: SparkSession, data_dir: str, table_name: str, index_dir: str | None
) -> DataFrame | BucketedCopy:
    """Read a table from the index if ``index_dir`` is given, otherwise from ``data_dir``."""
    if index_dir is None:
        return read_table(spark, data_dir, table_name)
    return open_index(spark, data_dir, table_name, index_dir)
