"""Jobs that profile, index and transform the ``images`` table."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from twinsight.functions.images import IMAGE_COLUMNS
from twinsight.kernels.network import IMAGE_SIZE, SAMPLE_DIVISOR
from twinsight.operators import catalog
from twinsight.operators.images import (
    malformed,
    resize,
    with_grayscale,
    with_rgba,
    with_tensor,
)
from twinsight.session import resolve_job_folder
from twinsight.sources.image_index import PAYLOAD_BYTES_SQL, open_index, payload_bytes
from twinsight.sources.outputs import write_table
from twinsight.sources.tables import read_repartitioned, read_table


def group_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect image ids in ascending order for each split and class."""
    return catalog.collect_class_members(read_table(spark, data_dir, "images"))


def class_member_pages(
    spark: SparkSession, data_dir: str, page_size: int = catalog.MEMBERS_PER_PAGE
) -> DataFrame:
    """Paginate each class's image ids in ascending order, for classes too large for one row."""
    return catalog.paginate_class_members(
        read_table(spark, data_dir, "images"), page_size
    )


def shape_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count images by split and shape, to size the model input and find incompatible images."""
    return catalog.count_shapes(read_table(spark, data_dir, "images"))


def index_images(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Bucket images and embeddings by id, so that joins with pairs do not shuffle them.

    Pass ``out_dir`` to other jobs as their ``index_dir``. Reruns write only new rows, unless
    existing rows were updated or deleted. Returns summary statistics read back from each table.
    """
    folder = resolve_job_folder(spark, out_dir, "index_images")

    def summarise_index(table_name: str) -> DataFrame:
        return open_index(spark, data_dir, table_name, folder).rows.agg(
            lit(table_name).alias("table_name"),
            count("*").alias("n_rows"),
            coalesce(F.sum(payload_bytes(table_name)), lit(0)).alias("n_bytes"),
            F.min("image_id").alias("first_id"),
            F.max("image_id").alias("last_id"),
        )

    return reduce(DataFrame.union, map(summarise_index, PAYLOAD_BYTES_SQL))


def resize_images(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    height: int = IMAGE_SIZE,
    width: int = IMAGE_SIZE,
) -> DataFrame:
    """Resize every image with a bilinear filter. Malformed images are listed in ``quarantine``."""
    folder = resolve_job_folder(spark, out_dir, "resize_images")
    write_table(malformed(read_table(spark, data_dir, "images")), folder, "quarantine")
    resized = resize(read_repartitioned(spark, data_dir, "images"), height, width)
    return resized.select("image_id", *IMAGE_COLUMNS)


def to_rgba(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every well-formed image to four-channel RGBA."""
    return with_rgba(read_repartitioned(spark, data_dir, "images")).select(
        "image_id", *IMAGE_COLUMNS
    )


def to_grayscale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every well-formed image to a single luma channel."""
    return with_grayscale(read_repartitioned(spark, data_dir, "images")).select(
        "image_id", *IMAGE_COLUMNS
    )


def to_tensor(
    spark: SparkSession, data_dir: str, divisor: float = SAMPLE_DIVISOR
) -> DataFrame:
    """Convert every well-formed image to a scaled, channel-first tensor at its original size."""
    tensors = with_tensor(read_repartitioned(spark, data_dir, "images"), divisor)
    return tensors.select("image_id", "shape", "tensor")
