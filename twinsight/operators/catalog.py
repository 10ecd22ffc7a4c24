"""Collection metadata: file manifests, arrival notifications, and images by class and shape."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    expr,
    flatten,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    left,
    length,
    sort_array,
    struct,
    when,
    xxhash64,
)

from twinsight.functions.images import has_model_shape, is_well_formed
from twinsight.functions.names import base_name, extract_class_label
from twinsight.functions.times import utc_day
from twinsight.operators.ordering import with_global_row_number, with_prefix_sums

# 2^14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_BITS = 14

MEMBERS_PER_PAGE = 100_000

_CLASS_COLUMNS = ["split", "class_key"]


def with_folder_and_name(files: DataFrame) -> DataFrame:
    """Return ``path``, ``folder``, ``file_name`` and ``length`` without reading file content."""
    file_name = base_name("path")
    folder = left("path", length("path") - length(file_name) - 1)
    return files.select(
        "path", folder.alias("folder"), file_name.alias("file_name"), "length"
    )


def compute_bucket_size(n_files: int, n_bucket: int) -> int:
    """Return a number of files per bucket that yields at most ``n_bucket + 1`` buckets."""
    if n_bucket < 0:
        raise ValueError("n_bucket must not be negative")
    return n_files // (n_bucket + 1) + 1


def assign_buckets(files: DataFrame, n_bucket: int) -> DataFrame:
    """Number the paths in byte order and assign them to consecutive fixed-size buckets."""
    bucket_size = compute_bucket_size(files.count(), n_bucket)
    numbered_df = with_global_row_number(files.select("path"), ["path"], "seq_no")
    return numbered_df.withColumn("bucket_no", expr(f"int(seq_no div {bucket_size})"))


def reconcile(files: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Match files to arrival notifications, returning each path's status, count and timestamps."""
    arrival_stats = (
        arrivals.filter("path IS NOT NULL")
        .groupBy("path")
        .agg(
            count_distinct("arrival_id").alias("n_arrivals"),
            F.min("announced_at").alias("first_announced"),
            F.max("announced_at").alias("last_announced"),
        )
    )
    return arrival_stats.join(
        files.selectExpr("path", "true AS has_file"), "path", "full"
    ).selectExpr(
        "path",
        """CASE WHEN n_arrivals IS NULL THEN 'never_announced'
                WHEN has_file THEN 'matched' ELSE 'no_file' END AS status""",
        "coalesce(n_arrivals, 0) AS n_arrivals",
        "first_announced",
        "last_announced",
    )


def daily_arrival_counts(arrivals: DataFrame) -> DataFrame:
    """Estimate distinct paths and classes per UTC day and to date, using daily HLL sketches."""

    def build_sketch(column):
        # Hash first, because the sketch ignores empty strings.
        return hll_sketch_agg(when(column.isNotNull(), xxhash64(column)), SKETCH_BITS)

    daily_sketches = (
        arrivals.filter("path IS NOT NULL")
        .groupBy(utc_day("announced_at").alias("arrival_day"))
        .agg(
            count("*").alias("n_deliveries"),
            build_sketch(col("path")).alias("paths"),
            build_sketch(extract_class_label("path")).alias("classes"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per day.
    cumulative_window = Window.orderBy("arrival_day").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return daily_sketches.select(
        "arrival_day",
        "n_deliveries",
        hll_sketch_estimate("paths").alias("n_paths"),
        hll_sketch_estimate("classes").alias("n_classes"),
        hll_sketch_estimate(hll_union_agg("paths").over(cumulative_window)).alias(
            "paths_to_date"
        ),
        hll_sketch_estimate(hll_union_agg("classes").over(cumulative_window)).alias(
            "classes_to_date"
        ),
    )


def paginate_class_members(
    images: DataFrame, page_size: int = MEMBERS_PER_PAGE
) -> DataFrame:
    """Split each class's sorted image ids into zero-indexed pages of up to ``page_size`` ids."""
    if page_size < 1:
        raise ValueError("page_size must be at least 1")
    numbered_df = with_prefix_sums(
        _members(images), _CLASS_COLUMNS, ["image_id"], {"member_no": "1"}
    )
    return _collect_pages(numbered_df, f"member_no div {page_size}")


def collect_class_members(images: DataFrame) -> DataFrame:
    """Return one row per class with its image ids in ascending order.

    Ids are collected and sorted in parallel in ranges of 65,536, so the final aggregation only
    concatenates arrays. A row is limited to about 250 million ids; use ``paginate_class_members``
    if a class may be larger.
    """
    id_ranges = _collect_pages(_members(images), "shiftright(image_id, 16)")
    sorted_ranges = sort_array(collect_list(struct("page_no", "image_ids")))
    ids_by_class = id_ranges.groupBy(_CLASS_COLUMNS).agg(
        flatten(sorted_ranges["image_ids"]).alias("image_ids")
    )
    return ids_by_class.selectExpr(
        *_CLASS_COLUMNS, "bigint(size(image_ids)) AS n_images", "image_ids"
    )


def count_shapes(images: DataFrame) -> DataFrame:
    """Count images by split and declared shape, including null and invalid dimensions."""
    return (
        images.groupBy("split", "height", "width", "channels")
        .agg(
            count("*").alias("n_images"),
            count_if(is_well_formed()).alias("n_well_formed"),
        )
        .withColumn("fits_model", has_model_shape())
    )


def _members(images: DataFrame) -> DataFrame:
    return images.select(*_CLASS_COLUMNS, "image_id").filter(
        "split IS NOT NULL AND class_key IS NOT NULL"
    )


def _collect_pages(members: DataFrame, page_expr: str) -> DataFrame:
    pages = members.groupBy(*_CLASS_COLUMNS, expr(page_expr).alias("page_no"))
    return pages.agg(sort_array(collect_list("image_id")).alias("image_ids"))
