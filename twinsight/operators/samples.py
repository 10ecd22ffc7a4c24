"""Validate pairs and join them to their images to build training samples."""

from functools import reduce
from math import prod

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, length, lit, when

from twinsight.arrow import Batches, binary_to_matrix, map_batches
from twinsight.functions.images import (
    MODEL_SHAPE,
    Shape,
    fits_model,
    has_model_shape,
    packed_tensor,
)
from twinsight.functions.names import SPLITS
from twinsight.functions.scores import has_valid_label
from twinsight.kernels.network import IMAGE_CHANNELS, IMAGE_SIZE
from twinsight.operators.images import decode_files, validate_training_tree
from twinsight.operators.joins import (
    is_small,
    lookup_join,
    prefilter_by_pairs,
    sparse_join,
)
from twinsight.operators.sampling import PairSampler, Quotas, shuffle
from twinsight.session import checkpoint, run_concurrently
from twinsight.sources.buckets import BucketedCopy, as_dataframe
from twinsight.sources.outputs import write_table
from twinsight.sources.pair_store import FILE_PAIRS, PairStore

_UNUSABLE_PAIR_CASES = """
    WHEN (label IN (0, 1)) IS NOT TRUE THEN 'bad_label'
    WHEN left_fits IS NULL OR right_fits IS NULL THEN 'missing_image'
    WHEN NOT (left_fits AND right_fits) THEN 'bad_shape'
"""
_SAMPLING_ERROR_CASES = """
    WHEN left_id = right_id THEN 'same_image'
    WHEN (split IN ('train', 'test') AND split = left_split AND split = right_split) IS NOT TRUE
        THEN 'wrong_split'
    WHEN left_class_key IS NULL OR right_class_key IS NULL THEN 'no_class'
    WHEN (label = 1) != (left_class_key = right_class_key) THEN 'wrong_label'
"""


def with_validation_status(pairs: DataFrame, images: DataFrame) -> DataFrame:
    """Add a ``verdict`` column holding each pair's first validation error, or ``ok``."""
    metadata = images.select(
        "image_id", "split", "class_key", fits_model().alias("fits")
    )
    status = expr(f"CASE {_UNUSABLE_PAIR_CASES} {_SAMPLING_ERROR_CASES} ELSE 'ok' END")
    joined = lookup_join(pairs, metadata, how="left", small=is_small(metadata))
    return joined.select(*pairs.columns, status.alias("verdict"))


def build_valid_samples(
    pairs: DataFrame, images: DataFrame | BucketedCopy, shape: Shape = MODEL_SHAPE
) -> DataFrame:
    """Join both images' pixels to pairs with a valid label and two valid images of ``shape``.

    Invalid labels and images are filtered out before any shuffle. A bucketed copy is joined
    without being shuffled.
    """

    def select_valid_pixels(df: DataFrame) -> DataFrame:
        return df.filter(fits_model(shape)).select("image_id", "pixels")

    if isinstance(images, BucketedCopy):
        return images.attach(pairs.filter(has_valid_label()), view=select_valid_pixels)
    return lookup_join(pairs.filter(has_valid_label()), select_valid_pixels(images))


def validate_samples(
    pairs: DataFrame,
    images: DataFrame | BucketedCopy,
    folder: str,
    shape: Shape = MODEL_SHAPE,
) -> DataFrame:
    """Like ``build_valid_samples``, but write invalid pairs and reasons to ``rejected_pairs``.

    Validation joins on ids without moving pixels, and images that no valid pair references are
    excluded from the pixel join.
    """
    metadata = checkpoint(
        as_dataframe(images).select("image_id", fits_model(shape).alias("fits"))
    )
    validated = lookup_join(pairs, metadata, how="left", small=is_small(metadata))
    validated = checkpoint(
        validated.selectExpr(
            *pairs.columns, f"CASE {_UNUSABLE_PAIR_CASES} END AS reason"
        )
    )
    write_table(validated.filter("reason IS NOT NULL"), folder, "rejected_pairs")
    valid_pairs = validated.filter("reason IS NULL").drop("reason")
    if isinstance(images, BucketedCopy):
        return build_valid_samples(valid_pairs, images, shape)
    return lookup_join(
        valid_pairs,
        prefilter_by_pairs(images.select("image_id", "pixels"), valid_pairs),
    )


def validate_pair_sets(
    records: DataFrame, folder: str, shape: Shape = MODEL_SHAPE
) -> DataFrame:
    """Return the valid rows of pair sets that already include their shape and pixels.

    Invalid rows are written to ``rejected_pairs`` with a rejection reason.
    """
    n_bytes = prod(shape)
    rules = {
        "bad_split": col("split").isin(*SPLITS),
        "bad_label": has_valid_label(),
        "bad_shape": has_model_shape(shape),
        "bad_pixels": (length("left_pixels") == n_bytes)
        & (length("right_pixels") == n_bytes),
    }
    reasons = (
        when(~is_valid.eqNullSafe(True), reason) for reason, is_valid in rules.items()
    )
    validated = records.withColumn("reason", coalesce(*reasons))
    rejected = validated.filter("reason IS NOT NULL").drop(
        "left_pixels", "right_pixels"
    )
    write_table(rejected, folder, "rejected_pairs")
    valid_records = reduce(DataFrame.where, rules.values(), records)
    return valid_records.select(
        "pair_id", "split", "label", "left_pixels", "right_pixels"
    )


def as_tensors(samples: DataFrame, label_base: int = 1) -> DataFrame:
    """Format samples for an external trainer: two packed tensors and labels from ``label_base``."""
    if label_base not in (0, 1):
        raise ValueError("label_base must be 0 or 1")
    return samples.select(
        "pair_id",
        "split",
        (col("label") + label_base).alias("sample_label"),
        lit([2, IMAGE_CHANNELS, IMAGE_SIZE, IMAGE_SIZE]).alias("shape"),
        packed_tensor("left_pixels").alias("left_tensor"),
        packed_tensor("right_pixels").alias("right_tensor"),
    )


def with_checksums(samples: DataFrame) -> DataFrame:
    """Replace each tensor with a checksum: the sum of its elements weighted by 1-based position."""
    checksum_cols = {"left_tensor": "left_check", "right_tensor": "right_check"}

    def compute_checksums(batches: Batches) -> Batches:
        for batch in batches:
            for tensor_col, checksum_col in checksum_cols.items():
                values = binary_to_matrix(batch[tensor_col]).view("<f4")
                checksums = pa.array(values @ np.arange(1.0, values.shape[1] + 1))
                batch = batch.drop_columns(tensor_col).append_column(
                    checksum_col, checksums
                )
            yield batch

    template = samples.drop(*checksum_cols).withColumns(
        {name: lit(0.0) for name in checksum_cols.values()}
    )
    return map_batches(samples, compute_checksums, template.schema)


def store_tree_pairs(
    files: DataFrame, folder: str, quotas: Quotas, seed: int
) -> PairStore:
    """Sample shuffled pair sets from class directory trees and save them with their pixels.

    Files are validated without reconstructing their pixels, and only sampled files are decoded.
    Invalid files are listed in ``quarantine``.
    """
    spark = files.sparkSession
    validated = checkpoint(validate_training_tree(files))
    sampler = PairSampler(
        validated.filter("reason IS NULL"), seed, list(quotas), id_column="path"
    )
    rejected = validated.filter("reason IS NOT NULL").select("path", "reason")
    sampled, _ = run_concurrently(
        spark,
        lambda: checkpoint(sampler.labelled(quotas)),
        lambda: write_table(rejected, folder, "quarantine"),
    )
    paths = sampled.selectExpr("explode(array(left_id, right_id)) AS path")
    images = decode_files(sparse_join(files, paths, "path", "semi"))
    shuffled = shuffle(sampled, ["label", "draw_no"], seed)
    pairs = lookup_join(
        shuffled, images.select("path", "pixels"), key="path", keys_like=sampled
    )
    pairs = pairs.withColumnsRenamed({"left_id": "left_path", "right_id": "right_path"})
    store = PairStore(spark, folder, FILE_PAIRS)
    store.save(checkpoint(pairs))
    return store
