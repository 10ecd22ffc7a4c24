"""Jobs that list, decode, normalise and route source files.

Each reads a file table in ``data_dir`` or, if ``folders`` is given, those directories under it.
For very large object store directories, pass the bucket's ``inventory`` to use as the file listing.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, to_timestamp, when

from twinsight.functions.images import IMAGE_COLUMNS, pixel_digest
from twinsight.functions.names import (
    HELD_OUT_COLLECTION,
    extract_class_label,
    flatten_path,
    has_depth,
)
from twinsight.operators import catalog, trees
from twinsight.operators.images import (
    decode_class_tree,
    decode_files,
    find_rejected_files,
)
from twinsight.session import resolve_job_folder
from twinsight.sources.folders import list_folders, read_files
from twinsight.sources.outputs import write_and_read, write_table
from twinsight.sources.tables import read_table


def list_files(
    spark: SparkSession,
    data_dir: str,
    folders: Sequence[str] | None = None,
    inventory: str | None = None,
) -> DataFrame:
    """List the files in the source folders non-recursively, regardless of name or content."""
    if folders is None:
        files = read_table(spark, data_dir, "raw_files").filter(
            "size(split(path, '/')) = 2"
        )
    else:
        files = list_folders(
            spark, data_dir, folders, recursive=False, inventory=inventory
        )
    return catalog.with_folder_and_name(files)


def read_images(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    folders: Sequence[str] | None = None,
    inventory: str | None = None,
) -> DataFrame:
    """Decode PNG and JPEG files into the ``images`` table, and return metadata for every file.

    Undecodable files are listed in ``quarantine`` and returned with only ``path`` populated.
    """
    folder = resolve_job_folder(spark, out_dir, "read_images")
    files = read_files(spark, data_dir, "raw_files", folders, inventory)
    decoded = decode_files(files).filter("fault IS NULL").drop("fault")
    images = write_and_read(decoded, folder, "images")
    quarantine = write_and_read(
        find_rejected_files(files, images), folder, "quarantine"
    )
    shape_columns = ["height", "width", "channels"]
    digest = pixel_digest().alias("pixel_md5")
    metadata = images.select(
        "path", "file_format", *shape_columns, "mean_level", digest
    )
    return metadata.unionByName(quarantine.select("path"), allowMissingColumns=True)


def read_class_tree(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    folders: Sequence[str] | None = None,
    inventory: str | None = None,
) -> DataFrame:
    """Load ``split/class/name`` files as labelled images at their original size.

    The folder name is the class label. Misplaced and undecodable files are listed in
    ``quarantine``. To read an entire root directory, pass it as ``data_dir`` with ``folders=["."]``.
    """
    folder = resolve_job_folder(spark, out_dir, "read_class_tree")
    files = read_files(spark, data_dir, "tree_files", folders, inventory)
    images = write_and_read(decode_class_tree(files), folder, "images")
    reason = when(has_depth("path", 3), col("reason")).otherwise("misplaced")
    write_table(
        find_rejected_files(files, images).withColumn("reason", reason),
        folder,
        "quarantine",
    )
    return images.select("path", "split", "class_key", "file_name", *IMAGE_COLUMNS)


def convert_images(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    folders: Sequence[str] | None = None,
    inventory: str | None = None,
) -> DataFrame:
    """Normalise every source file to a 32x32 RGBA PNG in a mirrored tree, and report its status.

    When several sources map to the same output path, such as ``3.jpg`` and ``3.png``, the one whose
    path sorts last is ``written`` and the others are ``overwritten``.
    """
    files = read_files(spark, data_dir, "raw_files", folders, inventory)
    report = trees.convert_files(
        files, resolve_job_folder(spark, out_dir, "convert_images")
    )
    return report.select("path", "status", "out_path", "mean_level", "pixel_md5")


def convert_new_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    folders: Sequence[str] | None = None,
    backfill_before: str | None = "2024-03-15T00:00:00Z",
    inventory: str | None = None,
) -> DataFrame:
    """Incrementally update a normalised tree, converting only the files added since the last run.

    If ``backfill_before`` is set, a new tree is first backfilled with the files modified before
    that time. Each file in the tree is reported as ``inserted``, ``replaced`` or ``kept``.
    """
    folder = resolve_job_folder(spark, out_dir, "convert_new_files")
    files = read_files(spark, data_dir, "raw_files", folders, inventory)
    tree = trees.IncrementalTree(folder)
    if backfill_before and tree.is_new():
        tree.update(
            files.filter(col("modified_at") < to_timestamp(lit(backfill_before)))
        )
    return tree.update(files)


def write_class_tree(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    folders: Sequence[str] | None = None,
    held_out: str = HELD_OUT_COLLECTION,
    inventory: str | None = None,
) -> DataFrame:
    """Route all source files into train and test class folders, and report each file's status."""
    files = read_files(spark, data_dir, "raw_files", folders, inventory)
    report = trees.route_files(
        files, resolve_job_folder(spark, out_dir, "write_class_tree"), held_out
    )
    return report.select("path", "class_key", "status", "out_path", "content_md5")


def sync_class_tree(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    folders: Sequence[str] | None = None,
    held_out: str = HELD_OUT_COLLECTION,
    inventory: str | None = None,
) -> DataFrame:
    """Sync the class trees in ``out_dir`` with the current source files, and return the changes.

    The trees then match a fresh ``write_class_tree``, with no stale files or empty class folders.
    The update is atomic: an interrupted run leaves either the previous trees or the new ones.
    """
    files = read_files(spark, data_dir, "raw_files", folders, inventory)
    return trees.sync_files(
        files, resolve_job_folder(spark, out_dir, "sync_class_tree"), held_out
    )


def class_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the class label for each file arrival event from the digits in the file name."""
    arrivals = read_table(spark, data_dir, "file_arrivals").select("arrival_id", "path")
    return arrivals.distinct().withColumn("class_key", extract_class_label("path"))


def routed_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the flattened, source-tagged name that each file has in its class folder."""
    files = read_table(spark, data_dir, "raw_files")
    return files.select("path", flatten_path("path").alias("routed_name"))


def bucket_manifest(
    spark: SparkSession, data_dir: str, n_bucket: int = 16
) -> DataFrame:
    """Split the sorted file manifest into at most ``n_bucket + 1`` equal-sized batches."""
    return catalog.assign_buckets(read_table(spark, data_dir, "raw_files"), n_bucket)


def reconcile_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files with no arrival event, and arrival events with no matching file."""
    files = read_table(spark, data_dir, "raw_files")
    return catalog.reconcile(files, read_table(spark, data_dir, "file_arrivals"))


def approx_arrival_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct counts of files and classes in the arrival events."""
    return catalog.daily_arrival_counts(read_table(spark, data_dir, "file_arrivals"))
