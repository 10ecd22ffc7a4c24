"""Distributed listing, reading and writing of files as DataFrames.

Spark's built-in file sources skip empty files and names that start with ``.`` or ``_``, and hold
the whole listing on the driver. This module includes every file and lists them as a DataFrame.
"""

from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyarrow.fs import FileInfo, FileType
from pyspark.sql import DataFrame, SparkSession

from twinsight.arrow import Batches, batch_udf, map_batches
from twinsight.functions import ColumnOrName
from twinsight.functions.names import MAX_NAME_BYTES
from twinsight.session import checkpoint, parallelism, qualify_location, create_small_df
from twinsight.sources.generations import resolve_published_location
from twinsight.sources.inventory import list_inventory
from twinsight.sources.tables import read_repartitioned
from twinsight.storage import Folder

LISTING_BATCH_ROWS = 10_000
TASK_BYTES = 64 * 2**20

_ENTRY_SCHEMA = "path string, modified_at timestamp, length bigint, is_folder boolean"


def read_files(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    folders: Sequence[str] | None = None,
    inventory: str | None = None,
) -> DataFrame:
    """Read files with their content from ``folders`` under ``data_dir``, or else from a table."""
    if folders is None:
        return read_repartitioned(spark, data_dir, table_name)
    return read_listed_files(
        list_folders(spark, data_dir, folders, inventory=inventory), data_dir
    )


def list_folders(
    spark: SparkSession,
    root: str,
    folders: Sequence[str] = (".",),
    recursive: bool = True,
    inventory: str | None = None,
) -> DataFrame:
    """List ``path`` (relative to ``root``), ``modified_at`` and ``length`` of files in ``folders``.

    Each directory level is listed in parallel by one Spark job. On a mounted file system the job
    reads only names, and the per-file metadata lookups are then distributed across all tasks.
    On an object store a single task holds each folder's listing, unless an ``inventory`` is given.
    """
    root = _root(spark, root)
    if inventory:
        return list_inventory(spark, inventory, root, folders, recursive)

    def list_level(batches: Batches) -> Batches:
        root_dir = Folder(root)
        for batch in batches:
            for parent in batch["path"].to_pylist():
                for page in root_dir.pages(parent, LISTING_BATCH_ROWS):
                    prefix = f"{parent}/" if parent else ""
                    yield _build_entry_batch(
                        [prefix + entry.base_name for entry in page], page
                    )

    def fetch_metadata(batches: Batches) -> Batches:
        for batch in batches:
            paths = batch["path"].to_pylist()
            yield _build_entry_batch(paths, Folder(root).details(paths))

    start_dirs = {"" if folder == "." else folder.strip("/") for folder in folders}
    if recursive:
        start_dirs = {
            path
            for path in start_dirs
            if not any(_is_subfolder(path, other) for other in start_dirs)
        }
    parents_df = create_small_df(spark, zip(sorted(start_dirs)), "path string")
    level_dfs = []
    while not level_dfs or (recursive and not parents_df.isEmpty()):
        parents_df = parents_df.repartition(parallelism(spark), "path")
        level_dfs.append(checkpoint(map_batches(parents_df, list_level, _ENTRY_SCHEMA)))
        parents_df = level_dfs[-1].filter("is_folder").select("path")
    files_df = reduce(DataFrame.union, level_dfs).filter("NOT is_folder")
    if Folder(root).is_mounted:
        paths_df = files_df.select("path").repartition(parallelism(spark), "path")
        files_df = checkpoint(map_batches(paths_df, fetch_metadata, _ENTRY_SCHEMA))
    return files_df.drop("is_folder")


def read_listed_files(
    listing_df: DataFrame, root: str, path_col: ColumnOrName = "path"
) -> DataFrame:
    """Apply ``with_content``, using the ``length`` column to target ``TASK_BYTES`` per task."""
    (total_bytes,) = listing_df.selectExpr("coalesce(sum(length), 0)").first()
    num_partitions = max(
        parallelism(listing_df.sparkSession), total_bytes // TASK_BYTES + 1
    )
    return with_content(listing_df.repartition(num_partitions, "path"), root, path_col)


def fetch_evenly(paths: DataFrame, root: str) -> DataFrame:
    """Repartition across all cores and apply ``with_content``.

    Path rows are so small that Spark would otherwise put them in only a few partitions.
    """
    return with_content(
        paths.repartition(parallelism(paths.sparkSession), "path"), root
    )


def with_content(
    paths: DataFrame, root: str, path_col: ColumnOrName = "path"
) -> DataFrame:
    """Add a ``content`` column with each file's bytes, or null if the file does not exist.

    ``path_col`` gives each file's location relative to ``root``. Filters and semi-joins on the
    result are pushed down, so they run before any file is opened.
    """
    root = _root(paths.sparkSession, root)

    def read_content(file_paths: pa.Array) -> pa.Array:
        root_dir = Folder(root)
        return pa.array(
            [_read_if_present(root_dir, path) for path in file_paths.to_pylist()],
            pa.binary(),
        )

    return paths.withColumn("content", batch_udf(read_content, "binary")(path_col))


def write_files(files: DataFrame, folder: str, name: str) -> DataFrame:
    """Write each row's ``content`` to its ``stored_path`` under ``<folder>/<name>``.

    The write is lazy and idempotent: it runs when the result is evaluated. The result contains the
    same rows, with ``content`` read back from the written files.
    """

    def write_batches(batches: Batches) -> Batches:
        target_dir = Folder(f"{folder}/{name}", staging=f"{folder}/_staging")
        for batch in batches:
            paths = batch["stored_path"].to_pylist()
            for path, content in zip(paths, batch["content"].to_pylist()):
                target_dir.write(path, content)
            written = pa.array(
                [target_dir.read(path) for path in paths], batch["content"].type
            )
            yield batch.set_column(
                batch.schema.get_field_index("content"), "content", written
            )

    return map_batches(files, write_batches, files.schema)


def link_or_copy_files(files: DataFrame, source: str, folder: str, name: str) -> None:
    """Link or copy each ``stored_path`` from ``source`` to the same path in ``<folder>/<name>``."""

    def link_or_copy_batches(batches: Batches) -> Batches:
        target_dir = Folder(f"{folder}/{name}", staging=f"{folder}/_staging")
        source_dir = Folder(source)
        for batch in batches:
            for path in batch["stored_path"].to_pylist():
                target_dir.share(path, source_dir)
            yield batch

    paths_df = files.select("stored_path").repartition(
        parallelism(files.sparkSession), "stored_path"
    )
    map_batches(paths_df, link_or_copy_batches, paths_df.schema).write.format(
        "noop"
    ).mode("append").save()


def _root(spark: SparkSession, root: str) -> str:
    return resolve_published_location(qualify_location(spark, root))


def _is_subfolder(folder: str, parent: str) -> bool:
    return folder != parent and (parent == "" or folder.startswith(f"{parent}/"))


def _read_if_present(root_dir: Folder, path: str) -> bytes | None:
    """Read a file, or return None if it is missing or its path is invalid.

    Paths may come from input data, so they are validated to prevent path traversal.
    """
    segments = path.encode().split(b"/")
    if (
        "\0" in path
        or {b"", b".", b".."} & set(segments)
        or max(map(len, segments)) > MAX_NAME_BYTES
    ):
        return None
    try:
        return root_dir.read(path)
    except FileNotFoundError:
        return None


def _build_entry_batch(paths: list[str], entries: list[FileInfo]) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "path": pa.array(paths, pa.string()),
            "modified_at": pa.array(
                [entry.mtime for entry in entries], pa.timestamp("us", "UTC")
            ),
            "length": pa.array([entry.size for entry in entries], pa.int64()),
            "is_folder": pa.array(
                [entry.type == FileType.Directory for entry in entries], "bool"
            ),
        }
    )
