"""Versioned Parquet tables for job output.

Rewriting a table never deletes data. Each write adds a new ``version=N`` folder and readers use the
latest committed version, so an interrupted write leaves the previous version current.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from twinsight.session import qualify_location
from twinsight.storage import Folder

_SUCCESS_MARKER_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def write_table(
    df: DataFrame, folder: str, name: str, partition_by: Sequence[str] = (), **options
) -> str:
    """Write ``df`` as a new version of table ``name`` in ``folder`` and return its location."""
    table_dir = f"{folder}/{name}"
    location = f"{table_dir}/version={max(list_partition_numbers(table_dir, 'version'), default=-1) + 1}"
    writer = df.write.options(**options).option(_SUCCESS_MARKER_KEY, True)
    writer.parquet(location, partitionBy=list(partition_by))
    return location


def write_and_read(df: DataFrame, folder: str, name: str, **options) -> DataFrame:
    """Write ``df`` with ``write_table`` and read it back from storage."""
    location = write_table(df, folder, name, **options)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def read_output(
    spark: SparkSession, folder: str, name: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read the latest committed version of table ``name`` from a job's output folder."""
    location = get_current_version(qualify_location(spark, folder), name)
    if location is None:
        raise FileNotFoundError(f"{folder} holds no finished table {name!r}")
    return (spark.read.schema(schema) if schema else spark.read).parquet(location)


def get_current_version(folder: str, name: str) -> str | None:
    """Return the location of the table's latest committed version, or None if there is none."""
    table_dir = f"{folder}/{name}"
    for version in reversed(list_partition_numbers(table_dir, "version")):
        if Folder(table_dir).exists(f"version={version}/_SUCCESS"):
            return f"{table_dir}/version={version}"
    return None


def list_partition_numbers(location: str, partition_col: str) -> list[int]:
    """Return the integer values of the ``<partition_col>=N`` subfolders in ascending order."""
    split_names = (name.partition("=") for name in Folder(location).names())
    return sorted(
        int(value) for column, _, value in split_names if column == partition_col
    )
