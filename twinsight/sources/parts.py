"""Scratch tables for jobs that process data one partition at a time."""

from pyspark.sql import Column, DataFrame

from twinsight.session import get_shared_folder, create_small_df
from twinsight.sources.outputs import list_partition_numbers, write_table
from twinsight.storage import Folder, UniqueFolder


class PartitionedScratchTable:
    """A scratch table in the shared folder, partitioned by the integer expression ``part``.

    Each partition can be read without listing or scanning the others. The data survives executor
    loss and is deleted by ``close``.
    """

    def __init__(self, df: DataFrame, part: Column, **options):
        self._spark = df.sparkSession
        self._schema = df.schema
        self._scratch = UniqueFolder(get_shared_folder(self._spark), "parts")
        numbered_df = df.withColumn("part_no", part)
        scratch_dir = self._scratch.location
        self.location = write_table(
            numbered_df, scratch_dir, "rows", ["part_no"], **options
        )
        self.folder = Folder(self.location)

    def numbers(self) -> list[int]:
        """Return the numbers of the non-empty partitions in ascending order."""
        return list_partition_numbers(self.location, "part_no")

    def files(self, number: int) -> list[str]:
        """Return a partition's Parquet file paths, relative to ``folder``."""
        return list_part_files(self.location, number)

    def read(self, number: int) -> DataFrame:
        if not self.folder.exists(f"part_no={number}"):
            return create_small_df(self._spark, [], self._schema.toDDL())
        return self._spark.read.schema(self._schema).parquet(
            f"{self.location}/part_no={number}"
        )

    def read_all(self) -> DataFrame:
        return (
            self._spark.read.schema(self._schema).parquet(self.location).drop("part_no")
        )

    def close(self) -> None:
        self._scratch.discard()


def list_part_files(location: str, number: int) -> list[str]:
    """Like ``PartitionedScratchTable.files``, for tasks that have only the table's ``location``."""
    names = sorted(Folder(f"{location}/part_no={number}").names())
    return [f"part_no={number}/{name}" for name in names if name.endswith(".parquet")]
