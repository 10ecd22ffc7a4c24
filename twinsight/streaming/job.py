"""Base class defining the lifecycle of all streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from twinsight.session import SHUFFLE_PARTITIONS_KEY, parallelism, temporary_defaults

OFFSETS_DIR = "offsets"

# State is never evicted because late rows must still count, so keep it on disk, not on the heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": True,
}

# On a mounted file system, a plain rename is atomic and much cheaper than Spark's default approach.
_MOUNTED_FOLDER_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}


class StreamJob(ABC):
    """A streaming job that stores its output and checkpoint in a single folder.

    Spark replays an uncommitted micro-batch after a restart, so ``process`` must be idempotent.
    """

    output_mode = "append"

    def __init__(self, folder: str):
        self.folder = folder

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming query, where Spark manages state."""
        return stream_df

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the transformed stream."""

    @abstractmethod
    def result(self, spark: SparkSession) -> DataFrame:
        """Return the output written so far."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query.

        Given a ``trigger_interval`` such as "1 second", it runs indefinitely. Otherwise it stops
        after processing all available data.
        """
        spark = stream_df.sparkSession
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.process)
            .option("checkpointLocation", f"{self.folder}/{OFFSETS_DIR}")
            .trigger(**trigger)
        )
        defaults = _STATE_STORE_DEFAULTS | {SHUFFLE_PARTITIONS_KEY: parallelism(spark)}
        if self.folder.startswith("file:"):
            defaults |= _MOUNTED_FOLDER_DEFAULTS
        with temporary_defaults(spark, defaults):
            return writer.start()

    def drain(self, stream_df: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result(stream_df.sparkSession)
