"""Streaming jobs for files and file arrival events."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnull, lit, md5, when

from twinsight.functions.images import MODEL_SHAPE, pixel_digest
from twinsight.functions.names import (
    HELD_OUT_COLLECTION,
    extract_class_label,
    assign_split,
    sanitize_path,
)
from twinsight.operators.images import decode_files
from twinsight.operators.joins import is_small, lookup_join, sparse_join
from twinsight.operators.trees import CLASS_TREES, with_route
from twinsight.session import checkpoint, run_concurrently
from twinsight.sources.batches import BatchTable, KeyedTable, get_latest_per_key
from twinsight.sources.folders import write_files
from twinsight.streaming.job import StreamJob

_ARRIVAL_ORDER = ["announced_at", "arrival_id"]

_ARRIVAL_SCHEMA = "path string, arrival_id bigint, announced_at timestamp"
_DELIVERY_SCHEMA = "path string, length bigint, content_md5 string"
_ARRIVAL_REPORT_SCHEMA = f"class_key string, {_ARRIVAL_SCHEMA}, n_deliveries bigint"
_ROUTE_SCHEMA = f"out_path string, stored_path string, class_key string, {_ARRIVAL_SCHEMA}, content_md5 string"
_IMAGE_SCHEMA = (
    "path string, modified_at timestamp, split string, class_key string, file_format string,"
    " height int, width int, channels int, pixels binary, mean_level double"
)


class FileDeliveries(StreamJob):
    """Records which micro-batch delivered each file, with an MD5 checksum of its content."""

    def __init__(self, folder: str):
        super().__init__(folder)
        self.deliveries = BatchTable(folder, "deliveries", _DELIVERY_SCHEMA)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("path", "length", md5("content").alias("content_md5"))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.deliveries.write(batch_df, batch_id)

    def result(self, spark: SparkSession) -> DataFrame:
        return self.deliveries.read(spark)


class ArrivalReport(StreamJob):
    """Writes one row per distinct arrival in each micro-batch and aggregates the rows by class."""

    def __init__(self, folder: str):
        super().__init__(folder)
        self.reports = BatchTable(folder, "reports", _ARRIVAL_REPORT_SCHEMA)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        arrivals_df = batch_df.groupBy("path", *_ARRIVAL_ORDER).agg(
            count("*").alias("n_deliveries")
        )
        self.reports.write(
            arrivals_df.withColumn("class_key", extract_class_label("path")), batch_id
        )

    def result(self, spark: SparkSession) -> DataFrame:
        return (
            self.reports.read(spark)
            .groupBy("class_key")
            .agg(
                F.sum("n_deliveries").alias("n_deliveries"),
                count_distinct("arrival_id").alias("n_arrivals"),
                count_distinct("path").alias("n_paths"),
                F.max("announced_at").alias("last_announced"),
            )
        )


class FileRouter(StreamJob):
    """Copies arriving files into class folders, keeping the latest arrival per output path.

    ``fetch_content`` adds a ``content`` column to rows with distinct paths, and may drop rows whose
    file is missing. Files are fetched once for validation and, if selected, again for writing, so
    file content is never shuffled or checkpointed.

    The ``routes`` table maps each output file to its arrival. Each batch is compared with the table
    snapshot preceding it and is upserted last, so a replay writes the same files again.
    """

    def __init__(
        self,
        folder: str,
        fetch_content: Callable[[DataFrame], DataFrame],
        held_out: str = HELD_OUT_COLLECTION,
    ):
        super().__init__(folder)
        self._fetch = fetch_content
        self._held_out = held_out
        self.routes = KeyedTable(folder, "routes", _ROUTE_SCHEMA, keys=["out_path"])
        self.reports = BatchTable(
            folder, "reports", "class_key string, out_path string"
        )
        self.quarantine = BatchTable(
            folder, "quarantine", f"{_ARRIVAL_SCHEMA}, reason string"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        non_null_df = batch_df.filter("path IS NOT NULL")
        fetched_df = self._fetch(
            get_latest_per_key(non_null_df, ["path"], _ARRIVAL_ORDER)
        )
        fetched_df = fetched_df.withColumn("is_missing", isnull("content"))
        files = checkpoint(with_route(fetched_df, self._held_out))
        written_df, _ = run_concurrently(
            spark,
            lambda: self._write_newer(files, self.routes.read(spark, before=batch_id)),
            lambda: self.quarantine.write(self._unroutable(batch_df, files), batch_id),
        )
        run_concurrently(
            spark,
            lambda: self.reports.write(written_df, batch_id),
            lambda: self.routes.upsert(written_df, batch_id),
        )

    def result(self, spark: SparkSession) -> DataFrame:
        return self.routes.read(spark).selectExpr(
            "out_path",
            "substring_index(out_path, '/', 1) AS split",
            "class_key",
            "path AS source_path",
            "arrival_id",
            "content_md5",
        )

    def _write_newer(self, files: DataFrame, routes_df: DataFrame) -> DataFrame:
        """Write the latest file for each output path, if it is newer than the one already stored."""
        candidates_df = files.filter("reason IS NULL").withColumn(
            "is_stored", lit(False)
        )
        existing_df = sparse_join(
            routes_df, candidates_df.select("out_path"), "out_path", "semi"
        )
        existing_df = existing_df.withColumn("is_stored", lit(True))
        candidates_df = candidates_df.unionByName(existing_df, allowMissingColumns=True)
        latest_df = get_latest_per_key(
            candidates_df, ["out_path"], [*_ARRIVAL_ORDER, "is_stored"]
        )
        to_write_df = latest_df.filter("NOT is_stored").withColumn(
            "stored_path", sanitize_path("out_path")
        )
        written_df = write_files(self._fetch(to_write_df), self.folder, CLASS_TREES)
        return checkpoint(
            written_df.withColumn("content_md5", md5("content")).drop("content")
        )

    @staticmethod
    def _unroutable(arrivals_df: DataFrame, files: DataFrame) -> DataFrame:
        found_df = files.filter("NOT is_missing")
        status_df = found_df.selectExpr("path", "coalesce(reason, 'routed') AS reason")
        joined_df = lookup_join(
            arrivals_df,
            status_df,
            {"path": ""},
            "path",
            "left",
            small=is_small(status_df),
        )
        return (
            joined_df.fillna("no_file", "reason")
            .filter("reason != 'routed'")
            .distinct()
        )


class ImageIngest(StreamJob):
    """Normalises incoming files, adds split and class, and upserts them into ``images`` by path."""

    def __init__(self, folder: str, held_out: str = HELD_OUT_COLLECTION):
        super().__init__(folder)
        self._held_out = held_out
        self.images = KeyedTable(
            folder, "images", _IMAGE_SCHEMA, keys=["path"], newest_by=["modified_at"]
        )
        self.quarantine = BatchTable(folder, "quarantine", "path string, reason string")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        labelled_df = stream_df.select(
            "path",
            "modified_at",
            assign_split("path", self._held_out).alias("split"),
            extract_class_label("path").alias("class_key"),
            when(extract_class_label("path").isNotNull(), col("content")).alias(
                "content"
            ),
        )
        reason = when(isnull("class_key"), "no_class").otherwise(col("fault"))
        return decode_files(labelled_df, MODEL_SHAPE).withColumn("reason", reason)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = checkpoint(batch_df)
        run_concurrently(
            batch_df.sparkSession,
            lambda: self.images.upsert(batch_df.filter("reason IS NULL"), batch_id),
            lambda: self.quarantine.write(
                batch_df.filter("reason IS NOT NULL"), batch_id
            ),
        )

    def result(self, spark: SparkSession) -> DataFrame:
        digest = pixel_digest().alias("pixel_md5")
        return self.images.read(
            spark, values=["split", "class_key", "mean_level", digest]
        )
