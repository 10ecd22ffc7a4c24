"""Streaming jobs for decoded images."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull

from twinsight.functions.draws import random_pair
from twinsight.functions.images import is_well_formed, normalised_pixels
from twinsight.functions.names import SPLITS
from twinsight.functions.vectors import encoding
from twinsight.operators.images import malformed
from twinsight.session import run_concurrently
from twinsight.sources.batches import BatchTable, KeyedTable
from twinsight.sources.weights import Model
from twinsight.streaming.job import StreamJob

_PAIR_SCHEMA = (
    "split string, class_key string, n_images bigint, left_id bigint, right_id bigint"
)
_ENCODING_SCHEMA = (
    "image_id bigint, split string, class_key string, embedding array<double>"
)
_MALFORMED_IMAGE_SCHEMA = (
    "image_id bigint, height int, width int, channels int, reason string"
)


class PositivePairSampler(StreamJob):
    """Samples one positive pair per class uniformly at random, using constant state per class."""

    output_mode = "update"

    def __init__(self, folder: str, seed: int = 0):
        super().__init__(folder)
        self._seed = seed
        self.pairs = KeyedTable(
            folder, "pairs", _PAIR_SCHEMA, keys=["split", "class_key"]
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return (
            stream_df.filter(col("split").isin(*SPLITS) & isnotnull("class_key"))
            .groupBy("split", "class_key")
            .agg(count("*").alias("n_images"), *random_pair(self._seed, "image_id"))
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.pairs.upsert(batch_df.filter("n_images > 1"), batch_id)

    def result(self, spark: SparkSession) -> DataFrame:
        return self.pairs.read(spark)


class Embedder(StreamJob):
    """Normalises incoming images and upserts their embeddings into the ``encodings`` table."""

    def __init__(self, folder: str, model: Model):
        super().__init__(folder)
        pixels = normalised_pixels(model.architecture.input_shape)
        self._embedding = encoding(pixels, model.weights, sizes=model.architecture)
        self.encodings = KeyedTable(
            folder, "encodings", _ENCODING_SCHEMA, keys=["image_id"]
        )
        self.quarantine = BatchTable(folder, "quarantine", _MALFORMED_IMAGE_SCHEMA)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        encoded_df = batch_df.filter(is_well_formed()).withColumn(
            "embedding", self._embedding
        )
        run_concurrently(
            batch_df.sparkSession,
            lambda: self.encodings.upsert(encoded_df, batch_id),
            lambda: self.quarantine.write(malformed(batch_df), batch_id),
        )

    def result(self, spark: SparkSession) -> DataFrame:
        return self.encodings.read(spark)
