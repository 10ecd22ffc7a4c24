"""Streaming jobs for pair scoring requests and logged scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_if, expr, isnull, lit, when

from twinsight.functions.scores import (
    is_false_or_null,
    has_valid_scores,
    hit,
    is_valid,
    prediction,
)
from twinsight.functions.times import utc_hour
from twinsight.kernels.network import ENCODING_SIZE, Weights
from twinsight.operators.inference import score_requests
from twinsight.operators.joins import is_small
from twinsight.session import run_concurrently
from twinsight.sources.batches import BatchTable, KeyedTable, get_latest_per_key
from twinsight.sources.buckets import BucketedCopy
from twinsight.sources.tables import SCHEMAS
from twinsight.streaming.job import StreamJob

VECTOR_BYTES = 4 * ENCODING_SIZE

_RUN_PAIR_KEYS = ["run", "left_id", "right_id"]
_RECORD_ORDER = ["epoch", "logged_at", "score_id"]

_SCORES_SCHEMA = "score_0 double, score_1 double, prediction int"
_RESPONSE_SCHEMA = f"pair_id bigint, status string, {_SCORES_SCHEMA}"
_HOURLY_METRICS_SCHEMA = (
    "run string, split string, hour_start timestamp, n_records bigint, n_invalid bigint,"
    " accuracy double, last_step bigint"
)
_LATEST_SCORE_SCHEMA = (
    "run string, left_id bigint, right_id bigint, score_id bigint, epoch int, logged_at timestamp,"
    f" {_SCORES_SCHEMA}"
)
_INVALID_SCORE_SCHEMA = f"{SCHEMAS['pair_scores']}, reason string"


class PairScorer(StreamJob):
    """Scores each pair request against a static embedding table and appends the response.

    A table too large to broadcast is bucketed by image ID, unless it already is, and each
    micro-batch reads only the buckets it references.
    """

    def __init__(
        self, folder: str, embeddings: DataFrame | BucketedCopy, head_weights: Weights
    ):
        super().__init__(folder)
        if not isinstance(embeddings, BucketedCopy):
            embeddings = embeddings.select("image_id", "embedding")
            row_bytes = lit(VECTOR_BYTES)
            if not is_small(embeddings):
                embeddings = BucketedCopy(
                    embeddings, "image_id", f"{folder}/vectors_by_id", row_bytes
                )
        self._vectors = embeddings
        self._head = head_weights
        self.answers = BatchTable(folder, "answers", _RESPONSE_SCHEMA)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        can_broadcast = not isinstance(self._vectors, BucketedCopy)
        embeddings_df = (
            self._vectors if can_broadcast else self._vectors.named_by(batch_df)
        )
        self.answers.write(
            score_requests(batch_df, embeddings_df, self._head, can_broadcast), batch_id
        )

    def result(self, spark: SparkSession) -> DataFrame:
        return self.answers.read(spark).drop("batch_no")


class HourlyMetrics(StreamJob):
    """Aggregates record count, invalid output count and accuracy by run, split and hour.

    No watermark is set, so each record counts exactly once, however late it or a duplicate arrives.
    """

    output_mode = "update"

    def __init__(self, folder: str):
        super().__init__(folder)
        self.hours = KeyedTable(
            folder,
            "hourly_metrics",
            _HOURLY_METRICS_SCHEMA,
            ["run", "split", "hour_start"],
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        hour_start = utc_hour("logged_at").alias("hour_start")
        hit_if_valid = when(is_valid(), hit())
        return (
            stream_df.select(
                "score_id",
                "run",
                "split",
                "step",
                hour_start,
                hit_if_valid.alias("hit"),
            )
            .dropDuplicates(["score_id"])
            .groupBy("run", "split", "hour_start")
            .agg(
                count("*").alias("n_records"),
                count_if(isnull("hit")).alias("n_invalid"),
                avg("hit").alias("accuracy"),
                F.max("step").alias("last_step"),
            )
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.hours.upsert(batch_df, batch_id)

    def result(self, spark: SparkSession) -> DataFrame:
        return self.hours.read(spark)


class LatestScores(StreamJob):
    """Maintains the latest score for each run and pair, even when records arrive out of order."""

    def __init__(self, folder: str):
        super().__init__(folder)
        self.verdicts = KeyedTable(
            folder, "latest_scores", _LATEST_SCORE_SCHEMA, _RUN_PAIR_KEYS, _RECORD_ORDER
        )
        self.quarantine = BatchTable(folder, "quarantine", _INVALID_SCORE_SCHEMA)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        reason = when(expr("left_id IS NULL OR right_id IS NULL"), "missing_id")
        reason = reason.when(is_false_or_null(has_valid_scores()), "bad_score")
        return stream_df.withColumns({"reason": reason, "prediction": prediction()})

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_df = batch_df.filter("reason IS NULL").select(self.verdicts.columns)
        latest_df = get_latest_per_key(valid_df, _RUN_PAIR_KEYS, _RECORD_ORDER)
        run_concurrently(
            batch_df.sparkSession,
            lambda: self.verdicts.upsert(latest_df, batch_id),
            lambda: self.quarantine.write(
                batch_df.filter("reason IS NOT NULL"), batch_id
            ),
        )

    def result(self, spark: SparkSession) -> DataFrame:
        return self.verdicts.read(spark).drop("logged_at")
