"""Jobs that read a table as a stream, process all available data, and return the stored output.

Rerunning a job with the same ``out_dir`` resumes where it stopped. To run continuously on a live
source, call ``start`` on the job's class in ``twinsight.streaming``. For very large ``folders`` in
an object store, pass the bucket's ``inventory`` to list files from it. Jobs that look up images or
embeddings skip creating their own copy when given an ``index_dir`` (see ``index_images``).
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from twinsight.functions.names import HELD_OUT_COLLECTION
from twinsight.operators.catalog import compute_bucket_size
from twinsight.plans.models import (
    BASE_EPOCH,
    HEAD_RUN,
    PLAIN_RUN,
    read_model_images,
    publish_weights,
    read_stored_head,
    read_stored_model,
)
from twinsight.session import resolve_job_folder
from twinsight.sources.buckets import BucketedCopy
from twinsight.sources.folders import fetch_evenly, list_folders, with_content
from twinsight.sources.image_index import read_by_id
from twinsight.sources.tables import read_table
from twinsight.streaming.files import (
    ArrivalReport,
    FileDeliveries,
    ImageIngest,
    FileRouter,
)
from twinsight.streaming.images import Embedder, PositivePairSampler
from twinsight.streaming.learning import BATCH_PAIRS, FineTuner
from twinsight.streaming.replay import (
    DEFAULT_BATCHES,
    folder_stream,
    replay,
    table_stream,
)
from twinsight.streaming.scores import HourlyMetrics, LatestScores, PairScorer
from twinsight.training.shards import LOCAL_PAIRS


def stream_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    folders: Sequence[str] | None = None,
    n_bucket: int = 16,
    inventory: str | None = None,
) -> DataFrame:
    """Replay each source file exactly once, about ``1 / (n_bucket + 1)`` of the files per batch."""
    job = FileDeliveries(resolve_job_folder(spark, out_dir, "stream_files"))
    if folders is None:
        files = read_table(spark, data_dir, "raw_files")
        return job.drain(_replay_in_buckets(files, job.folder, n_bucket, key="path"))
    listing = list_folders(spark, data_dir, folders, inventory=inventory)
    listing = _replay_in_buckets(listing, job.folder, n_bucket, key="path")
    return job.drain(with_content(listing, data_dir))


def stream_route(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    folders: Sequence[str] | None = None,
    held_out: str = HELD_OUT_COLLECTION,
    n_batches: int = DEFAULT_BATCHES,
    inventory: str | None = None,
) -> DataFrame:
    """Route a stream of file paths into train and test directories with one folder per class.

    Paths are read from ``file_arrivals``. ``raw_files`` is bucketed by path once, so each batch
    reads only the buckets it needs. With ``folders``, each file produces one arrival event,
    timestamped with its modification time.
    """
    folder = resolve_job_folder(spark, out_dir, "stream_route")
    if folders is None:
        job = FileRouter(
            folder,
            _make_content_fetcher(read_table(spark, data_dir, "raw_files"), folder),
            held_out,
        )
        return job.drain(
            table_stream(spark, data_dir, "file_arrivals", folder, n_batches)
        )
    arrivals = list_folders(spark, data_dir, folders, inventory=inventory).select(
        xxhash64("path").alias("arrival_id"),
        "path",
        col("modified_at").alias("announced_at"),
    )
    job = FileRouter(folder, partial(fetch_evenly, root=data_dir), held_out)
    return job.drain(_replay_in_buckets(arrivals, folder, n_batches - 1))


def stream_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Report file arrivals per class for each micro-batch, and aggregate the reports by class."""
    job = ArrivalReport(resolve_job_folder(spark, out_dir, "stream_report"))
    return job.drain(
        table_stream(spark, data_dir, "file_arrivals", job.folder, n_batches)
    )


def stream_normalize_route(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    folders: Sequence[str] | None = None,
    held_out: str = HELD_OUT_COLLECTION,
    n_batches: int = DEFAULT_BATCHES,
    inventory: str | None = None,
) -> DataFrame:
    """Normalise files as they arrive, and upsert them into an image table with split and class."""
    job = ImageIngest(
        resolve_job_folder(spark, out_dir, "stream_normalize_route"), held_out
    )
    if folders is None:
        return job.drain(
            table_stream(spark, data_dir, "raw_files", job.folder, n_batches)
        )
    return job.drain(
        folder_stream(spark, data_dir, folders, job.folder, n_batches, inventory)
    )


def stream_positive_pairs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = 0,
    n_batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Maintain one randomly sampled positive pair per class as images arrive."""
    job = PositivePairSampler(
        resolve_job_folder(spark, out_dir, "stream_positive_pairs"), seed
    )
    columns = ["image_id", "split", "class_key"]
    return job.drain(
        table_stream(spark, data_dir, "images", job.folder, n_batches, columns)
    )


def stream_embed_images(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    run: str = PLAIN_RUN,
    epoch: int = BASE_EPOCH,
    n_batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Normalise and embed images of any size as they arrive, and maintain an embeddings table."""
    model = read_stored_model(spark, model_dir or data_dir, run, epoch)
    job = Embedder(resolve_job_folder(spark, out_dir, "stream_embed_images"), model)
    return job.drain(table_stream(spark, data_dir, "images", job.folder, n_batches))


def stream_score_pairs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    run: str = HEAD_RUN,
    n_batches: int = DEFAULT_BATCHES,
    index_dir: str | None = None,
) -> DataFrame:
    """Score a stream of pairs using stored embeddings, recording a reason for each unscored pair."""
    embeddings = read_by_id(spark, data_dir, "image_vectors", index_dir)
    head = read_stored_head(spark, model_dir or data_dir, run)
    job = PairScorer(
        resolve_job_folder(spark, out_dir, "stream_score_pairs"), embeddings, head
    )
    return job.drain(
        table_stream(spark, data_dir, "image_pairs", job.folder, n_batches)
    )


def stream_training_metrics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Compute hourly throughput, accuracy and invalid output counts from the training score log."""
    job = HourlyMetrics(resolve_job_folder(spark, out_dir, "stream_training_metrics"))
    return job.drain(
        table_stream(spark, data_dir, "pair_scores", job.folder, n_batches)
    )


def stream_latest_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Upsert the score log into a table with the latest prediction for each run and pair."""
    job = LatestScores(resolve_job_folder(spark, out_dir, "stream_latest_scores"))
    return job.drain(
        table_stream(spark, data_dir, "pair_scores", job.folder, n_batches)
    )


def stream_fine_tune(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    run: str = PLAIN_RUN,
    epoch: int = 1,
    seed: int = 0,
    batch_pairs: int = BATCH_PAIRS,
    local_pairs: int = LOCAL_PAIRS,
    exchanges: int | None = None,
    index_dir: str | None = None,
) -> DataFrame:
    """Fine-tune a stored model on a stream of labelled pairs, and compare metrics before and after.

    Pairs are replayed in ascending ID order, in micro-batches of ``batch_pairs`` regardless of
    cluster size, so use a much higher value on large clusters. Each micro-batch is processed like
    one epoch in the other trainers.
    """
    model = read_stored_model(spark, model_dir or data_dir, run, epoch)
    folder = resolve_job_folder(spark, out_dir, "stream_fine_tune")
    images = read_model_images(spark, data_dir, model.architecture, index_dir)
    job = FineTuner(folder, images, model, seed, local_pairs, exchanges)
    final_state = job.replay(read_table(spark, data_dir, "image_pairs"), batch_pairs)
    publish_weights(
        final_state.weights,
        folder,
        job.store.name,
        final_state.epoch,
        model.architecture,
    )
    return job.result(spark)


def _make_content_fetcher(
    files: DataFrame, folder: str
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that looks up file content by path. Unfetched files have empty content."""
    files = files.withColumn("content", coalesce("content", lit(b"")))
    version_columns = ["modified_at", "length"]
    bucketed_files = BucketedCopy(
        files, "path", f"{folder}/files_by_path", col("length"), version_columns
    )
    return lambda paths: bucketed_files.fetch(paths).drop(*version_columns)


def _replay_in_buckets(
    df: DataFrame, folder: str, n_bucket: int, key: str | None = None
) -> DataFrame:
    return replay(df, folder, compute_bucket_size(df.count(), n_bucket), key)
