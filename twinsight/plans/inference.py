"""Inference jobs that use a stored model or embeddings to embed, verify, classify, search or group.

Jobs given an ``index_dir`` (see ``index_images``) join the embeddings without shuffling them.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from twinsight.functions.vectors import is_valid_embedding
from twinsight.operators import inference, neighbors, recognition, separation
from twinsight.operators.components import connected_groups
from twinsight.operators.images import (
    decode_files,
    find_rejected_files,
    find_incompatible_images,
)
from twinsight.plans.models import (
    BASE_EPOCH,
    HEAD_RUN,
    PLAIN_RUN,
    REGULARIZED_RUN,
    publish_weights,
    read_stored_head,
    read_stored_model,
)
from twinsight.session import checkpoint, resolve_job_folder, run_concurrently
from twinsight.sources.buckets import BucketedCopy, as_dataframe
from twinsight.sources.folders import read_files
from twinsight.sources.image_index import read_by_id
from twinsight.sources.outputs import write_and_read, write_table
from twinsight.sources.tables import read_repartitioned, read_table
from twinsight.sources.weights import iter_model_groups


def embed_images(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    run: str = REGULARIZED_RUN,
    epoch: int = BASE_EPOCH,
) -> DataFrame:
    """Write 64-dimensional image embeddings to ``encodings``; quarantine incompatible images."""
    folder = resolve_job_folder(spark, out_dir, "embed_images")
    weights, architecture = read_stored_model(spark, model_dir or data_dir, run, epoch)
    embeddings = inference.embed(
        read_repartitioned(spark, data_dir, "images"), weights, sizes=architecture
    )
    incompatible = find_incompatible_images(
        read_table(spark, data_dir, "images"), architecture
    )
    saved_embeddings, _ = run_concurrently(
        spark,
        lambda: write_and_read(
            embeddings.select("image_id", "embedding"), folder, "encodings"
        ),
        lambda: write_table(incompatible, folder, "quarantine"),
    )
    return saved_embeddings


def pair_distance(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Compute the element-wise absolute difference and L1 distance of each pair's embeddings."""
    pairs = inference.with_pair_embeddings(
        *_read_pairs_and_vectors(spark, data_dir, index_dir)
    )
    distances = inference.with_l1_distance(inference.with_abs_diff(pairs))
    return distances.select("pair_id", "abs_diff", "l1")


def score_pairs(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    run: str = HEAD_RUN,
    index_dir: str | None = None,
) -> DataFrame:
    """Score pairs from stored embeddings, and predict whether both images share a class."""
    pairs = inference.with_pair_embeddings(
        *_read_pairs_and_vectors(spark, data_dir, index_dir)
    )
    scored = inference.with_scores(
        pairs, read_stored_head(spark, model_dir or data_dir, run)
    )
    return scored.select("pair_id", "label", "score_0", "score_1", "prediction")


def verify_pairs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    run: str = REGULARIZED_RUN,
    epoch: int = BASE_EPOCH,
) -> DataFrame:
    """Predict from pixels whether each pair's images share a class, and write to ``scores``."""
    pairs = read_table(spark, data_dir, "image_pairs").select(
        "pair_id", "left_id", "right_id"
    )
    images = read_repartitioned(spark, data_dir, "images")
    model = read_stored_model(spark, model_dir or data_dir, run, epoch)
    scores = inference.score_image_pairs(pairs, images, *model).drop(
        "left_id", "right_id"
    )
    return write_and_read(
        scores, resolve_job_folder(spark, out_dir, "verify_pairs"), "scores"
    )


def validate_checkpoints(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    runs: Sequence[str] = (REGULARIZED_RUN, PLAIN_RUN),
) -> DataFrame:
    """Evaluate every stored checkpoint of the given runs on the test pairs."""
    model_groups = iter_model_groups(
        read_table(spark, model_dir or data_dir, "model_weights"), runs
    )
    pairs = read_table(spark, data_dir, "image_pairs").filter("split = 'test'")
    return inference.evaluate_networks(
        pairs, read_repartitioned(spark, data_dir, "images"), model_groups
    )


def batch_norm_statistics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    run: str = REGULARIZED_RUN,
    epoch: int = BASE_EPOCH,
) -> DataFrame:
    """Recompute a checkpoint's batch norm statistics on all train images; save it as a new run."""
    images = read_repartitioned(spark, data_dir, "images").filter("split = 'train'")
    model = read_stored_model(spark, model_dir or data_dir, run, epoch)
    weights, statistics = inference.recalibrate_batch_norm(images, *model)
    folder = resolve_job_folder(spark, out_dir, "batch_norm_statistics")
    publish_weights(weights, folder, f"{run}-recalibrated", epoch, model.architecture)
    return statistics


def one_shot_recognition(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    run: str = HEAD_RUN,
    index_dir: str | None = None,
) -> DataFrame:
    """Run N-way one-shot trials: for each probe, choose the candidate most likely to match."""
    trials = read_table(spark, data_dir, "oneshot_trials")
    vectors = read_by_id(spark, data_dir, "image_vectors", index_dir)
    return inference.run_trials(
        trials, vectors, read_stored_head(spark, model_dir or data_dir, run)
    )


def one_shot_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every test image against all train classes, using one example per class."""
    return recognition.classify(*_read_test_and_train_vectors(spark, data_dir))


def identify_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    folders: Sequence[str] | None = None,
    tree_dir: str | None = None,
    model_dir: str | None = None,
    run: str = REGULARIZED_RUN,
    epoch: int = BASE_EPOCH,
    inventory: str | None = None,
    tree_inventory: str | None = None,
) -> DataFrame:
    """Classify source files from pixels only, using one example image per train class folder.

    If given, ``folders`` is read instead of the ``raw_files`` table, and ``tree_dir`` instead of
    ``tree_files``. Pass ``inventory`` and ``tree_inventory`` to list them from bucket inventories.
    """
    folder = resolve_job_folder(spark, out_dir, "identify_files")
    weights, architecture = model = read_stored_model(
        spark, model_dir or data_dir, run, epoch
    )
    files = read_files(spark, data_dir, "raw_files", folders, inventory).select(
        "path", "content"
    )
    tree_folders = ["train"] if tree_dir else None
    tree_files = read_files(
        spark, tree_dir or data_dir, "tree_files", tree_folders, tree_inventory
    )
    embeddings = inference.embed(
        decode_files(files, architecture.input_shape), weights, sizes=architecture
    )
    embeddings, examples = run_concurrently(
        spark,
        partial(checkpoint, embeddings.select("path", "embedding")),
        partial(recognition.encode_class_examples, tree_files, model),
    )
    write_table(find_rejected_files(files, embeddings), folder, "quarantine")
    queries = embeddings.selectExpr("path AS id", "embedding AS vector")
    return recognition.identify(queries, examples, weights)


def nearest_images(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Find the exact ``k`` nearest train images for each test image, by L1 distance."""
    return _format_neighbors(
        neighbors.nearest(*_read_test_and_train_vectors(spark, data_dir), k)
    )


def approx_nearest_images(
    spark: SparkSession, data_dir: str, k: int = 5, recall: float = 0.97
) -> DataFrame:
    """Find the approximate ``k`` nearest train images per test image, at a target ``recall``."""
    test_vectors, train_vectors = _read_test_and_train_vectors(spark, data_dir)
    return _format_neighbors(
        neighbors.find_approx_nearest_neighbors(test_vectors, train_vectors, k, recall)
    )


def match_groups(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    run: str = HEAD_RUN,
    index_dir: str | None = None,
) -> DataFrame:
    """Group images into likely classes using the connected components of predicted matches."""
    pairs, vectors = _read_pairs_and_vectors(spark, data_dir, index_dir)
    head = read_stored_head(spark, model_dir or data_dir, run)
    scored = inference.with_scores(inference.with_pair_embeddings(pairs, vectors), head)
    images = as_dataframe(vectors).filter(is_valid_embedding()).select("image_id")
    return connected_groups(images, scored.filter("prediction = 1"))


def approx_all_pairs_rates(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    run: str = HEAD_RUN,
    tolerance: float = 0.01,
    seed: int = 0,
) -> DataFrame:
    """Estimate true and false match rates over all possible pairs, not just the sampled ones."""
    vectors = read_table(spark, data_dir, "image_vectors")
    head = read_stored_head(spark, model_dir or data_dir, run)
    return separation.estimate_match_rates(vectors, head, tolerance, seed)


def approx_distance_quantiles(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Estimate distance quantiles for same-class and different-class pairs, to assess overlap."""
    return separation.distance_quantiles(
        *_read_pairs_and_vectors(spark, data_dir, index_dir)
    )


def _read_pairs_and_vectors(
    spark: SparkSession, data_dir: str, index_dir: str | None
) -> tuple[DataFrame, DataFrame | BucketedCopy]:
    vectors = read_by_id(spark, data_dir, "image_vectors", index_dir)
    return read_repartitioned(spark, data_dir, "image_pairs"), vectors


def _read_test_and_train_vectors(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    vectors = read_table(spark, data_dir, "image_vectors")
    return recognition.get_split_vectors(
        vectors, "test"
    ), recognition.get_split_vectors(vectors, "train")


def _format_neighbors(knn_results: DataFrame) -> DataFrame:
    return knn_results.selectExpr(
        "id AS image_id", "neighbor_rank", "neighbor_id", "distance AS l1"
    )
