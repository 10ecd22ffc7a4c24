"""Inference with stored weights: embeddings, distances, scores and one-shot trials.

Each image is embedded once, however many pairs reference it. Pairs are then joined to the
64-dimensional embeddings instead of the pixels.
"""

from collections.abc import Iterable, Mapping
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when
from pyspark.sql.pandas.types import from_arrow_schema

from twinsight.arrow import Batches, binary_to_matrix, map_batches, list_array_to_matrix
from twinsight.functions import scores
from twinsight.functions.images import fits_model
from twinsight.functions.vectors import (
    absolute_difference,
    encoding,
    head_score,
    is_valid_embedding,
    l1_distance,
)
from twinsight.kernels.architecture import DEFAULT_ARCHITECTURE, Architecture
from twinsight.kernels.network import (
    Network,
    Weights,
    has_batch_norm,
    head_scores,
    compute_loss_and_correct,
)
from twinsight.operators.images import prepare_for_model
from twinsight.operators.joins import is_small, lookup_join, prefilter_by_pairs
from twinsight.session import checkpoint, create_small_df
from twinsight.sources.buckets import BucketedCopy
from twinsight.sources.weights import Model

_EMBEDDING_COLUMNS = ("left_embedding", "right_embedding")
_METRIC_SUMS_SCHEMA = pa.schema(
    {
        "run": "string",
        "epoch": "int32",
        "n_pairs": "int64",
        "loss": "double",
        "hits": "int64",
    }
)


def embed(
    images: DataFrame, *networks: Weights, sizes: Architecture = DEFAULT_ARCHITECTURE
) -> DataFrame:
    """Return the compatible images with an ``embedding``, concatenated across ``networks``."""
    compatible_df = _prepare_compatible_images(images, sizes)
    return compatible_df.withColumn(
        "embedding", encoding("pixels", *networks, sizes=sizes)
    )


def with_pair_embeddings(
    pairs: DataFrame, vectors: DataFrame | BucketedCopy
) -> DataFrame:
    """Add ``left_embedding`` and ``right_embedding``, dropping pairs without two valid vectors."""
    if isinstance(vectors, BucketedCopy):
        return vectors.attach(pairs, view=_filter_usable_vectors)
    can_broadcast = is_small(vectors)
    vectors = vectors if can_broadcast else prefilter_by_pairs(vectors, pairs)
    return lookup_join(pairs, _filter_usable_vectors(vectors), small=can_broadcast)


def with_abs_diff(pairs: DataFrame) -> DataFrame:
    """Add ``abs_diff``, the element-wise absolute difference between the two embeddings."""
    return pairs.withColumn("abs_diff", absolute_difference(*_EMBEDDING_COLUMNS))


def with_l1_distance(pairs: DataFrame) -> DataFrame:
    """Add ``l1``, the L1 distance between the two embeddings."""
    return pairs.withColumn("l1", l1_distance(*_EMBEDDING_COLUMNS))


def with_scores(pairs: DataFrame, head_weights: Weights) -> DataFrame:
    """Replace the embeddings with both scores and a prediction, all null if either one is null."""
    score_cols = {
        f"score_{index}": head_score(*_EMBEDDING_COLUMNS, head_weights, index)
        for index in (0, 1)
    }
    scored_df = pairs.withColumns(score_cols).drop(*_EMBEDDING_COLUMNS)
    return scored_df.withColumn("prediction", scores.prediction())


def score_image_pairs(
    pairs: DataFrame,
    images: DataFrame,
    weights: Weights,
    sizes: Architecture = DEFAULT_ARCHITECTURE,
) -> DataFrame:
    """Score every pair from pixels. Scores are null if either image is missing or incompatible."""
    embedded_df = embed(prefilter_by_pairs(images, pairs), weights, sizes=sizes)
    vectors = embedded_df.select("image_id", "embedding")
    return with_scores(lookup_join(pairs, checkpoint(vectors), how="left"), weights)


def score_requests(
    pairs: DataFrame, vectors: DataFrame, head_weights: Weights, can_broadcast: bool
) -> DataFrame:
    """Score every pair from stored vectors, with a ``status`` that flags missing or invalid ones.

    ``can_broadcast`` is the result of ``is_small(vectors)``, so a stream only computes it once.
    """
    valid_embedding = when(is_valid_embedding(), col("embedding")).alias("embedding")
    lookup_df = vectors.select("image_id", valid_embedding, lit(True).alias("found"))
    status = """CASE WHEN left_found IS NULL OR right_found IS NULL THEN 'no_vector'
                     WHEN left_embedding IS NULL OR right_embedding IS NULL THEN 'bad_vector'
                     ELSE 'scored' END AS status"""
    joined_df = lookup_join(pairs, lookup_df, how="left", small=can_broadcast)
    return with_scores(
        joined_df.selectExpr(*pairs.columns, status, *_EMBEDDING_COLUMNS), head_weights
    )


def run_trials(
    trials: DataFrame, vectors: DataFrame | BucketedCopy, head_weights: Weights
) -> DataFrame:
    """For each trial's probe, choose the candidate with the highest "same" score."""

    def select_valid_vectors(df: DataFrame) -> DataFrame:
        return df.where(is_valid_embedding()).select(
            "image_id", "class_key", "embedding"
        )

    candidates = trials.distinct()
    prefixes = {"probe_id": "left_", "candidate_id": "right_"}
    if isinstance(vectors, BucketedCopy):
        candidates = vectors.attach(candidates, prefixes, select_valid_vectors)
    else:
        candidates = lookup_join(
            candidates,
            select_valid_vectors(vectors),
            prefixes,
            small=is_small(vectors),
            keys_like=trials,
        )
    candidates = candidates.withColumn(
        "score_1", head_score(*_EMBEDDING_COLUMNS, head_weights, 1)
    )
    ranking_expr = "struct(-score_1 AS cost, candidate_id, left_class_key = right_class_key AS correct)"
    best_candidates = candidates.groupBy("trial_id", "probe_id").agg(
        count("*").alias("n_candidates"), F.min(expr(ranking_expr)).alias("best")
    )
    return best_candidates.selectExpr(
        "trial_id",
        "probe_id",
        "n_candidates",
        "best.candidate_id AS chosen_id",
        "-best.cost AS score_1",
        "best.correct",
    )


def evaluate_networks(
    pairs: DataFrame,
    images: DataFrame,
    model_groups: Iterable[Mapping[tuple[str, int], Model]],
) -> DataFrame:
    """Compute each checkpoint's loss and accuracy on labelled pairs, with one image scan per group."""
    pairs = pairs.where(scores.has_valid_label()).select(
        "pair_id", "left_id", "right_id", "label"
    )
    images = prefilter_by_pairs(images, pairs)
    results = [
        checkpoint(_evaluate_group(pairs, images, models)) for models in model_groups
    ]
    if not results:
        raise ValueError("there is no checkpoint to evaluate")
    return reduce(DataFrame.union, results)


def _evaluate_group(
    pairs: DataFrame, images: DataFrame, models: Mapping[tuple[str, int], Model]
) -> DataFrame:
    networks = {key: model.weights for key, model in models.items()}
    (architecture,) = {model.architecture for model in models.values()}
    vectors = embed(images, *networks.values(), sizes=architecture)
    joined_df = lookup_join(pairs, checkpoint(vectors.select("image_id", "embedding")))

    def score_batches(batches: Batches) -> Batches:
        for batch in batches:
            left, right = (
                list_array_to_matrix(batch[col_name]) for col_name in _EMBEDDING_COLUMNS
            )
            abs_diffs = np.hsplit(np.abs(left - right), len(networks))
            labels, rows = batch["label"].to_numpy(), []
            for (key, weights), abs_diff in zip(networks.items(), abs_diffs):
                loss, n_correct = compute_loss_and_correct(
                    weights, head_scores(weights, abs_diff), labels
                )
                rows.append((*key, len(batch), loss, n_correct))
            yield pa.record_batch(list(zip(*rows)), _METRIC_SUMS_SCHEMA)

    partial_sums = map_batches(
        joined_df, score_batches, from_arrow_schema(_METRIC_SUMS_SCHEMA)
    )
    zero_rows = [(*key, 0, 0, 0) for key in networks]
    return (
        partial_sums.union(
            create_small_df(pairs.sparkSession, zero_rows, partial_sums.schema.toDDL())
        )
        .groupBy("run", "epoch")
        .agg(
            F.sum("n_pairs").alias("n_pairs"),
            expr("try_divide(sum(loss), sum(n_pairs)) AS loss"),
            expr("try_divide(sum(hits), sum(n_pairs)) AS accuracy"),
        )
    )


def recalibrate_batch_norm(
    images: DataFrame, weights: Weights, sizes: Architecture = DEFAULT_ARCHITECTURE
) -> tuple[Weights, DataFrame]:
    """Recompute batch norm statistics on ``images``; return the new weights and the statistics.

    Each layer depends on the previous layer's updated statistics, so it needs a separate pass.
    """
    if not has_batch_norm(weights):
        raise ValueError("this network has no batch normalisation")
    pixels = _prepare_compatible_images(images, sizes).select("pixels")
    statistics = []
    for layer in range(1, len(sizes.layers) + 1):
        channel_stats = sorted(
            _channel_statistics(pixels, Model(weights, sizes), layer).collect()
        )
        if channel_stats:
            weights = weights | {
                f"bn{layer}_mean": np.array([row["mean"] for row in channel_stats]),
                f"bn{layer}_var": np.array([row["variance"] for row in channel_stats]),
            }
        statistics += [(layer, *row) for row in channel_stats]
    schema = "layer int, channel int, n_values bigint, mean double, variance double"
    return weights, create_small_df(images.sparkSession, statistics, schema)


def _filter_usable_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.where(is_valid_embedding()).select("image_id", "embedding")


def _prepare_compatible_images(images: DataFrame, sizes: Architecture) -> DataFrame:
    return prepare_for_model(
        images.where(fits_model()) if sizes == DEFAULT_ARCHITECTURE else images, sizes
    )


def _channel_statistics(pixels: DataFrame, model: Model, layer: int) -> DataFrame:
    def compute_moments(batches: Batches) -> Batches:
        network = Network(model.weights, architecture=model.architecture)
        for batch in batches:
            moments = network.moments(layer, binary_to_matrix(batch["pixels"]))
            channels = np.arange(moments.shape[1], dtype=np.int32)
            yield pa.record_batch(
                [channels, *moments], names=["channel", "n", "total", "squares"]
            )

    partial_sums = map_batches(
        pixels, compute_moments, "channel int, n double, total double, squares double"
    )
    return partial_sums.groupBy("channel").agg(
        expr("bigint(sum(n)) AS n_values"),
        expr("sum(total) / sum(n) AS mean"),
        expr(
            "greatest(sum(squares) / sum(n) - pow(sum(total) / sum(n), 2), 0) AS variance"
        ),
    )
