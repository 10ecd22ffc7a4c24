"""One-shot image classification from a single support example per class."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, lit, min_by

from twinsight.functions.vectors import is_valid_embedding
from twinsight.kernels.network import Weights
from twinsight.operators.images import decode_files, validate_training_tree
from twinsight.operators.inference import embed
from twinsight.operators.joins import is_small, lookup_join, sparse_join
from twinsight.operators.neighbors import nearest
from twinsight.session import checkpoint
from twinsight.sources.weights import Model


def get_split_vectors(vectors: DataFrame, split: str) -> DataFrame:
    """Return a split's valid embeddings as ``id``, ``vector`` and ``class_key`` for k-NN search."""
    valid_vectors = vectors.filter((col("split") == split) & is_valid_embedding())
    return valid_vectors.selectExpr(
        "image_id AS id", "embedding AS vector", "class_key"
    )


def classify(queries: DataFrame, labelled_vectors: DataFrame) -> DataFrame:
    """Assign each query the class of its nearest support example.

    The support example of a class is its row with the smallest id.
    """
    support_set = checkpoint(
        labelled_vectors.filter("class_key IS NOT NULL")
        .groupBy("class_key")
        .agg(F.min("id").alias("id"), min_by("vector", "id").alias("vector"))
    )
    matches = checkpoint(nearest(queries, support_set, 1))
    classes = support_set.drop("vector")
    prefixes = {"neighbor_id": "predicted_"}
    matches = lookup_join(matches, classes, prefixes, key="id", small=is_small(classes))
    return matches.join(queries.drop("vector"), "id").selectExpr(
        "id AS image_id",
        "neighbor_id AS support_id",
        "predicted_class_key AS predicted_class",
        "distance AS l1",
        "predicted_class_key = class_key AS correct",
    )


def encode_class_examples(tree_files: DataFrame, model: Model) -> DataFrame:
    """Embed the first valid image of each training class as ``id`` (its path) and ``vector``."""
    train_files = tree_files.filter(col("path").startswith("train/"))
    by_class = (
        validate_training_tree(train_files)
        .filter("reason IS NULL")
        .groupBy("class_key")
    )
    support_paths = checkpoint(by_class.agg(F.min("path").alias("path")).select("path"))
    images = decode_files(sparse_join(train_files, support_paths, "path", "semi"))
    embeddings = embed(images, model.weights, sizes=model.architecture)
    return checkpoint(embeddings.selectExpr("path AS id", "embedding AS vector"))


def identify(queries: DataFrame, support_set: DataFrame, weights: Weights) -> DataFrame:
    """Match each embedded file to the support example with the highest same-class score.

    The score is the sigmoid of a weighted sum of absolute differences, so the best match is the
    nearest neighbour under the negated weights.
    """
    matches = nearest(queries, support_set, 1, -weights["head_w"][1])
    return matches.select(
        col("id").alias("path"),
        col("neighbor_id").alias("support_path"),
        F.split("neighbor_id", "/")[1].alias("predicted_class"),
        (1 / (1 + exp(col("distance") - float(weights["head_b"][1])))).alias("score_1"),
        lit(support_set.count()).cast("long").alias("n_classes"),
    )
