"""Default model runs and epoch, and helpers to load models, read their inputs and save weights."""

from pyspark.sql import DataFrame, SparkSession

from twinsight.functions.images import Shape
from twinsight.kernels.architecture import DEFAULT_ARCHITECTURE, Architecture
from twinsight.kernels.network import Weights
from twinsight.operators.images import normalise
from twinsight.session import checkpoint
from twinsight.sources.buckets import BucketedCopy
from twinsight.sources.image_index import open_normalised_index, read_by_id
from twinsight.sources.tables import read_repartitioned, read_table, table_path
from twinsight.sources.weights import Model, load_head, load_model, save_weights

REGULARIZED_RUN = "reg-base"
PLAIN_RUN = "plain-base"
HEAD_RUN = "vector-head"
BASE_RUNS = {"regularized": REGULARIZED_RUN, "plain": PLAIN_RUN}
BASE_EPOCH = 4


def read_stored_model(
    spark: SparkSession, data_dir: str, run: str, epoch: int
) -> Model:
    return load_model(read_table(spark, data_dir, "model_weights"), run, epoch)


def read_stored_head(spark: SparkSession, data_dir: str, run: str) -> Weights:
    return load_head(read_table(spark, data_dir, "model_weights"), run)


def read_model_images(
    spark: SparkSession,
    data_dir: str,
    architecture: Architecture,
    index_dir: str | None = None,
) -> DataFrame | BucketedCopy:
    """Read ``images`` in the form ``prepare_for_model`` returns, using ``index_dir`` if given."""
    if architecture == DEFAULT_ARCHITECTURE:
        return read_by_id(spark, data_dir, "images", index_dir)
    return read_reshaped_images(spark, data_dir, architecture.input_shape, index_dir)


def read_reshaped_images(
    spark: SparkSession, data_dir: str, shape: Shape, index_dir: str | None = None
) -> DataFrame | BucketedCopy:
    """Read all well-formed images normalised to ``shape``, materialised once per job or index."""
    if index_dir is None:
        return checkpoint(
            normalise(read_repartitioned(spark, data_dir, "images"), shape)
        )
    return open_normalised_index(spark, data_dir, shape, index_dir)


def publish_weights(
    weights: Weights,
    folder: str,
    run: str,
    epoch: int,
    architecture: Architecture = DEFAULT_ARCHITECTURE,
) -> None:
    """Save a job's final weights to the ``model_weights`` table in its output folder."""
    save_weights(weights, table_path(folder, "model_weights"), run, epoch, architecture)
