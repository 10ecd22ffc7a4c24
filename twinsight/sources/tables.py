"""Schemas and readers for the Parquet tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from twinsight.session import apply_defaults

FILE_SCHEMA = "path string, modified_at timestamp, length bigint, content binary"

SCHEMAS = {
    "raw_files": FILE_SCHEMA,
    "tree_files": FILE_SCHEMA,
    "file_arrivals": "arrival_id bigint, path string, announced_at timestamp",
    "images": (
        "image_id bigint, split string, class_key string, height int, width int, channels int,"
        " pixels binary"
    ),
    "image_vectors": "image_id bigint, split string, class_key string, embedding array<float>",
    "image_pairs": "pair_id bigint, split string, left_id bigint, right_id bigint, label int",
    "pair_sets": (
        "record_id bigint, split string, label int, height int, width int, channels int,"
        " left_pixels binary, right_pixels binary"
    ),
    "oneshot_trials": "trial_id bigint, probe_id bigint, candidate_id bigint",
    "pair_scores": (
        "score_id bigint, run string, epoch int, step bigint, split string, left_id bigint,"
        " right_id bigint, label int, score_0 double, score_1 double, logged_at timestamp"
    ),
    "training_runs": (
        "run string, preset string, num_epoch int, batch_size int, learning_rate double,"
        " penalty_rate double, dropout_rate double, started_at timestamp"
    ),
    "model_weights": (
        "run string, epoch int, name string, shape array<int>, data array<double>,"
        " architecture string"
    ),
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the file or folder ``<table_name>.parquet`` using its schema from ``SCHEMAS``."""
    apply_defaults(spark)
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_repartitioned(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read a table and repartition it if needed, for expensive per-row processing."""
    return spread(read_table(spark, data_dir, table_name))


def spread(df: DataFrame) -> DataFrame:
    """Repartition a file-backed DataFrame across all cores, only if it has few input splits."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    nonempty_splits_df = df.select(spark_partition_id()).distinct()
    has_few_splits = (
        2 * len(df.inputFiles()) <= num_cores
        and 2 * nonempty_splits_df.count() <= num_cores
    )
    return df.repartition(num_cores, df.columns[0]) if has_few_splits else df
