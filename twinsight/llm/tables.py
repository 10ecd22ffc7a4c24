"""Readers for the text tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from twinsight.session import apply_defaults
from twinsight.sources.tables import spread, table_path


def read_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``pages``, ``labels``, ``benchmark`` or ``conversations`` table."""
    apply_defaults(spark)
    return spark.read.parquet(table_path(data_dir, name))


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a text table and spread it across partitions for expensive per-row processing."""
    return spread(read_text_table(spark, data_dir, name))
