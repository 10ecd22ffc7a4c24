"""Five-stage pipeline that turns raw documents into a training data mix.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory that also holds
the ``labels`` and ``benchmark`` tables. All stages except the last preserve the input columns. See
each operator for how it handles null and empty texts, duplicate rows and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from twinsight.__main__ import main
from twinsight.llm.decontamination import decontaminate
from twinsight.llm.line_dedup import strip_boilerplate
from twinsight.llm.recipe import MIN_QUALITY, train_quality_model, plan_source_mix
from twinsight.llm.rows import unused_column_name
from twinsight.llm.simhash import drop_near_duplicates
from twinsight.llm.tables import read_corpus, read_text_table
from twinsight.session import resolve_job_folder
from twinsight.sources.outputs import write_and_read


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the labelled documents and filter by ``MIN_QUALITY``."""
    model = train_quality_model(docs, read_text_table(spark, sf_dir, "labels"))
    return docs.filter(model.score() >= MIN_QUALITY)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines from its documents.

    Duplicate pages are counted once, so they reach the next stage intact and are deduplicated
    there. ``n_chars`` is recomputed for rows where it matched the original text length.
    """
    n_chars_type = dict(docs.dtypes).get("n_chars")
    if n_chars_type not in ("int", "bigint"):
        return strip_boilerplate(docs, copies_once=True)
    flag_col = unused_column_name(docs, "is_count")
    text_length = length("text").cast(n_chars_type)
    flagged_df = docs.withColumn(flag_col, col("n_chars") == text_length)
    n_chars = when(col(flag_col), text_length).otherwise(col("n_chars"))
    return (
        strip_boilerplate(flagged_df, copies_once=True)
        .withColumn("n_chars", n_chars)
        .drop(flag_col)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs, shingle=3, max_distance=3)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark text."""
    return decontaminate(docs, read_text_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sampled document copy, with its ``word_offset`` in the training stream."""
    return plan_source_mix(docs).rows(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_boilerplate),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materialising each result as Parquet for the next stage.

    Output is written to ``out_dir``, or to a new directory under ``spark.checkpoint.dir``.
    """
    job_dir = resolve_job_folder(spark, out_dir, "corpus")
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = write_and_read(stage(spark, docs, sf_dir), job_dir, name)
    return docs


if __name__ == "__main__":
    main(jobs={"run": run})
