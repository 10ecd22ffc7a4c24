"""Report queries that each run one operator over a full table in a data directory."""

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    arrays_overlap,
    coalesce,
    col,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
)

from twinsight.llm.collocations import find_frequent_phrases, rank_collocations
from twinsight.llm.columns import in_fold
from twinsight.llm.decontamination import find_contamination
from twinsight.llm.digests import id_list_digests
from twinsight.llm.html_extraction import extract_main_text, fit_block_labeller
from twinsight.llm.language_model import fit_language_model
from twinsight.llm.license_templates import REFERENCE_TEMPLATES, TEMPLATES
from twinsight.llm.licenses import scan_licenses
from twinsight.llm.line_dedup import drop_boilerplate_lines
from twinsight.llm.prefix_trie import PrefixTrie, build_prefix_trie
from twinsight.llm.quality_rules import apply_quality_rules
from twinsight.llm.recipe import (
    MIN_QUALITY,
    is_quality_holdout,
    train_quality_model,
    plan_source_mix,
)
from twinsight.llm.simhash import find_near_duplicate_groups
from twinsight.llm.substring_dedup import remove_repeated_passages
from twinsight.llm.tables import read_corpus, read_text_table
from twinsight.llm.token_counts import count_tokens, read_tokenizer

# Equivalent DuckDB queries over the same tables, for reports that can be fully expressed in SQL.
LINE_DEDUP_SQL = (resources.files(__package__) / "sql/line_dedup.sql").read_text()
BENCHMARK_OVERLAP_SQL = (
    resources.files(__package__) / "sql/benchmark_overlap.sql"
).read_text()
PHRASE_COLLOCATIONS_SQL = (
    resources.files(__package__) / "sql/phrase_collocations.sql"
).read_text()


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its source's boilerplate lines removed."""
    cleaned = drop_boilerplate_lines(read_corpus(spark, data_dir))
    return cleaned.select("doc_id", "source", "text", "n_lines", "n_dropped")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared in each document.

    The base columns count and locate ``REFERENCE_TEMPLATES`` matches; ``labels`` covers all templates.
    """
    reference_ids = [TEMPLATES.index(template) for template in REFERENCE_TEMPLATES]
    base_matches = F.filter(
        "matches", lambda match: match["template"].isin(reference_ids)
    )
    return scan_licenses(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["start"]).alias("first_word"),
        array_max(base_matches["start"]).alias("last_word"),
        array_join(sort_array(array_distinct(base_matches["label"])), ",").alias(
            "base_labels"
        ),
        array_join("licenses", ",").alias("labels"),
        "score",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a suffix tree trained on 6/7 of the corpus."""
    docs = read_corpus(spark, data_dir)
    held_out = in_fold(7, 2)
    model = fit_language_model(docs.filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        col("root_score").alias("base_score"),
        "score",
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rule results per document; ``base_failed`` flags short or repetitive text."""
    base_failed = arrays_overlap("failed_rules", lit(["length", "repeated_words"]))
    return apply_quality_rules(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it was held out."""
    docs = read_corpus(spark, data_dir)
    model = train_quality_model(docs, read_text_table(spark, data_dir, "labels"))
    held_out = is_quality_holdout().alias("held_out")
    scored = docs.select("doc_id", held_out, model.score().alias("score"))
    return scored.withColumn("predicted", (col("score") >= MIN_QUALITY).cast("int"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics from removing all repeated 200-byte substrings."""
    return remove_repeated_passages(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(read_corpus(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count in the training mix, along with its source's target."""
    usage = plan_source_mix(read_corpus(spark, data_dir)).usage()
    return usage.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark and a digest of the matching items."""
    benchmark = read_text_table(spark, data_dir, "benchmark")
    return find_contamination(read_corpus(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "longest_match",
    )


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text using a block labeller trained on a sample of the pages."""
    pages = read_corpus(spark, data_dir, "pages")
    extracted = extract_main_text(pages, fit_block_labeller(pages))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = "piece_bpe_32k.model",
    tokenizer_dir: str | None = None,
    limit: int = 4096,
) -> DataFrame:
    """Return byte and token counts per document, flagging those over the context ``limit``."""
    tokenizer_file = read_tokenizer(spark, tokenizer, tokenizer_dir)
    counts = count_tokens(read_corpus(spark, data_dir), tokenizer_file)
    over_limit = (col("n_tokens") > limit).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every distinct prefix of conversation turns and the tokens saved by sharing it."""
    return describe_trie(
        build_prefix_trie(read_text_table(spark, data_dir, "conversations"))
    )


def describe_trie(trie: PrefixTrie) -> DataFrame:
    """Return each node with a digest of the conversations ending there. Tokens are code points."""
    node_keys = ["conv_id", "depth"]
    end_digests = id_list_digests(trie.ends, node_keys, "member")
    return trie.nodes.join(end_digests.hint("merge"), node_keys, "left").select(
        *node_keys,
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        col("saved_chars").alias("saved_tokens"),
        coalesce("sha256", sha2(lit(""), 256)).alias("ends_sha256"),
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations of two to four words for each language."""
    return rank_collocations(find_frequent_phrases(read_corpus(spark, data_dir)))


REPORTS = (
    main_text,
    quality_rules,
    quality_scores,
    language_model_scores,
    license_scan,
    line_dedup,
    simhash_groups,
    repeated_passages,
    benchmark_overlap,
    source_mixing,
    token_counts,
    conversation_prefixes,
    phrase_collocations,
)
