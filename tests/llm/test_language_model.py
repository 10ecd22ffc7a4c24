"""Tests for the flattened suffix tree: parity with a dict-based reference and held-out scoring."""

import math
import zlib
from collections import Counter, defaultdict
from functools import cache
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, spark_partition_id

from tests.llm import corpora
from twinsight.llm import language_model, queries
from twinsight.llm.kernels.suffix_tree import BloomFilter, hash_tokens
from twinsight.llm.language_model import END, fit_language_model


def tokenize_text(text) -> list[str]:
    return [*corpora.split_on_whitespace(corpora.lower(text)), END]


def get_context_token_pairs(text, depth):
    tokens = [END, *tokenize_text(text)]
    return [
        (tuple(tokens[max(i - depth, 0) : i]), tokens[i]) for i in range(1, len(tokens))
    ]


class ReferenceContextTree:
    def __init__(self, texts, depth=3, min_count=5, smoothing=10.0):
        self.depth = depth
        self.min_count = min_count
        self.smoothing = smoothing
        self.after, self.state = defaultdict(Counter), cache(self.state)
        for context, token in (
            pair for text in texts for pair in get_context_token_pairs(text, depth)
        ):
            for start in range(len(context) + 1):
                self.after[context[start:]][token] += 1
        self.n_tokens = self.after[()].total()

    def state(self, context):
        """Return (total, frequent token counts, backoff weight), or None for a pruned context."""
        total = self.after[context].total()
        frequent_counts = {
            token: n for token, n in self.after[context].items() if n >= self.min_count
        }
        backoff_probs = [
            self.probability(context[1:], token) for token in frequent_counts
        ]
        remainder = total - sum(frequent_counts.values()), 1 - sum(backoff_probs)
        bins = [*zip(frequent_counts.values(), backoff_probs), remainder]
        divergence = sum(n * math.log(n / total / p) for n, p in bins if n)
        if frequent_counts and divergence > len(frequent_counts) * math.log(
            self.n_tokens + 1
        ):
            return total, frequent_counts, remainder[0] / remainder[1]
        return None

    def probability(self, context, token) -> float:
        if not context:
            return (self.after[()][token] + 1) / (
                self.n_tokens + len(self.after[()]) + 1
            )
        backoff_prob = self.probability(context[1:], token)
        if not self.state(context):
            return backoff_prob
        total, frequent_counts, backoff_weight = self.state(context)
        count = frequent_counts.get(token, backoff_weight * backoff_prob)
        return (count + self.smoothing * backoff_prob) / (total + self.smoothing)

    def score(self, text, depth) -> float:
        return sum(
            math.log10(self.probability(*pair))
            for pair in get_context_token_pairs(text, depth)
        )


def test_scores_match_reference_context_tree(spark):
    rng = Random(0)
    phrases = ["x y z one", "w y z two", "v z three", "the", "of", "Kalo"]
    texts = ["Dear " + " ".join(rng.choices(phrases, k=30)) for _ in range(60)]
    rows = corpora.add_edge_case_rows(corpora.make_document_rows(texts))
    model = fit_language_model(corpora.frame(spark, rows[5:-4]))
    reference = ReferenceContextTree([text for _, text, _ in rows[5:-4]])
    assert reference.state(("x", "y", "z")) and not reference.state(("the", "x", "y"))
    for context in [(END,), ("x", "y", "z"), ("of", "v", "z")]:
        total = sum(
            reference.probability(context, token)
            for token in [*reference.after[()], "unseen"]
        )
        assert total == pytest.approx(1)

    def build_expected_row(doc_id, text):
        n_known = sum(token in reference.after[()] for token in tokenize_text(text))
        return (
            doc_id,
            len(tokenize_text(text)),
            n_known,
            reference.score(text, 0),
            reference.score(text, 3),
        )

    actual = corpora.sort_rows(model.score(corpora.frame(spark, rows)).collect())
    expected = corpora.sort_rows(
        build_expected_row(doc_id, text) for doc_id, text, _ in rows
    )
    assert actual == [pytest.approx(row) for row in expected]


def test_learns_rare_phrase_in_large_corpus(spark):
    filler = "a b " * 500
    n_copies = 12_000
    phrase = "w x y z"
    docs_df = spark.range(n_copies + 5).selectExpr(
        f"if(id < 5, '{phrase}', '{filler}') AS text"
    )
    model = fit_language_model(docs_df)
    reference = ReferenceContextTree([phrase] * 5)
    for context, next_token_counts in ReferenceContextTree([filler]).after.items():
        reference.after[context].update(
            {token: n * n_copies for token, n in next_token_counts.items()}
        )
    reference.n_tokens = reference.after[()].total()
    assert model.n_tokens == reference.n_tokens and reference.state(("w",))

    texts = [phrase, "a b w x y", "x y a", "z"]
    rows = (
        model.score(corpora.frame(spark, corpora.make_document_rows(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row["score"] for row in rows] == pytest.approx(
        [reference.score(text, 3) for text in texts]
    )


@pytest.mark.parametrize("frequency, filter_words", [(1e-3, 2**21), (2.0, 1)])
def test_ngram_joins_and_saturated_bloom_filters_preserve_scores(
    spark, corpus_dir, monkeypatch, frequency, filter_words
):
    monkeypatch.setattr(language_model, "MAX_FILTER_WORDS", filter_words)
    texts = [doc["text"] for doc in corpora.table(corpus_dir, "documents")]
    rows = corpora.add_edge_case_rows(corpora.make_document_rows(texts))
    model = fit_language_model(
        corpora.frame(spark, rows[100:]), broadcast_frequency=frequency
    )
    assert len(model.frequent) <= 4 / frequency
    reference = ReferenceContextTree([text for _, text, _ in rows[100:]])
    actual = (
        model.score(corpora.frame(spark, rows))
        .select("doc_id", "n_tokens", "score")
        .collect()
    )
    expected = (
        (doc_id, len(tokenize_text(text)), reference.score(text, 3))
        for doc_id, text, _ in rows
    )
    assert corpora.sort_rows(actual) == list(
        map(pytest.approx, corpora.sort_rows(expected))
    )


def test_ngram_skewed_only_at_scoring_time_is_spread_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(language_model, "MAX_FREQUENT_RUNS", 4)
    monkeypatch.setattr(language_model, "LOOKUPS_PER_TASK", 400)
    train_texts = ["a b " * 40, "a c d e f g"] * 6 + ["seldom"]
    model = fit_language_model(
        corpora.frame(spark, corpora.make_document_rows(train_texts)), max_context=1
    )
    assert 0 < len(model.frequent) <= 4

    (key,) = hash_tokens(pa.array(["seldom"]))
    lookups_df = spark.range(4000).toDF("number").withColumn("rare", lit(key.tobytes()))
    partition_totals = (
        model._look_up(lookups_df)
        .groupBy(spark_partition_id())
        .sum("n_known")
        .collect()
    )
    hits_per_task = [n_known for _, n_known in partition_totals]
    assert (
        sum(hits_per_task) == 4000
        and len(hits_per_task) == 10
        and max(hits_per_task) < 500
    )

    texts = ["seldom a b seldom"] * 1000 + train_texts
    reference = ReferenceContextTree(train_texts, depth=1)
    rows = sorted(
        model.score(corpora.frame(spark, corpora.make_document_rows(texts))).collect()
    )
    assert [row["score"] for row in rows] == pytest.approx(
        [reference.score(text, 1) for text in texts]
    )
    assert model.score(corpora.frame(spark, [])).collect() == []


@pytest.mark.parametrize("bits", [0, 0xFFFF, 0xFFFF_FFFF_FFFF, -1])
def test_bloom_filter_estimates_false_positive_rate(bits):
    keys = np.random.default_rng(0).integers(-(2**63), 2**63, 100_000)
    bloom_filter = BloomFilter(np.array([bits, 0xFF00_FF00], np.int64))
    assert bloom_filter.false_rate() == pytest.approx(
        bloom_filter.passes(keys).mean(), abs=0.01
    )


def test_token_hash_covers_all_bytes_and_is_independent_of_batch():
    tokens = [
        END,
        *("a" * length + last_char for length in range(40) for last_char in "ab\0é"),
    ]
    keys = hash_tokens(pa.array(tokens)).tolist()
    assert len(set(keys)) == len(tokens)
    assert keys == [hash_tokens(pa.array([token]))[0] for token in tokens]


def test_empty_corpus_gives_no_known_tokens_and_zero_scores(spark):
    model = fit_language_model(corpora.frame(spark, []))
    assert model.score(corpora.frame(spark, [(1, "a b", None)])).collect() == [
        (1, 3, 0, 0, 0)
    ]


def test_report_beats_unigram_baseline_on_held_out_texts(spark, corpus_dir):
    texts = {
        doc["doc_id"]: doc["text"] for doc in corpora.table(corpus_dir, "documents")
    }
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    unigram_model = ReferenceContextTree(
        [texts[doc_id] for doc_id in texts.keys() - held_out_ids], depth=0
    )
    rows = queries.language_model_scores(spark, corpus_dir).collect()
    assert sorted(row["doc_id"] for row in rows) == sorted(texts)
    for row in rows:
        assert (row["held_out"], row["train_tokens"]) == (
            row["doc_id"] in held_out_ids,
            unigram_model.n_tokens,
        )
        assert row["base_score"] == pytest.approx(
            unigram_model.score(texts[row["doc_id"]], 0)
        )
    assert sum(row["score"] - row["base_score"] for row in rows if row["held_out"]) > 0
