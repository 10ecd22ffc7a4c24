"""Tests that sharded phrase mining gives the same phrases and scores as brute-force counting."""

import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import corpora
from tests.test_lost_work import fail_first_task_attempts
from twinsight.llm import collocations
from twinsight.llm.collocations import find_frequent_phrases, rank_collocations
from twinsight.llm.kernels.phrases import (
    TokenBlock,
    pack_block,
    split_overlapping_chunks,
)
from twinsight.session import create_small_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string"


def count_all_phrases(rows) -> Counter:
    counts = Counter()
    for _, text, lang in rows:
        for segment in re.split("[.,;:!?\x0a-\x0d]", corpora.lower(text)):
            words = tuple(re.findall("[^\x20\x09]+", segment))
            spans = (
                (i, j)
                for i in range(len(words))
                for j in range(i, i + 5)
                if j <= len(words)
            )
            counts.update(
                ("und" if lang is None else lang, words[i:j]) for i, j in spans
            )
    return counts


def expected_collocations(counts: Counter, min_count: int, top_k: int) -> list[tuple]:
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= min_count
    }
    subsumed, by_lang = set(), defaultdict(list)
    for (lang, words), count in candidates.items():
        subphrases = {
            words[i:j] for i in range(4) for j in range(i + 2, len(words) + 1)
        } - {words}
        subsumed |= {
            (lang, ngram)
            for ngram in subphrases
            if 100 * count >= 80 * counts[lang, ngram]
        }
    for lang, words in candidates.keys() - subsumed:
        count = counts[lang, words]
        splits = [
            (k, counts[lang, words[:k]], counts[lang, words[k:]])
            for k in range(1, len(words))
        ]
        score, _, *split_counts = min(
            (2_000_000 * count // (left + right), k, left, right)
            for k, left, right in splits
        )
        by_lang[lang].append((-score, -count, " ".join(words).encode(), *split_counts))
    return [
        (lang, rank, phrase.decode(), -count, left, right, counts[lang, ()], -score)
        for lang, scored_phrases in by_lang.items()
        for rank, (score, count, phrase, left, right) in enumerate(
            sorted(scored_phrases)[:top_k], 1
        )
    ]


def make_edge_case_corpus() -> list[tuple]:
    texts = [corpora.generate_text(n, 150, vocabulary=12) for n in range(60)]
    texts += [
        "New\tYork  City! new york, CITY\vhall",
        "É 😀 \uffff; é\xa0x y",
        "un. un. un",
    ] * 16
    return corpora.add_edge_case_rows(
        corpora.make_document_rows(texts, ["en", "en", "und", None, ""])
    )


@pytest.mark.parametrize(
    ("n_shards", "broadcast"), [(1, True), (4, True), (3, False), (50, False)]
)
def test_phrases_and_scores_match_brute_force(
    spark, request, monkeypatch, n_shards, broadcast
):
    if not broadcast:
        request.getfixturevalue("nothing_is_small")
        monkeypatch.setattr(collocations, "SLICE_TAGS", 5000)
    rows = make_edge_case_corpus()
    counts = count_all_phrases(rows)
    docs = fail_first_task_attempts(
        corpora.frame(spark, rows, DOCUMENTS_SCHEMA).drop("a.b").repartition(7)
    )
    phrases = find_frequent_phrases(docs, min_count=6, n_shards=n_shards)
    expected = [
        (lang, " ".join(words), n) for (lang, words), n in counts.items() if n >= 6
    ]
    assert sorted(phrases.collect()) == sorted(expected)
    assert sorted(rank_collocations(phrases, top=40).collect()) == sorted(
        expected_collocations(counts, 6, 40)
    )


def test_finds_phrase_at_min_count_across_skewed_shards(spark):
    text_expr = """concat(if(id < 30, 'just enough. ', ''), if(id > 2, 'one short. ', ''),
                     repeat('x. ', id * id))"""
    docs = spark.range(32, numPartitions=32).selectExpr(
        f"{text_expr} AS text", "'en' AS lang"
    )
    actual = {
        row["phrase"]: row["count"]
        for row in find_frequent_phrases(docs, n_shards=7).collect()
    }
    assert actual.keys() == {"", "x", "just", "enough", "just enough"}
    assert actual["just enough"] == 30


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.sampled_from([*"a  \t.\n\v", " B", " é😀", " c d"]), max_size=40).map(
        "".join
    ),
    st.integers(1, 20),
)
def test_chunking_preserves_phrase_counts(text, chunk_size):
    actual, n_tags = Counter(), 0
    for chunk, n_overlap in split_overlapping_chunks(
        pa.py_buffer(text.encode()), chunk_size, 4
    ):
        packed, n_words = pack_block(pa.array(["en"]), pa.array([chunk]), n_overlap)
        if n_words:
            tags = TokenBlock(packed).tags(4, 3, most=1000)
            n_tags += len(tags)
            for counts in TokenBlock(packed).count(tags, 4, 3):
                for row in pa.record_batch(counts).to_pylist():
                    actual["en", tuple(row["phrase"].split())] += row["count"]
    assert actual == count_all_phrases([(0, text, "en")])
    assert n_tags == actual.total() - actual["en", ()]


def test_multi_block_text_is_split_across_shards(spark, monkeypatch):
    original_candidates = collocations._candidates
    shard_supports = []
    n = 4 * collocations.BLOCK_BYTES // 40

    def spy_candidates(blocks, mining_config):
        shard_supports.extend(mining_config.supports)
        return original_candidates(blocks, mining_config)

    monkeypatch.setattr(collocations, "_candidates", spy_candidates)
    a, b = "a" * 12, "b" * 11
    docs = spark.range(1).selectExpr(
        f"repeat('{a} {b} ', int(id) + {n}) AS text", "'en' AS lang"
    )
    actual = dict(
        find_frequent_phrases(docs, max_words=2).select("phrase", "count").collect()
    )
    assert actual == {"": 2 * n, a: n, b: n, f"{a} {b}": n, f"{b} {a}": n - 1}
    assert len(shard_supports) == 3


def test_rare_phrases_are_pruned_from_candidates(spark, corpus_dir, monkeypatch):
    original_candidate_counts = collocations._candidate_counts
    candidate_sizes = []

    def spy_candidate_counts(blocks, candidates, mining_config):
        candidate_sizes.append(
            candidates.selectExpr("sum(length(tags)) / 4").first()[0]
        )
        return original_candidate_counts(blocks, candidates, mining_config)

    monkeypatch.setattr(collocations, "_candidate_counts", spy_candidate_counts)
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet").repartition(64)
    n_frequent = find_frequent_phrases(docs).filter("phrase != ''").count()
    n_phrases = len(count_all_phrases(docs.select("doc_id", "text", "lang").collect()))
    assert n_frequent <= candidate_sizes[0] < n_phrases / 20


def test_scores_are_exact_beyond_64_bits(spark):
    large_count = 2**62
    counts = {
        "": 2 * large_count - 1,
        "a": large_count + 1,
        "b": large_count,
        "c": large_count,
        "a b": large_count - 1,
        "b c": 5 * 2**59,
    }
    counts["a b c"] = 4 * 2**59
    rows = [("en", *entry) for entry in counts.items()]
    phrases = create_small_df(spark, rows, "lang string, phrase string, count long")
    expected = expected_collocations(
        Counter({("en", tuple(p.split())): n for p, n in counts.items()}), 1, 10
    )
    assert sorted(rank_collocations(phrases).collect()) == expected
    assert [row[2] for row in expected] == ["a b", "a b c"]


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None), (2, " .", "en")], [(1, "one", "en")]]
)
def test_too_few_words_returns_empty_result(spark, rows):
    assert rank_collocations(
        find_frequent_phrases(corpora.frame(spark, rows, DOCUMENTS_SCHEMA))
    ).isEmpty()
