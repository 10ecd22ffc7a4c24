"""Tests for the quality rule metrics and their compiled threshold checks."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from tests.llm import corpora
from twinsight.llm import queries
from twinsight.llm.quality_rules import QualityRule, apply_quality_rules

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def expected_counts(text, window=8):
    words = corpora.split_on_whitespace(text)
    lines = [
        line for line in (text or "").split("\n") if corpora.split_on_whitespace(line)
    ]
    ngrams = [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(window)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_brute_force(spark):
    eight_words = "a b c d e f g h"
    texts = [
        eight_words,
        f"{eight_words} {eight_words}",
        f"{eight_words} i x {eight_words}\ni",
        "x " * 8,
        "x " * 9,
    ]
    texts.append("<a>\n<a>\r\n<a>")
    rows = corpora.add_edge_case_rows(corpora.make_document_rows(texts))
    result_df = apply_quality_rules(corpora.frame(spark, rows))
    expected = [(doc_id, *expected_counts(text)) for doc_id, text, _ in rows]
    actual = result_df.select("doc_id", *COUNT_COLUMNS).collect()
    assert corpora.sort_rows(actual) == corpora.sort_rows(expected)
    corpora.assert_preserves_columns(result_df, ["n_words", "kept"])


@pytest.mark.parametrize(
    ("window", "colliding"), [(1, False), (3, False), (7, False), (8, True)]
)
def test_repeat_counts_are_exact_across_window_sizes_and_hash_collisions(
    spark, monkeypatch, window, colliding
):
    if colliding:
        monkeypatch.setattr(F, "xxhash64", lambda word: -length(word).cast("long"))
    rng = Random(window)
    texts = [" ".join(rng.choices(["a", "b", "ab"], [6, 3, 1], k=n)) for n in range(90)]
    result_df = apply_quality_rules(
        corpora.frame(spark, corpora.make_document_rows(texts)), window=window
    )
    actual = [row["n_repeat_words"] for row in result_df.orderBy("doc_id").collect()]
    assert actual == [expected_counts(text, window)[-1] for text in texts]


def test_counts_ellipsis_only_at_end_of_line(spark):
    texts = ["so...", "so… \t\r\nand...\f", "so... on", "so..", "...\n\n…", "so. . ."]
    result_df = apply_quality_rules(
        corpora.frame(spark, corpora.make_document_rows(texts))
    ).orderBy("doc_id")
    assert [row["n_ellipsis_lines"] for row in result_df.collect()] == [
        1,
        2,
        0,
        0,
        2,
        0,
    ]


def test_each_rule_flags_only_its_own_violation(spark):
    words = corpora.generate_text(1, 120).split()
    lines = [" ".join(words[i : i + 6]) for i in range(0, 120, 6)]
    text_by_failed_rules = {
        (): " ".join(words),
        ("length",): " ".join(words[:19]),
        ("word_length",): " ".join(word + "x" * 60 * (len(word) > 4) for word in words),
        ("symbols",): " ".join(words) + " " + "#" * 13,
        ("stop_words",): " ".join(f"item{n}" for n in range(50)),
        ("repeated_lines",): " ".join(words) + "\nsee more" * 4,
        ("bullet_lines",): "\n".join(f"- {line}" for line in lines),
        ("ellipsis_lines",): "\n".join(f"{line} ..." for line in lines),
        ("repeated_words",): " ".join(words * 2),
    }
    result_df = apply_quality_rules(
        corpora.frame(spark, corpora.make_document_rows(text_by_failed_rules.values()))
    )
    actual = [
        (tuple(r["failed_rules"]), r["kept"])
        for r in result_df.orderBy("doc_id").collect()
    ]
    assert actual == [
        (failed_rules, not failed_rules) for failed_rules in text_by_failed_rules
    ]


def test_threshold_is_inclusive(spark):
    docs_df = corpora.frame(spark, corpora.make_document_rows(["a # b c", "a # b"]))
    result_df = apply_quality_rules(
        docs_df, [QualityRule("mine", "n_symbols", "n_words", most=0.25)]
    )
    assert [row["kept"] for row in result_df.orderBy("doc_id").collect()] == [
        True,
        False,
    ]


def test_report_matches_reference_counts_and_quality_labels(spark, corpus_dir):
    report = {
        row["doc_id"]: row for row in queries.quality_rules(spark, corpus_dir).collect()
    }
    for doc in corpora.table(corpus_dir, "documents"):
        row, counts = report[doc["doc_id"]], expected_counts(doc["text"])
        assert tuple(row[name] for name in COUNT_COLUMNS) == counts
        assert row["base_failed"] == (
            counts[0] < 20 or 100 * counts[4] > 30 * counts[0]
        )
    labeled_rows = [
        (report[x["doc_id"]], x["quality"]) for x in corpora.table(corpus_dir, "labels")
    ]
    is_correct = [
        row["kept"] == quality for row, quality in labeled_rows if row["n_words"] >= 20
    ]
    assert sum(is_correct) >= 0.99 * len(is_correct)
