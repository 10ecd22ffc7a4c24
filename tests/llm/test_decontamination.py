"""Tests that the suffix-array search finds the same matches as a word-by-word comparison."""

import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from tests.llm import corpora
from twinsight.llm.decontamination import (
    decontaminate,
    find_contamination,
    find_matches,
)
from twinsight.llm.kernels import overlap
from twinsight.llm.kernels.suffix_array import find_ranges, suffix_array
from twinsight.session import temporary_defaults

BENCHMARK_SCHEMA = "item_id bigint, text string"
TEXTS = st.lists(st.text("ab", max_size=25).map(" ".join), min_size=1, max_size=4)


def brute_force_matches(text, items, window=13):
    words = corpora.split_normalised_words(text)
    positions_by_word = defaultdict(list)
    for pos, word in enumerate(words):
        positions_by_word[word].append(pos)
    for item_id, item_text in set(items):
        item_words = corpora.split_normalised_words(item_text)
        for offset, word in enumerate(item_words):
            for start in positions_by_word[word]:
                if start and offset and words[start - 1] == item_words[offset - 1]:
                    continue
                is_equal = [
                    a == b
                    for a, b in zip(
                        words[start : start + len(item_words)], item_words[offset:]
                    )
                ]
                length = [*is_equal, False].index(False)
                if length >= min(window, len(item_words)):
                    yield start, length, (
                        None if item_id is None else str(item_id)
                    ), offset


def assert_summarises_matches(row, matches):
    hit_positions = {start + i for start, length, *_ in matches for i in range(length)}
    spans = [range(span["start"], span["end"]) for span in row["spans"]]
    assert [pos for span in spans for pos in span] == sorted(hit_positions)
    assert (row["n_hit"], len(spans)) == (
        len(hit_positions),
        sum(pos - 1 not in hit_positions for pos in hit_positions),
    )
    length, start = min(
        ((-length, start) for start, length, *_ in matches), default=(0, None)
    )
    assert (row["longest_match"], row["longest_start"]) == (-length, start)


@pytest.mark.parametrize("block_bytes", [1 << 20, 120])
def test_matches_equal_brute_force(spark, block_bytes):
    # Synthetic benchmark items.
    question = corpora.generate_text(77, 40).split()
    items = [
        *[(10, " ".join(question))] * 2,
        (9, " ".join(question[20:] + question[:5])),
        (2, "Two words?"),
        (3, "la " * 15),
        (None, "only an unnamed item"),
        (4, None),
        (5, "?!"),
    ]
    texts = [
        " ".join(question).upper(),
        " ".join(question[:12]),
        " ".join(question[:13] + ["gap"] + question[14:35]),
        " ".join(question[:7]),
        " ".join(question[7:14]),
        "two, words; two-words two",
        "Only an unnamed item.",
    ]
    rows = corpora.add_edge_case_rows(corpora.make_document_rows(texts))
    benchmark = corpora.frame(spark, items, BENCHMARK_SCHEMA)
    result_df = find_contamination(
        corpora.frame(spark, rows), benchmark, block_bytes=block_bytes
    )
    actual = result_df.collect()
    assert len(actual) == len(rows)
    for row in actual:
        matches, n_words = list(brute_force_matches(row["text"], items)), len(
            corpora.split_normalised_words(row["text"])
        )
        n_hit = len({start + i for start, length, *_ in matches for i in range(length)})
        assert_summarises_matches(row, matches)
        assert (row["n_words"], row["n_hit"]) == (n_words, n_hit)
        assert row["item_ids"] == sorted({match[2] for match in matches} - {None})
        assert row["contaminated"] == (n_hit > 0 and 20 * n_hit >= n_words)
    corpora.assert_preserves_columns(result_df, ["n_words", "spans"])
    actual_matches = find_matches(
        corpora.frame(spark, rows), benchmark, block_bytes=block_bytes
    ).collect()
    expected_matches = [
        (doc_id, *match)
        for doc_id, text, _ in rows
        for match in brute_force_matches(text, items)
    ]
    assert corpora.sort_rows(actual_matches) == corpora.sort_rows(expected_matches)


def make_items_block(items, window: int) -> overlap.BenchmarkBlock:
    columns = {
        "item_id": [str(item_id) for item_id, _ in items],
        "text": [text for _, text in items],
    }
    return overlap.BenchmarkBlock(pa.record_batch(columns), window)


@settings(deadline=None, max_examples=300)
@given(TEXTS, TEXTS, st.integers(1, 4))
def test_summaries_match_brute_force_on_repetitive_texts(texts, item_texts, window):
    items = list(enumerate(item_texts))
    blocks = [
        make_items_block(batch, window) for batch in (items[:2], items[2:]) if batch
    ]
    rows = overlap.CorpusShard(pa.array(texts), window).summary(blocks).to_pylist()
    for text, row in zip(texts, rows, strict=True):
        matches = list(brute_force_matches(text, items, window))
        assert_summarises_matches(row, matches)
        assert sorted(row["item_ids"]) == sorted({match[2] for match in matches})


def test_memory_is_bounded_when_document_repeats_shared_prompt(monkeypatch):
    prompt = " ".join(f"word{n}" for n in range(16))
    suffix_array_calls = []
    items = [(n, f"{prompt} question {n}") for n in range(2000)]
    blocks = [make_items_block(items[start::4], 13) for start in range(4)]
    monkeypatch.setattr(
        overlap,
        "suffix_array",
        lambda *args: suffix_array_calls.append(1) or suffix_array(*args),
    )
    tracemalloc.start()
    (row,) = (
        overlap.CorpusShard(pa.array([f"{prompt} next " * 2000]), 13)
        .summary(blocks)
        .to_pylist()
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (row["n_hit"], len(row["item_ids"]), row["longest_match"]) == (
        32_000,
        2000,
        16,
    )
    assert suffix_array_calls == [1] and peak_bytes < 8 << 20


def test_drops_document_with_exactly_five_percent_overlap(spark):
    docs = corpora.frame(
        spark,
        corpora.make_document_rows(["leak" + " x" * 19, "leak" + " x" * 20, None]),
    )
    clean_df = decontaminate(
        docs, corpora.frame(spark, [(1, "leak")], BENCHMARK_SCHEMA)
    )
    assert clean_df.dtypes == docs.dtypes
    assert sorted(row["doc_id"] for row in clean_df.collect()) == [1, 2]
    assert decontaminate(docs, corpora.frame(spark, [], BENCHMARK_SCHEMA)).count() == 3


def test_clean_documents_are_not_shuffled(spark, nothing_is_small):
    text_expr = "concat(if(id % 20 = 0, 'leak ', 'clean '), id) AS text"
    docs = spark.range(400, numPartitions=1).selectExpr(
        "id AS doc_id", text_expr, "0 AS _word"
    )
    benchmark = corpora.frame(
        spark, [(n, f"leak {n}") for n in range(0, 400, 20)], BENCHMARK_SCHEMA
    )
    with temporary_defaults(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        result_df = find_contamination(docs, benchmark, block_bytes=60)
        actual = result_df.select(
            "doc_id", "contaminated", spark_partition_id()
        ).collect()
    assert sorted(row[:2] for row in actual) == [(n, n % 20 == 0) for n in range(400)]
    assert max(Counter(row[2] for row in actual).values()) > 360


@pytest.mark.parametrize("n_symbols", [0, 1, 300])
def test_find_ranges_returns_exact_occurrences(n_symbols):
    rng = np.random.default_rng(n_symbols)
    symbols = np.append(rng.choice([1, 2, 4], n_symbols), 0)
    query = rng.choice(
        [-1, 1, 2, 3, 4, 5, 9], 400, p=[0.03, 0.3, 0.3, 0.03, 0.28, 0.03, 0.03]
    )
    starts = np.arange(395)
    lengths = rng.integers(1, 6, 395)
    suffix_order = suffix_array(symbols, 5)
    ranges = find_ranges(symbols, suffix_order, query, starts, lengths)
    for start, length, low, high in zip(starts, lengths, *ranges, strict=True):
        pattern = query[start : start + length].tolist()
        expected = [
            pos
            for pos in range(n_symbols)
            if symbols[pos : pos + length].tolist() == pattern
        ]
        assert sorted(suffix_order[low:high]) == expected
