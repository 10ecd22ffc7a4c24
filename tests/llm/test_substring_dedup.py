"""Tests for BWT merging against sorted suffixes, and substring deduplication against brute force."""

import hashlib
import os
import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import corpora
from twinsight.llm import queries
from twinsight.llm.kernels import bwt, minimizers
from twinsight.llm.kernels.arrays import lengths_to_offsets
from twinsight.llm.kernels.suffix_array import suffix_array
from twinsight.llm.substring_dedup import remove_repeated_passages

STRINGS = st.lists(
    st.lists(st.sampled_from(b"\x00a\xff"), max_size=30).map(bytes), min_size=1
)


def concat_with_offsets(strings):
    return np.frombuffer(b"".join(strings), np.uint8), lengths_to_offsets(
        list(map(len, strings))
    )


def expected_removals(texts, window):
    """Yield the byte length, removed spans and remaining bytes of each text."""
    texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        hash(t[i : i + window]) for t in texts for i in range(len(t) - window + 1)
    )
    for text in texts:
        removal_mask = bytearray(len(text))
        for i in range(len(text) - window + 1):
            if window_counts[hash(text[i : i + window])] > 1:
                removal_mask[i : i + window] = b"x" * window
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        yield len(text), spans, bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )


@settings(deadline=None)
@given(st.lists(st.sampled_from([0, 1, 2**40]), max_size=80))
def test_suffix_array_matches_sorted_suffixes(symbols):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert suffix_array(np.array(symbols, np.int64)).tolist() == expected


@settings(deadline=None)
@given(st.lists(STRINGS, min_size=1, max_size=4), st.integers(1, 8), st.integers(1, 20))
def test_bwt_merge_sorts_suffixes_and_computes_lcp(shards, stride, n_passes):
    depth = stride * n_passes
    transforms, suffixes, preceding_symbols = [], [], []
    for strings in shards:
        transforms.append(
            bwt.transform(
                bwt.to_terminated_symbols(*concat_with_offsets(strings)), len(suffixes)
            )
        )
        suffixes += [
            string[i : i + depth] for string in strings for i in range(len(string) + 1)
        ]
        preceding_symbols += [
            symbol
            for string in strings
            for symbol in [bwt.END, *(b + 1 for b in string)]
        ]
    merged, lcp = bwt.merge(transforms, depth, stride)
    merged_suffixes = [suffixes[start] for start in merged.starts]
    assert sorted(merged.starts) == list(range(len(suffixes)))
    assert merged_suffixes == sorted(suffixes)
    assert merged.before.tolist() == [
        preceding_symbols[start] for start in merged.starts
    ]
    prefix_lengths = [
        len(os.path.commonprefix(pair))
        for pair in zip([b"", *merged_suffixes], merged_suffixes)
    ]
    assert lcp.tolist() == [length - length % stride for length in prefix_lengths]


@settings(deadline=None)
@given(STRINGS, st.integers(1, 24))
def test_segments_cover_each_window_once_and_equal_windows_share_a_minimizer(
    strings, window
):
    actual, minimizer_by_window = [], {}
    segments = minimizers.cut(*concat_with_offsets(strings), window, (window + 1) // 2)
    for text_index, start, n_windows, minimizer, _ in zip(*segments):
        for offset in range(start, start + n_windows):
            actual.append((text_index, offset))
            assert (
                minimizer_by_window.setdefault(
                    strings[text_index][offset : offset + window], minimizer
                )
                == minimizer
            )
    assert actual == [
        (n, i) for n, s in enumerate(strings) for i in range(len(s) - window + 1)
    ]


@pytest.mark.parametrize(("window", "per_part"), [(200, 1024), (200, 2), (16, 5)])
def test_removal_matches_brute_force(spark, request, window, per_part):
    if per_part == 2:
        request.getfixturevalue("nothing_is_small")
    rng = Random(0)
    shared_passage = corpora.generate_text(1, 200) + "é😀" * 9
    texts = [
        corpora.generate_text(n, 40)
        + shared_passage[rng.randrange(300) :][: rng.choice([199, 200, 2000])]
        + "é"
        for n in range(10, 40)
    ]
    texts += [
        "b" * 200,
        "c" * 201,
        shared_passage[:100],
        shared_passage[100:200],
        "xy" * 3000,
    ]
    texts += [
        prefix + corpora.generate_text(5, 70) + suffix
        for prefix, suffix in ("éé", "ũè")
    ]
    rows = corpora.add_edge_case_rows(corpora.make_document_rows(texts))
    result_df = remove_repeated_passages(corpora.frame(spark, rows), window, per_part)
    actual = result_df.collect()
    assert len(actual) == len(rows)
    for row, (n_bytes, spans, kept_bytes) in zip(
        actual, expected_removals([r["text"] for r in actual], window)
    ):
        assert list(map(tuple, row["spans"])) == spans
        assert (row["n_bytes"], row["n_removed"]) == (
            n_bytes,
            n_bytes - len(kept_bytes),
        )
        assert row["kept_bytes"] == kept_bytes
    corpora.assert_preserves_columns(result_df, ["spans"])


def test_finds_duplicates_across_partitions_of_skewed_minimizer(spark):
    # Every window contains the shared passage, but each surrounding context occurs in only two texts.
    shared_passage = corpora.generate_text(1, 60)[:170]
    contexts = [hashlib.sha256(bytes(n // 2)).hexdigest()[:20] for n in range(120)]
    texts = [
        f"{n}{context}{shared_passage}{context}{n}"
        for n, context in enumerate(contexts)
    ]
    docs_df = corpora.frame(spark, corpora.make_document_rows(texts))
    actual = (
        remove_repeated_passages(docs_df, segments_per_part=4)
        .orderBy("doc_id")
        .collect()
    )
    assert [row["kept_bytes"] for row in actual] == [
        kept_bytes for _, _, kept_bytes in expected_removals(texts, 200)
    ]


def test_report_matches_reference(spark, corpus_dir):
    docs = corpora.table(corpus_dir, "documents")
    expected = [
        (
            doc["doc_id"],
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc, (n_bytes, spans, kept_bytes) in zip(
            docs, expected_removals([doc["text"] for doc in docs], 200)
        )
    ]
    assert sorted(queries.repeated_passages(spark, corpus_dir).collect()) == sorted(
        expected
    )
