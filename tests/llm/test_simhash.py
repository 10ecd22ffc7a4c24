"""Tests for SimHash fingerprints, VP-tree search and near-duplicate groups against brute force."""

import numpy as np
import pytest
import xxhash

from tests.llm import corpora
from twinsight.llm import queries, simhash
from twinsight.llm.kernels import vantage_tree
from twinsight.session import create_small_df


def reference_fingerprint(text) -> int:
    words = corpora.split_on_whitespace(corpora.lower(text))
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    bit_counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(axis=0)
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def build_adjacency_matrix(fingerprints, radius) -> np.ndarray:
    fingerprints = np.array(fingerprints, np.uint64)
    return np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius


def expected_components(rows) -> tuple[list[tuple], list[tuple]]:
    """Return (doc ID, fingerprint, component ID) for each row, and the ID of each component."""
    fingerprints = [reference_fingerprint(text) for _, text, *_ in rows]
    adjacency, labels = build_adjacency_matrix(fingerprints, 3), np.arange(len(rows))
    while (
        labels != (labels := np.where(adjacency, labels, len(rows)).min(axis=1))
    ).any():
        pass
    doc_ids = np.array([np.inf if row[0] is None else row[0] for row in rows])
    min_doc_ids = {label: doc_ids[labels == label].min() for label in labels}
    component_ids = {
        label: None if min_id == np.inf else int(min_id)
        for label, min_id in min_doc_ids.items()
    }
    return [
        (row[0], fp, component_ids[label])
        for row, fp, label in zip(rows, fingerprints, labels)
    ], list(zip(component_ids.values()))


@pytest.mark.parametrize(
    ("shard_size", "sample", "radius"), [(10**6, 0, 3), (40, 9999, 3), (40, 3, 5)]
)
def test_search_finds_each_similar_pair_once(
    spark, monkeypatch, shard_size, sample, radius
):
    monkeypatch.setattr(simhash, "MAX_SAMPLE", sample)
    rng = np.random.default_rng(0)
    centers = rng.integers(2**64, size=300, dtype=np.uint64)[
        rng.integers(-150, 300, 2000).clip(0)
    ]
    bit_flips = (np.uint64(1) << rng.integers(64, size=(3, 2000), dtype=np.uint64)) * (
        rng.random((3, 2000)) < 0.7
    )
    fingerprints = np.unique(
        (centers ^ np.bitwise_xor.reduce(bit_flips)).view(np.int64)
    )
    fingerprints_df = create_small_df(
        spark, zip(fingerprints.tolist()), "fingerprint long"
    )
    actual = (
        simhash.find_similar_pairs(fingerprints_df, radius, shard_size)
        .toArrow()
        .to_pydict()
    )
    left, right = np.nonzero(
        np.triu(build_adjacency_matrix(fingerprints.view(np.uint64), radius), 1)
    )
    assert sorted(zip(*actual.values())) == list(
        zip(fingerprints[left], fingerprints[right])
    )


def test_tree_prunes_most_leaves():
    points = np.random.default_rng(0).integers(2**64, size=2**16, dtype=np.uint64)
    levels = vantage_tree.build_tree(points, vantage_tree.make_band_masks(12))
    visits, _, _ = vantage_tree.reach(levels, points[:500], np.full(500, 3))
    assert len(visits) / 500 < 0.04 * 2**12


def test_grouping_and_deduplication_handle_edge_case_rows(spark):
    base_words = corpora.generate_text(1, 1500).split()
    edited_texts = [
        " ".join(base_words[:n] + ["edit"] + base_words[n + 1 :])
        for n in range(0, 1500, 100)
    ]
    texts = [*edited_texts, " ".join(base_words).upper(), *["a copy of a copy"] * 30]
    rows = corpora.add_edge_case_rows(corpora.make_document_rows(texts)) + [
        (None, texts[0], "a")
    ]
    docs_df, (expected, component_ids) = corpora.frame(
        spark, rows
    ), expected_components(rows)
    actual = [
        (doc_id, fp % 2**64, group_id)
        for doc_id, fp, group_id in simhash.find_near_duplicate_groups(
            docs_df
        ).collect()
    ]
    assert corpora.sort_rows(actual) == corpora.sort_rows(expected)
    assert len({(fp, group_id) for _, fp, group_id in expected if group_id == 0}) > 1

    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    retained_ids = corpora.sort_rows(deduplicated_df.select("doc_id").collect())
    assert retained_ids == corpora.sort_rows(component_ids)


def test_report_matches_reference(spark, corpus_dir):
    rows = [
        (doc["doc_id"], doc["text"]) for doc in corpora.table(corpus_dir, "documents")
    ]
    expected = [
        (doc_id, f"{fp:016x}", group_id)
        for doc_id, fp, group_id in expected_components(rows)[0]
    ]
    assert sorted(queries.simhash_groups(spark, corpus_dir).collect()) == sorted(
        expected
    )
