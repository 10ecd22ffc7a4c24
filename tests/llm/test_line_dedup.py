"""Tests for per-site boilerplate line removal."""

from collections import Counter

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from tests.llm import corpora
from twinsight.llm.line_dedup import (
    drop_boilerplate_lines,
    extract_host,
    strip_boilerplate,
)
from twinsight.session import create_small_df, temporary_defaults


def expected_rows(rows, max_ratio, min_pages):
    def split_lines(text):
        return text.split("\n") if text else []

    pages_per_site = Counter(source for _, _, source in rows)
    pages_per_line = Counter(
        (s, x)
        for _, t, s in rows
        for x in {x.strip(" \t\v\f\r") for x in split_lines(t)}
    )
    for doc_id, text, source in rows:
        counts = [
            pages_per_line[source, x.strip(" \t\v\f\r")] * bool(x.strip())
            for x in split_lines(text)
        ]
        keep_mask = [
            n < min_pages or n / pages_per_site[source] <= max_ratio for n in counts
        ]
        cleaned_text = "\n".join(
            line for line, keep in zip(split_lines(text), keep_mask) if keep
        )
        yield doc_id, text and cleaned_text, len(keep_mask), keep_mask.count(False)


@pytest.mark.parametrize("broadcast", [True, False])
def test_dropped_lines_match_reference(spark, request, broadcast):
    if not broadcast:
        request.getfixturevalue("nothing_is_small")
    large_site_texts = [
        f"Home\n\nstory {n}\n" + "quoted\n" * (n < 4) + "tie" * (n < 10)
        for n in range(40)
    ]
    small_site_texts = [f" quoted\r\nnote {n}\nquoted" for n in range(3)] + [
        "quoted",
        "Home",
    ]
    rows = corpora.make_document_rows(large_site_texts, ["big"]) + [
        (50 + n, text, None) for n, text in enumerate(small_site_texts)
    ]
    rows = corpora.add_edge_case_rows(rows)
    result_df = drop_boilerplate_lines(corpora.frame(spark, rows), max_ratio=0.25)
    actual = corpora.sort_rows(
        result_df.select("doc_id", "text", "n_lines", "n_dropped").collect()
    )
    assert actual == corpora.sort_rows(expected_rows(rows, 0.25, 3))
    spot_checks = {
        (0, "\nstory 0\nquoted\ntie", 5, 1),
        (50, "note 0", 3, 2),
        (53, "", 1, 1),
    }
    assert spot_checks | {(54, "Home", 1, 0)} <= set(actual)
    corpora.assert_preserves_columns(result_df)


def test_groups_pages_by_url_host(spark):
    urls = [
        "https://WWW.Shop.example/a",
        "http://u:p@shop.example:81?x",
        "ftp://shop.example",
    ]
    rows = [
        (n, f"Menu\npage {n}", url) for n, url in enumerate([*urls, "no url", None])
    ]
    pages_df = create_small_df(spark, rows, "doc_id long, text string, url string")
    cleaned_rows = (
        drop_boilerplate_lines(pages_df, extract_host("url"))
        .orderBy("doc_id")
        .collect()
    )
    assert [row["n_dropped"] for row in cleaned_rows] == [1, 1, 1, 0, 0]


def test_drops_all_boilerplate_for_any_list_length(spark):
    rows = [
        (
            3 * size + page_index,
            "\n".join(f"menu {n}\nown {page_index} {n}" for n in range(size)),
            str(size),
        )
        for size in (*range(1, 18), 20_000)
        for page_index in range(3)
    ]
    for row in drop_boilerplate_lines(
        corpora.frame(spark, rows, clashing=False)
    ).collect():
        size, page_index = divmod(row["doc_id"], 3)
        assert row["text"] == "\n".join(f"own {page_index} {n}" for n in range(size))


def test_skewed_site_is_spread_across_tasks(spark, nothing_is_small):
    rows = corpora.make_document_rows([f"Menu\npage {n}" for n in range(400)], ["hot"])
    pages_df = corpora.frame(spark, rows).withColumn("tags", expr("map('id', doc_id)"))
    with temporary_defaults(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        cleaned_df = strip_boilerplate(pages_df)
        actual = cleaned_df.select(
            "doc_id", "text", "tags", spark_partition_id()
        ).collect()
    assert cleaned_df.dtypes == pages_df.dtypes
    assert sorted(row[:3] for row in actual) == [
        (n, f"page {n}", {"id": n}) for n in range(400)
    ]
    assert max(Counter(row[3] for row in actual).values()) < 200


def test_rejects_zero_max_ratio(spark):
    with pytest.raises(ValueError, match="max_ratio"):
        drop_boilerplate_lines(corpora.frame(spark, []), max_ratio=0)
