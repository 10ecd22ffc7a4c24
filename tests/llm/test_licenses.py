"""Tests that license templates match at any position, and only if their key phrases are present."""

import math

import pytest

from tests.llm import corpora
from twinsight.llm import queries
from twinsight.llm.license_templates import (
    NAME_TEMPLATES,
    NOTICE_TEMPLATES,
    REFERENCE_TEMPLATES,
    LicenseTemplate,
)
from twinsight.llm.licenses import scan_licenses, compute_idf


def places(text, templates):
    words = corpora.split_normalised_words(text)
    phrases = [corpora.split_normalised_words(template.text) for template in templates]
    return [
        (start, template_index)
        for start in range(len(words))
        for template_index, phrase in enumerate(phrases)
        if words[start : start + len(phrase)] == phrase
    ]


def test_finds_every_occurrence_of_license_name(spark):
    # Synthetic license lines.
    texts = [
        "UNDER the\nMIT_license; cc-by-nc cc cc by nc",
        "the MIT License",
        "license apache license version 2",
        "under the mit licenses, apache license version 20, under the mİt license",
        "cc by nc " * 300,
        " ".join(template.text for template in NAME_TEMPLATES),
    ]
    rows = corpora.add_edge_case_rows(corpora.make_document_rows(texts))
    templates = REFERENCE_TEMPLATES + NAME_TEMPLATES
    result_df = scan_licenses(corpora.frame(spark, rows), templates)
    actual = result_df.collect()
    assert len(actual) == len(rows)
    for row in actual:
        expected = places(row["text"], templates)
        assert [
            (match["start"], match["template"]) for match in row["matches"]
        ] == expected
        assert (row["n_words"], row["score"]) == (
            len(corpora.split_normalised_words(row["text"])),
            bool(expected),
        )
    corpora.assert_preserves_columns(result_df, ["n_words", "matches", "score"])


def test_notice_matching_tolerates_edits_but_requires_key_phrases(spark):
    notices = {template.label: template.text for template in NOTICE_TEMPLATES}
    texts = [
        "/* " + notices["mit"].replace(" to ", "\n * to "),
        notices["mit"]
        .replace("this software", "the Acme widget kit")
        .replace("merge,", ""),
        notices["mit"].replace("sublicense", "frame"),
        notices["gpl-2"].replace("This program", "Foo"),
        " ".join(sorted(notices["bsd"].split())),
    ]
    docs_df = corpora.frame(spark, corpora.make_document_rows(texts))
    rows = scan_licenses(docs_df).orderBy("doc_id").collect()
    assert [row["licenses"] for row in rows] == [["mit"], ["mit"], [], ["gpl-2"], []]
    assert rows[0]["score"] == 1 > rows[1]["score"] > 0.75

    def sum_idf(phrase: str) -> float:
        doc_frequencies = (
            sum(word in corpora.split_normalised_words(t) for t in texts)
            for word in corpora.split_normalised_words(phrase)
        )
        return sum(1 + math.log((1 + len(texts)) / (1 + n)) for n in doc_frequencies)

    for row_index, label, missing_words in [
        (1, "mit", "this software merge"),
        (3, "gpl-2", "this program"),
    ]:
        assert rows[row_index]["score"] == pytest.approx(
            1 - sum_idf(missing_words) / sum_idf(notices[label])
        )


def test_rare_words_have_higher_idf(spark):
    docs_df = corpora.frame(
        spark, corpora.make_document_rows(["the the mit", "the", None])
    )
    idf = compute_idf(docs_df, ["the", "mit", "apache"])
    assert 0 < idf["the"] < idf["mit"] < idf["apache"]


def test_rejects_template_missing_its_key_phrase(spark):
    with pytest.raises(ValueError, match="key phrase"):
        scan_licenses(
            corpora.frame(spark, []),
            [LicenseTemplate("x", "free to use", ("free to sell",))],
        )


def test_report_matches_reference(spark, corpus_dir):
    report = {
        row["doc_id"]: row for row in queries.license_scan(spark, corpus_dir).collect()
    }
    for doc in corpora.table(corpus_dir, "documents"):
        matches, row = places(doc["text"], REFERENCE_TEMPLATES), report[doc["doc_id"]]
        starts = [start for start, _ in matches]
        labels = {REFERENCE_TEMPLATES[n].label for _, n in matches}
        start_bounds = min(starts, default=None), max(starts, default=None)
        assert row[2:6] == (len(matches), *start_bounds, ",".join(sorted(labels)))
        assert labels <= set(row["labels"].split(","))
    assert any("gpl-3" in row["labels"] for row in report.values())
