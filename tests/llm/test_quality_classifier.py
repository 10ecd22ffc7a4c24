"""Tests for the quality classifier: parity with regularized QDA and accuracy on held-out data."""

import math
import re
import zlib
from itertools import pairwise

import numpy as np
import pytest

from tests.llm import corpora
from twinsight.llm import queries
from twinsight.llm.quality_classifier import MIN_VARIANCE, fit_quality_model
from twinsight.llm.recipe import train_quality_model
from twinsight.llm.stop_words import STOP_WORDS

LABELS_SCHEMA = "doc_id bigint, quality int"

# Synthetic prose, with symbol noise added to every fourth text to make it low quality.
TEXTS = [
    corpora.generate_text(n, 80).replace(" ", " " if n % 4 else "!! ## ")
    for n in range(80)
]
QUALITY_LABELS = [(n, int(n % 4 > 0)) for n in range(80)]


def reference_features(text: str) -> list[float]:
    words = corpora.split_on_whitespace(corpora.lower(text))
    bigrams = list(pairwise(words))
    n_words = len(words) + 20
    n_bytes = len(text.encode()) + 120
    counts = [
        sum(word in STOP_WORDS for word in words) + 6,
        sum(first == second for first, second in bigrams),
        len(words) - len(set(words)),
        len(bigrams) - len(set(bigrams)),
    ]
    char_classes = ["[A-Z]", "[0-9]", "[.,;:]", "[!?]", r"[#$%&*<>\\^`{|}~]"]
    ratios = [n / n_words for n in counts] + [
        len(re.findall(pattern, text)) / n_bytes for pattern in char_classes
    ]
    length_features = [n_words, n_bytes / n_words, n_words / len(text.split("\n"))]
    return [
        *map(math.log, length_features),
        *(math.asin(ratio**0.5) for ratio in ratios),
    ]


def reference_feature_matrix(texts) -> np.ndarray:
    return np.array([reference_features(text or "") for text in texts])


def make_labels_df(spark, labels):
    return corpora.frame(spark, labels, LABELS_SCHEMA, clashing=False)


def test_scores_match_reference_qda(spark):
    docs_df = corpora.frame(
        spark, corpora.add_edge_case_rows(corpora.make_document_rows(TEXTS))
    )
    ignored_labels = [(None, 1), (1000, None), (1001, 2), (5555, 0), QUALITY_LABELS[0]]
    model = fit_quality_model(
        docs_df, make_labels_df(spark, QUALITY_LABELS + ignored_labels), 0.3, 0.1
    )
    texts, scores = zip(*docs_df.select("text", model.score()).collect())

    train_features = reference_feature_matrix(TEXTS)
    features = reference_feature_matrix(texts)
    features_by_class = [
        train_features[[n for n, quality in QUALITY_LABELS if quality == label]]
        for label in (0, 1)
    ]
    pooled_covariance = sum(
        len(samples) * np.cov(samples.T, bias=True) for samples in features_by_class
    ) / len(train_features)
    log_densities = []
    for samples in features_by_class:
        covariance = 0.9 * (
            0.7 * np.cov(samples.T, bias=True) + 0.3 * pooled_covariance
        )
        covariance += np.diag(0.1 * train_features.var(axis=0) + MIN_VARIANCE)
        centered = features - samples.mean(axis=0)
        mahalanobis_sq = (centered * np.linalg.solve(covariance, centered.T).T).sum(
            axis=1
        )
        log_det = np.linalg.slogdet(covariance)[1]
        log_densities.append(np.log(len(samples) + 1) - (log_det + mahalanobis_sq) / 2)
    log_odds = (
        model.good.log_density(features)
        - model.bad.log_density(features)
        + model.prior_log_odds
    )
    assert log_odds == pytest.approx(log_densities[1] - log_densities[0])
    assert scores == pytest.approx(
        np.exp(log_densities[1] - np.logaddexp(*log_densities))
    )


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_falls_back_to_prior_when_a_class_is_missing(spark, labels, score):
    docs_df = corpora.frame(spark, corpora.make_document_rows([None, *TEXTS[:3]]))
    model = fit_quality_model(docs_df, make_labels_df(spark, labels))
    assert [row[0] for row in docs_df.select(model.score()).collect()] == pytest.approx(
        [score] * 4
    )


def test_held_out_labels_are_excluded_from_training(spark):
    docs_df = corpora.frame(spark, corpora.make_document_rows(TEXTS))
    flipped_labels = [
        (n, q ^ (zlib.crc32(str(n).encode()) % 5 == 0)) for n, q in QUALITY_LABELS
    ]
    original_model, flipped_model = (
        train_quality_model(docs_df, make_labels_df(spark, rows))
        for rows in (QUALITY_LABELS, flipped_labels)
    )
    assert flipped_labels != QUALITY_LABELS
    assert original_model.good.whitening == pytest.approx(flipped_model.good.whitening)


def test_report_is_accurate_on_held_out_documents(spark, corpus_dir):
    report = {
        row["doc_id"]: row
        for row in queries.quality_scores(spark, corpus_dir).collect()
    }
    assert all(
        row["predicted"] == (0.3 <= row["score"] <= 1) for row in report.values()
    )
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, row in report.items()
    )
    labels = corpora.table(corpus_dir, "labels")
    held_out_labels = [row for row in labels if report[row["doc_id"]]["held_out"]]
    assert (
        np.mean(
            [
                report[row["doc_id"]]["predicted"] == row["quality"]
                for row in held_out_labels
            ]
        )
        > 0.97
    )
