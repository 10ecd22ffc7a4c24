"""Text quality classifier using regularised quadratic discriminant analysis (Friedman, 1989).

Each class is a Gaussian over a dozen transformed text features. Good prose is tightly clustered
while low-quality text varies widely, which per-class covariances capture and a linear decision
boundary would not. Fitting sums one small moment matrix per class over all labelled documents.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col

from twinsight.arrow import (
    Batches,
    batch_udf,
    map_batches,
    matrix_to_list_array,
    list_array_to_matrix,
)
from twinsight.llm.columns import text_or_empty
from twinsight.llm.kernels.text_statistics import FEATURE_NAMES, compute_text_features
from twinsight.operators.joins import is_small
from twinsight.session import apply_defaults

# Added to every variance, so a feature that was constant in training cannot dominate the score.
MIN_VARIANCE = 1e-4


@dataclass(frozen=True)
class Gaussian:
    """A class-conditional density, stored as its mean and the covariance's inverse Cholesky factor."""

    mean: np.ndarray
    whitening: np.ndarray

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray) -> "Gaussian":
        return cls(mean, np.linalg.inv(np.linalg.cholesky(covariance)))

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log density, up to an additive constant shared by all classes."""
        squared_mahalanobis = np.square((features - self.mean) @ self.whitening.T).sum(
            axis=1
        )
        return np.log(np.diag(self.whitening)).sum() - squared_mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    bad: Gaussian
    good: Gaussian
    prior_log_odds: float

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        log_likelihood_ratio = self.good.log_density(features) - self.bad.log_density(
            features
        )
        return np.exp(-np.logaddexp(0, -(log_likelihood_ratio + self.prior_log_odds)))

    def score(self, text_col: str = "text") -> Column:
        """Return the probability of quality 1, using the untruncated text and no other column.

        Null text is scored as empty text, and duplicate rows get the same score.
        """

        def quality_score(texts: pa.Array) -> pa.Array:
            return pa.array(self.probabilities(compute_text_features(texts)))

        return batch_udf(quality_score, "double")(text_or_empty(text_col))


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, pooling: float = 0.2, shrinkage: float = 0.2
) -> QualityModel:
    """Fit the model on every document whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    Each class covariance is blended with the pooled covariance by ``pooling``, then shrunk towards
    the diagonal of the overall covariance by ``shrinkage``. Null ids and other label values are
    ignored. Labels are deduplicated, but documents are not. If either class has no examples, as with
    empty input, every text scores the smoothed fraction of good labels. Other columns are not read.
    """
    apply_defaults(docs.sparkSession)
    labels = labels.select("doc_id", col("quality").cast("int")).filter(
        "quality IN (0, 1)"
    )
    if is_small(labels):
        docs = docs.join(broadcast(labels.select("doc_id")), "doc_id", "semi")
    features = batch_udf(_extract_features, "array<double>")(text_or_empty())
    examples = docs.select("doc_id", features.alias("point")).join(
        labels.distinct(), "doc_id"
    )
    moment_sums = (
        map_batches(examples, _accumulate_moments, "cell long, value double")
        .groupBy("cell")
        .sum("value")
    )

    moments = np.zeros((2, len(FEATURE_NAMES) + 1, len(FEATURE_NAMES) + 1))
    for flat_index, value in moment_sums.collect():
        moments.flat[flat_index] = value
    return model_from_moments(moments, pooling, shrinkage)


def model_from_moments(
    moments: np.ndarray, pooling: float, shrinkage: float
) -> QualityModel:
    """Build a model from ``moments[class]``, the summed outer products of ``(1, features)``."""
    counts = moments[:, 0, 0]
    identity = np.eye(len(moments[0]) - 1)
    prior_log_odds = float(np.log((counts[1] + 1) / (counts[0] + 1)))
    if not counts.all():
        standard_normal = Gaussian(np.zeros(len(identity)), identity)
        return QualityModel(standard_normal, standard_normal, prior_log_odds)

    class_stats = [_mean_and_covariance(class_moments) for class_moments in moments]
    pooled = np.average(
        [covariance for _, covariance in class_stats], axis=0, weights=counts
    )
    diagonal = identity * _mean_and_covariance(moments.sum(axis=0))[1]
    densities = []
    for mean, covariance in class_stats:
        blended = (1 - pooling) * covariance + pooling * pooled
        shrunk = (
            (1 - shrinkage) * blended + shrinkage * diagonal + MIN_VARIANCE * identity
        )
        densities.append(Gaussian.of(mean, shrunk))
    return QualityModel(*densities, prior_log_odds)


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mean = moments[0, 1:] / moments[0, 0]
    return mean, moments[1:, 1:] / moments[0, 0] - np.outer(mean, mean)


def _extract_features(texts: pa.Array) -> pa.Array:
    return matrix_to_list_array(compute_text_features(texts))


def _accumulate_moments(batches: Batches) -> Batches:
    moments = np.zeros((2, len(FEATURE_NAMES) + 1, len(FEATURE_NAMES) + 1))
    for batch in batches:
        design_matrix = np.insert(list_array_to_matrix(batch["point"]), 0, 1.0, axis=1)
        for quality in (0, 1):
            class_rows = design_matrix[batch["quality"].to_numpy() == quality]
            moments[quality] += class_rows.T @ class_rows
    yield pa.record_batch({"cell": np.arange(moments.size), "value": moments.ravel()})
