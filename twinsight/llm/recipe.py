"""Production settings shared by the reports and the corpus pipeline."""

from pyspark.sql import Column, DataFrame

from twinsight.llm.columns import in_fold
from twinsight.llm.mixing import MixPlan, cyclic_weights, plan_mix
from twinsight.llm.quality_classifier import QualityModel, fit_quality_model

# Dropping a good document costs more than keeping a poor one, so the threshold is below 0.5.
MIN_QUALITY = 0.3


def is_quality_holdout() -> Column:
    """Return a predicate for the 20% of documents held out to evaluate the classifier."""
    return in_fold(5, 0)


def train_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    return fit_quality_model(docs, labels.filter(~is_quality_holdout()))


def plan_source_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 1.5x the corpus size, with cyclic weights 3, 1, 2 and at most two epochs."""
    return plan_mix(docs, cyclic_weights([3, 1, 2]), budget=1.5, max_epochs=2)
