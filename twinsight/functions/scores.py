"""Column functions for scored pairs: rows with ``score_0`` (different), ``score_1`` (same) and ``label``."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

from twinsight.kernels.network import SCORE_FLOOR


def has_valid_label() -> Column:
    """Check whether ``label`` is 0 or 1."""
    return expr("label IN (0, 1)")


def has_valid_scores() -> Column:
    """Check whether both scores are in [0, 1], which also excludes NaN."""
    return expr("score_0 >= 0 AND score_0 <= 1 AND score_1 >= 0 AND score_1 <= 1")


def is_valid() -> Column:
    return has_valid_label() & has_valid_scores()


def is_false_or_null(condition: Column) -> Column:
    """Negate a condition, treating null as false. The checks above stay nullable for predicate pushdown."""
    return ~condition.eqNullSafe(True)


def prediction() -> Column:
    """Return 1 if "same" scores higher than "different", else 0. Ties give 0."""
    return expr("int(score_1 > score_0)")


def hit() -> Column:
    """Return 1 if the prediction equals the label, else 0. The mean of this column is the accuracy."""
    return (prediction() == col("label")).cast("int")


def score_margin() -> Column:
    return expr("score_1 - score_0")


def softmax_loss() -> Column:
    """Compute the regularised network's softmax cross-entropy, at least ln(1 + 1/e) on sigmoid scores."""
    return expr("ln(exp(score_0) + exp(score_1)) - if(label = 1, score_1, score_0)")


def sparse_loss() -> Column:
    """Compute the plain network's loss: cross-entropy of the scores normalised to sum to 1."""
    different, same = (f"greatest(score_{output}, {SCORE_FLOOR}D)" for output in (0, 1))
    return expr(f"-ln(if(label = 1, {same}, {different}) / ({different} + {same}))")
