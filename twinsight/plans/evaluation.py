"""Evaluation reports for training runs, computed from their logged pair scores.

Records are deduplicated, and included only if the label is 0 or 1 and both scores are in [0, 1].
The ``out_dir`` of ``train_with_score_log`` can also be used as the data folder.
"""

from pyspark.sql import DataFrame, SparkSession

from twinsight.operators import evaluation
from twinsight.session import resolve_job_folder, run_concurrently
from twinsight.sources.metrics import MetricsTable
from twinsight.sources.outputs import write_table
from twinsight.sources.run_log import read_run_table
from twinsight.sources.tables import read_table


def pair_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean softmax and sparse cross-entropy losses per run, epoch and split."""
    return evaluation.mean_losses(_read_pair_scores(spark, data_dir))


def pair_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test accuracy and confusion matrix counts per run and epoch."""
    return evaluation.confusion(_read_pair_scores(spark, data_dir))


def training_metrics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each run's loss and accuracy curves to ``run_metrics``, and return that table.

    Existing rows for the same run are replaced. Invalid records are written to ``invalid_records``.
    """
    folder = resolve_job_folder(spark, out_dir, "training_metrics")
    pair_scores = _read_pair_scores(spark, data_dir)
    metrics = MetricsTable(folder)
    run_concurrently(
        spark,
        lambda: metrics.record(
            evaluation.epoch_curves(pair_scores, _read_training_runs(spark, data_dir))
        ),
        lambda: write_table(
            evaluation.invalid_records(pair_scores), folder, "invalid_records"
        ),
    )
    return metrics.read(spark)


def step_loss_curve(spark: SparkSession, data_dir: str, window: int = 10) -> DataFrame:
    """Compute the loss, cumulative pair count and smoothed loss per run and training step."""
    return evaluation.step_curves(
        _read_pair_scores(spark, data_dir), _read_training_runs(spark, data_dir), window
    )


def best_epoch_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank runs by their best test epoch, including their hyperparameters and last epoch."""
    return evaluation.rank_runs(
        _read_pair_scores(spark, data_dir), _read_training_runs(spark, data_dir)
    )


def pair_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC AUC of each run's score margins, a threshold-independent metric."""
    return evaluation.roc_auc(_read_pair_scores(spark, data_dir))


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune each run's decision threshold on train pairs, and evaluate it on test pairs."""
    return evaluation.tune_thresholds(_read_pair_scores(spark, data_dir))


def accuracy_by_class(
    spark: SparkSession, data_dir: str, log_dir: str | None = None
) -> DataFrame:
    """Aggregate prediction errors by class over the last epoch of every run."""
    images = read_table(spark, data_dir, "images")
    return evaluation.errors_by_class(
        _read_pair_scores(spark, log_dir or data_dir), images
    )


def unseen_class_accuracy(
    spark: SparkSession, data_dir: str, log_dir: str | None = None
) -> DataFrame:
    """Compare test accuracy on seen classes and on classes with no image in the train split."""
    images = read_table(spark, data_dir, "images")
    return evaluation.accuracy_by_novelty(
        _read_pair_scores(spark, log_dir or data_dir), images
    )


def worst_pairs(spark: SparkSession, data_dir: str, count: int = 20) -> DataFrame:
    """List each run's most confidently misclassified test pairs, for error analysis."""
    return evaluation.confident_mistakes(_read_pair_scores(spark, data_dir), count)


def _read_pair_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_run_table(spark, data_dir, "pair_scores")


def _read_training_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_run_table(spark, data_dir, "training_runs")
