"""Test filter pushdown, and that wide columns are not shuffled even with broadcast joins disabled."""

import re

import pytest

from tests.tables import read_table_rows
from twinsight.operators import trees
from twinsight.plans import evaluation, files, pairs, streams
from twinsight.streaming import files as file_streams


def find_executed_nodes(df, class_name: str) -> list:
    """Return the operators of class ``class_name`` in the executed physical plan of ``df``."""

    def search(node) -> list:
        node_class = node.getClass().getSimpleName()
        if node_class == "AdaptiveSparkPlanExec":
            return search(node.executedPlan())
        if node_class.endswith("QueryStageExec"):
            return search(node.plan())
        children = (node.children().apply(i) for i in range(node.children().size()))
        return [node] * (node_class == class_name) + [
            match for child in children for match in search(child)
        ]

    return search(df._jdf.queryExecution().executedPlan())


def count_shuffled_rows(df, column: str) -> int:
    """Execute ``df`` and count the rows written by shuffles whose schema includes ``column``."""
    df.collect()
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value()
        for node in find_executed_nodes(df, "ShuffleExchangeExec")
        if column in list(node.schema().names())
    )


@pytest.fixture
def shuffled_files(monkeypatch, nothing_is_small) -> list[int]:
    """Record how many files have their content shuffled in each ``write_files`` call.

    Repartitioning on read is disabled to simulate a table that already has many input splits.
    """
    counts, write_files = [], trees.write_files

    def write_files_spy(df, *args):
        counts.append(count_shuffled_rows(df, "content"))
        return write_files(df, *args)

    monkeypatch.setattr("twinsight.sources.tables.spread", lambda df: df)
    monkeypatch.setattr(trees, "write_files", write_files_spy)
    monkeypatch.setattr(file_streams, "write_files", write_files_spy)
    return counts


@pytest.mark.parametrize("job", [files.convert_images, files.write_class_tree])
def test_files_without_path_conflicts_are_not_shuffled(
    spark, data_root, tmp_path, shuffled_files, job
):
    job(spark, str(data_root / "sf0.01"), tmp_path)
    report = read_table_rows(tmp_path / "report")
    n_conflicts = sum(row["status"] != "written" for row in report)
    assert 0 < sum(shuffled_files) <= n_conflicts + 0.02 * len(report) < len(report) / 2


def test_stream_route_does_not_shuffle_file_content(spark, small, shuffled_files):
    streams.stream_route(spark, small.dir)
    assert shuffled_files == [0, 0, 0]


def test_small_sample_does_not_shuffle_all_vectors(spark, data_root, nothing_is_small):
    distances_df = pairs.verification_set_distances(
        spark, str(data_root / "sf0.1"), 5, 5
    )
    assert 0 < count_shuffled_rows(distances_df, "left_embedding") < 100


def test_label_and_score_filters_are_pushed_down(spark, small, capsys):
    evaluation.pair_loss(spark, small.dir).explain("formatted")
    pushed_filters = re.search("PushedFilters: (.*)", capsys.readouterr().out)[1]
    assert (
        "In(label" in pushed_filters
        and "LessThanOrEqual(score_1,1.0)" in pushed_filters
    )
