"""Test that the image index preserves job results and that indexed images are not shuffled."""

from collections import Counter
from functools import partial

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.tables import (
    assert_same_rows,
    copy_dataset_with,
    read_files_recursively,
    quirky_dataset,
    collect_rows,
)
from tests.test_buckets import make_bucketed_copy
from tests.test_plans import find_executed_nodes, count_shuffled_rows
from twinsight.operators import joins
from twinsight.operators.images import resize, with_grayscale
from twinsight.plans import images, inference, pairs, streams, training
from twinsight.session import create_small_df
from twinsight.sources import buckets
from twinsight.sources.image_index import open_normalised_index
from twinsight.sources.tables import read_table

# Skewed join keys: a third of the left IDs are one image, and a third of the right IDs are one nonexistent ID.
PAIRS = [
    (n, 7 if n % 3 == 0 else n % 700, -1 if n % 3 == 1 else n * 7 % 650)
    for n in range(3000)
]
PAIRS += [(3000, None, 1), (3001, 1, None), (3002, 2, 2), (3002, 2, 2)]


def attach_to_pairs(spark, index):
    return index.attach(
        create_small_df(spark, PAIRS, "pair_id long, left_id long, right_id int")
    )


def assert_joined(joined_df, n_images: int) -> None:
    matched_pairs = (pair for pair in PAIRS if {*pair[1:]} <= {*range(n_images)})
    expected = Counter(
        (*pair, b"%d" % pair[1], b"%d" % pair[2]) for pair in matched_pairs
    )
    assert Counter(map(tuple, joined_df.collect())) == expected


def test_join_shuffles_only_pairs_and_salts_hot_keys(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 100)
    joined_df = attach_to_pairs(spark, make_bucketed_copy(spark, tmp_path, 600))
    assert_joined(joined_df, 600)
    exchanges = find_executed_nodes(joined_df, "ShuffleExchangeExec")
    assert ["pair_id" in list(node.schema().names()) for node in exchanges] == [
        True,
        True,
    ]
    assert count_shuffled_rows(joined_df, "right_pixels") == 0
    task_assignments = joined_df.select(
        "left_id", spark_partition_id().alias("task")
    ).collect()
    hot_rows_per_task = Counter(
        task for left_id, task in task_assignments if left_id == 7
    )
    assert (
        len(hot_rows_per_task) == 12
        and max(hot_rows_per_task.values()) < hot_rows_per_task.total() / 4
    )

    updated_index = make_bucketed_copy(spark, tmp_path, 640)
    assert len(list(tmp_path.glob("layer-*"))) == 2
    assert_joined(attach_to_pairs(spark, updated_index), 640)
    left_only_df = updated_index.attach(
        spark.range(1200).selectExpr("id", "7L AS left_id"), {"left_id": ""}
    )
    partition_counts = left_only_df.groupBy(spark_partition_id()).count().collect()
    assert (
        len(partition_counts) == 12
        and sum(count for _, count in partition_counts) == 1200
    )

    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    assert_joined(attach_to_pairs(spark, updated_index), 640)


@pytest.fixture(scope="module")
def indexed(spark, small, tmp_path_factory):
    data = quirky_dataset(tmp_path_factory.mktemp("tables"), small)
    index_dir = tmp_path_factory.mktemp("index")
    images.index_images(spark, data.dir, str(index_dir))
    return data, index_dir


@pytest.mark.parametrize(
    "job",
    [
        pairs.build_samples,
        pairs.pair_store,
        inference.pair_distance,
        inference.score_pairs,
        inference.one_shot_recognition,
        inference.match_groups,
        inference.approx_distance_quantiles,
        partial(training.fit_head, steps=2),
        partial(training.fine_tune_full_batch, steps=1),
        partial(streams.stream_score_pairs, n_batches=1),
    ],
    ids=lambda job: getattr(job, "func", job).__name__,
)
def test_job_returns_same_rows_without_modifying_index(spark, indexed, job):
    data, index_dir = indexed
    files_before = read_files_recursively(index_dir)
    expected = collect_rows(job(spark, data.dir))
    assert_same_rows(job(spark, data.dir, index_dir=str(index_dir)), expected)
    assert expected and read_files_recursively(index_dir) == files_before


def test_training_started_without_index_resumes_with_index(spark, indexed, tmp_path):
    data, index_dir = indexed
    initial_rows = collect_rows(
        training.resume_training(spark, data.dir, tmp_path, stops=[5])
    )
    resumed_df = training.resume_training(
        spark, data.dir, tmp_path, stops=[6], index_dir=str(index_dir)
    )
    assert_same_rows(resumed_df.filter("epoch < 6"), initial_rows)
    assert resumed_df.count() == len(initial_rows) + 1


def test_stream_fine_tune_uses_index_without_copying_it(spark, indexed, tmp_path):
    data, index_dir = indexed
    actual_df = streams.stream_fine_tune(
        spark, data.dir, tmp_path, index_dir=str(index_dir)
    )
    assert_same_rows(actual_df, collect_rows(streams.stream_fine_tune(spark, data.dir)))
    assert not list(tmp_path.glob("*_by_id"))


def test_custom_network_training_matches_with_and_without_index(
    spark, indexed, tmp_path
):
    train = partial(training.train_custom_network, spark, indexed[0].dir, epochs=1)
    assert_same_rows(train(index_dir=str(tmp_path)), collect_rows(train()))
    assert [path.name for path in tmp_path.iterdir()] == ["images-40x40x1"]


def test_index_update_resizes_only_new_images(spark, small, tmp_path, monkeypatch):
    original_write = buckets._Layer.write
    resized_counts = []

    def write_spy(layer, df):
        df.collect()
        (node,) = find_executed_nodes(df, "ArrowEvalPythonExec")
        resized_counts.append(node.metrics().apply("pythonNumRowsReceived").value())
        original_write(layer, df)

    monkeypatch.setattr(buckets._Layer, "write", write_spy)
    initial_data = copy_dataset_with(
        tmp_path / "early", small, images=small["images"][:100]
    )
    row_counts = []
    for data in (initial_data, small, small):
        index_df = open_normalised_index(
            spark, data.dir, (9, 7, 1), str(tmp_path / "index")
        ).rows
        expected = with_grayscale(resize(read_table(spark, data.dir, "images"), 9, 7))
        expected = collect_rows(expected.drop("split", "class_key"))
        assert_same_rows(index_df, expected)
        row_counts.append(len(expected))
    assert resized_counts == [row_counts[0], row_counts[1] - row_counts[0]]


def test_rejects_index_with_stored_pair_sets(spark, small):
    with pytest.raises(ValueError, match="no use for an index"):
        training.train_plain(spark, small.dir, stored_sets=True, index_dir="index")
