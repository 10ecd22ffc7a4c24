"""Test that training jobs avoid redundant work."""

from unittest.mock import Mock

import numpy as np
import pytest

from tests.tables import assert_same_rows, collect_rows
from twinsight.kernels.network import flatten, random_weights
from twinsight.plans import training
from twinsight.plans.models import publish_weights
from twinsight.session import SHUFFLE_PARTITIONS_KEY, create_small_df, get_task_slots
from twinsight.sources.tables import SCHEMAS
from twinsight.training.shards import compute_wave_aligned_task_count

PIXELS = np.random.default_rng(0).integers(0, 256, (9, 4096), np.uint8)
LEFT, RIGHT, LABELS = np.arange(150) % [[4], [9], [2]]
WEIGHTS = random_weights(np.random.default_rng(2), batch_norm=False)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    dataset_dir = tmp_path_factory.mktemp("few_images")
    pairs = np.transpose([LEFT, RIGHT, LABELS])
    tables = {
        "images": [
            (n, "train", "0", 32, 32, 4, pixels.tobytes())
            for n, pixels in enumerate(PIXELS)
        ],
        "image_pairs": [(n, "train", *pair) for n, pair in enumerate(pairs.tolist())],
    }
    for name, rows in tables.items():
        create_small_df(spark, rows, SCHEMAS[name]).write.parquet(
            f"{dataset_dir}/{name}.parquet"
        )
    publish_weights(WEIGHTS, str(dataset_dir), "plain-base", 1)
    return str(dataset_dir)


def test_extra_shuffle_partitions_add_no_tasks_or_score_files_per_round(
    spark, data_dir, tmp_path
):
    def run_training(name):
        options = {"epochs": 1, "local_pairs": 1, "exchanges": 2}
        return collect_rows(
            training.train_with_score_log(spark, data_dir, tmp_path / name, **options)
        )

    cores = spark.sparkContext.defaultParallelism
    original_partitions = spark.conf.get(SHUFFLE_PARTITIONS_KEY)
    spark.conf.set(SHUFFLE_PARTITIONS_KEY, 4 * cores)
    try:
        rows = run_training("wide")
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS_KEY, original_partitions)
    assert 2 <= len(list(tmp_path.glob("wide/attempts/*/scores/train-*"))) <= 2 * cores
    assert len(rows) == len(LABELS)
    assert_same_rows(rows, run_training("usual"))


def test_task_count_is_aligned_to_full_waves():
    round_sizes = [(1200, 2), (128_000, 167), (300_000, 391), (10**6, 1303)]
    assert [
        compute_wave_aligned_task_count(*sizes, cores=12) for sizes in round_sizes
    ] == [2, 12, 24, 72]


@pytest.mark.parametrize(("grows", "slots"), [("false", 12), ("true", 200)])
def test_task_slots_exceed_current_cores_only_with_dynamic_allocation(grows, slots):
    conf = {"spark.dynamicAllocation.enabled": grows, SHUFFLE_PARTITIONS_KEY: "200"}
    context = Mock(master="yarn", defaultParallelism=12)
    assert get_task_slots(Mock(conf=conf, sparkContext=context)) == slots
