"""Test that a saved run resumes only with its original input data, regardless of row order."""

from dataclasses import replace
from functools import partial

import pytest
from pyspark.sql import functions as F

from tests.tables import copy_dataset_with
from twinsight.operators.digests import table_checksum
from twinsight.plans import streams, training
from twinsight.session import checkpoint, create_small_df
from twinsight.sources.tables import read_table

TRAINERS = [
    partial(training.train_plain, epochs=1),
    partial(training.train_regularized, epochs=1),
    partial(training.train_from_pair_sets, epochs=1),
    partial(training.train_custom_network, epochs=1),
    partial(training.resume_training, stops=[5]),
    partial(training.sweep_settings, epochs=1, learning_rates=[0.01]),
    partial(training.train_synchronous, epochs=1),
]


def test_checksum_depends_on_values_and_duplicates_but_not_order(spark):
    def checksum(*rows):
        return table_checksum(
            create_small_df(spark, rows, "a int, b int").repartition(len(rows) + 1)
        )

    row_a, row_b = (1, None), (None, 1)
    assert checksum(row_a, row_b, row_a) == checksum(row_b, row_a, row_a)
    distinct_tables = [
        (),
        (row_a,),
        (row_b,),
        (row_a, row_a),
        (row_b, row_b),
        (row_a, row_b),
    ]
    assert len({checksum(*rows) for rows in distinct_tables}) == len(distinct_tables)


@pytest.mark.parametrize("job", TRAINERS, ids=lambda job: job.func.__name__)
def test_resume_rejects_different_data_of_same_size(spark, small, tmp_path, job):
    def flip_labels(table):
        return [row | {"label": {0: 1, 1: 0}.get(row["label"])} for row in small[table]]

    inversion_table = bytes(range(256))[::-1]
    inverted_images = [
        r | {"pixels": (r["pixels"] or b"").translate(inversion_table)}
        for r in small["images"]
    ]
    overrides = [
        {"images": inverted_images},
        {"image_pairs": flip_labels("image_pairs")},
    ]
    overrides = overrides[TRAINERS.index(job) % 2] | {
        "pair_sets": flip_labels("pair_sets")
    }
    job(spark, small.dir, tmp_path)
    with pytest.raises(ValueError, match="began as .*train_pairs"):
        job(
            spark,
            copy_dataset_with(tmp_path / "data", small, **overrides).dir,
            tmp_path,
        )


@pytest.mark.parametrize("job", [training.train_synchronous, streams.stream_fine_tune])
def test_resume_rejects_different_initial_checkpoint(spark, small, tmp_path, job):
    job(spark, small.dir, tmp_path, epoch=1)
    with pytest.raises(ValueError, match="began as {'start'"):
        job(spark, small.dir, tmp_path, epoch=2)
