"""Test network numerics, model checkpoints and sharded training."""

from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr
from twinsight.kernels.architecture import (
    DEFAULT_ARCHITECTURE,
    Architecture,
    ConvLayerSpec,
)
from twinsight.kernels.network import Network, flatten, random_weights
from twinsight.operators.samples import build_valid_samples
from twinsight.session import checkpoint
from twinsight.sources.tables import read_table
from twinsight.sources.weights import load_model
from twinsight.training import shards, sums
from twinsight.training.shards import round_count, shard_count, compute_task_count

NON_SQUARE_ARCHITECTURE = Architecture(
    23,
    30,
    1,
    (ConvLayerSpec(3, 4, 3, 2), ConvLayerSpec(2, 2, 2, 3), ConvLayerSpec(4, 2, 1, 1)),
    7,
)


@pytest.fixture(scope="module")
def samples(spark, small):
    pairs_df, images_df = (
        read_table(spark, small.dir, name) for name in ("image_pairs", "images")
    )
    return checkpoint(build_valid_samples(pairs_df, images_df))


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(shards, "BLOCK_ROWS", 7)
    monkeypatch.setattr(sums, "FAN_IN", 2)


@pytest.mark.parametrize("batch_norm", [False, True])
@pytest.mark.parametrize("sizes", [DEFAULT_ARCHITECTURE, NON_SQUARE_ARCHITECTURE])
def test_gradients_match_finite_differences(batch_norm, sizes):
    rng = np.random.default_rng(1)
    make_network = partial(Network, architecture=sizes)
    initial_weights = random_weights(rng, batch_norm, sizes)
    weights = {
        name: w + (w.ndim == 1) * rng.uniform(0, 0.2, w.shape)
        for name, w in initial_weights.items()
    }
    left, right = rng.integers(0, 256, (2, 5, np.prod(sizes.input_shape)), np.uint8)
    batch = (
        left,
        right,
        np.array([0, 1, 1, 0, 1]),
        2.0 * rng.integers(0, 2, (10, sizes.encoding)),
    )
    _, gradients, statistics, _ = make_network(weights).gradients(*batch)
    assert gradients.keys() | statistics.keys() == weights.keys()
    for name, gradient in gradients.items():
        perturbation = 1e-6 * rng.normal(size=gradient.shape)
        weights_plus, weights_minus = (
            weights | {name: weights[name] + step}
            for step in (perturbation, -perturbation)
        )
        loss_diff = (
            make_network(weights_plus).gradients(*batch)[0]
            - make_network(weights_minus).gradients(*batch)[0]
        )
        assert loss_diff / 2 == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3, abs=1e-14
        ), name


def test_shard_and_task_counts_scale_with_pair_count():
    pair_counts = [0, 1200, 12_000, 10**6, 10**9, 10**12]
    shard_counts = list(map(shard_count, pair_counts))
    assert shard_counts == [1, 2, 16, 1303, 1_302_084, 1_302_083_334]
    task_counts = [
        compute_task_count(n_rows, n_shards, cores=8)
        for n_rows, n_shards in zip(pair_counts, shard_counts)
    ]
    assert task_counts == [1, 2, 8, 62, 61_036, 61_035_157]
    assert compute_task_count(115_000, shard_count(115_000), cores=1000) == 150


def test_round_count_and_shards_per_round_scale_with_pair_count():
    shard_counts = [shard_count(10**power) for power in (4, 6, 8, 10)]
    assert list(map(round_count, shard_counts)) == [1, 9, 90, 902]
    with pytest.raises(ValueError, match="exchanges"):
        round_count(100, 0)


@pytest.mark.parametrize(
    "sizes", [{"height": 19}, {"layers": (ConvLayerSpec(0, 3),)}, {"layers": ()}]
)
def test_rejects_invalid_architecture(sizes):
    with pytest.raises(ValueError):
        Architecture(**sizes)


@pytest.mark.parametrize(
    ("column", "spoiled"),
    [
        ("name", "replace(name, 'bn2_var', 'extra')"),
        ("shape", "reverse(shape)"),
        ("data", "slice(data, 2, 9999)"),
        ("data", "transform(data, x -> double('NaN'))"),
        ("epoch", "epoch + 10"),
    ],
)
def test_rejects_invalid_checkpoint(spark, small, column, spoiled):
    weights_df = read_table(spark, small.dir, "model_weights").withColumn(
        column, expr(spoiled)
    )
    with pytest.raises(ValueError, match="checkpoint"):
        load_model(weights_df, "reg-base", 4)
