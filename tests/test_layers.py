"""Test that layers match direct convolution while processing images in small blocks."""

import tracemalloc
from concurrent.futures import ThreadPoolExecutor
from unittest.mock import Mock

import numpy as np
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from twinsight.kernels.architecture import (
    DEFAULT_ARCHITECTURE,
    Architecture,
    ConvLayerSpec,
)
from twinsight.kernels.network import Network, flatten, random_weights

GREY_ARCHITECTURE = Architecture(
    40, 40, 1, (ConvLayerSpec(6, 5, 3, 3), ConvLayerSpec(4, 4, 3, 2)), 48
)
ODD_SIZE_ARCHITECTURE = Architecture(
    25, 31, 3, (ConvLayerSpec(5, 7, 3, 2), ConvLayerSpec(2, 3, 2, 1)), 9
)
NO_POOLING_ARCHITECTURE = Architecture(6, 6, 4, (ConvLayerSpec(1, 6, 1, 1),), 3)
HALVING_POOL_ARCHITECTURE = Architecture(11, 7, 3, (ConvLayerSpec(3, 6),), 5)


def make_batch(
    architecture: Architecture, n_pairs: int, batch_norm: bool = False
) -> tuple:
    rng = np.random.default_rng(0)
    initial_weights = random_weights(rng, batch_norm, architecture)
    weights = {
        name: w + (w.ndim == 1) * rng.uniform(0, 0.2, w.shape)
        for name, w in initial_weights.items()
    }
    left, right = rng.integers(
        0, 256, (2, n_pairs, np.prod(architecture.input_shape)), np.uint8
    )
    return weights, left, right, rng.integers(0, 2, n_pairs)


def measure_peak_memory_mb(
    architecture: Architecture, batch_norm: bool = False
) -> float:
    """Return the peak memory, in MiB, used to compute gradients for 256 pairs.

    Runs in a new thread, which has no scratch buffers allocated yet.
    """
    weights, *batch = make_batch(architecture, 256, batch_norm)
    tracemalloc.start()
    try:
        with ThreadPoolExecutor(1) as executor:
            executor.submit(
                Network(weights, np.float32, architecture).gradients, *batch
            ).result()
        return tracemalloc.get_traced_memory()[1] / 2**20
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("n_images", [1, 37])
@pytest.mark.parametrize(
    "sizes",
    [
        DEFAULT_ARCHITECTURE,
        GREY_ARCHITECTURE,
        ODD_SIZE_ARCHITECTURE,
        NO_POOLING_ARCHITECTURE,
    ],
)
def test_pooled_feature_maps_match_direct_convolution(sizes, n_images):
    weights, pixels, *_ = make_batch(sizes, n_images)
    feature_maps = pixels.reshape(-1, *sizes.input_shape).transpose(1, 2, 3, 0) / 225
    for layer_number, layer in enumerate(sizes.layers, 1):
        conv_windows = sliding_window_view(
            feature_maps, (layer.kernel,) * 2, axis=(0, 1)
        )
        conv_output = np.einsum(
            "yxcbij,ocij->yxob",
            conv_windows,
            weights[f"conv{layer_number}_w"],
            optimize=True,
        )
        activations = (conv_output + weights[f"conv{layer_number}_b"][:, None]).clip(0)
        pool_windows = sliding_window_view(activations, (layer.pool,) * 2, axis=(0, 1))
        feature_maps = pool_windows[:: layer.stride, :: layer.stride].mean(axis=(4, 5))
        actual = Network(weights, architecture=sizes).pooled(layer_number, pixels)
        assert np.allclose(actual, feature_maps, rtol=0, atol=1e-12)


@pytest.mark.parametrize(
    "sizes",
    [
        DEFAULT_ARCHITECTURE,
        GREY_ARCHITECTURE,
        ODD_SIZE_ARCHITECTURE,
        NO_POOLING_ARCHITECTURE,
    ],
)
def test_multi_block_gradient_equals_sum_of_per_pair_gradients(sizes):
    weights, *batch = make_batch(sizes, 21)
    network = Network(weights, architecture=sizes)
    per_pair_results = (
        network.gradients(*(array[[i]] for array in batch)) for i in range(21)
    )
    expected = sum(flatten(result.gradients, weights) for result in per_pair_results)
    assert np.allclose(
        flatten(network.gradients(*batch).gradients, weights), expected, 0, 1e-12
    )


@pytest.mark.parametrize("batch_norm", [False, True])
@pytest.mark.parametrize(
    "sizes", [DEFAULT_ARCHITECTURE, HALVING_POOL_ARCHITECTURE, ODD_SIZE_ARCHITECTURE]
)
def test_fourier_gradients_match_band_matrix_gradients(sizes, batch_norm, monkeypatch):
    def compute_gradient(n_pairs):
        weights, *batch = make_batch(sizes, n_pairs, batch_norm)
        gradients = Network(weights, architecture=sizes).gradients(*batch).gradients
        return flatten(gradients, gradients)

    # A new thread has no scratch buffers yet, so the second batch forces those of the first to grow.
    batch_sizes = [2, 21, 2]
    with ThreadPoolExecutor(1) as executor:
        actual = list(executor.map(compute_gradient, batch_sizes))
    monkeypatch.setattr("twinsight.kernels.network.MIN_FOURIER_WEIGHTS", np.inf)
    assert np.allclose(
        actual, list(map(compute_gradient, batch_sizes)), rtol=0, atol=1e-11
    )


def test_scaling_and_2x2_pooling_add_no_matmul_cost(monkeypatch):
    architecture = Architecture(layers=DEFAULT_ARCHITECTURE.layers[:1])
    weights, pixels, *_ = make_batch(architecture, 32)
    monkeypatch.setattr(np, "matmul", matmul := Mock(wraps=np.matmul))
    Network(weights, np.float32, architecture).pooled(1, pixels)
    multiply_adds = sum(
        call.args[0].shape[-1] * call.kwargs["out"].size
        for call in matmul.call_args_list
    )
    dft_ops = 32 * 32 * 128
    filter_ops = 16 * 24 * 16 * 72
    inverse_dft_ops = 24 * 32 * 192
    assert 0 < multiply_adds <= len(pixels) * (dft_ops + filter_ops + inverse_dft_ops)


def test_large_filters_do_not_materialize_unpooled_maps_for_full_batch():
    assert measure_peak_memory_mb(DEFAULT_ARCHITECTURE) < 40


def test_small_filters_do_not_materialize_unpooled_maps_for_full_batch():
    assert measure_peak_memory_mb(GREY_ARCHITECTURE) < 40


def test_batch_norm_does_not_copy_feature_maps():
    assert (
        measure_peak_memory_mb(DEFAULT_ARCHITECTURE, batch_norm=True)
        < measure_peak_memory_mb(DEFAULT_ARCHITECTURE) + 1
    )
