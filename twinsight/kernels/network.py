"""Siamese network encodings, scores, losses and gradients for one batch of images.

Each image passes through layers of convolution, ReLU, average pooling and, if the weights include
it, batch normalisation; a dense sigmoid layer then produces its encoding. The head maps the
element-wise absolute difference of two encodings to two sigmoid scores, "different" and "same".
"""

from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np

from twinsight.kernels.architecture import DEFAULT_ARCHITECTURE, Architecture
from twinsight.kernels.convolution import (
    BandedConvolution,
    BufferPool,
    FourierConvolution,
    to_input_maps,
)

Weights = dict[str, np.ndarray]
LossFunction = Callable[[np.ndarray, np.ndarray], tuple[float, np.ndarray]]

IMAGE_SIZE = DEFAULT_ARCHITECTURE.height
IMAGE_CHANNELS = DEFAULT_ARCHITECTURE.channels
ENCODING_SIZE = DEFAULT_ARCHITECTURE.encoding

# The network's numeric constants. Stored models expect samples divided by 225, not 255.
SAMPLE_DIVISOR = 225.0
BATCH_NORM_EPSILON = 1e-3
SCORE_FLOOR = 1e-7

# Number of images encoded at a time, chosen so that the pooled feature maps fit in the CPU cache.
BLOCK_IMAGES = 64

# Minimum weights per row of a first-layer filter for Fourier convolution to be the faster method.
MIN_FOURIER_WEIGHTS = 16

# Scratch buffers can be reused across tasks because a network never returns views into them.
_BUFFER_POOL = BufferPool()


class StepResult(NamedTuple):
    """A mini-batch's summed loss, gradients, batch normalisation statistics and scores."""

    loss: float
    gradients: Weights
    statistics: Weights
    scores: np.ndarray


def random_weights(
    rng: np.random.Generator,
    batch_norm: bool,
    architecture: Architecture = DEFAULT_ARCHITECTURE,
) -> Weights:
    """Initialise Glorot-uniform weights, zero biases and identity batch normalisation."""
    weights = {}
    for name, shape in architecture.shapes(batch_norm).items():
        if name.endswith("_w"):
            limit = np.sqrt(6 / ((shape[0] + shape[1]) * np.prod(shape[2:])))
            weights[name] = rng.uniform(-limit, limit, shape)
        else:
            weights[name] = np.full(shape, float(name.endswith(("_gamma", "_var"))))
    return weights


def flatten(tensors: Weights, names: Iterable[str]) -> np.ndarray:
    """Concatenate the named tensors into a single vector."""
    return np.concatenate([tensors[name].ravel() for name in names])


def unflatten(vector: np.ndarray, template: Weights) -> Weights:
    """Split ``vector`` into views with the names and shapes of ``template``."""
    parts = np.split(
        vector, np.cumsum([tensor.size for tensor in template.values()])[:-1]
    )
    return {
        name: part.reshape(template[name].shape) for name, part in zip(template, parts)
    }


def sigmoid(values: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-values))


def head_scores(weights: Weights, differences: np.ndarray) -> np.ndarray:
    """Compute ``[pair, 2]`` scores from ``[pair, value]`` absolute differences."""
    return sigmoid(differences @ weights["head_w"].T + weights["head_b"])


def softmax_loss(scores: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the summed softmax cross-entropy and its gradient with respect to the scores."""
    one_hot = labels[:, None] == (0, 1)
    probs = np.exp(scores)
    probs /= probs.sum(axis=1, keepdims=True)
    return float(-np.log(probs[one_hot]).sum()), probs - one_hot


def sparse_loss(scores: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the summed cross-entropy of the scores normalised to sum to 1, and its gradient."""
    one_hot = labels[:, None] == (0, 1)
    clipped = np.maximum(scores, SCORE_FLOOR)
    totals = clipped.sum(axis=1, keepdims=True)
    grad = (1 / totals - one_hot / clipped) * (scores >= SCORE_FLOOR)
    return float(-np.log((clipped / totals)[one_hot]).sum()), grad


def has_batch_norm(weights: Weights) -> bool:
    return "bn1_gamma" in weights


def get_loss_function(weights: Weights) -> LossFunction:
    """Return the training loss function, which depends on whether batch normalisation is used."""
    return softmax_loss if has_batch_norm(weights) else sparse_loss


def compute_loss_and_correct(
    weights: Weights, scores: np.ndarray, labels: np.ndarray
) -> tuple[float, int]:
    """Return the summed loss and the number of correct predictions for scored pairs."""
    is_correct = (scores[:, 1] > scores[:, 0]) == labels
    return get_loss_function(weights)(scores, labels)[0], int(is_correct.sum())


def head_gradients(
    weights: Weights, differences: np.ndarray, labels: np.ndarray, loss_fn: LossFunction
) -> tuple[float, Weights, np.ndarray]:
    """Return the summed loss and its gradients with respect to the head's weights and logits."""
    scores = head_scores(weights, differences)
    loss, grad = loss_fn(scores, labels)
    grad *= scores * (1 - scores)
    return loss, {"head_w": grad.T @ differences, "head_b": grad.sum(axis=0)}, grad


class Network:
    """Runs forward and backward passes over ``[image, sample]`` batches of bytes."""

    def __init__(
        self,
        weights: Weights,
        dtype=np.float64,
        architecture: Architecture = DEFAULT_ARCHITECTURE,
    ):
        self.dtype = dtype
        self.architecture = architecture
        self.layers = dict(enumerate(architecture.layers, 1))
        self._map_sizes = architecture.map_sizes()
        self.load(weights)

    def load(self, weights: Weights) -> "Network":
        """Load new weights of the same shapes."""
        self.weights = {
            name: tensor.astype(self.dtype) for name, tensor in weights.items()
        }
        self.batch_norm, self.loss = has_batch_norm(weights), get_loss_function(weights)
        self.convolutions = {layer: self._convolution(layer) for layer in self.layers}
        return self

    def encode(self, pixels: np.ndarray) -> np.ndarray:
        """Compute ``[image, value]`` encodings with stored batch norm statistics and no dropout."""
        encodings = np.empty((len(pixels), self.architecture.encoding))
        last_layer = len(self.layers)
        for start in range(0, len(pixels), BLOCK_IMAGES):
            maps = self._normalise(
                last_layer,
                self.pooled(last_layer, pixels[start : start + BLOCK_IMAGES]),
            )
            encodings[start : start + BLOCK_IMAGES] = self._dense(maps)[1]
        return encodings

    def score(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute ``[pair, 2]`` scores for two aligned batches of images."""
        return head_scores(self.weights, np.abs(self.encode(left) - self.encode(right)))

    def pooled(self, layer: int, pixels: np.ndarray) -> np.ndarray:
        """Return a layer's ``[row, column, channel, image]`` feature maps before normalisation."""
        if layer == 1:
            return self._forward(layer, pixels.T)[0]
        return self._forward(
            layer, self._normalise(layer - 1, self.pooled(layer - 1, pixels))
        )[0]

    def moments(self, layer: int, pixels: np.ndarray) -> np.ndarray:
        """Return the per-channel count, sum and sum of squares of a layer's batch norm inputs."""
        sums = 0
        for start in range(0, len(pixels), BLOCK_IMAGES):
            maps = self.pooled(layer, pixels[start : start + BLOCK_IMAGES])
            sums += np.array([(maps**power).sum(axis=(0, 1, 3)) for power in range(3)])
        return sums

    def gradients(
        self, left, right, labels, dropout_mask=1.0, global_stats=None
    ) -> StepResult:
        """Run the forward and backward passes on a mini-batch.

        If the pairs are only part of a batch, ``global_stats`` supplies the full batch's
        normalisation statistics: each mean and variance, and the gamma and beta gradients
        averaged over the normalised values.
        """
        return self.step(
            np.concatenate([left, right]), None, labels, dropout_mask, global_stats
        )

    def step(
        self, images, image_idx, labels, dropout_mask=1.0, global_stats=None
    ) -> StepResult:
        """Like ``gradients``, but takes all the left images followed by all the right images.

        If given, ``image_idx`` selects that sequence from ``images``. An image referenced more
        than once passes through the layers only once, with its gradients summed.
        """
        if self.batch_norm and image_idx is not None:
            raise ValueError(
                "batch normalisation has to see an image once for each of its places"
            )
        maps = images.T
        saved = {}
        statistics = dict(global_stats or {})
        for layer in self.layers:
            pooled, caches = self._forward(layer, maps, keep=True)
            saved[layer], maps = (caches, pooled), pooled
            if self.batch_norm:
                maps = self._normalise_batch(layer, pooled, statistics)
        features, encodings = self._dense(maps)
        pair_encodings = encodings if image_idx is None else encodings[image_idx]
        diffs = np.subtract(*np.split(pair_encodings * dropout_mask, 2))
        loss, gradients, grad = head_gradients(
            self.weights, np.abs(diffs), labels, self.loss
        )

        grad = grad @ self.weights["head_w"] * np.sign(diffs)
        grad = (
            np.concatenate([grad, -grad])
            * dropout_mask
            * pair_encodings
            * (1 - pair_encodings)
        )
        if image_idx is not None:
            grad = (image_idx == np.arange(len(images))[:, None]) @ grad
        gradients.update(dense_w=grad.T @ features, dense_b=grad.sum(axis=0))
        grad = (self.weights["dense_w"].T @ grad.T).reshape(
            maps.transpose(2, 0, 1, 3).shape
        )
        grad = grad.transpose(1, 2, 0, 3)
        for layer in reversed(self.layers):
            caches, pooled = saved[layer]
            if self.batch_norm:
                grad = self._normalisation_slopes(
                    layer, grad, pooled, statistics, gradients
                )
            grad = self._backward(layer, caches, grad, gradients)
        return StepResult(
            loss, gradients, statistics, head_scores(self.weights, np.abs(diffs))
        )

    def _convolution(self, layer):
        filters = self.weights[f"conv{layer}_w"]
        bias = self.weights[f"conv{layer}_b"]
        use_fourier = layer == 1 and filters[0, :, 0].size >= MIN_FOURIER_WEIGHTS
        convolution_cls = FourierConvolution if use_fourier else BandedConvolution
        return convolution_cls(
            filters, bias, self.layers[layer], self._map_sizes[layer - 1]
        )

    def _forward(self, layer, inputs, keep=False):
        """Return the pooled maps and per-block caches. Layer 1 takes ``[sample, image]`` bytes."""
        convolution, caches = self.convolutions[layer], []
        pooled = self._maps(layer, inputs.shape[-1], "pooled" if keep else None)
        for block_idx, block in enumerate(convolution.blocks(inputs.shape[-1])):
            maps = inputs[..., block]
            buffer_name = f"{layer} {block_idx}" if keep else None
            if layer == 1:
                maps = to_input_maps(
                    maps.T, self.architecture.input_shape, SAMPLE_DIVISOR, self.dtype
                )
            caches.append(convolution.forward(maps, pooled[..., block], buffer_name))
        return pooled, caches

    def _backward(self, layer, caches, grad, gradients):
        """Store the layer's weight gradients and return its input gradient (None for layer 1)."""
        convolution, total = self.convolutions[layer], 0
        input_grad = (
            self._maps(layer - 1, grad.shape[3], "passed on") if layer > 1 else None
        )
        for block, cache in zip(convolution.blocks(grad.shape[3]), caches):
            term, output_grad = convolution.backward(cache, grad[..., block])
            total += term
            if layer > 1:
                convolution.input_gradient(output_grad, input_grad[..., block])
        filter_grad, bias_grad = convolution.gradients(total)
        gradients[f"conv{layer}_b"], gradients[f"conv{layer}_w"] = (
            bias_grad,
            filter_grad,
        )
        return input_grad

    def _maps(self, layer, n_images, buffer_name=None):
        """Allocate an array for a layer's pooled maps, reusing the named buffer if given."""
        shape = *self._map_sizes[layer], self.layers[layer].filters, n_images
        if buffer_name is None:
            return np.empty(shape, self.dtype)
        return _BUFFER_POOL.empty(f"{buffer_name} {layer}", (1, *shape), self.dtype)[0]

    def _normalise(self, layer, maps):
        """Apply batch normalisation in place, using the stored statistics."""
        if self.batch_norm:
            mean = self.weights[f"bn{layer}_mean"]
            variance = self.weights[f"bn{layer}_var"]
            scale = self.weights[f"bn{layer}_gamma"] / np.sqrt(
                variance + BATCH_NORM_EPSILON
            )
            maps *= _broadcast_channels(scale, maps)
            maps += _broadcast_channels(
                self.weights[f"bn{layer}_beta"] - scale * mean, maps
            )
        return maps

    def _normalise_batch(self, layer, pooled, statistics):
        """Normalise a batch, filling in missing ``statistics`` and centring ``pooled`` in place."""
        mean_key = f"bn{layer}_mean"
        var_key = f"bn{layer}_var"
        count = pooled[:, :, 0].size
        pooled -= _broadcast_channels(
            statistics.setdefault(mean_key, _channel_sum(pooled) / count), pooled
        )
        statistics.setdefault(var_key, _channel_dot(pooled, pooled) / count)
        scale = self.weights[f"bn{layer}_gamma"] / np.sqrt(
            statistics[var_key] + BATCH_NORM_EPSILON
        )
        maps = self._maps(layer, pooled.shape[3], "passed on")
        np.multiply(pooled, _broadcast_channels(scale, maps), out=maps)
        maps += _broadcast_channels(self.weights[f"bn{layer}_beta"], maps)
        return maps

    def _normalisation_slopes(self, layer, grad, centred, statistics, gradients):
        """Backpropagate through batch normalisation, overwriting both ``grad`` and ``centred``."""
        std = np.sqrt(statistics[f"bn{layer}_var"] + BATCH_NORM_EPSILON)
        gamma_grad = gradients[f"bn{layer}_gamma"] = _channel_dot(grad, centred) / std
        beta_grad = gradients[f"bn{layer}_beta"] = _channel_sum(grad)
        count = grad.size // len(beta_grad)
        centred *= _broadcast_channels(
            statistics.get(f"bn{layer}_gamma", gamma_grad / count) / std, grad
        )
        grad -= centred
        grad -= _broadcast_channels(
            statistics.get(f"bn{layer}_beta", beta_grad / count), grad
        )
        grad *= _broadcast_channels(self.weights[f"bn{layer}_gamma"] / std, grad)
        return grad

    def _dense(self, maps):
        features = maps.transpose(3, 2, 0, 1).reshape(maps.shape[3], -1)
        return features, sigmoid(
            features @ self.weights["dense_w"].T + self.weights["dense_b"]
        )


def _broadcast_channels(values, maps):
    """Expand per-channel values to a full row of ``maps``, which NumPy broadcasts much faster."""
    row = np.empty(maps.shape[1:], maps.dtype)
    row[...] = values.repeat(maps.shape[3]).reshape(maps.shape[2:])
    return row


def _channel_sum(maps):
    return maps.sum(axis=0).sum(axis=0).sum(axis=1)


def _channel_dot(left, right):
    return np.einsum("rcki,rcki->ki", left, right).sum(axis=1)
