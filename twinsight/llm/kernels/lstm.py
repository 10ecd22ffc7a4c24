"""A bidirectional LSTM (Hochreiter and Schmidhuber, 1997) for sequence labelling.

A dense layer embeds each time step, and a logistic output layer takes that embedding and the hidden
states of both directions. Sequences are packed time-major, longest first, so no padding or
truncation is needed.
"""

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from twinsight.llm.kernels.arrays import expand_ranges, lengths_to_offsets

# Decay rates for Adam's first and second moments, and the norm at which gradients are clipped.
ADAM_BETAS = (0.9, 0.999)
MAX_GRADIENT_NORM = 1.0


class Labeller(NamedTuple):
    """Model weights. Gate weights have the direction as their first axis, and their columns are
    ordered as input gate, forget gate, output gate and cell candidate."""

    embedding: np.ndarray
    embedding_bias: np.ndarray
    from_input: np.ndarray
    from_state: np.ndarray
    gate_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def random(
        cls,
        n_features: int,
        embedding_dim: int,
        hidden_size: int,
        rng: np.random.Generator,
    ):
        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[-2] ** -0.5, shape)

        gate_bias = np.zeros((2, 1, 4 * hidden_size))
        gate_bias[..., hidden_size : 2 * hidden_size] = 1
        weights = (
            *(init_weights(n_features, embedding_dim), np.zeros(embedding_dim)),
            *(
                init_weights(2, embedding_dim, 4 * hidden_size),
                init_weights(2, hidden_size, 4 * hidden_size),
                gate_bias,
            ),
            *(init_weights(embedding_dim + 2 * hidden_size, 1)[:, 0], np.zeros(1)),
        )
        return cls(*(array.astype(np.float32) for array in weights))

    def logits(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the log odds of label 1 at each time step of the concatenated sequences."""
        return _ForwardPass(self, features, lengths).logits

    def loss_and_gradient(
        self, features: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> tuple[float, "Labeller"]:
        """Return the mean cross-entropy and its gradient, using backpropagation through time.

        NaN labels contribute zero to both.
        """
        forward = _ForwardPass(self, features, lengths)
        loss = np.nansum(
            np.logaddexp(0, forward.logits) - labels * forward.logits
        ) / len(labels)
        errors = np.nan_to_num(_sigmoid(forward.logits) - labels)
        return float(loss), forward.backward(errors / len(labels))


def train(
    model: Labeller,
    examples: Sequence[tuple[np.ndarray, np.ndarray]],
    rng: np.random.Generator,
    steps: int,
    batch_size: int = 32,
    learning_rate: float = 0.02,
    weight_decay: float = 0.02,
) -> Labeller:
    """Train on ``(features, labels)`` sequences with AdamW and linear learning rate decay to 0."""
    weights = [array.copy() for array in model]
    first_moments, second_moments = (
        [np.zeros_like(array) for array in model] for _ in ADAM_BETAS
    )
    for step in range(1, steps + 1):
        batch_indices = rng.integers(len(examples), size=batch_size)
        features, labels = zip(*(examples[i] for i in batch_indices), strict=True)
        batch = (
            np.vstack(features),
            np.array(list(map(len, labels))),
            np.concatenate(labels),
        )
        _, grads = Labeller(*weights).loss_and_gradient(*batch)
        grad_norm = sum(float(np.square(grad).sum()) for grad in grads) ** 0.5
        for weight, grad, m, v in zip(
            weights, grads, first_moments, second_moments, strict=True
        ):
            grad = grad / max(grad_norm / MAX_GRADIENT_NORM, 1)
            m += (1 - ADAM_BETAS[0]) * (grad - m)
            v += (1 - ADAM_BETAS[1]) * (grad * grad - v)
            denom = np.sqrt(v / (1 - ADAM_BETAS[1] ** step)) + 1e-8
            update = m / (1 - ADAM_BETAS[0] ** step) / denom + weight_decay * weight
            weight -= learning_rate * (1 - (step - 1) / steps) * update
    return Labeller(*weights)


class _ForwardPass:
    """A forward pass with activations cached for backprop. Arrays are [direction, row, unit]."""

    def __init__(self, model: Labeller, features: np.ndarray, lengths: np.ndarray):
        self.model, self.features = model, features
        self.reading, self.steps = _pack_sequences(lengths)
        self.embedded = np.maximum(features @ model.embedding + model.embedding_bias, 0)
        self.gates = self.embedded[self.reading] @ model.from_input + model.gate_bias

        hidden_size = model.from_state.shape[1]
        self.cells = np.zeros((2, len(features), hidden_size), self.gates.dtype)
        self.states = np.zeros_like(self.cells)
        for rows, prev_rows in self.steps:
            gates = self.gates[:, rows]
            if prev_rows:
                gates += self.states[:, prev_rows] @ model.from_state
            gates[..., : 3 * hidden_size] = _sigmoid(gates[..., : 3 * hidden_size])
            input_gate, forget_gate, output_gate, candidate = _split_gates(gates)
            np.tanh(candidate, out=candidate)
            cell = input_gate * candidate + (
                forget_gate * self.cells[:, prev_rows] if prev_rows else 0
            )
            self.cells[:, rows], self.states[:, rows] = cell, output_gate * np.tanh(
                cell
            )

        self.seen = np.hstack([self.embedded, *self._unpacked(self.states)])
        self.logits = self.seen @ model.output + model.output_bias

    def backward(self, d_logits: np.ndarray) -> Labeller:
        model = self.model
        embedding_dim = self.embedded.shape[1]
        d_concat = np.outer(d_logits.astype(self.seen.dtype), model.output)
        directions = zip(
            np.hsplit(d_concat[:, embedding_dim:], 2), self.reading, strict=True
        )
        d_states = np.stack([grad[order] for grad, order in directions])
        d_cells = np.zeros_like(self.cells)
        d_gates = np.zeros_like(self.gates)
        d_from_state = np.zeros_like(model.from_state)
        for rows, prev_rows in reversed(self.steps):
            input_gate, forget_gate, output_gate, candidate = _split_gates(
                self.gates[:, rows]
            )
            d_input_gate, d_forget_gate, d_output_gate, d_candidate = _split_gates(
                d_gates[:, rows]
            )
            tanh_cell = np.tanh(self.cells[:, rows])
            d_cell = d_cells[:, rows] + d_states[:, rows] * output_gate * (
                1 - tanh_cell * tanh_cell
            )
            d_input_gate[:] = d_cell * candidate * input_gate * (1 - input_gate)
            d_output_gate[:] = (
                d_states[:, rows] * tanh_cell * output_gate * (1 - output_gate)
            )
            d_candidate[:] = d_cell * input_gate * (1 - candidate * candidate)
            if prev_rows:
                d_forget_gate[:] = (
                    d_cell * self.cells[:, prev_rows] * forget_gate * (1 - forget_gate)
                )
                d_cells[:, prev_rows] = d_cell * forget_gate
                d_states[:, prev_rows] += d_gates[:, rows] @ model.from_state.mT
                d_from_state += self.states[:, prev_rows].mT @ d_gates[:, rows]

        d_embedded = d_concat[:, :embedding_dim] + self._unpacked(
            d_gates @ model.from_input.mT
        ).sum(axis=0)
        d_embedded *= self.embedded > 0
        return Labeller(
            embedding=self.features.T @ d_embedded,
            embedding_bias=d_embedded.sum(axis=0),
            from_input=self.embedded[self.reading].mT @ d_gates,
            from_state=d_from_state,
            gate_bias=d_gates.sum(axis=1, keepdims=True),
            output=d_logits @ self.seen,
            output_bias=d_logits.sum(keepdims=True),
        )

    def _unpacked(self, packed: np.ndarray) -> np.ndarray:
        unpacked = np.empty_like(packed)
        unpacked[[[0], [1]], self.reading] = packed
        return unpacked


def _pack_sequences(
    lengths: np.ndarray,
) -> tuple[np.ndarray, list[tuple[slice, slice | None]]]:
    """Return the input index of each packed row per direction, and for each time step the slice
    of its rows and the slice of the same sequences at the previous step."""
    length_order = np.argsort(-lengths, kind="stable")
    batch_sizes = np.searchsorted(
        -lengths[length_order], -np.arange(lengths.max(initial=0))
    )
    time_step, rank = expand_ranges(np.zeros(len(batch_sizes), np.int64), batch_sizes)
    offsets = lengths_to_offsets(lengths)
    seq_idx = length_order[rank]
    input_indices = np.stack(
        [offsets[seq_idx] + time_step, offsets[seq_idx + 1] - 1 - time_step]
    )

    steps, prev_start = [], None
    for start, end in pairwise(lengths_to_offsets(batch_sizes).tolist()):
        prev_rows = (
            None if prev_start is None else slice(prev_start, prev_start + end - start)
        )
        steps.append((slice(start, end), prev_rows))
        prev_start = start
    return input_indices, steps


def _split_gates(gates: np.ndarray) -> list[np.ndarray]:
    hidden_size = gates.shape[-1] // 4
    return [gates[..., i * hidden_size : (i + 1) * hidden_size] for i in range(4)]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.tanh(values * 0.5) * 0.5 + 0.5
