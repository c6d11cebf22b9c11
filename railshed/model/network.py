"""NumPy implementation of the small dense network and Adam optimiser that each task runs on its shard.

Each hidden layer applies a linear transform, batch normalisation, ReLU and, during training, dropout. A final
linear layer outputs the logit of label 1.

Rows may use a sparse encoding. When ``positions`` is given, a row's last value is the input at that
index, such as its one-hot agency flag, and all other inputs after its leading dense values are 0.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise

import numpy as np

# Standard defaults for batch normalisation (Ioffe and Szegedy) and Adam (Kingma and Ba).
NORM_EPSILON = 1e-5
NORM_MOMENTUM = 0.1
ADAM_BETAS = (0.9, 0.999)
ADAM_EPSILON = 1e-8

# Up to this many inputs, a dense matrix multiplication is faster than a per-row one-hot weight lookup.
MAX_DENSE_INPUTS = 64

# Rows per chunk, chosen so that their hidden activations fit in the CPU cache.
CACHED_ROWS = 1024

Positions = np.ndarray | None


@contextmanager
def unbuffered(rows: int) -> Iterator[None]:
    """Limit NumPy's ufunc buffer to about ``rows`` elements, avoiding copies that cost more than the arithmetic."""
    with np.errstate():
        np.setbufsize(max(16, min(rows, CACHED_ROWS) // 16 * 16))
        yield


def soft_clip(features: np.ndarray, limit: float | None) -> np.ndarray:
    """Soft-clip features to +/- ``limit`` using tanh, or return them unchanged if ``limit`` is None."""
    return features if limit is None else limit * np.tanh(features / limit)


def _deterministic_matmul(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Multiply matrices with ``einsum``, which, unlike BLAS, gives a row bit-identical results in any batch."""
    return np.einsum("ri,iu->ru", values, weights)


def _weighted_sums(
    values: np.ndarray, positions: Positions, weights: np.ndarray, matmul: Callable
) -> np.ndarray:
    if positions is None:
        return matmul(values, weights)
    return (
        matmul(values[:, :-1], weights[: values.shape[1] - 1])
        + values[:, -1:] * weights[positions]
    )


def densify_inputs(
    values: np.ndarray, positions: Positions, num_inputs: int
) -> tuple[np.ndarray, Positions]:
    """Convert a sparse batch to a dense matrix with no positions, unless it has over ``MAX_DENSE_INPUTS`` inputs."""
    if positions is None or num_inputs > MAX_DENSE_INPUTS:
        return values, positions
    dense = np.zeros((len(values), num_inputs))
    dense[:, : values.shape[1] - 1] = values[:, :-1]
    dense[np.arange(len(values)), positions] = values[:, -1]
    return dense, None


def _accumulate_one_hot_gradient(
    out: np.ndarray, values: np.ndarray, positions: np.ndarray, delta: np.ndarray
) -> None:
    out[: values.shape[1] - 1] = values[:, :-1].T @ delta
    out[values.shape[1] - 1 :] = 0
    flat_indices = positions[:, None] * delta.shape[1] + np.arange(delta.shape[1])
    np.add.at(
        out.reshape(-1), flat_indices.reshape(-1), (values[:, -1:] * delta).reshape(-1)
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def cross_entropy(logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the per-row binary cross-entropy, which stays finite even if a probability would round to 0 or 1."""
    return np.logaddexp(0, np.where(labels == 1, -logits, logits))


class Network:
    """A dense network whose weights, optimiser moments and batch norm statistics are views of one ``state`` vector.

    Replicas trained by different tasks can therefore be averaged as plain vectors. Each layer is stored as
    one matrix: a row of weights per input, then one row each for the scales, shifts, running means and
    running variances. The shift also serves as the bias.

    If ``input_limit`` is set, inputs are soft-clipped to it so that a single outlier cannot dominate
    the batch statistics.
    """

    def __init__(
        self,
        widths: Sequence[int],
        state: np.ndarray | None = None,
        input_limit: float | None = None,
    ) -> None:
        self.widths = tuple(widths)
        self.input_limit = input_limit
        self._shapes = [(inputs + 4, units) for inputs, units in pairwise((*widths, 1))]
        size = sum(rows * units for rows, units in self._shapes)
        self.state = (
            np.zeros(3 * size + 1)
            if state is None
            else np.array(state, dtype=np.float64)
        )
        self.parameters, self._momentum, self._velocity = self.state[:-1].reshape(
            3, size
        )
        self._layers = self._as_layers(self.parameters)
        self._slopes = np.zeros(size)
        self._slope_layers = self._as_layers(self._slopes)

    @classmethod
    def initial(
        cls,
        widths: Sequence[int],
        rng: np.random.Generator,
        input_limit: float | None = None,
    ) -> Network:
        """Create a randomly initialised network. ``widths`` is the input size followed by each hidden layer's size."""
        network = cls(widths, input_limit=input_limit)
        for weights, scale, _, _, variance in network._layers:
            weights[:] = rng.uniform(-1, 1, weights.shape) / np.sqrt(len(weights))
            scale[:] = variance[:] = 1
        return network

    def __reduce__(self) -> tuple:
        return Network, (self.widths, self.state, self.input_limit)

    def with_state(self, state: np.ndarray) -> Network:
        """Return a network with the same architecture and a copy of ``state``."""
        return Network(self.widths, state, self.input_limit)

    def _as_layers(self, vector: np.ndarray) -> list[tuple[np.ndarray, ...]]:
        layers, start = [], 0
        for rows, units in self._shapes:
            layer = vector[start : start + rows * units].reshape(rows, units)
            layers.append((layer[:-4], layer[-4], layer[-3], layer[-2], layer[-1]))
            start += rows * units
        return layers

    def logits(self, features: np.ndarray, positions: Positions = None) -> np.ndarray:
        """Compute logits in chunks. A row's result does not depend on how rows are batched."""
        logits = np.empty(len(features))
        for start in range(0, len(features), CACHED_ROWS):
            chunk = slice(start, start + CACHED_ROWS)
            chunk_positions = None if positions is None else positions[chunk]
            logits[chunk] = self._forward(
                soft_clip(features[chunk], self.input_limit), chunk_positions
            )
        return logits

    def losses(
        self, features: np.ndarray, labels: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Compute the per-row cross-entropy in chunks. Floating-point rounding may depend on how rows are batched."""
        # The statistics are fixed at inference, so batch norm can be folded into the weights and a bias.
        folded_layers = []
        for weights, scale, shift, mean, variance in self._layers[:-1]:
            gain = scale / np.sqrt(variance + NORM_EPSILON)
            biases = np.tile(shift - mean * gain, (CACHED_ROWS, 1))
            folded_layers.append((weights * gain, biases, np.zeros_like(biases)))
        output_weights, _, output_bias, _, _ = self._layers[-1]
        losses = np.empty(len(labels))
        for start in range(0, len(labels), CACHED_ROWS):
            chunk = slice(start, start + CACHED_ROWS)
            values, indices = densify_inputs(
                soft_clip(features[chunk], self.input_limit),
                positions[chunk],
                self.widths[0],
            )
            for weights, biases, zeros in folded_layers:
                values = _weighted_sums(values, indices, weights, np.matmul)
                indices = None
                values += biases[: len(values)]
                np.maximum(values, zeros[: len(values)], out=values)
            losses[chunk] = cross_entropy(
                values.dot(output_weights[:, 0]) + output_bias, labels[chunk]
            )
        return losses

    def _forward(self, values: np.ndarray, positions: Positions) -> np.ndarray:
        for layer_idx, (weights, scale, shift, mean, variance) in enumerate(
            self._layers[:-1]
        ):
            values = _weighted_sums(
                values, None if layer_idx else positions, weights, _deterministic_matmul
            )
            values -= mean
            values *= scale / np.sqrt(variance + NORM_EPSILON)
            values += shift
            np.maximum(values, 0, out=values)
        weights, _, bias, _, _ = self._layers[-1]
        return (values * weights[:, 0]).sum(axis=1) + bias

    def gradient(
        self,
        features: np.ndarray,
        labels: np.ndarray,
        dropout: float,
        rng: np.random.Generator,
        positions: Positions = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a batch's logits and the gradient of its mean loss, and update the running statistics."""
        batch_size = len(labels)
        row_weights = np.full(len(labels), 1 / len(labels))
        forward_cache = []
        features, positions = densify_inputs(
            soft_clip(features, self.input_limit), positions, self.widths[0]
        )
        # Per-unit factors, such as the inverted dropout scale, are folded into the weights instead of applied per row.
        dropout_scale = 1 / (1 - dropout)
        # Activations are stored as (units, rows) so that batch norm operates on contiguous memory.
        values = features.T
        for weights, scale, shift, running_mean, running_variance in self._layers[:-1]:
            if forward_cache or positions is None:
                centred = weights.T.dot(values)
            else:
                centred = _weighted_sums(
                    features, positions, weights, np.matmul
                ).T.copy()
            mean = centred.dot(row_weights)
            centred -= mean[:, None]
            variance = np.vecdot(centred, centred) / batch_size
            running_mean += NORM_MOMENTUM * (mean - running_mean)
            running_variance += NORM_MOMENTUM * (
                variance * (batch_size / max(batch_size - 1, 1)) - running_variance
            )
            variance += NORM_EPSILON
            scaled_inv_std = dropout_scale / np.sqrt(variance)
            gain = scale * scaled_inv_std
            activations = centred * gain[:, None]
            activations += (dropout_scale * shift)[:, None]
            mask = (rng.random(activations.shape[::-1]) >= dropout).T.copy()
            mask &= activations > 0.0
            mask = mask.astype(np.float64)
            forward_cache.append(
                (values, centred, variance, scaled_inv_std, gain, mask)
            )
            values = np.multiply(activations, mask, out=activations)
        weights, _, bias, _, _ = self._layers[-1]
        logits = weights[:, 0].dot(values) + bias

        *hidden_gradients, (d_weights, _, d_bias, _, _) = self._slope_layers
        # The tanh form of the sigmoid is faster, and the residual does not need precision in the tails.
        delta = (0.5 * np.tanh(0.5 * logits) + (0.5 - labels))[None] / batch_size
        d_weights[:], d_bias[:] = values.dot(delta.T), delta.sum()
        for layer_idx in reversed(range(len(hidden_gradients))):
            inputs, centred, variance, scaled_inv_std, gain, mask = forward_cache.pop()
            d_weights, d_scale, d_shift, _, _ = hidden_gradients[layer_idx]
            delta = weights.dot(delta, out=values)
            delta *= mask
            mean = delta.dot(row_weights)
            delta_dot_centred = np.vecdot(delta, centred)
            np.multiply(delta_dot_centred, scaled_inv_std, out=d_scale)
            np.multiply(mean, dropout_scale * batch_size, out=d_shift)
            centred *= (delta_dot_centred / (variance * batch_size))[:, None]
            centred += mean[:, None]
            delta -= centred
            if layer_idx or positions is None:
                inputs.dot(delta.T, out=d_weights)
            else:
                _accumulate_one_hot_gradient(d_weights, features, positions, delta.T)
            d_weights *= gain
            if layer_idx:
                weights = self._layers[layer_idx][0] * gain
                values = inputs
        return logits, self._slopes.copy()

    def adam_step(self, gradient: np.ndarray, rate: float) -> None:
        """Apply one Adam update to the parameters, using ``rate`` as the learning rate."""
        self.state[-1] = steps = float(self.state[-1]) + 1
        beta1, beta2 = ADAM_BETAS
        self._momentum += (1 - beta1) * (gradient - self._momentum)
        self._velocity += (1 - beta2) * (gradient * gradient - self._velocity)
        # Both bias corrections are folded into the learning rate instead of applied per parameter.
        bias_correction = math.sqrt(1 - beta2**steps)
        denominator = np.sqrt(self._velocity) + ADAM_EPSILON * bias_correction
        self.parameters -= (
            rate * bias_correction / (1 - beta1**steps) * self._momentum / denominator
        )
