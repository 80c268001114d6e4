"""A small convolutional classifier over raw bytes: filters of several widths, max pooling and softmax."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from holdfast.llm.ragged import Ragged, segment_ids, concat_ranges
from holdfast.llm.words import lower_ascii

_PADDING = 256
# Sized so that the activations for one filter width fit in the CPU cache.
_WINDOW_BATCH_SIZE = 48


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _windows(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, window_size: int
) -> np.ndarray:
    """Extract windows padded to `window_size`, one per column."""
    offsets = np.arange(window_size)[:, None]
    return np.where(
        offsets < lengths,
        data.take(starts + offsets, mode="clip").astype(np.intp),
        _PADDING,
    )


@dataclass
class ByteNetwork:
    """A byte-level CNN. `filters` holds one array of shape (width, byte, filter) per filter width.

    The input is one-hot encoded, so a convolution reduces to summing one table row per byte in the receptive field.
    """

    labels: list[str]
    window: int
    filters: list[np.ndarray]
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(
        cls,
        labels: Sequence[str],
        window: int,
        widths: Sequence[int],
        num_filters: int,
        rng: np.random.Generator,
    ) -> ByteNetwork:
        def init(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.1, shape).astype(np.float32)

        filters = [init(width, _PADDING + 1, num_filters) for width in widths]
        return cls(
            list(labels),
            window,
            filters,
            init(len(widths) * num_filters, len(labels)),
            init(len(labels)),
        )

    @property
    def parameters(self) -> list[np.ndarray]:
        return [*self.filters, self.weights, self.bias]

    def _convolutions(self, windows: np.ndarray) -> Iterator[np.ndarray]:
        for kernel in self.filters:
            output_length = len(windows) - len(kernel) + 1
            activations = kernel[0].take(windows[:output_length], axis=0)
            for offset in range(1, len(kernel)):
                activations += kernel[offset].take(
                    windows[offset : offset + output_length], axis=0
                )
            yield activations

    def window_probabilities(self, windows: np.ndarray) -> np.ndarray:
        pooled = np.hstack(
            [activations.max(axis=0) for activations in self._convolutions(windows)]
        )
        # Unlike matmul, einsum rounds identically regardless of a window's position in the batch.
        return _softmax(
            np.einsum("wf,fl->wl", np.maximum(pooled, 0), self.weights) + self.bias
        )

    def gradients(self, windows: np.ndarray, targets: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the mean cross-entropy loss with respect to each of the `parameters`."""
        window_indices = np.arange(windows.shape[1])
        convolutions = list(self._convolutions(windows))
        features = np.maximum(
            np.hstack([activations.max(axis=0) for activations in convolutions]), 0
        )
        logit_grads = _softmax(features @ self.weights + self.bias)
        logit_grads[window_indices, targets] -= 1
        logit_grads /= len(window_indices)
        pooled_grads = np.hsplit(
            (logit_grads @ self.weights.T) * (features > 0), len(self.filters)
        )
        filter_grads = [np.zeros_like(kernel) for kernel in self.filters]
        for filter_grad, activations, pooled_grad in zip(
            filter_grads, convolutions, pooled_grads, strict=True
        ):
            argmax = activations.argmax(axis=0)
            for i, tap in enumerate(filter_grad):
                np.add.at(
                    tap,
                    (
                        windows[argmax + i, window_indices[:, None]],
                        np.arange(tap.shape[1]),
                    ),
                    pooled_grad,
                )
        return [*filter_grads, features.T @ logit_grads, logit_grads.sum(axis=0)]

    def train(
        self,
        texts: Ragged,
        targets: np.ndarray,
        steps: int,
        batch_size: int,
        rng: np.random.Generator,
    ) -> None:
        """Train with Adam on random windows, truncating about half of them to simulate short texts."""
        data, bounds = lower_ascii(texts)
        moments = [
            (np.zeros_like(param), np.zeros_like(param)) for param in self.parameters
        ]
        for step in range(1, steps + 1):
            rows = rng.integers(len(targets), size=batch_size)
            text_lengths = bounds[rows + 1] - bounds[rows]
            lengths = np.minimum(
                rng.integers(4, 2 * self.window + 4, batch_size).clip(max=self.window),
                text_lengths,
            )
            starts = bounds[rows] + rng.integers(text_lengths - lengths + 1)
            gradients = self.gradients(
                _windows(data, starts, lengths, self.window), targets[rows]
            )
            learning_rate = (
                0.03
                * (1 - (step - 1) / steps)
                * (1 - 0.999**step) ** 0.5
                / (1 - 0.9**step)
            )
            for param, gradient, (first_moment, second_moment) in zip(
                self.parameters, gradients, moments, strict=True
            ):
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.001 * (gradient**2 - second_moment)
                param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)

    def probabilities(self, texts: Ragged) -> np.ndarray:
        """Average each text's window probabilities, weighted by their count of ASCII letters and non-ASCII bytes."""
        data, bounds = lower_ascii(texts)
        window_counts = -(-texts.lengths // self.window)
        rows = segment_ids(window_counts)
        starts = bounds[rows] + self.window * concat_ranges(
            np.zeros_like(window_counts), window_counts
        )
        lengths = bounds[rows + 1] - starts
        window_probs = np.zeros((len(rows), len(self.labels)))
        for batch_start in range(0, len(rows), _WINDOW_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _WINDOW_BATCH_SIZE)
            window_probs[batch] = self.window_probabilities(
                _windows(data, starts[batch], lengths[batch], self.window)
            )
        is_letter = ((data >= ord("a")) & (data <= ord("z"))) | (data >= 0x80)
        totals = np.zeros((len(window_counts), len(self.labels)))
        np.add.at(
            totals,
            rows,
            window_probs * np.add.reduceat(is_letter, starts, dtype=np.int32)[:, None],
        )
        return totals / np.maximum(totals.sum(axis=1, keepdims=True), 1e-9)
