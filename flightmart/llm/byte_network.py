"""A small byte-level convolutional network for binary text classification.

Each text is split into overlapping chunks. Convolution and max pooling extract features from each chunk, and a hidden
layer maps them to a chunk logit. The mean logit over all chunks determines the text's probability.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

CHUNK_BYTES = 128
CHUNK_STRIDE = 120
FILTER_WIDTH = 4
FILTERS = 32
HIDDEN_UNITS = 16

# This byte never occurs in valid UTF-8.
_PADDING = b"\xff"
_POSITIONS = CHUNK_BYTES - FILTER_WIDTH + 1
_CHUNK_BATCH_SIZE = 16

_TEXTS_PER_STEP = 32
_CHUNKS_PER_TEXT = 2
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 0.3


class ByteNetwork(NamedTuple):
    """Network weights. `filters` is indexed by kernel offset, byte value and filter."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probability(self, text: bytes) -> float:
        """Return the probability that the text has label 1. Chunks are processed in batches to bound memory use."""
        starts, logit_sum = chunk_starts(text), 0.0
        for i in range(0, len(starts), _CHUNK_BATCH_SIZE):
            pooled = self.responses(
                extract_chunks(text, starts[i : i + _CHUNK_BATCH_SIZE])
            ).max(axis=0)
            logit_sum += float((self.activations(pooled) @ self.output).sum())
        return float(_sigmoid(logit_sum / len(starts) + float(self.output_bias[0])))

    def responses(self, chunks: np.ndarray) -> np.ndarray:
        """Return feature maps indexed by position, chunk and filter. Convolving one-hot bytes reduces to a lookup."""
        by_position = chunks.T.astype(np.intp, order="C")
        feature_maps = self.filters[0].take(by_position[:_POSITIONS], axis=0)
        for offset in range(1, FILTER_WIDTH):
            feature_maps += self.filters[offset].take(
                by_position[offset : offset + _POSITIONS], axis=0
            )
        return feature_maps

    def activations(self, pooled: np.ndarray) -> np.ndarray:
        return np.tanh(pooled @ self.hidden + self.hidden_bias)

    def gradients(self, chunks: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean log loss. Each text must have the same number of consecutive `chunks`."""
        feature_maps = self.responses(chunks)
        max_indices = feature_maps.argmax(axis=0)
        pooled = np.take_along_axis(feature_maps, max_indices[None], axis=0)[0]
        activations = self.activations(pooled)
        logits = (activations @ self.output).reshape(len(labels), -1).mean(
            axis=1
        ) + self.output_bias

        grad_logits = np.repeat(
            _sigmoid(logits) - labels, len(chunks) // len(labels)
        ) / len(chunks)
        grad_hidden = np.outer(grad_logits, self.output) * (1 - activations**2)
        grad_pooled = (grad_hidden @ self.hidden.T).ravel()
        # Max pooling propagates gradients only to the bytes in each filter's argmax window.
        window_bytes = [
            np.take_along_axis(chunks, max_indices + offset, axis=1)
            for offset in range(FILTER_WIDTH)
        ]
        weight_indices = np.array(window_bytes, np.intp) * FILTERS + np.arange(FILTERS)
        grad_filters = [
            np.bincount(indices.ravel(), grad_pooled, 256 * FILTERS)
            for indices in weight_indices
        ]
        return [
            np.reshape(grad_filters, self.filters.shape),
            pooled.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            activations.T @ grad_logits,
            grad_logits.sum(keepdims=True),
        ]


def chunk_starts(text: bytes) -> np.ndarray:
    """Return the chunk start offsets. The last chunk is aligned to the end of the text; empty text has one chunk."""
    last_start = max(len(text) - CHUNK_BYTES, 0)
    return np.minimum(np.arange(0, last_start + CHUNK_STRIDE, CHUNK_STRIDE), last_start)


def extract_chunks(text: bytes, starts: np.ndarray) -> np.ndarray:
    return np.frombuffer(text.ljust(CHUNK_BYTES, _PADDING), np.uint8)[
        starts[:, None] + np.arange(CHUNK_BYTES)
    ]


def fit_network(
    examples: Sequence[np.ndarray], labels: np.ndarray, steps: int, seed: int
) -> ByteNetwork:
    """Train with Adam on chunks of labelled texts. If a class is missing, the network predicts the smoothed prior."""
    rng = np.random.default_rng(seed)
    weights = (
        # Use a negative mean so that the max-pooled output starts near zero.
        rng.normal(-0.33, 0.3, (FILTER_WIDTH, 256, FILTERS)),
        rng.normal(0, FILTERS**-0.5, (FILTERS, HIDDEN_UNITS)),
        np.zeros(HIDDEN_UNITS),
        np.zeros(HIDDEN_UNITS),
        np.log([(labels.sum() + 1) / (len(labels) - labels.sum() + 1)]),
    )
    network = ByteNetwork(*(param.astype(np.float32) for param in weights))
    if len(set(labels.tolist())) < 2:
        return network

    chunks = np.concatenate(examples)
    counts = np.array([len(example) for example in examples])
    offsets = np.cumsum(counts) - counts
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch = rng.integers(len(labels), size=_TEXTS_PER_STEP)
        chunk_indices = offsets[batch, None] + rng.integers(
            counts[batch, None], size=(len(batch), _CHUNKS_PER_TEXT)
        )
        lr = _LEARNING_RATE * (1 - step / (steps + 1))
        bias_correction = math.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        gradients = network.gradients(chunks[chunk_indices.ravel()], labels[batch])
        for param, gradient, first_moment, second_moment in zip(
            network, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            param -= lr * (
                bias_correction * first_moment / (np.sqrt(second_moment) + 1e-6)
                + _WEIGHT_DECAY * param
            )
    return network


def _sigmoid(logits: np.ndarray | float) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
