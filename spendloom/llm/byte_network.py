"""A small byte-level convolutional text classifier, implemented in NumPy.

Each text is split into overlapping chunks. A chunk passes through a byte embedding, a 1D convolution, global max
pooling and a hidden layer to produce a logit. The text's probability is the sigmoid of its mean chunk logit.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from spendloom.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    ranges,
    texts_to_bytes,
)

CHUNK_BYTES = 256
FILTER_BYTES = 6

# Chunks overlap by more than the filter width, so any byte sequence a filter could match is contained in some chunk.
CHUNK_STRIDE = CHUNK_BYTES - 8

_EMBEDDING, _FILTERS, _HIDDEN = 8, 48, 24
_PAD_ID = 256

# Chunks per convolution batch, kept small so that the activations fit in the CPU cache.
_CHUNKS_PER_BATCH = 8


def extract_chunks(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Extract a fixed-size chunk at each of `starts`, padding any positions past the end of its text."""
    chunks = sliding_window_view(np.pad(data, (0, CHUNK_BYTES)), CHUNK_BYTES)[
        starts
    ].astype(np.int16)
    chunks[np.arange(CHUNK_BYTES) >= (ends - starts)[:, None]] = _PAD_ID
    return chunks


def split_into_chunks(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return chunks covering every byte, and their offsets. Each text gets at least one; the last ends at its end."""
    data, text_offsets = texts_to_bytes(texts)
    max_starts = np.maximum(np.diff(text_offsets) - CHUNK_BYTES, 0)
    counts = -(-max_starts // CHUNK_STRIDE) + 1
    offsets = lengths_to_offsets(counts)
    parents = parent_indices(offsets)
    starts = text_offsets[parents] + np.minimum(
        ranges(np.zeros_like(counts), counts) * CHUNK_STRIDE, max_starts[parents]
    )
    return extract_chunks(data, starts, text_offsets[parents + 1]), offsets


@dataclass(frozen=True)
class ByteNetwork:
    """The weights of the byte-level classifier."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "ByteNetwork":
        """Initialise a network with random weights and a zero output layer, so it predicts 0.5 for every text."""

        def init_weights(rows: int, columns: int, fan_in: int) -> np.ndarray:
            return rng.normal(0, fan_in**-0.5, (rows, columns)).astype(np.float32)

        width = FILTER_BYTES * _EMBEDDING
        return cls(
            init_weights(_PAD_ID + 1, _EMBEDDING, 1),
            init_weights(width, _FILTERS, width),
            np.full(_FILTERS, -1.5, np.float32),
            init_weights(_FILTERS, _HIDDEN, _FILTERS),
            np.zeros(_HIDDEN, np.float32),
            np.zeros(_HIDDEN, np.float32),
            np.zeros(1, np.float32),
        )

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Predict the probability of label 1 for each text, using all of its chunks."""
        chunks, offsets = split_into_chunks(texts)
        batch_starts = range(0, len(chunks), _CHUNKS_PER_BATCH)
        pooled = [
            self._responses(chunks[start : start + _CHUNKS_PER_BATCH])[1].max(axis=0)
            for start in batch_starts
        ]
        logits = self._layers(np.concatenate(pooled))[2].astype(np.float64)
        return pa.array(
            0.5
            + 0.5
            * np.tanh(np.add.reduceat(logits, offsets[:-1]) / np.diff(offsets) / 2)
        )

    def gradients(self, chunks: np.ndarray, labels: np.ndarray) -> "ByteNetwork":
        """Compute the gradients of the mean per-chunk cross-entropy loss, in the same structure as the weights."""
        windows, activations = self._responses(chunks)
        max_positions = activations.argmax(axis=0)
        chunk_idx = np.arange(len(chunks))[:, None]
        features, hidden, logits = self._layers(
            activations[max_positions, chunk_idx, np.arange(_FILTERS)]
        )
        grad_logits = ((0.5 + 0.5 * np.tanh(logits / 2) - labels) / len(labels)).astype(
            logits.dtype
        )
        grad_hidden = np.outer(grad_logits, self.output) * (hidden > 0)
        grad_features = grad_hidden @ self.hidden.T * (features > 0)
        # Max pooling routes the gradient only to the bytes in each filter's argmax window.
        grad_windows = (grad_features[:, :, None] * self.filters.T).reshape(
            -1, _EMBEDDING
        )
        byte_ids = sliding_window_view(chunks, FILTER_BYTES, axis=1)[
            chunk_idx, max_positions
        ].ravel()
        return ByteNetwork(
            np.stack(
                [
                    np.bincount(byte_ids, column, _PAD_ID + 1)
                    for column in grad_windows.T
                ],
                axis=1,
            ),
            np.einsum("cfw,cf->wf", windows[max_positions, chunk_idx], grad_features),
            grad_features.sum(axis=0),
            features.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            hidden.T @ grad_logits,
            grad_logits.sum(keepdims=True),
        )

    def _responses(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the convolution's input windows and output activations, indexed by position and chunk."""
        embedded = self.embedding.take(chunks, axis=0).reshape(len(chunks), -1)
        windows = sliding_window_view(embedded, len(self.filters), axis=1)[
            :, ::_EMBEDDING
        ].transpose(1, 0, 2)
        return windows, (windows.reshape(-1, len(self.filters)) @ self.filters).reshape(
            -1, len(chunks), _FILTERS
        )

    def _layers(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.filter_bias, 0)
        hidden = np.maximum(features @ self.hidden + self.hidden_bias, 0)
        return features, hidden, hidden @ self.output + self.output_bias


def train_network(
    texts: pa.Array, labels: np.ndarray, steps: int, seed: int, batch_size: int = 48
) -> ByteNetwork:
    """Train the network with Adam on class-balanced batches of randomly sampled chunks."""
    rng = np.random.default_rng(seed)
    network = ByteNetwork.untrained(rng)
    class_indices = [
        indices for label in (0, 1) if len(indices := np.flatnonzero(labels == label))
    ]
    if not class_indices:
        return network
    data, offsets = texts_to_bytes(texts)
    max_starts = np.maximum(np.diff(offsets) - CHUNK_BYTES, 0)
    weights = list(vars(network).values())
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in weights] for _ in range(2)
    )
    for step in range(1, steps + 1):
        sampled = np.concatenate(
            [rng.choice(indices, batch_size // 2) for indices in class_indices]
        )
        chunks = extract_chunks(
            data,
            offsets[sampled] + rng.integers(0, max_starts[sampled] + 1),
            offsets[sampled + 1],
        )
        learning_rate = (
            0.01
            * min(1.0, 2 * (1 - step / steps))
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        gradients = vars(network.gradients(chunks, labels[sampled])).values()
        for weight, gradient, m, v in zip(
            weights, gradients, first_moments, second_moments, strict=True
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            weight -= learning_rate * m / (np.sqrt(v) + 1e-8)
    return network
