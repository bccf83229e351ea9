"""Forward pass and backpropagation for a small byte-level convolutional network.

Each text is split into overlapping chunks, which pass through a convolution, global max pooling and a hidden layer.
The hidden features are averaged over the chunks to predict one probability per text.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from billsift.llm.batches import lengths_to_offsets, ranges, get_text_buffers

CHUNK_BYTES = 128
FILTER_BYTES = 6
# Use the minimum overlap that keeps every FILTER_BYTES window fully inside a chunk.
CHUNK_STRIDE = CHUNK_BYTES - FILTER_BYTES + 1
# Pads texts shorter than one chunk. This byte never occurs in UTF-8.
PADDING_BYTE = 0xFF
# Sized so that one batch of activations fits in the CPU cache.
CHUNKS_PER_BATCH = 8


class Chunks(NamedTuple):
    """A batch of chunked texts: one row of bytes per chunk, and the chunk count (at least one) per text."""

    rows: np.ndarray
    counts: np.ndarray


def split_into_chunks(texts: pa.Array) -> Chunks:
    """Split each text into overlapping chunks, aligning the last chunk with the end of the text."""
    data, offsets = get_text_buffers(texts)
    lengths = np.diff(offsets)
    last_start = np.maximum(lengths - CHUNK_BYTES, 0)
    counts = -(-last_start // CHUNK_STRIDE) + 1
    starts = np.minimum(
        ranges(np.zeros_like(counts), counts) * CHUNK_STRIDE,
        np.repeat(last_start, counts),
    )
    windows = np.lib.stride_tricks.sliding_window_view(
        np.pad(data, (0, CHUNK_BYTES)), CHUNK_BYTES
    )
    rows = windows[np.repeat(offsets[:-1], counts) + starts]
    rows[np.arange(CHUNK_BYTES) >= np.repeat(lengths, counts)[:, None]] = PADDING_BYTE
    return Chunks(rows, counts)


@dataclass
class ByteCnn:
    """A byte-level CNN classifier. `filters` is indexed by (kernel position, byte value, filter)."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(
        cls, n_filters: int, n_hidden: int, rng: np.random.Generator
    ) -> "ByteCnn":
        """Initialize a network with random features and a zero output layer, so it predicts 0.5 for every text."""
        weights = (
            rng.normal(-0.1, 0.15, (FILTER_BYTES, 256, n_filters)),
            rng.normal(0, n_filters**-0.5, (n_filters, n_hidden)),
            np.zeros(n_hidden),
            np.zeros(n_hidden),
            np.zeros(1),
        )
        return cls(*(values.astype(np.float32) for values in weights))

    def weights(self) -> list[np.ndarray]:
        return [
            self.filters,
            self.hidden,
            self.hidden_bias,
            self.output,
            self.output_bias,
        ]

    def probabilities(self, chunks: Chunks) -> np.ndarray:
        """Predict the probability of label 1 for each text."""
        pooled = np.concatenate(
            [activations.max(axis=0) for activations in self._responses(chunks.rows)]
        )
        return self._combine(pooled, chunks.counts)[-1]

    def gradients(self, chunks: Chunks, labels: np.ndarray) -> list[np.ndarray]:
        """Compute the gradient of the mean cross-entropy loss with respect to each array in `weights`."""
        maxima = [
            (activations.max(axis=0), activations.argmax(axis=0))
            for activations in self._responses(chunks.rows)
        ]
        pooled, max_positions = map(np.concatenate, zip(*maxima, strict=True))
        features, means, probabilities = self._combine(pooled, chunks.counts)

        d_logits = (probabilities - labels) / len(labels)
        d_hidden = np.repeat(
            np.outer(d_logits / chunks.counts, self.output), chunks.counts, axis=0
        ) * (features > 0)
        d_pooled = (d_hidden @ self.hidden.T).ravel()
        d_filters = np.empty_like(self.filters)
        n_filters = pooled.shape[1]
        for offset, gradient in enumerate(d_filters):
            inputs = np.take_along_axis(
                chunks.rows, max_positions + offset, axis=1
            ).astype(np.intp)
            gradient.flat = np.bincount(
                (inputs * n_filters + np.arange(n_filters)).ravel(),
                d_pooled,
                gradient.size,
            )
        return [
            d_filters,
            pooled.T @ d_hidden,
            d_hidden.sum(axis=0),
            d_logits @ means,
            d_logits.sum(keepdims=True),
        ]

    def _responses(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        """Yield convolution activations indexed by (position, chunk, filter), looking up weights by byte pair."""
        n_filters = self.filters.shape[2]
        is_present = np.bincount(rows.ravel(), minlength=256) > 0
        codes = np.cumsum(is_present) - 1
        n_codes = is_present.sum()
        filters = self.filters[:, is_present]
        tables = np.ascontiguousarray(
            filters[::2, :, None] + filters[1::2, None]
        ).reshape(-1, n_codes**2, n_filters)
        for start in range(0, len(rows), CHUNKS_PER_BATCH):
            byte_codes = codes.take(rows[start : start + CHUNKS_PER_BATCH].T)
            pair_codes = byte_codes[:-1] * n_codes + byte_codes[1:]
            activations = tables[0].take(pair_codes[:CHUNK_STRIDE], axis=0)
            for offset in range(2, FILTER_BYTES, 2):
                activations += tables[offset // 2].take(
                    pair_codes[offset : offset + CHUNK_STRIDE], axis=0
                )
            yield activations

    def _combine(
        self, pooled: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the hidden features per chunk, and the mean features and predicted probability per text."""
        features = np.maximum(
            pooled.astype(np.float64) @ self.hidden + self.hidden_bias, 0
        )
        means = (
            np.add.reduceat(features, lengths_to_offsets(counts)[:-1]) / counts[:, None]
        )
        return (
            features,
            means,
            0.5 + 0.5 * np.tanh((means @ self.output + self.output_bias) / 2),
        )
