"""A small byte-level convolutional network for binary document classification.

A document is split into overlapping chunks, so that each convolution window lies within one chunk.
Learned filters are convolved with the byte embeddings and max-pooled within each chunk. The mean
and the maximum over all chunks, and the document's length, feed a hidden layer and a sigmoid.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from loanlens.llm import arrays
from loanlens.llm.adam import Adam, Weights

CHUNK_STRIDE = 128
FILTER_BYTES = 6
_EMBEDDING, _FILTERS, _HIDDEN = 8, 32, 32
# Padding before a text's first byte and after its last.
_PAD_SYMBOL = 256
# Batch size chosen so that the convolution fits in the CPU cache.
_CHUNKS_PER_BATCH = 24


@dataclass(frozen=True)
class ByteConvNet:
    """A byte-level CNN classifier. Its weights take about 25 KB."""

    weights: Weights

    @classmethod
    def untrained(cls, prior: float = 0.5, seed: int = 0) -> "ByteConvNet":
        """Initialize a network with random filters that predicts ``prior`` for every text."""
        rng = np.random.default_rng(seed)

        def init_layer(fan_in: int, fan_out: int) -> np.ndarray:
            return rng.normal(0, fan_in**-0.5, (fan_in, fan_out))

        weights = {
            "bytes": rng.normal(0, 0.3, (_PAD_SYMBOL + 1, _EMBEDDING)),
            "filters": init_layer(FILTER_BYTES * _EMBEDDING, _FILTERS),
            "hidden": init_layer(2 * _FILTERS + 1, _HIDDEN),
            "hidden_bias": np.zeros(_HIDDEN),
            "output": np.zeros(_HIDDEN),
            "output_bias": np.log([prior / (1 - prior)]),
        }
        return cls(
            {name: values.astype(np.float32) for name, values in weights.items()}
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict the probability of label 1 for each text."""
        chunks, offsets = chunk_texts(texts)
        features = _combine_chunk_features(self._pool(chunks, np.max), offsets, texts)
        return _sigmoid(self._head(features)[1].astype(np.float64))

    def train(
        self,
        texts: pa.Array,
        labels: np.ndarray,
        steps: int,
        batch_size: int,
        learning_rate: float,
    ) -> None:
        """Minimize the log loss with Adam on class-balanced mini-batches."""
        rng = np.random.default_rng(0)
        optimizer = Adam(self.weights)
        rows_by_label = [np.flatnonzero(labels == label) for label in (0, 1)]
        for step in range(steps):
            batch = np.concatenate(
                [rng.choice(rows, batch_size // 2) for rows in rows_by_label]
            )
            gradients = self.gradients(texts.take(batch), labels[batch])
            optimizer.step(gradients, learning_rate * min(1, 2 * (1 - step / steps)))

    def gradients(self, texts: pa.Array, labels: np.ndarray) -> Weights:
        """Compute the mean log loss gradient. Max pooling routes it to the argmax windows only."""
        weights = self.weights
        chunks, offsets = chunk_texts(texts)
        windows = sliding_window_view(chunks, FILTER_BYTES, axis=1)
        argmax_windows = windows[
            np.arange(len(chunks))[:, None], self._pool(chunks, np.argmax)
        ]
        inputs = (
            weights["bytes"]
            .take(argmax_windows, axis=0)
            .reshape(len(chunks), _FILTERS, -1)
        )
        pooled = np.einsum("cfi,if->cf", inputs, weights["filters"])
        features = _combine_chunk_features(pooled, offsets, texts)
        hidden, logits = self._head(features)

        d_logits = ((_sigmoid(logits) - labels) / len(labels)).astype(hidden.dtype)
        d_hidden = np.outer(d_logits, weights["output"]) * (hidden > 0)
        d_mean, d_max = np.split((d_hidden @ weights["hidden"].T)[:, :-1], 2, axis=1)
        text_idx = arrays.row_indices(offsets)
        is_max = pooled == features[text_idx, _FILTERS:-1]
        d_max /= np.add.reduceat(is_max, offsets[:-1], dtype=np.int32)
        d_mean /= np.diff(offsets)[:, None]
        d_pooled = d_mean[text_idx] + is_max * d_max[text_idx]
        # Accumulate the gradient by (byte value, filter, position within the filter).
        flat_idx = argmax_windows * np.int64(_FILTERS * FILTER_BYTES) + np.arange(
            argmax_windows[0].size
        ).reshape(_FILTERS, FILTER_BYTES)
        grad_sums = np.bincount(
            flat_idx.ravel(),
            d_pooled.repeat(FILTER_BYTES),
            (_PAD_SYMBOL + 1) * argmax_windows[0].size,
        )
        return {
            "bytes": grad_sums.reshape(_PAD_SYMBOL + 1, -1)
            @ weights["filters"].T.reshape(-1, _EMBEDDING),
            "filters": np.einsum("cfi,cf->if", inputs, d_pooled),
            "hidden": features.T @ d_hidden,
            "hidden_bias": d_hidden.sum(0),
            "output": d_logits @ hidden,
            "output_bias": d_logits.sum(keepdims=True),
        }

    def _pool(self, chunks: np.ndarray, reduce_fn: np.ufunc) -> np.ndarray:
        """Convolve each chunk and pool each filter's output with ``reduce_fn`` (max or argmax)."""
        pooled = []
        for start in range(0, len(chunks), _CHUNKS_PER_BATCH):
            batch = chunks[start : start + _CHUNKS_PER_BATCH]
            embedded = self.weights["bytes"].take(batch, axis=0).reshape(len(batch), -1)
            windows = sliding_window_view(embedded, FILTER_BYTES * _EMBEDDING, axis=1)
            inputs = np.ascontiguousarray(windows[:, ::_EMBEDDING]).reshape(
                -1, windows.shape[2]
            )
            activations = self.weights["filters"].T @ inputs.T
            pooled.append(
                reduce_fn(activations.reshape(_FILTERS, len(batch), -1), axis=2).T
            )
        return np.concatenate(pooled)

    def _head(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(
            features @ self.weights["hidden"] + self.weights["hidden_bias"], 0
        )
        return hidden, hidden @ self.weights["output"] + self.weights["output_bias"]


def chunk_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return padded, overlapping byte chunks and per-text offsets. An empty text has one chunk."""
    data, byte_offsets = arrays.flatten_bytes(texts)
    sizes = np.diff(byte_offsets)
    overlap = FILTER_BYTES - 1
    n_chunks = -(-(sizes + overlap) // CHUNK_STRIDE)
    pad_counts = np.append(overlap, n_chunks * CHUNK_STRIDE - sizes)
    symbols = np.insert(
        data.astype(np.int16), byte_offsets.repeat(pad_counts), _PAD_SYMBOL
    )
    chunks = sliding_window_view(symbols, CHUNK_STRIDE + overlap)[::CHUNK_STRIDE]
    return chunks, arrays.sizes_to_offsets(n_chunks)


def _combine_chunk_features(
    pooled: np.ndarray, offsets: np.ndarray, texts: pa.Array
) -> np.ndarray:
    means = (
        np.add.reduceat(pooled, offsets[:-1], dtype=np.float64)
        / np.diff(offsets)[:, None]
    )
    # The length feature saturates, since length is uninformative beyond a few thousand bytes.
    sizes = np.diff(arrays.flatten_bytes(texts)[1])
    length_feature = np.log1p(2000 / (sizes + 20))
    features = [
        means,
        np.maximum.reduceat(pooled, offsets[:-1]),
        length_feature[:, None],
    ]
    return np.concatenate(features, axis=1, dtype=pooled.dtype)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
