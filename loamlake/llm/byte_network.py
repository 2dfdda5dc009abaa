"""A byte-level convolutional network for text classification.

    bytes -> overlapping chunks -> embeddings -> convolution -> max pooling per chunk -> hidden layer -> logit per chunk

A text's probability is the sigmoid of its mean chunk logit. The filters detect discriminative byte sequences, and the
hidden layer also captures which ones are absent from a chunk, which identifies repetitive text.
"""

import numpy as np
import pyarrow as pa

from loamlake.llm.arrays import (
    to_ragged_bytes,
    sizes_to_offsets,
    row_sums,
    ragged_indices,
)
from loamlake.llm.learning import Adam, Weights, sigmoid

CHUNK_BYTES = 256
FILTER_BYTES = 5
# This byte never occurs in valid UTF-8.
PADDING = 0xFF
UNTRAINED_PROBABILITY = 0.9

_EMBEDDING, _FILTERS, _HIDDEN = 8, 32, 16
_CHUNKS_PER_STEP = 32
_CHUNKS_PER_PASS = 16
_LEARNING_RATE = 0.01
_DROPOUT = 0.1
_TRUNCATION_RATE = 0.15


class Chunks:
    """Evenly spaced chunks with enough overlap that every window of `FILTER_BYTES` bytes fits within a chunk.

    A text shorter than a chunk, including an empty text, produces one padded chunk.
    """

    def __init__(self, texts: pa.Array, at_most: int | None = None) -> None:
        data, offsets = to_ragged_bytes(texts)
        excess_bytes = np.maximum(np.diff(offsets) - CHUNK_BYTES, 0)
        chunk_counts = np.clip(
            1 - (-excess_bytes // (CHUNK_BYTES - FILTER_BYTES + 1)), 1, at_most
        )
        text_indices, chunk_indices = ragged_indices(chunk_counts)
        self.offsets = sizes_to_offsets(chunk_counts)
        self._data = np.append(data, np.uint8(PADDING))
        self._starts = offsets[text_indices] + chunk_indices * excess_bytes[
            text_indices
        ] // np.maximum(chunk_counts[text_indices] - 1, 1)
        self._ends = offsets[text_indices + 1]

    def __len__(self) -> int:
        return len(self._starts)

    def __getitem__(self, index: slice) -> np.ndarray:
        positions = self._starts[index, None] + np.arange(CHUNK_BYTES)
        return self._data[np.where(positions < self._ends[index, None], positions, -1)]


def predict_probabilities(weights: Weights, texts: pa.Array) -> np.ndarray:
    """Return the probability of label 1 for each text, using all of its chunks."""
    chunks = Chunks(texts)
    pooled = np.empty((len(chunks), _FILTERS), np.float32)
    for start in range(0, len(chunks), _CHUNKS_PER_PASS):
        batch_slice = slice(start, start + _CHUNKS_PER_PASS)
        pooled[batch_slice] = _convolve(
            weights, _sliding_windows(chunks[batch_slice])
        ).max(axis=0)
    logits = _logits(
        weights, _hidden_activations(weights, pooled + weights["filter_bias"])
    )
    return sigmoid(row_sums(logits, chunks.offsets) / np.diff(chunks.offsets))


def fit(
    chunks: np.ndarray, offsets: np.ndarray, labels: np.ndarray, steps: int, seed: int
) -> Weights:
    """Train on ragged chunks with one label per text. Each step samples a minibatch of texts and one chunk of each."""
    rng = np.random.default_rng(seed)
    weights = init_weights(rng)
    if not len(labels):
        return weights
    sample_activations = _convolve(
        weights, _sliding_windows(rng.choice(chunks, 4 * _CHUNKS_PER_STEP))
    ).max(axis=0)
    weights["filter_bias"] -= sample_activations.mean(axis=0)
    optimiser = Adam(weights)
    for step in range(steps):
        text_indices = rng.integers(len(labels), size=_CHUNKS_PER_STEP)
        batch = _randomly_truncate(
            chunks[rng.integers(offsets[text_indices], offsets[text_indices + 1])], rng
        )
        dropout_mask = (
            rng.random((len(text_indices), _FILTERS)) > _DROPOUT
        ) / np.float32(1 - _DROPOUT)
        optimiser.step(
            compute_loss_and_gradients(
                weights, batch, labels[text_indices], dropout_mask
            )[1],
            _LEARNING_RATE * (1 - step / steps),
        )
    return weights


def init_weights(rng: np.random.Generator) -> Weights:
    """Initialise random weights, with an output layer that predicts `UNTRAINED_PROBABILITY` for every text."""
    fan_in = FILTER_BYTES * _EMBEDDING
    weights = {
        "embedding": rng.normal(size=(256, _EMBEDDING)),
        "filters": rng.normal(size=(fan_in, _FILTERS)) / fan_in**0.5,
        "filter_bias": np.zeros(_FILTERS),
        "hidden": rng.normal(size=(_FILTERS, _HIDDEN)) / _FILTERS,
        "hidden_bias": np.zeros(_HIDDEN),
        "output": np.zeros(_HIDDEN),
        "output_bias": np.log([UNTRAINED_PROBABILITY / (1 - UNTRAINED_PROBABILITY)]),
    }
    return {name: value.astype(np.float32) for name, value in weights.items()}


def compute_loss_and_gradients(
    weights: Weights,
    chunks: np.ndarray,
    labels: np.ndarray,
    dropout_mask: np.ndarray | float = 1.0,
) -> tuple[float, Weights]:
    """Return the mean cross-entropy loss and its gradients, which flow only through each filter's argmax window."""
    windows = _sliding_windows(chunks)
    feature_maps = _convolve(weights, windows)
    max_indices = feature_maps.argmax(axis=0)
    pooled = (
        np.take_along_axis(feature_maps, max_indices[None], axis=0)[0]
        + weights["filter_bias"]
    ) * dropout_mask
    hidden = _hidden_activations(weights, pooled)
    logits = _logits(weights, hidden)

    grad_logits = (sigmoid(logits) - labels) / len(labels)
    grad_hidden = np.outer(grad_logits, weights["output"]) * (hidden > 0)
    grad_pooled = grad_hidden @ weights["hidden"].T * dropout_mask
    max_windows = windows[max_indices, np.arange(len(chunks))[:, None]]
    embedded = weights["embedding"][max_windows].reshape(*pooled.shape, -1)
    grad_embedded = (grad_pooled[:, :, None] * weights["filters"].T).reshape(
        -1, _EMBEDDING
    )
    return float(np.mean(np.logaddexp(0, logits) - labels * logits)), {
        "embedding": np.stack(
            [
                np.bincount(max_windows.ravel(), column, 256)
                for column in grad_embedded.T
            ],
            axis=1,
        ),
        "filters": np.einsum("cfi,cf->if", embedded, grad_pooled),
        "filter_bias": grad_pooled.sum(axis=0),
        "hidden": pooled.T @ grad_hidden,
        "hidden_bias": grad_hidden.sum(axis=0),
        "output": hidden.T @ grad_logits,
        "output_bias": grad_logits.sum(keepdims=True),
    }


def _randomly_truncate(chunks: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Truncate a random subset of chunks as data augmentation.

    Short texts are rare in the training data, so the network would otherwise misclassify them as repetitive.
    """
    lengths = CHUNK_BYTES ** np.minimum(
        rng.random((len(chunks), 1)) / _TRUNCATION_RATE, 1
    )
    return np.where(np.arange(CHUNK_BYTES) < lengths, chunks, PADDING)


def _sliding_windows(chunks: np.ndarray) -> np.ndarray:
    """Return filter-sized byte windows indexed by (position, chunk), so that pooling runs over contiguous memory."""
    return np.lib.stride_tricks.sliding_window_view(
        chunks, FILTER_BYTES, axis=1
    ).transpose(1, 0, 2)


def _convolve(weights: Weights, windows: np.ndarray) -> np.ndarray:
    embedded = (
        weights["embedding"]
        .take(windows, axis=0)
        .reshape(-1, FILTER_BYTES * _EMBEDDING)
    )
    return (embedded @ weights["filters"]).reshape(*windows.shape[:2], _FILTERS)


def _hidden_activations(weights: Weights, pooled: np.ndarray) -> np.ndarray:
    return np.maximum(pooled @ weights["hidden"] + weights["hidden_bias"], 0)


def _logits(weights: Weights, hidden: np.ndarray) -> np.ndarray:
    return hidden @ weights["output"] + weights["output_bias"]
