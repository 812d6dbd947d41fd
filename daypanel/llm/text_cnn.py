"""A small convolutional text classifier (Kim, 2014) with hashed word embeddings.

Each word vector is the sum of several hashed rows of one embedding table, so no vocabulary is
needed, and words that collide on one row still differ in the others. Filters of several widths are
convolved over the words, followed by global max pooling. A single insult therefore contributes
equally regardless of document length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from daypanel.llm.batches import lengths_to_offsets, run_start_mask, slice_texts
from daypanel.llm.hashing import ALPHANUMERIC, hash_words

ROW_BITS = 20
N_HASHES = 3
EMBEDDING_DIM = 8
KERNEL_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8

_MAX_KERNEL_WIDTH = max(KERNEL_WIDTHS)
_CHUNK_WORDS = 2**14

# All filters are padded to the maximum kernel width. This mask selects the weights each one uses.
_KERNEL_MASK = (
    np.arange(_MAX_KERNEL_WIDTH * EMBEDDING_DIM)
    < np.repeat(KERNEL_WIDTHS, FILTERS_PER_WIDTH)[:, None] * EMBEDDING_DIM
)


def hash_texts(texts: pa.Array) -> list[np.ndarray]:
    """Return the hashes of each text's lowercased words, ignoring ASCII punctuation."""
    hashed_texts = []
    for chunk in slice_texts(texts):
        word_hashes, word_counts = hash_words(pc.utf8_lower(chunk), ALPHANUMERIC)
        hashed_texts += np.split(word_hashes, lengths_to_offsets(word_counts)[1:-1])
    return hashed_texts


def sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _embedding_indices(word_hashes: np.ndarray) -> np.ndarray:
    """Return embedding row indices for the words and trailing padding, per hash function."""
    padded = np.concatenate(
        [word_hashes.view(np.int64), np.zeros(_MAX_KERNEL_WIDTH, np.int64)]
    )
    return padded >> ROW_BITS * np.arange(N_HASHES)[:, None] & (2**ROW_BITS - 1)


def _score_embedding_rows(
    hashed_texts: list[np.ndarray], labels: np.ndarray
) -> np.ndarray:
    """Estimate, for each embedding row, the probability that its words are predictive of label 1.

    Max pooling propagates gradients to only a few words per text, so training would be very slow
    to find the predictive ones. These scores are used to initialise the embeddings instead.
    """
    counts = np.zeros((2, 2**ROW_BITS))
    for word_hashes, label in zip(hashed_texts, labels):
        indices = np.sort(_embedding_indices(word_hashes), axis=None)
        counts[label, indices[run_start_mask(indices)]] += 1
    base_rates = (counts.sum(axis=1) + 1) / (counts.sum() + 2)
    predictive_rates = np.array([0.02 * base_rates[0], 1 - 0.02 * base_rates[0]])
    return sigmoid(np.log(1e-3) + np.log(predictive_rates / base_rates) @ counts) * (
        counts[1] > 0
    )


@dataclass
class TextCnn:
    embeddings: np.ndarray
    filters: np.ndarray
    filter_biases: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def fit(
        cls,
        hashed_texts: list[np.ndarray],
        labels: np.ndarray,
        epochs: int = 3,
        learning_rate: float = 0.02,
        seed: int = 0,
    ) -> TextCnn:
        """Train on :func:`hash_texts` output and binary labels by minimising log loss with SGD."""
        rng = np.random.default_rng(seed)
        embeddings = np.zeros((2**ROW_BITS, EMBEDDING_DIM), np.float32)
        embeddings[:, 0] = _score_embedding_rows(hashed_texts, labels) / N_HASHES
        filters = rng.normal(0, 0.1, _KERNEL_MASK.shape)
        filters[:, ::EMBEDDING_DIM] += 1
        model = cls(
            embeddings,
            (filters * _KERNEL_MASK).astype(np.float32),
            np.zeros(len(filters), np.float32),
            np.full(len(filters), 8 / len(filters), np.float32),
            np.array(-5, np.float32),
        )
        for _ in range(epochs):
            for i in rng.permutation(len(hashed_texts)):
                model.descend(hashed_texts[i], labels[i], learning_rate)
        return model

    def _windows(self, indices: np.ndarray) -> np.ndarray:
        """Concatenate the embeddings of ``_MAX_KERNEL_WIDTH`` consecutive words at each position."""
        vectors = self.embeddings.take(indices, axis=0).sum(axis=0)
        return np.hstack(
            [
                vectors[i : len(vectors) - _MAX_KERNEL_WIDTH + 1 + i]
                for i in range(_MAX_KERNEL_WIDTH)
            ]
        )

    def logit(self, word_hashes: np.ndarray) -> float:
        """Return the log odds of label 1. Long texts are pooled in chunks, with the same result."""
        indices = _embedding_indices(word_hashes)
        max_activations = np.full(len(self.filters), -np.inf, np.float32)
        for start in range(0, len(word_hashes) + 1, _CHUNK_WORDS):
            windows = self._windows(
                indices[:, start : start + _CHUNK_WORDS + _MAX_KERNEL_WIDTH - 1]
            )
            max_activations = np.maximum(
                max_activations, (self.filters @ windows.T).max(axis=1)
            )
        return float(
            np.maximum(max_activations + self.filter_biases, 0) @ self.output
            + self.output_bias
        )

    def descend(
        self, word_hashes: np.ndarray, label: int, learning_rate: float
    ) -> None:
        """Apply one SGD update for a single example."""
        indices = _embedding_indices(word_hashes)
        windows = self._windows(indices)
        max_positions = (self.filters @ windows.T).argmax(axis=1)
        pooled = np.maximum(
            (self.filters * windows[max_positions]).sum(axis=1) + self.filter_biases, 0
        )
        scaled_error = learning_rate * (
            sigmoid(pooled @ self.output + self.output_bias) - label
        )

        grad_pooled = (scaled_error * self.output * (pooled > 0)).astype(np.float32)[
            :, None
        ]
        grad_embeddings = (grad_pooled * self.filters).reshape(-1, EMBEDDING_DIM)
        update_indices = indices[
            :, (max_positions[:, None] + np.arange(_MAX_KERNEL_WIDTH)).ravel()
        ]
        np.subtract.at(
            self.embeddings,
            update_indices.ravel(),
            np.tile(grad_embeddings, (N_HASHES, 1)),
        )
        self.filters -= grad_pooled * windows[max_positions] * _KERNEL_MASK
        self.filter_biases -= grad_pooled[:, 0]
        self.output -= scaled_error * pooled
        self.output_bias -= scaled_error
