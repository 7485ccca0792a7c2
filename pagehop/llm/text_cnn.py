"""A convolutional text classifier in NumPy (based on Kim, 2014).

Words are hashed into several embedding tables, so a collision in one table does not give two words
the same embedding. Convolution filters of several widths are applied to the whole text, followed by
global max pooling and a logistic output layer.

Max pooling propagates gradients to only a few words per text, so discriminative words would be
learned slowly from random embeddings. One dimension is therefore initialized to the log ratio of a
bucket's frequency in the two classes (Wang and Manning, 2012).
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from pagehop.llm.adam import Adam, Weights
from pagehop.llm.arrays import lengths_to_offsets, sigmoid
from pagehop.llm.words import Words

N_TABLES, BUCKET_BITS, TABLE_DIMENSIONS = 3, 19, 4
DIMENSIONS = N_TABLES * TABLE_DIMENSIONS
PADDING_ROW = N_TABLES << BUCKET_BITS

WIDTHS, FILTERS_PER_WIDTH = (1, 2, 3), 6
MAX_WIDTH = max(WIDTHS)

# Marks the filters active at each offset; narrower filters are zero-padded in the shared kernel.
KERNEL_MASK = (np.arange(MAX_WIDTH)[:, None] < np.repeat(WIDTHS, FILTERS_PER_WIDTH))[
    :, :, None
]

# Positions convolved per batch, to limit memory use on very long texts.
POSITION_BATCH_SIZE = 2**13

# Cap on a word's count per text, since further repetitions add no evidence.
MAX_OCCURRENCES_PER_TEXT = 3

# Buckets below this count are zero-initialized apart from the log ratio, to avoid rare-word noise.
MIN_OCCURRENCES = 200

TEXTS_PER_STEP, EPOCHS, MIN_STEPS = 32, 2, 300
LEARNING_RATE, EMBEDDING_RATE = 0.02, 2.0


@dataclass(frozen=True)
class TextCnn:
    """A fixed-size text classifier, about 25 MB regardless of the training data."""

    embeddings: np.ndarray
    weights: Weights

    @classmethod
    def fit(
        cls, texts: Sequence[np.ndarray], labels: np.ndarray, seed: int = 0
    ) -> "TextCnn":
        """Train on per-text word hashes and binary (0 or 1) labels."""
        rng = np.random.default_rng(seed)
        model = cls(_init_embeddings(texts, labels, rng), _init_weights(rng))
        optimizer = Adam(model.weights)
        n_steps = (
            max(MIN_STEPS, EPOCHS * len(texts) // TEXTS_PER_STEP) if len(texts) else 0
        )
        for step in range(n_steps):
            batch_indices = rng.integers(len(texts), size=TEXTS_PER_STEP)
            batch = [texts[index] for index in batch_indices]
            words = Words(
                np.concatenate(batch), lengths_to_offsets([len(text) for text in batch])
            )
            weight_grads, indices, embedding_grads = model.gradients(
                words, labels[batch_indices]
            )
            lr_decay = 1 - step / n_steps
            optimizer.step(weight_grads, LEARNING_RATE * lr_decay)
            np.subtract.at(
                model.embeddings, indices, EMBEDDING_RATE * lr_decay * embedding_grads
            )
            model.embeddings[PADDING_ROW] = 0
        return model

    def predict(self, words: Words) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        indices, offsets = _padded_embedding_indices(words)
        pooled = np.full((len(offsets) - 1, KERNEL_MASK.shape[1]), -np.inf)
        for start in range(0, offsets[-1], POSITION_BATCH_SIZE):
            end = min(start + POSITION_BATCH_SIZE, offsets[-1])
            feature_maps = self._convolve(indices[start : end + MAX_WIDTH - 1])
            text_slice = slice(
                np.searchsorted(offsets, start, "right") - 1,
                np.searchsorted(offsets, end),
            )
            batch_max = np.maximum.reduceat(
                feature_maps, np.maximum(offsets[text_slice] - start, 0), axis=1
            )
            pooled[text_slice] = np.maximum(pooled[text_slice], batch_max.T)
        return sigmoid(self._classify(pooled)[1])

    def gradients(
        self, words: Words, labels: np.ndarray
    ) -> tuple[Weights, np.ndarray, np.ndarray]:
        """Return weight gradients, embedding indices and their gradients for the mean log loss."""
        indices, offsets = _padded_embedding_indices(words)
        feature_maps = self._convolve(indices)
        max_positions = np.array(
            [feature_maps[:, a:b].argmax(axis=1) + a for a, b in pairwise(offsets)]
        )
        features, logits = self._classify(
            feature_maps[np.arange(len(feature_maps)), max_positions]
        )

        logit_grads = (sigmoid(logits) - labels.astype(logits.dtype)) / len(labels)
        pooled_grads = logit_grads[:, None] * self.weights["output"] * (features > 0)
        input_indices = indices[
            max_positions[:, None, :] + np.arange(MAX_WIDTH)[:, None]
        ]
        inputs = self.embeddings[input_indices].reshape(
            *input_indices.shape[:3], DIMENSIONS
        )
        weight_grads = {
            "kernel": np.einsum("tf,twfd->wfd", pooled_grads, inputs) * KERNEL_MASK,
            "filter_bias": pooled_grads.sum(axis=0),
            "output": logit_grads @ features,
            "output_bias": logit_grads.sum(keepdims=True),
        }
        input_grads = pooled_grads[:, None, :, None] * self.weights["kernel"]
        return (
            weight_grads,
            input_indices.ravel(),
            input_grads.reshape(-1, TABLE_DIMENSIONS),
        )

    def _convolve(self, indices: np.ndarray) -> np.ndarray:
        """Compute each filter's output at each position."""
        inputs = self.embeddings.take(indices, axis=0).reshape(len(indices), DIMENSIONS)
        length = len(indices) - MAX_WIDTH + 1
        feature_maps = self.weights["kernel"][0] @ inputs[:length].T
        for offset in range(1, MAX_WIDTH):
            feature_maps += (
                self.weights["kernel"][offset] @ inputs[offset : offset + length].T
            )
        return feature_maps

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.weights["filter_bias"], 0)
        return features, features @ self.weights["output"] + self.weights["output_bias"]


def _embedding_indices(hashes: np.ndarray) -> np.ndarray:
    """Return each word's embedding index in each table, using separate hash bits per table."""
    tables = np.arange(N_TABLES)[:, None]
    buckets = (hashes.view(np.int64) >> (BUCKET_BITS * tables)) & (2**BUCKET_BITS - 1)
    return (buckets + (tables << BUCKET_BITS)).T


def _padded_embedding_indices(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return embedding indices, padded so no filter spans two texts, and the new text offsets."""
    lengths = np.diff(words.bounds)
    padding = MAX_WIDTH - 1
    offsets = lengths_to_offsets(lengths + 2 * padding)
    indices = np.full((offsets[-1] + padding, N_TABLES), PADDING_ROW)
    shifts = np.repeat(offsets[:-1] + padding - words.bounds[:-1], lengths)
    indices[np.arange(len(words.hashes)) + shifts] = _embedding_indices(words.hashes)
    return indices, offsets


def _init_embeddings(
    texts: Sequence[np.ndarray], labels: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    bucket_counts = np.zeros((2, PADDING_ROW + 1), np.float32)
    for hashes, label in zip(texts, labels, strict=True):
        distinct, counts = np.unique(hashes, return_counts=True)
        bucket_counts[label, _embedding_indices(distinct)] += np.minimum(
            counts, MAX_OCCURRENCES_PER_TEXT
        )[:, None]
    # Discount one occurrence so that training texts resemble unseen texts.
    neg_counts, pos_counts = np.maximum(bucket_counts - 1, 0)
    n_neg, n_pos = np.bincount(labels, minlength=2) + 1
    embeddings = np.zeros((PADDING_ROW + 1, TABLE_DIMENSIONS), np.float32)
    embeddings[:, 0] = np.log(
        np.maximum((pos_counts + 1) / (neg_counts * (n_pos / n_neg) + 1), 1)
    )
    is_frequent = bucket_counts.sum(axis=0) >= MIN_OCCURRENCES
    embeddings[is_frequent, 1:] = rng.normal(
        0, 0.3, (is_frequent.sum(), TABLE_DIMENSIONS - 1)
    )
    return embeddings


def _init_weights(rng: np.random.Generator) -> Weights:
    """Initialize filters to average their window's log ratios, with staggered biases."""
    kernel = rng.normal(
        0, 0.1 / math.sqrt(DIMENSIONS), (*KERNEL_MASK.shape[:2], DIMENSIONS)
    )
    kernel[:, :, ::TABLE_DIMENSIONS] += 1 / (N_TABLES * KERNEL_MASK.sum(axis=0))
    weights = {
        "kernel": kernel * KERNEL_MASK,
        "filter_bias": np.tile(np.linspace(0, -2, FILTERS_PER_WIDTH), len(WIDTHS)),
        "output": np.repeat(1 / np.square(WIDTHS), FILTERS_PER_WIDTH),
        "output_bias": np.array([-6.0]),
    }
    return {name: value.astype(np.float32) for name, value in weights.items()}
