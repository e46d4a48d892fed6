"""A single-layer text CNN over hashed words (based on Kim, 2014), implemented in NumPy.

Max pooling backpropagates to a single position in a text, so a randomly initialised network is
very slow to find a few predictive words among thousands. One embedding channel is therefore
initialised with each word's individual association with the positive class.

A word maps to one or more hash buckets (e.g. the word and its stem), whose embeddings are summed.
The network uses k-max pooling (Kalchbrenner et al., 2014), since the top activation alone cannot
distinguish an isolated word from a pattern.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from tarnhouse.llm.batches import lengths_to_offsets, concat_ranges
from tarnhouse.llm.trees import sigmoid

_PRIOR_PSEUDOCOUNT = 10

# Activations for identical windows may differ due to floating-point rounding.
_ONE_MINUS_EPSILON = 1 - 1e-5


@dataclass(frozen=True)
class TrainingConfig:
    """Network hyperparameters. Words in fewer than ``min_documents`` texts get no embedding."""

    channels: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 6
    peaks: int = 2
    min_documents: int = 2
    steps: int = 800
    batch_documents: int = 32
    learning_rate: float = 0.03
    embedding_rate: float = 0.01
    seed: int = 0


@dataclass(frozen=True)
class Network:
    """A CNN with embeddings for the sorted hash ``buckets``, filters and a logistic output layer.

    The last embedding is zero and is used for padding and out-of-vocabulary buckets. ``filters``
    is indexed by filter, tap and channel; taps beyond a filter's width are zero.
    """

    buckets: np.ndarray
    embeddings: np.ndarray
    filters: np.ndarray
    biases: np.ndarray
    output: np.ndarray
    intercept: np.ndarray

    def rows_of(self, buckets: np.ndarray) -> np.ndarray:
        """Return each bucket's row index in ``embeddings``."""
        indices = np.searchsorted(self.buckets, buckets)
        return np.where(
            np.append(self.buckets, -1)[indices] == buckets, indices, len(self.buckets)
        )

    def chances(self, token_ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Predict each text's class 1 probability from the concatenated embedding indices."""
        padded, offsets = self._pad(token_ids, lengths)
        pooled = np.concatenate([maxima for maxima, _ in self._pool(padded, offsets)])
        return sigmoid(self._hidden(pooled) @ self.output + self.intercept)

    def gradients(
        self, token_ids: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Compute the gradients of the mean log loss.

        Returns the gradients of ``weights``, the embedding indices used, and their gradients.
        """
        padded, offsets = self._pad(token_ids, lengths)
        pooled, positions = [], []
        for maxima, activations in self._pool(padded, offsets):
            pooled.append(maxima)
            positions.append(
                [a + activations[:, a:b].argmax(1) for a, b in pairwise(offsets)]
            )
        hidden = self._hidden(np.concatenate(pooled))
        positions = np.hstack(positions)
        errors = (sigmoid(hidden @ self.output + self.intercept) - labels) / len(labels)

        pooled_grad = errors[:, None] * self.output * (hidden > 0)
        used_ids = padded[positions[:, :, None] + np.arange(self.filters.shape[1])]
        filter_grad = np.einsum("df,dftbc->ftc", pooled_grad, self.embeddings[used_ids])
        filter_grad = filter_grad.reshape(-1, *self.filters.shape).sum(axis=0)
        dense_grads = [
            filter_grad,
            pooled_grad.sum(axis=0),
            errors @ hidden,
            errors.sum(keepdims=True),
        ]
        filters = np.resize(self.filters, (len(self.biases), *self.filters.shape[1:]))
        return (
            dense_grads,
            used_ids,
            (pooled_grad[:, :, None, None] * filters)[:, :, :, None],
        )

    @property
    def weights(self) -> list[np.ndarray]:
        """All trainable parameters except the embeddings."""
        return [self.filters, self.biases, self.output, self.intercept]

    def _pad(
        self, token_ids: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pad between texts so that no window spans two texts and empty texts still get one."""
        kernel_size = self.filters.shape[1]
        offsets = lengths_to_offsets(lengths + kernel_size)
        token_ids = np.column_stack([token_ids])
        padded = np.full(
            (offsets[-1] + kernel_size - 1, token_ids.shape[1]), len(self.buckets)
        )
        padded[concat_ranges(offsets[:-1] + kernel_size, lengths)] = token_ids
        return padded, offsets

    def _convolve(self, padded: np.ndarray) -> np.ndarray:
        """Compute each filter's activation for the window starting at each position."""
        word_vectors = sum(
            self.embeddings.take(token_ids, axis=0) for token_ids in padded.T
        )
        windows = np.lib.stride_tricks.sliding_window_view(
            word_vectors, self.filters.shape[1:]
        )
        flat_windows = np.ascontiguousarray(windows).reshape(len(windows), -1)
        return self.filters.reshape(len(self.filters), -1) @ flat_windows.T

    def _pool(
        self, padded: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the maxima per filter and text, and the remaining activations, for each of k ranks.

        Tied activations are masked together, so a repeated phrase counts only once.
        """
        activations = self._convolve(padded)
        for remaining in reversed(range(len(self.biases) // len(self.filters))):
            maxima = np.maximum.reduceat(activations, offsets[:-1], axis=1)
            yield maxima, activations
            if remaining:
                activations *= activations < np.repeat(
                    maxima * _ONE_MINUS_EPSILON, np.diff(offsets), axis=1
                )

    def _hidden(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum(pooled.T + self.biases, 0)


def train_network(
    buckets: np.ndarray, lengths: np.ndarray, labels: np.ndarray, config: TrainingConfig
) -> Network:
    """Train a network with Adam on class-balanced batches.

    ``buckets`` holds the concatenated word buckets of all texts. If either class is missing, the
    network predicts the smoothed class 1 prior for every text.
    """
    rng = np.random.default_rng(config.seed)
    network, tap_mask = _init_network(buckets, lengths, labels, config, rng)
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    if not all(map(len, class_indices)):
        network.output[:] = 0
        network.intercept[:] = np.log(
            (len(class_indices[1]) + 1) / (len(class_indices[0]) + 2)
        )
        return network

    token_ids = network.rows_of(buckets).astype(np.int32)
    offsets = lengths_to_offsets(lengths)
    moments = [
        (np.zeros_like(param), np.zeros_like(param)) for param in network.weights
    ]
    for step in range(1, config.steps + 1):
        batch = np.concatenate(
            [
                rng.choice(indices, config.batch_documents // 2)
                for indices in class_indices
            ]
        )
        batch_tokens = token_ids[concat_ranges(offsets[batch], lengths[batch])]
        dense_grads, used_ids, sparse_grads = network.gradients(
            batch_tokens, lengths[batch], labels[batch]
        )
        step_size = config.learning_rate * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        for param, grad, (mean, mean_sq) in zip(
            network.weights, dense_grads, moments, strict=True
        ):
            mean += 0.1 * (grad - mean)
            mean_sq += 0.001 * (grad**2 - mean_sq)
            param -= step_size * mean / (np.sqrt(mean_sq) + 1e-3)
        network.filters[:] *= tap_mask
        np.subtract.at(
            network.embeddings, used_ids, config.embedding_rate * sparse_grads
        )
        network.embeddings[-1] = 0
    return network


def _init_network(
    buckets: np.ndarray,
    lengths: np.ndarray,
    labels: np.ndarray,
    config: TrainingConfig,
    rng: np.random.Generator,
) -> tuple[Network, np.ndarray]:
    """Return a network with filters weighted towards the evidence channel, and their tap mask."""
    vocabulary, evidence = _word_evidence(
        buckets, lengths, labels, config.min_documents
    )
    embeddings = np.zeros((len(vocabulary) + 1, config.channels))
    embeddings[:-1] = rng.normal(0, 0.002, (len(vocabulary), config.channels))
    embeddings[:-1, 0] = evidence

    widths = np.repeat(config.widths, config.filters_per_width)
    tap_mask = (np.arange(widths.max()) < widths[:, None])[:, :, None]
    filters = rng.normal(0, 0.3, (len(widths), widths.max(), config.channels))
    filters[:, :, 0] = rng.uniform(0.5, 1.5, filters.shape[:2]) / widths[:, None]
    units = len(widths) * config.peaks
    weights = (
        filters * tap_mask,
        np.zeros(units),
        np.full(units, 0.5 / config.peaks),
        [-2.0],
    )
    arrays = (np.array(param, np.float32) for param in (embeddings, *weights))
    return Network(vocabulary, *arrays), tap_mask


def _word_evidence(
    buckets: np.ndarray, lengths: np.ndarray, labels: np.ndarray, min_documents: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets found in at least ``min_documents`` texts, and their evidence scores.

    A score is the bucket's smoothed positive rate, rescaled so the base rate is 0 and 100% is 1.
    """
    doc_buckets = [np.unique(doc) for doc in np.split(buckets, np.cumsum(lengths))]
    vocabulary, doc_freq = np.unique(np.concatenate(doc_buckets), return_counts=True)
    positive_buckets = np.concatenate(
        [doc_buckets[-1], *(doc_buckets[i] for i in np.flatnonzero(labels))]
    )
    positive_freq = np.bincount(
        np.searchsorted(vocabulary, positive_buckets), minlength=len(vocabulary)
    )
    prior = (labels.sum() + 1) / (len(labels) + 2)
    positive_rate = (positive_freq + _PRIOR_PSEUDOCOUNT * prior) / (
        doc_freq + _PRIOR_PSEUDOCOUNT
    )
    return (
        vocabulary[doc_freq >= min_documents],
        ((positive_rate - prior) / (1 - prior))[doc_freq >= min_documents],
    )
