"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np

_NUM_BINS = 128
_ROW_BATCH_SIZE = 1024


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert ``log_odds`` to probabilities without risk of overflow."""
    return 0.5 * (1 + np.tanh(np.asarray(log_odds, np.float64) / 2))


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for ensemble size, tree depth and regularisation."""

    trees: int = 60
    depth: int = 4
    learning_rate: float = 0.25
    l2: float = 1.0
    min_leaf_weight: float = 0.5


@dataclass(frozen=True)
class Ensemble:
    """Complete binary trees, one per array row. Node ``n`` has children ``2n`` and ``2n + 1``.

    The root is node 1. A sample goes right if its feature exceeds the node's threshold, so nodes
    that do not split have an infinite threshold. ``values`` is only used at the leaves.
    """

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    values: np.ndarray

    def log_odds(self, samples: np.ndarray) -> np.ndarray:
        """Predict class 1 log-odds. Each level of traversal is vectorised over samples and trees."""
        num_trees, num_nodes = self.values.shape
        tree_offsets = np.arange(num_trees) * num_nodes
        result = np.full(len(samples), self.prior)
        for start in range(0, len(samples), _ROW_BATCH_SIZE):
            batch = np.ascontiguousarray(samples[start : start + _ROW_BATCH_SIZE])
            row_offsets = np.arange(len(batch))[:, None] * batch.shape[1]
            node = np.ones((len(batch), num_trees), np.intp)
            for _ in range(num_nodes.bit_length() - 2):
                flat_index = tree_offsets + node
                feature_values = batch.take(
                    row_offsets + self.features.take(flat_index)
                )
                node = 2 * node + (feature_values > self.thresholds.take(flat_index))
            result[start : start + len(batch)] += self.values.take(
                tree_offsets + node
            ).sum(axis=1)
        return result


def fit_ensemble(
    samples: np.ndarray, labels: np.ndarray, config: BoostingConfig
) -> Ensemble:
    """Fit trees by Newton boosting on logistic loss. Empty input gives equal class probabilities."""
    edges = [_bin_edges(column) for column in samples.T]
    binned = [
        np.searchsorted(cuts, column)
        for cuts, column in zip(edges, samples.T, strict=True)
    ]
    shape = (config.trees, 2 << config.depth)
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    model = Ensemble(
        prior, np.zeros(shape, np.intp), np.full(shape, np.inf), np.zeros(shape)
    )

    log_odds = np.full(len(samples), prior)
    for features, thresholds, values in zip(
        model.features, model.thresholds, model.values
    ):
        probability = sigmoid(log_odds)
        residuals, hessians = labels - probability, probability * (1 - probability)
        node = np.ones(len(samples), np.intp)
        for level_start in 2 ** np.arange(config.depth):
            gains = _split_gains(
                binned, node - level_start, level_start, residuals, hessians, config
            )
            for node_offset in np.flatnonzero(gains.max(axis=1) > 1e-9):
                feature, split_bin = divmod(gains[node_offset].argmax(), _NUM_BINS)
                features[level_start + node_offset] = feature
                thresholds[level_start + node_offset] = edges[feature][split_bin]
            node = 2 * node + (
                samples[np.arange(len(samples)), features[node]] > thresholds[node]
            )
        residual_sum, hessian_sum = (
            np.bincount(node, stat, len(values)) for stat in (residuals, hessians)
        )
        values[:] = config.learning_rate * residual_sum / (hessian_sum + config.l2)
        log_odds += values[node]
    return model


def _bin_edges(column: np.ndarray) -> np.ndarray:
    """Compute quantile and equal-width bin edges, each midway between two observed values."""
    distinct = np.unique(column).astype(np.float64)
    if len(distinct) > _NUM_BINS:
        steps = np.linspace(0, 1, _NUM_BINS // 2, endpoint=False)
        candidates = np.concatenate(
            [np.quantile(column, steps), distinct[0] + steps * np.ptp(column)]
        )
        lower_indices = np.unique(np.searchsorted(distinct[1:-1], candidates, "right"))
    else:
        lower_indices = np.arange(len(distinct) - 1)
    return np.append(
        (distinct[lower_indices] + distinct[lower_indices + 1]) / 2, np.inf
    )


def _split_gains(
    binned: list[np.ndarray],
    node: np.ndarray,
    num_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
    config: BoostingConfig,
) -> np.ndarray:
    """Compute the gain from splitting after each bin of each feature, for every node in a level."""
    flat_indices = [node * _NUM_BINS + bins for bins in binned]

    def cumulative_histograms(values: np.ndarray) -> np.ndarray:
        histograms = [
            np.bincount(idx, values, num_nodes * _NUM_BINS).reshape(
                num_nodes, _NUM_BINS
            )
            for idx in flat_indices
        ]
        return np.stack(histograms, axis=1).cumsum(axis=2)

    def score_leaf(residual_sum: np.ndarray, hessian_sum: np.ndarray) -> np.ndarray:
        return residual_sum**2 / (hessian_sum + config.l2)

    left_residual = cumulative_histograms(residuals)
    left_hessian = cumulative_histograms(hessians)
    total_residual = left_residual[..., -1:]
    total_hessian = left_hessian[..., -1:]
    split_score = score_leaf(left_residual, left_hessian) + score_leaf(
        total_residual - left_residual, total_hessian - left_hessian
    )
    is_valid = (
        np.minimum(left_hessian, total_hessian - left_hessian) >= config.min_leaf_weight
    )
    return np.where(
        is_valid, split_score - score_leaf(total_residual, total_hessian), 0
    ).reshape(num_nodes, -1)
