"""Gradient-boosted trees for binary classification.

The trees are oblivious: all nodes at a level split on the same feature and threshold. A batch of
rows can therefore be scored with one vectorized comparison per level.
"""

from dataclasses import dataclass

import numpy as np

_NUM_BINS = 24
_LEAF_PENALTY = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble in which each tree has a feature and threshold per level and a value per leaf."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, columns: np.ndarray) -> np.ndarray:
        """Return the log odds of class 1 for ``columns`` of shape (n_features, n_samples)."""
        scores = np.zeros(columns.shape[1])
        for features, thresholds, leaf_values in zip(
            self.features, self.thresholds, self.leaves
        ):
            scores += leaf_values.take(_leaf_indices(columns, features, thresholds))
        return scores


def _leaf_indices(
    columns: np.ndarray, features: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    leaf_ids = np.zeros(columns.shape[1], np.uint8)
    for feature, threshold in zip(features, thresholds):
        leaf_ids += leaf_ids + (columns[feature] > threshold)
    return leaf_ids


def _find_best_split(
    bins: np.ndarray, leaf_ids: np.ndarray, residuals: np.ndarray, hessians: np.ndarray
) -> tuple[int, int]:
    """Return the feature and last left-side bin of the split with the highest total gain."""
    shape = (len(bins), leaf_ids.max() + 1, _NUM_BINS)
    hist_idx = (
        (np.arange(len(bins))[:, None] * shape[1] + leaf_ids) * _NUM_BINS + bins
    ).ravel()
    cum_residual, cum_hessian = (
        np.bincount(hist_idx, np.tile(values, len(bins)), np.prod(shape))
        .reshape(shape)
        .cumsum(axis=2)
        for values in (residuals, hessians)
    )
    gain = cum_residual**2 / (cum_hessian + _LEAF_PENALTY)
    gain += (cum_residual[..., -1:] - cum_residual) ** 2 / (
        cum_hessian[..., -1:] - cum_hessian + _LEAF_PENALTY
    )
    return divmod(int(gain.sum(axis=1).argmax()), _NUM_BINS)


def fit_trees(
    columns: np.ndarray,
    labels: np.ndarray,
    trees: int = 240,
    depth: int = 6,
    learning_rate: float = 0.25,
    rows_per_tree: int = 4000,
    seed: int = 0,
) -> BoostedTrees:
    """Fit an ensemble by Newton boosting on the log loss.

    Splits are chosen on rows sampled in proportion to their absolute residual.
    """
    rng = np.random.default_rng(seed)
    quantiles = np.linspace(0, 1, _NUM_BINS)[:-1]
    bin_edges = [
        np.unique(np.quantile(column, quantiles, method="lower")) for column in columns
    ]
    bins = np.array(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, columns)],
        np.uint8,
    )
    model = BoostedTrees(
        np.zeros((trees, depth), np.int64),
        np.zeros((trees, depth), columns.dtype),
        np.zeros((trees, 1 << depth)),
    )
    log_odds = np.zeros(len(labels))
    for features, thresholds, leaf_values in zip(
        model.features, model.thresholds, model.leaves
    ):
        predicted = 1 / (1 + np.exp(-log_odds))
        residuals = labels - predicted
        hessians = predicted * (1 - predicted)
        sample_prob = np.minimum(
            rows_per_tree * np.abs(residuals) / np.abs(residuals).sum(), 1
        )
        row_ids = np.flatnonzero(rng.random(len(labels)) < sample_prob)
        feature_ids = rng.permutation(len(bins))[: (len(bins) + 1) // 2]
        sampled_bins = bins[np.ix_(feature_ids, row_ids)]
        leaf_ids = np.zeros(len(row_ids), np.int64)
        weighted = (
            residuals[row_ids] / sample_prob[row_ids],
            hessians[row_ids] / sample_prob[row_ids],
        )
        for level in range(depth):
            best_idx, split_bin = _find_best_split(sampled_bins, leaf_ids, *weighted)
            features[level] = feature_ids[best_idx]
            thresholds[level] = bin_edges[feature_ids[best_idx]].take(
                split_bin, mode="clip"
            )
            leaf_ids = 2 * leaf_ids + (sampled_bins[best_idx] > split_bin)

        leaf_ids = _leaf_indices(columns, features, thresholds)
        leaf_values[:] = learning_rate * np.bincount(
            leaf_ids, residuals, len(leaf_values)
        )
        leaf_values /= np.bincount(leaf_ids, hessians, len(leaf_values)) + _LEAF_PENALTY
        log_odds += leaf_values[leaf_ids]
    return model
