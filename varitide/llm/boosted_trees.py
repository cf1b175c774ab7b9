"""Gradient-boosted trees with logistic loss, small enough to serialize in a task closure.

The trees are symmetric (oblivious): all nodes at a level share the same split. Scoring a tree
therefore takes a few vectorized comparisons and runs in the same pass that parses the pages.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_BINS = 32
_L2_PENALTY = 2.0


class BoostedTrees(NamedTuple):
    """A tree ensemble, stored as each tree's per-level features and thresholds and leaf values."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Predict log-odds from a matrix of shape ``(n_features, n_examples)``."""
        scores = np.zeros(feature_matrix.shape[1])
        for features, thresholds, leaf_values in zip(*self):
            leaf_ids = np.zeros(feature_matrix.shape[1], np.int16)
            for feature, threshold in zip(features, thresholds):
                leaf_ids = 2 * leaf_ids + (feature_matrix[feature] > threshold)
            scores += leaf_values[leaf_ids]
        return scores


def fit_trees(
    feature_matrix: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 60,
    depth: int = 5,
    learning_rate: float = 0.4,
) -> BoostedTrees:
    """Fit by Newton boosting on binned features, sampling half of the features for each tree."""
    rng = np.random.default_rng(0)
    bin_edges = [_compute_bin_edges(values) for values in feature_matrix]
    bins = [
        np.searchsorted(edges, values)
        for edges, values in zip(bin_edges, feature_matrix)
    ]
    scores, trees = np.zeros(len(labels)), []
    for _ in range(n_trees):
        probabilities = 1 / (1 + np.exp(-scores))
        residuals, hessians = labels - probabilities, probabilities * (
            1 - probabilities
        )
        candidates = rng.permutation(len(feature_matrix))[
            : (len(feature_matrix) + 1) // 2
        ]
        leaf_ids, features, thresholds = np.zeros(len(labels), np.int64), [], []
        for level in range(depth):
            gains = [
                _compute_split_gains(
                    leaf_ids * _BINS + bins[f], level, residuals, hessians
                )
                for f in candidates
            ]
            best_candidate, split_bin = np.unravel_index(
                np.argmax(gains), np.shape(gains)
            )
            feature = candidates[best_candidate]
            features.append(feature)
            thresholds.append(bin_edges[feature][split_bin])
            leaf_ids = 2 * leaf_ids + (bins[feature] > split_bin)
        leaf_sums = [
            np.bincount(leaf_ids, values, 2**depth) for values in (residuals, hessians)
        ]
        leaf_values = learning_rate * leaf_sums[0] / (leaf_sums[1] + _L2_PENALTY)
        scores += leaf_values[leaf_ids]
        trees.append((features, thresholds, leaf_values))
    return BoostedTrees(*map(np.array, zip(*trees)))


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return the upper edges of all quantile bins except the last.

    The minimum is included as an edge so that a rare binary feature can still be split on.
    """
    return np.quantile(values, np.linspace(0, 1, _BINS)[:-1], method="lower")


def _compute_split_gains(
    leaf_bin_ids: np.ndarray, level: int, residuals: np.ndarray, hessians: np.ndarray
) -> np.ndarray:
    """Return the gain of each candidate split on one feature, summed over the current leaves."""
    cum_residual, cum_hessian = (
        np.bincount(leaf_bin_ids, values, 2**level * _BINS)
        .reshape(-1, _BINS)
        .cumsum(axis=1)
        for values in (residuals, hessians)
    )
    left = cum_residual**2 / (cum_hessian + _L2_PENALTY)
    right = (cum_residual[:, -1:] - cum_residual) ** 2 / (
        cum_hessian[:, -1:] - cum_hessian + _L2_PENALTY
    )
    return (left + right).sum(axis=0)[:-1]
