"""Gradient-boosted trees with logistic loss (Friedman, 2001), on binned integer features."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from matinee.llm.kernels.calibration import sigmoid

N_BINS = 64

_LEARNING_RATE = 0.3
_L2_REGULARIZATION = 1.0


class DecisionTree(NamedTuple):
    """A full binary tree. ``splits`` has each node's feature index and threshold by depth; ``leaves`` has leaf values."""

    splits: list[tuple[np.ndarray, np.ndarray]]
    leaves: np.ndarray


def fit_boosted_trees(
    features: np.ndarray, labels: np.ndarray, n_trees: int = 60, depth: int = 4
) -> list[DecisionTree]:
    """Fit each tree as a Newton step on the residuals of the previous trees. Feature values must be below ``N_BINS``."""
    trees, scores = [], np.zeros(len(labels))
    for _ in range(n_trees):
        probabilities = sigmoid(scores)
        gradients, hessians = labels - probabilities, probabilities * (
            1 - probabilities
        )
        splits, nodes = [], np.zeros(len(labels), np.int64)
        for level in range(depth):
            splits.append(
                _find_best_splits(features, nodes, 1 << level, gradients, hessians)
            )
            nodes = _route_to_children(features, nodes, *splits[-1])
        grad_sums, hess_sums = (
            np.bincount(nodes, values, 1 << depth) for values in (gradients, hessians)
        )
        trees.append(
            DecisionTree(
                splits, _LEARNING_RATE * grad_sums / (hess_sums + _L2_REGULARIZATION)
            )
        )
        scores += trees[-1].leaves[nodes]
    return trees


def predict_scores(trees: list[DecisionTree], features: np.ndarray) -> np.ndarray:
    scores = np.zeros(len(features))
    for tree in trees:
        nodes = np.zeros(len(features), np.int64)
        for split in tree.splits:
            nodes = _route_to_children(features, nodes, *split)
        scores += tree.leaves[nodes]
    return scores


def _route_to_children(
    features: np.ndarray,
    nodes: np.ndarray,
    split_features: np.ndarray,
    thresholds: np.ndarray,
) -> np.ndarray:
    return 2 * nodes + (
        features[np.arange(len(nodes)), split_features[nodes]] > thresholds[nodes]
    )


def _find_best_splits(
    features: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Find the feature and threshold with the highest gain for each node at one depth, using histograms."""
    n_features = features.shape[1]
    bin_indices = (
        (nodes[:, None] * n_features + np.arange(n_features)) * N_BINS + features
    ).ravel()

    def build_cumulative_histogram(values: np.ndarray) -> np.ndarray:
        histogram = np.bincount(
            bin_indices, np.repeat(values, n_features), n_nodes * n_features * N_BINS
        )
        return histogram.reshape(n_nodes, n_features, N_BINS).cumsum(axis=2)

    left_grad = build_cumulative_histogram(gradients)
    left_hess = build_cumulative_histogram(hessians)
    child_sums = (
        (left_grad, left_hess),
        (left_grad[..., -1:] - left_grad, left_hess[..., -1:] - left_hess),
    )
    gains = sum(
        grad_sum**2 / (hess_sum + _L2_REGULARIZATION)
        for grad_sum, hess_sum in child_sums
    )
    return np.divmod(gains.reshape(n_nodes, -1).argmax(axis=1), N_BINS)
