"""Histogram-based gradient-boosted trees for binary classification, fitted on a bounded sample."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_BINS = 64


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(margins / 2))


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, stored one per array row.

    Node i sends values above its threshold to child 2i + 2 and all others to child 2i + 1.
    """

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row of features."""
        margins = np.full(len(rows), self.bias)
        row_indices = np.arange(len(rows))
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves
        ):
            nodes = np.zeros(len(rows), np.int64)
            for _ in range(len(features).bit_length()):
                nodes = (
                    2 * nodes
                    + 1
                    + (rows[row_indices, features[nodes]] > thresholds[nodes])
                )
            margins += leaves[nodes - len(features)]
        return sigmoid(margins)


def _best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    width: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
    l2_reg: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the last bin that goes left, for each node of a tree level."""
    n_features = binned.shape[1]
    flat_indices = (
        (nodes[:, None] * n_features + np.arange(n_features)) * _BINS + binned
    ).ravel()

    def sum_left_right(values: np.ndarray) -> np.ndarray:
        histogram = np.bincount(
            flat_indices, values.repeat(n_features), width * n_features * _BINS
        )
        left = histogram.reshape(width, n_features, _BINS).cumsum(axis=2)
        return np.stack((left, left[:, :, -1:] - left))

    gains = (sum_left_right(residuals) ** 2 / (sum_left_right(hessians) + l2_reg)).sum(
        axis=0
    )
    return np.divmod(gains.reshape(width, -1).argmax(axis=1), _BINS)


def fit_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 60,
    depth: int = 4,
    learning_rate: float = 0.2,
    l2_reg: float = 1.0,
) -> BoostedTrees:
    """Fit trees to the logistic loss using Newton steps. With no training rows, the model always predicts 0.5."""
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    shape = n_trees, 2**depth - 1
    model = BoostedTrees(
        bias, np.zeros(shape, np.int64), np.zeros(shape), np.zeros((n_trees, 2**depth))
    )
    if not len(rows):
        return model
    bin_edges = np.quantile(
        rows, np.arange(1, _BINS + 1) / _BINS, axis=0, method="lower"
    ).T.astype(float)
    bin_edges[:, -1] = np.inf
    binned = np.column_stack(
        [np.searchsorted(bounds, values) for bounds, values in zip(bin_edges, rows.T)]
    )

    margins = np.full(len(rows), bias)
    row_indices = np.arange(len(rows))
    for tree in range(n_trees):
        probabilities = sigmoid(margins)
        residuals = labels - probabilities
        hessians = probabilities * (1 - probabilities)
        nodes = np.zeros(len(rows), np.int64)
        for width in 2 ** np.arange(depth):
            features, bins = _best_splits(
                binned, nodes, width, residuals, hessians, l2_reg
            )
            model.features[tree, width - 1 : 2 * width - 1] = features
            model.thresholds[tree, width - 1 : 2 * width - 1] = bin_edges[
                features, bins
            ]
            nodes = 2 * nodes + (binned[row_indices, features[nodes]] > bins[nodes])
        newton_steps = np.bincount(nodes, residuals, 2**depth) / (
            np.bincount(nodes, hessians, 2**depth) + l2_reg
        )
        model.leaves[tree] = learning_rate * newton_steps
        margins += model.leaves[tree][nodes]
    return model
