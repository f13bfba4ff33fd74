"""Gradient-boosted trees and score calibration for binary classification on a few thousand examples."""

from dataclasses import dataclass

import numpy as np

from riskloom.llm.odds import sigmoid

_MAX_SPLIT_CANDIDATES = 32
_L2 = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees in heap order. A row goes right if its feature exceeds the node's threshold in ``cuts``."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Return the predicted log odds for each row of the feature matrix."""
        n_trees, n_internal = self.cuts.shape
        trees = np.arange(n_trees)
        nodes = np.zeros((len(samples), n_trees), np.int64)
        for _ in range(n_internal.bit_length()):
            nodes = (
                2 * nodes
                + 1
                + (
                    np.take_along_axis(samples, self.features[trees, nodes], 1)
                    > self.cuts[trees, nodes]
                )
            )
        return self.leaves[trees, nodes - n_internal].sum(axis=1)


def fit_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 60,
    depth: int = 5,
    learning_rate: float = 0.3,
) -> BoostedTrees:
    """Fit trees by Newton boosting on the logistic loss, growing each level by level from gradient histograms."""
    thresholds = np.quantile(
        samples, np.linspace(0, 1, _MAX_SPLIT_CANDIDATES), axis=0, method="lower"
    ).T
    bins = np.column_stack(
        [
            np.searchsorted(bin_edges, column)
            for bin_edges, column in zip(thresholds, samples.T)
        ]
    )
    hist_indices = bins + np.arange(samples.shape[1]) * _MAX_SPLIT_CANDIDATES
    margins, trees = np.zeros(len(samples)), []
    for _ in range(n_trees):
        probabilities = sigmoid(margins)
        gradients = labels - probabilities
        hessians = probabilities * (1 - probabilities)
        nodes = np.zeros(len(samples), np.int64)
        splits = []
        for level in range(depth):
            splits.append(
                _find_best_splits(
                    nodes[:, None] * thresholds.size + hist_indices,
                    2**level,
                    gradients,
                    hessians,
                )
            )
            feature, split_bin = np.divmod(splits[-1][nodes], _MAX_SPLIT_CANDIDATES)
            nodes = 2 * nodes + (bins[np.arange(len(samples)), feature] > split_bin)
        leaf_values = np.bincount(nodes, gradients, 2**depth) / (
            np.bincount(nodes, hessians, 2**depth) + _L2
        )
        margins += learning_rate * leaf_values[nodes]
        tree_splits = np.concatenate(splits)
        trees.append(
            (
                tree_splits // _MAX_SPLIT_CANDIDATES,
                thresholds.ravel()[tree_splits],
                learning_rate * leaf_values,
            )
        )
    return BoostedTrees(*map(np.array, zip(*trees)))


def _find_best_splits(
    hist_indices: np.ndarray, n_nodes: int, gradients: np.ndarray, hessians: np.ndarray
) -> np.ndarray:
    """Return the highest-gain split for each node as a flattened (feature, bin) index."""
    shape = (n_nodes, hist_indices.shape[1], _MAX_SPLIT_CANDIDATES)
    cum_gradient, cum_hessian = (
        np.bincount(hist_indices.ravel(), np.repeat(values, shape[1]), np.prod(shape))
        .reshape(shape)
        .cumsum(axis=2)
        for values in (gradients, hessians)
    )
    left_gain = cum_gradient**2 / (cum_hessian + _L2)
    right_gain = (cum_gradient[..., -1:] - cum_gradient) ** 2 / (
        cum_hessian[..., -1:] - cum_hessian + _L2
    )
    return (left_gain + right_gain).reshape(n_nodes, -1).argmax(axis=1)


def fit_calibration(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map held-out margins to calibrated log odds (Platt scaling; Platt, 1999)."""
    n_positive = labels.sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (len(labels) - n_positive + 2)
    )
    design_matrix = np.column_stack([margins, np.ones(len(margins))])
    weights = np.zeros(2)
    for _ in range(30):
        probabilities = sigmoid(design_matrix @ weights)
        hessian = design_matrix.T * (
            probabilities * (1 - probabilities)
        ) @ design_matrix + 1e-6 * np.eye(2)
        weights += np.linalg.solve(hessian, design_matrix.T @ (targets - probabilities))
    return float(weights[0]), float(weights[1])
