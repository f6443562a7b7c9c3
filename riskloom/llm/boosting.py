"""Gradient-boosted trees and isotonic calibration, fitted on a small matrix of dense features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_BINS = 64
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees stored in heap order. A row goes right if its feature exceeds the split threshold."""

    base: float
    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        matrix: np.ndarray,
        labels: np.ndarray,
        n_trees: int = 40,
        depth: int = 3,
        learning_rate: float = 0.25,
    ) -> BoostedTrees:
        """Fit by Newton boosting on the logistic loss, choosing splits from histograms over quantile bins."""
        edges = np.array([_bin_edges(column) for column in matrix.T])
        bins = np.column_stack(
            [
                np.searchsorted(col_edges, column)
                for col_edges, column in zip(edges, matrix.T, strict=True)
            ]
        )
        base_margin = float(np.log((labels.sum() + 0.5) / ((1 - labels).sum() + 0.5)))
        margins = np.full(len(labels), base_margin)
        trees = []
        for _ in range(n_trees):
            probs = 1 / (1 + np.exp(-margins))
            features, split_bins, leaf_values, leaf_indices = _grow_tree(
                bins, labels - probs, probs * (1 - probs), depth
            )
            margins += learning_rate * leaf_values[leaf_indices]
            trees.append(
                (features, edges[features, split_bins], learning_rate * leaf_values)
            )
        return cls(
            base_margin, *(np.array(field) for field in zip(*trees, strict=True))
        )

    def margins(self, matrix: np.ndarray) -> np.ndarray:
        """Predict the log odds of each row."""
        rows = np.arange(len(matrix))[:, None]
        trees = np.arange(len(self.leaves))
        n_internal = self.cuts.shape[1]
        nodes = np.zeros((len(matrix), len(trees)), np.int64)
        for _ in range(n_internal.bit_length()):
            nodes = (
                2 * nodes
                + 1
                + (matrix[rows, self.features[trees, nodes]] > self.cuts[trees, nodes])
            )
        return self.base + self.leaves[trees, nodes - n_internal].sum(axis=1)


def _bin_edges(column: np.ndarray) -> np.ndarray:
    """Return each bin's upper edge: the midpoint of a quantile and the next value, or infinity for unused bins."""
    values = np.append(np.unique(column), np.inf)
    indices = np.unique(
        np.searchsorted(
            values, np.quantile(column, np.linspace(0, 1, _BINS), method="lower")
        )
    )
    return np.pad(
        (values[indices] + values[indices + 1]) / 2,
        (0, _BINS - len(indices)),
        constant_values=np.inf,
    )


def _grow_tree(
    bins: np.ndarray, gradients: np.ndarray, hessians: np.ndarray, depth: int
) -> tuple[np.ndarray, ...]:
    """Grow one tree level by level.

    Returns each node's split feature and split bin (the last bin that goes left), the leaf values, and each row's
    leaf index.
    """
    n_rows, n_features = bins.shape
    flat_bins = bins + np.arange(n_features) * _BINS
    total_bins = n_features * _BINS
    weights = [np.repeat(values, n_features) for values in (gradients, hessians)]
    node, best_splits = np.zeros(n_rows, np.int64), []
    for level in range(depth):
        hist_indices = (node[:, None] * total_bins + flat_bins).ravel()
        left_grad, left_hess = (
            np.bincount(hist_indices, w, total_bins << level)
            .reshape(-1, _BINS)
            .cumsum(axis=1)
            for w in weights
        )
        right_grad = left_grad[:, -1:] - left_grad
        right_hess = left_hess[:, -1:] - left_hess
        gains = left_grad**2 / (left_hess + _L2_PENALTY) + right_grad**2 / (
            right_hess + _L2_PENALTY
        )
        best_splits.append(gains.reshape(-1, total_bins).argmax(axis=1))
        feature, split_bin = np.divmod(best_splits[-1][node], _BINS)
        node = 2 * node + (bins[np.arange(n_rows), feature] > split_bin)
    leaf_values = np.bincount(node, gradients, 2**depth) / (
        np.bincount(node, hessians, 2**depth) + _L2_PENALTY
    )
    return *np.divmod(np.concatenate(best_splits), _BINS), leaf_values, node


@dataclass(frozen=True)
class IsotonicCalibration:
    """A non-decreasing, piecewise-linear mapping from margins to probabilities."""

    margins: np.ndarray
    probabilities: np.ndarray

    @classmethod
    def fit(cls, margins: np.ndarray, labels: np.ndarray) -> IsotonicCalibration:
        """Fit by pooling adjacent violators (PAVA). Each pool yields one point: its mean margin and positive rate."""
        unique_margins, inverse, counts = np.unique(
            margins, return_inverse=True, return_counts=True
        )
        pools: list[np.ndarray] = []
        for current in np.column_stack(
            [counts, np.bincount(inverse, labels), unique_margins * counts]
        ):
            while pools and pools[-1][1] * current[0] > current[1] * pools[-1][0]:
                current = current + pools.pop()
            pools.append(current)
        sizes, positives, margin_sums = np.array(pools).T
        return cls(margin_sums / sizes, positives / sizes)

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return np.interp(margins, self.margins, self.probabilities)
