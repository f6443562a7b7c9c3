"""Multinomial logistic regression over sparse binary features, fitted on a small set of examples."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

import numpy as np

from riskloom.llm.arrays import softmax

_STEPS = 120
_LEARNING_RATE = 0.5
_L2_PENALTY = 0.02


@dataclass(frozen=True)
class SparseBinaryMatrix:
    """A binary matrix in coordinate (COO) format, with ones at the paired ``rows`` and ``columns`` indices."""

    n_rows: int
    rows: np.ndarray
    columns: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply this matrix by the transpose of ``weights``."""
        return np.column_stack(
            [
                np.bincount(self.rows, weight_row[self.columns], self.n_rows)
                for weight_row in weights
            ]
        )


@dataclass(frozen=True)
class SparseLogisticRegression:
    """A multinomial logistic regression model with one weight vector and one bias per class."""

    weights: np.ndarray
    biases: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: SparseBinaryMatrix,
        labels: np.ndarray,
        n_classes: int,
        n_features: int,
    ) -> SparseLogisticRegression:
        """Minimize L2-regularized cross-entropy with AdaGrad, whose step sizes suit both rare and common features."""
        model = cls(np.zeros((n_classes, n_features)), np.zeros(n_classes))
        transposed = SparseBinaryMatrix(n_features, examples.columns, examples.rows)
        accumulators = [
            np.full_like(model.weights, 1e-8),
            np.full_like(model.biases, 1e-8),
        ]
        for _ in range(_STEPS):
            errors = model.probabilities(examples)
            errors[np.arange(len(labels)), labels] -= 1
            gradients = [
                transposed.times(errors.T.copy()).T + _L2_PENALTY * model.weights,
                errors.sum(axis=0),
            ]
            for params, gradient, accumulator in zip(
                (model.weights, model.biases), gradients, accumulators, strict=True
            ):
                accumulator += gradient**2
                params -= _LEARNING_RATE * gradient / np.sqrt(accumulator)
        return model

    def calibration(
        self, examples: SparseBinaryMatrix, labels: np.ndarray
    ) -> tuple[float, float]:
        """Grid-search the temperature and class 0 bias shift that minimize log loss on held-out examples."""
        logits = examples.times(self.weights) + self.biases
        class0_one_hot = np.eye(len(self.biases))[0]

        def log_loss(params: tuple[float, float]) -> float:
            probs = softmax(logits / params[0] + params[1] * class0_one_hot)
            return -np.log(probs[np.arange(len(labels)), labels] + 1e-12).sum()

        return min(
            product(np.geomspace(0.5, 2, 7), np.linspace(-3, 3, 13)), key=log_loss
        )

    def calibrated(
        self, temperature: float, bias_shift: float
    ) -> SparseLogisticRegression:
        """Return a copy of the model with the temperature and bias shift from ``calibration`` applied."""
        class0_one_hot = np.eye(len(self.biases))[0]
        return SparseLogisticRegression(
            self.weights / temperature,
            self.biases / temperature + bias_shift * class0_one_hot,
        )

    def probabilities(self, examples: SparseBinaryMatrix) -> np.ndarray:
        """Return the predicted class probabilities for each row."""
        return softmax(examples.times(self.weights) + self.biases)
