"""A factorization machine: a linear model plus pairwise feature interactions.

Each interaction weight is the dot product of the two features' latent factor vectors. This makes
computing all interactions linear in the number of non-zero features, and gives a weight even to
pairs that never co-occur in training (Rendle, "Factorization machines", 2010).
"""

from dataclasses import dataclass

import numpy as np

from tillwatch.llm.additive import logistic
from tillwatch.llm.arrays import concat_ranges, segment_sums


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in CSR format: non-zero ``values``, their ``columns`` and row ``offsets``."""

    columns: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def dense(self, row_indices: np.ndarray, n_features: int) -> np.ndarray:
        """Return the selected rows as a dense matrix."""
        sizes = self.offsets[row_indices + 1] - self.offsets[row_indices]
        entries = concat_ranges(self.offsets[row_indices], sizes)
        matrix = np.zeros((len(row_indices), n_features), np.float32)
        matrix[np.repeat(np.arange(len(row_indices)), sizes), self.columns[entries]] = (
            self.values[entries]
        )
        return matrix


@dataclass(frozen=True)
class OptimizerSettings:
    """Training hyperparameters. Regularization penalties are relative to a single row's loss."""

    rank: int = 8
    steps: int = 1500
    batch_rows: int = 256
    weight_rate: float = 0.1
    factor_rate: float = 0.02
    weight_penalty: float = 0.03
    factor_penalty: float = 10.0
    seed: int = 0


@dataclass(frozen=True)
class FactorizationMachine:
    """A fitted model: a bias, one weight per feature and a rank-by-feature factor matrix."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Predict the probability of label 1 for each row."""
        linear = segment_sums(self.weights[rows.columns] * rows.values, rows.offsets)
        scaled = self.factors.take(rows.columns, axis=1) * rows.values
        interactions = segment_sums(scaled, rows.offsets) ** 2 - segment_sums(
            scaled**2, rows.offsets
        )
        return logistic(self.bias + linear + interactions.sum(axis=0) / 2)


def fit_factorization_machine(
    rows: SparseRows,
    labels: np.ndarray,
    n_features: int,
    settings: OptimizerSettings = OptimizerSettings(),
) -> FactorizationMachine:
    """Minimise the log loss with Adam, using L1 regularization on weights and L2 on factors."""
    rng = np.random.default_rng(settings.seed)
    bias, weights = (
        _AdamParameter(np.zeros(size), settings.weight_rate) for size in (1, n_features)
    )
    factors = _AdamParameter(
        rng.normal(0, 0.02, (settings.rank, n_features)), settings.factor_rate
    )
    for step in range(settings.steps if len(labels) else 0):
        batch = rng.integers(len(labels), size=settings.batch_rows)
        inputs = rows.dense(batch, n_features)
        # Unlike ``@``, einsum is single-threaded. Extra threads only busy-wait on matrices this small.
        squared_inputs = inputs**2
        factor_sums = np.einsum("rc,fc->fr", inputs, factors.value)
        self_interactions = np.einsum(
            "rc,c->r", squared_inputs, (factors.value**2).sum(axis=0)
        )
        interactions = (factor_sums**2).sum(axis=0) - self_interactions
        predictions = logistic(
            bias.value + np.einsum("rc,c->r", inputs, weights.value) + interactions / 2
        )
        errors = (predictions - labels[batch]).astype(np.float32) / len(batch)

        lr_scale = 1 - step / settings.steps
        l1_gradient = settings.weight_penalty * np.sign(weights.value) / len(labels)
        factor_coeffs = np.einsum(
            "r,rc->c", errors, squared_inputs
        ) - settings.factor_penalty / len(labels)
        bias.descend(errors.sum(), lr_scale)
        weights.descend(np.einsum("r,rc->c", errors, inputs) + l1_gradient, lr_scale)
        interaction_gradient = np.einsum("fr,rc->fc", factor_sums * errors, inputs)
        factors.descend(interaction_gradient - factor_coeffs * factors.value, lr_scale)
    return FactorizationMachine(
        float(bias.value[0]), weights.value.astype(float), factors.value.astype(float)
    )


class _AdamParameter:
    """A parameter array with Adam's first and second moment estimates of its gradient."""

    def __init__(self, value: np.ndarray, learning_rate: float):
        self.value = value.astype(np.float32)
        self.rate = learning_rate
        self.mean = self.square = 0.0
        self.steps = 0

    def descend(self, gradient: np.ndarray, lr_scale: float) -> None:
        """Apply one Adam update, with the learning rate scaled by ``lr_scale``."""
        self.steps += 1
        self.mean = 0.9 * self.mean + 0.1 * gradient
        self.square = 0.999 * self.square + 0.001 * gradient**2
        denominator = np.sqrt(self.square / (1 - 0.999**self.steps)) + 1e-8
        self.value -= (
            lr_scale * self.rate * self.mean / (1 - 0.9**self.steps) / denominator
        )
        # Flush tiny values to zero, since subnormal floats would slow down every multiplication.
        self.value[np.abs(self.value) < 1e-12] = 0
