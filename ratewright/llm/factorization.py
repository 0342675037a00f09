"""A factorization machine (Rendle, 2010) for binary classification."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from ratewright.llm import arrays

BATCH_ROWS = 256
LEARNING_RATE = 0.5
FACTOR_LEARNING_RATE = 0.1

# Convergence is checked at epoch boundaries, with at least this many steps between checks.
MIN_STEPS = 200

# Unused factors decay. Flush them to 0 below this threshold to avoid slow subnormal arithmetic.
EPSILON = 1e-12


class Features(NamedTuple):
    """Sparse feature matrix stored as per-row entry counts, column indices and values."""

    lengths: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    @classmethod
    def of(cls, matrix: np.ndarray) -> "Features":
        rows, columns = matrix.nonzero()
        return cls(
            np.count_nonzero(matrix, 1), columns, matrix[rows, columns], matrix.shape[1]
        )

    def squared(self) -> "Features":
        return self._replace(values=np.square(self.values))

    def row_sums(self, vector: np.ndarray) -> np.ndarray:
        """Compute the matrix-vector product ``X @ vector``."""
        products = self.values * vector.take(self.columns)
        nonempty = np.flatnonzero(self.lengths)
        sums = np.zeros(len(self.lengths), products.dtype)
        sums[nonempty] = np.add.reduceat(
            products, arrays.lengths_to_offsets(self.lengths)[nonempty]
        )
        return sums

    def column_sums(self, vector: np.ndarray) -> np.ndarray:
        """Compute the vector-matrix product ``vector @ X``."""
        products = self.values * vector.repeat(self.lengths)
        sums = np.zeros(self.width, products.dtype)
        np.add.at(sums, self.columns, products)
        return sums


class FactorizationMachine(NamedTuple):
    """Linear feature weights plus pairwise interactions given by dot products of latent factors."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def logits(self, features: Features | np.ndarray) -> np.ndarray:
        sparse = features if isinstance(features, Features) else Features.of(features)
        return _forward(self, sparse)[0]

    def probabilities(self, features: Features | np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(features))


def train(
    get_features: Callable[[np.ndarray], Features],
    labels: np.ndarray,
    sample_weight: np.ndarray,
    rank: int,
    weight_penalty: float,
    factor_penalty: float,
    tolerance: float = 0.01,
    seed: int = 0,
) -> FactorizationMachine:
    """Minimize logistic loss with AdaGrad until the relative improvement is below ``tolerance``.

    ``get_features`` returns the features for the given row indices. Weights use L1 regularization,
    which keeps most of them at exactly 0, and factors use L2 regularization.
    """
    rng = np.random.default_rng(seed)
    total_weight = max(float(sample_weight.sum()), 1.0)
    n_features = get_features(np.zeros(0, np.int64)).width
    pos_weight = float(sample_weight @ labels)
    has_both_labels = 0 < pos_weight < total_weight
    model = FactorizationMachine(
        np.log(
            [(pos_weight + 0.1) / (total_weight - pos_weight + 0.9)], dtype=np.float32
        ),
        np.zeros(n_features, np.float32),
        rng.normal(0, 0.01 * has_both_labels, (n_features, rank)).astype(
            np.float32, order="F"
        ),
    )
    sq_grad_sums = FactorizationMachine(*(np.full_like(param, 1e-8) for param in model))
    learning_rates = LEARNING_RATE, LEARNING_RATE, FACTOR_LEARNING_RATE
    prev_objective = np.inf
    while has_both_labels:
        losses = []
        for batch in _make_batches(len(labels), rng):
            loss, grads = _compute_loss_and_gradient(
                model, get_features(batch), labels[batch], sample_weight[batch]
            )
            scale = len(labels) / (len(batch) * total_weight)
            grads = FactorizationMachine(*(scale * grad for grad in grads))
            grads.factors[:] += factor_penalty / total_weight * model.factors
            for param, grad, sq_grad_sum, lr in zip(
                model, grads, sq_grad_sums, learning_rates
            ):
                sq_grad_sum += np.square(grad)
                param -= lr * grad / np.sqrt(sq_grad_sum)
            shrink = (
                LEARNING_RATE
                * weight_penalty
                / total_weight
                / np.sqrt(sq_grad_sums.weights)
            )
            model.weights[:] -= np.clip(model.weights, -shrink, shrink)
            model.factors[:] *= np.abs(model.factors) > EPSILON
            losses.append(scale * loss)
        penalty = weight_penalty * np.abs(model.weights).sum()
        penalty += factor_penalty * np.square(model.factors).sum() / 2
        objective = np.mean(losses) + penalty / total_weight
        if not objective < (1 - tolerance) * prev_objective:
            break
        prev_objective = objective
    return model


def _make_batches(count: int, rng: np.random.Generator) -> list[np.ndarray]:
    batches = []
    while len(batches) < MIN_STEPS:
        batches += np.array_split(rng.permutation(count), -(-count // BATCH_ROWS))
    return batches


def _forward(
    model: FactorizationMachine, features: Features
) -> tuple[np.ndarray, np.ndarray]:
    """Return the logits for a batch and the per-row sums of each latent factor.

    The pairwise interaction term is computed as (square of the sum - sum of the squares) / 2.
    """
    factor_sums = np.array([features.row_sums(factor) for factor in model.factors.T])
    sum_of_squares = features.squared().row_sums(np.square(model.factors).sum(axis=1))
    interactions = (np.square(factor_sums).sum(axis=0) - sum_of_squares) / 2
    return model.bias + features.row_sums(model.weights) + interactions, factor_sums


def _compute_loss_and_gradient(
    model: FactorizationMachine,
    features: Features,
    labels: np.ndarray,
    sample_weight: np.ndarray,
) -> tuple[float, FactorizationMachine]:
    """Return the total weighted logistic loss for a batch and its gradient."""
    logits, factor_sums = _forward(model, features)
    errors = (sample_weight * (_sigmoid(logits) - labels)).astype(np.float32)
    factor_grads = -features.squared().column_sums(errors)[:, None] * model.factors
    for grad, factor_sum in zip(factor_grads.T, factor_sums):
        grad += features.column_sums(errors * factor_sum)
    loss = float(sample_weight @ (np.logaddexp(0, logits) - labels * logits))
    return loss, FactorizationMachine(
        errors.sum(keepdims=True), features.column_sums(errors), factor_grads
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
