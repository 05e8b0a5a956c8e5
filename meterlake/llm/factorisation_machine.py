"""A second-order factorisation machine for binary classification.

Each pairwise interaction is weighted by the dot product of the two features' factor vectors. For
each factor, the sum over all pairs is ((sum of terms) ** 2 - (sum of squared terms)) / 2, which can
be computed in linear time.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# The feature indices and values of one example, which must have at least one feature.
SparseRow = tuple[np.ndarray, np.ndarray]

_STEPS = 400
_BATCH_SIZE = 64
_LEARNING_RATE = 0.03
_PENALTY = 1e-3


@dataclass(frozen=True)
class FactorisationMachine:
    """A fitted model. `table` has one row per feature: its linear weight, then its factors."""

    bias: float
    table: np.ndarray

    def probability(self, row: SparseRow) -> float:
        indices, values = row
        margins, _ = _compute_margins(
            self.table[indices] * values[:, None], np.zeros(1, int)
        )
        return float(sigmoid(self.bias + margins[0]))


def sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margin)


def fit_factorisation_machine(
    rows: Sequence[SparseRow], labels: np.ndarray, n_features: int, rank: int
) -> FactorisationMachine:
    """Minimise the logistic loss with Adam, over a fixed number of seeded minibatches."""
    rng = np.random.default_rng(0)
    # Store the bias in an extra last row so that a single update covers all parameters.
    params = np.zeros((n_features + 1, 1 + rank), np.float32)
    params[:-1, 1:] = rng.normal(0, 0.01, (n_features, rank))
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, _STEPS + 1):
        batch = rng.integers(len(rows), size=_BATCH_SIZE)
        gradient = _compute_gradient(params, [rows[i] for i in batch], labels[batch])
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        # A large epsilon prevents a word seen only once from getting a full-size update.
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-3)
        )
        params -= _LEARNING_RATE * min(1, 2 - 2 * (step - 1) / _STEPS) * direction
    return FactorisationMachine(float(params[-1, 0]), params[:-1])


def _compute_margins(
    terms: np.ndarray, row_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each example's margin (linear plus pairwise, without bias) and its column sums.

    `terms` holds the parameter rows multiplied by their feature values.
    """
    sums = np.add.reduceat(terms, row_offsets)
    sums_of_squares = np.add.reduceat(terms[:, 1:] ** 2, row_offsets)
    return sums[:, 0] + 0.5 * (sums[:, 1:] ** 2 - sums_of_squares).sum(axis=1), sums


def _compute_gradient(
    params: np.ndarray, rows: Sequence[SparseRow], labels: np.ndarray
) -> np.ndarray:
    indices, values = map(np.concatenate, zip(*rows))
    lengths = np.array([len(row[0]) for row in rows])
    terms = params[indices] * values[:, None]
    margins, sums = _compute_margins(terms, np.cumsum(lengths) - lengths)
    errors = (sigmoid(params[-1, 0] + margins) - labels) / len(rows)
    feature_grads = np.repeat(sums, lengths, axis=0) - terms
    feature_grads[:, 0] = 1
    feature_grads *= (np.repeat(errors, lengths) * values)[:, None]
    gradient = _PENALTY * params
    for column in range(params.shape[1]):
        gradient[:, column] += np.bincount(
            indices, feature_grads[:, column], len(params)
        )
    gradient[-1, 0] = errors.sum()
    return gradient
