"""Cumulative-link ordinal regression on sparse features.

One weight vector gives each example a latent score, and ordered thresholds divide that scale into
grades: the probability of exceeding grade k is sigmoid(score - thresholds[k]).
"""

import numpy as np

from meterlake.llm.factorisation_machine import sigmoid

# Sparse matrix in COO format: example indices, feature indices and non-zero values.
SparseEntries = tuple[np.ndarray, np.ndarray, np.ndarray]

_STEPS = 1000
_STEP_SIZE = 1.5
_MIN_THRESHOLD_GAP = 0.05


def compute_grade_probabilities(
    scores: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Return a probability matrix with one row per score and one column per grade."""
    return np.diff(sigmoid(thresholds - scores[:, None]), prepend=0, append=1)


def fit_ordinal(
    entries: SparseEntries, grades: np.ndarray, n_features: int, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by L1-regularised maximum likelihood.

    `penalty` is in nats per unit of weight. Grades must be consecutive integers starting at 0.
    Proximal Adagrad zeroes the weights whose likelihood gain is less than their penalty.
    """
    example_indices, feature_indices, values = entries
    weights = np.zeros(n_features)
    thresholds = np.arange(grades.max(initial=0), dtype=float)
    weight_accum = np.ones(n_features)
    threshold_accum = np.ones(len(thresholds))
    for _ in range(_STEPS if len(thresholds) else 0):
        scores = np.bincount(
            example_indices, weights[feature_indices] * values, len(grades)
        )
        score_grad, threshold_grad = _compute_gradients(scores, thresholds, grades)

        gradient = np.bincount(
            feature_indices, score_grad[example_indices] * values, n_features
        )
        weight_accum += gradient**2
        learning_rate = _STEP_SIZE / np.sqrt(weight_accum)
        updated = weights - learning_rate * gradient
        weights = np.sign(updated) * np.maximum(
            np.abs(updated) - learning_rate * penalty, 0
        )

        # Parameterise by the first threshold and the gaps after it, keeping the gaps positive.
        gradient = np.cumsum(threshold_grad[::-1])[::-1]
        threshold_accum += gradient**2
        gaps = np.diff(thresholds, prepend=0) - _STEP_SIZE * gradient / np.sqrt(
            threshold_accum
        )
        gaps[1:] = np.maximum(
            gaps[1:], np.maximum(np.diff(thresholds) / 2, _MIN_THRESHOLD_GAP)
        )
        thresholds = np.cumsum(gaps)
    return weights, thresholds


def _compute_gradients(
    scores: np.ndarray, thresholds: np.ndarray, grades: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the negative log-likelihood gradients with respect to the scores and thresholds."""
    bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
    lower_cdf = sigmoid(bounds[grades] - scores)
    upper_cdf = sigmoid(bounds[grades + 1] - scores)
    likelihood = np.maximum(upper_cdf - lower_cdf, 1e-12)
    bound_grad = np.bincount(
        grades, lower_cdf * (1 - lower_cdf) / likelihood, len(bounds)
    )
    bound_grad -= np.bincount(
        grades + 1, upper_cdf * (1 - upper_cdf) / likelihood, len(bounds)
    )
    return 1 - upper_cdf - lower_cdf, bound_grad[1:-1]
