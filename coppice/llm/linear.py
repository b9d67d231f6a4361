"""Linear classifiers for in-memory training sets, fitted with the damped Newton method."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

LossFunction = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def sigmoid(scores: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * scores)


def _minimise_loss(
    features: np.ndarray, loss_fn: LossFunction, penalty: float
) -> tuple[np.ndarray, float]:
    """Return the weights and intercept that minimise the L2-regularised loss.

    ``loss_fn`` returns the loss and its first and second derivatives for each score.
    """
    l2_penalties = np.append(np.full(features.shape[1], penalty), penalty * 1e-3)

    def evaluate(params: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        losses, score_gradients, score_hessians = loss_fn(
            features @ params[:-1].astype(features.dtype) + params[-1]
        )
        return (
            losses.sum() + l2_penalties @ params**2 / 2,
            score_gradients,
            score_hessians,
        )

    params = np.zeros(len(l2_penalties))
    objective, score_gradients, score_hessians = evaluate(params)
    while True:
        gradient = l2_penalties * params
        hessian = np.diag(l2_penalties)
        active_rows = np.flatnonzero((score_hessians > 0) | (score_gradients != 0))
        for rows in np.array_split(active_rows, len(active_rows) // 4096 + 1):
            block = np.c_[features[rows], np.ones(len(rows))]
            gradient += score_gradients[rows] @ block
            block *= np.sqrt(score_hessians[rows, None])
            hessian += block.T @ block
        step = np.linalg.solve(hessian, gradient)
        while (trial := evaluate(params - step))[0] > objective and np.abs(
            step
        ).max() > 1e-9:
            step /= 2
        params, improvement = params - step, objective - trial[0]
        objective, score_gradients, score_hessians = trial
        if not improvement > 1e-6 * objective:
            return params[:-1], float(params[-1])


def fit_svm(
    features: np.ndarray, is_positive: np.ndarray, penalty: float
) -> tuple[np.ndarray, float]:
    """Fit a linear support vector machine with squared hinge loss."""
    signs = np.where(is_positive, 1.0, -1.0)

    def squared_hinge(scores: np.ndarray):
        slack = np.maximum(0, 1 - signs * scores)
        return slack**2, -2 * signs * slack, 2.0 * (slack > 0)

    return _minimise_loss(features, squared_hinge, penalty)


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    penalty: float,
) -> tuple[np.ndarray, float]:
    """Fit a weighted logistic regression. ``targets`` may be probabilities (soft labels)."""

    def cross_entropy(scores: np.ndarray):
        probs = sigmoid(scores)
        losses = np.logaddexp(0, scores) - targets * scores
        return (
            sample_weights * losses,
            sample_weights * (probs - targets),
            sample_weights * probs * (1 - probs),
        )

    return _minimise_loss(features, cross_entropy, penalty)
