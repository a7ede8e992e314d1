"""Logistic regression on a bounded sample with a few numeric features per document."""

from __future__ import annotations

import numpy as np

_TOLERANCE = 1e-9

_MAX_ITERATIONS = 40
_MAX_STEP_SIZE = 0.5
_L2_PENALTY = 0.02
_L1_PENALTY = 0.1


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_logit(
    features: np.ndarray, labels: np.ndarray, prior: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the weights that minimise log loss plus ``penalty / 2`` times their squared distance from ``prior``.

    Uses Newton's method, halving each step until the objective no longer increases. Empty input returns the prior.
    """

    def objective(weights: np.ndarray) -> float:
        log_odds = features @ weights
        return (np.logaddexp(0, log_odds) - labels * log_odds).sum() + penalty / 2 * (
            (weights - prior) ** 2
        ).sum()

    weights = np.array(prior, float)
    while True:
        probs = sigmoid(features @ weights)
        prev_loss = objective(weights)
        gradient = features.T @ (probs - labels) + penalty * (weights - prior)
        hessian = (features.T * (probs * (1 - probs))) @ features + penalty * np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, gradient)
        while objective(weights - step) > prev_loss:
            step /= 2
        weights = weights - step
        if prev_loss - objective(weights) <= _TOLERANCE * (1 + prev_loss):
            return weights


def fit_sparse_logit(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    labels: np.ndarray,
    prior: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and a bias by coordinate descent on sparse features in COO format.

    An elastic-net penalty shrinks each weight towards its ``prior``.
    Columns are updated in order, so earlier ones take precedence when features are redundant.
    """
    by_column = np.split(
        np.argsort(columns, kind="stable"),
        np.cumsum(np.bincount(columns, minlength=len(prior)))[:-1],
    )
    features = [
        (column, rows[entries], values[entries])
        for column, entries in enumerate(by_column)
        if len(entries)
    ]
    weights = prior.astype(float)
    bias = float(np.log(labels.mean() / (1 - labels.mean())))
    log_odds = bias + np.bincount(rows, weights[columns] * values, len(labels))
    for _ in range(_MAX_ITERATIONS):
        for column, row_indices, feature in features:
            probs = sigmoid(log_odds[row_indices])
            curvature = feature**2 @ (probs * (1 - probs)) + _L2_PENALTY
            delta = weights[column] - prior[column]
            delta -= (
                feature @ (probs - labels[row_indices]) + _L2_PENALTY * delta
            ) / curvature
            target_weight = prior[column] + np.sign(delta) * max(
                abs(delta) - _L1_PENALTY / curvature, 0
            )
            step = _clip_step(max(target_weight, 0) - weights[column])
            weights[column] += step
            log_odds[row_indices] += step * feature
        probs = sigmoid(log_odds)
        step = _clip_step(
            (labels - probs).sum() / ((probs * (1 - probs)).sum() + _L2_PENALTY)
        )
        bias, log_odds = bias + step, log_odds + step
    return weights, bias


def _clip_step(step: float) -> float:
    """Clip a Newton step, which would otherwise overshoot where the loss is flat."""
    return float(min(max(step, -_MAX_STEP_SIZE), _MAX_STEP_SIZE))
