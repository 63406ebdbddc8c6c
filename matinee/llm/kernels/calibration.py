"""Calibrate scores to probabilities with Platt scaling (Platt, 1999)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_L2_REGULARIZATION = 1e-3
_NEWTON_STEPS = 60
_LINE_SEARCH_STEP_SIZES = 0.5 ** np.arange(12)


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


class CalibrationCurve(NamedTuple):
    intercept: float
    slope: float

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return sigmoid(self.intercept + self.slope * scores)


def fit_platt_scaling(
    scores: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> CalibrationCurve:
    """Fit a non-decreasing logistic curve. Label smoothing keeps the coefficients finite on separable data."""
    n_positive = weights @ labels
    n_negative = weights @ (1 - labels)
    targets = np.where(
        labels > 0, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design_matrix, params = np.column_stack([np.ones(len(scores)), scores]), np.zeros(2)

    def loss(coefficients: np.ndarray) -> float:
        logits = design_matrix @ coefficients
        return (
            weights @ (np.logaddexp(0, logits) - targets * logits)
            + _L2_REGULARIZATION * (coefficients @ coefficients) / 2
        )

    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(design_matrix @ params)
        gradient = (
            design_matrix.T @ (weights * (probs - targets))
            + _L2_REGULARIZATION * params
        )
        hessian = (
            design_matrix.T * (weights * probs * (1 - probs))
        ) @ design_matrix + _L2_REGULARIZATION * np.eye(2)
        newton_step = np.linalg.solve(hessian, gradient)
        params = min(
            (params - step_size * newton_step for step_size in _LINE_SEARCH_STEP_SIZES),
            key=loss,
        )
    return (
        CalibrationCurve(*params.tolist())
        if params[1] >= 0
        else fit_platt_scaling(np.zeros(len(scores)), labels, weights)
    )
