"""Logistic regression with a lasso penalty, fitted on a bounded sample."""

import numpy as np

from barograph.llm.trees import prior_log_odds, sigmoid

_MAX_NEWTON_STEPS = 30
_MAX_COORDINATE_STEPS = 500
_TOLERANCE = 1e-6


def fit_lasso_logistic(
    features: np.ndarray, labels: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights that minimise total log loss plus ``penalty * |weights|``.

    Uses proximal Newton with inner coordinate descent (Friedman, Hastie and Tibshirani, 2010).
    """

    def objective(params: np.ndarray) -> float:
        log_odds = params[0] + features @ params[1:]
        loss = np.logaddexp(0, log_odds) - labels * log_odds
        return loss.sum() + penalty * np.abs(params[1:]).sum()

    params = np.array([prior_log_odds(labels), *np.zeros(features.shape[1])])
    for _ in range(_MAX_NEWTON_STEPS if features.size else 0):
        direction = _solve_newton_subproblem(features, labels, params, penalty) - params
        loss_threshold = objective(params) * (1 - _TOLERANCE)
        trials = (params + direction / 2**halvings for halvings in range(8))
        next_params = next(
            (trial for trial in trials if objective(trial) < loss_threshold), None
        )
        if next_params is None:
            break
        params = next_params
    return float(params[0]), params[1:]


def _solve_newton_subproblem(
    features: np.ndarray, labels: np.ndarray, params: np.ndarray, penalty: float
) -> np.ndarray:
    """Minimise the penalised quadratic approximation by greedy coordinate descent."""
    probs = sigmoid(params[0] + features @ params[1:])
    residuals = labels - probs
    curvatures = np.maximum(probs * (1 - probs), 1e-6)
    means = curvatures @ features / curvatures.sum()
    scaled = (features - means) * np.sqrt(curvatures)[:, None]
    hessian = scaled.T @ scaled
    diagonal = hessian.diagonal() + 1e-12
    neg_gradient = residuals @ features - residuals.sum() * means

    weights = params[1:].copy()
    for _ in range(_MAX_COORDINATE_STEPS):
        rho = weights * diagonal + neg_gradient
        deltas = (
            np.sign(rho) * np.maximum(np.abs(rho) - penalty, 0) / diagonal - weights
        )
        best_index = np.argmax(diagonal * deltas**2)
        weights[best_index] += deltas[best_index]
        neg_gradient -= hessian[best_index] * deltas[best_index]
    intercept = (
        params[0] + residuals.sum() / curvatures.sum() - means @ (weights - params[1:])
    )
    return np.array([intercept, *weights])
