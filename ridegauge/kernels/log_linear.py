"""Fit a log-linear model with a standard normal prior to counts pre-aggregated in Spark.

Each stratum's total is distributed across alternatives in proportion to exposure times the
exponential of the summed feature weights. Logistic regression is the two-alternative case. Poisson
regression with a free intercept per stratum is equivalent once the intercepts are profiled out.
"""

import numpy as np

_MAX_STEPS = 500
_TOLERANCE = 1e-10


def fit(
    observed: np.ndarray,
    totals: np.ndarray,
    exposures: np.ndarray,
    features: np.ndarray,
):
    """Fit weights by Newton's method, maximizing log-likelihood minus half their squared L2 norm.

    ``observed`` holds one count per feature and ``totals`` one count per stratum. ``exposures``
    has shape (strata, alternatives), and ``features`` adds a third axis of 0/1 indicators.
    """
    features = np.broadcast_to(features, (*exposures.shape, len(observed)))

    def compute_derivatives(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        probs = exposures * np.exp(features @ weights)
        probs /= probs.sum(axis=1, keepdims=True)
        means = np.einsum("so,sof->sf", probs, features)
        centred = features - means[:, None]
        neg_hessian = np.einsum(
            "so,sof,sog->fg", totals[:, None] * probs, centred, centred
        )
        return observed - totals @ means - weights, neg_hessian + np.eye(len(weights))

    weights = np.zeros(len(observed))
    for _ in range(_MAX_STEPS):
        gradient, neg_hessian = compute_derivatives(weights)
        step = np.linalg.solve(neg_hessian, gradient)
        # Damp large steps because curvature can grow exponentially with the step norm.
        step_norm = np.abs(step).sum()
        weights += step * (np.log1p(step_norm) / step_norm if step_norm else 0)
        if step_norm < _TOLERANCE or np.abs(gradient).max() < 1e-14 * totals.sum():
            return weights
    raise ArithmeticError("the weights did not converge")
