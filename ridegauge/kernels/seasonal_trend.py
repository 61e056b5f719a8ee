"""Piecewise-linear trend with Fourier seasonality for a single series.

The model and its priors follow Taylor and Letham, "Forecasting at Scale" (2018). The maximum a
posteriori (MAP) coefficients are estimated by iteratively reweighted least squares.
"""

import numpy as np

CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8
TREND_PRIOR_SCALE = 5.0
CYCLE_PRIOR_SCALE = 10.0

_ITERATIONS = 40
_MIN_SLOPE_CHANGE = 1e-9
_MIN_VARIANCE = 1e-10


def fit(
    hours: np.ndarray,
    values: np.ndarray,
    cycles: dict[float, int],
    changepoint_scale: float,
) -> dict:
    """Return fitted forecast parameters; ``cycles`` maps periods in hours to Fourier orders.

    Cycles longer than the series are skipped because they would be confounded with the trend.
    ``level`` and the hourly ``slope`` describe the trend at the last hour. The variance of a
    forecast h hours ahead is ``noise_variance + drift_variance * h ** 3``.
    """
    is_finite = np.isfinite(values)
    if is_finite.sum() < 2:
        raise ValueError("the series has fewer than two values")
    first_hour = hours[0]
    span = float(hours[-1] - hours[0])
    scale = np.abs(values[is_finite]).max() or 1.0
    hours = hours[is_finite]
    target = values[is_finite] / scale

    time = (hours - first_hour) / span
    n_changepoints = min(CHANGEPOINTS, int(len(time) * CHANGEPOINT_RANGE) - 1)
    changepoints = np.linspace(0.0, CHANGEPOINT_RANGE, n_changepoints + 1)[1:]
    angular_freqs = np.array(
        [
            2 * np.pi * harmonic / period
            for period, fourier_order in cycles.items()
            if period <= span + 1
            for harmonic in range(1, fourier_order + 1)
        ]
    )
    hinges = np.maximum(time[:, None] - changepoints, 0)
    angles = np.outer(hours, angular_freqs)
    design = np.column_stack(
        [np.ones_like(time), time, hinges, np.cos(angles), np.sin(angles)]
    )

    weights, variance = _fit_map_estimate(
        design, target, n_changepoints, changepoint_scale
    )
    split_indices = np.cumsum([2, n_changepoints, len(angular_freqs)])
    (intercept, slope), slope_changes, cos_coefs, sin_coefs = np.split(
        weights, split_indices
    )
    # Assume future slope changes have the same frequency and magnitude as past ones.
    mean_abs_change = np.abs(slope_changes).mean() if n_changepoints else 0.0
    return {
        "level": scale * (intercept + slope + slope_changes @ (1 - changepoints)),
        "slope": scale * (slope + slope_changes.sum()) / span,
        "rates": angular_freqs,
        "amplitudes": scale * np.hypot(cos_coefs, sin_coefs),
        "phases": np.arctan2(sin_coefs, cos_coefs),
        "noise_variance": scale**2 * variance,
        "drift_variance": scale**2
        * n_changepoints
        * 2
        * mean_abs_change**2
        / (3 * span**3),
    }


def _fit_map_estimate(
    design: np.ndarray,
    target: np.ndarray,
    n_changepoints: int,
    changepoint_scale: float,
):
    """Estimate the coefficients and the noise variance by alternating updates.

    A ridge penalty of 1 / (scale * |change|) matches the gradient of the Laplace prior at the
    current slope changes, so iterating the ridge fit shrinks unnecessary changes to zero.
    """
    change_slice = slice(2, 2 + n_changepoints)
    penalty = np.full(design.shape[1], CYCLE_PRIOR_SCALE**-2)
    penalty[:2], penalty[change_slice] = TREND_PRIOR_SCALE**-2, changepoint_scale**-2
    gram = design.T @ design
    moment = design.T @ target
    variance = max(target.var(), _MIN_VARIANCE)
    for _ in range(_ITERATIONS):
        weights = np.linalg.solve(gram + np.diag(variance * penalty), moment)
        squared_error = target @ target - weights @ (2 * moment - gram @ weights)
        variance = max(squared_error / len(target), _MIN_VARIANCE)
        penalty[change_slice] = 1 / (
            changepoint_scale * (np.abs(weights[change_slice]) + _MIN_SLOPE_CHANGE)
        )
    return weights, variance
