"""Holt-Winters smoothing of one series, in error-correction form (Hyndman et al., 2008)."""

import numpy as np

# Coarse-to-fine grid search: start with steps of 0.1, then refine around the best parameters.
_COARSE_GRID = np.linspace(0.0, 1.0, 11)
_REFINEMENT_RADII = (0.075, 0.02)
_REFINEMENT_GRID = np.linspace(-1.0, 1.0, 7)


def fit(
    values: np.ndarray, period: int, trend: str | None, seasonal: str | None
) -> dict:
    """Return the smoothing parameters with the lowest one-step-ahead SSE, and the final state.

    ``season`` is rotated so that its first element applies to the first forecast step.
    """
    if not np.isfinite(values).all():
        raise ValueError("the series has missing or infinite values")
    if "mul" in (trend, seasonal) and (values <= 0).any():
        raise ValueError("a multiplicative component needs positive values")

    best = _grid_search([_COARSE_GRID] * 3, values, period, trend, seasonal)
    for radius in _REFINEMENT_RADII:
        grids = [
            best[name] + radius * _REFINEMENT_GRID
            for name in ("alpha", "beta", "gamma")
        ]
        best = _grid_search(np.clip(grids, 0.0, 1.0), values, period, trend, seasonal)
    return best


def _grid_search(
    grids, values: np.ndarray, period: int, trend: str | None, seasonal: str | None
) -> dict:
    """Run the recursion vectorized over all parameter combinations and return the best fit."""
    param_grids = (
        grids[0],
        grids[1] if trend else [0.0],
        grids[2] if seasonal else [0.0],
    )
    alpha, beta, gamma = (
        axis.ravel() for axis in np.meshgrid(*param_grids, indexing="ij")
    )
    level, growth, season = _initial_state(values, period, trend, seasonal)
    season = np.tile(season[:, None], (1, alpha.size))
    sse = np.zeros(alpha.size)

    with np.errstate(all="ignore"):
        for t, value in enumerate(values):
            season_term = season[t % period]
            base = level * growth if trend == "mul" else level + growth
            error = value - (
                base * season_term if seasonal == "mul" else base + season_term
            )
            correction = alpha * (error / season_term if seasonal == "mul" else error)
            growth = growth + beta * (
                correction / level if trend == "mul" else correction
            )
            level = base + correction
            season_term += gamma * (error / base if seasonal == "mul" else error)
            sse += error * error
        is_stable = np.isfinite(sse + level + growth + season.sum(axis=0))

    if not is_stable.any():
        raise ValueError("the recursion overflows for all weights")
    best_index = np.argmin(np.where(is_stable, sse, np.inf))
    results = dict(
        alpha=alpha, beta=beta, gamma=gamma, sse=sse, level=level, growth=growth
    )
    next_season = np.roll(season[:, best_index], -len(values))
    return {name: array[best_index] for name, array in results.items()} | {
        "season": next_season
    }


def _initial_state(
    values: np.ndarray, period: int, trend: str | None, seasonal: str | None
):
    """Estimate level and seasonal terms from the first cycle, and growth from the first two."""
    first_cycle = values[:period]
    level = first_cycle.mean()
    next_level = values[period : 2 * period].mean()
    if trend == "mul":
        growth = (next_level / level) ** (1 / period)
    else:
        growth = (next_level - level) / period if trend else 0.0
    if seasonal == "mul":
        return level, growth, first_cycle / level
    return level, growth, first_cycle - level if seasonal else np.zeros(period)
