"""Example user-defined model: ridge regression on hour of day, precipitation and events."""

import numpy as np
import pandas as pd

# Predictions below this threshold are rounding noise or negative, and are set to 0.
MIN_PREDICTION = 1e-6


def _build_design_matrix(hours: pd.DataFrame) -> np.ndarray:
    hour_of_day = np.eye(24)[hours["hour"].dt.hour]
    return np.column_stack(
        [hours["precip_mm"].fillna(0), hours["is_event_hour"], hour_of_day]
    )


def train(history: pd.DataFrame, target: str) -> np.ndarray:
    """Return the weights that minimize the sum of squared errors plus a unit L2 penalty."""
    design = _build_design_matrix(history)
    regularized_gram = design.T @ design + np.eye(design.shape[1])
    return np.linalg.solve(regularized_gram, design.T @ history[target].to_numpy(float))


def predict(weights: np.ndarray, hours: pd.DataFrame) -> np.ndarray:
    predictions = _build_design_matrix(hours) @ weights
    return np.where(predictions < MIN_PREDICTION, 0.0, predictions)
