"""Holt-Winters exponential smoothing: fitted per series in tasks, forecast in SQL."""

from typing import Literal, get_args

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegauge import settings
from ridegauge.forecasting.series import (
    ZONE_KEYS,
    Keys,
    fit_per_series,
    with_forecast_steps,
)
from ridegauge.functions import times
from ridegauge.kernels import holt_winters

Mode = Literal["add", "mul", None]
MODES = get_args(Mode)
FIT_SUMMARY = ("alpha", "beta", "gamma", "sse")

_PARAMETERS = dict.fromkeys((*FIT_SUMMARY, "level", "growth"), "double") | {
    "season": "array<double>"
}


def fit(
    series: DataFrame,
    keys: Keys = ZONE_KEYS,
    period: int = times.HOURS_PER_DAY,
    trend: Mode = "add",
    seasonal: Mode = "add",
    tolerant: bool = False,
) -> DataFrame:
    """A model table for the series that hold at least two cycles of ``period`` hours.

    ``trend`` and ``seasonal`` are each additive, multiplicative or absent. The trend is undamped.
    For ``tolerant``, see :func:`fit_each`.
    """
    if trend not in MODES or seasonal not in MODES:
        raise ValueError(f"trend and seasonal must each be one of {MODES}")

    def fit_history(history: pd.DataFrame) -> dict:
        return holt_winters.fit(history["demand"].to_numpy(), period, trend, seasonal)

    models = fit_per_series(
        series, keys, fit_history, _PARAMETERS, 2 * period, tolerant=tolerant
    )
    modes = {"trend": trend, "seasonal": seasonal}
    return models.withColumns(
        {name: F.lit(mode).cast("string") for name, mode in modes.items()}
    )


def predict(
    models: DataFrame, keys: Keys = ZONE_KEYS, horizon: int = settings.FORECAST_HORIZON
) -> DataFrame:
    """Unclipped forecasts, with each model's weights and error."""
    level = F.col("level")
    growth = F.col("growth")
    step = F.col("step")
    base = F.when(F.col("trend") == "mul", level * growth**step).otherwise(
        level + growth * step
    )
    term = F.get("season", (step - 1) % F.size("season"))
    yhat = F.when(F.col("seasonal") == "mul", base * term).otherwise(base + term)
    return with_forecast_steps(models, horizon).select(
        *keys, "step", "hour", yhat.alias("yhat"), *FIT_SUMMARY
    )


def forecast(
    series: DataFrame,
    keys: Keys = ZONE_KEYS,
    horizon: int = settings.FORECAST_HORIZON,
    **options,
) -> DataFrame:
    """:func:`fit` and :func:`predict` as one forecaster."""
    return predict(fit(series, keys, **options), keys, horizon)
