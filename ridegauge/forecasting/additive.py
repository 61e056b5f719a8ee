"""A bending trend plus daily, weekly and yearly cycles: fitted in tasks, forecast in SQL."""

from dataclasses import dataclass
from itertools import compress
from statistics import NormalDist

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegauge import settings
from ridegauge.forecasting.series import (
    ZONE_KEYS,
    Keys,
    fit_per_series,
    with_forecast_steps,
)
from ridegauge.functions import times
from ridegauge.functions.numeric import clip_at_zero
from ridegauge.kernels import seasonal_trend

# Each cycle's period in hours and its number of harmonics.
DAILY = (times.HOURS_PER_DAY, 4)
WEEKLY = (times.HOURS_PER_WEEK, 3)
YEARLY = (365.25 * times.HOURS_PER_DAY, 10)

_WAVE = ("rates", "amplitudes", "phases")
_PARAMETERS = {
    **dict.fromkeys(("level", "slope", "noise_variance", "drift_variance"), "double"),
    **dict.fromkeys(_WAVE, "array<double>"),
}


@dataclass(frozen=True)
class AdditiveSettings:
    """Which of the usual cycles a model has, and how readily its trend bends."""

    daily: bool = True
    weekly: bool = True
    yearly: bool = True
    changepoint_prior_scale: float = 0.05

    def options(self) -> dict:
        """The arguments of :func:`fit` that say the same."""
        cycles = compress(
            (DAILY, WEEKLY, YEARLY), (self.daily, self.weekly, self.yearly)
        )
        return {
            "cycles": tuple(cycles),
            "changepoint_prior_scale": self.changepoint_prior_scale,
        }


def fit(
    series: DataFrame,
    keys: Keys = ZONE_KEYS,
    cycles: tuple[tuple[float, int], ...] = (DAILY, WEEKLY, YEARLY),
    changepoint_prior_scale: float = 0.05,
    tolerant: bool = False,
) -> DataFrame:
    """A model table for the series of at least two hours. Store it to keep the models.

    A larger ``changepoint_prior_scale`` lets the trend bend more readily. For ``tolerant``, see
    :func:`fit_each`.
    """

    def fit_history(history: pd.DataFrame) -> dict:
        hours = history["hour"].to_numpy()
        demand = history["demand"].to_numpy()
        return seasonal_trend.fit(hours, demand, dict(cycles), changepoint_prior_scale)

    return fit_per_series(
        series, keys, fit_history, _PARAMETERS, min_hours=2, tolerant=tolerant
    )


def predict(
    models: DataFrame,
    keys: Keys = ZONE_KEYS,
    horizon: int = settings.FORECAST_HORIZON,
    interval_width: float = 0.8,
) -> DataFrame:
    """Forecasts clipped at 0, with an unclipped band for noise and future bends of the trend."""
    step = F.col("step")

    def add_wave(total: Column, wave: Column) -> Column:
        angle = wave["rates"] * times.epoch_hour("hour") - wave["phases"]
        return total + wave["amplitudes"] * F.cos(angle)

    expected = F.aggregate(
        F.arrays_zip(*_WAVE), F.col("level") + F.col("slope") * step, add_wave
    )
    deviation = F.sqrt(F.col("noise_variance") + F.col("drift_variance") * step**3)
    margin = NormalDist().inv_cdf((1 + interval_width) / 2) * deviation
    return (
        with_forecast_steps(models, horizon)
        .withColumn("expected", expected)
        .select(
            *keys,
            "step",
            "hour",
            clip_at_zero("expected").alias("yhat"),
            (F.col("expected") - margin).alias("yhat_lower"),
            (F.col("expected") + margin).alias("yhat_upper"),
        )
    )


def forecast(
    series: DataFrame,
    keys: Keys = ZONE_KEYS,
    horizon: int = settings.FORECAST_HORIZON,
    **options
) -> DataFrame:
    """:func:`fit` and :func:`predict` as one forecaster."""
    return predict(fit(series, keys, **options), keys, horizon)
