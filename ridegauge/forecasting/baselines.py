"""Baseline forecasters for benchmarking learned models."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegauge import settings
from ridegauge.forecasting import smoothing
from ridegauge.forecasting.series import (
    ZONE_KEYS,
    Keys,
    with_recency_rank,
    with_forecast_steps,
)
from ridegauge.functions import times
from ridegauge.operators.joins import union_all
from ridegauge.sources.tables import overwrite_table

log = logging.getLogger(__name__)


def _summarize_latest(
    series: DataFrame, keys: Keys, hours: int, agg_expr: Column
) -> DataFrame:
    latest_df = with_recency_rank(series, keys).filter(F.col("age") <= hours)
    return latest_df.groupBy(*keys).agg(F.max("hour").alias("last_hour"), agg_expr)


def fit_naive(
    series: DataFrame, keys: Keys = ZONE_KEYS, period: int = times.HOURS_PER_WEEK
) -> DataFrame:
    """Return a model table with each series' last ``period`` hourly ``values``, latest first."""
    latest_first = F.sort_array(F.collect_list(F.struct("age", "demand")))["demand"]
    models = _summarize_latest(series, keys, period, latest_first.alias("values"))
    return models.withColumn("period", F.lit(period))


def predict_naive(models: DataFrame, keys: Keys, horizon: int) -> DataFrame:
    age = F.col("period") - (F.col("step") - 1) % F.col("period")
    yhat = F.element_at("values", F.when(age <= F.size("values"), age).otherwise(1))
    return with_forecast_steps(models, horizon).select(
        *keys, "step", "hour", yhat.alias("yhat")
    )


def seasonal_naive(
    series: DataFrame,
    keys: Keys = ZONE_KEYS,
    horizon: int = settings.FORECAST_HORIZON,
    period: int = times.HOURS_PER_WEEK,
) -> DataFrame:
    """Repeat the last ``period`` hours, using the latest value where history is too short."""
    return predict_naive(fit_naive(series, keys, period), keys, horizon)


def fit_rolling(
    series: DataFrame, keys: Keys = ZONE_KEYS, window: int = times.HOURS_PER_WEEK
) -> DataFrame:
    """Return a model table with the mean demand over each series' last ``window`` hours."""
    return _summarize_latest(series, keys, window, F.avg("demand").alias("yhat"))


def predict_rolling(models: DataFrame, keys: Keys, horizon: int) -> DataFrame:
    return with_forecast_steps(models, horizon).select(*keys, "step", "hour", "yhat")


def rolling_average(
    series: DataFrame,
    keys: Keys = ZONE_KEYS,
    horizon: int = settings.FORECAST_HORIZON,
    window: int = times.HOURS_PER_WEEK,
) -> DataFrame:
    """Forecast the mean of the last ``window`` hours (or all hours, if fewer) at every step."""
    return predict_rolling(fit_rolling(series, keys, window), keys, horizon)


SIMPLE_FORECASTERS = {"naive": seasonal_naive, "rolling_avg": rolling_average}


def all_baselines(
    series: DataFrame,
    model_path: str,
    keys: Keys = ZONE_KEYS,
    horizon: int = settings.FORECAST_HORIZON,
) -> DataFrame:
    """Union the ``naive``, ``rolling_avg`` and ``ets`` forecasts, labeled by ``model``.

    The smoothing models are written to ``model_path``. Failed fits are recorded in that table's
    ``error`` column and counted in a warning. Those series are omitted only from the ``ets`` rows.
    """
    models = overwrite_table(smoothing.fit(series, keys, tolerant=True), model_path)
    if failure_count := models.filter(F.col("error").isNotNull()).count():
        log.warning(
            "smoothing failed for %d series; see column error in %s",
            failure_count,
            model_path,
        )
    forecasts = {
        name: forecaster(series, keys, horizon)
        for name, forecaster in SIMPLE_FORECASTERS.items()
    }
    forecasts["ets"] = smoothing.predict(
        models.filter(F.col("error").isNull()), keys, horizon
    )
    return union_all(
        df.select(*keys, F.lit(name).alias("model"), "step", "hour", "yhat")
        for name, df in forecasts.items()
    )
