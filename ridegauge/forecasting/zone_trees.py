"""Per-series gradient-boosted regression trees. Each model is stored as a DataFrame row."""

from collections.abc import Callable, Sequence
from dataclasses import asdict
from types import SimpleNamespace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegauge.forecasting.baselines import fit_naive
from ridegauge.forecasting.boosting import MISSING_SENTINEL, TreeSettings, model_inputs
from ridegauge.forecasting.features import (
    FEATURES,
    series_features,
    with_calendar_and_default_features,
)
from ridegauge.forecasting.series import (
    ZONE_KEYS,
    Keys,
    repartition_by_series,
    fit_per_series,
)
from ridegauge.functions import times
from ridegauge.functions.numeric import clip_at_zero, is_finite
from ridegauge.kernels import regression_trees

_TREE_FIELDS = {
    "features": "array<int>",
    "thresholds": "array<double>",
    "leaves": "array<double>",
}


def fit(
    features: DataFrame,
    keys: Keys = ZONE_KEYS,
    settings: TreeSettings = TreeSettings(),
    tolerant: bool = False,
) -> DataFrame:
    """Fit one tree ensemble per series. For ``tolerant``, see :func:`fit_per_series`."""
    kernel_settings = SimpleNamespace(**asdict(settings), depth=settings.depth)

    def fit_series(history: pd.DataFrame) -> dict:
        inputs = np.stack(history["inputs"])
        demand = history["demand"].to_numpy()
        return regression_trees.fit(inputs, demand, kernel_settings)

    training_df = features.where(is_finite("demand")).withColumn(
        "inputs", model_inputs()
    )
    param_types = {"base_score": "double", **_TREE_FIELDS}
    options = {"min_hours": 1, "extras": ["inputs"], "waves": 4, "tolerant": tolerant}
    models = fit_per_series(training_df, keys, fit_series, param_types, **options)
    return models.withColumn("depth", F.lit(settings.depth))


def predict(
    models: DataFrame, features: DataFrame, keys: Keys = ZONE_KEYS
) -> DataFrame:
    """Return ``demand`` and ``yhat`` (clipped at 0) for each hour of every series with a model.

    The features contain observed lags, so these are one-step-ahead predictions.
    """

    def score(model: pd.Series, inputs: np.ndarray) -> np.ndarray:
        return model["base_score"] + regression_trees.predict_ensemble(
            inputs, *model[[*_TREE_FIELDS, "depth"]]
        )

    return _score_per_series(models, features, keys, score, carried=["demand"])


def fit_ahead(
    series: DataFrame, keys: Keys = ZONE_KEYS, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Fit models for :func:`predict_recursive` on a series table with optional exogenous features.

    Surge is excluded because it is unknown at forecast time. Each model stores the last week of
    its series in ``recent``.
    """
    recent = fit_naive(series, keys).select(*keys, F.col("values").alias("recent"))
    models = fit(series_features(series.drop("avg_surge"), keys), keys, settings)
    return models.join(recent, list(keys))


def predict_recursive(
    models: DataFrame, future_df: DataFrame, keys: Keys = ZONE_KEYS
) -> DataFrame:
    """Forecast ``yhat`` for the consecutive hours after each series, given exogenous features.

    Each prediction is fed back as that hour's demand in later lag and rolling features.
    """

    def score(model: pd.Series, inputs: np.ndarray) -> list[float]:
        lags = list(model["recent"])
        trees = model[[*_TREE_FIELDS, "depth"]]
        predictions = []
        for row in inputs:
            day, week = lags[:24], lags[:168]
            lag_features = {
                "demand_lag1": day[0],
                "demand_lag24": day[-1],
                "demand_lag168": week[-1] if len(week) == 168 else MISSING_SENTINEL,
                "demand_roll_mean_24": np.mean(day),
                "demand_roll_std_24": np.std(day, ddof=1),
                "demand_roll_mean_168": (
                    np.mean(week) if len(week) == 168 else MISSING_SENTINEL
                ),
            }
            row[[FEATURES.index(name) for name in lag_features]] = list(
                lag_features.values()
            )
            (ensemble_output,) = regression_trees.predict_ensemble(row[None], *trees)
            predictions.append(max(model["base_score"] + ensemble_output, 0.0))
            lags.insert(0, predictions[-1])
        return predictions

    return _score_per_series(
        models,
        with_calendar_and_default_features(future_df.drop("avg_surge")),
        keys,
        score,
    )


def _score_per_series(
    models: DataFrame,
    features: DataFrame,
    keys: Keys,
    score_fn: Callable[[pd.Series, np.ndarray], Sequence[float]],
    carried: Sequence[str] = (),
) -> DataFrame:
    """Apply ``score_fn`` to each model and its series' feature matrix, sorted by hour."""
    hour = times.epoch_hour("hour").alias("hour")
    input_df = features.select(*keys, hour, *carried, model_inputs().alias("inputs"))

    def score_series(input_pdf: pd.DataFrame, model_pdf: pd.DataFrame) -> pd.DataFrame:
        if input_pdf.empty or model_pdf.empty:
            return pd.DataFrame()
        input_pdf = input_pdf.sort_values("hour")
        inputs = np.stack(input_pdf.pop("inputs"))
        return input_pdf.assign(yhat=score_fn(model_pdf.iloc[0], inputs))

    # Alias the columns to avoid ambiguous keys when the models share lineage with the features.
    fitted = models.select(
        *(F.col(name).alias(name) for name in models.drop("last_hour").columns)
    )
    scored = (
        repartition_by_series(input_df, keys)
        .groupBy(*keys)
        .cogroup(fitted.groupBy(*keys))
        .applyInPandas(
            score_series, input_df.drop("inputs").schema.add("yhat", "double")
        )
    )
    return scored.withColumns(
        {"hour": times.from_epoch_hour("hour"), "yhat": clip_at_zero("yhat")}
    )


def feature_importance(models: DataFrame, keys: Keys = ZONE_KEYS) -> DataFrame:
    """Count ``splits`` per model and feature; ``importance`` is the share of the model's splits."""
    nodes = F.arrays_zip("features", "thresholds")
    split_features = F.filter(nodes, lambda node: is_finite(node["thresholds"]))[
        "features"
    ]
    split_counts = F.transform(
        F.lit(list(FEATURES)),
        lambda name, index: F.struct(
            name.alias("feature"),
            F.size(F.filter("used", lambda f: f == index)).alias("splits"),
        ),
    )
    return (
        models.withColumn("used", split_features)
        .select(*keys, F.size("used").alias("all_splits"), split_counts.alias("counts"))
        .select(*keys, "all_splits", F.inline("counts"))
        .withColumn("importance", F.col("splits") / F.greatest("all_splits", F.lit(1)))
        .drop("all_splits")
    )
