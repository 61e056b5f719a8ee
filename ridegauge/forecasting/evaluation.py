"""Backtesting. The fold is an extra grouping key, so series and folds are fitted in parallel."""

from collections.abc import Callable, Mapping
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridegauge import settings
from ridegauge.forecasting import pooled_trees, zone_trees
from ridegauge.forecasting.baselines import seasonal_naive
from ridegauge.forecasting.boosting import TreeSettings
from ridegauge.forecasting.series import (
    ZONE_KEYS,
    Forecaster,
    Keys,
    repartition_by_series,
    fit_per_series,
    with_recency_rank,
    with_forecast_steps,
)
from ridegauge.functions import times
from ridegauge.functions.metrics import METRICS, error_metrics
from ridegauge.operators.joins import union_all
from ridegauge.runtime import checkpoint, run_concurrently

INTERVAL_COLUMNS = ("yhat_lower", "yhat_upper")

Train = Callable[[pd.DataFrame, str], Any]
Predict = Callable[[Any, pd.DataFrame], np.ndarray]


class Backtest:
    """Rolling-origin cross-validation over a series table.

    Fold 1 trains on the first ``1 / (folds + 1)`` of a series, and each later fold expands the
    training window by ``horizon`` hours. Each fold tests on up to ``horizon`` subsequent hours.
    Folds with no test hours, or fewer than ``min_train`` training hours, are skipped.

    ``target`` is the column to predict. ``training`` and ``testing`` hold each fold's train and
    test splits, with all input columns and the target copied to ``demand``.
    """

    def __init__(
        self,
        series: DataFrame,
        keys: Keys = ZONE_KEYS,
        folds: int = settings.BACKTEST_FOLDS,
        horizon: int = settings.FORECAST_HORIZON,
        min_train: int = 1,
        target: str = "demand",
    ):
        if folds < 1 or horizon < 1:
            raise ValueError("a backtest needs at least one fold of at least one hour")
        self.keys = list(keys)
        self.folds = folds
        self.horizon = horizon
        self.target = target
        series_window = Window.partitionBy(*keys)
        row_number = F.col("place")
        length = F.col("length")
        n_train = F.col("n_train")
        folds_df = checkpoint(
            series.withColumn("demand", F.col(target).cast("double"))
            .withColumn("place", F.row_number().over(series_window.orderBy("hour")))
            .withColumn("length", F.count("*").over(series_window))
            .withColumn("fold", F.explode(F.sequence(F.lit(1), F.lit(folds))))
            .withColumn(
                "n_train", F.floor(length / (folds + 1)) + (F.col("fold") - 1) * horizon
            )
            .where(
                n_train.between(min_train, length - 1)
                & (row_number <= n_train + horizon)
            )
        )
        self.training = folds_df.where(row_number <= n_train).drop("place", "length")
        self.testing = folds_df.where(row_number > n_train).drop("place", "length")

    def forecasts(self, forecaster: Forecaster) -> DataFrame:
        """Refit a forecaster on each fold's training split and forecast its test split."""
        return forecaster(self.training, [*self.keys, "fold"], self.horizon)

    def custom_forecasts(self, train: Train, predict: Predict) -> DataFrame:
        """Run custom train and predict functions per series and fold, in parallel on executors.

        ``train`` takes the training rows and the target column name, and returns a model.
        ``predict`` takes that model and the test rows, and returns one value per row. Both frames
        are sorted by ``hour`` (UTC) and include every column, so ``predict`` must not read the
        target, to avoid leakage.
        """
        key_cols = [*self.keys, "fold", "hour"]
        target = self.target
        folds_df = self.training.unionByName(self.testing).withColumn(
            "hour", times.epoch_hour("hour")
        )

        def predict_fold(fold_pdf: pd.DataFrame) -> pd.DataFrame:
            fold_pdf = fold_pdf.sort_values("hour", ignore_index=True)
            input_pdf = fold_pdf.assign(
                hour=pd.to_datetime(fold_pdf["hour"], unit="h", utc=True)
            )
            n_train = fold_pdf["n_train"][0]
            predictions = predict(
                train(input_pdf[:n_train].copy(), target), input_pdf[n_train:].copy()
            )
            return fold_pdf[key_cols][n_train:].assign(
                yhat=np.asarray(predictions, float)
            )

        grouped_folds = repartition_by_series(folds_df, key_cols[:-1]).groupBy(
            key_cols[:-1]
        )
        predictions_df = grouped_folds.applyInPandas(
            predict_fold, folds_df.select(key_cols).schema.add("yhat", "double")
        )
        return predictions_df.withColumn("hour", times.from_epoch_hour("hour"))

    def tree_forecasts(
        self, features: DataFrame, tree_settings: TreeSettings
    ) -> DataFrame:
        """Fit boosted trees per series and fold, and predict the test split one step ahead."""
        join_keys, keys, features = (
            [*self.keys, "hour"],
            [*self.keys, "fold"],
            checkpoint(features),
        )
        train_df, test_df = (
            features.join(split.select(*join_keys, "fold"), join_keys)
            for split in (self.training, self.testing)
        )
        return zone_trees.predict(
            zone_trees.fit(train_df, keys, tree_settings), test_df, keys
        )

    def pooled_forecasts(
        self, features: DataFrame, tree_settings: TreeSettings
    ) -> DataFrame:
        """Fit one pooled tree model per fold, and predict its test split one step ahead.

        Series start at different times, so one's training window can overlap another's test window.
        To prevent leakage, each model trains only on rows before its fold's earliest test hour.
        """
        join_keys, features = [*self.keys, "hour"], checkpoint(features)

        def predict_fold(fold: int) -> DataFrame:
            test_df = self.testing.where(F.col("fold") == fold).select(
                *join_keys, "fold"
            )
            is_before_test = F.col("hour") < test_df.agg(F.min("hour")).scalar()
            train_df = self.training.where((F.col("fold") == fold) & is_before_test)
            model = pooled_trees.fit(
                features.join(train_df, join_keys, "left_semi"), tree_settings
            )
            return checkpoint(
                model.predict(features.join(test_df, join_keys)).select(
                    *join_keys, "fold", "yhat"
                )
            )

        folds = range(1, self.folds + 1)
        return union_all(run_concurrently(features.sparkSession, predict_fold, folds))

    def score(self, forecasts: Mapping[str, DataFrame]) -> DataFrame:
        """Compute error metrics per series, model and fold from each model's :meth:`forecasts`."""
        join_keys = [*self.keys, "fold", "hour"]
        predictions_df = union_all(
            df.select(*join_keys, F.lit(name).alias("model"), "yhat")
            for name, df in forecasts.items()
        )
        return (
            self.testing.join(predictions_df, join_keys)
            .groupBy(*self.keys, "model", "fold", "n_train")
            .agg(F.count("*").alias("n_test"), *error_metrics("demand", "yhat"))
        )

    def compare(self, forecasters: Mapping[str, Forecaster]) -> DataFrame:
        """Run and score the named forecasters."""
        return self.score(
            {
                name: self.forecasts(forecaster)
                for name, forecaster in forecasters.items()
            }
        )


def make_forecaster(
    train: Callable[[pd.DataFrame], Any], predict: Predict
) -> Forecaster:
    """Build a forecaster that runs single-series functions in parallel on executors.

    ``train`` takes the history (``hour`` in UTC, ``demand``) and returns a model. ``predict`` takes
    that model and the future hours, and returns one value per hour. For models that need additional
    columns, see :meth:`Backtest.custom_forecasts`.
    """

    def forecaster(series: DataFrame, keys: Keys, horizon: int) -> DataFrame:
        def forecast_series(history: pd.DataFrame) -> dict:
            past_hours = pd.to_datetime(history["hour"], unit="h", utc=True)
            future_hours = pd.date_range(
                past_hours.max(), periods=horizon + 1, freq="h"
            )[1:]
            model = train(history.assign(hour=past_hours))
            return {
                "values": np.asarray(
                    predict(model, pd.DataFrame({"hour": future_hours})), float
                )
            }

        fitted_df = fit_per_series(
            series, keys, forecast_series, {"values": "array<double>"}, min_hours=1
        )
        yhat = F.element_at("values", F.col("step")).alias("yhat")
        return with_forecast_steps(fitted_df, horizon).select(
            *keys, "step", "hour", yhat
        )

    return forecaster


def summarize_folds(scores: DataFrame, keys: Keys = ZONE_KEYS) -> DataFrame:
    """Return each metric's mean and sample standard deviation over folds, per series and model."""
    agg_funcs = {"mean": F.avg, "std": F.stddev_samp}
    return scores.groupBy(*keys, "model").agg(
        *(
            agg_func(metric).alias(f"{metric}_{suffix}")
            for metric in METRICS
            for suffix, agg_func in agg_funcs.items()
        )
    )


def lagged_predictions(
    series: DataFrame, keys: Keys = ZONE_KEYS, lag: int = times.HOURS_PER_WEEK
) -> DataFrame:
    """Add the demand from ``lag`` hours earlier as ``yhat``, dropping rows where it is null."""
    lagged_demand = F.lag("demand", lag).over(Window.partitionBy(*keys).orderBy("hour"))
    return series.withColumn("yhat", lagged_demand).where(F.col("yhat").isNotNull())


def compute_errors_with_total(
    predictions: DataFrame, keys: Keys = ZONE_KEYS
) -> DataFrame:
    """Compute error metrics per series, plus an overall row with null keys."""
    agg_exprs = [F.count("*").alias("scored_hours"), *error_metrics("demand", "yhat")]
    return union_all(
        [predictions.groupBy(*keys).agg(*agg_exprs), predictions.agg(*agg_exprs)]
    )


def compare_with_actuals(
    series: DataFrame, forecast: DataFrame, keys: Keys = ZONE_KEYS
) -> DataFrame:
    """Join actuals to forecasts by hour, keeping any intervals and adding per-series metrics."""
    join_keys = [*keys, "hour"]
    interval_cols = (
        INTERVAL_COLUMNS if set(INTERVAL_COLUMNS) <= set(forecast.columns) else ()
    )
    joined_df = series.select(*join_keys, F.col("demand").alias("actual")).join(
        forecast.select(*join_keys, F.col("yhat").alias("predicted"), *interval_cols),
        join_keys,
    )
    return joined_df.select(
        "*", *error_metrics("actual", "predicted", Window.partitionBy(*keys))
    )


def holdout_comparison(
    series: DataFrame,
    keys: Keys = ZONE_KEYS,
    horizon: int = settings.FORECAST_HORIZON,
    forecaster: Forecaster = seasonal_naive,
) -> DataFrame:
    """Hold out each series' last ``horizon`` hours, forecast them and compare with actuals.

    Series no longer than ``horizon`` are skipped.
    """
    train_df = with_recency_rank(series, keys).where(F.col("age") > horizon).drop("age")
    return compare_with_actuals(series, forecaster(train_df, keys, horizon), keys)
