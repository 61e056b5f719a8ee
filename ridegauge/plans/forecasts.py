"""Jobs that forecast hourly demand per zone and evaluate forecast accuracy.

Supported ``target`` values are ``requests``, ``completed``, ``cancelled``, ``unserved``
and ``revenue``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegauge import settings
from ridegauge.forecasting import (
    additive,
    bands,
    baselines,
    evaluation,
    features,
    pooled_trees,
    selection,
    smoothing,
    tuning,
    zone_trees,
)
from ridegauge.forecasting.boosting import TreeSettings
from ridegauge.forecasting.series import (
    ZONE_KEYS,
    hourly_series,
    with_recency_rank,
    with_forecast_steps,
)
from ridegauge.functions import metrics, times
from ridegauge.kernels import hourly_ridge
from ridegauge.operators.demand import mean_surge, trip_count_aggregates
from ridegauge.operators.joins import union_all
from ridegauge.runtime import checkpoint, resolve_output_folder
from ridegauge.sources import files
from ridegauge.sources.extracts import load_table, load_tables
from ridegauge.sources.tables import overwrite_table

_CONTEXT = ("zones", "weather", "local_events", "holidays")


def _load_series(
    spark: SparkSession, data_dir: str, target: str = "requests"
) -> DataFrame:
    return hourly_series(load_table(spark, data_dir, "trips"), target=target)


def _load_series_with_conditions(
    spark: SparkSession,
    data_dir: str,
    target: str,
    country: str = settings.HOLIDAY_COUNTRY,
) -> DataFrame:
    series = hourly_series(
        load_table(spark, data_dir, "trips"), ZONE_KEYS, [mean_surge()], target
    )
    return features.with_exogenous_features(
        series, *load_tables(spark, data_dir, *_CONTEXT), country
    )


def _with_future_hours(series: DataFrame, horizon: int) -> DataFrame:
    """Append ``horizon`` future hours to each series, with a ``step`` and null demand."""
    future = with_forecast_steps(
        series.groupBy(*ZONE_KEYS).agg(F.max("hour").alias("last_hour")), horizon
    )
    return union_all([series, future.drop("last_hour")])


def demand_lags(
    spark: SparkSession, data_dir: str, target: str = "requests"
) -> DataFrame:
    """Return hourly demand per zone with one-hour, one-day and one-week lags."""
    return features.with_lags(_load_series(spark, data_dir, target))


def demand_rolling(
    spark: SparkSession, data_dir: str, target: str = "requests"
) -> DataFrame:
    """Return hourly demand per zone with rolling statistics over the preceding day and week."""
    return features.with_rolling_statistics(_load_series(spark, data_dir, target))


def forecast_features(
    spark: SparkSession,
    data_dir: str,
    target: str = "requests",
    country: str = settings.HOLIDAY_COUNTRY,
) -> DataFrame:
    """Build hourly calendar, lag, rolling, weather, event and surge features per zone."""
    return features.series_features(
        _load_series_with_conditions(spark, data_dir, target, country)
    )


def forecast_naive(
    spark: SparkSession,
    data_dir: str,
    target: str = "requests",
    horizon: int = settings.FORECAST_HORIZON,
) -> DataFrame:
    """Forecast ``horizon`` hours by repeating the same hours a week earlier (seasonal naive)."""
    return baselines.seasonal_naive(
        _load_series(spark, data_dir, target), ZONE_KEYS, horizon
    )


def forecast_rolling(
    spark: SparkSession,
    data_dir: str,
    target: str = "requests",
    horizon: int = settings.FORECAST_HORIZON,
) -> DataFrame:
    """Forecast ``horizon`` hours using the mean of the trailing week."""
    return baselines.rolling_average(
        _load_series(spark, data_dir, target), ZONE_KEYS, horizon
    )


def forecast_ets(
    spark: SparkSession,
    data_dir: str,
    target: str = "requests",
    horizon: int = settings.FORECAST_HORIZON,
    period: int = times.HOURS_PER_DAY,
    trend: smoothing.Mode = "add",
    seasonal: smoothing.Mode = "add",
) -> DataFrame:
    """Forecast ``horizon`` hours with Holt-Winters, optimizing smoothing parameters per zone."""
    series = _load_series(spark, data_dir, target)
    return smoothing.forecast(
        series, ZONE_KEYS, horizon, period=period, trend=trend, seasonal=seasonal
    )


def forecast_baselines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target: str = "requests",
    horizon: int = settings.FORECAST_HORIZON,
) -> DataFrame:
    """Forecast ``horizon`` hours with all three baseline models."""
    model_path = f"{resolve_output_folder(spark, output_dir)}/models/ets"
    return baselines.all_baselines(
        _load_series(spark, data_dir, target), model_path, ZONE_KEYS, horizon
    )


def additive_fit(
    spark: SparkSession,
    data_dir: str,
    target: str = "requests",
    terms: additive.AdditiveSettings = additive.AdditiveSettings(),
) -> DataFrame:
    """Fit an additive model per zone, returning its current level, slope, seasonality and noise."""
    return additive.fit(
        _load_series(spark, data_dir, target), ZONE_KEYS, **terms.options()
    )


def additive_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target: str = "requests",
    horizon: int = settings.FORECAST_HORIZON,
    terms: additive.AdditiveSettings = additive.AdditiveSettings(),
    interval_width: float = 0.8,
) -> DataFrame:
    """Save an additive model per zone and forecast with a prediction interval (80% by default)."""
    model_path = f"{resolve_output_folder(spark, output_dir)}/models/additive"
    models = overwrite_table(additive_fit(spark, data_dir, target, terms), model_path)
    return additive.predict(models, ZONE_KEYS, horizon, interval_width)


def model_roundtrip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save each zone's ETS and additive models and compare forecasts before and after reloading."""
    series = _load_series(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    comparisons = []
    for name, forecaster in {"ets": smoothing, "additive": additive}.items():
        models = checkpoint(forecaster.fit(series))
        reloaded_forecast = forecaster.predict(
            overwrite_table(models, f"{folder}/models/{name}")
        )
        before = forecaster.predict(models).select(
            *ZONE_KEYS, "step", F.lit(name).alias("model"), "yhat"
        )
        after = reloaded_forecast.select(
            *ZONE_KEYS, "step", F.col("yhat").alias("yhat_reloaded")
        )
        comparisons.append(before.join(after, [*ZONE_KEYS, "step"], "left"))
    return union_all(comparisons)


def gbt_fit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trees: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Fit a GBT model on each zone's full history, save it and return feature importances."""
    models = zone_trees.fit(forecast_features(spark, data_dir), ZONE_KEYS, trees)
    model_path = f"{resolve_output_folder(spark, output_dir)}/models/gbt"
    return zone_trees.feature_importance(overwrite_table(models, model_path))


def gbt_predict(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trees: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Score every zone-hour with the models saved by ``gbt_fit``, fitting them only if missing.

    Predictions for hours in the training data are in-sample fitted values, not forecasts.
    """
    folder = resolve_output_folder(spark, output_dir)
    if not files.is_write_complete(spark, f"{folder}/models/gbt"):
        gbt_fit(spark, data_dir, folder, trees)
    models = spark.read.parquet(f"{folder}/models/gbt")
    return zone_trees.predict(models, forecast_features(spark, data_dir))


def gbt_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trees: TreeSettings = TreeSettings(),
    pooled: bool = False,
    target: str = "requests",
) -> DataFrame:
    """Train and save GBT models with the last day held out, then predict that day.

    Fits one model per zone, or a single model if ``pooled`` is set. A zone needs more than two
    days of history: one for lag features, one for the holdout, and the remainder for training.
    """
    ranked_features = checkpoint(
        with_recency_rank(forecast_features(spark, data_dir, target), ZONE_KEYS)
    )
    is_holdout = F.col("age") <= settings.FORECAST_HORIZON
    training = ranked_features.filter(~is_holdout)
    holdout = ranked_features.filter(is_holdout)
    folder = f"{resolve_output_folder(spark, output_dir)}/models/gbt_holdout"
    if not pooled:
        models = overwrite_table(
            zone_trees.fit(training, ZONE_KEYS, trees), f"{folder}/zones"
        )
        return zone_trees.predict(models, holdout)
    model_path = pooled_trees.fit(training, trees).save(spark, folder)
    loaded_model = pooled_trees.PooledModel.load(spark, model_path)
    predictions = loaded_model.predict(
        holdout.join(training, list(ZONE_KEYS), "left_semi")
    )
    return predictions.select(*ZONE_KEYS, "hour", "demand", "yhat")


def gbt_feature_importance(
    spark: SparkSession,
    data_dir: str,
    trees: TreeSettings = TreeSettings(),
    target: str = "requests",
) -> DataFrame:
    """Rank features by their share of total gain in a pooled model of all zones and hours."""
    model = pooled_trees.fit(forecast_features(spark, data_dir, target), trees)
    return model.feature_importance(spark)


def rolling_origin_cv(
    spark: SparkSession,
    data_dir: str,
    target: str = "requests",
    horizon: int = settings.FORECAST_HORIZON,
    folds: int = settings.BACKTEST_FOLDS,
) -> DataFrame:
    """Evaluate the naive and rolling-average forecasts with rolling-origin cross-validation."""
    backtest = evaluation.Backtest(
        _load_series(spark, data_dir, target), ZONE_KEYS, folds, horizon
    )
    return backtest.compare(baselines.SIMPLE_FORECASTERS)


def cv_summary(
    spark: SparkSession,
    data_dir: str,
    target: str = "requests",
    horizon: int = settings.FORECAST_HORIZON,
    folds: int = settings.BACKTEST_FOLDS,
) -> DataFrame:
    """Compute the mean and standard deviation of each zone's backtest errors across folds."""
    return evaluation.summarize_folds(
        rolling_origin_cv(spark, data_dir, target, horizon, folds)
    )


def backtest_learned_models(
    spark: SparkSession,
    data_dir: str,
    trees: TreeSettings = TreeSettings(),
    pooled: bool = False,
    target: str = "requests",
    horizon: int = settings.FORECAST_HORIZON,
    folds: int = settings.BACKTEST_FOLDS,
) -> DataFrame:
    """Compute backtest errors for the ETS, additive and GBT models, refitting on each fold."""
    series = _load_series_with_conditions(spark, data_dir, target)
    backtest = evaluation.Backtest(
        series, ZONE_KEYS, folds, horizon, min_train=2 * times.HOURS_PER_DAY
    )
    gbt_forecaster = backtest.pooled_forecasts if pooled else backtest.tree_forecasts
    return backtest.score(
        {
            "ets": backtest.forecasts(smoothing.forecast),
            "additive": backtest.forecasts(additive.forecast),
            "gbt": gbt_forecaster(features.series_features(series), trees),
        }
    )


def backtest_custom_model(
    spark: SparkSession,
    data_dir: str,
    train: evaluation.Train = hourly_ridge.train,
    predict: evaluation.Predict = hourly_ridge.predict,
    target: str = "revenue",
    horizon: int = settings.FORECAST_HORIZON,
    folds: int = settings.BACKTEST_FOLDS,
) -> DataFrame:
    """Compute a custom model's errors per zone and fold (default: ridge regression of revenue).

    ``train`` and ``predict`` receive full hourly rows: all targets, mean surge, weather and the
    event flag. See :meth:`~ridegauge.forecasting.evaluation.Backtest.custom_forecasts`.
    """
    trips, *context_tables = load_tables(
        spark, data_dir, "trips", "zones", "weather", "local_events"
    )
    series = hourly_series(
        trips, ZONE_KEYS, [mean_surge(), *trip_count_aggregates()], target
    )
    enriched_series = features.with_exogenous_features(
        series.fillna(0, series.drop("avg_surge").columns), *context_tables
    )
    backtest = evaluation.Backtest(
        enriched_series.drop("is_holiday"), ZONE_KEYS, folds, horizon, target=target
    )
    return backtest.score({"custom": backtest.custom_forecasts(train, predict)}).drop(
        "model"
    )


def forecast_best_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trees: TreeSettings = TreeSettings(),
    target: str = "completed",
    horizon: int = settings.FORECAST_HORIZON,
    folds: int = settings.BACKTEST_FOLDS,
) -> DataFrame:
    """Backtest all five forecasters, then refit, save and publish the best model per zone."""
    series = _with_future_hours(_load_series(spark, data_dir, target), horizon)
    series = checkpoint(
        features.with_exogenous_features(
            series, *load_tables(spark, data_dir, *_CONTEXT)
        )
    )
    history = series.filter(F.col("step").isNull()).drop("step")
    future = series.dropna(subset="step")
    return selection.publish_best_models(
        history,
        future,
        evaluation.Backtest(history, ZONE_KEYS, folds, horizon),
        selection.candidates(trees),
        f"{resolve_output_folder(spark, output_dir)}/best_model",
    )


def tune_forecast_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    grid: tuning.ParamGrid = tuning.DEFAULT_PARAM_GRID,
    trees: TreeSettings = TreeSettings(),
    target: str = "requests",
    horizon: int = settings.FORECAST_HORIZON,
    folds: int = settings.BACKTEST_FOLDS,
) -> DataFrame:
    """Backtest a hyperparameter grid and save the best configuration per zone and model.

    See :func:`~ridegauge.forecasting.tuning.expand_param_grid` for supported ``grid`` options.
    """
    candidates = tuning.expand_param_grid(grid, trees)
    folder = resolve_output_folder(spark, output_dir)
    series = _load_series_with_conditions(spark, data_dir, target)
    scores = tuning.tune(
        series, candidates, f"{folder}/tuning", ZONE_KEYS, folds, horizon
    )
    return scores.select(*ZONE_KEYS, "model", "setting", "mae", "rmse", "is_best")


def forecast_bands(
    spark: SparkSession,
    data_dir: str,
    models: tuple[str, ...] = ("naive", "rolling_avg"),
    level: float = 0.95,
    horizon: int = settings.FORECAST_HORIZON,
    backtest_days: int = settings.BACKTEST_FOLDS,
    checked_days: int = 1,
    trees: TreeSettings = TreeSettings(),
    target: str = "requests",
) -> DataFrame:
    """Forecast each zone's next day with conformal prediction intervals, validated on the last day.

    Supported ``models`` are naive, rolling_avg, ets, additive and gbt. A day is one ``horizon``.
    """
    candidates = selection.candidates(trees)
    if not models or not set(models) <= candidates.keys():
        raise ValueError(f"the models must be among {', '.join(candidates)}")
    series = _with_future_hours(_load_series(spark, data_dir, target), horizon).drop(
        "step"
    )
    if "gbt" in models:
        series = features.with_exogenous_features(
            series, *load_tables(spark, data_dir, *_CONTEXT)
        )
    selected_models = {name: candidates[name] for name in models}
    return bands.conformal_forecasts(
        series, selected_models, ZONE_KEYS, horizon, level, backtest_days, checked_days
    )


def forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for the weekly seasonal naive forecast, per zone and overall."""
    return evaluation.compute_errors_with_total(
        evaluation.lagged_predictions(_load_series(spark, data_dir))
    )


def metric_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MAE of the weekly seasonal naive forecast by hour of day."""
    predictions = evaluation.lagged_predictions(_load_series(spark, data_dir))
    by_hour = predictions.groupBy(times.hour_of_day("hour").alias("hour_of_day"))
    return by_hour.agg(metrics.mae("demand", "yhat").alias("mae"))


def metric_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RMSE of the weekly seasonal naive forecast by date, to spot anomalous days."""
    predictions = evaluation.lagged_predictions(_load_series(spark, data_dir))
    by_date = predictions.groupBy(times.utc_date("hour").alias("date"))
    return by_date.agg(metrics.rmse("demand", "yhat").alias("rmse"))


def metric_mape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MAPE of the weekly seasonal naive forecast by city.

    Uses city-level series because they have fewer zero-demand hours than zone-level series.
    """
    city_series = hourly_series(load_table(spark, data_dir, "trips"), ["city"])
    predictions = evaluation.lagged_predictions(city_series, ["city"])
    return predictions.groupBy("city").agg(metrics.mape("demand", "yhat").alias("mape"))


def forecast_vs_actual(
    spark: SparkSession,
    data_dir: str,
    target: str = "requests",
    horizon: int = settings.FORECAST_HORIZON,
) -> DataFrame:
    """Return actuals, the naive forecast and error metrics for each zone's last day."""
    return evaluation.holdout_comparison(
        _load_series(spark, data_dir, target), ZONE_KEYS, horizon
    )
