"""Per-series model selection: backtest the candidates, then refit and save only the best."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegauge.forecasting import additive, baselines, smoothing, zone_trees
from ridegauge.forecasting.boosting import TreeSettings
from ridegauge.forecasting.evaluation import Backtest
from ridegauge.forecasting.series import Keys
from ridegauge.functions import times
from ridegauge.functions.numeric import clip_at_zero, round_float_noise
from ridegauge.operators.joins import union_all
from ridegauge.runtime import checkpoint, run_concurrently
from ridegauge.sources.tables import overwrite_table


@dataclass(frozen=True)
class Candidate:
    """A model family, eligible for series whose first fold trains on at least ``min_train`` hours.

    ``fit`` takes a series table and its keys, and returns a model table. ``predict`` takes that
    table, the keys, the horizon and the future rows, and returns the keys, ``hour`` and ``yhat``.
    """

    fit: Callable[[DataFrame, Keys], DataFrame]
    predict: Callable[[DataFrame, Keys, int, DataFrame], DataFrame]
    min_train: int = 1


def candidates(tree_settings: TreeSettings = TreeSettings()) -> dict[str, Candidate]:
    """Return the five candidates, simplest first. None uses trips after its training window."""

    def adapt_predictor(predict: Callable) -> Callable:
        return lambda models, keys, horizon, _: predict(models, keys, horizon)

    def predict_trees(
        models: DataFrame, keys: Keys, _: int, future_hours: DataFrame
    ) -> DataFrame:
        return zone_trees.predict_recursive(models, future_hours, keys)

    two_days = 2 * times.HOURS_PER_DAY
    return {
        "naive": Candidate(
            baselines.fit_naive, adapt_predictor(baselines.predict_naive)
        ),
        "rolling_avg": Candidate(
            baselines.fit_rolling, adapt_predictor(baselines.predict_rolling)
        ),
        "ets": Candidate(smoothing.fit, adapt_predictor(smoothing.predict), two_days),
        "additive": Candidate(
            additive.fit, adapt_predictor(additive.predict), two_days
        ),
        "gbt": Candidate(
            partial(zone_trees.fit_ahead, settings=tree_settings),
            predict_trees,
            two_days,
        ),
    }


def score_candidates(backtest: Backtest, models: Mapping[str, Candidate]) -> DataFrame:
    """Compute error metrics per series, model and fold, refitting every model on each fold."""
    keys = [*backtest.keys, "fold"]
    initial_train_size = F.col("n_train") - (F.col("fold") - 1) * backtest.horizon

    def forecast_folds(model: Candidate) -> DataFrame:
        fitted_df = model.fit(
            backtest.training.filter(initial_train_size >= model.min_train), keys
        )
        return model.predict(
            fitted_df, keys, backtest.horizon, backtest.testing.drop("demand")
        )

    return backtest.score(
        {name: forecast_folds(model) for name, model in models.items()}
    )


def select_best_models(
    series: DataFrame, scores: DataFrame, keys: Keys, model_names: list[str]
) -> DataFrame:
    """Select the ``model`` with the lowest mean RMSE for each series.

    Each candidate's mean is returned as ``<name>_rmse``. Ties are broken by order in
    ``model_names``, and series without scores fall back to the first model.
    """
    mean_rmses = {
        f"{name}_rmse": round_float_noise(
            F.avg(F.when(F.col("model") == name, F.col("rmse")))
        )
        for name in model_names
    }
    summary_df = scores.groupBy(*keys).agg(
        *(mean.alias(column) for column, mean in mean_rmses.items())
    )
    rmse_array = F.array(*mean_rmses)
    best_index = F.coalesce(
        F.array_position(rmse_array, F.array_min(rmse_array)), F.lit(1)
    ).cast("int")
    all_series_df = series.select(*keys).distinct().join(summary_df, list(keys), "left")
    return all_series_df.select(
        *keys, F.element_at(F.lit(model_names), best_index).alias("model"), *mean_rmses
    )


def publish_best_models(
    series: DataFrame,
    future_hours: DataFrame,
    backtest: Backtest,
    models: Mapping[str, Candidate],
    output_dir: str,
) -> DataFrame:
    """Write the ``scores``, the refitted best ``models`` and their ``forecast`` to ``output_dir``.

    ``future_hours`` has one row per series and ``step``, with the features known in advance. The
    forecast is generated from the saved models, clipped at 0 and returned as read from storage.
    """
    keys = backtest.keys
    scores = overwrite_table(score_candidates(backtest, models), f"{output_dir}/scores")
    best_models_df = checkpoint(select_best_models(series, scores, keys, list(models)))

    def refit_and_predict(name: str) -> DataFrame:
        train_df = series.join(
            best_models_df.filter(F.col("model") == name), keys, "left_semi"
        )
        fitted_df = overwrite_table(
            models[name].fit(train_df, keys), f"{output_dir}/models/{name}"
        )
        predictions_df = models[name].predict(
            fitted_df, keys, backtest.horizon, future_hours
        )
        return predictions_df.select(*keys, "hour", clip_at_zero("yhat").alias("yhat"))

    forecast_df = (
        union_all(run_concurrently(series.sparkSession, refit_and_predict, models))
        .join(future_hours.select(*keys, "hour", "step"), [*keys, "hour"])
        .join(best_models_df, keys)
        .select(
            *keys, "step", "hour", "model", "yhat", *(f"{name}_rmse" for name in models)
        )
    )
    return overwrite_table(forecast_df, f"{output_dir}/forecast")
