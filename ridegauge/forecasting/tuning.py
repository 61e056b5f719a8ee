"""Per-series hyperparameter tuning by backtest. All candidates, series and folds run in one job."""

import json
import logging
from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridegauge import settings
from ridegauge.forecasting import additive, smoothing, zone_trees
from ridegauge.forecasting.boosting import TreeSettings
from ridegauge.forecasting.evaluation import Backtest
from ridegauge.forecasting.features import series_features
from ridegauge.forecasting.series import ZONE_KEYS, Keys
from ridegauge.functions import metrics, times
from ridegauge.functions.numeric import round_float_noise, finite, flag
from ridegauge.operators.joins import union_all
from ridegauge.runtime import checkpoint, run_concurrently
from ridegauge.sources.tables import overwrite_table

log = logging.getLogger(__name__)

# Maps model -> setting name -> options that override the model's defaults.
ParamGrid = Mapping[str, Mapping[str, Mapping]]

DEFAULT_PARAM_GRID = {
    "ets": {
        "default": {},
        "no_trend": {"trend": None},
        "no_season": {"seasonal": None},
        "period_12": {"period": 12},
        "multiplicative_season": {"seasonal": "mul"},
    },
    "additive": {
        "default": {},
        "no_weekly_cycle": {"weekly": False},
        "flexible": {"changepoint_prior_scale": 0.5},
    },
    "gbt": {"default": {}, "small": {"trees": 100, "learning_rate": 0.1, "leaves": 15}},
}

MIN_TRAINING_HOURS = 2 * times.HOURS_PER_DAY


@dataclass(frozen=True)
class GridCandidate:
    """One model configuration in a parameter grid. Ties are broken by the lowest ``place``."""

    model: str
    name: str
    place: int
    options: Mapping
    trees: TreeSettings

    def fit(self, rows: DataFrame, keys: Keys) -> DataFrame:
        """Fit and label one model per series. Failed fits have an ``error`` and null parameters."""
        if self.model == "ets":
            models = smoothing.fit(rows, keys, tolerant=True, **self.options)
        elif self.model == "additive":
            additive_settings = additive.AdditiveSettings(**self.options)
            models = additive.fit(
                rows, keys, tolerant=True, **additive_settings.options()
            )
        else:
            models = zone_trees.fit(
                rows, keys, replace(self.trees, **self.options), tolerant=True
            )
        return models.withColumns(self.labels())

    def predict(
        self, models: DataFrame, keys: Keys, horizon: int, test_df: DataFrame
    ) -> DataFrame:
        fitted = models.filter(F.col("error").isNull())
        if self.model == "gbt":
            return zone_trees.predict(fitted, test_df, keys)
        return (smoothing if self.model == "ets" else additive).predict(
            fitted, keys, horizon
        )

    def labels(self) -> dict:
        options_json = json.dumps(dict(self.options), sort_keys=True)
        label_values = {
            "model": self.model,
            "setting": self.name,
            "options": options_json,
        }
        return {column: F.lit(value) for column, value in label_values.items()}


def expand_param_grid(
    grid: ParamGrid, tree_settings: TreeSettings = TreeSettings()
) -> list[GridCandidate]:
    """Expand a parameter grid into candidates. ``tree_settings`` provides the ``gbt`` defaults.

    ``ets`` takes ``period``, ``trend`` and ``seasonal``; ``additive`` takes ``daily``, ``weekly``,
    ``yearly`` and ``changepoint_prior_scale``; ``gbt`` takes the fields of :class:`TreeSettings`.
    """
    if (
        not grid
        or not grid.keys() <= DEFAULT_PARAM_GRID.keys()
        or not all(grid.values())
    ):
        raise ValueError(
            f"a grid needs settings for some of the models {', '.join(DEFAULT_PARAM_GRID)}"
        )
    return [
        GridCandidate(model, name, position, options, tree_settings)
        for model, model_settings in grid.items()
        for position, (name, options) in enumerate(model_settings.items())
    ]


def score_grid_candidates(
    backtest: Backtest, features: DataFrame, candidates: list[GridCandidate]
) -> DataFrame:
    """Return one row per series and candidate, with errors averaged over folds and ``is_best``.

    Tree models predict one step ahead from ``features``. If a candidate fails in any fold, its row
    has an ``error`` and null metrics, since a mean over fewer folds would not be comparable.
    """
    keys = backtest.keys
    fold_keys = [*backtest.keys, "fold"]
    hour_keys = [*keys, "hour"]

    def backtest_candidate(candidate: GridCandidate) -> DataFrame:
        splits = backtest.training, backtest.testing
        if candidate.model == "gbt":
            splits = (
                features.join(df.select(*hour_keys, "fold"), hour_keys) for df in splits
            )
        training_df, test_df = splits
        models = checkpoint(candidate.fit(training_df, fold_keys))
        predictions = candidate.predict(models, fold_keys, backtest.horizon, test_df)
        return (
            backtest.testing.select(*hour_keys, "fold", "demand")
            .join(
                predictions.select(*hour_keys, "fold", "yhat"),
                [*hour_keys, "fold"],
                "left",
            )
            .unionByName(models.select(*fold_keys, "error"), allowMissingColumns=True)
            .withColumns(candidate.labels() | {"place": F.lit(candidate.place)})
        )

    group_keys = [*keys, "model", "setting", "options", "place"]
    has_missing_forecast = F.bool_or(
        F.col("hour").isNotNull() & finite("yhat").isNull()
    )
    error = F.coalesce(
        F.min("error"), F.when(has_missing_forecast, "no forecast for a test hour")
    )
    means = (
        F.when(F.count("error") == 0, F.avg(name)).alias(name)
        for name in ("mae", "rmse")
    )
    rank_window = Window.partitionBy(*keys, "model").orderBy(
        round_float_noise("rmse").asc_nulls_last(), "place"
    )
    is_best = (F.row_number().over(rank_window) == 1) & F.col("rmse").isNotNull()
    return (
        union_all(
            run_concurrently(features.sparkSession, backtest_candidate, candidates)
        )
        .groupBy(*group_keys, "fold")
        .agg(*metrics.error_metrics("demand", "yhat"), error.alias("error"))
        .groupBy(*group_keys)
        .agg(*means, F.min("error").alias("error"))
        .withColumns(
            {
                "mae": round_float_noise("mae"),
                "rmse": round_float_noise("rmse"),
                "is_best": flag(is_best),
            }
        )
        .drop("place")
    )


def tune(
    series: DataFrame,
    candidates: list[GridCandidate],
    output_dir: str,
    keys: Keys = ZONE_KEYS,
    num_folds: int = settings.BACKTEST_FOLDS,
    horizon: int = settings.FORECAST_HORIZON,
) -> DataFrame:
    """Write ``scores``, ``best_settings`` and the refitted ``models``, and return the scores.

    Only series with at least two days of training data in their first fold are tuned. Saved models
    are refitted on the full series and work with their model family's ``predict``. The number of
    failed fits is logged as a warning.
    """
    series_length = F.count("*").over(Window.partitionBy(*keys))
    flagged = series.withColumn(
        "is_long", series_length >= MIN_TRAINING_HOURS * (num_folds + 1)
    )
    series = checkpoint(flagged.filter("is_long").drop("is_long"))
    features = checkpoint(series_features(series, keys))
    scored = score_grid_candidates(
        Backtest(series, keys, num_folds, horizon), features, candidates
    )
    scores = _store_and_report(scored, f"{output_dir}/scores")
    best = overwrite_table(
        scores.filter("is_best = 1").drop("is_best", "error"),
        f"{output_dir}/best_settings",
    )

    def refit_candidate(candidate: GridCandidate) -> DataFrame:
        selected = best.filter(
            (F.col("model") == candidate.model) & (F.col("setting") == candidate.name)
        )
        training_df = features if candidate.model == "gbt" else series
        return candidate.fit(training_df.join(selected, list(keys), "left_semi"), keys)

    def refit_and_save(model: str) -> None:
        models = union_all(refit_candidate(c) for c in candidates if c.model == model)
        _store_and_report(models, f"{output_dir}/models/{model}")

    run_concurrently(series.sparkSession, refit_and_save, {c.model for c in candidates})
    return scores


def _store_and_report(rows: DataFrame, path: str) -> DataFrame:
    stored = overwrite_table(rows, path)
    if num_failed := stored.filter(F.col("error").isNotNull()).count():
        log.warning(
            "%d candidates could not be fitted; see column error in %s",
            num_failed,
            path,
        )
    return stored
