"""Tests for per-zone and pooled gradient-boosted trees. Pooled models are kept small for speed."""

import math
from datetime import timedelta
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

from ridegauge.forecasting import pooled_trees, zone_trees
from ridegauge.forecasting.baselines import seasonal_naive
from ridegauge.forecasting.boosting import TreeSettings
from ridegauge.forecasting.evaluation import Backtest
from ridegauge.forecasting.features import FEATURES, series_features
from ridegauge.forecasting.pooled_trees import PooledModel
from ridegauge.forecasting.series import hourly_series
from ridegauge.functions.metrics import rmse
from ridegauge.kernels import regression_trees
from ridegauge.plans import forecasts
from ridegauge.runtime import checkpoint
from ridegauge.sources.extracts import load_table
from ridegauge.sources.tables import overwrite_table
from tests.builders import START, at, deliver, make_series_df, values

SMALL_TREE_SETTINGS = TreeSettings(trees=10, learning_rate=0.25, leaves=15)


@pytest.fixture(scope="module")
def rush_hours(spark):
    """Return features for two zones with an 08:00 demand peak and standard normal noise."""
    rng = np.random.default_rng(8)
    is_peak = np.arange(600) % 24 == 8
    demand = {
        zone: 10 + amplitude * is_peak + rng.normal(size=600)
        for zone, amplitude in [("A", 10), ("B", 30)]
    }
    return checkpoint(series_features(make_series_df(spark, **demand)))


@pytest.fixture(scope="module")
def training(rush_hours):
    return rush_hours.filter(F.col("hour") < at("2024-01-22"))


@pytest.fixture(scope="module")
def held_out(rush_hours):
    return rush_hours.filter(F.col("hour") >= at("2024-01-22"))


@pytest.fixture(scope="module")
def pooled(training):
    return pooled_trees.fit(training, SMALL_TREE_SETTINGS)


def fit_reference_tree(
    features: np.ndarray, target: np.ndarray, depth: int, smallest: int
) -> np.ndarray:
    """Fit a regression tree by exhaustive split search and return its fitted values."""
    split_masks = [
        column <= threshold for column in features.T for threshold in np.unique(column)
    ]
    split_masks = [
        left for left in split_masks if smallest <= left.sum() <= len(left) - smallest
    ]
    fitted = np.full(len(target), target.mean())
    if depth and split_masks:
        left = min(
            split_masks,
            key=lambda left: sum(target[m].var() * m.sum() for m in (left, ~left)),
        )
        for mask in (left, ~left):
            fitted[mask] = fit_reference_tree(
                features[mask], target[mask], depth - 1, smallest
            )
    return fitted


def test_histogram_trees_match_exhaustive_search():
    rng = np.random.default_rng(9)
    features = rng.integers(0, [4, 1, 6, 2], (400, 4)).astype(float)
    target = features[:, 0] * features[:, 2] + rng.normal(size=400)
    settings = TreeSettings(
        3, 0.5, leaves=16, min_rows_per_leaf=20, row_fraction=1, feature_fraction=1
    )
    base_score, *nodes = regression_trees.fit(features, target, settings).values()

    expected = np.full(400, target.mean())
    for _ in range(3):
        expected += 0.5 * fit_reference_tree(
            features, target - expected, depth=4, smallest=20
        )
    assert base_score + regression_trees.predict_ensemble(
        features, *nodes, 4
    ) == pytest.approx(expected)


def test_zone_models_are_accurate_deterministic_and_persistable(
    training, held_out, tmp_path
):
    predictions_df = checkpoint(zone_trees.predict(zone_trees.fit(training), held_out))
    assert values(predictions_df.agg(rmse("demand", "yhat")))[0] < 1.4
    stored_models_df = overwrite_table(
        zone_trees.fit(training.repartition(3)), str(tmp_path)
    )
    assert values(stored_models_df, "zone_id") == ["A", "B"]
    assert values(zone_trees.predict(stored_models_df, held_out)) == values(
        predictions_df
    )


def test_zone_model_fits_on_single_training_row(spark):
    features_df = series_features(
        make_series_df(spark, A=[0] * 24 + [7, 3], B=[0] * 25)
    )
    models_df = zone_trees.fit(features_df.filter("demand = 7"))
    assert (
        values(zone_trees.predict(models_df, features_df), "zone_id", "yhat")
        == [("A", 7)] * 2
    )


def test_zone_trees_respect_leaf_limit(training):
    models_df = zone_trees.fit(training, settings=TreeSettings(trees=10, leaves=3))
    importance_df = zone_trees.feature_importance(models_df)
    totals_df = importance_df.groupBy("zone_id").agg(
        F.count("*"), F.sum("splits"), F.sum("importance")
    )
    assert values(totals_df) == [(zone, 17, 20, pytest.approx(1)) for zone in "AB"]
    assert values(importance_df.filter("feature = 'month'"), "splits") == [0, 0]


def test_pooled_holdout_rmse_is_near_noise_floor(held_out, pooled):
    assert pooled.ensemble.getNumTrees == SMALL_TREE_SETTINGS.trees
    assert values(pooled.predict(held_out).agg(rmse("demand", "yhat")))[0] < 1.4


def test_pooled_model_is_unchanged_by_repartitioning_and_save_load(
    spark, training, pooled, tmp_path
):
    path = pooled_trees.fit(training.repartition(3), SMALL_TREE_SETTINGS).save(
        spark, str(tmp_path)
    )
    assert path == f"{tmp_path}/all"
    loaded_model = PooledModel.load(spark, path)
    assert values(loaded_model.predict(training)) == values(pooled.predict(training))
    with pytest.raises(FileNotFoundError):
        PooledModel.load(spark, f"{tmp_path}/other")


def test_pooled_importances_are_normalized_and_ranked(spark, pooled):
    ranked = values(
        pooled.feature_importance(spark), "importance_rank", "importance", "feature"
    )
    importances = {feature: importance for _, importance, feature in ranked}
    assert [rank for rank, *_ in ranked] == list(range(1, 18))
    assert list(importances) == sorted(
        FEATURES, key=lambda name: (-importances[name], name)
    )
    assert sum(importances.values()) == pytest.approx(1)
    assert (
        importances["demand_lag24"] > 0 == importances["month"] == importances["temp_c"]
    )


@pytest.mark.parametrize("demand", [-2.0, math.nan])
def test_handles_constant_negative_or_nan_demand(spark, training, demand):
    train_df = training.withColumn("demand", F.lit(demand))
    settings = TreeSettings(trees=2)
    pooled_model = pooled_trees.fit(train_df, settings)
    assert set(values(pooled_model.feature_importance(spark), "importance")) == {0}
    assert set(values(pooled_model.predict(training), "yhat")) == {0}
    zone_predictions_df = zone_trees.predict(
        zone_trees.fit(train_df, settings=settings), training
    )
    assert set(values(zone_predictions_df, "yhat")) == (
        set() if math.isnan(demand) else {0}
    )


def test_pooled_backtest_does_not_leak_future_data(spark, monkeypatch):
    def fit_latest_hour_stub(features_df, _):
        (latest_hour,) = values(features_df.agg(F.max("hour")))
        hour_offset = F.lit((latest_hour - START) / timedelta(hours=1))
        return SimpleNamespace(predict=lambda df: df.withColumn("yhat", hour_offset))

    monkeypatch.setattr(pooled_trees, "fit", fit_latest_hour_stub)
    series_df = make_series_df(spark, early=[1] * 180, late=[1] * 180)
    series_df = series_df.filter(
        (F.col("zone_id") == "early") | (F.col("hour") >= at("2024-01-02"))
    )
    forecasts_df = Backtest(series_df, folds=2).pooled_forecasts(
        series_features(series_df), SMALL_TREE_SETTINGS
    )
    assert values(forecasts_df, "fold", "yhat") == [(1, 59)] * 48 + [(2, 83)] * 48


@pytest.mark.parametrize(
    "options", [{}, {"pooled": True, "trees": SMALL_TREE_SETTINGS}]
)
def test_last_day_forecast_beats_seasonal_naive(spark, data_dir, options):
    lags_df = forecasts.demand_lags(spark, data_dir)
    forecasts_df = forecasts.gbt_forecast(spark, data_dir, **options).join(
        lags_df, ["zone_id", "hour", "demand"]
    )
    rmse_exprs = rmse("demand", "yhat"), rmse("demand", "demand_lag24")
    ((num_predictions, model_rmse, naive_rmse),) = values(
        forecasts_df.agg(F.count("yhat"), *rmse_exprs)
    )
    assert (
        num_predictions
        == 24 * lags_df.groupBy("zone_id").count().filter("count > 48").count()
    )
    assert model_rmse < naive_rmse


def test_prediction_reuses_stored_models(spark, awkward_dir, tmp_path):
    first_predictions = values(
        forecasts.gbt_predict(spark, awkward_dir, str(tmp_path), SMALL_TREE_SETTINGS)
    )
    assert (
        len(first_predictions)
        == forecasts.forecast_features(spark, awkward_dir).count()
    )
    assert (
        values(
            forecasts.gbt_predict(spark, awkward_dir, str(tmp_path), TreeSettings(1))
        )
        == first_predictions
    )


def test_learned_model_rmse_is_within_tolerance_of_seasonal_naive(spark, data_dir):
    def aggregate_scores(scores_df) -> dict:
        overall_rmse = F.sqrt(
            F.sum(F.col("rmse") ** 2 * F.col("n_test")) / F.sum("n_test")
        )
        summary_df = scores_df.groupBy("model").agg(
            overall_rmse, F.sum("n_train"), F.sum("n_test")
        )
        return {model: metrics for model, *metrics in values(summary_df)}

    backtest = Backtest(
        hourly_series(load_table(spark, data_dir, "trips")), min_train=48
    )
    naive_scores_df = backtest.compare(
        {"naive": lambda *args: seasonal_naive(*args, period=24)}
    )
    naive_rmse, *sample_sizes = aggregate_scores(naive_scores_df)["naive"]
    scores_by_model = aggregate_scores(
        forecasts.backtest_learned_models(spark, data_dir)
    )
    for model, max_ratio in {"gbt": 1, "additive": 1, "ets": 2}.items():
        assert scores_by_model[model][1:] == sample_sizes
        assert scores_by_model[model][0] <= max_ratio * naive_rmse


@pytest.mark.parametrize("hour", range(2, 23))
def test_trees_learn_step_at_any_hour_from_short_series(hour):
    """Five days give five rows per hour of day, so a ten-row leaf must span two hours."""
    features = np.arange(120.0)[:, None] % 24
    target = 100.0 * (features[:, 0] >= hour)
    base_score, *nodes = regression_trees.fit(
        features, target, TreeSettings(row_fraction=1)
    ).values()
    tiled_features = np.tile(features, (20, 1))
    predictions = base_score + regression_trees.predict_ensemble(
        tiled_features, *nodes, TreeSettings().depth
    )
    assert predictions == pytest.approx(np.tile(target, 20), abs=0.01)


@pytest.mark.parametrize("rate", [0.05, 0.3])
def test_each_pooled_tree_shrinks_residual_by_learning_rate(spark, rate):
    """The first stump fits the larger of two independent steps; the next three fit the smaller."""
    large_step = F.col("hour_of_day") % 2
    small_step = F.floor(F.col("hour_of_day") / 12)
    train_df = series_features(make_series_df(spark, A=[0] * 120)).withColumns(
        dict.fromkeys(FEATURES, F.lit(0))
        | {
            "temp_c": large_step,
            "wind_kmh": small_step,
            "demand": 500.0 + 1000 * large_step + 100 * small_step,
        }
    )
    settings = TreeSettings(4, rate, leaves=2, row_fraction=1, feature_fraction=1)
    predictions = values(
        pooled_trees.fit(train_df, settings).predict(train_df.filter("temp_c = 0")),
        "yhat",
    )
    assert predictions[-1] - predictions[0] == pytest.approx(
        100 * (1 - (1 - rate) ** 3)
    )


def test_pooled_importances_are_independent_of_parallelism(spark, monkeypatch):
    demand = {
        f"Z{zone}": np.random.default_rng(zone).poisson(zone, 1500)
        for zone in range(30)
    }
    train_df = checkpoint(series_features(make_series_df(spark, **demand)))
    importances = []
    assert train_df.count() > pooled_trees.ROWS_PER_TASK
    for cores in (1, 8):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        model = pooled_trees.fit(train_df.repartition(cores), TreeSettings(trees=4))
        importances.append(values(model.feature_importance(spark)))
    assert importances[0] == importances[1]


def test_importance_job_ranks_causal_feature_first(spark, tmp_path, monkeypatch):
    """All three weather columns carry the signal because each split samples only 80% of features."""
    weather_cols = ("temp_c", "precip_mm", "wind_kmh")
    hours = [START + timedelta(hours=offset) for offset in range(100)]
    rain_by_hour = dict(
        zip(hours, np.random.default_rng(3).integers(0, 2, len(hours)).tolist())
    )
    requests = [
        {"request_time": hour}
        for hour, rain in rain_by_hour.items()
        for _ in range(1 + 4 * rain)
    ]
    deliver(tmp_path, "trips", *requests)
    readings = [
        dict.fromkeys(weather_cols, rain) | {"time": hour}
        for hour, rain in rain_by_hour.items()
    ]
    deliver(tmp_path, "weather", *readings)
    deliver(tmp_path, "zones", {"zone_id": "A"})
    for name in ("local_events", "holidays"):
        deliver(tmp_path, name)

    models, original_fit = [], pooled_trees.fit
    monkeypatch.setattr(
        pooled_trees,
        "fit",
        lambda *args: models.append(original_fit(*args)) or models[0],
    )
    importance_df = forecasts.gbt_feature_importance(spark, str(tmp_path))
    assert models[0].ensemble.getNumTrees == 500
    ((feature, *metrics),) = values(importance_df.filter("importance > 0"))
    assert feature in weather_cols and metrics == [1, 1] and importance_df.count() == 17
