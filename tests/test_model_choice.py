"""Tests for custom model backtesting and selection among the five built-in models."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridegauge.forecasting import selection, zone_trees
from ridegauge.forecasting.boosting import TreeSettings
from ridegauge.forecasting.evaluation import Backtest
from ridegauge.forecasting.features import series_features
from ridegauge.plans import forecasts
from ridegauge.runtime import checkpoint
from tests.builders import at, deliver, make_df, make_series_df, values
from tests.comparison import run_sql

SMALL_TREE_SETTINGS = TreeSettings(trees=10, learning_rate=0.25, leaves=15)
MODELS = ["naive", "rolling_avg", "ets", "additive", "gbt"]

HOURLY_ROWS_SQL = """
WITH sums AS (
    SELECT zone_id, date_trunc('hour', request_time) AS hour,
           count(*) FILTER (status = 'completed') AS completed,
           sum(fare_amount) FILTER (status = 'completed' AND isfinite(fare_amount)) AS revenue
    FROM trips GROUP BY ALL
), hours AS (
    SELECT zone_id,
           unnest(generate_series(min(hour), (SELECT max(hour) FROM sums), INTERVAL 1 HOUR)) AS hour
    FROM sums WHERE zone_id IS NOT NULL GROUP BY zone_id
), rain AS (
    SELECT city, date_trunc('hour', time) AS hour,
           arg_max(if(isfinite(precip_mm), precip_mm, 0), time) AS precip_mm
    FROM weather GROUP BY ALL
)
SELECT zone_id, hour, coalesce(completed, 0) AS completed, coalesce(revenue, 0) AS revenue,
       coalesce(precip_mm, 0) AS precip_mm,
       EXISTS (
           SELECT 1 FROM local_events e
           WHERE e.zone_id = h.zone_id AND e.start_time < e.end_time
             AND e.start_time < h.hour + INTERVAL 1 HOUR AND e.end_time > h.hour
       ) AS is_event_hour
FROM hours h
LEFT JOIN sums USING (zone_id, hour)
LEFT JOIN zones USING (zone_id)
LEFT JOIN rain USING (city, hour)
ORDER BY zone_id, hour
"""


def test_ridge_backtest_matches_least_squares_per_zone(spark, awkward_dir):
    expected = []
    for zone, pdf in (
        run_sql(awkward_dir, HOURLY_ROWS_SQL).to_pandas().groupby("zone_id")
    ):
        indicators = [pdf["hour"].dt.hour == hour for hour in range(24)]
        design = np.column_stack([*indicators, pdf["is_event_hour"], pdf["precip_mm"]])
        revenue = pdf["revenue"].to_numpy()
        for fold, split in enumerate(range(len(pdf) // 6, len(pdf), 24)[:5], start=1):
            if split:
                augmented = np.vstack([design[:split], np.eye(26)]), np.pad(
                    revenue[:split], (0, 26)
                )
                predicted = design[split : split + 24] @ np.linalg.lstsq(*augmented)[0]
                actual = revenue[split : split + 24]
                abs_error = np.abs(actual - predicted * (predicted >= 1e-6))
                mape = 100 * np.mean(abs_error / (np.abs(actual) + 1e-8))
                metrics = abs_error.mean(), np.mean(abs_error**2) ** 0.5, mape
                expected.append(
                    pytest.approx((zone, fold, split, len(actual), *metrics))
                )
    assert (
        expected
        and values(forecasts.backtest_custom_model(spark, awkward_dir)) == expected
    )


def test_custom_model_receives_all_columns_for_requested_folds(spark, tmp_path):
    def train(history, target):
        assert {
            "revenue",
            "avg_surge",
            "temp_c",
            "weather_desc",
            "is_event_hour",
        } <= set(history)
        return (history[target] / history["temp_c"]).mean()

    counts = {at(f"0{i}:00"): i + 1 for i in range(9)}
    requests = [hour for hour, count in counts.items() for _ in range(count)]
    deliver(
        tmp_path,
        "trips",
        *({"request_time": t, "status": "cancelled"} for t in requests),
        {},
    )
    deliver(
        tmp_path,
        "weather",
        *({"time": hour, "temp_c": 2 * n} for hour, n in counts.items()),
    )
    deliver(tmp_path, "zones", {"zone_id": "A"})
    deliver(tmp_path, "local_events")
    scores = forecasts.backtest_custom_model(
        spark,
        str(tmp_path),
        train,
        lambda rate, pdf: rate * pdf["temp_c"],
        "cancelled",
        4,
        2,
    )
    assert values(scores, "fold", "n_train", "n_test", "mae") == [
        (1, 3, 4, 0),
        (2, 7, 2, 0),
    ]


def test_recursive_tree_forecast_uses_prior_predictions_as_lags(spark):
    history = (
        np.random.default_rng(2).poisson(5 + 20 * (np.arange(160) % 24 == 8)).tolist()
    )
    models = checkpoint(
        zone_trees.fit_ahead(
            make_series_df(spark, A=history), settings=SMALL_TREE_SETTINGS
        )
    )
    is_future = F.col("hour") >= at("2024-01-07 16:00")
    future = make_series_df(spark, A=[999] * 190).where(is_future)
    recursive = [
        yhat
        for _, yhat in values(
            zone_trees.predict_recursive(models, future), "hour", "yhat"
        )
    ]
    future_features = series_features(
        make_series_df(spark, A=history + recursive)
    ).where(is_future)
    one_step = values(zone_trees.predict(models, future_features), "hour", "yhat")
    assert len(recursive) == 30 and recursive == pytest.approx(
        [yhat for _, yhat in one_step]
    )


def test_candidate_models_have_no_test_data_leakage(spark):
    """Test actuals exceed every forecast, so identical forecasts give MAEs that differ by 1,000."""
    history = np.random.default_rng(4).poisson(5, 100).tolist()
    series = make_series_df(spark, A=history + [1000] * 100, B=history + [2000] * 100)
    scores = selection.score_candidates(
        Backtest(series, folds=1), selection.candidates(SMALL_TREE_SETTINGS)
    )
    mae_ranges = values(scores.groupBy("model").agg(F.max("mae") - F.min("mae")))
    assert mae_ranges == [(model, pytest.approx(1000)) for model in sorted(MODELS)]


def test_selection_prefers_first_listed_model_on_ties_or_missing_scores(spark):
    rows = [
        ("A", "gbt", 1.0),
        ("A", "ets", 0.5),
        ("A", "ets", 1.5),
        ("A", "naive", 2.0),
    ]
    scores = make_df(spark, "zone_id string, model string, rmse double", rows)
    selected = selection.select_best_models(
        make_series_df(spark, A=[1], B=[1]), scores, ["zone_id"], MODELS
    )
    assert values(selected) == [
        ("A", "ets", 2, None, 1, None, 1),
        ("B", "naive", *[None] * 5),
    ]


def test_each_zone_is_forecast_with_its_persisted_best_model(spark, data_dir, tmp_path):
    forecast = forecasts.forecast_best_model(
        spark, data_dir, str(tmp_path), SMALL_TREE_SETTINGS
    )
    result = forecast.toArrow().to_pandas()
    hourly = run_sql(data_dir, HOURLY_ROWS_SQL).to_pandas()
    lengths = hourly.groupby("zone_id").size()
    zones = result.groupby("zone_id").first()
    assert result.groupby("zone_id")["step"].apply(sorted).to_dict() == dict.fromkeys(
        lengths.index, list(range(1, 25))
    )
    assert (
        result["hour"] - result["step"] * np.timedelta64(1, "h") == hourly["hour"].max()
    ).all()

    rmse = zones[[f"{model}_rmse" for model in MODELS]].set_axis(MODELS, axis=1)
    assert (zones["model"] == rmse.fillna(np.inf).idxmin(axis=1)).all()
    assert all((rmse[model].notna() == (lengths >= 288)).all() for model in MODELS[2:])
    for model in MODELS:
        zone_ids = values(
            spark.read.parquet(f"{tmp_path}/best_model/models/{model}"), "zone_id"
        )
        assert zone_ids == sorted(zones.index[zones["model"] == model])
    scores = spark.read.parquet(f"{tmp_path}/best_model/scores").dropna()
    assert scores.where("model = 'gbt'").count() == 5 * (lengths >= 288).sum()

    daily_mean = hourly.groupby("hour")["completed"].sum()[-672:].sum() / 28
    assert result["yhat"].min() >= 0 and result["yhat"].sum() == pytest.approx(
        daily_mean, rel=0.5
    )
