import itertools
import logging

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from ridegauge.forecasting import (
    additive,
    baselines,
    evaluation,
    features,
    smoothing,
    zone_trees,
)
from ridegauge.forecasting.boosting import TreeSettings
from ridegauge.forecasting.series import hourly_series
from ridegauge.operators.status_log import driver_status_minutes
from ridegauge.plans import forecasts
from ridegauge.sources.tables import overwrite_table
from tests.builders import at, deliver, records, make_series_df, table, values
from tests.comparison import run_sql

# Baseline for each of the next 24 hours: mean demand at that hour of week over the last four weeks.
NEXT_DAY_BASELINE_SQL = """
WITH aged AS (
    SELECT zone_id, date_diff('hour', request_time, max(request_time) OVER ()) AS age FROM trips
)
SELECT count(age) / 4 AS usual
FROM range(1, 25) steps(step)
LEFT JOIN aged ON (age + step) % 168 = 0 AND age < 4 * 168 AND zone_id IS NOT NULL
GROUP BY step ORDER BY step
"""


def collect_predictions(forecast, zone: str = "A") -> np.ndarray:
    return np.array(
        [
            yhat
            for _, yhat in values(
                forecast.filter(F.col("zone_id") == zone), "step", "yhat"
            )
        ]
    )


def test_hourly_series_is_zero_filled_through_latest_hour_in_table(spark):
    requests = [
        ("A", "00:10"),
        ("A", "00:50"),
        ("A", "02:00"),
        ("B", "02:30"),
        (None, "03:59"),
    ]
    trips = table(
        spark,
        "trips",
        *({"zone_id": zone, "request_time": at(time)} for zone, time in requests),
    )
    actual = [
        (zone, hour.hour, demand) for zone, hour, demand in values(hourly_series(trips))
    ]
    assert actual == [
        ("A", 0, 2),
        ("A", 1, 0),
        ("A", 2, 1),
        ("A", 3, 0),
        ("B", 2, 1),
        ("B", 3, 0),
    ]


def test_features_have_no_target_leakage(spark):
    df = features.series_features(
        make_series_df(spark, A=range(1, 201), B=[*range(1, 200), 9_999])
    )
    demand_cols = [name for name in features.FEATURES if name.startswith("demand")]
    steady, spiked = (
        values(df.filter(F.col("zone_id") == zone), *demand_cols) for zone in "AB"
    )
    assert steady == spiked and len(steady) == 176
    assert steady[0] == pytest.approx((24, 1, None, 12.5, 7.071068, None))
    assert steady[143][2::3] == (None, None) and steady[144][2::3] == (1, 84.5)
    assert set(values(df, "temp_c", "is_holiday")) == {(0, 0)}


def test_naive_and_rolling_forecasts_handle_short_history(spark):
    series = make_series_df(spark, A=[10, 20, 30])
    assert list(
        collect_predictions(baselines.seasonal_naive(series, horizon=6, period=5))
    ) == [30, 30, 10, 20, 30, 30]
    assert list(
        collect_predictions(baselines.rolling_average(series, horizon=2, window=2))
    ) == [25, 25]
    assert values(baselines.rolling_average(series, horizon=1), "hour", "yhat") == [
        (at("03:00"), 20)
    ]


def reference_holt_winters(
    history: list[float], alpha: float, beta: float, gamma: float
):
    level = sum(history[:24]) / 24
    trend = (sum(history[24:48]) / 24 - level) / 24
    seasonals, sse = [value - level for value in history[:24]], 0.0
    for value in history:
        error = value - level - trend - seasonals[0]
        level, trend = level + trend + alpha * error, trend + alpha * beta * error
        seasonals, sse = [*seasonals[1:], seasonals[0] + gamma * error], sse + error**2
    return sse, [
        level + step * trend + term for step, term in enumerate(seasonals, start=1)
    ]


def test_smoothing_matches_reference_and_fits_no_worse_than_grid_search(spark):
    rng = np.random.default_rng(5)
    hours = np.arange(131)
    history = list(
        20
        + 6 * np.sin(hours * np.pi / 12)
        + rng.normal(size=131).cumsum()
        + rng.normal(size=131)
    )
    forecast = smoothing.forecast(make_series_df(spark, A=history))
    ((*fitted_params, sse),) = set(values(forecast, *smoothing.FIT_SUMMARY))
    expected_sse, expected = reference_holt_winters(history, *fitted_params)
    assert (sse, *collect_predictions(forecast)) == pytest.approx(
        (expected_sse, *expected)
    )
    grid = itertools.product(np.linspace(0, 1, 11), repeat=3)
    assert sse <= min(reference_holt_winters(history, *params)[0] for params in grid)


@pytest.mark.parametrize(
    ("trend", "seasonal"),
    [("mul", "mul"), ("add", "mul"), (None, "add"), ("add", None)],
)
def test_smoothing_recovers_synthetic_trend_and_seasonality(spark, trend, seasonal):
    hours = np.arange(126)
    base = {"mul": 50 * 1.01**hours, "add": 50.0 + hours, None: 50 + 0 * hours}[trend]
    wave = np.sin(hours * np.pi / 3)
    signal = {"mul": base * (1 + wave / 4), "add": base + 9 * wave, None: base}[
        seasonal
    ]
    series = make_series_df(spark, A=signal[:-6])
    forecast = smoothing.forecast(
        series, horizon=6, period=6, trend=trend, seasonal=seasonal
    )
    assert collect_predictions(forecast) == pytest.approx(signal[-6:], rel=0.02)


def test_all_baselines_skips_only_ets_for_failed_or_short_series(
    spark, tmp_path, caplog
):
    series = make_series_df(
        spark, enough=[0] * 48, gappy=[None] + [1] * 59, short=[1] * 47
    )
    with caplog.at_level(logging.WARNING):
        actual = values(
            baselines.all_baselines(series, str(tmp_path), horizon=1),
            "model",
            "zone_id",
        )
    non_ets_rows = itertools.product(
        ["naive", "rolling_avg"], ["enough", "gappy", "short"]
    )
    assert actual == [("ets", "enough"), *non_ets_rows]
    assert "failed for 1 series" in caplog.text
    assert values(
        spark.read.parquet(str(tmp_path)).filter("error IS NOT NULL"), "zone_id"
    ) == ["gappy"]


def test_additive_model_recovers_changepoint_and_daily_and_weekly_seasonality(
    spark, tmp_path
):
    hours = np.arange(6 * 168)
    signal = (
        40
        + 0.08 * np.maximum(hours - 400, 0)
        + 9 * np.sin(hours * np.pi / 12)
        + 5 * np.cos(hours * np.pi / 84)
    )
    observed = signal + np.random.default_rng(6).normal(0, 2, len(hours))
    models = additive.fit(make_series_df(spark, A=observed[:-168]))
    forecast = additive.predict(overwrite_table(models, str(tmp_path)), horizon=168)
    assert values(forecast) == values(additive.predict(models, horizon=168))
    assert collect_predictions(forecast) == pytest.approx(signal[-168:], abs=1.5)

    comparison = evaluation.compare_with_actuals(
        make_series_df(spark, A=observed), forecast
    )
    n_within_interval = comparison.filter(
        "actual BETWEEN yhat_lower AND yhat_upper"
    ).count()
    assert n_within_interval / 168 == pytest.approx(0.8, abs=0.1)


def test_additive_model_handles_short_series_constant_series_and_nulls(spark):
    series = make_series_df(
        spark, falling=[3, 1], gappy=[4, None, 4], one=[5], zero=[0] * 30
    )
    actual = {
        row["zone_id"]: row
        for row in records(additive.forecast(series).filter("step = 24"))
    }
    assert actual.keys() == {"falling", "gappy", "zero"}
    assert actual["falling"]["yhat_lower"] < actual["falling"]["yhat"] == 0
    assert (actual["gappy"]["yhat"], actual["zero"]["yhat"]) == pytest.approx(
        (4, 0), abs=1e-3
    )


def test_reloaded_models_produce_identical_forecasts(spark, awkward_dir):
    rows = records(forecasts.model_roundtrip(spark, awkward_dir))
    assert {row["model"] for row in rows} == {"ets", "additive"}
    assert all(
        np.isfinite(row["yhat"]) and row["yhat"] == row["yhat_reloaded"] for row in rows
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_fitted_forecasts_track_hour_of_week_baseline(spark, data_root, scale):
    input_dir = str(data_root / scale)
    baseline = run_sql(input_dir, NEXT_DAY_BASELINE_SQL)["usual"].to_numpy()
    ets_totals, additive_totals = (
        np.array(
            [
                total
                for _, total in values(
                    job(spark, input_dir).groupBy("step").sum("yhat")
                )
            ]
        )
        for job in (forecasts.forecast_ets, forecasts.additive_forecast)
    )
    assert min(np.corrcoef([baseline, ets_totals, additive_totals])[0]) >= 0.5
    assert additive_totals.sum() == pytest.approx(baseline.sum(), rel=0.35)


def test_backtest_folds_expand_by_horizon_and_stop_at_series_end(spark):
    backtest = evaluation.Backtest(
        make_series_df(spark, long=[1] * 720, short=[1] * 30, tiny=[1] * 5)
    )
    scores = backtest.compare({"naive": baselines.seasonal_naive})
    assert values(scores, "zone_id", "n_train", "n_test") == [
        *(("long", hours, 24) for hours in (120, 144, 168, 192, 216)),
        ("short", 5, 24),
        ("short", 29, 1),
    ]


def test_backtest_accepts_custom_train_and_predict_functions(spark):
    def train(history):
        return history["hour"].iloc[0], history["demand"].diff().mean()

    def predict(model, future):
        start, slope = model
        return (future["hour"] - start).dt.total_seconds() / 3600 * slope

    backtest = evaluation.Backtest(
        make_series_df(spark, A=range(0, 120, 2)), folds=2, horizon=5
    )
    scores = backtest.compare({"drift": evaluation.make_forecaster(train, predict)})
    assert values(scores, "fold", "n_train", "n_test", "mae") == [
        (1, 20, 5, 0),
        (2, 25, 5, 0),
    ]
    failing_forecaster = evaluation.make_forecaster(
        lambda history: int("none"), predict
    )
    with pytest.raises(PythonException, match="invalid literal"):
        backtest.compare({"broken": failing_forecaster}).collect()


def test_error_metrics_include_total_row_when_no_hours_are_scored(spark):
    predictions = evaluation.lagged_predictions(make_series_df(spark, A=[1, 2]))
    assert values(evaluation.compute_errors_with_total(predictions)) == [
        (None, 0, None, None, None)
    ]


@pytest.mark.parametrize("forecast", [smoothing.forecast, additive.forecast])
def test_fit_failure_raises_with_series_key(spark, forecast):
    with pytest.raises(PythonException, match="'unknown'.* cannot be fitted"):
        forecast(make_series_df(spark, fine=[1] * 60, unknown=[None] * 60)).collect()


def test_tree_fit_failure_raises_with_series_key(spark):
    df = features.series_features(make_series_df(spark, A=range(60)))
    with pytest.raises(PythonException, match="'A'.* cannot be fitted"):
        zone_trees.predict(
            zone_trees.fit(df, settings=TreeSettings(bins=-1)), df
        ).collect()


def test_forecast_baselines_matches_individual_jobs(spark, awkward_dir):
    combined = forecasts.forecast_baselines(spark, awkward_dir, horizon=3)
    jobs_by_model = {
        "ets": forecasts.forecast_ets,
        "naive": forecasts.forecast_naive,
        "rolling_avg": forecasts.forecast_rolling,
    }
    columns = "zone_id", "step", "hour", "yhat"
    assert values(combined, "model", *columns) == [
        (model, *row)
        for model, job in jobs_by_model.items()
        for row in values(job(spark, awkward_dir, horizon=3), *columns)
    ]


def test_far_future_timestamp_generates_all_intervening_hours(spark, tmp_path):
    future_ts, hours = at("2034-01-01"), 3653 * 24
    deliver(tmp_path, "trips", {}, {"request_time": future_ts})
    series = forecasts.demand_lags(spark, str(tmp_path))
    aggregates = F.count("*"), F.count_distinct("hour"), F.sum("demand")
    assert values(series.agg(*aggregates)) == [(hours + 1, hours + 1, 2)]
    statuses = table(
        spark, "drivers", {}, {"driver_id": "1", "driver_status_ts": future_ts}
    )
    assert values(driver_status_minutes(statuses).groupBy("idle_minutes").count()) == [
        (60, hours)
    ]
