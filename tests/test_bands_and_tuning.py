"""Tests for conformal prediction intervals and hyperparameter tuning on series with known patterns."""

import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridegauge import cli
from ridegauge.forecasting import additive, bands, selection, smoothing, tuning
from ridegauge.forecasting.boosting import TreeSettings
from ridegauge.plans import forecasts
from ridegauge.sources.extracts import load_table
from tests.builders import records, make_series_df, values

SMALL_TREE_SETTINGS = TreeSettings(trees=15, learning_rate=0.3, leaves=7)
MODELS = selection.candidates(SMALL_TREE_SETTINGS)


def daily(hours: int, seed: int, noise: float = 1.0, period: int = 24) -> list[float]:
    signal = 30 + 10 * np.sin(2 * np.pi * np.arange(hours) / period)
    return list(signal + noise * np.random.default_rng(seed).standard_t(4, hours))


@pytest.fixture(scope="module")
def few_zones(spark, data_dir, tmp_path_factory) -> str:
    """Copy the sample extracts, keeping only trips from the three busiest zones."""
    output_dir = tmp_path_factory.mktemp("few_zones")
    trips_df = load_table(spark, data_dir, "trips")
    zone_counts_df = (
        trips_df.dropna(subset="zone_id")
        .groupBy("zone_id")
        .count()
        .orderBy(F.desc("count"))
    )
    trips_df.join(zone_counts_df.limit(3), "zone_id", "left_semi").write.parquet(
        f"{output_dir}/trips.parquet"
    )
    for name in ("zones", "weather", "local_events", "holidays"):
        load_table(spark, data_dir, name).write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


def test_interval_margin_is_error_quantile_of_prior_periods(spark):
    series_df = make_series_df(
        spark, A=[10, 11, 14, 9, 20, 23, 30, None, None], B=[5, None, None]
    )
    naive = {"naive": MODELS["naive"]}
    result_df = bands.conformal_forecasts(
        series_df, naive, horizon=2, level=0.6, calibration=2
    )
    assert [row[3:] for row in values(result_df)] == [
        (23, 20, 15, 25, 4, 1),
        (30, 20, 15, 25, 4, 0),
        *[(None, 30, 24, 36, 4, None)] * 2,
        *[(None, 5, None, None, 0, None)] * 2,
    ]
    too_few_errors_df = bands.conformal_forecasts(
        series_df, naive, horizon=2, level=0.9, calibration=2
    )
    assert set(values(too_few_errors_df, "yhat_upper")) == {None}


def test_intervals_of_all_models_reach_nominal_coverage_on_holdout(spark):
    zones = {f"z{n}": [*daily(24 * 24, n, noise=1 + n), *[None] * 24] for n in range(3)}
    forecast_df = bands.forecast_periods(
        make_series_df(spark, **zones), MODELS, ["zone_id"], 24, 11
    )
    forecast_df = forecast_df.checkpoint()
    for level in (0.5, 0.95):
        holdout_df = bands.with_prediction_intervals(
            forecast_df, ["zone_id"], level, 5
        ).filter("periods_back <= 6")
        coverage = dict(values(holdout_df.groupBy("model").avg("is_covered")))
        assert coverage == pytest.approx(
            dict.fromkeys(MODELS, level), abs=0.13 - level / 10
        )


def test_forecasts_and_intervals_have_no_target_leakage(spark):
    history, future = daily(24 * 5, 1), [None] * 24
    series_df = make_series_df(
        spark, calm=history + [30] * 24 + future, wild=history + [900] * 24 + future
    )
    result_df = bands.conformal_forecasts(series_df, MODELS, calibration=1).filter(
        "actual IS NOT NULL"
    )
    rows = values(
        result_df, "zone_id", "model", "hour", "yhat", "yhat_lower", "yhat_upper"
    )
    assert len(rows) == 2 * 5 * 24
    assert [row[1:] for row in rows[:120]] == [row[1:] for row in rows[120:]]


def test_tuning_recovers_true_period_and_isolates_failed_candidates(
    spark, tmp_path, caplog
):
    series_df = make_series_df(
        spark,
        days=daily(400, 1, noise=0.2),
        tides=[0, *daily(399, 2, noise=0.2, period=10)],
        short=daily(287, 3),
    )
    grid = {
        "ets": {
            "usual": {},
            "twin": {},
            "tidal": {"period": 10},
            "scaled": {"seasonal": "mul"},
        },
        "additive": {"flat": {"daily": False, "weekly": False}, "usual": {}},
        "gbt": {"stump": {"trees": 1, "leaves": 2}, "usual": {}},
    }
    grid["ets"]["too long"] = {"period": 168}
    scores = records(
        tuning.tune(
            series_df,
            tuning.expand_param_grid(grid, SMALL_TREE_SETTINGS),
            str(tmp_path),
        )
    )
    assert len(scores) == 2 * 9 and "3 candidates could not be fitted" in caplog.text
    failed = {(row["zone_id"], row["setting"]) for row in scores if row["error"]}
    assert failed == {("tides", "scaled"), ("tides", "too long"), ("days", "too long")}
    for row in scores:
        assert (row["rmse"] is None) == (row["mae"] is None) == bool(row["error"])

    best_settings = values(
        spark.read.parquet(f"{tmp_path}/best_settings"), "model", "zone_id", "setting"
    )
    assert len(best_settings) == 6 and "twin" not in {
        setting for *_, setting in best_settings
    }
    assert ("ets", "tides", "tidal") in best_settings
    assert ("additive", "days", "usual") in best_settings and (
        "gbt",
        "days",
        "usual",
    ) in best_settings
    for model in grid:
        saved_df = spark.read.parquet(f"{tmp_path}/models/{model}")
        assert values(saved_df, "model", "zone_id", "setting") == [
            row for row in best_settings if row[0] == model
        ]
    saved_df = spark.read.parquet(f"{tmp_path}/models/ets").filter("zone_id = 'tides'")
    options = json.loads(saved_df.first().options)
    refitted_df = smoothing.forecast(series_df.filter("zone_id = 'tides'"), **options)
    assert values(smoothing.predict(saved_df)) == values(refitted_df)


def test_default_setting_scores_match_untuned_backtest(spark, few_zones):
    scores_df = forecasts.tune_forecast_models(
        spark, few_zones, trees=SMALL_TREE_SETTINGS
    )
    backtest_df = forecasts.backtest_learned_models(
        spark, few_zones, SMALL_TREE_SETTINGS
    )
    mean_scores = values(backtest_df.groupBy("zone_id", "model").avg("mae", "rmse"))
    default_scores = values(
        scores_df.filter("setting = 'default'"), "zone_id", "model", "mae", "rmse"
    )
    assert scores_df.count() == 3 * 10 and default_scores == list(
        map(pytest.approx, mean_scores)
    )
    assert (
        values(scores_df.groupBy("zone_id", "model").sum("is_best"), "sum(is_best)")
        == [1] * 9
    )
    rmse_totals = values(scores_df.groupBy("model", "setting").sum("rmse"), "sum(rmse)")
    assert len(set(rmse_totals)) == 10


def test_rejects_unknown_model(spark, data_dir):
    with pytest.raises(ValueError, match="ets, additive, gbt"):
        tuning.expand_param_grid({"arima": {"default": {}}})
    with pytest.raises(ValueError, match="must be among"):
        forecasts.forecast_bands(spark, data_dir, models=("arima",))


@pytest.mark.parametrize(
    ("command", "arguments"),
    [
        ("forecast_ets --period 12 --trend none", {"period": 12, "trend": None}),
        (
            "additive_forecast --no-weekly --changepoint-prior-scale 0.5 --interval-width 0.95",
            {
                "terms": additive.AdditiveSettings(True, False, True, 0.5),
                "interval_width": 0.95,
            },
        ),
        (
            "gbt_forecast --trees 15 --learning-rate 0.3 --leaves 7",
            {"trees": SMALL_TREE_SETTINGS},
        ),
        ("forecast_bands --models ets,naive", {"models": ("ets", "naive")}),
        ('tune_forecast_models --grid {"ets":{"a":{}}}', {"grid": {"ets": {"a": {}}}}),
    ],
)
def test_cli_options_configure_model_settings(
    spark, few_zones, tmp_path, command, arguments
):
    cli.main(
        ["run", *command.split(), "--data-dir", few_zones, "--save", f"{tmp_path}/out"]
    )
    expected_df = getattr(forecasts, command.split()[0])(spark, few_zones, **arguments)
    assert values(spark.read.parquet(f"{tmp_path}/out")) == values(expected_df) != []


def test_jobs_pass_model_settings_to_fit(spark, few_zones):
    assert set(
        values(forecasts.forecast_ets(spark, few_zones, seasonal=None), "gamma")
    ) == {0}
    models_df = forecasts.additive_fit(
        spark, few_zones, terms=additive.AdditiveSettings(weekly=False)
    )
    assert values(models_df, F.size("rates")) == [additive.DAILY[1]] * 3
