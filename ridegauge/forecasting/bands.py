"""Split conformal prediction intervals for any forecaster, calibrated on its recent errors.

Each series is split into periods of one horizon, numbered backwards: period 0 is the future and
period 1 is the latest observed. The period is an extra grouping key, so all periods are forecast in
parallel, each using only earlier data. No error distribution is assumed, only that future errors
resemble recent ones.
"""

from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridegauge import settings
from ridegauge.forecasting.selection import Candidate
from ridegauge.forecasting.series import ZONE_KEYS, Keys, with_recency_rank
from ridegauge.operators.joins import union_all
from ridegauge.runtime import checkpoint

# An actual within this tolerance of an interval bound counts as covered.
ROUNDING_TOLERANCE = 1e-9


def forecast_periods(
    series: DataFrame,
    models: Mapping[str, Candidate],
    keys: Keys,
    horizon: int,
    periods: int,
) -> DataFrame:
    """Return ``actual`` and ``yhat`` per model and hour, for ``periods_back`` up to ``periods``.

    ``series`` must include rows for the future hours. A period is skipped if it has no earlier
    history, or too little for the model.
    """
    age, period = F.col("age"), F.col("periods_back")
    df = checkpoint(with_recency_rank(series, keys))
    df = df.withColumn("periods_back", F.explode(F.sequence(F.lit(0), F.lit(periods))))
    train_df = df.filter(age > (period + 1) * horizon).drop("age")
    test_df = df.filter(F.floor((age - 1) / horizon) == period).drop("age")
    keys, join_keys = [*keys, "periods_back"], [*keys, "periods_back", "hour"]

    def forecast(name: str, model: Candidate) -> DataFrame:
        predictions_df = model.predict(
            model.fit(train_df, keys), keys, horizon, test_df.drop("demand")
        )
        return predictions_df.select(*join_keys, F.lit(name).alias("model"), "yhat")

    actuals_df = test_df.select(*join_keys, F.col("demand").alias("actual"))
    return actuals_df.join(
        union_all(forecast(*item) for item in models.items()), join_keys
    )


def with_prediction_intervals(
    forecasts: DataFrame, keys: Keys, level: float, calibration: int
) -> DataFrame:
    """Add prediction intervals calibrated on the preceding ``calibration`` periods.

    The margin is the k-th smallest of their ``n_errors`` absolute errors, where k is
    ``ceil(level * (n_errors + 1))``. With fewer than k errors, no finite interval achieves that
    coverage and the bounds are null. ``is_covered`` flags actuals that fall within the bounds.
    """
    if not 0 < level < 1 or calibration < 1:
        raise ValueError(
            "a band needs a level between 0 and 1, and at least one period of errors"
        )
    group_keys = [*keys, "model"]
    exact_level = Fraction(level).limit_denominator(10**9)
    calibration_window = (
        Window.partitionBy(*group_keys)
        .orderBy("periods_back")
        .rangeBetween(1, calibration)
    )
    rank = F.ceil(
        (F.col("n_errors") + 1) * exact_level.numerator / exact_level.denominator
    )
    actual = F.col("actual")
    yhat = F.col("yhat")
    margin = F.col("margin")
    return (
        forecasts.groupBy(*group_keys, "periods_back")
        .agg(
            F.collect_list(F.struct("hour", "actual", "yhat")).alias("hours"),
            F.collect_list(F.abs(actual - yhat)).alias("errors"),
        )
        .withColumn(
            "errors",
            F.sort_array(F.flatten(F.collect_list("errors").over(calibration_window))),
        )
        .withColumn("n_errors", F.size("errors").cast("long"))
        .withColumn("margin", F.try_element_at("errors", rank.cast("int")))
        .select(*group_keys, "periods_back", "n_errors", "margin", F.inline("hours"))
        .select(
            *group_keys,
            "periods_back",
            "hour",
            "actual",
            "yhat",
            (yhat - margin).alias("yhat_lower"),
            (yhat + margin).alias("yhat_upper"),
            "n_errors",
            (F.abs(actual - yhat) <= margin + ROUNDING_TOLERANCE)
            .cast("int")
            .alias("is_covered"),
        )
    )


def conformal_forecasts(
    series: DataFrame,
    models: Mapping[str, Candidate],
    keys: Keys = ZONE_KEYS,
    horizon: int = settings.FORECAST_HORIZON,
    level: float = 0.95,
    calibration: int = settings.BACKTEST_FOLDS,
    test_periods: int = 1,
) -> DataFrame:
    """Return forecasts with intervals for the future and the last ``test_periods`` periods."""
    forecasts = forecast_periods(
        series, models, keys, horizon, test_periods + calibration
    )
    intervals_df = with_prediction_intervals(forecasts, keys, level, calibration)
    return intervals_df.filter(F.col("periods_back") <= test_periods).drop(
        "periods_back"
    )
