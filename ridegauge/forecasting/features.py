"""Calendar, lag, rolling and exogenous features for each zone and hour."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridegauge import settings
from ridegauge.forecasting.series import ZONE_KEYS, Keys
from ridegauge.functions import times
from ridegauge.operators.calendar import calendar_fields, with_holiday_flag
from ridegauge.operators.events import with_event_flag
from ridegauge.operators.weather import with_weather

# Feature columns for the boosted-tree models.
FEATURES = (
    "hour_of_day",
    "weekday",
    "is_weekend",
    "is_holiday",
    "month",
    "week",
    "demand_lag1",
    "demand_lag24",
    "demand_lag168",
    "demand_roll_mean_24",
    "demand_roll_std_24",
    "demand_roll_mean_168",
    "temp_c",
    "precip_mm",
    "wind_kmh",
    "is_event_hour",
    "avg_surge",
)


def with_lags(series: DataFrame, keys: Keys = ZONE_KEYS) -> DataFrame:
    """Add demand lagged by one hour, one day and one week."""
    series_window = Window.partitionBy(*keys).orderBy("hour")
    lags = (1, times.HOURS_PER_DAY, times.HOURS_PER_WEEK)
    return series.withColumns(
        {f"demand_lag{n}": F.lag("demand", n).over(series_window) for n in lags}
    )


def with_rolling_statistics(series: DataFrame, keys: Keys = ZONE_KEYS) -> DataFrame:
    """Add rolling statistics over the preceding day and week, null for incomplete windows."""
    series_window = Window.partitionBy(*keys).orderBy("hour")
    preceding_window = series_window.rowsBetween(Window.unboundedPreceding, -1)
    day = times.HOURS_PER_DAY
    week = times.HOURS_PER_WEEK

    # Spark recomputes a sliding window frame for every row. Subtracting running totals is cheaper.
    def rolling_sum(total_col: str, hours: int) -> Column:
        return F.col(total_col) - F.lag(total_col, hours).over(series_window)

    def null_if_incomplete(hours: int, statistic: Column) -> Column:
        return F.when(rolling_sum("_known", hours) == hours, statistic)

    running_totals = {
        "_known": F.count("demand").over(preceding_window),
        "_sum": F.coalesce(F.sum("demand").over(preceding_window), F.lit(0)),
    }
    day_stddev = F.stddev_samp("demand").over(series_window.rowsBetween(-day, -1))
    statistics = {
        "demand_roll_mean_24": null_if_incomplete(day, rolling_sum("_sum", day) / day),
        "demand_roll_std_24": null_if_incomplete(day, day_stddev),
        "demand_roll_mean_168": null_if_incomplete(
            week, rolling_sum("_sum", week) / week
        ),
    }
    return (
        series.withColumns(running_totals).withColumns(statistics).drop(*running_totals)
    )


def with_calendar_and_default_features(df: DataFrame) -> DataFrame:
    """Add calendar features and default any missing :data:`FEATURES` columns to 0."""
    calendar_df = df.withColumns(
        {"hour_of_day": times.hour_of_day("hour"), **calendar_fields("hour")}
    )
    return calendar_df.withColumns(
        {name: F.lit(0) for name in FEATURES if name not in calendar_df.columns}
    )


def series_features(series: DataFrame, keys: Keys = ZONE_KEYS) -> DataFrame:
    """Build :data:`FEATURES` from any series table, for hours with at least a day of history.

    Exogenous features absent from the table, such as weather, default to 0.
    """
    features_df = with_rolling_statistics(with_lags(series, keys), keys)
    valid_df = features_df.dropna(subset=["demand_lag1", "demand_lag24"])
    return with_calendar_and_default_features(valid_df).select(
        *keys, "hour", "demand", *FEATURES
    )


def with_exogenous_features(
    df: DataFrame,
    zones: DataFrame,
    weather: DataFrame,
    local_events: DataFrame,
    holidays: DataFrame | None = None,
    country: str = settings.HOLIDAY_COUNTRY,
) -> DataFrame:
    """Add city, weather, event and holiday columns to rows with ``zone_id`` and ``hour``."""
    return (
        df.join(zones.select("zone_id", "city"), "zone_id", "left")
        .transform(with_weather, weather, "hour")
        .transform(with_event_flag, local_events, "hour")
        .transform(with_holiday_flag, holidays, times.utc_date("hour"), country)
    )
