"""Weather readings and their effect on demand."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridegauge import settings
from ridegauge.functions import times
from ridegauge.functions.numeric import (
    round_half_up,
    uplift_percent,
    with_finite_numbers,
)
from ridegauge.operators.asof import join_asof
from ridegauge.operators.joins import join_lookup
from ridegauge.operators.statistics import zscore_stats, zscore
from ridegauge.operators.versions import latest_per_key

CONDITION_COLUMNS = ("temp_c", "precip_mm", "wind_kmh", "weather_desc")


def _prepare_readings(weather: DataFrame) -> DataFrame:
    hour = times.hour_start("time").alias("hour")
    return with_finite_numbers(weather.select("city", "time", hour, *CONDITION_COLUMNS))


def hourly_weather(weather: DataFrame) -> DataFrame:
    """Return the latest reading per city and hour, without filling nulls from earlier readings."""
    return latest_per_key(_prepare_readings(weather), ["city", "hour"], "time").drop(
        "time"
    )


def with_weather(rows: DataFrame, weather: DataFrame, time: str) -> DataFrame:
    """Join weather conditions on ``city`` and hour, with nulls where there is no reading."""
    lookup = hourly_weather(weather).dropna(subset=["city", "hour"])
    return join_lookup(
        rows.withColumn("_hour", times.hour_start(time)),
        lookup.withColumnRenamed("hour", "_hour"),
        ["city", "_hour"],
    ).drop("_hour")


def with_latest_weather(
    rows: DataFrame,
    weather: DataFrame,
    time: str,
    max_age: timedelta = settings.WEATHER_MAX_AGE,
) -> DataFrame:
    """As-of join the latest conditions by ``city``, adding ``weather_time`` and ``age_min``.

    Unlike :func:`with_weather`, this forward-fills missing hours and never uses a later reading
    from the same hour.
    """
    readings = (
        _prepare_readings(weather)
        .drop("hour")
        .withColumnRenamed("time", "weather_time")
    )
    joined = join_asof(rows, time, readings, "weather_time", ["city"], max_age)
    return joined.withColumn("age_min", times.minutes_between("weather_time", time))


def _with_demand(readings: DataFrame, demand: DataFrame) -> DataFrame:
    return readings.join(demand, ["city", "hour"], "left").select(
        *readings.columns,
        F.coalesce("requests", F.lit(0)).alias("demand"),
        F.coalesce("avg_surge", F.lit(1.0)).alias("avg_surge"),
    )


def weather_demand(weather: DataFrame, demand: DataFrame) -> DataFrame:
    """Join each distinct reading to its city's hourly ``requests`` and ``avg_surge``.

    Demand is normally aggregated by city. Zone- or cell-level demand fans each reading out to one
    row per zone or cell.
    """
    return _with_demand(_prepare_readings(weather).distinct(), demand)


def demand_anomalies(readings: DataFrame, top: int = 20) -> DataFrame:
    """Return the top :func:`weather_demand` rows by demand z-score.

    Z-scores are computed within each city and hour of day.
    """
    city_hour_window = Window.partitionBy("city", times.hour_of_day("hour"))
    score = zscore(
        "demand", zscore_stats("demand", over=city_hour_window), if_constant=None
    )
    return (
        readings.select("city", "time", "hour", "precip_mm", "weather_desc", "demand")
        .withColumn("demand_zscore", score)
        .orderBy(round_half_up("demand_zscore", 6).desc_nulls_last(), "city", "time")
        .limit(top)
    )


def rain_impact(
    weather: DataFrame, city_demand: DataFrame, heavy_mm: float = settings.HEAVY_RAIN_MM
) -> DataFrame:
    """Compare each city's mean demand in heavy precipitation with its other observed hours."""
    is_rainy = F.coalesce(F.col("precip_mm") > heavy_mm, F.lit(False))
    return (
        _with_demand(hourly_weather(weather), city_demand)
        .groupBy("city")
        .agg(
            F.count_if(is_rainy).alias("rainy_hours"),
            F.count_if(~is_rainy).alias("other_hours"),
            F.avg(F.when(is_rainy, F.col("demand"))).alias("rainy_avg_demand"),
            F.avg(F.when(~is_rainy, F.col("demand"))).alias("other_avg_demand"),
        )
        .withColumn(
            "uplift_pct", uplift_percent("rainy_avg_demand", "other_avg_demand")
        )
    )
