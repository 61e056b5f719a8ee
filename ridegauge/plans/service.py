"""Service quality and usage reports: cancellations, surge pricing and active users."""

from pyspark.sql import DataFrame, SparkSession

from ridegauge.functions.numeric import with_finite_numbers
from ridegauge.operators import cancellations, effects, sketches, surge, weather
from ridegauge.sources.extracts import load_table, load_tables


def cancellation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cancellation rate and cancelling party breakdown by zone, hour of day and weekday."""
    return cancellations.cancellation_rate(
        *load_tables(spark, data_dir, "trips", "cancellations")
    )


def top_cancellation_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 zone and time slots with the highest cancellation rate."""
    return cancellations.top_cancellation_slots(load_table(spark, data_dir, "trips"))


def cancellation_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize cancelling parties, reasons and wait times for each city's cancellations."""
    input_dfs = load_tables(spark, data_dir, "cancellations", "trips")
    return cancellations.cancellation_patterns(*input_dfs)


def cancellation_correlates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how surge, rain, events, weekends and shortages jointly affect cancellation odds."""
    input_dfs = load_tables(
        spark, data_dir, "trips", "drivers", "weather", "local_events"
    )
    return effects.cancellation_correlates(*input_dfs)


def request_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's funnel from requests to completed trips, with drop-off by cause."""
    return cancellations.request_waterfall(
        *load_tables(spark, data_dir, "trips", "cancellations")
    )


def surge_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate peak multiplier, duration and count of surge periods by zone and start hour."""
    return surge.surge_summary(load_table(spark, data_dir, "surge_events"))


def enrich_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each surge period with its city's weather for the start hour."""
    surge_df, weather_df = load_tables(spark, data_dir, "surge_events", "weather")
    return weather.with_weather(with_finite_numbers(surge_df), weather_df, "start_time")


def surge_cancellation_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cancellation rate of trips requested during surges, by zone and multiplier."""
    return surge.surge_cancellation_impact(
        *load_tables(spark, data_dir, "surge_events", "trips")
    )


def surge_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare shortages and cancellations in surge and non-surge zone-hours, by hour of day."""
    input_dfs = load_tables(spark, data_dir, "trips", "drivers", "cancellations")
    return surge.surge_conditions(*input_dfs)


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct rider and driver counts per city by day, week and month."""
    return sketches.approx_active_users(load_table(spark, data_dir, "trips"))
