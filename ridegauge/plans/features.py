"""Trip-level feature engineering jobs."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from ridegauge import settings
from ridegauge.functions import times
from ridegauge.functions.numeric import with_finite_numbers
from ridegauge.operators import calendar, statistics, trip_measures, weather
from ridegauge.sources.extracts import load_table, load_tables


def time_features(
    spark: SparkSession, data_dir: str, country: str = settings.HOLIDAY_COUNTRY
) -> DataFrame:
    """Derive UTC calendar features and a holiday flag for each request."""
    trips, holidays = load_tables(spark, data_dir, "trips", "holidays")
    enriched_trips = calendar.with_time_features(trips)
    return calendar.with_holiday_flag(enriched_trips, holidays, country=country).select(
        "trip_id",
        "request_time",
        "hour",
        "weekday",
        times.weekday_from_sunday("request_time").alias("request_weekday"),
        "is_weekend",
        "date",
        "month",
        "week",
        "is_holiday",
    )


def generated_time_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the trips table's generated hour, weekday and date columns from the request time."""
    trips = load_table(spark, data_dir, "trips").select("trip_id", "request_time")
    return calendar.with_request_fields(trips)


def zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the z-score of each trip's metered distance relative to all trips."""
    trips = load_table(spark, data_dir, "trips").select("trip_id", "distance_km")
    return statistics.with_zscore(with_finite_numbers(trips), "distance_km")


def trip_haversine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the great-circle distance between each trip's pickup and dropoff points."""
    enriched_trips = trip_measures.with_haversine(load_table(spark, data_dir, "trips"))
    return enriched_trips.select("trip_id", "haversine_km")


def trip_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trip's wait time and ride duration from its timestamps."""
    enriched_trips = trip_measures.with_durations(load_table(spark, data_dir, "trips"))
    return enriched_trips.select("trip_id", "wait_time_min", "duration_min")


def trip_weather_asof(
    spark: SparkSession, data_dir: str, max_age: timedelta = settings.WEATHER_MAX_AGE
) -> DataFrame:
    """As-of join each trip to the latest weather reading at its request time.

    Readings older than ``max_age`` (three hours by default) are ignored.
    """
    trips, readings = load_tables(spark, data_dir, "trips", "weather")
    requests = trips.select("trip_id", "request_time", "city")
    joined = weather.with_latest_weather(requests, readings, "request_time", max_age)
    return joined.select(
        *requests.columns, "weather_time", "age_min", *weather.CONDITION_COLUMNS
    )
