"""Validation and enrichment of raw trips for analysis."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegauge.functions import times
from ridegauge.functions.geo import MAX_LATITUDE, MAX_LONGITUDE
from ridegauge.functions.logic import first_true_name
from ridegauge.functions.numeric import with_finite_numbers
from ridegauge.operators.events import with_event_flag
from ridegauge.operators.weather import with_weather
from ridegauge.sources.schemas import TRIP_STATUSES


def _normalize_code(col_name: str) -> Column:
    return F.nullif(F.lower(F.trim(col_name)), F.lit(""))


def validate_trips(trips: DataFrame) -> DataFrame:
    """Normalize codes and numbers, and add the first failed check as ``reason`` (null if valid).

    Nulls fail validation only in ``rider_id`` and ``status``.
    """
    normalized = with_finite_numbers(trips).withColumns(
        {name: _normalize_code(name) for name in ("status", "payment_type")}
    )
    request_ts, pickup_ts, dropoff_ts = map(
        F.col, ("request_time", "pickup_ts", "dropoff_ts")
    )
    max_abs_lat = F.greatest(F.abs("pickup_lat"), F.abs("dropoff_lat"))
    max_abs_lon = F.greatest(F.abs("pickup_lon"), F.abs("dropoff_lon"))
    violation_flags = {
        "missing_rider": F.col("rider_id").isNull(),
        "unknown_status": F.col("status").isNull()
        | ~F.col("status").isin(*TRIP_STATUSES),
        "impossible_position": (max_abs_lat > MAX_LATITUDE)
        | (max_abs_lon > MAX_LONGITUDE),
        "negative_measure": F.least("distance_km", "duration_min", "fare_amount") < 0,
        "times_out_of_order": (request_ts > F.least(pickup_ts, dropoff_ts))
        | (pickup_ts > dropoff_ts),
    }
    return normalized.withColumn("reason", first_true_name(violation_flags))


def enrich_trips(
    trips: DataFrame, weather: DataFrame, local_events: DataFrame
) -> DataFrame:
    """Add the request ``hour`` with its weather and event flag, preserving the row count."""
    return (
        trips.withColumn("hour", times.hour_start("request_time"))
        .transform(with_weather, weather, "hour")
        .transform(with_event_flag, local_events, "hour")
    )
