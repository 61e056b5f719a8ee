"""Aggregated and downsampled datasets for the dashboard's charts and point maps."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegauge import settings
from ridegauge.functions import times
from ridegauge.functions.numeric import finite, is_finite
from ridegauge.functions.status import is_completed
from ridegauge.operators.fares import filter_trips_for_fit
from ridegauge.operators.sampling import take_ordered, deterministic_sample

DAY_NAMES = [
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
]


def _finite_surge() -> Column:
    return finite("surge_multiplier").alias("surge_multiplier")


def demand_time_series(
    trips: DataFrame, bucket_width: timedelta = times.HOUR
) -> DataFrame:
    """Count all requests per time bucket and add a weekend flag. Empty buckets are omitted."""
    return (
        trips.groupBy(times.bucket_start("request_time", bucket_width).alias("hour"))
        .agg(F.count("*").alias("demand"))
        .withColumn("is_weekend", times.is_weekend("hour"))
    )


def weekday_hour_matrix(trips: DataFrame) -> DataFrame:
    """Pivot request counts into one row per weekday (Monday first) and columns ``h00`` to ``h23``.

    Hours with no requests are null.
    """
    hours = range(times.HOURS_PER_DAY)
    return (
        trips.select(
            times.weekday_from_monday("request_time").alias("weekday"),
            times.hour_of_day("request_time").alias("hour_of_day"),
        )
        .groupBy("weekday")
        .pivot("hour_of_day", list(hours))
        .count()
        .select(
            F.get(F.lit(DAY_NAMES), "weekday").alias("day_name"),
            "weekday",
            *(F.col(str(hour)).alias(f"h{hour:02}") for hour in hours),
        )
        .orderBy("weekday")
    )


def density_sample(
    trips: DataFrame,
    lat: str = "pickup_lat",
    lon: str = "pickup_lon",
    max_points: int = 20_000,
    seed: int = settings.SEED,
) -> DataFrame:
    """Sample coordinates from trips of any status for a density heat map."""
    points = trips.filter(is_finite(lat) & is_finite(lon)).select("trip_id", lat, lon)
    return deterministic_sample(points, "trip_id", max_points, seed)


def fare_scatter_sample(
    trips: DataFrame, max_points: int = 10_000, seed: int = settings.SEED
) -> DataFrame:
    """Sample the trips used to fit the fare regression."""
    points = filter_trips_for_fit(trips).select(
        "trip_id", "distance_km", "fare_amount", _finite_surge()
    )
    return deterministic_sample(points, "trip_id", max_points, seed)


def pickup_hour_frames(trips: DataFrame, max_points: int = 30_000) -> DataFrame:
    """Return the earliest completed pickups, labelled by hour of day for an animated map."""
    pickups = trips.filter(
        is_completed() & is_finite("pickup_lat") & is_finite("pickup_lon")
    )
    minute_bucket = times.bucket_number("request_time", timedelta(minutes=1))
    return take_ordered(
        pickups, ["request_time", "trip_id"], minute_bucket, max_points
    ).select(
        "trip_id",
        times.hour_label("request_time").alias("hour_label"),
        "pickup_lat",
        "pickup_lon",
        _finite_surge(),
    )
