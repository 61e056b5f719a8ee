"""Driver supply by location and time bucket.

A driver is counted in every location and time bucket where they have a status report. Statuses are
not forward-filled into later buckets; see ``status_log`` for that measure of supply.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegauge.functions import times
from ridegauge.functions.logic import all_not_null
from ridegauge.functions.status import is_available, is_working


def _count_drivers(reports: DataFrame, keys: list[str], width: timedelta) -> DataFrame:
    # Pre-aggregate per driver: two distinct counts in one agg would shuffle each report twice.
    bucket = times.bucket_start("driver_status_ts", width).alias("hour")
    driver_flags = reports.groupBy(bucket, *keys, "driver_id").agg(
        F.bool_or(is_working()).alias("worked"),
        F.bool_or(is_available()).alias("waited"),
    )
    return driver_flags.groupBy("hour", *keys).agg(
        F.count(F.when(F.col("worked"), F.col("driver_id"))).alias("active_drivers"),
        F.count(F.when(F.col("waited"), F.col("driver_id"))).alias("available_drivers"),
    )


def hourly_supply(drivers: DataFrame) -> DataFrame:
    """Count active and available drivers for every hour, city and zone with a report."""
    return _count_drivers(drivers, ["city", "zone_id"], times.HOUR)


def supply_by_unit(
    drivers: DataFrame, unit: str = "zone_id", width: timedelta = times.HOUR
) -> DataFrame:
    """Count active and available drivers per time bucket, spatial unit and city.

    Groups with no working drivers are omitted.
    """
    working_reports = drivers.filter(is_working() & all_not_null([unit, "city"]))
    return _count_drivers(working_reports, [unit, "city"], width)


def available_drivers(
    drivers: DataFrame, *keys: str, width: timedelta = times.HOUR
) -> DataFrame:
    """Count available drivers per time bucket and non-null keys, reading only online reports."""
    online_reports = drivers.filter(is_available() & all_not_null(keys))
    return _count_drivers(online_reports, list(keys), width).drop("active_drivers")
