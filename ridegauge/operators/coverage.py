"""Underserved zones, where driver shortages leave requests unserved and demand understated."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridegauge.functions import times
from ridegauge.functions.numeric import flag
from ridegauge.functions.status import is_completed
from ridegauge.operators.demand import trip_count_aggregates
from ridegauge.operators.statistics import exact_quantiles
from ridegauge.operators.supply import available_drivers


def underserved_zones(
    trips: DataFrame, drivers: DataFrame, zones: DataFrame
) -> DataFrame:
    """Compute unserved requests, available driver-hours and exact median pickup wait per zone.

    A zone is underserved if it has a higher unserved rate and fewer driver-hours per request than
    all zones in its city combined.
    """
    demand = trips.groupBy("zone_id").agg(
        *trip_count_aggregates("requests", "unserved")
    )
    supply = (
        available_drivers(drivers, "zone_id")
        .groupBy("zone_id")
        .agg(F.sum("available_drivers").alias("available_driver_hours"))
    )
    wait = times.minutes_between("request_time", "pickup_ts")
    waits = trips.filter(is_completed() & (wait >= 0)).select(
        "zone_id", wait.alias("wait")
    )
    medians = exact_quantiles(waits, "wait", {"median_wait_min": 0.5}, ["zone_id"])

    def diff_vs_city(count_col: str) -> Column:
        """Return a value with the sign of the zone's per-request rate minus the city's.

        Cross-multiplies decimals to avoid rounding errors.
        """
        count, requests = (
            F.col(name).cast("decimal(18)") for name in (count_col, "requests")
        )
        city_window = Window.partitionBy("city")
        return (
            count * F.sum(requests).over(city_window)
            - F.sum(count).over(city_window) * requests
        )

    is_underserved = (diff_vs_city("unserved") > 0) & (
        diff_vs_city("available_driver_hours") < 0
    )
    return (
        zones.select("zone_id", "city")
        .join(demand, "zone_id", "left")
        .join(supply, "zone_id", "left")
        .fillna(0)
        .join(medians, "zone_id", "left")
        .select(
            "zone_id",
            "city",
            "requests",
            "unserved",
            F.try_divide("unserved", "requests").alias("unserved_share"),
            "available_driver_hours",
            "median_wait_min",
            flag(is_underserved).alias("is_underserved"),
        )
    )
