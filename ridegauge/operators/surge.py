"""Surge pricing periods and the associated supply and cancellation metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegauge import settings
from ridegauge.functions import times
from ridegauge.functions.numeric import finite, flag, percent, round_half_up
from ridegauge.functions.status import is_cancelled
from ridegauge.operators.cancellations import with_cancelling_party
from ridegauge.operators.demand import hourly_demand_zone, hourly_requests
from ridegauge.operators.gap import with_supply
from ridegauge.operators.joins import join_groups
from ridegauge.operators.periods import count_in_periods
from ridegauge.operators.supply import available_drivers


def surge_summary(surge_events: DataFrame) -> DataFrame:
    """Compute the peak multiplier, total duration and count of surges per zone and start hour."""
    surge_hour = times.hour_start("start_time").alias("surge_hour")
    return surge_events.groupBy("city", "zone_id", surge_hour).agg(
        F.max(finite("multiplier")).alias("peak_multiplier"),
        F.sum(times.minutes_between("start_time", "end_time")).alias(
            "total_surge_minutes"
        ),
        F.count_distinct("surge_id").alias("surge_events_count"),
    )


def surge_cancellation_impact(surge_events: DataFrame, trips: DataFrame) -> DataFrame:
    """Compute the cancellation rate of trips requested during surges, per zone and multiplier.

    Period bounds are inclusive, and a trip is counted once for each period that covers it.
    """
    periods = surge_events.select(
        "zone_id",
        "city",
        finite("multiplier").alias("surge_multiplier"),
        "start_time",
        F.timestamp_micros(F.unix_micros("end_time") + 1).alias("end_time"),
    )
    conditions = {"trips_during_surge": F.lit(True), "cancellations": is_cancelled()}
    cancel_rate = round_half_up(percent("cancellations", "trips_during_surge"), 2)
    return (
        count_in_periods(trips, "request_time", periods, "zone_id", conditions)
        .filter(F.col("trips_during_surge") > 0)
        .withColumn("cancel_rate_pct", cancel_rate)
    )


def surge_conditions(
    trips: DataFrame,
    drivers: DataFrame,
    cancellations: DataFrame,
    threshold: float = settings.SURGE_THRESHOLD,
) -> DataFrame:
    """Compare driver shortage and cancellations by hour of day in surge and non-surge zone-hours."""
    zone_keys = ("city", "zone_id")
    demand = hourly_demand_zone(trips).withColumnRenamed("requests", "demand")
    # Filter first so that only cancelled trips are shuffled by trip id.
    driver_cancelled = with_cancelling_party(
        trips.filter(is_cancelled()), cancellations
    ).filter("by_driver")
    zone_hours = join_groups(
        with_supply(demand, available_drivers(drivers, *zone_keys), *zone_keys),
        hourly_requests(driver_cancelled, *zone_keys).withColumnRenamed(
            "requests", "dropped"
        ),
        ["hour", *zone_keys],
        "left",
    )
    total_cancellations = F.sum("cancellations")
    return zone_hours.groupBy(
        flag(round_half_up("avg_surge", 6) > threshold).alias("is_surge"),
        times.hour_of_day("hour").alias("hour_of_day"),
    ).agg(
        F.count("*").alias("zone_hours"),
        F.sum("demand").alias("requests"),
        F.avg("ratio").alias("avg_ratio"),
        percent(total_cancellations, F.sum("demand")).alias("cancel_rate_pct"),
        F.try_divide(F.sum(F.coalesce("dropped", F.lit(0))), total_cancellations).alias(
            "driver_cancelled_share"
        ),
    )
