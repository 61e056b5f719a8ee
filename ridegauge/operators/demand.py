"""Ride demand aggregated by location and time. Each row of ``trips`` counts as one request."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridegauge.functions import times
from ridegauge.functions.logic import all_not_null
from ridegauge.functions.numeric import finite, percent
from ridegauge.functions.status import is_cancelled, is_completed, is_unserved


def request_hour() -> Column:
    return times.hour_start("request_time").alias("hour")


def mean_surge() -> Column:
    return F.avg(finite("surge_multiplier")).alias("avg_surge")


def _value_if_completed(measure: str) -> Column:
    return F.when(is_completed(), finite(measure))


def trip_count_aggregates(*names: str) -> list[Column]:
    """Return the named trip aggregates, or all of them by default. Each is 0 for empty input."""
    aggs = {
        "requests": F.count("*"),
        "completed": F.count_if(is_completed()),
        "cancelled": F.count_if(is_cancelled()),
        "unserved": F.count_if(is_unserved()),
        "revenue": F.coalesce(F.sum(_value_if_completed("fare_amount")), F.lit(0.0)),
    }
    if unknown := set(names) - aggs.keys():
        raise ValueError(f"{', '.join(sorted(unknown))} is not among {', '.join(aggs)}")
    return [aggs[name].alias(name) for name in names or aggs]


def hourly_requests(trips: DataFrame, *keys: str) -> DataFrame:
    """Count ``requests`` grouped by hour and the given keys."""
    return trips.groupBy(request_hour(), *keys).agg(F.count("*").alias("requests"))


def hourly_demand_cell(trips: DataFrame) -> DataFrame:
    """Aggregate requests, outcomes and trip averages per hour, city, zone and pickup cell."""
    cell = F.col("h3_pickup").alias("h3_index")
    return trips.groupBy(request_hour(), "city", "zone_id", cell).agg(
        F.count("*").alias("requests"),
        F.count_if(is_completed()).alias("completed"),
        F.count_if(is_cancelled()).alias("cancelled"),
        F.count_if(is_unserved()).alias("no_driver"),
        mean_surge(),
        F.avg(_value_if_completed("fare_amount")).alias("avg_fare"),
        F.avg(_value_if_completed("duration_min")).alias("avg_duration"),
        F.avg(_value_if_completed("distance_km")).alias("avg_distance"),
    )


def sum_requests_by_zone(cell_demand: DataFrame) -> DataFrame:
    """Roll up ``requests`` from :func:`hourly_demand_cell` to hour, city and zone."""
    return cell_demand.groupBy("hour", "city", "zone_id").agg(
        F.sum("requests").alias("requests")
    )


def hourly_demand_zone(trips: DataFrame) -> DataFrame:
    """Aggregate requests, outcomes, mean surge and mean completed fare per hour, city and zone."""
    return trips.groupBy(request_hour(), "city", "zone_id").agg(
        F.count("*").alias("requests"),
        F.count_if(is_completed()).alias("completed_trips"),
        F.count_if(is_cancelled()).alias("cancellations"),
        mean_surge(),
        F.avg(_value_if_completed("fare_amount")).alias("avg_fare"),
    )


def hourly_demand_city(trips: DataFrame) -> DataFrame:
    """Compute the request count and mean surge per hour and city."""
    return trips.groupBy(request_hour(), "city").agg(
        F.count("*").alias("requests"), mean_surge()
    )


def demand_by_unit(
    trips: DataFrame, unit_col: str = "h3_pickup", bucket_width: timedelta = times.HOUR
) -> DataFrame:
    """Aggregate demand per time bucket, spatial unit and city, excluding null units and cities."""
    bucket = times.bucket_start("request_time", bucket_width).alias("hour")
    return (
        trips.filter(all_not_null([unit_col, "city"]))
        .groupBy(bucket, unit_col, "city")
        .agg(
            F.count("*").alias("demand"),
            F.count_if(is_completed()).alias("completed"),
            F.count_if(is_cancelled()).alias("cancelled"),
            mean_surge(),
        )
    )


def city_kpis(trips: DataFrame) -> DataFrame:
    """Compute daily requests, outcomes, cancellation rate and revenue for each city."""
    return trips.groupBy(
        "city", times.utc_date("request_time").alias("request_date")
    ).agg(
        *trip_count_aggregates("requests", "completed", "cancelled"),
        percent(F.count_if(is_cancelled()), F.count("*")).alias("cancel_rate_pct"),
        *trip_count_aggregates("revenue"),
    )


def trailing_window_start(as_of: datetime | None, lookback: timedelta) -> Column:
    """Return ``as_of`` (now if None) minus ``lookback``. A naive ``as_of`` is treated as UTC."""
    end = F.current_timestamp() if as_of is None else times.utc_literal(as_of)
    return F.timestamp_micros(
        F.unix_micros(end) - lookback // timedelta(microseconds=1)
    )


def _with_zone_name(totals: DataFrame, zones: DataFrame) -> DataFrame:
    return totals.join(
        zones.select("zone_id", F.col("name").alias("zone_name")), "zone_id"
    )


def top_demand_zones(
    cell_demand: DataFrame, zones: DataFrame, since: Column
) -> DataFrame:
    """Rank zones within each city by request count from the hour ``since`` onwards.

    The input is :func:`hourly_demand_cell` or its snapshot. Zones missing from ``zones`` are
    excluded. ``avg_fare`` and ``avg_surge`` weight every cell-hour equally, so they describe a
    typical hour rather than a typical trip.
    """
    totals = (
        cell_demand.filter(F.col("hour") >= since)
        .groupBy("zone_id", "city")
        .agg(
            F.sum("requests").alias("total_requests"),
            F.avg("avg_fare").alias("avg_fare"),
            F.avg("avg_surge").alias("avg_surge"),
        )
    )
    rank = F.rank().over(Window.partitionBy("city").orderBy(F.desc("total_requests")))
    return _with_zone_name(totals, zones).select(
        "zone_id",
        "city",
        "zone_name",
        "total_requests",
        rank.alias("demand_rank"),
        "avg_fare",
        "avg_surge",
    )


def top_pickup_zones(
    trips: DataFrame, zones: DataFrame, since: Column, top_n: int = 5
) -> DataFrame:
    """Return the zones with the most completed trips requested from ``since`` onwards.

    Zones missing from ``zones`` are excluded.
    """
    pickups = (
        trips.filter(is_completed() & (F.col("request_time") >= since))
        .groupBy("zone_id", "city")
        .agg(F.count("*").alias("pickups"))
    )
    return (
        _with_zone_name(pickups, zones)
        .select("zone_id", "zone_name", "city", "pickups")
        .orderBy(F.desc("pickups"), "zone_id", F.asc_nulls_last("city"))
        .limit(top_n)
    )
