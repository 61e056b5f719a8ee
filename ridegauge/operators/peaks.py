"""Demand seasonality: peak hours, weekends and holidays."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridegauge import settings
from ridegauge.functions import times
from ridegauge.functions.numeric import uplift_percent
from ridegauge.operators.calendar import with_holiday_flag
from ridegauge.operators.demand import hourly_requests, mean_surge

SATURDAY, SUNDAY = 5, 6


def peak_hour_totals(trips: DataFrame) -> DataFrame:
    """Count requests per weekday (0 is Sunday), hour of day and city over the full history."""
    return trips.groupBy(
        times.weekday_from_sunday("request_time").alias("weekday"),
        times.hour_of_day("request_time").alias("hour_of_day"),
        "city",
    ).agg(F.count("*").alias("total_requests"))


def peak_hours_ranked(trips: DataFrame) -> DataFrame:
    """Return :func:`peak_hour_totals` with each hour's rank within its weekday and city."""
    rank_window = Window.partitionBy("weekday", "city").orderBy(
        F.desc("total_requests")
    )
    return peak_hour_totals(trips).withColumn("demand_rank", F.rank().over(rank_window))


def zone_peak_hours(
    trips: DataFrame,
    holidays: DataFrame | None,
    country: str = settings.HOLIDAY_COUNTRY,
) -> DataFrame:
    """Find each zone's peak hour of day (earliest on ties) on weekdays, weekends and holidays."""
    zone_hours = hourly_requests(trips.filter(F.col("zone_id").isNotNull()), "zone_id")
    day_type = (
        F.when(F.col("is_holiday") == 1, "holiday")
        .when(times.is_weekend("hour"), "weekend")
        .otherwise("weekday")
    )
    peak_sort_key = F.struct(-F.col("requests"), "hour_of_day")
    return (
        with_holiday_flag(zone_hours, holidays, times.utc_date("hour"), country)
        .withColumns({"day_type": day_type, "hour_of_day": times.hour_of_day("hour")})
        .groupBy("zone_id", "day_type", "hour_of_day")
        .agg(F.sum("requests").alias("requests"))
        .groupBy("zone_id", "day_type")
        .agg(
            F.min_by("hour_of_day", peak_sort_key).alias("peak_hour"),
            F.max("requests").alias("peak_requests"),
            F.sum("requests").alias("total_requests"),
        )
    )


def daily_demand(trips: DataFrame) -> DataFrame:
    """Compute the request count and mean surge per date and city."""
    return trips.groupBy(
        times.utc_date("request_time").alias("request_date"), "city"
    ).agg(F.count("*").alias("total_requests"), mean_surge())


def holiday_demand(
    trips: DataFrame, dates: Sequence[date] = settings.REPORT_HOLIDAYS
) -> DataFrame:
    """Return :func:`daily_demand` with ``day_type`` set to holiday on ``dates``, else regular."""
    day_type = F.when(F.col("request_date").isin(*dates), "holiday").otherwise(
        "regular"
    )
    return daily_demand(trips).withColumn("day_type", day_type)


def weekend_uplift(trips: DataFrame) -> DataFrame:
    """Compare each city's mean Saturday and Sunday demand with its Monday-to-Friday mean."""
    weekday = F.weekday("request_date")
    requests = F.col("total_requests")
    means = (
        daily_demand(trips)
        .groupBy("city")
        .agg(
            F.avg(F.when(weekday < SATURDAY, requests)).alias("weekday_avg"),
            F.avg(F.when(weekday == SATURDAY, requests)).alias("saturday_avg"),
            F.avg(F.when(weekday == SUNDAY, requests)).alias("sunday_avg"),
        )
    )
    return means.withColumns(
        {
            "saturday_uplift_pct": uplift_percent("saturday_avg", "weekday_avg"),
            "sunday_uplift_pct": uplift_percent("sunday_avg", "weekday_avg"),
        }
    )
