"""Driver utilization and idle time, derived from completed trips."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegauge.functions import times
from ridegauge.functions.logic import all_not_null
from ridegauge.functions.numeric import finite, percent, round_half_up
from ridegauge.functions.status import is_completed
from ridegauge.operators.ordered import split_hot_keys, with_next


def driver_utilization(trips: DataFrame) -> DataFrame:
    """Aggregate trips, earnings and driving time per driver and city.

    The shift runs from the first pickup to the last dropoff of the whole input, so filter the
    trips to one day for daily utilization.
    """
    drive_minutes = F.sum(finite("duration_min"))
    earnings = F.sum(finite("fare_amount"))
    shift_minutes = times.minutes_between(F.min("pickup_ts"), F.max("dropoff_ts"))
    return (
        trips.filter(is_completed() & F.col("driver_id").isNotNull())
        .groupBy("driver_id", "city")
        .agg(
            F.count("*").alias("trips_completed"),
            drive_minutes.alias("total_drive_minutes"),
            earnings.alias("total_earnings"),
            round_half_up(earnings / F.count("*"), 2).alias("avg_fare_per_trip"),
            shift_minutes.alias("total_shift_minutes"),
            round_half_up(percent(drive_minutes, shift_minutes), 1).alias(
                "utilization_pct"
            ),
        )
    )


def city_utilization(utilization: DataFrame) -> DataFrame:
    """Average the per-driver metrics from :func:`driver_utilization` by city."""
    return utilization.groupBy("city").agg(
        F.count("*").alias("total_drivers"),
        F.avg("trips_completed").alias("avg_trips_per_driver"),
        F.avg("utilization_pct").alias("avg_utilization_pct"),
        F.avg("total_earnings").alias("avg_earnings"),
    )


def driver_idle_time(trips: DataFrame) -> DataFrame:
    """Sum the minutes from each dropoff to the next pickup, per driver and pickup date.

    Duplicate trips are counted once, and overlapping trips have no idle time between them.
    """
    required_cols = ["driver_id", "pickup_ts", "dropoff_ts"]
    keys = ["driver_id", "work_date"]
    completed = trips.filter(is_completed() & all_not_null(required_cols)).select(
        "trip_id", *required_cols
    )
    idle_micros = F.greatest(
        times.micros_between("dropoff_ts", "next_pickup"), F.lit(0)
    )

    def sum_idle_time(df: DataFrame, bucket: Column | None) -> DataFrame:
        deduplicated = df.distinct().withColumn(
            "work_date", times.utc_date("pickup_ts")
        )
        with_lead = with_next(
            deduplicated, keys, ["pickup_ts", "trip_id"], bucket, "next_pickup"
        )
        return with_lead.groupBy(*keys).agg(
            F.count("*").alias("trips"),
            (F.sum(idle_micros) / times.MICROS_PER_MINUTE).alias("idle_minutes"),
        )

    return split_hot_keys(
        completed, "driver_id", times.epoch_hour("pickup_ts"), sum_idle_time
    )
