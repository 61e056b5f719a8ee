"""Streaming job definitions. Each takes streaming DataFrames from any source and an output path."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegauge import settings
from ridegauge.functions import times
from ridegauge.functions.logic import all_not_null
from ridegauge.functions.numeric import with_finite_numbers
from ridegauge.functions.status import is_available
from ridegauge.operators.demand import hourly_demand_zone, request_hour
from ridegauge.operators.joins import union_all
from ridegauge.operators.versions import latest_per_key
from ridegauge.sources.schemas import TRIPS
from ridegauge.sources.tables import StoredTable
from ridegauge.sources.versioned import VersionedTable
from ridegauge.streaming import sinks
from ridegauge.streaming.runner import StreamJob
from ridegauge.streaming.shortages import ZONE_HOUR_KEYS, ShortageMonitor
from ridegauge.warehouse import layout


def trip_ingest(trips: DataFrame, path: str) -> StreamJob:
    """Ingest trips by month, day and hour, dropping duplicates no matter how late they arrive."""
    output_df = layout.with_hour(
        layout.with_derived_columns(trips, TRIPS), "request_time"
    )
    table = StoredTable.for_rows(output_df, path, **layout.HOURLY_LAYOUT)
    return StreamJob(output_df, table, partial(sinks.insert_new, table, keys=TRIPS.key))


def hourly_demand(trips: DataFrame, path: str) -> StreamJob:
    """Maintain request counts, outcomes and average surge per zone-hour.

    State is one row per zone-hour, and each micro-batch appends only the rows it updated.
    """
    demand_df = layout.with_day(hourly_demand_zone(trips).drop("avg_fare"), "hour")
    table = VersionedTable.for_rows(
        demand_df,
        path,
        ZONE_HOUR_KEYS,
        "requests",
        partition_by=layout.DAY_PARTITION_COLUMNS,
    )
    return StreamJob(demand_df, table, table.change, stateful=True)


def shortage_alerts(
    trips: DataFrame,
    drivers: DataFrame,
    path: str,
    max_ratio: float = settings.SHORTAGE_RATIO,
) -> StreamJob:
    """Maintain alerts for zone-hours with more than ``max_ratio`` requests per available driver.

    Both streams update counts stored alongside the alerts. Each micro-batch re-evaluates the
    affected hours from those counts, so a late driver report can retract an alert. Zone-hours with
    no drivers have an undefined ratio and raise no alert. The counts depend on the stream's batch
    IDs, so always resume from the same checkpoint directory.
    """
    report_hour = times.hour_start("driver_status_ts").alias("hour")
    has_location = all_not_null(["city", "zone_id"])
    requests_df = trips.filter(has_location).select(
        request_hour(), "city", "zone_id", F.lit(1).alias("trip")
    )
    available_df = drivers.filter(has_location & is_available())
    reports_df = available_df.select(report_hour, "city", "zone_id", "driver_id")
    monitor = ShortageMonitor(trips.sparkSession, path, max_ratio)
    return StreamJob(
        union_all([requests_df, reports_df]),
        monitor.alerts,
        monitor.merge,
        numbered=True,
    )


def driver_status(drivers: DataFrame, path: str, buckets: int = 8) -> StreamJob:
    """Maintain the latest report per driver. A table's ``buckets`` must not change between runs.

    State is one row per driver, and each micro-batch appends only the drivers that reported in it.
    """
    reports_df = with_finite_numbers(drivers.drop("shift_start", "shift_end"))
    keys = ("driver_id",)
    version_col = "driver_status_ts"
    latest_df = layout.with_bucket(
        latest_per_key(reports_df, keys, version_col), "driver_id", buckets
    )
    table = VersionedTable.for_rows(
        latest_df, path, keys, version_col, partition_by=layout.BUCKET_PARTITION_COLUMNS
    )
    return StreamJob(latest_df, table, table.change, stateful=True)


def cancellation_match(
    trips: DataFrame, cancellations: DataFrame, path: str
) -> StreamJob:
    """Match each cancellation to its trip and store it once, regardless of arrival order.

    Aggregating both streams by trip ID replaces a stream-stream join and two deduplications. It
    needs only one state row per trip, and partial aggregation merges duplicates before the shuffle.
    """
    request = F.struct("city", "zone_id", "request_time").alias("request")
    cancellation = F.struct("cancel_time", "cancelled_by").alias("notice")
    matched_df = (
        union_all(
            [
                trips.select("trip_id", request),
                cancellations.select("trip_id", cancellation),
            ]
        )
        .groupBy("trip_id")
        .agg(F.min("request").alias("request"), F.min("notice").alias("notice"))
        .filter(all_not_null(["request", "notice"]))
        .select("trip_id", "request.*", "notice.*")
        .withColumn(
            "seconds_to_cancel", times.seconds_between("request_time", "cancel_time")
        )
    )
    output_df = layout.with_hour(matched_df, "request_time")
    table = StoredTable.for_rows(output_df, path, **layout.HOURLY_LAYOUT)
    return StreamJob(
        output_df,
        table,
        partial(sinks.insert_new, table, keys=TRIPS.key),
        stateful=True,
    )
