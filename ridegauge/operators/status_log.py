"""Time spent in each status, derived from the driver status log.

A status lasts until the same driver's next report. The log can be heavily skewed towards one id
(a faulty device, a shared account), so reports for hot keys are sorted in hourly buckets.
Duplicate reports have zero duration and do not affect the results.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridegauge.functions import times
from ridegauge.functions.numeric import percent
from ridegauge.functions.status import is_busy, is_working
from ridegauge.operators.ordered import split_hot_keys, with_each_number, with_next


def _select_status_reports(drivers: DataFrame, *extra_cols: str) -> DataFrame:
    return drivers.select(
        "driver_id",
        F.col("driver_status_ts").alias("at"),
        F.coalesce(is_working(), F.lit(False)).alias("working"),
        F.coalesce(is_busy(), F.lit(False)).alias("busy"),
        *extra_cols,
    )


def driver_status_minutes(drivers: DataFrame) -> DataFrame:
    """Sum idle and busy driver-minutes per hour, city and zone.

    A driver's last report has no duration.
    """

    def build_working_periods(reports: DataFrame, bucket: Column | None) -> DataFrame:
        status_periods = with_next(reports, ["driver_id"], ["at"], bucket, "until")
        return status_periods.filter(F.col("working") & (F.col("until") > F.col("at")))

    reports = _select_status_reports(drivers, "city", "zone_id")
    periods = split_hot_keys(
        reports, "driver_id", times.epoch_hour("at"), build_working_periods
    )

    start = F.unix_micros("at")
    end = F.unix_micros("until")
    hour_range = times.epoch_hour("at"), times.epoch_hour(F.timestamp_micros(end - 1))
    hour_start = F.col("hour_number") * times.MICROS_PER_HOUR
    overlap_micros = F.least(end, hour_start + times.MICROS_PER_HOUR) - F.greatest(
        start, hour_start
    )
    minutes = overlap_micros / times.MICROS_PER_MINUTE

    idle_minutes = F.col("idle_minutes")
    busy_minutes = F.col("busy_minutes")
    return (
        with_each_number(periods, "hour_number", *hour_range)
        .groupBy(times.from_epoch_hour("hour_number").alias("hour"), "city", "zone_id")
        .agg(
            F.count_distinct("driver_id").alias("active_drivers"),
            F.sum(F.when(F.col("busy"), 0.0).otherwise(minutes)).alias("idle_minutes"),
            F.sum(F.when(F.col("busy"), minutes).otherwise(0.0)).alias("busy_minutes"),
        )
        .withColumn("busy_share", busy_minutes / (idle_minutes + busy_minutes))
    )


def driver_shifts(drivers: DataFrame) -> DataFrame:
    """Sessionize consecutive online and on_trip reports into shifts, with time spent on trips.

    A report with any other status ends the shift. Shifts that have not ended have ``is_open`` set.
    """
    shifts = split_hot_keys(
        _select_status_reports(drivers),
        "driver_id",
        times.epoch_hour("at"),
        _sessionize_reports,
    )
    shift_micros = times.micros_between("started_at", "ended_at")
    return shifts.filter("has_work").select(
        "driver_id",
        "started_at",
        "ended_at",
        "is_open",
        (shift_micros / times.MICROS_PER_MINUTE).alias("shift_minutes"),
        (F.col("busy_micros") / times.MICROS_PER_MINUTE).alias("busy_minutes"),
        percent("busy_micros", shift_micros).alias("utilization_pct"),
    )


def _sessionize_reports(reports: DataFrame, bucket: Column | None) -> DataFrame:
    """Split each driver's log into sessions, closing a session at every non-working report.

    With buckets, reports are first merged within each bucket. Only a bucket's first and last
    sessions can be part of a longer one, so only those are merged again across buckets.
    """
    initial_sessions = reports.withColumns(
        {
            "started_at": F.col("at"),
            "ended_at": F.col("at"),
            "has_work": F.col("working"),
            "is_open": F.col("working"),
            "ends_busy": F.col("busy"),
            "busy_micros": F.lit(0),
        }
    )
    if bucket is None:
        return _merge_open_sessions(initial_sessions, ["driver_id"])
    sessions = _merge_open_sessions(
        initial_sessions.withColumn("bucket", bucket), ["driver_id", "bucket"]
    )
    is_boundary = (F.col("stretch") == 0) | F.col("is_open")
    boundary_sessions = _merge_open_sessions(
        sessions.filter(is_boundary), ["driver_id"]
    )
    return sessions.filter(~is_boundary).drop("bucket").unionByName(boundary_sessions)


def _merge_open_sessions(sessions: DataFrame, keys: list[str]) -> DataFrame:
    """Merge each open session with the next one, numbering the merged sessions from 0."""
    window = Window.partitionBy(*keys).orderBy("started_at")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    gap_micros = times.micros_between("ended_at", F.lead("started_at").over(window))
    numbered = sessions.withColumns(
        {
            "stretch": F.count_if(~F.col("is_open")).over(preceding_window),
            "busy_after": F.coalesce(F.when(F.col("ends_busy"), gap_micros), F.lit(0)),
        }
    )
    return numbered.groupBy(*keys, "stretch").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.bool_or("has_work").alias("has_work"),
        F.bool_and("is_open").alias("is_open"),
        F.max_by("ends_busy", "ended_at").alias("ends_busy"),
        F.sum(F.col("busy_micros") + F.col("busy_after")).alias("busy_micros"),
    )
