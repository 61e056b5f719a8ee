"""Streaming jobs that process all available data in the stored extracts, then stop.

When rerun with the same ``output_dir``, a job resumes from its checkpoint and processes the files
added to the extracts since the last run.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ridegauge import settings
from ridegauge.runtime import resolve_output_folder
from ridegauge.streaming import jobs
from ridegauge.streaming.feeds import stream_extract
from ridegauge.streaming.runner import StreamJob
from ridegauge.warehouse.layout import (
    BUCKET_PARTITION_COLUMNS,
    DAY_PARTITION_COLUMNS,
    HOUR_NUMBER,
)


def _backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    job_factory: Callable[..., StreamJob],
    *table_names: str,
    **options,
) -> DataFrame:
    folder = f"{resolve_output_folder(spark, output_dir)}/{job_factory.__name__}"
    streams = [
        stream_extract(spark, data_dir, name, f"{folder}/staged")
        for name in table_names
    ]
    return job_factory(*streams, f"{folder}/table", **options).catch_up(
        f"{folder}/progress"
    )


def stream_trip_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream trips into a month-partitioned table, writing each trip exactly once."""
    return _backfill(spark, data_dir, output_dir, jobs.trip_ingest, "trips").select(
        "trip_id",
        "request_time",
        "status",
        "city",
        "zone_id",
        "month",
        "request_date",
        "request_hour",
        "request_weekday",
    )


def stream_hourly_demand(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update hourly demand per zone as trips arrive."""
    return _backfill(spark, data_dir, output_dir, jobs.hourly_demand, "trips").drop(
        *DAY_PARTITION_COLUMNS
    )


def stream_shortage_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_ratio: float = settings.SHORTAGE_RATIO,
) -> DataFrame:
    """Update driver shortage alerts per zone-hour as trips and driver reports arrive."""
    alerts_df = _backfill(
        spark,
        data_dir,
        output_dir,
        jobs.shortage_alerts,
        "trips",
        "drivers",
        max_ratio=max_ratio,
    )
    return alerts_df.drop(*DAY_PARTITION_COLUMNS, "version")


def stream_driver_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track every driver's current status and position."""
    return _backfill(spark, data_dir, output_dir, jobs.driver_status, "drivers").drop(
        *BUCKET_PARTITION_COLUMNS
    )


def stream_cancellation_match(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join streaming cancellations to their trip requests, regardless of arrival order."""
    table_names = "trips", "cancellations"
    matched_df = _backfill(
        spark, data_dir, output_dir, jobs.cancellation_match, *table_names
    )
    return matched_df.drop(*DAY_PARTITION_COLUMNS, HOUR_NUMBER)
