"""Partition layouts for timestamped tables."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegauge.functions import times
from ridegauge.operators.calendar import with_request_fields
from ridegauge.sources.schemas import TRIPS, TableSpec
from ridegauge.sources.tables import StoredTable

MONTH_PARTITION_COLUMNS = ("month",)

# Large tables updated in place are also partitioned by day to keep rewrites small.
DAY_PARTITION_COLUMNS = ("month", "request_date")

# Tables used for streaming lookups are sorted by hour within each day partition.
HOUR_NUMBER = "hour_number"
HOURLY_LAYOUT = {"partition_by": DAY_PARTITION_COLUMNS, "cluster_by": HOUR_NUMBER}

BUCKET_PARTITION_COLUMNS = ("bucket",)


def with_derived_columns(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Add a table's derived columns: ``month`` where applicable, and request fields for trips."""
    if spec is TRIPS:
        rows = with_request_fields(rows)
    return with_month(rows, spec.month_of) if spec.month_of else rows


def with_month(rows: DataFrame, time: str) -> DataFrame:
    return rows.withColumn("month", times.month_label(time))


def with_day(rows: DataFrame, time: str) -> DataFrame:
    """Add :data:`DAY_PARTITION_COLUMNS`, derived from the request timestamp column ``time``."""
    return with_month(rows, time).withColumn("request_date", times.utc_date(time))


def with_hour(rows: DataFrame, time: str) -> DataFrame:
    """Add the partition and clustering columns of :data:`HOURLY_LAYOUT`."""
    return with_day(rows, time).withColumn(HOUR_NUMBER, times.epoch_hour(time))


def with_bucket(rows: DataFrame, key: str, buckets: int) -> DataFrame:
    return rows.withColumn("bucket", F.pmod(F.hash(key), F.lit(buckets)))


def overwrite_month_partitions(
    rows: DataFrame, spec: TableSpec, path: str
) -> StoredTable:
    """Write ``rows`` without validation, overwriting only the month partitions they fall in.

    Logs are roughly time-ordered, so no shuffle is needed.
    """
    rows = with_derived_columns(rows, spec)
    table = StoredTable.for_rows(rows, path, MONTH_PARTITION_COLUMNS, gather=False)
    table.overwrite_partitions(rows)
    return table


def read_time_range(
    table: StoredTable, time: str, start: datetime, end: datetime
) -> DataFrame:
    """Read rows with ``time`` in ``[start, end)``, scanning only the matching month partitions.

    Partition pruning needs an explicit month filter, as Spark cannot infer it from the time range.
    """
    start_ts = times.utc_literal(start)
    end_ts = times.utc_literal(end)
    partition_filter = F.col("month").between(
        times.month_label(start_ts), times.month_label(end_ts)
    )
    return table.read().filter(
        partition_filter & (F.col(time) >= start_ts) & (F.col(time) < end_ts)
    )
