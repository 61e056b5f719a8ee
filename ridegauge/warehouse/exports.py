"""Pre-aggregated CSV exports for the dashboard."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegauge.forecasting.baselines import seasonal_naive
from ridegauge.forecasting.series import hourly_series
from ridegauge.operators.cancellations import cancellation_rate
from ridegauge.operators.demand import hourly_demand_zone
from ridegauge.operators.joins import union_all
from ridegauge.operators.surge import surge_summary
from ridegauge.operators.utilization import driver_utilization
from ridegauge.runtime import run_concurrently
from ridegauge.sources.csv_files import read_csv, write_csv


@dataclass(frozen=True)
class Export:
    """A dataset to export and the column summed as its control total to verify completeness."""

    name: str
    rows: DataFrame
    control: str


def build_dashboard_exports(
    trips: DataFrame, cancellations: DataFrame, surge_events: DataFrame
) -> list[Export]:
    return [
        Export("hourly_zone_demand", hourly_demand_zone(trips), "requests"),
        Export(
            "driver_utilization_summary", driver_utilization(trips), "trips_completed"
        ),
        Export(
            "cancellation_summary",
            cancellation_rate(trips, cancellations),
            "total_cancellations",
        ),
        Export("surge_summary", surge_summary(surge_events), "surge_events_count"),
        Export("forecast_output", seasonal_naive(hourly_series(trips)), "yhat"),
    ]


def write_exports(
    spark: SparkSession, exports: Sequence[Export], folder: str
) -> DataFrame:
    """Write each export to a subdirectory, then read it back for its row count and control total."""

    def write_export(export: Export) -> DataFrame:
        path = f"{folder}/{export.name}"
        write_csv(export.rows, path)
        return read_csv(spark, path, export.rows.schema).agg(
            F.lit(export.name).alias("export_name"),
            F.count("*").alias("row_count"),
            F.coalesce(F.sum(export.control).cast("long"), F.lit(0)).alias(
                "control_total"
            ),
        )

    return union_all(run_concurrently(spark, write_export, exports))
