"""The twelve analytic reports in Spark SQL. Requires a session with the warehouse registered."""

from datetime import datetime
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegauge import settings
from ridegauge.functions import times
from ridegauge.operators.joins import union_all
from ridegauge.runtime import run_concurrently
from ridegauge.sources.tables import overwrite_table

# Maps each report to the column summed for its control total, which is used to check completeness.
CONTROL_COLUMNS = {
    "hourly_requests": "requests",
    "peak_hour_totals": "total_requests",
    "top_pickup_zones": "pickups",
    "top_cancellation_slots": "total_cancellations",
    "city_utilization": "avg_earnings",
    "worst_shortages": "gap",
    "revenue_by_payment": "total_revenue",
    "surge_cancellation_impact": "cancellations",
    "weather_demand_anomalies": "demand",
    "od_flows": "trips",
    "holiday_demand": "avg_surge",
    "trip_outliers": "fare_amount",
}


def run_report(
    spark: SparkSession, name: str, as_of: datetime | None = None
) -> DataFrame:
    """Run a SQL report, equivalent to the job of the same name. ``as_of`` defaults to now."""
    query = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    parameters = {
        "as_of": times.utc_literal(as_of or datetime.now().astimezone()),
        "holidays": F.array(*map(F.lit, settings.REPORT_HOLIDAYS)),
    }
    return spark.sql(query, parameters)


def write_reports(
    spark: SparkSession, output_dir: str, as_of: datetime | None = None
) -> None:
    """Run every report and overwrite its subdirectory with the full result."""

    def write_report(name: str) -> None:
        overwrite_table(run_report(spark, name, as_of), f"{output_dir}/{name}")

    run_concurrently(spark, write_report, CONTROL_COLUMNS)


def compute_control_totals(spark: SparkSession, reports_dir: str) -> DataFrame:
    """Return the row count and control total of each written report."""

    def summarize_report(name: str) -> DataFrame:
        control_total = F.coalesce(
            F.sum(CONTROL_COLUMNS[name]).cast("double"), F.lit(0.0)
        )
        aggs = F.count("*").alias("row_count"), control_total.alias("control_total")
        return spark.read.parquet(f"{reports_dir}/{name}").agg(
            F.lit(name).alias("report"), *aggs
        )

    return union_all(run_concurrently(spark, summarize_report, CONTROL_COLUMNS))
