"""End-to-end pipeline from raw extracts through the validated warehouse to dashboard reports."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegauge.functions import times
from ridegauge.operators.cancellations import with_cancelling_party
from ridegauge.operators.demand import sum_requests_by_zone, trip_count_aggregates
from ridegauge.operators.gap import has_driver_shortage, with_supply
from ridegauge.runtime import run_concurrently
from ridegauge.sources import files
from ridegauge.sources.extracts import load_warehouse_extracts, resolve_table_path
from ridegauge.sources.tables import overwrite_table
from ridegauge.warehouse import catalog, exports, ingest
from ridegauge.warehouse.stages import run_stage


def daily_overview(
    tables: Mapping[str, DataFrame], cell_demand: DataFrame, zone_supply: DataFrame
) -> DataFrame:
    """Aggregate trips, revenue, cancellations, shortages and surge periods by city and day.

    Only city-days with trips are included. Shortages are counted in zone-hours from the two hourly
    snapshots. Trips with a null city form their own groups, with zero shortages and surge periods.
    """

    def group_by_city_day(df: DataFrame, time_col: str):
        return df.groupBy("city", times.utc_date(time_col).alias("request_date"))

    trips = with_cancelling_party(tables["trips"], tables["cancellations"])
    trip_metrics = group_by_city_day(trips, "request_time").agg(
        *trip_count_aggregates("requests", "completed", "revenue"),
        F.count_if("by_rider").alias("rider_cancellations"),
        F.count_if("by_driver").alias("driver_cancellations"),
    )
    demand = sum_requests_by_zone(
        cell_demand.dropna(subset="zone_id")
    ).withColumnRenamed("requests", "demand")
    shortage_zone_hours = with_supply(demand, zone_supply, "city", "zone_id").filter(
        has_driver_shortage()
    )
    shortages = group_by_city_day(shortage_zone_hours, "hour").agg(
        F.count("*").alias("shortage_hours")
    )
    surges = group_by_city_day(tables["surge_events"], "start_time").agg(
        F.count("*").alias("surge_periods")
    )
    join_keys = ["city", "request_date"]
    joined = trip_metrics.join(shortages, join_keys, "left").join(
        surges, join_keys, "left"
    )
    return joined.fillna(0, ["shortage_hours", "surge_periods"])


def run_reports(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Write ``warehouse``, ``snapshots``, ``exports`` and ``overview``, and return the overview.

    Stages downstream of ingestion read only accepted rows. A rerun skips stages that already
    completed for the same input files and fully overwrites the others.
    """
    extracts = load_warehouse_extracts(spark, data_dir)
    fingerprint = files.fingerprint_files(
        spark, *(resolve_table_path(spark, data_dir, name) for name in extracts)
    )
    run_stage(
        spark,
        f"{folder}/warehouse",
        fingerprint,
        partial(ingest.ingest, spark, extracts),
    )

    tables = load_warehouse_extracts(spark, f"{folder}/warehouse")
    write_snapshots = partial(
        catalog.store_snapshots, tables["trips"], tables["drivers"]
    )
    run_stage(spark, f"{folder}/snapshots", fingerprint, write_snapshots)

    def write_dashboard_exports(path: str) -> None:
        sources = (tables[name] for name in ("trips", "cancellations", "surge_events"))
        exports.write_exports(spark, exports.build_dashboard_exports(*sources), path)

    def write_overview(path: str) -> None:
        snapshots = (
            spark.read.parquet(f"{folder}/snapshots/{name}")
            for name in catalog.SNAPSHOTS
        )
        overwrite_table(daily_overview(tables, *snapshots), path)

    final_stages = {
        f"{folder}/exports": write_dashboard_exports,
        f"{folder}/overview": write_overview,
    }
    run_concurrently(
        spark,
        lambda path: run_stage(spark, path, fingerprint, final_stages[path]),
        final_stages,
    )
    return spark.read.parquet(f"{folder}/overview")
