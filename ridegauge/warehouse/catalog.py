"""Register warehouse tables and analytic views for querying with ``spark.sql``."""

import json
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ridegauge import settings
from ridegauge.operators import (
    cancellations,
    demand,
    fares,
    flows,
    gap,
    peaks,
    supply,
    surge,
    utilization,
    weather,
)
from ridegauge.operators.calendar import with_request_fields
from ridegauge.runtime import run_concurrently
from ridegauge.sources import files
from ridegauge.sources.extracts import load_table, load_tables, resolve_table_path
from ridegauge.sources.schemas import CELL_ZONES, WAREHOUSE_TABLES
from ridegauge.sources.tables import overwrite_table
from ridegauge.warehouse.audit import write_with_metrics
from ridegauge.warehouse.sql_functions import register_functions
from ridegauge.warehouse.stages import is_stage_complete, run_stage

SNAPSHOTS = ("mv_hourly_demand", "mv_hourly_supply")
STORED_TABLES = tuple(spec.name for spec in (*WAREHOUSE_TABLES, CELL_ZONES))


def store_snapshots(
    trips: DataFrame, drivers: DataFrame, folder: str
) -> dict[str, DataFrame]:
    """Overwrite the hourly demand and supply snapshots concurrently and read them back."""
    aggregates = demand.hourly_demand_cell(trips), supply.hourly_supply(drivers)
    snapshots = dict(zip(SNAPSHOTS, aggregates))

    def write_snapshot(name: str) -> DataFrame:
        return overwrite_table(snapshots[name], f"{folder}/{name}")

    return dict(
        zip(snapshots, run_concurrently(trips.sparkSession, write_snapshot, snapshots))
    )


def register_views(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    folder: str,
    as_of: datetime | None = None,
) -> list[str]:
    """Register the tables, eleven views and the SQL functions, and return the view names.

    The two ``mv_`` views are materialized in ``folder``; calling this again refreshes them.
    Without ``as_of``, the trailing window of ``vw_top_demand_zones`` is relative to the current
    time. If ``tables`` has no ``cell_zones``, it is inferred from the trips.
    """
    snapshots = store_snapshots(tables["trips"], tables["drivers"], folder)
    inferred = {"cell_zones": flows.infer_cell_zones(tables["trips"])}
    return _register_catalog(spark, {**inferred, **tables}, snapshots, as_of)


def build_warehouse(spark: SparkSession, data_dir: str, folder: str) -> None:
    """Write the eight raw tables and both snapshots, skipping the build if no extract has changed.

    Row counts and rule violation counts for each table are written to ``_row_faults.json``.
    """

    def write_warehouse(_: str) -> None:
        extracts = {name: load_table(spark, data_dir, name) for name in STORED_TABLES}
        metrics = write_with_metrics(spark, extracts, folder)
        files.write_text_file(
            spark, f"{folder}/_row_faults.json", json.dumps(metrics, indent=2)
        )
        store_snapshots(*load_tables(spark, folder, "trips", "drivers"), folder)

    paths = (resolve_table_path(spark, data_dir, name) for name in STORED_TABLES)
    run_stage(spark, folder, files.fingerprint_files(spark, *paths), write_warehouse)


def open_warehouse(
    spark: SparkSession, folder: str, as_of: datetime | None = None
) -> list[str]:
    """Register an existing warehouse like :func:`register_views`, without rebuilding or writing."""
    if not is_stage_complete(spark, folder):
        raise FileNotFoundError(
            f"{folder} holds no warehouse, or one that was not finished"
        )
    tables = {name: load_table(spark, folder, name) for name in STORED_TABLES}
    snapshots = {name: spark.read.parquet(f"{folder}/{name}") for name in SNAPSHOTS}
    return _register_catalog(spark, tables, snapshots, as_of)


def _register_catalog(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    snapshots: Mapping[str, DataFrame],
    as_of: datetime | None,
) -> list[str]:
    trips = with_request_fields(tables["trips"])
    cell_demand, zone_supply = snapshots.values()
    window_start = demand.trailing_window_start(as_of, settings.TOP_DEMAND_WINDOW)
    city_demand = demand.hourly_demand_city(trips)
    views = {
        **snapshots,
        "vw_hourly_demand_zone": demand.hourly_demand_zone(trips),
        "vw_peak_hours_weekday": peaks.peak_hours_ranked(trips),
        "vw_demand_supply_gap": gap.demand_supply_gap(
            demand.sum_requests_by_zone(cell_demand), zone_supply
        ),
        "vw_driver_utilization": utilization.driver_utilization(trips),
        "vw_cancellation_rate": cancellations.cancellation_rate(
            trips, tables["cancellations"]
        ),
        "vw_surge_summary": surge.surge_summary(tables["surge_events"]),
        "vw_fare_analysis": fares.fare_analysis(trips, lazy=True),
        "vw_weather_demand": weather.weather_demand(tables["weather"], city_demand),
        "vw_top_demand_zones": demand.top_demand_zones(
            cell_demand, tables["zones"], window_start
        ),
    }
    for name, df in {**tables, "trips": trips, **views}.items():
        df.createOrReplaceTempView(name)
    register_functions(spark)
    return list(views)
