"""Jobs that maintain tables, snapshots, views and exports."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegauge.operators import demand, driver_sets, supply
from ridegauge.operators.joins import union_all
from ridegauge.runtime import resolve_output_folder, run_concurrently, clone_session
from ridegauge.sources import files
from ridegauge.sources.extracts import (
    load_table,
    load_tables,
    load_warehouse_extracts,
    scan_table,
    resolve_table_path,
)
from ridegauge.sources.schemas import DRIVERS, TRIP_COLUMNS, TRIPS, TableSpec
from ridegauge.sources.tables import StoredTable, overwrite_table
from ridegauge.streaming.feeds import stream_extract
from ridegauge.streaming.runner import StreamJob
from ridegauge.warehouse import catalog, exports, layout, reports
from ridegauge.warehouse.corrections import CurrentTrips, to_base_versions
from ridegauge.warehouse.demand_tallies import DemandSnapshot
from ridegauge.warehouse.stages import validate_output_folder
from ridegauge.warehouse.supply_sets import SupplySnapshot


def write_monthly(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write trips and driver reports partitioned by month, and return per-partition statistics."""
    folder = resolve_output_folder(spark, output_dir)

    def write_and_summarize(spec: TableSpec) -> DataFrame:
        source_df = load_table(spark, data_dir, spec.name)
        stored_df = layout.overwrite_month_partitions(
            source_df, spec, f"{folder}/monthly_{spec.name}"
        ).read()
        return stored_df.groupBy(F.lit(spec.name).alias("table_name"), "month").agg(
            F.count("*").alias("row_count"),
            F.min(spec.month_of).alias("first_ts"),
            F.max(spec.month_of).alias("last_ts"),
        )

    return union_all(run_concurrently(spark, write_and_summarize, (TRIPS, DRIVERS)))


def _apply_trip_updates(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    open_target: Callable[[DataFrame], CurrentTrips | DemandSnapshot],
) -> DataFrame:
    """Open a merge target from the base trips, stream updates into it, and return its table.

    Trip extract files added since the last run are also merged; already merged files are skipped.
    """
    source_files_df = files.list_files(
        spark, resolve_table_path(spark, data_dir, "trips")
    )
    manifest = StoredTable.for_rows(source_files_df, f"{folder}/original_files")
    trips_df = scan_table(spark, spark.read, data_dir, "trips")
    if files.is_write_complete(spark, manifest.path):
        target = open_target(trips_df)
        new_files_df = source_files_df.exceptAll(manifest.read())
        if new_paths := [row.file_path for row in new_files_df.collect()]:
            target.merge(
                to_base_versions(
                    load_table(spark, data_dir, "trips", file_paths=new_paths)
                )
            )
            manifest.append(source_files_df.filter(F.col("file_path").isin(new_paths)))
    else:
        manifest.overwrite(source_files_df)
        target = open_target(load_table(spark, data_dir, "trips"))
    updates_stream = stream_extract(spark, data_dir, "trip_updates", f"{folder}/staged")
    StreamJob(updates_stream, target.table, target.merge).catch_up(f"{folder}/progress")
    return target.read()


def upsert_trips(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write trips partitioned by month, then upsert batches of updates in arrival order."""
    folder = f"{resolve_output_folder(spark, output_dir)}/corrected"
    merged_df = _apply_trip_updates(
        spark, data_dir, folder, partial(CurrentTrips, path=f"{folder}/trips")
    )
    return merged_df.select(*TRIP_COLUMNS, "update_id", "month")


def materialize_hourly_demand(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the snapshot of hourly demand per city, zone and pickup cell."""
    snapshot_df = demand.hourly_demand_cell(load_table(spark, data_dir, "trips"))
    return overwrite_table(
        snapshot_df, f"{resolve_output_folder(spark, output_dir)}/mv_hourly_demand"
    )


def materialize_hourly_supply(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the snapshot of hourly active and available drivers per zone."""
    snapshot_df = supply.hourly_supply(load_table(spark, data_dir, "drivers"))
    return overwrite_table(
        snapshot_df, f"{resolve_output_folder(spark, output_dir)}/mv_hourly_supply"
    )


def materialize_hourly(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite both hourly snapshots, and return the row count and latest hour of each."""
    trips_df, drivers_df = load_tables(spark, data_dir, "trips", "drivers")
    snapshots = catalog.store_snapshots(
        trips_df, drivers_df, resolve_output_folder(spark, output_dir)
    )
    agg_exprs = F.count("*").alias("row_count"), F.max("hour").alias("last_hour")
    return union_all(
        df.agg(F.lit(name).alias("snapshot"), *agg_exprs)
        for name, df in snapshots.items()
    )


def refresh_hourly_demand(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the demand snapshot, then refresh the days affected by each batch of updates."""
    folder = f"{resolve_output_folder(spark, output_dir)}/refreshed"

    def open_snapshot(base_trips_df: DataFrame) -> DemandSnapshot:
        required_columns = DemandSnapshot.TRIP_COLUMNS
        trips = CurrentTrips(
            base_trips_df.select(*required_columns),
            f"{folder}/trips",
            indexed=required_columns,
        )
        return DemandSnapshot(trips, f"{folder}/hourly_demand")

    return _apply_trip_updates(spark, data_dir, folder, open_snapshot)


def _refresh_supply_snapshot(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> SupplySnapshot:
    folder = f"{resolve_output_folder(spark, output_dir)}/refreshed_supply"
    snapshot = SupplySnapshot(spark, folder)
    drivers_stream = stream_extract(spark, data_dir, "drivers", f"{folder}/staged")
    StreamJob(drivers_stream, snapshot.table, snapshot.merge).catch_up(
        f"{folder}/progress"
    )
    return snapshot


def refresh_hourly_supply(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge new driver reports into the supply snapshot without rereading earlier deliveries."""
    return _refresh_supply_snapshot(spark, data_dir, output_dir).read()


def drivers_by_period(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    by: tuple[str, ...] = ("city",),
) -> DataFrame:
    """Compute exact distinct driver counts per city by day, week and month.

    Counts come from the supply snapshot's driver sets. When ``output_dir`` is shared with
    :func:`refresh_hourly_supply`, only reports added since the last refresh are read.
    """
    driver_sets_df = _refresh_supply_snapshot(spark, data_dir, output_dir).driver_sets()
    return driver_sets.drivers_by_period(driver_sets_df, by)


def driver_retention(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    by: tuple[str, ...] = ("city",),
) -> DataFrame:
    """Count weekly retained, returned, new and lapsed drivers per city from the supply snapshot."""
    driver_sets_df = _refresh_supply_snapshot(spark, data_dir, output_dir).driver_sets()
    return driver_sets.driver_retention(driver_sets_df, by)


def register_sql_views(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Register the tables and views for SQL users, and query each view's row count."""
    tables = load_warehouse_extracts(spark, data_dir)
    if files.exists(spark, resolve_table_path(spark, data_dir, "cell_zones")):
        tables["cell_zones"] = load_table(spark, data_dir, "cell_zones")
    views = catalog.register_views(
        spark, tables, resolve_output_folder(spark, output_dir), as_of
    )
    count_queries = (
        f"SELECT '{name}' AS view_name, count(*) AS row_count FROM {name}"
        for name in views
    )
    return spark.sql(" UNION ALL ".join(count_queries))


def sql_report_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Build the SQL warehouse, reopen it in a new session, and write the twelve SQL reports."""
    folder = resolve_output_folder(spark, output_dir)
    validate_output_folder(warehouse_path := f"{folder}/sql_warehouse", data_dir)
    catalog.build_warehouse(spark, data_dir, warehouse_path)
    report_session = clone_session(spark)
    catalog.open_warehouse(report_session, warehouse_path, as_of)
    reports.write_reports(report_session, f"{folder}/reports", as_of)
    return reports.compute_control_totals(spark, f"{folder}/reports")


def export_summaries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the dashboard's five CSV extracts, and reconcile them by reading them back."""
    input_dfs = load_tables(spark, data_dir, "trips", "cancellations", "surge_events")
    folder = f"{resolve_output_folder(spark, output_dir)}/exports"
    return exports.write_exports(
        spark, exports.build_dashboard_exports(*input_dfs), folder
    )
