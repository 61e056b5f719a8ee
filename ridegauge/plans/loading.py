"""Ingestion jobs: parse, clean and validate data, and prepare it for publication."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegauge import settings
from ridegauge.functions.numeric import with_finite_numbers
from ridegauge.operators import cleaning, constraints, privacy
from ridegauge.operators.joins import union_all
from ridegauge.operators.versions import deduplicate_by_key
from ridegauge.operators.weather import CONDITION_COLUMNS
from ridegauge.runtime import resolve_output_folder, run_concurrently
from ridegauge.sources.csv_chunks import load_in_chunks, validate_in_chunks
from ridegauge.sources.extracts import load_table, load_tables, load_warehouse_extracts
from ridegauge.sources.schemas import (
    DRIVERS,
    LOCAL_EVENTS,
    SURGE_EVENTS,
    TRIP_COLUMNS,
    TRIPS,
    TableSpec,
)
from ridegauge.sources.screened import write_validated
from ridegauge.sources.tables import overwrite_table
from ridegauge.sources.trip_csv import parse_trip_lines
from ridegauge.warehouse import audit, deliveries, etl, ingest, publishing, reporting
from ridegauge.warehouse.stages import validate_output_folder


def load_trip_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load uploaded CSV lines as typed trips, quarantining malformed lines with file and reason."""
    parsed_df = parse_trip_lines(etl.read_uploaded_lines(spark, data_dir))
    result = write_validated(
        parsed_df, f"{resolve_output_folder(spark, output_dir)}/uploaded_trips"
    )
    return result.accepted.select("line_id", *TRIP_COLUMNS)


def load_csv_chunked(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    chunk_bytes: int | None = None,
) -> DataFrame:
    """Read a very large ``trips.csv`` in chunks and write the typed rows to ``trips.parquet``."""
    csv_path = f"{data_dir}/trips.csv"
    table_path = f"{resolve_output_folder(spark, output_dir)}/trips.parquet"
    return load_in_chunks(
        spark, csv_path, TRIPS.schema, table_path, chunk_bytes, with_finite_numbers
    )


def load_csv_screened(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    chunk_bytes: int | None = None,
) -> DataFrame:
    """Load a very large ``trips.csv``, quarantining malformed records with a rejection reason."""
    csv_path = f"{data_dir}/trips.csv"
    table_path = f"{resolve_output_folder(spark, output_dir)}/trips"
    result = validate_in_chunks(
        spark, csv_path, TRIPS.schema, table_path, chunk_bytes, with_finite_numbers
    )
    return result.accepted


def append_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append new deliveries of surge periods and local events, continuing each ID sequence.

    A delivery is a Parquet file or folder at ``deliveries/<table>/<number>`` under ``data_dir``.
    """
    folder = resolve_output_folder(spark, output_dir)

    def append_to_table(spec: TableSpec) -> DataFrame:
        table = deliveries.AppendOnlyTable(spark, f"{folder}/{spec.name}", spec)
        deliveries.append_pending_deliveries(
            spark, f"{data_dir}/deliveries/{spec.name}", table
        )
        return table.read().select(
            F.lit(spec.name).alias("table_name"),
            "delivery",
            F.col(table.id_column).alias("serial_id"),
            *("city", "zone_id", "start_time", "end_time"),
        )

    return union_all(
        run_concurrently(spark, append_to_table, (SURGE_EVENTS, LOCAL_EVENTS))
    )


def clean_trips(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write deduplicated trips with normalized codes, quarantining invalid trips with a reason."""
    trips_df = deduplicate_by_key(
        load_table(spark, data_dir, "trips").select(*TRIP_COLUMNS), TRIPS.key
    )
    path = f"{resolve_output_folder(spark, output_dir)}/clean_trips"
    return write_validated(cleaning.validate_trips(trips_df), path).accepted


def enrich_trips(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all trips enriched with hourly weather and a local event flag."""
    enriched_df = cleaning.enrich_trips(
        *load_tables(spark, data_dir, "trips", "weather", "local_events")
    )
    stored_df = overwrite_table(
        enriched_df, f"{resolve_output_folder(spark, output_dir)}/enriched_trips"
    )
    return stored_df.select(
        "trip_id", "city", "zone_id", "hour", *CONDITION_COLUMNS, "is_event_hour"
    )


def trip_etl_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load, clean and enrich uploaded lines. A rerun reuses stages whose input is unchanged."""
    return etl.run_trip_etl(
        spark, data_dir, resolve_output_folder(spark, output_dir)
    ).select(
        "trip_id",
        "line_id",
        "request_time",
        "status",
        "city",
        "zone_id",
        "fare_amount",
        "precip_mm",
        "is_event_hour",
    )


def validate_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations by constraint type in each of the seven extracts."""
    return constraints.count_violations(load_warehouse_extracts(spark, data_dir))


def audited_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_violation_rate: float = 1.0,
) -> DataFrame:
    """Write the seven extracts unchanged, counting rule violations during the load.

    The job fails if the fraction of a table's rows violating a rule exceeds ``max_violation_rate``.
    """
    folder = resolve_output_folder(spark, output_dir)
    validate_output_folder(folder, data_dir)
    return audit.load_and_audit(
        spark, load_warehouse_extracts(spark, data_dir), folder, max_violation_rate
    )


def warehouse_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the seven extracts with all constraints enforced, and reconcile row counts."""
    folder = resolve_output_folder(spark, output_dir)
    validate_output_folder(folder, data_dir)
    extracts = load_warehouse_extracts(spark, data_dir)
    ingested = ingest.ingest(spark, extracts, folder)
    return ingest.build_ingest_report(extracts, ingested)


def warehouse_report_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the warehouse, then write snapshots, CSV extracts and a daily summary."""
    folder = resolve_output_folder(spark, output_dir)
    validate_output_folder(f"{folder}/warehouse", data_dir)
    return reporting.run_reports(spark, data_dir, folder)


def anonymize_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write trips and driver reports with hashed IDs that remain joinable, and return the IDs."""
    folder = resolve_output_folder(spark, output_dir)

    def write_anonymized(spec: TableSpec) -> DataFrame:
        anonymized_df = privacy.anonymize(load_table(spark, data_dir, spec.name))
        return overwrite_table(
            anonymized_df, f"{folder}/anonymous_{spec.name}"
        ).withColumns(
            {"table_name": F.lit(spec.name), "event_time": F.col(spec.month_of)}
        )

    published_df = union_all(
        run_concurrently(spark, write_anonymized, (TRIPS, DRIVERS))
    )
    return published_df.select(
        "table_name", "trip_id", "event_time", *privacy.PERSONAL_IDS
    )


def mask_coordinates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write trips with coordinates masked to within 500 metres of their zone centroids."""
    trips_df, zones_df, cell_zones_df = load_tables(
        spark, data_dir, "trips", "zones", "cell_zones"
    )
    masked_df = privacy.mask_coordinates(
        deduplicate_by_key(trips_df, TRIPS.key), zones_df, cell_zones_df
    )
    return overwrite_table(
        masked_df, f"{resolve_output_folder(spark, output_dir)}/masked_trips"
    ).select(
        "trip_id",
        "zone_id",
        "dropoff_zone_id",
        "pickup_lat",
        "pickup_lon",
        "dropoff_lat",
        "dropoff_lon",
    )


def publish_private_extracts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = settings.SEED,
    keep_cells: bool = True,
) -> DataFrame:
    """Export the seven pseudonymized tables, and return their hashed IDs and masked coordinates."""
    folder = resolve_output_folder(spark, output_dir)
    tables = load_warehouse_extracts(spark, data_dir)
    validate_output_folder(folder, data_dir)
    cell_zones_df = load_table(spark, data_dir, "cell_zones")
    pseudonymized = publishing.pseudonymize_tables(
        tables, cell_zones_df, seed, keep_cells
    )
    published = publishing.publish(spark, pseudonymized, tables, folder)
    combined_df = union_all(
        published[spec.name]
        .withColumnsRenamed(
            {spec.month_of: "event_time", "pickup_lat": "lat", "pickup_lon": "lon"}
        )
        .withColumn("table_name", F.lit(spec.name))
        for spec in (TRIPS, DRIVERS)
    )
    location_columns = "zone_id", "lat", "lon", "dropoff_lat", "dropoff_lon"
    return combined_df.select(
        "table_name", "trip_id", "event_time", *privacy.PERSONAL_IDS, *location_columns
    )
