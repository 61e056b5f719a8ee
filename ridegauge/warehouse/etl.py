"""ETL from uploaded CSV lines to the processed trips table, in three materialized stages."""

from pyspark.sql import DataFrame, SparkSession

from ridegauge.operators.cleaning import enrich_trips, validate_trips
from ridegauge.operators.versions import latest_per_key
from ridegauge.runtime import repartition_small_scan
from ridegauge.sources import files
from ridegauge.sources.extracts import load_table, load_tables, resolve_table_path
from ridegauge.sources.screened import read_accepted, write_validated
from ridegauge.sources.tables import overwrite_table
from ridegauge.sources.trip_csv import (
    UPLOADED_TRIP_SCHEMA,
    parse_trip_lines,
    read_upload_lines,
)
from ridegauge.warehouse.stages import run_stage


def _resolve_lines_path(spark: SparkSession, data_dir: str) -> str:
    uploads_dir = f"{data_dir}/uploads"
    return (
        uploads_dir
        if files.exists(spark, uploads_dir)
        else resolve_table_path(spark, data_dir, "trip_lines")
    )


def read_uploaded_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw lines from the ``uploads`` directory if it exists, otherwise from ``trip_lines``."""
    if (path := _resolve_lines_path(spark, data_dir)).endswith("/uploads"):
        return read_upload_lines(spark, path)
    return repartition_small_scan(load_table(spark, data_dir, "trip_lines"))


def run_trip_etl(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Load, clean and enrich the uploaded lines, and return the enriched table.

    Trips are deduplicated by keeping the last parseable line. Each stage writes to its own
    subdirectory. A rerun repeats only the stages that are incomplete or whose input files changed,
    and skips the others without reading their inputs.
    """

    def read_stage(stage: str) -> DataFrame:
        return read_accepted(spark.read, f"{folder}/{stage}", UPLOADED_TRIP_SCHEMA)

    def load(path: str) -> None:
        write_validated(parse_trip_lines(read_uploaded_lines(spark, data_dir)), path)

    def clean(path: str) -> None:
        latest_trips = latest_per_key(read_stage("loaded"), ["trip_id"], "line_id")
        write_validated(validate_trips(latest_trips), path)

    def enrich(path: str) -> None:
        overwrite_table(
            enrich_trips(
                read_stage("cleaned"), *load_tables(spark, data_dir, *lookups)
            ),
            path,
        )

    lookups = "weather", "local_events"
    lines_fingerprint = files.fingerprint_files(
        spark, _resolve_lines_path(spark, data_dir)
    )
    lookup_fingerprint = files.fingerprint_files(
        spark, *(resolve_table_path(spark, data_dir, name) for name in lookups)
    )
    run_stage(spark, f"{folder}/loaded", lines_fingerprint, load)
    run_stage(spark, f"{folder}/cleaned", lines_fingerprint, clean)
    run_stage(
        spark,
        f"{folder}/enriched",
        f"{lines_fingerprint}; {lookup_fingerprint}",
        enrich,
    )
    return spark.read.parquet(f"{folder}/enriched")
