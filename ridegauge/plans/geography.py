"""Geospatial jobs: zone and cell assignment, hotspots and origin-destination flows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegauge import settings
from ridegauge.functions.numeric import with_finite_numbers
from ridegauge.operators import cover, flows
from ridegauge.operators import hotspots as clusters
from ridegauge.operators.grid import with_grid_square
from ridegauge.operators.hexgrid import with_hex_cell
from ridegauge.operators.joins import union_all
from ridegauge.operators.zoning import ZoneIndex
from ridegauge.runtime import repartition_small_scan, resolve_output_folder
from ridegauge.sources.extracts import load_table, load_tables
from ridegauge.sources.tables import overwrite_table

_TRIP_ENDPOINTS = ("pickup", "dropoff")


def assign_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each trip's pickup and dropoff to a zone by point-in-polygon lookup."""
    trips, zones = load_tables(spark, data_dir, "trips", "zones")
    trips = repartition_small_scan(trips)
    zone_index = ZoneIndex(zones)
    for endpoint in _TRIP_ENDPOINTS:
        trips = zone_index.locate(
            trips, f"{endpoint}_lat", f"{endpoint}_lon", f"{endpoint}_zone_id"
        )
    return trips.select("trip_id", "pickup_zone_id", "dropoff_zone_id")


def assign_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each trip's pickup point to a 1/128-degree grid cell."""
    indexed_trips = with_grid_square(
        load_table(spark, data_dir, "trips"), "pickup_lat", "pickup_lon"
    )
    return indexed_trips.select("trip_id", "grid_row", "grid_col")


def assign_hex_cells(
    spark: SparkSession, data_dir: str, resolution: int = settings.HEX_RESOLUTION
) -> DataFrame:
    """Assign each pickup, dropoff and reported driver position to an H3 cell.

    ``kind`` identifies the point type, and ``event_time`` is the request or status timestamp.
    """
    trips, drivers = load_tables(spark, data_dir, "trips", "drivers")
    stack_args = [
        arg
        for endpoint in _TRIP_ENDPOINTS
        for arg in (F.lit(endpoint), f"{endpoint}_lat", f"{endpoint}_lon")
    ]
    trip_points = trips.select(
        "trip_id",
        "driver_id",
        F.col("request_time").alias("event_time"),
        F.stack(F.lit(len(_TRIP_ENDPOINTS)), *stack_args).alias("kind", "lat", "lon"),
    )
    driver_points = drivers.select(
        "driver_id",
        F.col("driver_status_ts").alias("event_time"),
        F.lit("driver").alias("kind"),
        "lat",
        "lon",
    )
    points = with_finite_numbers(union_all([trip_points, driver_points]))
    return with_hex_cell(points, "lat", "lon", "h3_cell", resolution)


def infer_cell_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each cell to its most frequent pickup zone, for services without a cell-to-zone table."""
    return flows.infer_cell_zones(load_table(spark, data_dir, "trips"))


def zone_cell_cover(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    resolution: int = settings.HEX_RESOLUTION,
) -> DataFrame:
    """Return the H3 cells that overlap each zone, with the fraction of each cell it covers.

    Also writes each cell's dominant zone to ``cell_zones.parquet``, for use as an input table.
    """
    folder = resolve_output_folder(spark, output_dir)
    coverage = cover.cover_zones(load_table(spark, data_dir, "zones"), resolution)
    saved_coverage = overwrite_table(coverage, f"{folder}/zone_cell_cover")
    overwrite_table(
        cover.select_dominant_zones(saved_coverage), f"{folder}/cell_zones.parquet"
    )
    return saved_coverage


def hotspots(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Compare each city's ``top`` busiest pickup and dropoff cells with its per-cell average."""
    return clusters.busiest_cells(load_table(spark, data_dir, "trips"), top)


def hotspot_significance(
    spark: SparkSession,
    data_dir: str,
    resolution: int = settings.HEX_RESOLUTION,
    min_zscore: float = settings.HOTSPOT_ZSCORE,
) -> DataFrame:
    """Score each H3 cell's neighbourhood to separate pickup clusters from isolated busy cells."""
    trips = load_table(spark, data_dir, "trips")
    return clusters.hotspot_significance(trips, resolution, min_zscore)


def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge adjacent grid cells with high pickup density into regions, ignoring zone boundaries."""
    return clusters.hotspot_regions(load_table(spark, data_dir, "trips"))


def od_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 busiest flows between named zones, among those with more than 100 trips."""
    return flows.od_flows(*load_tables(spark, data_dir, "trips", "zones", "cell_zones"))


def od_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full zone-level origin-destination matrix of completed trips."""
    return flows.od_matrix(*load_tables(spark, data_dir, "trips", "cell_zones"))
