"""Reports on driver shortages by location and time."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from ridegauge import settings
from ridegauge.functions import times
from ridegauge.operators import coverage, demand, gap, supply
from ridegauge.runtime import checkpoint, resolve_output_folder
from ridegauge.sources.extracts import load_table, load_tables
from ridegauge.sources.geojson import write_features


def _load_zone_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return gap.unit_gap(*load_tables(spark, data_dir, "trips", "drivers"))


def demand_supply_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly requests with available drivers in each zone."""
    trips_df, drivers_df = load_tables(spark, data_dir, "trips", "drivers")
    return gap.demand_supply_gap(
        demand.hourly_requests(trips_df, "city", "zone_id"),
        supply.available_drivers(drivers_df, "city", "zone_id"),
    )


def worst_shortages(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` zone-hours where requests most exceed available drivers."""
    return gap.worst_shortages(demand_supply_gap(spark, data_dir), top_n)


def shortage_significance(
    spark: SparkSession,
    data_dir: str,
    bucket_width: timedelta = times.HOUR,
    max_ratio: float = settings.SHORTAGE_RATIO,
    max_zscore: float = settings.SHORTAGE_ZSCORE,
) -> DataFrame:
    """Compute zone gaps (hourly by default), flagging those above a ratio or z-score threshold."""
    gaps_df = gap.unit_gap(
        *load_tables(spark, data_dir, "trips", "drivers"), width=bucket_width
    )
    return gap.with_significance(gaps_df, "zone_id", max_ratio, max_zscore)


def gap_map_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly frames of the animated gap map."""
    return gap.gap_map_frames(shortage_significance(spark, data_dir))


def peak_gap_by_zone(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each zone's peak hourly gap, and write it with the zone polygon as a GeoJSON layer."""
    zones_df = load_table(spark, data_dir, "zones")
    layer_df = checkpoint(
        gap.peak_gap_by_zone(_load_zone_gap(spark, data_dir), zones_df)
    )
    write_features(
        layer_df, f"{resolve_output_folder(spark, output_dir)}/peak_gap_layer"
    )
    return layer_df.drop("geom")


def gap_weekly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the hours of the week by demand-supply gap for each city."""
    return gap.gap_weekly_profile(_load_zone_gap(spark, data_dir))


def grid_cell_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly gap per 1/128-degree square grid cell."""
    return gap.grid_cell_gap(*load_tables(spark, data_dir, "trips", "drivers"))


def hex_cell_gap(
    spark: SparkSession, data_dir: str, resolution: int = settings.HEX_RESOLUTION
) -> DataFrame:
    """Compute the hourly gap per hex cell, binning pickups and drivers by their coordinates."""
    return gap.hex_cell_gap(
        *load_tables(spark, data_dir, "trips", "drivers"), resolution
    )


def hex_shortage_significance(
    spark: SparkSession,
    data_dir: str,
    resolution: int = settings.HEX_RESOLUTION,
    max_ratio: float = settings.SHORTAGE_RATIO,
    max_zscore: float = settings.SHORTAGE_ZSCORE,
) -> DataFrame:
    """Compute hourly gaps per hex cell, flagging those above a ratio or z-score threshold."""
    gaps_df = hex_cell_gap(spark, data_dir, resolution)
    return gap.with_significance(gaps_df, "h3_cell", max_ratio, max_zscore)


def underserved_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find zones where low supply pushes unmet demand above the citywide level."""
    return coverage.underserved_zones(
        *load_tables(spark, data_dir, "trips", "drivers", "zones")
    )
