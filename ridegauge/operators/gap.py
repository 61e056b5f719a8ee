"""Demand-supply gap analysis. Both sides are aggregated first, so the joins are one-to-one."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridegauge import settings
from ridegauge.functions import times
from ridegauge.functions.numeric import round_float_noise, flag
from ridegauge.operators.demand import demand_by_unit, hourly_requests
from ridegauge.operators.grid import filter_to_grid
from ridegauge.operators.hexgrid import LATTICE_POINT, snap_to_lattice, with_cell_id
from ridegauge.operators.statistics import zscore_stats, zscore
from ridegauge.operators.supply import available_drivers


def with_supply(demand: DataFrame, supply: DataFrame, *keys: str) -> DataFrame:
    """Left-join hourly supply to ``demand``, adding ``available_drivers``, ``gap`` and ``ratio``.

    Rows with no matching supply or a null join key get 0 drivers and a null ratio.
    """
    keys = ["hour", *keys]
    for side, df in (("demand", demand), ("supply", supply)):
        if missing := [key for key in keys if key not in df.columns]:
            raise ValueError(f"{side} is not counted by {', '.join(missing)}")
    return (
        demand.join(supply.select(*keys, "available_drivers"), keys, "left")
        .select(
            *demand.columns,
            F.coalesce("available_drivers", F.lit(0)).alias("available_drivers"),
        )
        .withColumn("gap", F.col("demand") - F.col("available_drivers"))
        .withColumn("ratio", F.try_divide("demand", "available_drivers"))
    )


def has_driver_shortage(max_ratio: float = settings.SHORTAGE_RATIO) -> Column:
    """Check whether a :func:`with_supply` row has too many requests per driver, or no drivers."""
    return F.col("demand") > max_ratio * F.col("available_drivers")


def demand_supply_gap(requests: DataFrame, supply: DataFrame) -> DataFrame:
    """Build the gap report by joining hourly ``requests`` to each zone's available drivers.

    Requests are normally counted per zone. If counted per cell, each gets its zone's total supply.
    """
    demand = requests.withColumnRenamed("requests", "demand")
    return with_supply(demand, supply, "city", "zone_id").select(
        "hour",
        "city",
        "zone_id",
        "demand",
        F.col("available_drivers").alias("supply"),
        "gap",
        F.col("ratio").alias("demand_supply_ratio"),
    )


def worst_shortages(gap_report: DataFrame, top: int = 10) -> DataFrame:
    """Return the :func:`demand_supply_gap` rows with the most requests per available driver."""
    return (
        gap_report.filter(F.col("supply") > 0)
        .orderBy(F.desc("demand_supply_ratio"), "hour", "city", "zone_id")
        .limit(top)
    )


def unit_gap(
    trips: DataFrame,
    drivers: DataFrame,
    unit: str = "zone_id",
    width: timedelta = times.HOUR,
) -> DataFrame:
    """Compute demand, supply and their gap per time bucket, spatial unit and city."""
    supply = available_drivers(drivers, unit, "city", width=width)
    return with_supply(demand_by_unit(trips, unit, width), supply, unit, "city")


def with_significance(
    gap: DataFrame,
    unit: str = "zone_id",
    max_ratio: float = settings.SHORTAGE_RATIO,
    max_zscore: float = settings.SHORTAGE_ZSCORE,
) -> DataFrame:
    """Flag rows whose demand-supply ratio or per-unit gap z-score exceeds its threshold.

    Each window partition holds one unit's time buckets, so its size is bounded by the date range.
    """
    score = zscore("gap", zscore_stats("gap", over=Window.partitionBy(unit)))
    is_shortage = (F.col("ratio") > max_ratio) | (
        round_float_noise("gap_zscore") > max_zscore
    )
    return gap.withColumn("gap_zscore", score).withColumn(
        "is_significant_shortage", flag(is_shortage)
    )


def gap_map_frames(scored_gap: DataFrame, unit: str = "zone_id") -> DataFrame:
    """Label the output of :func:`with_significance` by hour for an animated map."""
    label = F.concat_ws(" ", times.utc_date("hour"), times.hour_label("hour")).alias(
        "hour_str"
    )
    return scored_gap.select(
        unit, label, "city", "demand", "available_drivers", "gap", "ratio", "gap_zscore"
    )


def peak_gap_by_zone(gap: DataFrame, zones: DataFrame) -> DataFrame:
    """Return each zone's polygon, largest gap and peak hour. The gap is 0 if it had no demand."""
    sort_key = F.struct(-F.col("gap"), "hour", "city")
    peak = F.struct("hour", "demand", "available_drivers", "gap")
    peaks = gap.groupBy("zone_id").agg(F.min_by(peak, sort_key).alias("peak"))
    return zones.join(peaks, "zone_id", "left").select(
        "zone_id",
        F.col("name").alias("zone_name"),
        F.col("peak.hour").alias("peak_hour"),
        "peak.demand",
        "peak.available_drivers",
        F.coalesce("peak.gap", F.lit(0)).alias("gap"),
        "geom",
    )


def gap_weekly_profile(
    gap: DataFrame, max_ratio: float = settings.SHORTAGE_RATIO
) -> DataFrame:
    """Aggregate zone-hours by city and hour of the week, and rank those hours by unmet demand."""
    demand, supply = F.col("demand"), F.col("supply")
    profile = (
        gap.withColumnRenamed("available_drivers", "supply")
        .groupBy(
            "city",
            times.weekday_from_sunday("hour").alias("weekday"),
            times.hour_of_day("hour").alias("hour_of_day"),
        )
        .agg(
            F.count("*").alias("zone_hours"),
            F.sum(demand).alias("demand"),
            F.sum(supply).alias("supply"),
            F.count_if(demand > max_ratio * supply).alias("shortage_hours"),
        )
    )
    rank_window = Window.partitionBy("city").orderBy((demand - supply).desc())
    return profile.withColumns(
        {"ratio": F.try_divide(demand, supply), "gap_rank": F.rank().over(rank_window)}
    )


def grid_cell_gap(
    trips: DataFrame,
    drivers: DataFrame,
    squares_per_degree: int = settings.SQUARES_PER_DEGREE,
) -> DataFrame:
    """Compute the hourly gap per grid square, to detect shortages that zone averages hide."""
    pickups = filter_to_grid(trips, "pickup_lat", "pickup_lon", squares_per_degree)
    driver_positions = filter_to_grid(drivers, "lat", "lon", squares_per_degree)
    return _cell_gap(pickups, driver_positions, "city", "grid_row", "grid_col")


def hex_cell_gap(
    trips: DataFrame, drivers: DataFrame, resolution: int = settings.HEX_RESOLUTION
) -> DataFrame:
    """Compute the hourly gap per H3 cell. Unlike grid squares, cells are roughly equal in area."""
    pickups = snap_to_lattice(trips, "pickup_lat", "pickup_lon", resolution)
    driver_positions = snap_to_lattice(drivers, "lat", "lon", resolution)
    gap = _cell_gap(pickups, driver_positions, "city", *LATTICE_POINT)
    return with_cell_id(gap, "h3_cell", resolution).select(
        "hour", "city", "h3_cell", "demand", "available_drivers", "gap", "ratio"
    )


def _cell_gap(pickups: DataFrame, driver_positions: DataFrame, *keys: str) -> DataFrame:
    requests = hourly_requests(pickups.filter(F.col("city").isNotNull()), *keys)
    demand = requests.withColumnRenamed("requests", "demand")
    return with_supply(demand, available_drivers(driver_positions, *keys), *keys)
