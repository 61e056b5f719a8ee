"""Origin-destination flows of completed trips.

A trip's destination is the zone that its dropoff cell maps to. Trips are aggregated per origin zone
and dropoff cell before any join, so the joins scale with zones and cells rather than trip volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridegauge.functions.logic import all_not_null
from ridegauge.functions.numeric import finite, round_half_up
from ridegauge.functions.status import is_completed

_MEASURES = ("distance_km", "fare_amount", "duration_min")


def infer_cell_zones(trips: DataFrame) -> DataFrame:
    """Build ``cell_zones`` from each pickup cell's most frequent zone; ties use the lowest id."""
    return (
        trips.filter(all_not_null(["h3_pickup", "zone_id"]))
        .groupBy(F.col("h3_pickup").alias("cell"), "zone_id")
        .agg(F.count("*").alias("pickups"))
        .groupBy("cell")
        .agg(
            F.min_by("zone_id", F.struct(-F.col("pickups"), "zone_id")).alias("zone_id")
        )
    )


def _aggregate_cell_flows(trips: DataFrame, cell_zones: DataFrame | None) -> DataFrame:
    if cell_zones is None:
        cell_zones = infer_cell_zones(trips)
    return (
        trips.filter(is_completed())
        .groupBy(
            F.col("zone_id").alias("origin_zone_id"), F.col("h3_dropoff").alias("cell")
        )
        .agg(
            F.count("*").alias("trips"),
            *(F.sum(finite(name)).alias(f"sum_{name}") for name in _MEASURES),
            *(F.count(finite(name)).alias(f"count_{name}") for name in _MEASURES),
        )
        .join(
            cell_zones.withColumnRenamed("zone_id", "destination_zone_id"),
            "cell",
            "left",
        )
    )


def _weighted_mean(measure: str) -> Column:
    return F.try_divide(F.sum(f"sum_{measure}"), F.sum(f"count_{measure}"))


def od_matrix(trips: DataFrame, cell_zones: DataFrame | None = None) -> DataFrame:
    """Return trips per zone pair and their share of the origin's total. Unknown zones are null."""
    origin_total = F.sum("trips").over(Window.partitionBy("origin_zone_id"))
    od_keys = ["origin_zone_id", "destination_zone_id"]
    return (
        _aggregate_cell_flows(trips, cell_zones)
        .groupBy(*od_keys)
        .agg(
            F.sum("trips").alias("trips"),
            _weighted_mean("duration_min").alias("avg_duration_min"),
        )
        .withColumn("origin_share", F.col("trips") / origin_total)
        .select(*od_keys, "trips", "origin_share", "avg_duration_min")
    )


def od_flows(
    trips: DataFrame,
    zones: DataFrame,
    cell_zones: DataFrame | None = None,
    trip_threshold: int = 100,
    top: int = 20,
) -> DataFrame:
    """Return the busiest flows by zone name, among those with over ``trip_threshold`` trips."""
    zone_names = zones.select("zone_id", "name")
    return (
        _aggregate_cell_flows(trips, cell_zones)
        .join(zone_names.toDF("origin_zone_id", "origin_zone"), "origin_zone_id")
        .join(
            zone_names.toDF("destination_zone_id", "destination_zone"),
            "destination_zone_id",
        )
        .groupBy("origin_zone", "destination_zone")
        .agg(
            F.sum("trips").alias("trips"),
            round_half_up(_weighted_mean("distance_km"), 2).alias("avg_km"),
            round_half_up(_weighted_mean("fare_amount"), 2).alias("avg_fare"),
        )
        .filter(F.col("trips") > trip_threshold)
        .orderBy(F.desc("trips"), "origin_zone", "destination_zone")
        .limit(top)
    )
