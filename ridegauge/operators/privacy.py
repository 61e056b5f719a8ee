"""Prepare data for publication by pseudonymizing ids and masking coordinates to hide addresses."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegauge import settings
from ridegauge.functions import ColumnOrName, as_column
from ridegauge.functions.geo import destination_point, is_valid_coordinate
from ridegauge.functions.numeric import is_finite, uniform_hash
from ridegauge.operators.joins import LookupTable, join_lookup

PERSONAL_IDS = ("rider_id", "driver_id")
CELL_IDS = ("h3_pickup", "h3_dropoff")
HASH_DIGITS = 16
JITTER_METRES = 500.0


def hash_id(value: ColumnOrName) -> Column:
    """Return the truncated SHA-256 hex digest of an id, preserving nulls.

    The hash is unsalted so that tables published at different times can still be joined. Anyone
    who can guess an id can therefore confirm the guess.
    """
    return F.substring(F.sha2(as_column(value).cast("string"), 256), 1, HASH_DIGITS)


def anonymize(df: DataFrame, columns: Sequence[str] = PERSONAL_IDS) -> DataFrame:
    """Replace the given id columns with their hashes, skipping columns not in ``df``."""
    return df.withColumns(
        {name: hash_id(name) for name in columns if name in df.columns}
    )


class CoordinateMasker:
    """Replaces coordinates with random points near their zone's centroid.

    A masked point depends on the seed, row key and zone, never on the true position. Coordinates
    become null if they are missing or their zone has no centroid.
    """

    def __init__(
        self,
        zones: DataFrame,
        jitter_metres: float = JITTER_METRES,
        seed: int = settings.SEED,
    ):
        self._jitter_km = jitter_metres / 1000
        self._seed = seed
        self._centroids = LookupTable(
            zones.filter(
                is_valid_coordinate("centroid_lat", "centroid_lon")
                & F.col("zone_id").isNotNull()
            )
            .select("zone_id", "centroid_lat", "centroid_lon")
            .toDF("_zone", "_lat", "_lon")
        )

    def trips(self, trips: DataFrame, cell_zones: DataFrame) -> DataFrame:
        """Mask pickup and dropoff coordinates and add ``dropoff_zone_id`` from the dropoff cell."""
        dropoff_zones = cell_zones.select("cell", "zone_id").toDF(
            "h3_dropoff", "dropoff_zone_id"
        )
        masked = join_lookup(trips, dropoff_zones.dropna(), ["h3_dropoff"])
        for prefix, zone in (("pickup", "zone_id"), ("dropoff", "dropoff_zone_id")):
            masked = self._moved(
                masked, f"{prefix}_lat", f"{prefix}_lon", zone, prefix, ["trip_id"]
            )
        return masked

    def reports(self, drivers: DataFrame) -> DataFrame:
        """Mask the coordinates of each status report."""
        key = [hash_id("driver_id"), "driver_status_ts"]
        return self._moved(drivers, "lat", "lon", "zone_id", "driver", key)

    def _moved(
        self,
        df: DataFrame,
        lat: str,
        lon: str,
        zone: str,
        kind: str,
        key: Sequence[ColumnOrName],
    ) -> DataFrame:
        rand_area, rand_angle = (
            uniform_hash(F.lit(f"{self._seed} {kind} {i}"), *key) for i in (1, 2)
        )
        jitter_cols = {
            "_zone": F.when(is_finite(lat) & is_finite(lon), F.col(zone)),
            # The square root distributes points uniformly over the area of the disc.
            "_km": F.sqrt(rand_area) * self._jitter_km,
            "_bearing": rand_angle * math.tau,
        }
        masked_point = destination_point(
            "_lat", "_lon", F.col("_km"), F.col("_bearing")
        )
        return (
            self._centroids.attach_to(df.withColumns(jitter_cols), ["_zone"])
            .withColumns(dict(zip((lat, lon), masked_point)))
            .drop(*jitter_cols, "_lat", "_lon")
        )


def mask_coordinates(
    trips: DataFrame,
    zones: DataFrame,
    cell_zones: DataFrame,
    jitter_metres: float = JITTER_METRES,
    seed: int = settings.SEED,
) -> DataFrame:
    """Apply a :class:`CoordinateMasker` to each trip's pickup and dropoff coordinates.

    Adds ``dropoff_zone_id`` and drops the cell ids, which would leak the true position.
    """
    return (
        CoordinateMasker(zones, jitter_metres, seed)
        .trips(trips, cell_zones)
        .drop(*CELL_IDS)
    )
