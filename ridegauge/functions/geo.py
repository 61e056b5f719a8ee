"""Spherical geometry and GeoJSON polygon parsing. Coordinates are WGS84 degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridegauge.functions import ColumnOrName, as_column
from ridegauge.functions.numeric import finite, is_finite

EARTH_RADIUS_KM = 6371.0
MAX_LATITUDE = 90
MAX_LONGITUDE = 180

_POLYGON_SCHEMA = "type string, coordinates array<array<array<double>>>"


def is_valid_coordinate(lat: ColumnOrName, lon: ColumnOrName) -> Column:
    """Check that latitude and longitude are in range. NaN is treated as out of range."""
    lat, lon = as_column(lat), as_column(lon)
    return lat.between(-MAX_LATITUDE, MAX_LATITUDE) & lon.between(
        -MAX_LONGITUDE, MAX_LONGITUDE
    )


def grid_index(coordinate: ColumnOrName, cells_per_degree: float) -> Column:
    """Return the row index (for a latitude) or column index (for a longitude) in a square grid."""
    return F.floor(as_column(coordinate) * cells_per_degree).cast("int")


def haversine_km(
    lat1: ColumnOrName, lon1: ColumnOrName, lat2: ColumnOrName, lon2: ColumnOrName
) -> Column:
    """Return the great-circle distance in km, or null unless all four coordinates are finite."""
    all_finite = is_finite(lat1) & is_finite(lon1) & is_finite(lat2) & is_finite(lon2)
    lat1, lon1, lat2, lon2 = map(F.radians, (lat1, lon1, lat2, lon2))
    lat_term = F.pow(F.sin((lat2 - lat1) / 2), 2)
    lon_term = F.pow(F.sin((lon2 - lon1) / 2), 2) * (F.cos(lat1) * F.cos(lat2))
    # Clamp to [0, 1] to guard against rounding error at antipodes and out-of-range latitudes.
    half_chord = F.sqrt(
        F.least(F.greatest(lat_term + lon_term, F.lit(0.0)), F.lit(1.0))
    )
    return F.when(all_finite, 2 * EARTH_RADIUS_KM * F.asin(half_chord))


def destination_point(
    lat: ColumnOrName, lon: ColumnOrName, distance_km: Column, bearing: Column
) -> tuple[Column, Column]:
    """Return the destination (lat, lon) along a great circle. ``bearing`` is in radians."""
    lat_rad = F.radians(lat)
    arc = distance_km * (1 / EARTH_RADIUS_KM)
    northward = F.sin(arc) * F.cos(bearing)
    eastward = F.sin(arc) * F.sin(bearing)
    axial = F.sin(lat_rad) * F.cos(arc) + F.cos(lat_rad) * northward
    radial = F.cos(lat_rad) * F.cos(arc) - F.sin(lat_rad) * northward
    new_lat = F.degrees(F.atan2(axial, F.hypot(radial, eastward)))
    new_lon = as_column(lon) + F.degrees(F.atan2(eastward, radial))
    return (
        new_lat,
        F.pmod(new_lon + MAX_LONGITUDE, F.lit(2.0 * MAX_LONGITUDE)) - MAX_LONGITUDE,
    )


def parse_json_object(text: ColumnOrName) -> Column:
    """Parse text as a variant. Return null unless it is a single complete JSON object."""
    return F.when(
        as_column(text).rlike(r"(?s)\A\s*\{.*\}\s*\z"), F.try_parse_json(text)
    )


def polygon_rings(geometry: ColumnOrName) -> Column:
    """Parse a GeoJSON Polygon into ``[longitude, latitude]`` rings; null for any other input."""
    parsed = F.from_json(geometry, _POLYGON_SCHEMA)

    def is_valid_position(point: Column) -> Column:
        return finite(F.get(point, 0)).isNotNull() & finite(F.get(point, 1)).isNotNull()

    is_polygon = (
        parse_json_object(geometry).isNotNull()
        & (parsed["type"] == "Polygon")
        & F.forall(
            parsed["coordinates"], lambda ring: F.forall(ring, is_valid_position)
        )
    )
    return F.when(is_polygon, parsed["coordinates"])
