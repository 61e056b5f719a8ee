"""H3 cell coverage of polygons with exact overlap fractions, in pure Spark SQL.

Each zone is split into thin latitude bands, so large zones are distributed across many tasks and
each cell is tested only against edges near its latitude. Candidate cells are found by sampling
points along each band, spaced closer than the width of any cell. A cell with no nearby edge is
entirely inside or outside the zone. Other cells use slab decomposition, with a split at every
vertex and edge intersection. No two edges cross within a slab, so its covered area is its height
times the covered length of its midline. This handles concave rings, self-intersecting rings, and
holes that overlap or extend beyond the shell.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridegauge import settings
from ridegauge.functions.geo import MAX_LATITUDE, MAX_LONGITUDE, polygon_rings
from ridegauge.functions.logic import let
from ridegauge.functions.numeric import flag
from ridegauge.operators import hexgrid, hexshapes
from ridegauge.operators.hexgrid import LATTICE_POINT
from ridegauge.operators.ordered import with_each_number
from ridegauge.operators.versions import deduplicate_by_key
from ridegauge.runtime import checkpoint

SHARE_DECIMALS = 9

# Multiples of the maximum spacing between cell centres. The sampling step is small enough that even
# the smallest cell contains a sample point; the search buffer exceeds the largest cell's diameter.
_PROBE_STEP, _CELL_REACH = 0.4, 1.2

# Ring indices start at the shell (exterior ring). The cell boundary is treated as an extra ring.
_OUTLINE, _SHELL = -1, 0
_FULL_CIRCLE_DEGREES = 2.0 * MAX_LONGITUDE


def cover_zones(
    zones: DataFrame, resolution: int = settings.HEX_RESOLUTION
) -> DataFrame:
    """Return one row per overlapping ``zone_id`` and ``h3_cell``, with the cell's centre and area.

    ``cell_share`` is the fraction of the cell covered by the zone, using the point-in-polygon rules
    of :class:`~ridegauge.operators.zoning.ZoneIndex`. Overlapping zones each keep their full area,
    and unparseable polygons produce no rows. ``is_main`` flags each cell's largest share, with ties
    broken by lowest zone ID. Cell edges are treated as straight lines in longitude and latitude,
    which is adequate for cells up to a few kilometres wide away from the poles.
    """
    spacing = math.degrees(abs(hexgrid.lattice_unit(resolution)))
    step = _PROBE_STEP * spacing
    buffer = _CELL_REACH * spacing
    bands = checkpoint(_build_latitude_bands(zones, step, buffer))
    cells = _with_cell_boundary(
        _find_candidate_cells(bands, step, buffer, resolution), resolution
    )
    banded_cells = cells.withColumn("band", F.floor(F.col("centre_lat") / step))
    share = F.round(
        let(F.filter("edges", _ray_can_cross), _covered_share), SHARE_DECIMALS
    )
    cell_window = Window.partitionBy("h3_cell").orderBy(F.desc("cell_share"), "zone_id")
    return (
        _spread(
            banded_cells.join(
                bands.select("zone_id", "band", "edges"), ["zone_id", "band"]
            )
        )
        .withColumn("share", share)
        .groupBy("zone_id", "h3_cell")
        .agg(
            *(
                F.min(name).alias(name)
                for name in ("centre_lat", "centre_lon", "cell_km2")
            ),
            F.least(F.sum("share"), F.lit(1.0)).alias("cell_share"),
        )
        .filter(F.col("cell_share") > 0)
        .withColumn("is_main", flag(F.row_number().over(cell_window) == 1))
    )


def select_dominant_zones(coverage: DataFrame) -> DataFrame:
    """Build ``cell_zones`` from :func:`cover_zones` output, keeping each cell's dominant zone."""
    return coverage.filter(F.col("is_main") == 1).select(
        F.col("h3_cell").alias("cell"), "zone_id"
    )


def _spread(rows: DataFrame) -> DataFrame:
    """Repartition by zone and band with an explicit partition count.

    Bands are small but compute-heavy, and adaptive execution would coalesce them into one task.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(num_partitions, "zone_id", "band")


def _ring_edges(points: Column, ring: Column) -> Column:
    def build_edge(start: Column, index: Column) -> Column:
        end = F.get(points, (index + 1) % F.size(points))
        fields = {
            "ring": ring,
            "x1": start[0],
            "y1": start[1],
            "x2": end[0],
            "y2": end[1],
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    return F.transform(points, build_edge)


def _clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def _x_at(edge: Column, y: Column) -> Column:
    """Return the longitude of the edge's line at latitude ``y``, or null if it is horizontal."""
    fraction = F.try_divide(y - edge["y1"], edge["y2"] - edge["y1"])
    return edge["x1"] + (edge["x2"] - edge["x1"]) * fraction


def _x_range(edge: Column, south: Column, north: Column) -> tuple[Column, Column]:
    """Return the minimum and maximum longitude of an edge clipped to a latitude range."""
    endpoints = [
        F.coalesce(_x_at(edge, _clamp(edge[f"y{end}"], south, north)), edge[f"x{end}"])
        for end in (1, 2)
    ]
    return F.least(*endpoints), F.greatest(*endpoints)


def _build_latitude_bands(zones: DataFrame, step: float, buffer: float) -> DataFrame:
    """Split zones into bands, with the ``edges`` within ``buffer`` and their longitude bounds."""

    def band_index(latitude: Column) -> Column:
        return F.floor(_clamp(latitude, -MAX_LATITUDE, MAX_LATITUDE) / step)

    edge, band = F.col("edge"), F.col("band")
    min_y = F.least("edge.y1", "edge.y2")
    max_y = F.greatest("edge.y1", "edge.y2")
    west, east = _x_range(edge, band * step - buffer, (band + 1) * step + buffer)
    return (
        zones.select(
            "zone_id", F.posexplode(polygon_rings("geom")).alias("ring", "points")
        )
        .select(
            "zone_id",
            F.explode(_ring_edges(F.col("points"), F.col("ring"))).alias("edge"),
        )
        .transform(
            with_each_number,
            "band",
            band_index(min_y - buffer),
            band_index(max_y + buffer),
        )
        .transform(_spread)
        .groupBy("zone_id", "band")
        .agg(
            F.collect_list(edge).alias("edges"),
            _clamp(F.min(west), -MAX_LONGITUDE, MAX_LONGITUDE).alias("west"),
            _clamp(F.max(east), -MAX_LONGITUDE, MAX_LONGITUDE).alias("east"),
        )
    )


def _find_candidate_cells(
    bands: DataFrame, step: float, buffer: float, resolution: int
) -> DataFrame:
    """Find each zone's candidate cells by sampling points along its buffered bands.

    ``x`` is the longitude of the cell centre, unwrapped to the zone's side of the antimeridian.
    """
    cos_lat = F.cos(F.radians("lat"))
    first_index = F.floor((F.col("west") * cos_lat - buffer) / step)
    last_index = F.ceil((F.col("east") * cos_lat + buffer) / step)
    sample_points = (
        bands.withColumn("lat", (F.col("band") + 0.5) * step)
        .filter(cos_lat > 0)
        .transform(with_each_number, "column", first_index, last_index)
        .select("zone_id", "lat", (F.col("column") * step / cos_lat).alias("x"))
        .withColumn("lon", _unwrap_longitude(F.col("x"), F.lit(0.0)))
    )
    cells = (
        hexgrid.snap_to_lattice(sample_points, "lat", "lon", resolution)
        .groupBy("zone_id", *LATTICE_POINT, F.col("x") < 0)
        .agg(F.min("x").alias("x"))
        .select("zone_id", "x", *LATTICE_POINT)
        .transform(hexshapes.with_centre, resolution)
        .withColumn("x", _unwrap_longitude(F.col("centre_lon"), F.col("x")))
        .withColumn(
            "turns", F.round((F.col("x") - F.col("centre_lon")) / _FULL_CIRCLE_DEGREES)
        )
        .transform(hexgrid.with_cell_id, "h3_cell", resolution, keep_point=True)
    )
    return deduplicate_by_key(cells, ["zone_id", "h3_cell", "turns"])


def _unwrap_longitude(lon: Column, ref_lon: Column) -> Column:
    """Return the equivalent longitude within 180 degrees of ``ref_lon``."""
    return lon - _FULL_CIRCLE_DEGREES * F.floor(
        (lon - ref_lon) / _FULL_CIRCLE_DEGREES + 0.5
    )


def _with_cell_boundary(cells: DataFrame, resolution: int) -> DataFrame:
    """Add ``cell_km2``, the cell's ``sides`` and their bounding box."""
    corners = F.transform(
        "corners", lambda pt: F.array(_unwrap_longitude(pt[0], F.col("x")), pt[1])
    )
    bbox = {
        "west": F.array_min("sides.x1"),
        "east": F.array_max("sides.x1"),
        "south": F.array_min("sides.y1"),
        "north": F.array_max("sides.y1"),
    }
    return (
        hexshapes.with_cell_geometry(cells, resolution)
        .withColumn(
            "sides", let(corners, lambda points: _ring_edges(points, F.lit(_OUTLINE)))
        )
        .withColumns(bbox)
    )


def _ray_can_cross(edge: Column) -> Column:
    """Return whether a ray cast east from within the cell can cross the edge."""
    south, north = F.col("south"), F.col("north")
    min_y = F.least(edge["y1"], edge["y2"])
    max_y = F.greatest(edge["y1"], edge["y2"])
    return (
        (max_y >= south)
        & (min_y <= north)
        & (_x_range(edge, south, north)[1] >= F.col("west"))
    )


def _scanline_crossings(edges: Column, y: Column) -> Column:
    """Return the longitude and ring of each edge crossing at latitude ``y``, west to east."""
    crossed = F.filter(edges, lambda edge: (edge["y1"] > y) != (edge["y2"] > y))
    return F.sort_array(
        F.transform(
            crossed, lambda edge: F.struct(_x_at(edge, y).alias("x"), edge["ring"])
        )
    )


def _enclosing_rings(crossed: Column) -> Column:
    """Return the sorted indices of rings a ray crosses an odd number of times (even-odd rule)."""

    def has_odd_crossings(ring: Column) -> Column:
        return (F.size(crossed) - F.size(F.array_remove(crossed, ring))) % 2 == 1

    return F.sort_array(F.filter(F.array_distinct(crossed), has_odd_crossings))


def _array_sum(values: Column) -> Column:
    return F.aggregate(
        values, F.lit(0.0), lambda total, value: total + F.nvl(value, F.lit(0.0))
    )


def _covered_length(crossings: Column) -> Column:
    def covered_segment_length(crossing: Column, index: Column) -> Column:
        rings_to_east = F.slice(crossings["ring"], index + 1, F.size(crossings))
        is_covered = let(rings_to_east, _enclosing_rings) == F.lit([_OUTLINE, _SHELL])
        return F.when(is_covered, crossing["x"] - F.get(crossings, index - 1)["x"])

    return _array_sum(F.transform(crossings, covered_segment_length))


def _slab_boundaries(edges: Column) -> Column:
    """Return sorted latitudes of edge endpoints and intersections in the cell's latitude range."""

    def crossing_y(a: Column, b: Column) -> Column:
        min_y = F.greatest(F.least(a["y1"], a["y2"]), F.least(b["y1"], b["y2"]))
        max_y = F.least(F.greatest(a["y1"], a["y2"]), F.greatest(b["y1"], b["y2"]))
        dx_bottom, dx_top = (_x_at(a, y) - _x_at(b, y) for y in (min_y, max_y))
        intersects = (min_y < max_y) & (dx_bottom < 0) & (dx_top > 0)
        return F.when(
            intersects, min_y + (max_y - min_y) * dx_bottom / (dx_bottom - dx_top)
        )

    crossings = F.flatten(
        F.transform(edges, lambda a: F.transform(edges, lambda b: crossing_y(a, b)))
    )
    latitudes = F.concat(edges["y1"], edges["y2"], crossings)
    in_bounds = F.filter(latitudes, lambda y: y.between(F.col("south"), F.col("north")))
    return F.sort_array(F.array_distinct(in_bounds))


def _covered_share(edges: Column) -> Column:
    sides = F.col("sides")

    def is_near(edge: Column) -> Column:
        return _x_range(edge, F.col("south"), F.col("north"))[0] <= F.col("east")

    def covered_area(boundaries: Column) -> Column:
        def covered_slab_area(top: Column, index: Column) -> Column:
            bottom = F.get(boundaries, index - 1)
            crossings = _scanline_crossings(F.concat(sides, edges), (bottom + top) / 2)
            return (top - bottom) * let(crossings, _covered_length)

        return _array_sum(F.transform(boundaries, covered_slab_area))

    def signed_trapezoid_area(side: Column) -> Column:
        return ((side["x1"] + side["x2"]) / 2 - F.col("x")) * (side["y2"] - side["y1"])

    overlap = let(
        let(F.concat(sides, F.filter(edges, is_near)), _slab_boundaries), covered_area
    )
    centre_rings = let(
        _scanline_crossings(edges, F.col("centre_lat"))["ring"], _enclosing_rings
    )
    centre_in_zone = (centre_rings == F.lit([_SHELL])).cast("double")
    cell_area = _array_sum(F.transform(sides, signed_trapezoid_area))
    return F.when(F.exists(edges, is_near), overlap / cell_area).otherwise(
        centre_in_zone
    )
