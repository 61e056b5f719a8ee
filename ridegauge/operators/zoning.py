"""Point-in-polygon lookup implemented as an equi-join on a grid index.

Each polygon is indexed by the grid cells that its bounding box covers. An index entry stores only
the edges that an eastward ray from that cell can cross. Points are joined to their cell and tested
by ray casting, so each point checks only a few edges, with no row fan-out or re-aggregation.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegauge.functions.geo import polygon_rings
from ridegauge.functions.numeric import finite
from ridegauge.operators.joins import LookupTable
from ridegauge.runtime import checkpoint

# Cells at grid level n have sides of LEVEL_RATIO ** n degrees. A polygon is indexed at the level
# where it spans between MIN_SQUARES_ACROSS and MIN_SQUARES_ACROSS * LEVEL_RATIO cells, so the index
# grows with the number of polygons regardless of their size.
LEVEL_RATIO = 16
MIN_SQUARES_ACROSS = 2
FINEST_LEVEL = -4


class ZoneIndex:
    """Reusable spatial index over the parseable polygons in a ``zones`` table."""

    def __init__(self, zones: DataFrame):
        polygons = checkpoint(_prepare_polygons(zones))
        levels = polygons.agg(F.sort_array(F.collect_set("level"))).first()[0]
        self._grids = {
            level: LookupTable(
                _build_grid_index(polygons.filter(F.col("level") == level), level)
            )
            for level in levels
        }

    def locate(
        self, points: DataFrame, lat: str, lon: str, output_col: str
    ) -> DataFrame:
        """Add ``output_col`` with the lowest ID of any zone containing the point, or null if none.

        A point exactly on an edge may be classified as either inside or outside.
        """
        x, y = finite(lon), finite(lat)
        result = points.withColumn(output_col, F.lit(None).cast("string"))
        for level, grid in self._grids.items():
            join_keys = {"_row": _grid_index(y, level), "_col": _grid_index(x, level)}
            matches = F.filter(
                "_zones", lambda zone: _contains(zone, F.col(lon), F.col(lat))
            )
            result = (
                grid.attach_to(result.withColumns(join_keys), list(join_keys))
                .withColumn(
                    output_col, F.least(output_col, F.array_min(matches["zone_id"]))
                )
                .drop(*join_keys, "_zones")
            )
        return result


def _grid_index(coordinate: Column, level: int) -> Column:
    return F.floor(coordinate / float(LEVEL_RATIO) ** level)


def _prepare_polygons(zones: DataFrame) -> DataFrame:
    """Convert each parseable polygon's rings to edge lists; add its bounding box and grid level."""

    def build_edges(ring: Column) -> Column:
        def build_edge(start: Column, index: Column) -> Column:
            end = F.get(ring, (index + 1) % F.size(ring))
            endpoints = {"x1": start[0], "y1": start[1], "x2": end[0], "y2": end[1]}
            return F.struct(*(value.alias(name) for name, value in endpoints.items()))

        return F.transform(ring, build_edge)

    shell = F.get("rings", 0)
    extent = F.greatest(F.col("east") - F.col("west"), F.col("north") - F.col("south"))
    level = F.floor(F.log(float(LEVEL_RATIO), extent / MIN_SQUARES_ACROSS))
    return (
        zones.select(
            "zone_id", F.transform(polygon_rings("geom"), build_edges).alias("rings")
        )
        .withColumns(
            {
                "west": F.array_min(shell["x1"]),
                "east": F.array_max(shell["x1"]),
                "south": F.array_min(shell["y1"]),
                "north": F.array_max(shell["y1"]),
            }
        )
        .withColumn("level", F.when(extent > 0, F.greatest(level, F.lit(FINEST_LEVEL))))
    )


def _build_grid_index(polygons: DataFrame, level: int) -> DataFrame:
    """Return one row per grid cell, with its candidate zones in ``_zones``."""

    def to_index(coordinate: Column) -> Column:
        return _grid_index(coordinate, level)

    def explode_indices(low: str, high: str) -> Column:
        return F.explode(F.sequence(to_index(F.col(low)), to_index(F.col(high))))

    def intersects_row(edge: Column) -> Column:
        min_y = F.least(edge["y1"], edge["y2"])
        max_y = F.greatest(edge["y1"], edge["y2"])
        return F.col("_row").between(to_index(min_y), to_index(max_y))

    def is_not_west(edge: Column) -> Column:
        return to_index(F.greatest(edge["x1"], edge["x2"])) >= F.col("_col")

    zone = F.struct(
        "zone_id",
        F.get("rings", 0).alias("shell"),
        F.filter("rings", lambda ring, index: (index > 0) & (F.size(ring) > 0)).alias(
            "holes"
        ),
    )
    return (
        polygons.withColumn("_row", explode_indices("south", "north"))
        .withColumn(
            "rings", F.transform("rings", lambda ring: F.filter(ring, intersects_row))
        )
        .withColumn("_col", explode_indices("west", "east"))
        .withColumn(
            "rings", F.transform("rings", lambda ring: F.filter(ring, is_not_west))
        )
        .groupBy("_row", "_col")
        .agg(F.collect_list(zone).alias("_zones"))
    )


def _contains(zone: Column, x: Column, y: Column) -> Column:
    def intersects_ray(edge: Column) -> Column:
        x1 = edge["x1"]
        y1 = edge["y1"]
        x2 = edge["x2"]
        y2 = edge["y2"]
        return ((y1 > y) != (y2 > y)) & (
            x < x1 + (x2 - x1) * F.try_divide(y - y1, y2 - y1)
        )

    def contains_point(ring: Column) -> Column:
        return F.size(F.filter(ring, intersects_ray)) % 2 == 1

    return contains_point(zone["shell"]) & ~F.exists(zone["holes"], contains_point)
