import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ridegauge.functions import icosahedron
from ridegauge.functions.geo import haversine_km
from ridegauge.operators import gap
from ridegauge.operators.hexgrid import with_hex_cell
from ridegauge.operators.regions import merge_adjacent_squares
from ridegauge.operators.zoning import ZoneIndex
from ridegauge.plans import geography, shortages
from ridegauge.sources.extracts import load_tables
from tests.builders import make_df, records, table, values
from tests.comparison import run_sql

# Well-known H3 cells, by resolution.
KNOWN_CELLS = {
    0: {
        (0, 0): "8075fffffffffff",
        (90, 0): "8001fffffffffff",
        (-90, 0): "80f3fffffffffff",
    },
    7: {(37.3615593, -122.0553238): "87283472bffffff"},
    8: {(0, 0): "88754e6499fffff", (12.9716, 77.5946): "8860145b49fffff"},
    9: {
        (37.7759387, -122.4179506): "8928308280fffff",
        (48.8566, 2.3522): "891fb466257ffff",
        (51.5074, -0.1278): "89195da49b7ffff",
        (-33.8688, 151.2093): "89be0e35cbbffff",
        (-23.5505, -46.6333): "89a8100c02fffff",
    },
    15: {(55.71290588, 37.79506683): "8f11aa6a38826f6"},
}
PENTAGONS = [4, 14, 24, 38, 49, 58, 63, 72, 83, 97, 107, 117]


@pytest.mark.parametrize("resolution", KNOWN_CELLS)
def test_hex_cells_match_known_h3_ids(spark, resolution):
    expected = KNOWN_CELLS[resolution] | dict.fromkeys(
        [(None, 0), (91, 0), (0, math.inf)]
    )
    points = make_df(spark, "lat double, lon double", list(expected))
    actual = values(with_hex_cell(points, "lat", "lon", "cell", resolution))
    assert {(lat, lon): cell for lat, lon, cell in actual} == expected


def test_base_cells_derived_from_faces_match_h3_layout():
    cells = icosahedron.base_cells()
    assert Counter(map(len, cells)) == {1: 80, 2: 30, 5: 12}
    assert [index for index, faces in enumerate(cells) if len(faces) == 5] == PENTAGONS


@pytest.mark.parametrize("resolution", [2, 3])
def test_hex_cells_tile_the_globe(spark, resolution):
    """An incorrect rotation at a face edge or pentagon would split a cell or duplicate an ID."""
    count = 500_000
    golden_angle = 180 * (3 - math.sqrt(5))
    uniform_points = spark.range(count).select(
        F.degrees(F.asin((2 * F.col("id") + 1) / count - 1)).alias("lat"),
        (F.col("id") * golden_angle % 360 - 180).alias("lon"),
    )
    indexed = with_hex_cell(uniform_points, "lat", "lon", "cell", resolution)
    point = F.struct("lat", "lon")
    cells = indexed.groupBy("cell").agg(
        F.min(point).alias("a"), F.max(point).alias("b")
    )
    ((cell_count, max_span_km),) = values(
        cells.agg(
            F.count("cell"), F.max(haversine_km("a.lat", "a.lon", "b.lat", "b.lon"))
        )
    )
    assert cell_count == 2 + 120 * 7**resolution
    assert max_span_km < 2_900 / math.sqrt(7) ** resolution


def test_assign_hex_cells_keeps_all_rows_and_indexes_valid_coordinates(
    spark, awkward_dir
):
    trips, drivers = load_tables(spark, awkward_dir, "trips", "drivers")
    actual = records(geography.assign_hex_cells(spark, awkward_dir))
    expected = {
        "pickup": trips.count(),
        "dropoff": trips.count(),
        "driver": drivers.count(),
    }
    assert Counter(row["kind"] for row in actual) == expected
    for row in actual:
        is_valid = (
            None
            not in (
                row["lat"],
                row["lon"],
            )
            and abs(row["lat"]) <= 90 >= abs(row["lon"]) / 2
        )
        assert (row["h3_cell"] is not None) == is_valid


def test_hex_cell_gap_matches_unit_gap_on_indexed_rows(spark, awkward_dir):
    trips, drivers = load_tables(spark, awkward_dir, "trips", "drivers")
    expected = gap.unit_gap(
        with_hex_cell(trips, "pickup_lat", "pickup_lon", "h3_cell"),
        with_hex_cell(drivers, "lat", "lon", "h3_cell"),
        unit="h3_cell",
    )
    actual = shortages.hex_cell_gap(spark, awkward_dir)
    assert values(actual) == values(expected, *actual.columns)
    assert actual.where("available_drivers > 0").count() > 0


def test_zone_lookup_returns_null_without_valid_polygons(spark):
    zones = table(
        spark, "zones", {}, {"geom": '{"type": "Polygon", "coordinates": []}'}
    )
    points = make_df(spark, "lat double, lon double", [(0, 0), (1e300, None)])
    assert values(ZoneIndex(zones).locate(points, "lat", "lon", "zone"), "zone") == [
        None,
        None,
    ]


def flood_fill(squares: set) -> list[list[tuple]]:
    regions, unvisited = [], set(squares)
    for start in sorted(squares):
        if start in unvisited:
            unvisited.remove(start)
            regions.append(region := [start])
            for row, col in region:
                neighbours = {
                    (row + dy, col + dx) for dy in (-1, 0, 1) for dx in (-1, 0, 1)
                }
                region += neighbours & unvisited
                unvisited -= neighbours
    return regions


def test_adjacent_squares_merge_across_tile_boundaries(spark):
    rng = random.Random(4)
    corner = (32_768 - 90 * 512, 65_536 - 180 * 512)
    squares = {
        (corner[0] + rng.randrange(-25, 25), corner[1] + rng.randrange(-25, 25))
        for _ in range(1_100)
    }
    squares |= {(abs(col) // 2, col) for col in range(-9_000, 9_000)}
    squares |= {(-90 * 512, -180 * 512), (-90 * 512, 180 * 512), (90 * 512, 180 * 512)}
    df = make_df(
        spark,
        "grid_row int, grid_col int, size long",
        [(*square, 1) for square in squares],
    )
    expected = [(*region[0], len(region)) for region in flood_fill(squares)]
    assert values(merge_adjacent_squares(df, ["size"], 512)) == expected


def test_hotspot_regions_match_flood_fill(spark, data_dir):
    valid_coordinates = "abs(pickup_lat) <= 90 AND abs(pickup_lon) <= 180"
    query = f"SELECT pickup_lat, pickup_lon FROM trips WHERE {valid_coordinates}"
    points = list(zip(*run_sql(data_dir, query).to_pydict().values()))
    squares = defaultdict(list)
    for lat, lon in points:
        squares[math.floor(lat * 512), math.floor(lon * 512)].append((lat, lon))
    expected = []
    for region in flood_fill(
        {key for key in squares if len(squares[key]) > len(points) / len(squares)}
    ):
        pickups = [point for square in region for point in squares[square]]
        centroid = [sum(axis) / len(pickups) for axis in zip(*pickups)]
        expected.append(
            pytest.approx((*region[0], len(region), len(pickups), *centroid), rel=1e-12)
        )
    assert values(geography.hotspot_regions(spark, data_dir)) == expected


def test_hex_shortage_zscores_are_computed_per_cell(spark, data_dir):
    actual = shortages.hex_shortage_significance(spark, data_dir).toArrow().to_pandas()
    gaps = actual.groupby("h3_cell")["gap"]
    stddev = gaps.transform("std")
    zscore = ((actual["gap"] - gaps.transform("mean")) / stddev).mask(stddev == 0, 0)
    assert actual["gap_zscore"].tolist() == pytest.approx(zscore.tolist(), nan_ok=True)
    is_shortage = (actual["ratio"] > 1.5) | (zscore.round(10) > 1.5)
    assert (
        actual["is_significant_shortage"] == is_shortage
    ).all() and 0 < is_shortage.mean() < 1
    assert len(actual) == shortages.hex_cell_gap(spark, data_dir).count()
