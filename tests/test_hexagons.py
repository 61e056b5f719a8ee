"""Validate hex cell geometry and neighbour rings against densely sampled, indexed points."""

import json
import math
from collections import Counter
from itertools import product, starmap

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridegauge.functions import icosahedron
from ridegauge.functions.geo import EARTH_RADIUS_KM
from ridegauge.operators import hexgrid, hexshapes
from ridegauge.operators.cover import cover_zones
from ridegauge.operators.hotspots import hotspot_significance
from ridegauge.operators.zoning import ZoneIndex
from ridegauge.plans import geography
from ridegauge.runtime import checkpoint
from ridegauge.sources.extracts import load_table
from tests.builders import make_df, records, table, values


def to_lat_lon(vector: np.ndarray) -> tuple[float, float]:
    return math.degrees(math.asin(vector[2])), math.degrees(
        math.atan2(vector[1], vector[0])
    )


LOCATIONS = {
    "null island": (0.0, 0.0),
    "far south": (-61.0, -70.0),
    "date line": (-16.5, 179.988),
    "face edge": to_lat_lon(
        icosahedron.project_to_sphere(3, 0.7 * 2 + 0.3 * 2 * icosahedron.step(2))
    ),
    "pentagon": to_lat_lon(icosahedron.project_to_sphere(3, 2)),
}

# Synthetic polygons. Vertices are offsets from a location, in units of 0.01 degrees.
SQUARE = [(-1, -1), (1.2, -1), (1.2, 1), (-1, 1)]
SHAPES = {
    "concave": [[(-1, -1), (1, -0.5), (0.05, 0), (1.2, 1), (-0.5, 1)][::-1]],
    "odd holes": [
        SQUARE,
        [(-0.2, -0.2), (0.6, -0.2), (-0.2, 0.6)],
        [(0, 0), (0.5, 0), (0, 1.15)],
    ],
    "bow tie": [[(-1, -1), (1, 0.9), (1, -0.8), (-0.9, 1)]],
    "speck": [[(0.1, 0.1), (0.2, 0.1), (0.1, 0.2)]],
}
EXTENT, SAMPLES = 0.012, 300_000


def polygon_at(place: str, shape: str) -> dict:
    lat, lon = LOCATIONS[place]
    rings = [
        [[lon + x / 100, lat + y / 100] for x, y in ring + ring[:1]]
        for ring in SHAPES[shape]
    ]
    geometry = json.dumps({"type": "Polygon", "coordinates": rings})
    return {"zone_id": f"{shape} at {place}", "geom": geometry}


def ring_km2(ring: list) -> float:
    lon, lat = np.radians(ring).T
    return (
        abs(np.sum(np.diff(lon) * (np.sin(lat[1:]) + np.sin(lat[:-1])) / 2))
        * EARTH_RADIUS_KM**2
    )


def pairwise_distances_km(cells: list[dict]) -> np.ndarray:
    lat, lon = np.radians(
        [(cell["centre_lat"], cell["centre_lon"]) for cell in cells]
    ).T
    vectors = np.column_stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )
    return EARTH_RADIUS_KM * np.arccos(np.clip(vectors @ vectors.T, -1, 1))


@pytest.fixture(scope="module")
def samples(spark):
    """Return evenly spaced points around each location, with their H3 cells and area weights."""
    index = F.col("id") % SAMPLES
    location = F.lit(list(map(list, LOCATIONS.values())))[
        (F.col("id") / SAMPLES).cast("int")
    ]
    lat_fraction = (index + 0.5) / SAMPLES
    lon_fraction = index * ((math.sqrt(5) - 1) / 2) % 1
    points = spark.range(SAMPLES * len(LOCATIONS)).select(
        (location[0] + EXTENT * (2 * lat_fraction - 1)).alias("lat"),
        (location[1] + EXTENT * (2 * lon_fraction - 1)).alias("lon"),
    )
    km2 = (
        F.cos(F.radians("lat"))
        * (math.radians(2 * EXTENT) * EARTH_RADIUS_KM) ** 2
        / SAMPLES
    )
    return checkpoint(
        hexgrid.with_hex_cell(points, "lat", "lon", "h3_cell").withColumn("km2", km2)
    )


def test_cell_shares_match_point_sampling_estimates(spark, samples):
    zones = table(spark, "zones", *starmap(polygon_at, product(LOCATIONS, SHAPES)))
    actual = {
        (row["zone_id"], row["h3_cell"]): row for row in records(cover_zones(zones))
    }
    sampled_km2 = {}
    for shape in SHAPES:
        index = ZoneIndex(zones.filter(F.col("zone_id").startswith(shape)))
        grouped = index.locate(samples, "lat", "lon", "zone_id").groupBy(
            "zone_id", "h3_cell"
        )
        sampled_km2 |= {
            (zone, cell): km2 for zone, cell, km2 in values(grouped.sum("km2")) if zone
        }

    assert sampled_km2.keys() <= actual.keys()
    for key, row in actual.items():
        assert row["cell_share"] == pytest.approx(
            sampled_km2.get(key, 0) / row["cell_km2"], abs=1e-3
        )
    for cell in {cell for _, cell in actual}:
        overlaps = [row for row in actual.values() if row["h3_cell"] == cell]
        overlaps.sort(key=lambda row: (-row["cell_share"], row["zone_id"]))
        assert [row["is_main"] for row in overlaps] == [1] + [0] * (len(overlaps) - 1)


def test_zone_cell_cover_sums_to_polygon_areas_and_writes_lookup(
    spark, data_dir, tmp_path
):
    cover = geography.zone_cell_cover(spark, data_dir, str(tmp_path))
    valid_zones = load_table(spark, data_dir, "zones").filter("geom LIKE '%}'")
    expected_areas = {}
    for zone, geometry in values(valid_zones, "zone_id", "geom"):
        shell_area, *hole_areas = map(ring_km2, json.loads(geometry)["coordinates"])
        expected_areas[zone] = shell_area - sum(hole_areas)
    covered_areas = cover.groupBy("zone_id").agg(
        F.sum(F.col("cell_share") * F.col("cell_km2"))
    )
    assert dict(values(covered_areas)) == pytest.approx(expected_areas, rel=1e-4)
    assert 0 < min(shares := values(cover, "cell_share")) and max(shares) == 1

    reindexed = hexgrid.with_hex_cell(cover, "centre_lat", "centre_lon", "cell")
    assert reindexed.filter("cell != h3_cell").isEmpty()
    lookup = load_table(spark, str(tmp_path), "cell_zones")
    assert values(lookup) == values(cover.filter("is_main = 1"), "h3_cell", "zone_id")


def test_cover_zones_fully_covers_large_zone_and_skips_invalid_polygons(spark):
    def make_zone(*rings: list) -> dict:
        return {"geom": json.dumps({"type": "Polygon", "coordinates": rings})}

    ring = [[10, 40], [10.5, 40], [10.5, 40.5], [10, 40.5], [10, 40]]
    invalid = (
        make_zone(),
        make_zone([]),
        make_zone([[1, 1]]),
        make_zone([[1, 1], [1.1, 1.1]]),
        {"geom": "{"},
        {},
    )
    cover = cover_zones(table(spark, "zones", make_zone(ring), *invalid))
    covered_areas = cover.groupBy("zone_id").agg(
        F.sum(F.col("cell_share") * F.col("cell_km2"))
    )
    assert values(covered_areas) == [("1", pytest.approx(ring_km2(ring), rel=1e-6))]


def test_cell_adjacency_is_globally_symmetric(spark):
    index, count = F.col("id"), 60_000
    points = spark.range(count).select(
        F.degrees(F.asin((2 * index + 1) / count - 1)).alias("lat"),
        (index * 137.50776405 % 360 - 180).alias("lon"),
    )
    lattice = (
        hexgrid.snap_to_lattice(points, "lat", "lon", 2).drop("lat", "lon").distinct()
    )
    cells = checkpoint(hexgrid.with_cell_id(lattice, "cell", 2, keep_point=True))
    pairs = set(
        values(hexshapes.explode_neighbours(cells, "cell", 2), "origin", "cell")
    )
    assert pairs == {(cell, origin) for origin, cell in pairs}
    assert Counter(Counter(origin for origin, _ in pairs).values()) == {7: 5870, 6: 12}


def test_hotspot_zscores_match_brute_force_reference(spark, data_dir, samples):
    columns = "city", "pickup_lat", "pickup_lon"
    synthetic = samples.sample(0.0002, seed=1).select(F.lit("Elsewhere"), "lat", "lon")
    edge_cases = make_df(
        spark, "c string, y double, x double", [("Lone", 5, 5), ("Lost", 91, 0)]
    )
    trips = (
        load_table(spark, data_dir, "trips")
        .select(*columns)
        .union(synthetic)
        .union(edge_cases)
    )
    indexed = hexgrid.with_hex_cell(trips, *columns[1:], "cell").dropna()
    pickups = Counter(values(indexed, "city", "cell"))
    actual = records(hotspot_significance(trips))
    assert (
        +Counter({(row["city"], row["h3_cell"]): row["pickups"] for row in actual})
        == pickups
    )

    for city in {row["city"] for row in actual}:
        cells = [row for row in actual if row["city"] == city]
        adjacency = pairwise_distances_km(cells) < 1.1
        n = len(cells)
        counts = np.array([cell["pickups"] for cell in cells])
        ring_sizes = adjacency.sum(axis=1)
        totals = adjacency @ counts
        assert (totals > 0).all() and np.count_nonzero(ring_sizes[counts > 0] != 7) <= 1
        assert [(c["ring_cells"], c["ring_pickups"]) for c in cells] == list(
            zip(ring_sizes, totals)
        )
        stddevs = counts.std() * np.sqrt(ring_sizes * (n - ring_sizes) / (n - 1))
        for cell, excess, stddev in zip(
            cells, totals - ring_sizes * counts.mean(), stddevs
        ):
            assert cell["gi_zscore"] == (
                pytest.approx(excess / stddev) if stddev else None
            )
            assert cell["is_hotspot"] == (stddev > 0 and excess / stddev > 1.96)


def test_hotspots_include_cluster_but_not_busier_isolated_cell(spark):
    background = [
        (row / 400, column / 400) for row in range(40) for column in range(40)
    ]
    cluster = [
        point for point in background if math.dist(point, (0.025, 0.025)) < 0.02
    ] * 5
    points = [*background, *cluster, *[(0.075, 0.075)] * 60]
    trips = table(
        spark, "trips", *({"pickup_lat": lat, "pickup_lon": lon} for lat, lon in points)
    )
    cells = records(hotspot_significance(trips))
    assert max(cells, key=lambda cell: cell["pickups"])["centre_lat"] > 0.05
    assert {cell["centre_lat"] < 0.05 for cell in cells if cell["is_hotspot"]} == {True}
    assert hotspot_significance(table(spark, "trips")).isEmpty()
