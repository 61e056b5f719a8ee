"""Tests for publishing anonymized extracts. All IDs and coordinates are synthetic."""

import pytest
from pyspark.sql import functions as F

from ridegauge.functions.geo import haversine_km, is_valid_coordinate
from ridegauge.functions.numeric import with_finite_numbers
from ridegauge.operators import privacy
from ridegauge.plans import loading, sql
from ridegauge.sources import geojson
from ridegauge.sources.extracts import load_table
from ridegauge.sources.schemas import WAREHOUSE_TABLES
from ridegauge.warehouse import catalog, publishing
from tests.builders import deliver, values
from tests.comparison import assert_same_table, run_sql

COORDINATE_COLUMNS = [
    "pickup_lat",
    "pickup_lon",
    "dropoff_lat",
    "dropoff_lon",
    "lat",
    "lon",
]


@pytest.fixture(scope="module", params=["data_dir", "awkward_dir"])
def published(request, spark, tmp_path_factory):
    extracts_dir = request.getfixturevalue(request.param)
    output_dir = tmp_path_factory.mktemp("shared")
    return (
        extracts_dir,
        str(output_dir),
        loading.publish_private_extracts(spark, extracts_dir, str(output_dir)),
    )


def test_ids_and_trip_coordinates_match_standalone_jobs(spark, published):
    extracts_dir, _, published_df = published
    hashed = run_sql(extracts_dir, sql.get_sql_statements()["anonymize_ids"])
    assert_same_table(published_df.select(hashed.column_names).toArrow(), hashed)
    trips = published_df.filter("table_name = 'trips'").select(
        "trip_id", "lat", "lon", *COORDINATE_COLUMNS[2:4]
    )
    masked = loading.mask_coordinates(spark, extracts_dir)
    assert values(trips.distinct()) == values(
        masked, "trip_id", *COORDINATE_COLUMNS[:4]
    )


def test_non_sensitive_columns_round_trip_unchanged(spark, published):
    extracts_dir, output_dir, _ = published
    for spec in WAREHOUSE_TABLES[1:]:
        source_df, published_df = (
            load_table(spark, folder, spec.name)
            for folder in (extracts_dir, output_dir)
        )
        non_sensitive_columns = source_df.drop(
            *COORDINATE_COLUMNS, *privacy.PERSONAL_IDS
        ).columns
        assert values(published_df, *non_sensitive_columns) == values(
            with_finite_numbers(source_df), *non_sensitive_columns
        )
    zones = geojson.read_zones(spark, f"{output_dir}/zones.geojson").withColumn(
        "ok", F.isnotnull("rings")
    )
    is_parseable = F.coalesce(F.col("geom").endswith("}"), F.lit(False))
    source_df = with_finite_numbers(
        load_table(spark, extracts_dir, "zones")
    ).withColumn("ok", is_parseable)
    assert values(zones, *source_df.drop("geom").columns) == values(
        source_df.drop("geom")
    )


def test_driver_reports_are_masked_to_distinct_points_near_zone_centroid(
    spark, published
):
    extracts_dir, output_dir, _ = published
    zones = load_table(spark, extracts_dir, "zones")
    centroids = zones.filter(is_valid_coordinate("centroid_lat", "centroid_lon"))
    source_df = with_finite_numbers(
        load_table(spark, extracts_dir, "drivers")
    ).distinct()
    published_df = load_table(spark, output_dir, "drivers").distinct()
    points = published_df.dropna("all", subset=["lat", "lon"]).join(
        centroids, "zone_id", "left"
    )
    distances = values(
        points, haversine_km("lat", "lon", "centroid_lat", "centroid_lon")
    )
    assert (
        published_df.count() == source_df.count()
        and distances[0] < 0.05 < 0.49 < distances[-1] < 0.501
    )
    maskable_df = source_df.dropna(subset=["lat", "lon"]).join(centroids, "zone_id")
    assert len(set(distances)) == len(distances) == maskable_df.count()


def test_rerun_overwrites_files_without_leaking_pii(spark, tmp_path, monkeypatch):
    def publish(source: str, coordinate: float, **options) -> str:
        pii = dict.fromkeys(COORDINATE_COLUMNS, coordinate) | dict.fromkeys(
            privacy.PERSONAL_IDS, "secret"
        )
        rows_by_table = {
            "zones": [{"zone_id": "A", "centroid_lat": 10, "centroid_lon": 10}],
            "trips": [pii | {"city": city, "h3_pickup": "cell7"} for city in cities],
            "drivers": [pii],
        }
        for name in catalog.STORED_TABLES:
            deliver(tmp_path / source, name, *rows_by_table.get(name, []))
        loading.publish_private_extracts(
            spark, f"{tmp_path}/{source}", str(output_dir), **options
        )
        return "".join(sorted(path.read_text() for path in output_dir.rglob("part-*")))

    output_dir = tmp_path / "out"
    cities = [None, "", ' Öster, "Vik" ', "a\nb", "a\r\nb", "a\rb"]
    first_output = publish("first", 12.3456789)
    assert (
        first_output == publish("second", 45.0)
        and "secret" not in first_output
        and "12.345" not in first_output
    )
    assert values(load_table(spark, str(output_dir), "trips"), "city") == cities
    assert "cell7" in first_output and "cell7" not in publish(
        "third", 45.0, keep_cells=False
    )

    original_write_csv = publishing.write_csv
    monkeypatch.setattr(
        publishing, "write_csv", lambda df, path: original_write_csv(df.limit(1), path)
    )
    with pytest.raises(RuntimeError, match="1 rows instead of 6"):
        publish("fourth", 45.0)
