import math
from collections import Counter

from pyspark.sql import functions as F

from ridegauge.functions.geo import haversine_km
from ridegauge.operators import privacy
from ridegauge.plans import loading
from ridegauge.sources.extracts import load_table
from tests.builders import table, values

COORDINATE_COLUMNS = ("pickup_lat", "pickup_lon", "dropoff_lat", "dropoff_lon")


def test_ids_are_hashed_exactly_as_stored(spark):
    trips = table(
        spark, "trips", {"rider_id": "abc"}, {"rider_id": "", "driver_id": "abc"}
    )
    assert values(privacy.anonymize(trips), "trip_id", "rider_id", "driver_id") == [
        ("1", "ba7816bf8f01cfea", None),
        ("2", "e3b0c44298fc1c14", "ba7816bf8f01cfea"),
    ]


def test_anonymized_tables_preserve_schema_and_replace_ids(
    spark, awkward_dir, tmp_path
):
    loading.anonymize_ids(spark, awkward_dir, str(tmp_path))
    for name in ("trips", "drivers"):
        original = load_table(spark, awkward_dir, name)
        published = spark.read.parquet(f"{tmp_path}/anonymous_{name}")
        assert published.schema == original.schema
        assert published.join(original, "driver_id", "left_semi").isEmpty()


def mask(spark, *trips: dict, **options):
    centroids = {
        "A": (60, 179.999),
        "B": (-23, -58),
        "lost": (math.nan, 0),
        "off": (95, 0),
    }
    zones = [
        {"zone_id": zone, "centroid_lat": lat, "centroid_lon": lon}
        for zone, (lat, lon) in centroids.items()
    ]
    cells = table(
        spark,
        "cell_zones",
        {"cell": "b", "zone_id": "B"},
        {"cell": "x", "zone_id": "?"},
    )
    return privacy.mask_coordinates(
        table(spark, "trips", *trips), table(spark, "zones", *zones), cells, **options
    )


def test_masked_points_are_uniformly_distributed_around_centroid(spark):
    masked = mask(
        spark, *[dict.fromkeys(COORDINATE_COLUMNS, 1.0) | {"h3_dropoff": "b"}] * 800
    )
    assert not {"h3_pickup", "h3_dropoff"} & set(masked.columns)
    for lat_col, lon_col, centroid in [
        (*COORDINATE_COLUMNS[:2], (60, 179.999)),
        (*COORDINATE_COLUMNS[2:], (-23, -58)),
    ]:
        points = values(
            masked,
            lat_col,
            lon_col,
            haversine_km(lat_col, lon_col, *map(F.lit, centroid)),
        )
        assert all(km <= 0.5 and abs(lon) <= 180 for _, lon, km in points)
        region_counts = Counter(
            (lat > centroid[0], (lon - centroid[1]) % 360 < 180, km**2 > 0.125)
            for lat, lon, km in points
        )
        assert len(region_counts) == 8 and min(region_counts.values()) > 65


def test_masking_depends_on_seed_not_original_coordinates(spark):
    trip, moved_trip = (
        dict.fromkeys(COORDINATE_COLUMNS, value) | {"h3_dropoff": "b"}
        for value in (1.0, -500.0)
    )
    assert values(mask(spark, trip), *COORDINATE_COLUMNS) == values(
        mask(spark, moved_trip), *COORDINATE_COLUMNS
    )
    assert values(mask(spark, trip), *COORDINATE_COLUMNS) != values(
        mask(spark, trip, seed=1), *COORDINATE_COLUMNS
    )


def test_unmaskable_coordinates_become_null(spark):
    invalid_cases = [
        {"pickup_lat": None},
        {"pickup_lon": math.inf},
        *({"zone_id": zone} for zone in (None, "?", "lost", "off")),
    ]
    masked = mask(
        spark,
        *(
            dict.fromkeys(COORDINATE_COLUMNS, 1.0) | {"h3_dropoff": "x"} | overrides
            for overrides in invalid_cases
        ),
    )
    assert values(masked, "dropoff_zone_id", *COORDINATE_COLUMNS) == [
        ("?", None, None, None, None)
    ] * len(invalid_cases)


def test_masked_table_has_one_row_per_trip(spark, awkward_dir):
    trip_ids = sorted(set(values(load_table(spark, awkward_dir, "trips"), "trip_id")))
    assert values(loading.mask_coordinates(spark, awkward_dir), "trip_id") == trip_ids
