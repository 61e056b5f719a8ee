import json
import math
import random

import pytest
from pyspark.sql import functions as F

from ridegauge.operators.defaults import with_defaults
from ridegauge.sources import geojson
from ridegauge.sources.csv_files import read_csv, write_csv
from ridegauge.sources.extracts import load_table
from ridegauge.sources.schemas import SURGE_EVENTS, TRIP_COLUMNS, TRIPS
from ridegauge.sources.screened import write_validated
from ridegauge.sources.trip_csv import parse_trip_lines, read_upload_lines
from tests.builders import at, make_df, records, table, values

# A valid synthetic CSV line. The tests below modify it to produce malformed input.
LINE = (
    "t1,2024-01-01 10:00:00,,,1.5,2.5,,,r1,d1,3,1e1,.5,cash,2.0,completed,Alby,A,c1,c2"
)


def parse(spark, *lines):
    return parse_trip_lines(
        table(spark, "trip_lines", *({"line_text": line} for line in lines))
    )


def test_parses_current_and_legacy_layouts(spark):
    legacy_line = LINE.replace("2.0,", "")
    empty_surge_line = LINE.replace("2.0", '""')
    columns = (
        "line_id",
        "duration_min",
        "fare_amount",
        "surge_multiplier",
        "status",
        "h3_dropoff",
    )
    assert values(
        parse(spark, LINE, legacy_line, empty_surge_line), *columns, "reason"
    ) == [
        (1, 10.0, 0.5, 2.0, "completed", "c2", None),
        (2, 10.0, 0.5, 1.0, "completed", "c2", None),
        (3, 10.0, 0.5, None, "completed", "c2", None),
    ]


def test_preserves_whitespace_and_special_characters(spark):
    cities = {
        '"Öster, ""Vik"""': 'Öster, "Vik"',
        " Alby ": " Alby ",
        '""""': '"',
        '"a\\"': "a\\",
        '"two\nlines"': "two\nlines",
        "#$1\\N": "#$1\\N",
        '""': None,
    }
    lines = [LINE.replace("2.0,", "").replace("Alby", raw_city) for raw_city in cities]
    assert values(parse(spark, *lines), "line_id", "city", "reason") == [
        (line_id, city, None) for line_id, city in enumerate(cities.values(), start=1)
    ]


def test_preserves_random_text_in_string_fields(spark):
    rng = random.Random(10)
    alphabet = [
        '"',
        '"',
        ",",
        " ",
        "\t",
        "\r",
        "\n",
        "\\",
        "#",
        "\0",
        "\ufeff",
        "\uffff",
        "a",
        "🚕",
    ]
    field_indices = [
        TRIP_COLUMNS.index(name) for name in ("trip_id", "payment_type", "h3_dropoff")
    ]
    lines, expected = [], []
    for line_id in range(1, 2_001):
        fields = LINE.split(",")
        texts = [
            "".join(rng.choices(alphabet, k=rng.randint(1, 4))) for _ in field_indices
        ]
        for index, text in zip(field_indices, texts):
            should_quote = set(text) & set('",') or rng.random() < 0.5
            fields[index] = (
                '"' + text.replace('"', '""') + '"' if should_quote else text
            )
        lines.append(",".join(fields))
        expected.append((line_id, *texts, None))
    columns = ("line_id", "trip_id", "payment_type", "h3_dropoff", "reason")
    assert values(parse(spark, *lines), *columns) == expected


def test_non_finite_numbers_parse_as_null_without_error(spark):
    lines = [LINE.replace("1e1", text) for text in ("NaN", "nan", "-Infinity", "1e999")]
    assert (
        values(parse(spark, *lines), "duration_min", "city", "reason")
        == [(None, "Alby", None)] * 4
    )


def test_every_line_is_skipped_accepted_or_quarantined(spark, tmp_path):
    malformed = {
        LINE.replace("Alby", '"Alby'): "broken_quoting",
        LINE.replace("Alby", '"Al"by'): "broken_quoting",
        LINE + ",extra": "wrong_field_count",
        LINE[:30]: "wrong_field_count",
        '"a""b",' * 50_000: "wrong_field_count",
        LINE.replace("1e1", '"120,50"'): "unreadable_number",
        LINE.replace("1e1", "10d"): "unreadable_number",
        LINE.replace("01-01", "02-30"): "unreadable_time",
        LINE.replace(":00,,", ":00,2024,"): "unreadable_time",
        LINE.replace("t1", ""): "missing_id_or_time",
    }
    skipped = [None, "", ",".join(TRIP_COLUMNS), '"trip_id",x']
    result = write_validated(parse(spark, LINE, *malformed, *skipped), str(tmp_path))
    assert values(result.accepted, "line_id", "request_time") == [(1, at("10:00"))]
    assert dict(values(result.quarantined, "line_text", "reason")) == malformed
    assert set(values(result.quarantined, "file_name")) == {"upload.csv"}


def test_read_upload_lines_preserves_file_and_line_order(spark, tmp_path):
    (tmp_path / "monday.csv").write_text(
        f"{','.join(TRIP_COLUMNS)}\r\n{LINE}\r\nsecond\r\n"
    )
    (tmp_path / "tuesday.csv").write_text("third\n" + "x" * 500 + "\n")
    actual = values(
        read_upload_lines(spark, str(tmp_path)), "line_id", "file_name", "line_text"
    )
    assert [(name[:3], text[:6]) for _, name, text in actual] == [
        ("mon", "trip_i"),
        ("mon", "t1,202"),
        ("mon", "second"),
        ("tue", "third"),
        ("tue", "xxxxxx"),
    ]


def test_csv_round_trip_preserves_values(spark, tmp_path):
    texts = ['Öster, "Vik"', " padded ", "two\nlines", "back\\slash\\", "🚕", "", None]
    rows = [(text, at("10:00:00.000123"), 0.1 + 0.2) for text in texts]
    source_df = make_df(spark, "text string, moment timestamp, amount double", rows)
    for _ in range(2):
        write_csv(source_df, str(tmp_path))
    assert values(read_csv(spark, str(tmp_path), source_df.schema)) == values(source_df)


def test_load_table_reads_csv_extract(spark, tmp_path):
    header = "city,time,temp_c,precip_mm,wind_kmh,weather_desc"
    (tmp_path / "weather.csv").write_text(
        f"{header}\nAlby,2024-01-01 10:00:00,3.5,,1,rain\n"
    )
    actual = values(load_table(spark, str(tmp_path), "weather"))
    assert actual == [("Alby", at("10:00"), 3.5, None, 1.0, "rain")]


def test_geojson_round_trip_preserves_zones(spark, tmp_path):
    rings = [
        [[76.1255285, -0.1], [1e-7, 0.0], [0.1 + 0.2, 1.0], [76.1255285, -0.1]],
        [],
    ]
    polygon = json.dumps({"type": "Polygon", "coordinates": rings})
    invalid_geometries = [
        None,
        polygon[:-1],
        polygon.replace("Polygon", "MultiLineString"),
        '{"type": "Point", "coordinates": [1, 2]}',
        '{"type": "Polygon", "coordinates": [[[1], [2, null]]]}',
        "[1]",
    ]
    polygon_zone = {
        "geom": polygon,
        "name": 'Côte, "Est"',
        "centroid_lat": math.nan,
        "area_km2": 1.25,
    }
    zones = table(
        spark, "zones", polygon_zone, *({"geom": text} for text in invalid_geometries)
    )
    geojson.write_features(zones, f"{tmp_path}/layer", features_per_file=3)

    documents = [
        json.loads(path.read_text())
        for path in tmp_path.glob("layer/part-*")
        if path.stat().st_size
    ]
    assert len(documents) > 1 and {document["type"] for document in documents} == {
        "FeatureCollection"
    }
    loaded = geojson.load_zones(spark, f"{tmp_path}/layer", f"{tmp_path}/table")
    assert values(loaded, "zone_id", "name", "rings", "centroid_lat", "area_km2") == [
        ("1", 'Côte, "Est"', rings, None, 1.25),
        *((str(zone_id), "Old Town", None, None, None) for zone_id in range(2, 8)),
    ]
    (created_at,) = set(values(loaded, "created_at"))
    assert created_at is not None


def test_missing_columns_get_defaults_and_generated_ids(spark):
    source_df = table(spark, "surge_events", {}, {}, {"zone_id": None}).repartition(2)
    loaded = records(
        with_defaults(source_df.drop("surge_id", "multiplier"), SURGE_EVENTS, last_id=7)
    )
    assert list(loaded[0]) == SURGE_EVENTS.columns
    assert len({row["surge_id"] for row in loaded if row["surge_id"] > 7}) == 3
    assert {(row["zone_id"], row["multiplier"]) for row in loaded} == {
        ("A", 1.0),
        (None, 1.0),
    }


def test_defaults_do_not_replace_explicit_nulls(spark):
    loaded = with_defaults(table(spark, "trips", {}).drop("recorded_at", "city"), TRIPS)
    assert values(loaded, "surge_multiplier", "city", F.isnull("recorded_at")) == [
        (None, None, False)
    ]


def test_missing_required_column_without_default_raises(spark):
    with pytest.raises(ValueError, match="start_time"):
        with_defaults(table(spark, "surge_events", {}).drop("start_time"), SURGE_EVENTS)
