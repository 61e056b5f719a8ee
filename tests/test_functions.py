import math
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from ridegauge.functions import geo, metrics, numeric, times
from ridegauge.operators import calendar
from tests.builders import at, make_df, records, table, values


def evaluate(spark, schema: str, rows: list[tuple], expression) -> list:
    return [
        row["out"]
        for row in records(make_df(spark, schema, rows).select(expression.alias("out")))
    ]


def test_non_finite_numbers_become_null(spark):
    rows = [(1.5,), (math.nan,), (math.inf,), (-math.inf,), (None,)]
    assert evaluate(spark, "x double", rows, numeric.finite("x")) == [1.5] + [None] * 4


def test_round_half_up_rounds_ties_away_from_zero(spark):
    rows = [(1.005,), (-1.005,), (1.0049,), ((0.57 + 0.58) / 2,), (1e300,), (None,)]
    actual = evaluate(spark, "x double", rows, numeric.round_half_up("x", 2))
    assert actual == [1.01, -1.01, 1.0, 0.58, 1e300, None]


def test_magnitude_bucket_is_monotonic(spark):
    rows = [(x,) for x in (-1e308, -5.0, -1e-9, 0.0, 1e-9, 1.0, 1.01, 7e12, 1e308)]
    buckets = evaluate(spark, "x double", rows, numeric.magnitude_bucket("x"))
    assert buckets == sorted(buckets) and len(set(buckets)) == 8


def test_bucket_start_floors_timestamps_including_pre_epoch(spark):
    rows = [(at("10:44:59.999999"),), (at("10:45"),), (at("1969-12-31 23:59:59.500"),)]
    actual = evaluate(
        spark, "t timestamp", rows, times.bucket_start("t", timedelta(minutes=15))
    )
    assert actual == [at("10:30"), at("10:45"), at("1969-12-31 23:45")]


@pytest.mark.parametrize(
    "width", [timedelta(0), timedelta(hours=-1), timedelta(milliseconds=1500)]
)
def test_bucket_start_rejects_invalid_widths(spark, width):
    with pytest.raises(ValueError):
        times.bucket_start("t", width)


def test_timestamp_strings_parse_as_utc_unless_offset_is_given(spark):
    cases = {
        "2024-01-01 10:00:00": at("10:00"),
        "2024-01-01T10:00:00.25Z": at("10:00:00.250"),
        "2024-01-01 10:00:00+05:30": at("04:30"),
        "2024-02-30 10:00:00": None,
        "2024-01-01 24:00:00": None,
        "2024-01-01": None,
        "2024-01-01 10:00:00\n": None,
        "now": None,
    }
    actual = evaluate(
        spark, "t string", [(text,) for text in cases], times.parse_utc("t")
    )
    assert actual == list(cases.values())


def test_naive_timestamps_are_treated_as_utc(spark):
    ts = at("2024-03-10 02:30:00.000001")
    df = make_df(
        spark, "a timestamp, b string", [(ts, "2024-03-09 23:30:00.000001-03:00")]
    )
    df = df.withColumn("c", F.lit("2024-03-10 02:30:00.000001").cast("timestamp_ntz"))
    assert values(calendar.normalize_utc(df, "a", "b", "c")) == [(ts,) * 3]


def test_calendar_features_include_both_weekday_conventions_and_iso_week(spark):
    trips = table(
        spark,
        "trips",
        *({"request_time": at(day)} for day in ("2024-01-07", "2024-12-30"))
    )
    enriched = calendar.with_time_features(calendar.with_request_fields(trips))
    columns = ("date", "hour", "weekday", "request_weekday", "is_weekend", "week")
    assert values(enriched, *columns) == [
        (date(2024, 1, 7), 0, 6, 0, 1, 1),
        (date(2024, 12, 30), 0, 0, 1, 0, 1),
    ]
    assert values(calendar.with_holiday_flag(enriched, None), "is_holiday") == [0, 0]


def test_great_circle_distances(spark):
    cases = {
        (0.0, 0.0, 0.0, 1.0): 111.194927,
        (12.5, 77.0, 12.5, 77.0): 0.0,
        (10.0, 20.0, -10.0, -160.0): math.pi * geo.EARTH_RADIUS_KM,
        (100.0, 0.0, 80.0, 180.0): 0.0,
        (math.inf, 0.0, 0.0, 1.0): None,
        (0.0, None, 0.0, 1.0): None,
    }
    schema = "a double, b double, c double, d double"
    actual = evaluate(spark, schema, list(cases), geo.haversine_km(*"abcd"))
    assert actual == pytest.approx(list(cases.values()), abs=1e-3)
    assert actual == evaluate(spark, schema, list(cases), geo.haversine_km(*"cdab"))


def test_destination_point_is_at_requested_distance(spark):
    origins = [
        (lat, lon, 1.3 * i)
        for lat, lon in [(0.0, 179.999), (90.0, 0.0)]
        for i in range(5)
    ]
    dest = geo.destination_point("lat", "lon", F.lit(0.4), F.col("bearing"))
    distance = F.when(
        geo.is_valid_coordinate(*dest), geo.haversine_km("lat", "lon", *dest)
    )
    actual = evaluate(
        spark, "lat double, lon double, bearing double", origins, distance
    )
    assert actual == pytest.approx([0.4] * len(origins))


def test_error_metrics_skip_incomplete_pairs_but_not_zero_actuals(spark):
    rows = [
        ("a", 10, 12),
        ("a", 20, 16),
        ("a", None, 5),
        ("a", 3, math.nan),
        ("b", 0, 1),
    ]
    df = make_df(spark, "key string, actual double, predicted double", rows)
    row_a, row_b = values(
        df.groupBy("key").agg(*metrics.error_metrics("actual", "predicted"))
    )
    assert row_a == pytest.approx(("a", 3, math.sqrt(10), 20))
    assert row_b == pytest.approx(("b", 1, 1, 1e10))
