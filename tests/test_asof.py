import random
from datetime import timedelta

import pytest

from ridegauge.operators.asof import join_asof
from ridegauge.operators.weather import with_latest_weather
from ridegauge.plans import features
from tests.builders import START, at, make_df, table, values


def test_uses_latest_reading_within_max_age_without_lookahead(spark):
    readings = [("10:00", 1.0), ("10:00", 1.0), ("10:30", float("nan")), ("20:00", 3.0)]
    weather_df = table(
        spark,
        "weather",
        *({"time": at(time), "temp_c": temp_c} for time, temp_c in readings),
    )
    cases = {
        "09:59:59.999999": (None, None),
        "10:00": (0, 1.0),
        "10:29:30": (29.5, 1.0),
        "13:30": (180, None),
        "13:30:00.000001": (None, None),
        "22:00": (120, 3.0),
    }
    trips_df = table(spark, "trips", *({"request_time": at(time)} for time in cases))
    joined_df = with_latest_weather(trips_df, weather_df, "request_time")
    assert [row[1:] for row in values(joined_df, "trip_id", "age_min", "temp_c")] == [
        *cases.values()
    ]


@pytest.mark.parametrize(
    ("session", "max_age", "bucket"),
    [("spark", 0, 3600), ("spark", 10**6, 7), ("cramped_spark", 900, 60)],
)
def test_asof_join_matches_brute_force(request, session, max_age, bucket):
    spark = request.getfixturevalue(session)
    rng = random.Random(max_age)
    max_age, bucket = timedelta(seconds=max_age), timedelta(seconds=bucket)

    def generate_rows(count: int) -> list[tuple]:
        timestamps = [
            None,
            *(START + timedelta(seconds=50 * step) for step in range(-300, 300)),
        ]
        keys = ["busy"] * 6 + ["quiet", "Quiet", None]
        return [(i, rng.choice(keys), rng.choice(timestamps)) for i in range(count)]

    def get_latest_reading(key, time) -> tuple:
        candidates = [
            (ts, value) for value, k, ts in readings if key and k == key and ts and time
        ]
        return max(
            (row for row in candidates if time - max_age <= row[0] <= time),
            default=(None, None),
        )

    rows = generate_rows(1500)
    readings = generate_rows(200)
    joined_df = join_asof(
        make_df(spark, "id int, key string, time timestamp", rows),
        "time",
        make_df(spark, "value int, key string, at timestamp", readings),
        *("at", ["key"], max_age, bucket),
    )
    assert values(joined_df, "id", "at", "value") == [
        (row_id, *get_latest_reading(*row)) for row_id, *row in rows
    ]


def test_weather_join_uses_broadcast_without_shuffle(spark, data_dir):
    joined_df = features.trip_weather_asof(spark, data_dir)
    plan = joined_df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
