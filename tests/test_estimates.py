"""Validate sketches and samples against exact results from the same extracts."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ridegauge.operators import sketches
from ridegauge.plans import charts, fares, service
from tests.builders import START, records, values
from tests.comparison import assert_same_table, run_sql

EXACT_ACTIVE_USERS_SQL = """
SELECT period, date_trunc(period, request_time)::DATE AS period_start, city, count(*) AS requests,
       count(DISTINCT rider_id) AS riders, count(DISTINCT driver_id) AS drivers
FROM (SELECT *, unnest(['day', 'week', 'month']) AS period FROM trips)
GROUP BY ALL
"""

SORTED_MEASURES_SQL = """
SELECT zone_id, measure, list(value ORDER BY value) AS sorted
FROM trips UNPIVOT (value FOR measure IN (fare_amount, duration_min, distance_km))
WHERE status = 'completed' AND isfinite(value)
GROUP BY ALL
"""


def test_active_user_counts_are_exact_at_low_cardinality(spark, awkward_dir):
    actual = service.approx_active_users(spark, awkward_dir).toArrow()
    assert_same_table(actual, run_sql(awkward_dir, EXACT_ACTIVE_USERS_SQL))


def test_high_cardinality_user_counts_are_within_tolerance_and_ignore_duplicates(spark):
    trips = spark.range(200_000).select(
        F.col("id").cast("string").alias("rider_id"),
        F.lit(None).cast("string").alias("driver_id"),
        F.lit("Alby").alias("city"),
        F.lit(START).alias("request_time"),
    )
    counts, counts_with_duplicates = (
        values(sketches.approx_active_users(df), "riders", "drivers")
        for df in (trips, trips.union(trips).repartition(5))
    )
    assert (
        counts == counts_with_duplicates == [pytest.approx((200_000, 0), rel=0.03)] * 3
    )


@pytest.mark.parametrize("large", [False, True])
def test_approx_quantiles_are_within_rank_tolerance(
    spark, awkward_dir, data_root, large
):
    input_dir = str(data_root / "sf0.1") if large else awkward_dir
    values_by_group = {
        (row["zone_id"], row["measure"]): row["sorted"]
        for row in run_sql(input_dir, SORTED_MEASURES_SQL).to_pylist()
    }
    actual = records(fares.approx_trip_quantiles(spark, input_dir))
    assert len(actual) == len(values_by_group)
    for row in actual:
        sorted_values = values_by_group[row["zone_id"], row["measure"]]
        assert row["n"] == len(sorted_values)
        for name, quantile in sketches.QUANTILES.items():
            lo = bisect_left(sorted_values, row[name]) + 1
            hi = bisect_right(sorted_values, row[name])
            tolerance = 0.002 * len(sorted_values) + 1
            assert (
                lo <= hi
                and lo - tolerance <= quantile * len(sorted_values) <= hi + tolerance
            )


@pytest.mark.parametrize(
    ("job", "size", "eligible"),
    [
        (charts.pickup_density_sample, 20_000, "isfinite(pickup_lat + pickup_lon)"),
        (
            charts.fare_scatter_sample,
            10_000,
            "status = 'completed' AND isfinite(fare_amount + distance_km) AND distance_km < 50",
        ),
    ],
)
def test_samples_preserve_zone_and_date_shares(
    spark, data_root, awkward_dir, job, size, eligible
):
    columns = "trip_id, zone_id, request_time::DATE AS day"
    query = f"SELECT DISTINCT {columns} FROM trips WHERE {eligible}"
    assert job(spark, awkward_dir).count() == run_sql(awkward_dir, query).num_rows

    population = run_sql(data_root / "sf0.1", query).to_pylist()
    sampled_ids = Counter(values(job(spark, str(data_root / "sf0.1")), "trip_id"))
    sample = [trip for trip in population if trip["trip_id"] in sampled_ids]
    assert len(sample) == sampled_ids.total() == size
    for column in ("zone_id", "day"):
        sample_counts = Counter(trip[column] for trip in sample)
        for value, count in Counter(trip[column] for trip in population).items():
            assert sample_counts[value] / size == pytest.approx(
                count / len(population), abs=0.02
            )
