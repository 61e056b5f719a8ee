"""Tests for boundary values, ties and nulls in reports, with hand-calculated expected results."""

from datetime import timedelta

import pytest

from ridegauge.operators import (
    cancellations,
    demand,
    fares,
    flows,
    gap,
    peaks,
    status_log,
    supply,
    surge,
    trip_measures,
    utilization,
    weather,
)
from tests.builders import at, table, values


def reports(spark, *events: tuple[str, str | None]):
    rows = (
        {"driver_id": "d", "driver_status_ts": at(time), "current_status": status}
        for time, status in events
    )
    return table(spark, "drivers", *rows)


def make_hourly_table(spark, name: str, counts: list[int]):
    time_col = {"trips": "request_time", "drivers": "driver_status_ts"}[name]
    rows = [
        {time_col: at(f"{hour:02}:30")}
        for hour, count in enumerate(counts)
        for _ in range(count)
    ]
    return table(spark, name, *rows)


def test_supply_counts_distinct_drivers_without_forward_fill(spark):
    drivers = reports(
        spark,
        ("10:00", "online"),
        ("10:20", "on_trip"),
        ("10:40", "online"),
        ("11:00", "offline"),
    )
    columns = ("hour", "active_drivers", "available_drivers")
    assert values(supply.hourly_supply(drivers), *columns) == [
        (at("10:00"), 1, 1),
        (at("11:00"), 0, 0),
    ]
    assert values(
        supply.supply_by_unit(drivers, width=timedelta(minutes=20)), *columns
    ) == [
        (at("10:00"), 1, 1),
        (at("10:20"), 1, 0),
        (at("10:40"), 1, 1),
    ]


def test_reports_by_zone_and_by_cell(spark):
    trips = table(spark, "trips", *({"h3_pickup": cell} for cell in "xxxyy"))
    cell_demand = demand.hourly_demand_cell(trips)
    driver_supply = supply.hourly_supply(make_hourly_table(spark, "drivers", [4]))
    assert values(
        gap.demand_supply_gap(demand.sum_requests_by_zone(cell_demand), driver_supply),
        "gap",
    ) == [1]
    assert values(gap.demand_supply_gap(cell_demand, driver_supply), "gap") == [-2, -1]
    readings = table(spark, "weather", {}, {"time": at("01:00")})
    assert values(
        weather.weather_demand(readings, demand.hourly_demand_city(trips)), "demand"
    ) == [0, 5]
    assert values(weather.weather_demand(readings, cell_demand), "demand") == [0, 2, 3]


@pytest.mark.parametrize(
    ("requests", "drivers", "expected"),
    [
        ([3, 1, 2], [2, 0, 1], [(1.5, 0, 0), (None, 0, 0), (2, 0, 1)]),
        (
            [1, 1, 2, 1],
            [],
            [(None, -0.5, 0), (None, -0.5, 0), (None, 1.5, 0), (None, -0.5, 0)],
        ),
        ([1], [1], [(1, None, 0)]),
    ],
)
def test_shortage_thresholds_are_exclusive(spark, requests, drivers, expected):
    scored = gap.with_significance(
        gap.unit_gap(
            make_hourly_table(spark, "trips", requests),
            make_hourly_table(spark, "drivers", drivers),
        )
    )
    actual = values(scored, "hour", "ratio", "gap_zscore", "is_significant_shortage")
    assert [row[1:] for row in actual] == [pytest.approx(row) for row in expected]


def test_demand_and_supply_require_same_spatial_unit(spark):
    cell_demand = demand.demand_by_unit(table(spark, "trips"))
    with pytest.raises(ValueError, match="demand is not counted by zone_id"):
        gap.with_supply(
            cell_demand,
            supply.supply_by_unit(table(spark, "drivers")),
            "zone_id",
            "city",
        )


def test_tied_hours_share_a_rank(spark):
    assert values(
        peaks.peak_hours_ranked(make_hourly_table(spark, "trips", [5, 5, 3])),
        "demand_rank",
    ) == [1, 1, 3]


def test_trailing_window_has_inclusive_start_and_no_upper_bound(spark):
    timestamps = ["2023-12-31 23:59:59.999", "2024-01-01", "2030-01-01", "2999-01-01"]
    trips = table(spark, "trips", *({"request_time": at(ts)} for ts in timestamps))
    zones = table(spark, "zones", {"zone_id": "A"})
    window_start = demand.trailing_window_start(
        at("2024-01-08").replace(tzinfo=None), timedelta(days=7)
    )
    assert values(demand.top_pickup_zones(trips, zones, window_start), "pickups") == [3]


def test_utilization_and_idle_time_for_two_trips(spark):
    rides = [("10:00", "10:20", 100), ("10:40", "11:00", 50)]
    trips = table(
        spark,
        "trips",
        *(
            {"driver_id": "d", "duration_min": 20, "fare_amount": fare}
            | {"pickup_ts": at(start), "dropoff_ts": at(end)}
            for start, end, fare in rides
        ),
    )
    assert values(utilization.driver_utilization(trips)) == [
        ("d", "Alby", 2, 40, 150, 75, 60, 66.7)
    ]
    assert values(utilization.driver_idle_time(trips), "trips", "idle_minutes") == [
        (2, 20)
    ]


def test_derives_shifts_and_status_minutes_from_status_log(spark):
    drivers = reports(
        spark,
        ("09:00", "offline"),
        ("09:30", "online"),
        ("09:45", "on_trip"),
        ("09:45", "on_trip"),
        ("11:00", None),
        ("12:00", "online"),
    )
    assert values(status_log.driver_shifts(drivers).drop("driver_id")) == [
        (at("09:30"), at("11:00"), False, 90, 75, pytest.approx(100 * 75 / 90)),
        (at("12:00"), at("12:00"), True, 0, 0, None),
    ]
    minutes = values(
        status_log.driver_status_minutes(drivers),
        "hour",
        "idle_minutes",
        "busy_minutes",
    )
    assert minutes == [(at("09:00"), 15, 15), (at("10:00"), 0, 60)]


def test_cancellation_shares_use_total_requests_as_denominator(spark):
    trips = table(spark, "trips", {"status": "cancelled"}, {}, {}, {})
    cancellation_events = table(
        spark,
        "cancellations",
        {"trip_id": "1"},
        {"trip_id": "1"},
        {"trip_id": "unknown"},
    )
    rates = cancellations.cancellation_rate(trips, cancellation_events)
    assert values(
        rates, "cancel_rate_pct", "rider_cancel_share", "driver_cancel_share"
    ) == [(25, 0.25, 0)]


def test_surge_has_inclusive_bounds_and_is_grouped_by_start_hour(spark):
    surge_events = table(
        spark, "surge_events", {"start_time": at("10:20"), "end_time": at("11:00")}
    )
    timestamps = ["10:19:59.999999", "10:20", "11:00", "11:00:00.000001"]
    trips = table(spark, "trips", *({"request_time": at(ts)} for ts in timestamps))
    assert values(
        surge.surge_cancellation_impact(surge_events, trips), "trips_during_surge"
    ) == [2]
    assert values(
        surge.surge_summary(surge_events), "surge_hour", "total_surge_minutes"
    ) == [(at("10:00"), 40)]


def make_trips_with_fares(spark, *rides: tuple[float, float]):
    return table(
        spark,
        "trips",
        *({"distance_km": km, "fare_amount": fare} for km, fare in rides),
    )


def test_avg_fare_per_km_is_mean_of_ratios(spark):
    actual = fares.fare_analysis(
        make_trips_with_fares(spark, (1, 10), (4, 20), (0, 99), (5, -1))
    )
    assert values(actual, "median_fare", "stddev_fare", "avg_fare_per_km") == [
        (15, 7.07, 7.5)
    ]


@pytest.mark.parametrize(
    ("rides", "line", "ends"),
    [
        ([(1, 12), (3, 16), (50, 0)], (2, 2, 10, 1), [(0, 1, 12), (1, 3, 16)]),
        ([(1, 5), (3, 5)], (2, 0, 5, 1), [(0, 1, 5), (1, 3, 5)]),
        ([(2, 5), (2, 9)], (2, None, None, None), [(0, 2, None), (1, 2, None)]),
        ([], (0, None, None, None), []),
    ],
)
def test_fare_regression_handles_degenerate_cases(spark, rides, line, ends):
    fit = fares.fare_distance_fit(make_trips_with_fares(spark, *rides))
    assert values(fit, "trips", "slope", "intercept", "r2") == [line]
    assert values(fares.sample_fitted_line(fit, points=2)) == ends


def test_flags_trip_when_any_measure_is_an_outlier(spark):
    rides = [
        {"duration_min": minutes, "fare_amount": 0.1} for minutes in [10] * 19 + [100]
    ]
    outliers = trip_measures.trip_outliers(table(spark, "trips", *rides))
    assert values(outliers, "fare_zscore", "dur_zscore") == [
        (None, pytest.approx(4.248529))
    ]


def test_od_matrix_infers_zones_without_cell_lookup_table(spark):
    rides = [("A", "x", "y"), ("B", "y", "x"), ("B", "y", "z"), ("A", "y", None)]
    trips = table(
        spark,
        "trips",
        *(dict(zip(("zone_id", "h3_pickup", "h3_dropoff"), ride)) for ride in rides),
    )
    pairs = values(flows.od_matrix(trips), "origin_zone_id", "destination_zone_id")
    assert pairs == [("A", None), ("A", "B"), ("B", None), ("B", "A")]
