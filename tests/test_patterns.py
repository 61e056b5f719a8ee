"""Test the demand pattern and lost request reports against hand-calculated results."""

from datetime import date

import pytest

from ridegauge.plans import demand, fares, service, shortages
from ridegauge.sources.schemas import TABLES
from tests.builders import at, deliver, values

CANCELLED = {"status": "cancelled"}
UNSERVED = {"status": "no_driver"}


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on the given rows, with all other tables empty."""

    def run_job(job, **rows_by_table: list[dict]):
        for name in TABLES:
            deliver(tmp_path, name, *rows_by_table.get(name, []))
        return job(spark, str(tmp_path))

    return run_job


def requests(counts: dict[str, int]) -> list[dict]:
    return [
        {"request_time": at(time)}
        for time, count in counts.items()
        for _ in range(count)
    ]


def test_weekend_uplift_uses_weekday_mean_as_baseline(run):
    trips = requests(
        {"2024-01-01": 1, "2024-01-05 23:59": 3, "2024-01-06": 3, "2024-01-07": 1}
    )
    assert values(run(demand.weekend_uplift, trips=trips)) == [
        ("Alby", 2, 3, 1, 50, -50)
    ]


def test_heavy_rain_threshold_is_exclusive(run):
    rain = {"01:00": 5.1, "02:00": 5.0, "03:00": None, "04:00": 0.0}
    weather = [{"time": at(time), "precip_mm": amount} for time, amount in rain.items()]
    trips = requests({"01:30": 3, "02:30": 4, "03:30": 2, "05:30": 9})
    impact = run(demand.rain_impact, trips=trips, weather=weather)
    assert values(impact) == [("Alby", 1, 3, 3, 2, 50)]


def test_peak_hours_prefer_holiday_over_weekend_and_earliest_hour_on_ties(run):
    trips = requests(
        {"09:00": 2, "07:00": 2, "08:00": 1, "2024-01-06 22:00": 1, "2024-01-07": 1}
    )
    holidays = [{"country": "IN", "holiday_date": date(2024, 1, 7)}]
    assert values(run(demand.zone_peak_hours, trips=trips, holidays=holidays)) == [
        ("A", "holiday", 0, 1, 1),
        ("A", "weekday", 7, 2, 5),
        ("A", "weekend", 22, 1, 1),
    ]


def test_event_uplift_uses_same_hours_of_previous_week_as_baseline(run):
    event = {"start_time": at("2024-01-08 10:00"), "end_time": at("2024-01-08 11:00")}
    trips = requests({"10:30": 2, "2024-01-08 10:00": 3, "2024-01-08 11:00": 9})
    uplift = run(demand.event_demand_uplift, trips=trips, local_events=[event])
    assert values(uplift, "requests", "baseline_requests", "uplift_pct") == [(3, 2, 50)]


def test_fare_per_km_is_compared_only_with_immediately_preceding_week(run):
    rides = [
        ("01-01", 10, 1, 1.2),
        ("01-07", 10, 3, 1),
        ("01-08", 6, 1, 1),
        ("01-08", 9, 1, 1.3),
    ]
    trips = [
        {"request_time": at(f"2024-{day}"), "fare_amount": fare, "distance_km": km}
        | {"surge_multiplier": surge}
        for day, fare, km, surge in [*rides, ("01-22", 7, 1, 1)]
    ]
    trends = run(fares.fare_trends, trips=trips)
    assert values(trends, "fare_per_km", "is_surge", "previous_fare_per_km") == [
        (5, 0, None),
        (6, 0, 5),
        (7, 0, None),
        (9, 1, None),
    ]


def test_histogram_bins_are_left_closed_and_right_open(run):
    trips = [{"duration_min": minutes} for minutes in (-0.1, 0, 4.9, 5, float("nan"))]
    bins = run(
        fares.trip_distributions, trips=[*trips, CANCELLED | {"duration_min": 1}]
    )
    assert values(bins.drop("measure")) == [
        (-5, 0, 1, 0.25, 0.25),
        (0, 5, 2, 0.5, 0.75),
        (5, 10, 1, 0.25, 1),
    ]


def test_zone_hour_surge_flag_uses_mean_multiplier(run):
    surging = [
        CANCELLED | {"surge_multiplier": 1.0},
        CANCELLED | {"surge_multiplier": 1.5},
    ]
    non_surging = [{"zone_id": "B", "surge_multiplier": surge} for surge in (1.1, 1.3)]
    cancellations = [{"trip_id": "1", "cancelled_by": "driver"}]
    actual = run(
        service.surge_conditions,
        trips=surging + non_surging,
        drivers=[{}],
        cancellations=cancellations,
    )
    assert values(actual) == [(0, 0, 1, 2, None, 0, None), (1, 0, 1, 2, 2, 100, 0.5)]


def test_cancellations_are_deduplicated_and_free_text_reasons_map_to_other(run):
    cancellations = [
        *[
            {
                "trip_id": "1",
                "cancel_reason": "price",
                "wait_time_sec": 10,
                "eta_at_request": 2,
            }
        ]
        * 2,
        {
            "trip_id": "2",
            "cancel_reason": "price",
            "wait_time_sec": 21,
            "eta_at_request": 4,
        },
        *(
            {"trip_id": trip_id, "cancel_reason": "it rained"}
            for trip_id in ("3", "4", "unknown")
        ),
    ]
    assert values(
        run(service.cancellation_patterns, trips=[{}] * 4, cancellations=cancellations)
    ) == [
        ("Alby", "rider", "other", 2, 0.5, None, None),
        ("Alby", "rider", "price", 2, 0.5, 15.5, 3),
    ]


def test_request_waterfall_subtracts_each_outcome_in_order(run):
    trips = [CANCELLED, CANCELLED, UNSERVED, {"status": None}, {}]
    steps = run(
        service.request_waterfall, trips=trips, cancellations=[{}, {"trip_id": "5"}]
    )
    assert values(steps, "step", "outcome", "share_pct", "remain") == [
        (1, "no_driver", 20, 4),
        (2, "cancelled_by_rider", 20, 3),
        (4, "cancelled_by_unknown", 20, 2),
        (5, "unknown_status", 20, 1),
        (6, "completed", 20, 0),
    ]


def test_weekly_profile_ranks_hours_by_unmet_requests(run):
    trips = requests({"00:10": 3, "2024-01-08 00:10": 1, "01:00": 3})
    profile = run(shortages.gap_weekly_profile, trips=trips, drivers=[{}, {}])
    assert values(profile.drop("city")) == [
        (1, 0, 2, 4, 2, 1, 2, 2),
        (1, 1, 1, 3, 0, 1, None, 1),
    ]


def test_underserved_flag_requires_unmet_demand_and_low_driver_supply(run):
    unserved = [UNSERVED | {"zone_id": zone} for zone in "AB"]
    served = [{"zone_id": zone, "pickup_ts": at("00:04")} for zone in "ABCC"]
    actual = run(
        shortages.underserved_zones,
        trips=unserved + served,
        drivers=[{"zone_id": zone} for zone in "BBC"],
        zones=[{"zone_id": zone} for zone in "ABCD"],
    )
    assert values(actual.drop("city")) == [
        ("A", 2, 1, 0.5, 0, 4, 1),
        ("B", 2, 1, 0.5, 2, 4, 0),
        ("C", 2, 0, 0, 1, 4, 0),
        ("D", 0, 0, None, 0, None, 0),
    ]
