"""Tests that jointly estimated effects meet first-order optimality conditions on row-level data."""

import numpy as np
import pytest

from ridegauge.kernels import log_linear
from ridegauge.operators.effects import cancellation_correlates
from ridegauge.plans import demand, service, sql
from tests.builders import records, table, values
from tests.comparison import run_sql

ZONE_HOURS_SQL = f"""
SELECT city, zone_id, weekday, hour_of_day, demand, (precip_mm > 5) IS TRUE AS rain,
       is_event_hour = 1 AS event, is_holiday = 1 AS holiday
FROM ({sql.get_sql_statements()["forecast_features"]}) JOIN zones USING (zone_id)
"""

ENDED_TRIPS_SQL = f"""
WITH short AS (
    SELECT city, zone_id, hour + INTERVAL 1 HOUR AS hour, true AS is_short
    FROM ({sql.get_sql_statements()["demand_supply_gap"]}) WHERE demand > 1.5 * supply
)
SELECT status = 'cancelled' AS cancelled, true AS base,
       (isfinite(surge_multiplier) AND surge_multiplier > 1.2) IS TRUE AS surge,
       (precip_mm > 5) IS TRUE AS rain, is_event_hour = 1 AS event, isodow(hour) > 5 AS weekend,
       is_short IS TRUE AS shortage
FROM (SELECT trip_id, status, surge_multiplier FROM trips)
JOIN (SELECT DISTINCT * FROM ({sql.get_sql_statements()["enrich_trips"]})) USING (trip_id)
LEFT JOIN short USING (city, zone_id, hour)
WHERE status IN ('completed', 'cancelled')
"""


@pytest.fixture(params=["data_dir", "awkward_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_demand_multipliers_maximize_penalized_poisson_likelihood(spark, folder):
    report = records(demand.demand_factor_effects(spark, folder))
    effects = {(row["city"], row["factor"]): row for row in report}
    factor_names = ["rain", "event", "holiday"]
    zone_hours = run_sql(folder, ZONE_HOURS_SQL).to_pandas()
    assert len(effects) == 3 * zone_hours["city"].nunique() > 0
    for city, city_hours in zone_hours.groupby("city"):
        rows, design_matrix = [
            effects[city, name] for name in factor_names
        ], city_hours[factor_names].to_numpy(float)
        assert [row["zone_hours"] for row in rows] == design_matrix.sum(axis=0).tolist()
        assert [row["requests"] for row in rows] == (
            city_hours["demand"] @ design_matrix
        ).tolist()
        weights = np.log([row["demand_multiple"] for row in rows])
        city_hours = city_hours.assign(multiple=np.exp(design_matrix @ weights))
        strata = city_hours.groupby(["zone_id", "weekday", "hour_of_day"])[
            ["demand", "multiple"]
        ]
        baseline = strata.transform("sum").eval("demand / multiple")
        gradient = (
            city_hours["demand"] - baseline * city_hours["multiple"]
        ) @ design_matrix - weights
        assert gradient == pytest.approx(0, abs=1e-7)


def test_odds_ratios_maximize_penalized_logistic_likelihood(spark, folder):
    rows = records(service.cancellation_correlates(spark, folder))
    trips = run_sql(folder, ENDED_TRIPS_SQL).to_pandas().astype(float)
    design_matrix = trips[[row["factor"] for row in rows]].to_numpy()
    cancelled = trips["cancelled"]
    assert len(rows) == 6
    assert [row["trips"] for row in rows] == design_matrix.sum(axis=0).tolist()
    assert [row["cancelled"] for row in rows] == (cancelled @ design_matrix).tolist()
    weights = np.log([row["odds_ratio"] for row in rows])
    gradient = (
        cancelled - 1 / (1 + np.exp(-design_matrix @ weights))
    ) @ design_matrix - weights
    assert gradient == pytest.approx(0, abs=1e-7)


def test_all_odds_ratios_are_one_for_empty_input(spark):
    empty_dfs = (
        table(spark, name) for name in ("trips", "drivers", "weather", "local_events")
    )
    assert (
        values(cancellation_correlates(*empty_dfs), "trips", "odds_ratio")
        == [(0, 1)] * 6
    )


@pytest.mark.parametrize("cancelled_share", [0, 0.1, 1])
def test_solver_handles_large_counts_and_collinear_factors(cancelled_share):
    observed = np.full(2, 1e12 * cancelled_share)
    design_matrix = np.array([[1, 1], [0, 0]])
    weights = log_linear.fit(observed, np.array([1e12]), np.ones((1, 2)), design_matrix)
    assert weights[0] == pytest.approx(weights[1], abs=1e-3)
    assert 1 / (1 + np.exp(-weights.sum())) == pytest.approx(cancelled_share, abs=1e-9)
