"""Check that every job with a SQL equivalent returns the same result as that query.

Each job runs on the sample extracts, and on edge-case extracts using the large-data strategies.
"""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from ridegauge.cli import find_jobs
from ridegauge.plans import sql
from ridegauge.runtime import clone_session
from tests.builders import AS_OF
from tests.comparison import assert_same_table, run_sql

JOBS = find_jobs()
STATEMENTS = sql.get_sql_statements()
UNSCALABLE_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


@pytest.fixture(scope="module")
def outcomes(request, spark, cramped_spark, data_dir, awkward_dir):
    """Submit all selected cases to a thread pool, since one small job leaves most cores idle."""
    setups = {"sample": (spark, data_dir), "awkward": (cramped_spark, awkward_dir)}

    def run_case(name: str, extracts: str):
        session, input_dir = setups[extracts]
        if name == "register_sql_views":
            # Clone the session so this job's views don't leak into the shared test session.
            session = clone_session(session)
        job_kwargs = (
            {"as_of": AS_OF}
            if "as_of" in inspect.signature(JOBS[name]).parameters
            else {}
        )
        result = JOBS[name](session, input_dir, **job_kwargs)
        return result, result.toArrow(), run_sql(input_dir, STATEMENTS[name])

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["name"], case["extracts"]): pool.submit(run_case, **case)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("extracts", ["sample", "awkward"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(outcomes, name, extracts):
    result, actual, expected = outcomes[name, extracts].result()
    assert expected.num_rows > 0
    assert_same_table(actual, expected)
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not [node for node in UNSCALABLE_NODES if node in plan]
