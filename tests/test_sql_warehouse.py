"""Tests for auditing the persisted warehouse and querying it with SQL from a new session."""

import json
import shutil
from pathlib import Path

import pytest

from ridegauge.plans import loading, sql, storage
from ridegauge.runtime import clone_session
from ridegauge.sources.extracts import load_warehouse_extracts
from ridegauge.warehouse import audit, catalog, reports
from ridegauge.warehouse.__main__ import main
from tests.builders import AS_OF, Stopped, list_data_files, deliver, stop, table, values
from tests.comparison import assert_same_table, run_sql


@pytest.fixture(scope="module", params=["sf0.1", "awkward"])
def stored(request, spark, data_root, awkward_dir, tmp_path_factory):
    """Run the reports on a copy of the extracts, then delete the copy.

    Return the original extracts directory, the output directory and the control totals.
    """
    extracts_dir = (
        Path(awkward_dir) if request.param == "awkward" else data_root / request.param
    )
    copy_dir = tmp_path_factory.mktemp("extracts")
    output_dir = tmp_path_factory.mktemp("out")
    for name in catalog.STORED_TABLES:
        shutil.copyfile(extracts_dir / f"{name}.parquet", copy_dir / f"{name}.parquet")
    totals = values(
        storage.sql_report_run(spark, str(copy_dir), str(output_dir), AS_OF)
    )
    shutil.rmtree(copy_dir)
    return extracts_dir, output_dir, {name: metrics for name, *metrics in totals}


def test_new_session_queries_warehouse_without_extracts_or_writes(spark, stored):
    extracts_dir, output_dir, _ = stored
    session = clone_session(spark)
    files_before = list_data_files(output_dir)
    views = catalog.open_warehouse(session, f"{output_dir}/sql_warehouse", AS_OF)
    count_queries = (
        f"SELECT '{name}' AS view_name, count(*) AS row_count FROM {name}"
        for name in views
    )
    row_counts = session.sql(" UNION ALL ".join(count_queries)).toArrow()
    assert_same_table(
        row_counts,
        run_sql(extracts_dir, sql.get_sql_statements()["register_sql_views"]),
    )

    flows = session.sql("""
        SELECT a.name AS origin_zone, b.name AS destination_zone, count(*) AS trips
        FROM trips JOIN zones a ON trips.zone_id = a.zone_id
        JOIN zones b ON h3_dropoff_to_zone_id(h3_dropoff) = b.zone_id
        WHERE status = 'completed'
        GROUP BY ALL HAVING count(*) > 100 ORDER BY 3 DESC, 1, 2 LIMIT 20
    """)
    expected = run_sql(extracts_dir, sql.get_sql_statements()["od_flows"]).select(
        flows.columns
    )
    assert_same_table(flows.toArrow(), expected)
    for df in (
        flows,
        *(reports.run_report(session, name) for name in reports.CONTROL_COLUMNS),
    ):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert not [
            node for node in ("Python", "NestedLoop", "Cartesian") if node in plan
        ]
    assert list_data_files(
        output_dir
    ) == files_before and not spark.catalog.tableExists("mv_hourly_demand")


@pytest.mark.parametrize("settings", ["spark", "cramped_spark"])
def test_zone_lookup_is_inferred_and_returns_null_for_unknown_cells(
    request, tmp_path, settings
):
    session = clone_session(request.getfixturevalue(settings))
    tables = {name: table(session, name) for name in catalog.STORED_TABLES[:-1]}
    tables["trips"] = table(session, "trips", {"h3_pickup": "c1"})
    catalog.register_views(session, tables, str(tmp_path))
    cells = "VALUES ('c1'), ('C1'), (NULL) AS asked(cell)"
    actual = session.sql(f"SELECT cell, h3_dropoff_to_zone_id(cell) FROM {cells}")
    assert values(actual) == [(None, None), ("C1", None), ("c1", "A")]


def test_warehouse_cli_output_matches_saved_report(spark, stored, tmp_path):
    _, output_dir, _ = stored
    options = "--as-of", "2024-03-04", "--save", f"{tmp_path}/top"
    main([f"{output_dir}/sql_warehouse", "top_pickup_zones", *options])
    actual, expected = map(
        spark.read.parquet,
        (f"{tmp_path}/top", f"{output_dir}/reports/top_pickup_zones"),
    )
    assert values(actual) == values(expected)


def test_rerun_overwrites_reports_and_stores_only_changed_input(
    spark, tmp_path, monkeypatch
):
    def run_reports() -> dict:
        totals = storage.sql_report_run(spark, str(tmp_path), str(output_dir), AS_OF)
        return {name: metrics for name, *metrics in values(totals)}

    output_dir = tmp_path / "out"
    for name in catalog.STORED_TABLES:
        deliver(tmp_path, name)
    assert run_reports() == dict.fromkeys(reports.CONTROL_COLUMNS, [0, 0])
    files_before = list_data_files(output_dir / "sql_warehouse")
    catalog.build_warehouse(spark, str(tmp_path), f"{output_dir}/sql_warehouse")
    assert list_data_files(output_dir / "sql_warehouse") == files_before

    deliver(tmp_path, "trips", {}, {"status": "lost"})
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(catalog, "store_snapshots", stop)
        run_reports()
    with pytest.raises(FileNotFoundError, match="not finished"):
        catalog.open_warehouse(clone_session(spark), f"{output_dir}/sql_warehouse")
    assert run_reports()["hourly_requests"] == [1, 2]
    violations = json.loads((output_dir / "sql_warehouse/_row_faults.json").read_text())
    assert violations["trips"] == {
        "rows": 2,
        "not_null": 0,
        "allowed_values": 1,
        "max_length": 0,
    }


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_load_audit_matches_standalone_validation(request, spark, tmp_path, folder):
    extracts_dir = request.getfixturevalue(folder)
    actual = loading.audited_load(spark, extracts_dir, str(tmp_path))
    expected = run_sql(extracts_dir, sql.get_sql_statements()["validate_constraints"])
    assert_same_table(actual.select(expected.column_names).toArrow(), expected)
    assert_same_table(
        loading.validate_constraints(spark, str(tmp_path)).toArrow(), expected
    )


def test_audited_load_reads_rows_once_and_fails_above_threshold(
    spark, awkward_dir, tmp_path
):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    extracts = load_warehouse_extracts(spark, awkward_dir) | {
        "weather": table(spark, "weather")
    }
    trip_count = extracts["trips"].count()
    extracts["trips"] = extracts["trips"].mapInArrow(
        count_rows, extracts["trips"].schema
    )
    with pytest.raises(audit.AuditFailure, match="trips primary_key"):
        audit.load_and_audit(spark, extracts, str(tmp_path), max_share=0.05)
    row_counts = dict(
        values(spark.read.parquet(f"{tmp_path}/audit"), "table_name", "row_count")
    )
    assert (
        rows_read.value == row_counts["trips"] == trip_count
        and row_counts["weather"] == 0
    )
