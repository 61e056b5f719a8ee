"""Tests for the output of write jobs and their behavior when interrupted and rerun."""

import json
import re
import shutil

import pytest

from ridegauge.operators.cleaning import validate_trips
from ridegauge.operators.constraints import validate_table
from ridegauge.operators.demand import hourly_demand_cell
from ridegauge.plans import loading, shortages, sql, storage
from ridegauge.sources.extracts import load_table
from ridegauge.sources.schemas import TRIPS, WAREHOUSE_TABLES
from ridegauge.sources.tables import StoredTable
from ridegauge.warehouse import etl, ingest, layout, reporting
from ridegauge.warehouse.corrections import CurrentTrips
from ridegauge.warehouse.demand_tallies import DemandSnapshot
from tests.builders import (
    AS_OF,
    Stopped,
    at,
    list_data_files,
    deliver,
    stop,
    table,
    values,
)
from tests.comparison import assert_same_table, run_sql


def make_trips_on_days(spark, *days: str):
    return table(spark, "trips", *({"request_time": at(day)} for day in days))


def moves(spark, *updates: tuple[int, str, str]):
    rows = (
        {"update_id": n, "trip_id": trip, "request_time": at(day)}
        for n, trip, day in updates
    )
    return table(spark, "trip_updates", *rows)


def test_invalid_trips_are_assigned_a_rejection_reason(spark):
    cases = [
        (
            {
                "status": " Cancelled ",
                "pickup_lat": -90,
                "fare_amount": 0,
                "dropoff_ts": at("00:00"),
            },
            None,
        ),
        ({"rider_id": None}, "missing_rider"),
        ({"status": "\tcompleted"}, "unknown_status"),
        ({"dropoff_lon": 180.001}, "impossible_position"),
        ({"duration_min": -1}, "negative_measure"),
        ({"dropoff_ts": at("2023-12-31")}, "times_out_of_order"),
    ]
    validated_df = validate_trips(table(spark, "trips", *(trip for trip, _ in cases)))
    assert [row[1] for row in values(validated_df, "trip_id", "reason")] == [
        reason for _, reason in cases
    ]


def test_cleaning_accounts_for_every_trip_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    valid_df = loading.clean_trips(spark, awkward_dir, str(tmp_path))
    quarantined_df = spark.read.parquet(f"{tmp_path}/clean_trips/outcome=quarantined")
    assert valid_df.count() + quarantined_df.filter("reason IS NOT NULL").count() == 600
    assert values(
        validate_trips(valid_df).filter("reason IS NULL").drop("reason")
    ) == values(valid_df)


def test_warehouse_satisfies_all_constraints_after_rerun(spark, tmp_path):
    input_rows = {
        "zones": [{"zone_id": "A"}, {"zone_id": "B", "name": "x" * 101}],
        "trips": [
            {},
            {"trip_id": "1"},
            {"zone_id": "B"},
            {"status": "Completed"},
            {"rider_id": None},
        ]
        + [{"trip_id": "6", "pickup_lat": 1}, {"trip_id": "6", "pickup_lon": 1}],
        "cancellations": [{"trip_id": "1"}, {"trip_id": "3"}],
    }
    extracts = {
        s.name: table(spark, s.name, *input_rows.get(s.name, []))
        for s in WAREHOUSE_TABLES
    }
    for _ in range(2):
        ingested = ingest.ingest(spark, extracts, str(tmp_path))

    assert values(ingested["trips"].accepted, "trip_id", "month") == [("1", "2024_01")]
    assert values(ingested["trips"].quarantined, "trip_id", "reason") == [
        ("3", "foreign_key"),
        ("4", "allowed_values"),
        ("5", "not_null"),
        ("6", "primary_key"),
        ("6", "primary_key"),
    ]
    assert values(ingested["cancellations"].quarantined, "trip_id", "reason") == [
        ("3", "foreign_key")
    ]
    report = values(ingest.build_ingest_report(extracts, ingested))
    assert ("trips", 7, 1, 5, 1) in report and ("weather", 0, 0, 0, 0) in report
    assert values(load_table(spark, str(tmp_path), "trips")) == values(
        table(spark, "trips", {})
    )
    assert (
        values(loading.validate_constraints(spark, str(tmp_path)), "violations")
        == [0] * 35
    )


def test_ingest_rejects_same_input_and_output_directory(spark, tmp_path):
    with pytest.raises(ValueError, match="its own folder"):
        loading.warehouse_ingest(spark, str(tmp_path), f"{tmp_path}/")


def test_month_overwrite_preserves_other_partitions(spark, tmp_path):
    layout.overwrite_month_partitions(
        make_trips_on_days(spark, "1999-12-31 23:59", "2024-02-01", "2024-02-29"),
        TRIPS,
        str(tmp_path),
    )
    december_files = list_data_files(tmp_path / "month=1999_12")
    stored_table = layout.overwrite_month_partitions(
        make_trips_on_days(spark, "2024-02-04 05:00"), TRIPS, str(tmp_path)
    )
    assert december_files and december_files == list_data_files(
        tmp_path / "month=1999_12"
    )
    assert values(stored_table.read(), "month", "request_hour", "request_weekday") == [
        ("1999_12", 23, 5),
        ("2024_02", 5, 0),
    ]
    assert stored_table.read(["month=2024_02"]).count() == 1


def test_read_time_range_prunes_month_partitions(spark, tmp_path):
    trips_df = make_trips_on_days(
        spark, "2023-12-31", "2024-01-31", "2024-02-01", "2024-02-02"
    )
    stored_table = layout.overwrite_month_partitions(trips_df, TRIPS, str(tmp_path))
    for path in list_data_files(tmp_path / "month=2023_12"):
        path.write_text("damaged on purpose, so that opening it would fail")
    range_df = layout.read_time_range(
        stored_table, "request_time", at("2024-01-31"), at("2024-02-02")
    )
    assert values(range_df, "trip_id") == ["2", "3"]


@pytest.mark.parametrize("order", [(0, 1, 0), (1, 0)])
def test_merging_corrections_is_order_independent_and_idempotent(
    spark, tmp_path, order
):
    batches = [
        moves(spark, (1, "1", "2024-03-01"), (2, "new", "2024-01-06")),
        moves(spark, (3, "1", "2024-02-01"), (3, "1", "2024-02-01")),
    ]
    base_df = make_trips_on_days(spark, "2023-12-05", "2024-01-05")
    CurrentTrips(base_df, str(tmp_path))
    january_files = list_data_files(tmp_path / "table/month=2024_01")
    for batch_index in order:
        trips = CurrentTrips(base_df, str(tmp_path))
        trips.merge(batches[batch_index])
    assert values(trips.table.read(), "trip_id", "update_id", "month") == [
        ("1", 3, "2024_02"),
        ("2", None, "2024_01"),
        ("new", 2, "2024_01"),
    ]
    assert january_files and january_files <= list_data_files(tmp_path)


def test_interrupted_partition_swap_causes_no_data_loss(spark, tmp_path, monkeypatch):
    def delete_partition_and_fail(*_):
        shutil.rmtree(tmp_path / "table/month=2024_01")
        stop()

    trips = CurrentTrips(
        make_trips_on_days(spark, "2024-01-05", "2024-01-05"), str(tmp_path)
    )
    updates_df = moves(spark, (1, "1", "2024-02-01"))
    trips.merge(updates_df)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(StoredTable, "overwrite_partitions", delete_partition_and_fail)
        trips.table.compact(["month=2024_01/request_date=2024-01-05"])
    trips.merge(updates_df)
    assert values(trips.table.read(), "trip_id", "month") == [
        ("1", "2024_02"),
        ("2", "2024_01"),
    ]
    assert values(spark.read.parquet(f"{tmp_path}/table/month=2024_01"), "trip_id") == [
        "2"
    ]


def test_snapshot_applies_corrections_after_interrupted_merge(
    spark, tmp_path, monkeypatch
):
    base_df = make_trips_on_days(spark, "2024-01-05", "2024-03-01")
    trips = CurrentTrips(base_df, f"{tmp_path}/trips", DemandSnapshot.TRIP_COLUMNS)
    snapshot = DemandSnapshot(trips, f"{tmp_path}/demand")
    march_files = list_data_files(tmp_path / "demand/month=2024_03")
    updates_df = moves(spark, (1, "1", "2024-02-01"))
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(StoredTable, "overwrite_partitions", stop)
        snapshot.merge(updates_df)
    for _ in range(2):
        snapshot.merge(updates_df)
        assert values(snapshot.read(), "hour", "requests") == [
            (at("2024-02-01"), 1),
            (at("2024-03-01"), 1),
        ]
    assert values(snapshot.read()) == values(hourly_demand_cell(trips.table.read()))
    assert march_files and march_files == list_data_files(
        tmp_path / "demand/month=2024_03"
    )


def test_sql_views_match_job_results(spark, data_dir, awkward_dir, tmp_path):
    session = spark.newSession()
    storage.register_sql_views(session, data_dir, str(tmp_path))
    view_sizes_df = storage.register_sql_views(
        session, awkward_dir, str(tmp_path), AS_OF
    )
    view_to_job = {
        "mv_hourly_demand": "hourly_demand_cell",
        "vw_peak_hours_weekday": "peak_hours_ranked",
    }
    for view in values(view_sizes_df, "view_name"):
        statement = sql.get_sql_statements()[view_to_job.get(view, view[3:])]
        assert_same_table(
            session.table(view).toArrow(), run_sql(awkward_dir, statement)
        )
    assert all(session.catalog.tableExists(spec.name) for spec in WAREHOUSE_TABLES)


def test_etl_run_rereads_uploads_only_when_changed(spark, tmp_path, monkeypatch):
    def run_etl() -> list:
        result_df = loading.trip_etl_run(spark, str(tmp_path), f"{tmp_path}/out")
        return values(result_df, "trip_id", "precip_mm")

    def upload_trip(trip_id: str) -> None:
        line = f"{trip_id},2024-01-01T00:00:00Z,,,,,,,r,,,,,,1.0,completed,Alby,A,,"
        (tmp_path / f"uploads/{trip_id}.csv").write_text(line)

    (tmp_path / "uploads").mkdir()
    for name in ("weather", "local_events"):
        deliver(tmp_path, name)
    upload_trip("a")
    assert run_etl() == [("a", None)]
    deliver(tmp_path, "weather", {"precip_mm": 2})
    with monkeypatch.context() as patch:
        patch.setattr(etl, "read_upload_lines", stop)
        assert run_etl() == [("a", 2)]
    upload_trip("b")
    assert run_etl() == [("a", 2), ("b", 2)]


def test_ingest_shuffles_by_key_once_and_writes_one_file_per_month(
    spark, data_dir, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 40)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    extracts = {
        name: load_table(session, data_dir, name) for name in ("zones", "trips")
    }
    plan = (
        validate_table(extracts["trips"], TRIPS, extracts)
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert plan.toString().count("Exchange hashpartitioning") == 1
    ingest.ingest(session, extracts, str(tmp_path))
    assert [
        len(list_data_files(month)) for month in tmp_path.glob("trips/*/month=*")
    ] == [1] * 6


@pytest.mark.parametrize("first_files", [1, 2, 3])
def test_files_added_between_runs_are_merged_exactly_once(spark, tmp_path, first_files):
    expected = []
    for update_ids in (range(first_files), range(first_files, 4)):
        deliver(
            tmp_path,
            "trips",
            {"trip_id": f"original {len(expected)}"},
            {"trip_id": "0"},
        )
        expected.append((f"original {len(expected)}", None))
        for update_id in update_ids:
            deliver(
                tmp_path,
                "trip_updates",
                {"trip_id": str(update_id), "update_id": update_id},
            )
            expected.append((str(update_id), update_id))
        current_df = storage.upsert_trips(spark, str(tmp_path), f"{tmp_path}/out")
        assert values(current_df, "trip_id", "update_id") == sorted(expected)


def test_single_correction_touches_one_bucket_and_two_days_without_rewriting_trips(
    spark, tmp_path, opened
):
    base_df = make_trips_on_days(spark, *(f"2024-01-0{day}" for day in range(1, 7)))
    index_columns = DemandSnapshot.TRIP_COLUMNS
    trips = CurrentTrips(
        base_df, f"{tmp_path}/trips", index_columns, trips_per_bucket=1
    )
    snapshot = DemandSnapshot(trips, f"{tmp_path}/demand")
    files_before = list_data_files(tmp_path)
    opened.clear()
    snapshot.merge(moves(spark, (1, "1", "2024-01-02")))

    accessed_dirs = {
        *opened,
        *(str(path.parent) for path in files_before ^ list_data_files(tmp_path)),
    }
    persistent_dirs = (
        path for path in accessed_dirs if not re.search("/_|index/0/recent", path)
    )
    bucket, *date_partitions = sorted(
        {path.rpartition("/")[2] for path in persistent_dirs}
    )
    assert not [path for path in opened if "trips/table" in path]
    assert bucket.startswith("bucket=") and date_partitions == [
        f"request_date=2024-01-0{n}" for n in (1, 2)
    ]
    assert all(
        path.is_relative_to(tmp_path / "demand")
        for path in files_before - list_data_files(tmp_path)
    )


def test_report_run_resumes_after_failure_and_reflects_input_changes(
    spark, tmp_path, monkeypatch
):
    def run_report() -> list:
        overview_df = loading.warehouse_report_run(
            spark, str(tmp_path), str(output_dir)
        )
        return values(overview_df, "requests", "revenue", "shortage_hours")

    output_dir = tmp_path / "out"
    for spec in WAREHOUSE_TABLES:
        deliver(tmp_path, spec.name)
    deliver(tmp_path, "zones", {"zone_id": "A"})
    deliver(tmp_path, "trips", {"fare_amount": 5}, {"request_time": at("2023-06-01")})
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(reporting, "daily_overview", stop)
        run_report()
    completed_files = list_data_files(output_dir)
    assert run_report() == [(1, 0, 1), (1, 5, 1)] and completed_files < list_data_files(
        output_dir
    )

    # A primary key conflict with trip 2 quarantines both rows, which empties its month partition.
    deliver(tmp_path, "trips", {"trip_id": "2"})
    assert run_report() == [(1, 5, 1)]
    assert not (output_dir / "warehouse/trips/outcome=accepted/month=2023_06").exists()
    assert spark.read.parquet(f"{output_dir}/snapshots/mv_hourly_demand").count() == 1
    assert (
        spark.read.csv(f"{output_dir}/exports/hourly_zone_demand", header=True).count()
        == 1
    )


def test_enriched_trips_are_stored_with_all_columns(spark, awkward_dir, tmp_path):
    result_df = loading.enrich_trips(spark, awkward_dir, str(tmp_path))
    stored_df = spark.read.parquet(f"{tmp_path}/enriched_trips")
    assert set(stored_df.columns) == {*TRIPS.columns, *result_df.columns}
    assert (
        load_table(spark, awkward_dir, "trips")
        .exceptAll(stored_df.select(TRIPS.columns))
        .isEmpty()
    )


def test_map_layer_includes_polygon_and_gap_for_every_zone(spark, data_dir, tmp_path):
    report_df = shortages.peak_gap_by_zone(spark, data_dir, str(tmp_path))
    file_contents = [
        path.read_text() for path in tmp_path.glob("peak_gap_layer/*.json")
    ]
    (layer,) = map(json.loads, filter(None, file_contents))
    features = {
        feature["properties"]["zone_id"]: feature for feature in layer["features"]
    }
    gaps = [
        (zone, feature["properties"]["gap"])
        for zone, feature in sorted(features.items())
    ]
    assert gaps == values(report_df, "zone_id", "gap")
    complete_geom_df = load_table(spark, data_dir, "zones").filter("geom LIKE '%}'")
    for zone, polygon in values(complete_geom_df, "zone_id", "geom"):
        assert features[zone]["geometry"] == json.loads(polygon)
