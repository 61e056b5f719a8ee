"""Tests for incrementally loaded tables: driver sets and serial IDs."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from ridegauge.operators.numbering import with_sequential_ids
from ridegauge.operators.supply import hourly_supply
from ridegauge.plans import loading, storage
from ridegauge.runtime import WRITES_PER_PARTITION, clone_session
from ridegauge.sources.extracts import load_table
from ridegauge.sources.schemas import SURGE_EVENTS, WEATHER
from ridegauge.sources.tables import StoredTable
from ridegauge.warehouse.deliveries import AppendOnlyTable
from ridegauge.warehouse.supply_sets import SupplySnapshot
from tests.builders import Stopped, at, list_data_files, deliver, stop, table, values


def report(driver_id: str, timestamp: str, status: str | None = "online") -> dict:
    return {
        "driver_id": driver_id,
        "driver_status_ts": at(timestamp),
        "current_status": status,
    }


def surges(spark, count: int):
    return table(spark, "surge_events", *[{}] * count).drop("surge_id", "multiplier")


def test_supply_snapshot_matches_full_rebuild_after_each_batch(
    spark, data_dir, tmp_path
):
    session = clone_session(spark)
    session.conf.set(WRITES_PER_PARTITION.setting, 2)
    busy_hour_df = table(
        session, "drivers", *(report(f"d{number}", "10:00") for number in range(200))
    )
    sample_df = load_table(session, data_dir, "drivers").filter(
        "driver_status_ts < '2024-01-04'"
    )
    reports_df = sample_df.unionByName(busy_hour_df).withColumn(
        "turn", F.pmod(F.hash("*"), F.lit(4))
    )
    for batch_id in range(4):
        snapshot = SupplySnapshot(session, str(tmp_path))
        snapshot.merge(reports_df.filter(f"turn = {batch_id}"))
        assert values(snapshot.read()) == values(
            hourly_supply(reports_df.filter(f"turn <= {batch_id}"))
        )
    assert {
        len(list_data_files(day_dir))
        for day_dir in tmp_path.glob("driver_sets/month=*/*")
    } <= {1, 2}
    driver_numbers = values(spark.read.parquet(f"{tmp_path}/driver_numbers"), "number")
    assert driver_numbers == list(range(len(driver_numbers)))


def test_late_report_updates_only_its_partition_without_rereading_history(
    spark, tmp_path, opened
):
    def run_refresh() -> list:
        supply_df = storage.refresh_hourly_supply(spark, str(tmp_path), str(output_dir))
        return values(supply_df, "hour", "active_drivers", "available_drivers")

    output_dir = tmp_path / "out"
    march_date = "2024-03-01"
    deliver(
        tmp_path,
        "drivers",
        report("a", "10:05", "on_trip"),
        report("b", march_date, None),
    )
    assert run_refresh() == [(at("10:00"), 1, 0), (at(march_date), 0, 0)]
    (tmp_path / "drivers.parquet/0.parquet").write_text(
        "damaged on purpose, so reading it fails"
    )
    deliver(tmp_path, "drivers", report("a", "10:55"))
    files_before = list_data_files(output_dir)
    opened.clear()
    assert run_refresh() == [(at("10:00"), 1, 1), (at(march_date), 0, 0)]
    changed_partitions = {
        path.parent.name for path in files_before ^ list_data_files(output_dir)
    }
    read_partitions = {
        path.rpartition("/")[2] for path in opened if "driver_sets" in path
    }
    assert changed_partitions == read_partitions == {"request_date=2024-01-01"}


@pytest.mark.parametrize("step", ["overwrite_partitions", "append"])
def test_interrupted_merge_can_be_retried_after_later_batch(
    spark, tmp_path, monkeypatch, step
):
    first_df, interrupted_df, later_df = (
        table(spark, "drivers", *reports)
        for reports in (
            [report("a", "10:00"), report("b", "11:00")],
            [report("b", "10:30"), report("a", "12:00", "offline")],
            [report("c", "10:10", "on_trip")],
        )
    )
    snapshot = SupplySnapshot(spark, str(tmp_path))
    snapshot.merge(first_df)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(StoredTable, step, stop)
        snapshot.merge(interrupted_df)
    snapshot.merge(later_df)
    snapshot.merge(interrupted_df)
    files_after_retry = list_data_files(tmp_path)
    snapshot.merge(interrupted_df)
    assert values(snapshot.read()) == values(
        hourly_supply(first_df.union(interrupted_df).union(later_df))
    )
    assert list_data_files(tmp_path) == files_after_retry


def test_period_counts_and_retention_use_driver_sets_without_rereading_history(
    spark, tmp_path
):
    def make_reports(
        day: str, driver_numbers: range, status: str = "online"
    ) -> list[dict]:
        return [
            report(f"d{number}", f"2024-01-{day}", status) for number in driver_numbers
        ]

    def run_job(job) -> list:
        return values(job(spark, str(tmp_path), f"{tmp_path}/out").drop("city"))

    first_week = *make_reports("01", range(100)), *make_reports(
        "07", range(50, 130), "on_trip"
    )
    deliver(tmp_path, "drivers", *first_week, *make_reports("15", range(10)))
    assert [
        (period, start.day, *counts)
        for period, start, *counts in run_job(storage.drivers_by_period)
    ] == [
        ("day", 1, 100, 100),
        ("day", 7, 80, 0),
        ("day", 15, 10, 10),
        ("month", 1, 130, 100),
        ("week", 1, 130, 100),
        ("week", 15, 10, 10),
    ]
    (tmp_path / "drivers.parquet/0.parquet").write_text(
        "damaged on purpose, so reading it fails"
    )
    deliver(
        tmp_path,
        "drivers",
        *make_reports("08", range(117, 140)),
        *make_reports("29", range(1), "offline"),
    )
    assert [
        (week.day, *metrics) for week, *metrics in run_job(storage.driver_retention)
    ] == [
        (1, 130, 0, 0, 130, 0, None),
        (8, 23, 13, 0, 10, 117, 0.1),
        (15, 10, 0, 10, 0, 23, 0),
        (29, 0, 0, 0, 0, 0, None),
    ]


@pytest.mark.parametrize("session", ["spark", "cramped_spark"])
def test_sequential_ids_are_contiguous_with_empty_partitions(request, session):
    df = (
        request.getfixturevalue(session)
        .range(0, 700, 1, 7)
        .filter("id > 250 AND id % 3 = 0")
    )
    assert values(with_sequential_ids(df, "number", 5), "number") == list(range(5, 155))


def test_ids_continue_across_runs_and_reruns_are_idempotent(spark, tmp_path):
    def run_append() -> list:
        stored_df = loading.append_deliveries(spark, str(tmp_path), str(output_dir))
        return values(stored_df, "delivery", "serial_id")

    output_dir = tmp_path / "out"
    landing_dir = f"{tmp_path}/deliveries/surge_events"
    assert run_append() == []
    surges(spark, 0).write.parquet(f"{landing_dir}/1")
    surges(spark, 2).write.parquet(f"{landing_dir}/2")
    assert run_append() == [(2, 1), (2, 2)]
    files_before = list_data_files(output_dir)
    for delivery_id in (10, 9):
        surges(spark, 1).write.parquet(f"{landing_dir}/{delivery_id}")
    assert run_append() == run_append() == [(2, 1), (2, 2), (9, 3), (10, 4)]
    assert files_before < list_data_files(output_dir)


def test_interrupted_append_is_not_visible_and_its_ids_are_not_reused(
    spark, tmp_path, monkeypatch
):
    def fail_before_success_marker(writer, path, **options):
        original_write(writer, path, **options)
        (tmp_path / "delivery=1/_SUCCESS").unlink()
        stop()

    def fail_after_write(writer, path, **options):
        original_write(writer, path, **options)
        stop()

    surge_table = AppendOnlyTable(spark, str(tmp_path), SURGE_EVENTS)
    original_write = DataFrameWriter.parquet
    for delivery_id, failing_write in {
        1: fail_before_success_marker,
        2: fail_after_write,
    }.items():
        with monkeypatch.context() as patch, pytest.raises(Stopped):
            patch.setattr(DataFrameWriter, "parquet", failing_write)
            surge_table.append(surges(spark, 2), delivery_id)
    assert surge_table.read().isEmpty()
    for delivery_id in (1, 2, 1):
        surge_table.append(surges(spark, 2), delivery_id)
    assert values(surge_table.read(), "surge_id", "delivery") == [
        (3, 2),
        (4, 2),
        (5, 1),
        (6, 1),
    ]


def test_source_ids_are_preserved_and_generated_ids_continue_from_max(spark, tmp_path):
    surge_table = AppendOnlyTable(spark, str(tmp_path), SURGE_EVENTS)
    surge_table.append(table(spark, "surge_events", {"surge_id": 70}), 1)
    surge_table.append(surges(spark, 1), 2)
    assert values(surge_table.read(), "surge_id", "multiplier") == [
        (70, 1.5),
        (71, 1.0),
    ]
    with pytest.raises(ValueError, match="no serial id"):
        AppendOnlyTable(spark, str(tmp_path), WEATHER)
