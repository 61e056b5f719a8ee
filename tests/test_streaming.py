"""Streaming tests that restart each job between inputs and inject a failure after a batch write."""

import itertools
import re
from dataclasses import replace
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ridegauge.plans import sql, streams
from ridegauge.runtime import WRITES_PER_PARTITION
from ridegauge.sources.csv_files import write_csv
from ridegauge.sources.extracts import load_table
from ridegauge.sources.versioned import VersionedTable
from ridegauge.streaming import jobs
from ridegauge.streaming.feeds import read_feed
from ridegauge.warehouse.ingest import ingest
from tests.builders import (
    make_arrow_table,
    at,
    list_data_files,
    deliver,
    stop,
    table,
    values,
)


def low_partition_session(spark):
    """Create a session with two shuffle partitions, as eight state stores start much slower."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 2)
    return session


class StreamHarness:
    """Test harness that runs a streaming job with one landing folder per input feed."""

    def __init__(self, spark, folder, job_factory, *names):
        self.folder = folder
        self.numbers = itertools.count()
        session = low_partition_session(spark)
        for name in names:
            (folder / name).mkdir()
        self.job = job_factory(
            *(read_feed(session, f"{folder}/{name}", name) for name in names),
            f"{folder}/table",
        )

    def deliver(self, name, *rows):
        pq.write_table(
            make_arrow_table(name, *rows),
            self.folder / name / f"{next(self.numbers)}.parquet",
        )

    def catch_up(self, *columns):
        return values(self.job.catch_up(f"{self.folder}/progress"), *columns)

    def die_after_writing(self):
        def write_then_fail(batch):
            self.job.write_batch(batch)
            raise RuntimeError("stopped for the test")

        with pytest.raises(StreamingQueryException, match="stopped for the test"):
            replace(self.job, write_batch=write_then_fail).catch_up(
                f"{self.folder}/progress"
            )


def test_trip_ingest_drops_late_arriving_duplicates(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, jobs.trip_ingest, "trips")
    assert harness.catch_up() == []
    old_trip = {"trip_id": "old"}
    new_trip = {"trip_id": "new", "request_time": at("2025-06-01")}
    harness.deliver("trips", old_trip, old_trip, new_trip)
    assert harness.catch_up("trip_id") == ["new", "old"]
    harness.deliver(
        "trips", old_trip, {"trip_id": "late", "request_time": at("2020-01-01")}
    )
    harness.die_after_writing()
    assert harness.catch_up("trip_id", "month") == [
        ("late", "2020_01"),
        ("new", "2025_06"),
        ("old", "2024_01"),
    ]


def test_late_trips_are_aggregated_by_event_time(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, jobs.hourly_demand, "trips")
    harness.deliver(
        "trips",
        {"zone_id": None, "surge_multiplier": 1},
        {},
        {"request_time": at("2025-06-01")},
    )
    harness.catch_up()
    harness.deliver(
        "trips", {"zone_id": None, "surge_multiplier": 2}, {"zone_id": None}
    )
    harness.die_after_writing()
    assert harness.catch_up("hour", "zone_id", "requests", "avg_surge") == [
        (at("00:00"), None, 3, 1.5),
        (at("00:00"), "A", 1, None),
        (at("2025-06-01"), "A", 1, None),
    ]


def test_late_driver_report_retracts_shortage_alert(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, jobs.shortage_alerts, "trips", "drivers")
    harness.deliver("trips", {}, {}, {})
    assert harness.catch_up() == []
    harness.deliver("drivers", {"driver_id": "d"})
    harness.die_after_writing()
    harness.deliver("drivers", {"driver_id": "d", "driver_status_ts": at("00:30")})
    assert harness.catch_up("demand", "supply", "gap", "ratio") == [(3, 1, 2, 3)]
    harness.deliver("drivers", {"driver_id": "e"})
    assert harness.catch_up() == []


def test_alerts_handle_restarts_and_compaction_without_state_store(
    spark, tmp_path, monkeypatch
):
    def change_then_fail(*args, **kwargs):
        stop(original_change(*args, **kwargs))

    harness = StreamHarness(spark, tmp_path, jobs.shortage_alerts, "trips", "drivers")
    harness.job.rows.sparkSession.conf.set(WRITES_PER_PARTITION.setting, 1)
    original_change = VersionedTable.change
    drivers = [{"driver_id": driver_id} for driver_id in "abcd"]
    harness.deliver("trips", {}, {})
    harness.deliver("drivers", *drivers[:1])
    assert harness.catch_up("demand", "supply") == [(2, 1)]
    harness.deliver("trips", {}, {})
    harness.die_after_writing()
    assert spark.read.parquet(f"{tmp_path}/table_tallies").count() == 2
    harness.deliver("trips", {})
    assert harness.catch_up("demand", "supply") == [(5, 1)]

    harness.deliver("drivers", *drivers)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        patch.setattr(VersionedTable, "change", change_then_fail)
        harness.catch_up()
    assert harness.catch_up() == []
    harness.deliver("trips", {}, {})
    assert harness.catch_up("demand", "supply") == [(7, 4)]
    assert not (tmp_path / "progress/state").exists()


def test_out_of_order_report_does_not_overwrite_latest_driver_status(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, jobs.driver_status, "drivers")
    harness.deliver(
        "drivers",
        {"driver_status_ts": at("10:00"), "current_status": None},
        {"lat": 1},
        {},
    )
    harness.catch_up()
    harness.deliver(
        "drivers",
        {"lat": 5},
        {"driver_status_ts": at("09:00"), "current_status": "on_trip"},
    )
    harness.die_after_writing()
    assert harness.catch_up("driver_id", "current_status", "lat") == [
        ("1", None, None),
        ("2", "on_trip", None),
        ("3", "online", None),
    ]


def test_cancellations_match_exactly_once_regardless_of_arrival_order(spark, tmp_path):
    harness = StreamHarness(
        spark, tmp_path, jobs.cancellation_match, "trips", "cancellations"
    )
    early_cancellation = {"trip_id": "a", "cancel_time": at("00:00:01.500")}
    late_cancellation = {"trip_id": "b"}
    harness.deliver("trips", {"trip_id": "b"}, {"trip_id": "ridden"})
    harness.deliver("cancellations", early_cancellation, {"trip_id": "unknown"})
    assert harness.catch_up() == []
    harness.deliver("trips", {"trip_id": "a"}, {"trip_id": "a"})
    harness.deliver("cancellations", late_cancellation)
    harness.die_after_writing()
    harness.deliver("cancellations", early_cancellation, late_cancellation)
    assert harness.catch_up("trip_id", "seconds_to_cancel") == [("a", 1.5), ("b", 0)]


@pytest.mark.parametrize("first_files", [1, 2, 3])
def test_new_extract_files_are_processed_exactly_once(spark, tmp_path, first_files):
    session = low_partition_session(spark)
    for file_indices in (range(first_files), range(first_files, 4)):
        for file_index in file_indices:
            deliver(tmp_path, "trips", {})
        totals = streams.stream_hourly_demand(session, str(tmp_path), f"{tmp_path}/out")
        assert values(totals, "requests") == [file_index + 1]


def test_streams_from_csv_extracts_and_warehouses(spark, tmp_path):
    trips = table(
        spark, "trips", {"zone_id": None}, {"zone_id": None, "rider_id": None}
    )
    write_csv(trips, f"{tmp_path}/text/trips.csv")
    ingest(
        spark, {"zones": table(spark, "zones"), "trips": trips}, f"{tmp_path}/warehouse"
    )
    for source, expected in {"text": ["1", "2"], "warehouse": ["1"]}.items():
        ingested = streams.stream_trip_ingest(spark, f"{tmp_path}/{source}")
        assert values(ingested, "trip_id") == expected


@pytest.mark.parametrize(
    ("job", "feeds"),
    [
        (jobs.trip_ingest, ["trips"]),
        (jobs.hourly_demand, ["trips"]),
        (jobs.shortage_alerts, ["trips", "drivers"]),
        (jobs.cancellation_match, ["trips", "cancellations"]),
    ],
)
def test_single_row_batch_does_not_list_or_rewrite_other_partitions(
    spark, tmp_path, opened, job, feeds
):
    harness = StreamHarness(spark, tmp_path, job, *feeds)
    next_day = at("2024-01-02")
    history = {
        "trips": [{}, {}, {"request_time": next_day}],
        "drivers": [{}, {"driver_status_ts": next_day}],
        "cancellations": [{}, {}, {}, {}],
    }
    for name in feeds:
        harness.deliver(name, *history[name])
    harness.catch_up()
    files_before = list_data_files(tmp_path / "table")
    opened.clear()

    harness.deliver("trips", {"trip_id": "4", "request_time": next_day})
    harness.job.start(f"{tmp_path}/progress", availableNow=True).awaitTermination()
    changed_files = files_before ^ list_data_files(tmp_path / "table")
    listed_paths = [path for path in opened if path.startswith(f"{tmp_path}/table")]
    assert changed_files and all(
        "request_date=2024-01-02" in str(path)
        for path in [*changed_files, *listed_paths]
    )
    assert not re.search(
        "Arrow|Pandas|Python", harness.job.rows._jdf.logicalPlan().toString()
    )


def test_writes_only_updated_drivers_until_bucket_is_compacted(spark, tmp_path):
    harness = StreamHarness(
        spark, tmp_path, partial(jobs.driver_status, buckets=1), "drivers"
    )
    harness.job.rows.sparkSession.conf.set(WRITES_PER_PARTITION.setting, 2)
    for driver_count, time, expected_row_count in [
        (5, "01:00", 5),
        (1, "02:00", 6),
        (1, "03:00", 5),
    ]:
        harness.deliver("drivers", *[{"driver_status_ts": at(time)}] * driver_count)
        assert harness.catch_up("driver_status_ts") == [at("01:00")] * 4 + [at(time)]
        assert spark.read.parquet(f"{tmp_path}/table").count() == expected_row_count
