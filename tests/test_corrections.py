"""Tests for the I/O cost and correctness of incrementally merging trip corrections."""

import os

import pytest
from pyspark.sql import functions as F

from ridegauge.operators.demand import hourly_demand_cell
from ridegauge.plans import storage
from ridegauge.runtime import WRITES_PER_PARTITION, clone_session
from ridegauge.sources import files, tables
from ridegauge.sources.versioned import VersionedTable
from ridegauge.warehouse import trip_index
from ridegauge.warehouse.corrections import CurrentTrips
from ridegauge.warehouse.demand_tallies import DemandSnapshot
from tests.builders import Stopped, at, list_data_files, deliver, stop, table, values


def open_snapshot(original_trips_df, base_dir) -> DemandSnapshot:
    required_cols = DemandSnapshot.TRIP_COLUMNS
    trips = CurrentTrips(
        original_trips_df.select(*required_cols), f"{base_dir}/trips", required_cols
    )
    return DemandSnapshot(trips, f"{base_dir}/demand")


def generate_trips(spark, count: int):
    return spark.range(count).selectExpr(
        "id AS update_id",
        "md5(string(id)) AS trip_id",
        "timestamp_seconds(1704067200 + pmod(hash(id), 3 * 86400)) AS request_time",
        *("'Alby' AS city", "'A' AS zone_id", "string(id % 5) AS h3_pickup"),
        *(
            "'completed' AS status",
            "1D AS surge_multiplier",
            "id % 997 / 10D AS fare_amount",
        ),
        *("5D AS duration_min", "2D AS distance_km"),
    )


def get_io_bytes(spark) -> int:
    """Return the total bytes Hadoop has read and written on the local file system so far."""
    fs, _ = files.locate(spark, "file:///")
    return sum(
        stats.getBytesRead() + stats.getBytesWritten()
        for stats in fs.getAllStatistics()
    )


def test_merge_io_less_than_doubles_for_10x_larger_table(spark, tmp_path):
    def measure_merge_io(count: int) -> int:
        snapshot = open_snapshot(generate_trips(session, count), tmp_path / str(count))
        bytes_before = get_io_bytes(spark)
        snapshot.merge(
            generate_trips(session, 10).withColumn("status", F.lit("cancelled"))
        )
        merge_bytes = get_io_bytes(spark) - bytes_before
        assert values(snapshot.read().groupBy().sum("requests", "cancelled")) == [
            (count, 10)
        ]
        return merge_bytes

    session = clone_session(spark)
    # Vectored reads would bypass Hadoop's I/O statistics.
    session.conf.set("parquet.hadoop.vectored.io.enabled", False)
    small_table_io = measure_merge_io(60_000)
    large_table_io = measure_merge_io(600_000)
    assert 500_000 < small_table_io and large_table_io < 2 * small_table_io, (
        small_table_io,
        large_table_io,
    )


def test_new_trips_file_is_merged_without_rereading_earlier_files(spark, tmp_path):
    extracts_dir = tmp_path / "with space"
    output_dir = f"{tmp_path}/out"
    deliver(extracts_dir, "trips", {"trip_id": "old"})
    deliver(extracts_dir, "trip_updates")
    storage.refresh_hourly_demand(spark, str(extracts_dir), output_dir)

    first_file = extracts_dir / "trips.parquet/0.parquet"
    original_stat = first_file.stat()
    first_file.write_bytes(
        b"damaged on purpose, so that reading it would fail".ljust(
            original_stat.st_size
        )
    )
    os.utime(first_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    deliver(extracts_dir, "trips", {"trip_id": "old"}, {"trip_id": "new"})
    for _ in range(2):
        assert values(
            storage.refresh_hourly_demand(spark, str(extracts_dir), output_dir),
            "requests",
        ) == [2]


def test_correcting_extreme_value_leaves_no_rounding_error(spark, tmp_path):
    fares = [0.1, 1e300, -3e20, 0.2]
    snapshot = open_snapshot(
        table(spark, "trips", *({"fare_amount": x} for x in fares)), tmp_path
    )
    for trip_id, expected_mean in {"2": -1e20, "3": 0.15}.items():
        snapshot.merge(
            table(
                spark, "trip_updates", {"trip_id": trip_id, "fare_amount": float("inf")}
            )
        )
        assert values(snapshot.read(), "avg_fare") == [
            pytest.approx(expected_mean, rel=1e-15)
        ]


@pytest.mark.parametrize(
    "step", [(VersionedTable, "change"), (trip_index.TripIndex, "add")]
)
def test_next_merge_applies_interrupted_batch_exactly_once(
    spark, tmp_path, monkeypatch, step
):
    snapshot = open_snapshot(table(spark, "trips", {}, {}, {}), tmp_path)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(*step, stop)
        snapshot.merge(
            table(spark, "trip_updates", {"trip_id": "1", "request_time": at("05:00")})
        )
    snapshot.merge(
        table(spark, "trip_updates", {"trip_id": "2", "status": "cancelled"})
    )
    assert values(snapshot.read(), "requests", "cancelled") == [(1, 0), (2, 1)]
    assert values(snapshot.read()) == values(hourly_demand_cell(snapshot.trips.read()))


def test_index_is_rebuilt_only_after_25_percent_growth(spark, tmp_path, monkeypatch):
    def make_entries(count: int, version: int):
        return generate_trips(session, count).select(
            "trip_id", F.lit(version).alias("update_id")
        )

    def open_index() -> trip_index.TripIndex:
        return trip_index.TripIndex(
            make_entries(0, 0), str(tmp_path), trips_per_bucket=5000
        )

    def read_versions() -> list:
        return values(
            open_index().find(make_entries(30, 0).select("trip_id")), "update_id"
        )

    session = clone_session(spark)
    session.conf.set(WRITES_PER_PARTITION.setting, 1)
    open_index().rebuild(make_entries(4000, 0), 4000)
    base_files = list_data_files(tmp_path)
    for count, version in ((20, 1), (10, 3)):
        open_index().add(make_entries(count, version))
    assert (
        base_files < list_data_files(tmp_path)
        and len(list_data_files(tmp_path / "0/recent/bucket=0")) == 1
    )
    assert read_versions() == [0] * 10 + [1] * 10 + [3] * 10

    open_index().add(make_entries(8000, 2))
    monkeypatch.setattr(trip_index, "MAX_PUSHED_SLOTS", 2)
    assert len(list(tmp_path.glob("1/settled/bucket=*"))) == 3
    assert read_versions() == [2] * 20 + [3] * 10


def test_small_changes_do_not_rewrite_a_large_partition(spark, tmp_path, monkeypatch):
    session = clone_session(spark)
    session.conf.set(WRITES_PER_PARTITION.setting, 1)
    monkeypatch.setattr(tables, "_OPENING_BYTES", 1000)
    trips_df = generate_trips(session, 10_000).withColumn("bucket", F.lit(0))
    versioned_table = VersionedTable.for_rows(
        trips_df, str(tmp_path), ("trip_id",), "update_id", partition_by=("bucket",)
    )
    versioned_table.overwrite(trips_df)
    base_files = list_data_files(tmp_path)
    for count, keeps_base_files in ((10, True), (10, True), (3000, False)):
        versioned_table.change(trips_df.filter(F.col("update_id") < count))
        assert (base_files < list_data_files(tmp_path)) == keeps_base_files
    assert versioned_table.read().count() == 10_000
