"""Tests for the CLI, shared folder resolution and the jobs' Spark query plans."""

from datetime import datetime, timedelta, timezone
from types import SimpleNamespace

import pytest

from ridegauge import cli, runtime
from ridegauge.plans import demand, fleet, geography, shortages, sql
from ridegauge.sources.extracts import load_table
from ridegauge.warehouse import ingest
from tests.builders import AS_OF, list_data_files, deliver, values


def get_formatted_plan(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def test_cli_lists_every_job_with_description(capsys):
    cli.main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert (
        descriptions.keys() == cli.find_jobs().keys() >= sql.get_sql_statements().keys()
    )


def test_cli_runs_job_and_saves_result(spark, data_dir, tmp_path):
    cli.main(
        [
            "run",
            "top_pickup_zones",
            "--data-dir",
            data_dir,
            "--as-of",
            "2024-03-04",
            "--save",
            f"{tmp_path}/top",
        ]
    )
    assert values(spark.read.parquet(f"{tmp_path}/top")) == values(
        demand.top_pickup_zones(spark, data_dir, AS_OF)
    )


def test_cli_rejects_unsupported_job_option(capsys):
    with pytest.raises(SystemExit):
        cli.main(["run", "city_kpis", "--data-dir", "in", "--output-dir", "out"])
    assert "unrecognized arguments: --output-dir" in capsys.readouterr().err


def test_each_run_gets_unique_output_folder_under_shared_folder(spark):
    folders = {runtime.resolve_output_folder(spark) for _ in range(2)}
    assert len(folders) == 2
    assert all(
        folder.startswith(spark.conf.get("spark.checkpoint.dir")) for folder in folders
    )


def test_cluster_does_not_fall_back_to_local_folder():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_scans_use_predicate_pushdown_and_column_pruning(spark, data_dir):
    plan = get_formatted_plan(shortages.worst_shortages(spark, data_dir))
    assert (
        "ReadSchema: struct<request_time:timestamp,city:string,zone_id:string>" in plan
    )
    assert "EqualTo(current_status,online)" in plan and "TakeOrderedAndProject" in plan
    assert "GreaterThanOrEqual(request_time," in get_formatted_plan(
        demand.top_demand_zones(spark, data_dir)
    )


@pytest.mark.parametrize(
    "job", [fleet.driver_shifts, fleet.driver_idle_time, demand.hourly_demand_zone]
)
def test_job_uses_single_shuffle(spark, data_dir, job):
    assert get_formatted_plan(job(spark, data_dir)).count(") Exchange") == 1


def test_cli_prints_ranking_in_sorted_order(spark, data_dir, capsys):
    cli.main(["run", "surge_summary", "--data-dir", data_dir])
    _, *rows = (
        line.split("|") for line in capsys.readouterr().out.splitlines() if "|" in line
    )
    multipliers = [float(fields[4]) for fields in rows]
    assert multipliers == sorted(multipliers, reverse=True)
    assert multipliers[0] == max(
        values(load_table(spark, data_dir, "surge_events"), "multiplier")
    )


@pytest.mark.parametrize(
    ("command", "column", "wanted"),
    [
        ("demand_by_unit --unit zone_id --width 15min", "demand", [1, 2]),
        ("forecast_rolling --target revenue --horizon 2", "yhat", [33, 33]),
        ("iqr_filter --column distance_km --multiplier 0", "distance_km", [2]),
    ],
)
def test_cli_passes_options_to_operators(spark, tmp_path, command, column, wanted):
    trips = [
        {
            "request_time": AS_OF + timedelta(minutes=7 * n),
            "distance_km": n,
            "fare_amount": 11,
        }
        for n in (1, 2, 3)
    ]
    deliver(tmp_path, "trips", *trips)
    cli.main(
        [
            "run",
            *command.split(),
            "--data-dir",
            str(tmp_path),
            "--save",
            f"{tmp_path}/out",
        ]
    )
    assert values(spark.read.parquet(f"{tmp_path}/out"), column) == wanted


def test_trailing_windows_default_to_current_time(spark, tmp_path):
    now = datetime.now(timezone.utc)
    deliver(
        tmp_path,
        "trips",
        *({"request_time": now - timedelta(days)} for days in (1, 8, 31)),
    )
    deliver(tmp_path, "zones", {"zone_id": "A"})
    assert values(demand.top_pickup_zones(spark, str(tmp_path)), "pickups") == [1]
    assert values(demand.top_demand_zones(spark, str(tmp_path)), "total_requests") == [
        2
    ]


def test_trailing_windows_prune_earlier_month_partitions(spark, data_dir, tmp_path):
    extracts = {name: load_table(spark, data_dir, name) for name in ("zones", "trips")}
    ingest.ingest(spark, extracts, str(tmp_path))
    for path in (
        january_files := list_data_files(
            tmp_path / "trips/outcome=accepted/month=2024_01"
        )
    ):
        path.write_text("damaged on purpose, so that opening it would fail")
    for job in (demand.top_demand_zones, demand.top_pickup_zones):
        report = job(spark, str(tmp_path), AS_OF)
        filters = [
            line
            for line in get_formatted_plan(report).splitlines()
            if "PartitionFilters" in line
        ]
        assert january_files and values(report) and ">= 2024_02" in "".join(filters)


def test_assign_hex_cells_scans_each_table_once_without_shuffle(spark, data_dir):
    plan = get_formatted_plan(geography.assign_hex_cells(spark, data_dir))
    assert plan.count(") Scan") == 2 and "Exchange" not in plan
