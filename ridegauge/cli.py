"""Command-line interface for listing and running jobs."""

import argparse
import dataclasses
import importlib
import inspect
import json
import pkgutil
from collections.abc import Callable, Iterator, Sequence
from datetime import datetime, timedelta

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegauge import plans
from ridegauge.forecasting import smoothing, tuning
from ridegauge.runtime import build_session

# Sort columns for displaying each report ("-" prefix for descending). Saved output is not sorted.
DISPLAY_ORDER = {
    "audited_load": "-share",
    "cancellation_correlates": "-odds_ratio",
    "cancellation_rate": "-cancel_rate_pct,-total_requests",
    "city_kpis": "request_date,city",
    "city_utilization": "-avg_utilization_pct",
    "demand_factor_effects": "city,factor",
    "demand_time_series": "hour",
    "driver_retention": "week_start",
    "drivers_by_period": "period,period_start",
    "fare_analysis": "-avg_fare",
    "forecast_bands": "zone_id,model,hour",
    "gap_weekly_profile": "gap_rank,city",
    "holiday_demand": "request_date,city",
    "hotspot_significance": "-gi_zscore",
    "hotspots": "demand_rank,city,kind",
    "hourly_requests": "hour,-requests",
    "peak_hour_totals": "weekday,-total_requests",
    "peak_hours_ranked": "weekday,demand_rank,city",
    "revenue_by_payment": "-total_revenue",
    "surge_cancellation_impact": "-surge_multiplier,-cancel_rate_pct",
    "surge_summary": "-peak_multiplier",
    "top_demand_zones": "demand_rank,-total_requests",
    "trip_distributions": "measure,bin_start",
    "tune_forecast_models": "zone_id,model,-is_best",
    "underserved_zones": "-is_underserved,-unserved_share",
    "warehouse_report_run": "request_date,city",
    "weather_demand": "hour,city",
}

# Job parameter types supported as CLI options, mapped to their string parsers.
_TYPE_PARSERS = {
    str: str,
    int: int,
    float: float,
    datetime: datetime.fromisoformat,
    timedelta: lambda text: pd.Timedelta(text).to_pytimedelta(),
    tuple[str, ...]: lambda text: tuple(text.split(",")),
    smoothing.Mode: lambda text: None if text == "none" else text,
    tuning.ParamGrid: json.loads,
}


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in :mod:`ridegauge.plans`, keyed by name."""
    module_names = [
        info.name for info in pkgutil.iter_modules(plans.__path__) if not info.ispkg
    ]
    modules = [
        importlib.import_module(f"{plans.__name__}.{name}") for name in module_names
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def sort_by_columns(df: DataFrame, order_by: str) -> DataFrame:
    """Sort by comma-separated column names. A ``-`` prefix sorts that column descending."""
    names = order_by.split(",")
    return df.orderBy(
        [F.desc(name[1:]) if name[0] == "-" else F.asc(name) for name in names]
    )


def _get_job_summary(job: Callable) -> str:
    return inspect.getdoc(job).splitlines()[0]


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def _add_option(
    parser: argparse.ArgumentParser, name: str, param_type: object, default: object
) -> None:
    flag = f"--{name.replace('_', '-')}"
    if param_type is bool:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default
        )
    elif type_parsers := [
        parse
        for type_, parse in _TYPE_PARSERS.items()
        if param_type in (type_, type_ | None)
    ]:
        parser.add_argument(
            flag, type=type_parsers[0], default=default, help=f"({default})"
        )


def _add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    """Add an option for each job-specific parameter, expanding dataclasses into their fields."""
    for parameter in _get_job_parameters(job):
        if dataclasses.is_dataclass(defaults := parameter.default):
            for field in dataclasses.fields(defaults):
                _add_option(
                    parser, field.name, field.type, getattr(defaults, field.name)
                )
        else:
            _add_option(parser, parameter.name, parameter.annotation, parameter.default)


def _build_job_arguments(
    job: Callable, parsed_args: dict
) -> Iterator[tuple[str, object]]:
    for parameter in _get_job_parameters(job):
        if dataclasses.is_dataclass(defaults := parameter.default):
            overrides = {
                field.name: parsed_args[field.name]
                for field in dataclasses.fields(defaults)
            }
            yield parameter.name, dataclasses.replace(defaults, **overrides)
        elif parameter.name in parsed_args:
            yield parameter.name, parsed_args[parameter.name]


def _add_commands(parser: argparse.ArgumentParser, jobs: dict[str, Callable]) -> None:
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="describe all jobs")
    run_parser = subparsers.add_parser("run", help="run one job")
    job_subparsers = run_parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in sorted(jobs.items()):
        job_parser = job_subparsers.add_parser(name, description=_get_job_summary(job))
        job_parser.add_argument(
            "--data-dir", required=True, help="folder of the input tables"
        )
        job_parser.add_argument(
            "--save", help="new folder for the result as Parquet, if not shown"
        )
        job_parser.add_argument(
            "--order-by", default=DISPLAY_ORDER.get(name), help="of rows shown"
        )
        job_parser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        _add_job_options(job_parser, job)


def dispatch(
    parser: argparse.ArgumentParser,
    jobs: dict[str, Callable[..., DataFrame]],
    argv: Sequence[str] | None = None,
    truncate: bool | int = False,
) -> None:
    """Parse ``argv``, then list the jobs or run one. ``truncate`` is passed to ``show()``."""
    _add_commands(parser, jobs)
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in sorted(jobs.items()):
            print(f"{name:28}{_get_job_summary(job)}")
        return

    job = jobs[args.job]
    job_kwargs = dict(_build_job_arguments(job, vars(args)))
    result_df = job(build_session(args.master), args.data_dir, **job_kwargs)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        (
            sort_by_columns(result_df, args.order_by) if args.order_by else result_df
        ).show(truncate=truncate)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        "ridegauge", description="Ride-hailing analytics on Spark."
    )
    dispatch(parser, find_jobs(), argv)
