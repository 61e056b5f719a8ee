"""Builders for small test tables. All IDs, names and locations are synthetic."""

from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ridegauge.sources.schemas import TABLES

START = datetime(2024, 1, 1, tzinfo=timezone.utc)

# End of the sample extracts. Trailing windows in the SQL queries are relative to this timestamp.
AS_OF = datetime(2024, 3, 4, tzinfo=timezone.utc)

_TRIP_DEFAULTS = {
    "request_time": START,
    "recorded_at": START,
    "rider_id": "r",
    "status": "completed",
}
_LOCATION_DEFAULTS = {"city": "Alby", "zone_id": "A"}
_TABLE_DEFAULTS = {
    "trips": _TRIP_DEFAULTS | _LOCATION_DEFAULTS,
    "trip_updates": _TRIP_DEFAULTS | _LOCATION_DEFAULTS,
    "drivers": {"driver_status_ts": START, "current_status": "online"}
    | _LOCATION_DEFAULTS,
    "cancellations": {"cancel_time": START, "cancelled_by": "rider"},
    "surge_events": {"start_time": START, "end_time": START, "multiplier": 1.5}
    | _LOCATION_DEFAULTS,
    "local_events": {"start_time": START, "end_time": START} | _LOCATION_DEFAULTS,
    "weather": {"city": "Alby", "time": START},
    "zones": {"name": "Old Town", "city": "Alby"},
    "trip_lines": {"file_name": "upload.csv"},
}


class Stopped(Exception):
    """Raised to simulate a killed job."""


def stop(*_, **__):
    raise Stopped


def at(text: str) -> datetime:
    """Parse a UTC timestamp. The date defaults to 2024-01-01 if only a time is given."""
    iso_string = text if "-" in text else f"{START.date()} {text}"
    return datetime.fromisoformat(iso_string).replace(tzinfo=timezone.utc)


def make_arrow_table(name: str, *rows: dict) -> pa.Table:
    """Build an Arrow table for ``TABLES[name]``, filling in defaults and sequential keys."""
    schema = to_arrow_schema(TABLES[name].schema)
    key_field = schema.field(0)
    key_type = int if pa.types.is_integer(key_field.type) else str
    defaults = _TABLE_DEFAULTS.get(name, {})
    filled_rows = [
        {key_field.name: key_type(i)} | defaults | row
        for i, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(filled_rows, schema)


def deliver(data_dir: Path, name: str, *rows: dict) -> None:
    """Append the rows to the named table's extract as a new Parquet file."""
    extract_dir = data_dir / f"{name}.parquet"
    extract_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(name, *rows),
        extract_dir / f"{len(list(extract_dir.iterdir()))}.parquet",
    )


def list_data_files(directory: Path) -> set[Path]:
    return set(directory.rglob("part-*.parquet"))


def table(spark: SparkSession, name: str, *rows: dict) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, *rows))


def make_df(spark: SparkSession, ddl: str, rows: list[tuple]) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def make_series_df(spark: SparkSession, **demand) -> DataFrame:
    """Build one hourly demand series per keyword argument, each starting on 2024-01-01."""
    rows = [
        (zone, START + timedelta(hours=offset), None if value is None else float(value))
        for zone, history in demand.items()
        for offset, value in enumerate(history)
    ]
    return make_df(spark, "zone_id string, hour timestamp, demand double", rows)


def records(rows: DataFrame) -> list[dict]:
    return rows.toArrow().to_pylist()


def values(rows: DataFrame, *columns) -> list:
    """Collect rows as tuples, or as scalars for a single column, sorted with nulls first."""
    selected_df = rows.select(*columns) if columns else rows
    collected = [tuple(record.values()) for record in records(selected_df)]
    collected.sort(key=lambda row: [() if value is None else (value,) for value in row])
    return [row[0] for row in collected] if len(selected_df.columns) == 1 else collected
