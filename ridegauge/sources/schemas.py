"""The data model: every table's columns, key and constraints, declared once.

Readers take their schemas from here, and the quality checks and loaders their rules.
"""

from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
NUMBER = DoubleType()
INSTANT = TimestampType()

# The values that the coded columns may take.
TRIP_STATUSES = ("completed", "cancelled", "no_driver")
DRIVER_STATUSES = ("online", "offline", "on_trip")
CANCELLING_PARTIES = ("rider", "driver")


class GeneratedDefault(Enum):
    """Defaults that are worked out when a delivery is loaded."""

    SERIAL = auto()
    LOAD_TIME = auto()


@dataclass(frozen=True)
class Field:
    """A column. ``parent`` names the table whose key its values must be found in."""

    name: str
    type: DataType
    required: bool = False
    max_length: int | None = None
    allowed: tuple[str, ...] = ()
    parent: str | None = None
    default: float | GeneratedDefault | None = None


@dataclass(frozen=True)
class TableSpec:
    """A table. ``month_of`` names the timestamp by whose calendar month it is stored."""

    name: str
    key: tuple[str, ...]
    fields: tuple[Field, ...]
    month_of: str | None = None

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        """Every column is nullable here, because extracts arrive before any check."""
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    @property
    def foreign_key(self) -> Field | None:
        return next((field for field in self.fields if field.parent), None)


_ZONE_FIELD = Field("zone_id", TEXT, max_length=20, parent="zones")
_CITY_FIELD = Field("city", TEXT, required=True, max_length=50)
_OPTIONAL_CITY_FIELD = Field("city", TEXT, max_length=50)
_PERIOD_FIELDS = (
    Field("start_time", INSTANT, required=True),
    Field("end_time", INSTANT, required=True),
)

ZONES = TableSpec(
    "zones",
    key=("zone_id",),
    fields=(
        Field("zone_id", TEXT, required=True, max_length=20),
        Field("name", TEXT, required=True, max_length=100),
        _CITY_FIELD,
        Field("geom", TEXT),
        Field("centroid_lat", NUMBER),
        Field("centroid_lon", NUMBER),
        Field("area_km2", NUMBER),
    ),
)

# What is known about a ride request itself, in the order of the uploaded CSV files.
TRIP_RECORD_FIELDS = (
    Field("trip_id", TEXT, required=True, max_length=36),
    Field("request_time", INSTANT, required=True),
    Field("pickup_ts", INSTANT),
    Field("dropoff_ts", INSTANT),
    Field("pickup_lat", NUMBER),
    Field("pickup_lon", NUMBER),
    Field("dropoff_lat", NUMBER),
    Field("dropoff_lon", NUMBER),
    Field("rider_id", TEXT, required=True, max_length=64),
    Field("driver_id", TEXT, max_length=64),
    Field("distance_km", NUMBER),
    Field("duration_min", NUMBER),
    Field("fare_amount", NUMBER),
    Field("payment_type", TEXT, max_length=20),
    Field("surge_multiplier", NUMBER, default=1.0),
    Field("status", TEXT, required=True, max_length=20, allowed=TRIP_STATUSES),
    _OPTIONAL_CITY_FIELD,
    _ZONE_FIELD,
    Field("h3_pickup", TEXT, max_length=20),
    Field("h3_dropoff", TEXT, max_length=20),
)
TRIP_COLUMNS = tuple(field.name for field in TRIP_RECORD_FIELDS)

TRIPS = TableSpec(
    "trips",
    key=("trip_id",),
    fields=(
        *TRIP_RECORD_FIELDS,
        Field("recorded_at", INSTANT, default=GeneratedDefault.LOAD_TIME),
    ),
    month_of="request_time",
)

DRIVERS = TableSpec(
    "drivers",
    key=("driver_id", "driver_status_ts"),
    fields=(
        Field("driver_id", TEXT, required=True, max_length=64),
        Field("driver_status_ts", INSTANT, required=True),
        Field(
            "current_status",
            TEXT,
            required=True,
            max_length=20,
            allowed=DRIVER_STATUSES,
        ),
        _OPTIONAL_CITY_FIELD,
        _ZONE_FIELD,
        Field("lat", NUMBER),
        Field("lon", NUMBER),
        Field("shift_start", TEXT),
        Field("shift_end", TEXT),
    ),
    month_of="driver_status_ts",
)

CANCELLATIONS = TableSpec(
    "cancellations",
    key=("trip_id",),
    fields=(
        Field("trip_id", TEXT, required=True, max_length=36, parent="trips"),
        Field("cancel_time", INSTANT, required=True),
        Field(
            "cancelled_by",
            TEXT,
            required=True,
            max_length=20,
            allowed=CANCELLING_PARTIES,
        ),
        Field("cancel_reason", TEXT, max_length=100),
        Field("wait_time_sec", IntegerType()),
        Field("eta_at_request", IntegerType()),
    ),
)

SURGE_EVENTS = TableSpec(
    "surge_events",
    key=("surge_id",),
    fields=(
        Field("surge_id", LongType(), required=True, default=GeneratedDefault.SERIAL),
        _CITY_FIELD,
        _ZONE_FIELD,
        *_PERIOD_FIELDS,
        Field("multiplier", NUMBER, required=True, default=1.0),
    ),
)

WEATHER = TableSpec(
    "weather",
    key=("city", "time"),
    fields=(
        _CITY_FIELD,
        Field("time", INSTANT, required=True),
        Field("temp_c", NUMBER),
        Field("precip_mm", NUMBER),
        Field("wind_kmh", NUMBER),
        Field("weather_desc", TEXT, max_length=50),
    ),
)

LOCAL_EVENTS = TableSpec(
    "local_events",
    key=("event_id",),
    fields=(
        Field("event_id", LongType(), required=True, default=GeneratedDefault.SERIAL),
        _CITY_FIELD,
        _ZONE_FIELD,
        *_PERIOD_FIELDS,
        Field("event_type", TEXT, max_length=50),
        Field("attendance_estimate", IntegerType()),
        Field("event_name", TEXT, max_length=100),
    ),
)

TRIP_UPDATES = TableSpec(
    "trip_updates",
    key=("update_id",),
    fields=(Field("update_id", LongType(), required=True), *TRIPS.fields),
)

TRIP_LINES = TableSpec(
    "trip_lines",
    key=("line_id",),
    fields=(
        Field("line_id", LongType(), required=True),
        Field("file_name", TEXT, required=True),
        Field("line_text", TEXT),
    ),
)

CELL_ZONES = TableSpec(
    "cell_zones",
    key=("cell",),
    fields=(Field("cell", TEXT, required=True), _ZONE_FIELD),
)

HOLIDAYS = TableSpec(
    "holidays",
    key=("country", "holiday_date", "holiday_name"),
    fields=(
        Field("country", TEXT, required=True),
        Field("holiday_date", DateType(), required=True),
        Field("holiday_name", TEXT),
    ),
)

# The constrained tables of the warehouse, each after the table it refers to.
WAREHOUSE_TABLES = (
    ZONES,
    TRIPS,
    DRIVERS,
    CANCELLATIONS,
    SURGE_EVENTS,
    WEATHER,
    LOCAL_EVENTS,
)

TABLES = {
    spec.name: spec
    for spec in (*WAREHOUSE_TABLES, TRIP_UPDATES, TRIP_LINES, CELL_ZONES, HOLIDAYS)
}
