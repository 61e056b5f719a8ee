"""UTC date and time arithmetic.

Fields are derived from the epoch offset of a timestamp, so they do not depend on the session
time zone and jobs do not need to set it.
"""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridegauge.functions import ColumnOrName, as_column

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

HOURS_PER_DAY = 24
HOURS_PER_WEEK = 168
SECONDS_PER_HOUR = 3600
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = SECONDS_PER_HOUR * MICROS_PER_SECOND

_ISO_DATETIME_PATTERN = r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"


def _whole_seconds(width: timedelta) -> int:
    seconds, remainder = divmod(width, timedelta(seconds=1))
    if seconds <= 0 or remainder:
        raise ValueError(
            f"a bucket must last a positive, whole number of seconds, not {width}"
        )
    return seconds


def bucket_number(timestamp: ColumnOrName, width: timedelta) -> Column:
    """Return the index of the timestamp's fixed-width bucket, counted from the epoch."""
    return F.floor(F.unix_seconds(timestamp) / _whole_seconds(width))


def bucket_start(timestamp: ColumnOrName, width: timedelta) -> Column:
    return F.timestamp_seconds(bucket_number(timestamp, width) * _whole_seconds(width))


def epoch_hour(timestamp: ColumnOrName) -> Column:
    return bucket_number(timestamp, HOUR)


def from_epoch_hour(hours: ColumnOrName) -> Column:
    return F.timestamp_seconds(as_column(hours).cast("long") * SECONDS_PER_HOUR)


def hour_start(timestamp: ColumnOrName) -> Column:
    return bucket_start(timestamp, HOUR)


def add_hours(timestamp: ColumnOrName, hours: Column) -> Column:
    return F.timestamp_micros(
        F.unix_micros(timestamp) + hours.cast("long") * MICROS_PER_HOUR
    )


def hour_of_day(timestamp: ColumnOrName) -> Column:
    return F.pmod(epoch_hour(timestamp), F.lit(HOURS_PER_DAY)).cast("int")


def utc_date(timestamp: ColumnOrName) -> Column:
    return F.date_from_unix_date(bucket_number(timestamp, DAY).cast("int"))


def weekday_from_monday(timestamp: ColumnOrName) -> Column:
    """Return the weekday from 0 (Monday) to 6 (Sunday), as used in model features."""
    return F.weekday(utc_date(timestamp))


def weekday_from_sunday(timestamp: ColumnOrName) -> Column:
    """Return the weekday from 0 (Sunday) to 6 (Saturday), as used in tables and reports."""
    return F.dayofweek(utc_date(timestamp)) - 1


def is_weekend(timestamp: ColumnOrName) -> Column:
    return weekday_from_monday(timestamp) >= 5


def month_label(timestamp: ColumnOrName) -> Column:
    """Format the year and month, e.g. ``2024_02``."""
    date = utc_date(timestamp)
    year = F.year(date).cast("string")
    month = F.month(date).cast("string")
    return F.concat(F.lpad(year, 4, "0"), F.lit("_"), F.lpad(month, 2, "0"))


def hour_label(timestamp: ColumnOrName) -> Column:
    """Format the hour of day, e.g. ``08:00``."""
    return F.concat(F.lpad(hour_of_day(timestamp).cast("string"), 2, "0"), F.lit(":00"))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return micros_between(start, end) / MICROS_PER_SECOND


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return micros_between(start, end) / MICROS_PER_MINUTE


def utc_literal(timestamp: datetime) -> Column:
    """Create a timestamp literal, treating naive datetimes as UTC."""
    return F.lit(
        timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)
    )


def parse_utc(text: ColumnOrName) -> Column:
    """Parse an ISO timestamp, assuming UTC if it has no offset. Return null for invalid input."""
    text = as_column(text)
    with_offset = F.when(
        text.rlike(rf"{_ISO_DATETIME_PATTERN}{_UTC_OFFSET_PATTERN}\z"), text
    ).when(text.rlike(rf"{_ISO_DATETIME_PATTERN}\z"), F.concat(text, F.lit("Z")))
    return with_offset.try_cast("timestamp")
