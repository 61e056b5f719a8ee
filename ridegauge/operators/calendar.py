"""Calendar columns, always in UTC."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegauge import settings
from ridegauge.functions import ColumnOrName, as_column, times
from ridegauge.functions.numeric import flag
from ridegauge.operators.joins import join_lookup


def normalize_utc(rows: DataFrame, *columns: str) -> DataFrame:
    """Convert string or timezone-naive columns to timestamps, assuming UTC if no zone is given."""
    dtypes = dict(rows.dtypes)
    to_parse = [name for name in columns if dtypes[name] != "timestamp"]
    return rows.withColumns(
        {col: times.parse_utc(F.col(col).cast("string")) for col in to_parse}
    )


def with_request_fields(trips: DataFrame) -> DataFrame:
    """Add the derived columns of stored trips: hour, weekday (0 is Sunday) and date."""
    return trips.withColumns(
        {
            "request_hour": times.hour_of_day("request_time").cast("smallint"),
            "request_weekday": times.weekday_from_sunday("request_time").cast(
                "smallint"
            ),
            "request_date": times.utc_date("request_time"),
        }
    )


def calendar_fields(time_col: ColumnOrName) -> dict[str, Column]:
    """Return weekday (0 is Monday), weekend flag, date, month and ISO week columns by name."""
    date = times.utc_date(time_col)
    return {
        "weekday": times.weekday_from_monday(time_col),
        "is_weekend": times.is_weekend(time_col).cast("int"),
        "date": date,
        "month": F.month(date),
        "week": F.weekofyear(date),
    }


def with_time_features(rows: DataFrame, time_col: str = "request_time") -> DataFrame:
    """Add ``hour`` (0 to 23) and the :func:`calendar_fields`."""
    return rows.withColumns(
        {"hour": times.hour_of_day(time_col), **calendar_fields(time_col)}
    )


def with_holiday_flag(
    rows: DataFrame,
    holidays: DataFrame | None,
    date: ColumnOrName = "date",
    country: str = settings.HOLIDAY_COUNTRY,
) -> DataFrame:
    """Add ``is_holiday``: 1 on the country's holidays, else 0; always 0 if ``holidays`` is None."""
    if holidays is None:
        return rows.withColumn("is_holiday", F.lit(0))
    holiday_dates = (
        holidays.filter(F.col("country") == country)
        .select(F.col("holiday_date").alias("_date"), F.lit(True).alias("_listed"))
        .dropna()
        .distinct()
    )
    joined = join_lookup(
        rows.withColumn("_date", as_column(date)), holiday_dates, ["_date"]
    )
    return joined.withColumn("is_holiday", flag(F.col("_listed"))).drop(
        "_date", "_listed"
    )
