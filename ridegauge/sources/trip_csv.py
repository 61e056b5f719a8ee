"""Parse trip CSV files uploaded by third-party fleets.

Uploads mix two layouts and contain malformed lines. Spark's CSV parser handles neither reliably,
and a stray control character can even corrupt the next line. Lines are therefore validated against
regexes built from the declared schema, and only matching lines are split and cast.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridegauge.functions.logic import all_not_null, any_of, first_true_name
from ridegauge.functions.numeric import finite
from ridegauge.functions.times import parse_utc
from ridegauge.operators.joins import join_lookup
from ridegauge.runtime import checkpoint
from ridegauge.sources.schemas import (
    INSTANT,
    NUMBER,
    TRIP_COLUMNS,
    TRIP_LINES,
    TRIP_RECORD_FIELDS,
    TRIPS,
    Field,
)

# The legacy layout omits this column.
OPTIONAL_COLUMN = "surge_multiplier"
REQUIRED_COLUMNS = ("trip_id", "request_time")

# Possessive quantifiers prevent backtracking, keeping matching linear on long malformed lines.
_ANY_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_NUMBER_PATTERN = (
    r"(?:[+-]?+(?:(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+|(?i:nan|infinity|inf)))?+"
)
_NUMBER_FIELD_PATTERN = f'(?:"{_NUMBER_PATTERN}"|{_NUMBER_PATTERN})'
_HEADER_PATTERN = r'\A(?:trip_id|"trip_id")(?:,|\z)'

_TIMESTAMP_COLUMNS = [
    field.name for field in TRIP_RECORD_FIELDS if field.type == INSTANT
]

# Schema of a successfully parsed line: line ID, trip fields and source file name.
UPLOADED_TRIP_SCHEMA = StructType(
    [
        TRIP_LINES.schema["line_id"],
        *(TRIPS.schema[name] for name in TRIP_COLUMNS),
        TRIP_LINES.schema["file_name"],
    ]
)


def read_upload_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read uploaded files as ``trip_lines`` rows, numbered by file path and position in the file.

    Only one row per file split is sorted; the lines themselves are not shuffled.
    """
    split_keys = ["file_path", "file_block_start"]
    # Checkpoint to keep the generated IDs stable: Spark may split files differently on a reread.
    lines_df = checkpoint(
        spark.read.text(path).select(
            *(f"_metadata.{name}" for name in (*split_keys, "file_name")),
            F.col("value").alias("line_text"),
            F.monotonically_increasing_id().alias("place"),
        )
    )
    cumulative_count = F.sum("lines").over(Window.orderBy(*split_keys))
    offsets_df = (
        lines_df.groupBy(*split_keys)
        .agg(F.count("*").alias("lines"), F.max("place").alias("last_place"))
        .select(*split_keys, (cumulative_count - F.col("last_place")).alias("shift"))
    )
    line_id = (F.col("place") + F.col("shift")).alias("line_id")
    return join_lookup(lines_df, offsets_df, split_keys).select(
        line_id, "file_name", "line_text"
    )


def parse_trip_lines(lines_df: DataFrame) -> DataFrame:
    """Parse lines into typed trip records, skipping headers and blank lines.

    Each remaining line produces one row with its ``line_id`` and ``file_name``. If parsing fails,
    ``reason`` holds the error and ``line_text`` holds the raw line; otherwise both are null.
    """
    line = F.col("line_text")
    return (
        lines_df.filter((line != "") & ~line.rlike(_HEADER_PATTERN))
        .withColumn("full_line", _normalize_line(line))
        .withColumn("record", _split_fields(F.col("full_line")))
        .withColumns({field.name: _value(field) for field in TRIP_RECORD_FIELDS})
        .withColumn("reason", _parse_error_reason(line))
        .withColumn("line_text", F.when(F.col("reason").isNotNull(), line))
        .select("line_id", *TRIP_COLUMNS, "file_name", "reason", "line_text")
    )


def _build_line_pattern(fields: Sequence[Field]) -> str:
    return ",".join(
        _NUMBER_FIELD_PATTERN if field.type == NUMBER else _ANY_FIELD_PATTERN
        for field in fields
    )


def _normalize_line(line: Column) -> Column:
    """Insert the optional field's default into legacy lines. Return null if no layout matches."""
    index = TRIP_COLUMNS.index(OPTIONAL_COLUMN)
    prefix = _build_line_pattern(TRIP_RECORD_FIELDS[:index])
    suffix = _build_line_pattern(TRIP_RECORD_FIELDS[index + 1 :])
    with_default = F.regexp_replace(
        line, rf"\A{prefix},", f"$0\\{TRIP_RECORD_FIELDS[index].default},"
    )
    return F.when(
        line.rlike(rf"\A{_build_line_pattern(TRIP_RECORD_FIELDS)}\z"), line
    ).when(line.rlike(rf"\A{prefix},{suffix}\z"), with_default)


def _split_fields(line: Column) -> Column:
    """Split a well-formed line into unquoted strings, converting empty fields to null."""

    def unquote_field(field: Column) -> Column:
        unquoted = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        content = F.when(field.startswith('"'), unquoted).otherwise(field)
        return F.when(~field.isin("", '""'), content)

    quote_aware_split = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_ANY_FIELD_PATTERN}),")
    )
    return F.transform(
        F.when(line.contains('"'), quote_aware_split).otherwise(F.split(line, ",")),
        unquote_field,
    )


def _get_field(name: str) -> Column:
    return F.get("record", TRIP_COLUMNS.index(name))


def _value(field: Field) -> Column:
    raw_value = _get_field(field.name)
    if field.type == INSTANT:
        return parse_utc(raw_value)
    return finite(raw_value.try_cast(NUMBER)) if field.type == NUMBER else raw_value


def _parse_error_reason(line: Column) -> Column:
    def has_delimiters(quantifier: str) -> Column:
        return line.rlike(
            rf"\A{_ANY_FIELD_PATTERN}(?:,{_ANY_FIELD_PATTERN}){quantifier}+\z"
        )

    is_malformed = F.col("full_line").isNull()
    delimiter_count = len(TRIP_COLUMNS) - 1
    timestamp_errors = (
        _get_field(name).isNotNull() & F.col(name).isNull()
        for name in _TIMESTAMP_COLUMNS
    )
    return first_true_name(
        {
            "broken_quoting": is_malformed & ~has_delimiters("*"),
            "wrong_field_count": is_malformed
            & ~has_delimiters(f"{{{delimiter_count - 1},{delimiter_count}}}"),
            "unreadable_number": is_malformed,
            "unreadable_time": any_of(timestamp_errors),
            "missing_id_or_time": ~all_not_null(REQUIRED_COLUMNS),
        }
    )
