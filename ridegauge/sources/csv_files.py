"""Read and write CSV files with a header, quoting fields to preserve commas, quotes and newlines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
}

# Spark distinguishes nulls from empty strings only if nullValue is non-empty.
READ_OPTIONS = _DIALECT | {
    "nullValue": "\0",
    "multiLine": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
}

_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Just below the spreadsheet row limit. Also keeps each file cheap to read in a single task.
ROWS_PER_FILE = 1_000_000


def write_csv(
    frame: DataFrame,
    folder: str,
    rows_per_file: int = ROWS_PER_FILE,
    header: bool = True,
) -> None:
    """Write CSV files to a directory, overwriting its contents. Strings must not contain NUL."""
    frame.write.mode("overwrite").options(
        **_DIALECT, timestampFormat=_TIMESTAMP_FORMAT, maxRecordsPerFile=rows_per_file
    ).csv(folder, header=header)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV file or directory, failing on a header mismatch or malformed value.

    Empty fields are read as null, or as empty strings if quoted. Each file is read by one task;
    for large files, see :mod:`~ridegauge.sources.csv_chunks`.
    """
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(path)
