"""Read tables from a data directory using their declared schemas."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from ridegauge.sources import csv_chunks, files
from ridegauge.sources.csv_files import READ_OPTIONS
from ridegauge.sources.schemas import TABLES, WAREHOUSE_TABLES
from ridegauge.sources.screened import read_accepted


def resolve_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Find ``<name>.parquet``, ``<name>.csv`` (file or directory) or warehouse table ``<name>``."""
    candidates = [f"{data_dir}/{name}{suffix}" for suffix in (".parquet", ".csv", "")]
    return next(
        (path for path in candidates if files.exists(spark, path)), candidates[0]
    )


def to_glob_pattern(path: str) -> str:
    """Build a glob that can match a single file, since streams treat plain paths as directories."""
    stem, _, extension = path.rpartition(".")
    return f"{stem}.{{{extension}}}"


def scan_table(
    spark: SparkSession,
    reader: DataFrameReader | DataStreamReader,
    data_dir: str,
    name: str,
    since: Column | None = None,
) -> DataFrame:
    """Scan a table with the given batch or streaming reader. See :func:`load_table`."""
    spec = TABLES[name]
    path = resolve_table_path(spark, data_dir, name)
    if path.endswith(f"/{name}"):
        return read_accepted(reader, path, spec.schema, since)
    file_format = path.rpartition(".")[2]
    if isinstance(reader, DataStreamReader):
        path = to_glob_pattern(path)
    options = READ_OPTIONS if file_format == "csv" else {}
    return reader.schema(spec.schema).options(**options).format(file_format).load(path)


def load_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    since: Column | None = None,
    chunk_bytes: int | None = None,
    file_paths: Collection[str] | None = None,
) -> DataFrame:
    """Load a table with its declared schema. For warehouse tables, return only accepted rows.

    Values are returned as stored, and timestamps without a time zone are treated as UTC. ``since``
    sets an inclusive start time for trips and driver reports, pruning earlier month partitions in
    a warehouse. ``file_paths`` restricts the scan to specific files.

    A CSV extract with any file larger than ``chunk_bytes`` (default:
    ``spark.ridegauge.csvChunkBytes``) is first copied in chunks to the shared directory, so no
    task has to read a whole file. Later jobs reuse this cached copy until the extract changes.
    """
    spec = TABLES[name]
    path = resolve_table_path(spark, data_dir, name)
    if path.endswith(".csv") and csv_chunks.needs_chunking(spark, path, chunk_bytes):
        df = csv_chunks.load_cached_copy(
            spark, path, spec.schema, chunk_bytes, file_paths
        )
    else:
        df = files.filter_by_file_paths(
            scan_table(spark, spark.read, data_dir, name, since), file_paths
        )
    return df if since is None else df.filter(df[spec.month_of] >= since)


def load_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [load_table(spark, data_dir, name) for name in names]


def load_warehouse_extracts(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Load the extracts for all seven warehouse tables, keyed by table name."""
    return {
        spec.name: load_table(spark, data_dir, spec.name) for spec in WAREHOUSE_TABLES
    }
