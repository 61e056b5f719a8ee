"""File sources for Structured Streaming."""

import math

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from ridegauge.sources import files
from ridegauge.sources.csv_chunks import load_in_chunks
from ridegauge.sources.extracts import to_glob_pattern, scan_table, resolve_table_path
from ridegauge.sources.schemas import TABLES
from ridegauge.streaming.runner import await_completion

BACKFILL_BATCHES = 3
MAX_FILES_PER_BATCH = 4_000

_FILE_COLUMNS = "path string, modificationTime timestamp, length long, content binary"


def read_feed(
    spark: SparkSession,
    folder: str,
    name: str,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from a directory using the declared schema of table ``name``."""
    reader = spark.readStream.schema(TABLES[name].schema)
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def stream_extract(
    spark: SparkSession,
    data_dir: str,
    name: str,
    staging: str,
    batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Stream a stored extract, splitting its existing files across ``batches`` micro-batches.

    The checkpoint tracks processed files, so later runs read only new ones. Parquet is read in
    place. CSV would be limited to one task per file, so :func:`stage_csv` first converts it to
    Parquet in ``staging``. Retain the staging directory together with the checkpoint.
    """
    path = resolve_table_path(spark, data_dir, name)
    schema = TABLES[name].schema
    staged_path = (
        stage_csv(spark, path, schema, f"{staging}/{name}")
        if path.endswith(".csv")
        else None
    )

    def scan(reader: DataFrameReader | DataStreamReader) -> DataFrame:
        if staged_path:
            return (
                reader.schema(schema)
                .option("recursiveFileLookup", True)
                .parquet(staged_path)
            )
        return scan_table(spark, reader, data_dir, name)

    file_count = files.count_input_files(scan(spark.read))
    files_per_batch = min(max(math.ceil(file_count / batches), 1), MAX_FILES_PER_BATCH)
    return scan(spark.readStream.option("maxFilesPerTrigger", files_per_batch))


def stage_csv(spark: SparkSession, path: str, schema: StructType, folder: str) -> str:
    """Incrementally stage a CSV extract as Parquet under ``folder`` and return the staged path.

    A checkpointed stream of file paths tracks processed files. Each micro-batch is loaded in chunks
    into its own subdirectory, and only an incomplete one is rewritten after a restart. On return,
    the staged data contains every record exactly once, in immutable files.
    """
    staged_path = f"{folder}/rows"

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_path = f"{staged_path}/{batch_id}"
        new_files = [row.file_path for row in batch_df.collect()]
        if new_files and not files.is_write_complete(spark, batch_path):
            load_in_chunks(spark, path, schema, batch_path, file_paths=new_files)

    files.write_text_file(spark, f"{staged_path}/_source", path)
    listing_df = spark.readStream.load(
        to_glob_pattern(path),
        "binaryFile",
        _FILE_COLUMNS,
        maxFilesPerTrigger=MAX_FILES_PER_BATCH,
    )
    writer = listing_df.select("_metadata.file_path").writeStream.foreachBatch(
        load_batch
    )
    await_completion(
        writer.trigger(availableNow=True).start(checkpointLocation=f"{folder}/progress")
    )
    return staged_path
