"""Parallel reader for large CSV files whose quoted fields may contain newlines.

Spark reads a multiline CSV file in a single task, because a line alone does not show whether it
continues a record. This module scans the file as text, in chunks:

1. Each chunk reports whether it ends inside a quoted field, for both possible initial states.
2. A prefix scan over those state transitions resolves each chunk's initial quote state.
3. Each chunk parses the records it fully contains. Only fragments of records that cross a chunk
   boundary are shuffled and reassembled.
"""

import hashlib
import uuid
from collections.abc import Callable, Collection, Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from ridegauge.functions.logic import first_true_name
from ridegauge.kernels import csv_records
from ridegauge.operators.joins import join_lookup
from ridegauge.runtime import CSV_CHUNK_BYTES, get_shared_folder, clone_session
from ridegauge.sources import files
from ridegauge.sources.screened import ValidationResult, read_validated, write_validated

Batches = Iterable[pa.RecordBatch]
Cleaner = Callable[[DataFrame], DataFrame]

# Parses raw records into fields, given the file ID and chunk offset where they start.
Splitter = Callable[[pa.Array, int, int], pa.Table]

_RECORD_METADATA_SCHEMA = "_record binary, _fits boolean, _file long, _chunk long"
_NAIVE_TIMESTAMP_PATTERN = r"\A\s*[\d-]+(?:[T ][\d:.]*)?\s*\z"


def _resolve_chunk_size(spark: SparkSession, chunk_bytes: int | None) -> int:
    size = CSV_CHUNK_BYTES.value(spark) if chunk_bytes is None else chunk_bytes
    if size < 1:
        raise ValueError("a chunk must have at least one byte")
    return size


def needs_chunking(
    spark: SparkSession, path: str, chunk_bytes: int | None = None
) -> bool:
    """Return whether any file at ``path`` exceeds the chunk size, without reading file contents."""
    files_df = spark.read.load(path, "binaryFile")
    return (
        files_df.filter(
            F.col("length") > _resolve_chunk_size(spark, chunk_bytes)
        ).count()
        > 0
    )


def load_in_chunks(
    spark: SparkSession,
    path: str,
    schema: StructType,
    table: str,
    chunk_bytes: int | None = None,
    clean: Cleaner = lambda df: df,
    file_paths: Collection[str] | None = None,
) -> DataFrame:
    """Load a CSV file or folder into the Parquet ``table``, and return the written table.

    Rows match :func:`~ridegauge.sources.csv_files.read_csv` regardless of chunk size, and ``clean``
    is applied before writing. A header mismatch, unparseable value or unclosed quote fails the job.
    Each task holds one batch of lines in memory, and at least one complete record. A compressed
    file is read as a single chunk. ``file_paths`` selects a subset of a folder's files.
    """

    def split_strict(records: pa.Array, *_) -> pa.Table:
        return csv_records.parse_fields(records, schema.names)

    lines = _read_lines(spark, path, chunk_bytes, file_paths)
    with _parse_fields(lines, schema.names, split_strict) as fields_df:
        clean(fields_df.select(*map(_cast_field, schema))).write.parquet(
            table, mode="overwrite"
        )
    return spark.read.schema(schema).parquet(table)


def validate_in_chunks(
    spark: SparkSession,
    path: str,
    schema: StructType,
    table: str,
    chunk_bytes: int | None = None,
    clean: Cleaner = lambda df: df,
) -> ValidationResult:
    """Load like :func:`load_in_chunks`, but quarantine malformed records instead of failing.

    A quarantined record's ``reason`` is ``wrong_field_count``, or ``unreadable_<column>`` for the
    first unparseable column. It retains its parseable values, raw text (``record``), ``file_path``
    and the byte offset of the chunk where it starts (``chunk_start``). Records merged by stray
    quotes are quarantined as one. A header mismatch or unclosed quote still fails the job.
    """

    def split_permissive(
        records: pa.Array, file_id: int, chunk_offset: int
    ) -> pa.Table:
        fields = csv_records.parse_fields_permissive(records, schema.names)
        fields = fields.append_column("_file", pa.repeat(file_id, len(fields)))
        return fields.append_column("_chunk", pa.repeat(chunk_offset, len(fields)))

    error_conditions = {"wrong_field_count": ~F.col("_fits")} | {
        f"unreadable_{field.name}": (_decode_utf8(field.name) != "")
        & _value(field).isNull()
        for field in schema
        if field.dataType != StringType()
    }
    error_metadata = {
        "_file": F.col("_file"),
        "chunk_start": F.col("_chunk"),
        "record": _decode_utf8("_record"),
    }
    is_malformed = F.col("reason").isNotNull()
    lines = _read_lines(spark, path, chunk_bytes)
    files_df = files.list_files(lines.sparkSession, path)
    file_lookup_df = files_df.select(
        F.xxhash64("file_path").alias("_file"), "file_path"
    )
    with _parse_fields(
        lines,
        schema.names,
        split_permissive,
        StructType.fromDDL(_RECORD_METADATA_SCHEMA),
    ) as fields_df:
        parsed_df = fields_df.withColumn(
            "reason", first_true_name(error_conditions)
        ).select(
            *(_value(field).alias(field.name) for field in schema),
            "reason",
            *(
                F.when(is_malformed, value).alias(name)
                for name, value in error_metadata.items()
            ),
        )
        parsed_df = clean(
            join_lookup(parsed_df, file_lookup_df, ["_file"]).drop("_file")
        )
        write_validated(parsed_df, table)
    result = read_validated(spark, table, parsed_df.schema)
    return ValidationResult(result.accepted.select(*schema.names), result.quarantined)


def load_cached_copy(
    spark: SparkSession,
    path: str,
    schema: StructType,
    chunk_bytes: int | None = None,
    file_paths: Collection[str] | None = None,
) -> DataFrame:
    """Return the Parquet copy cached in the shared folder, using :func:`load_in_chunks` on a miss.

    The cache is invalidated when a file is added or removed, or its size or modification time
    changes. Each load writes to its own folder, so interrupted or concurrent loads cannot affect
    readers.
    """
    sorted_paths = None if file_paths is None else sorted(file_paths)
    cache_key = repr(
        (files.fingerprint_files(spark, path), sorted_paths, schema.json())
    )
    cache_dir = f"{get_shared_folder(spark)}/ridegauge-csv-{hashlib.sha256(cache_key.encode()).hexdigest()}"
    for name in sorted(files.list_names(spark, cache_dir)):
        if files.is_write_complete(spark, f"{cache_dir}/{name}"):
            return spark.read.schema(schema).parquet(f"{cache_dir}/{name}")
    table_path = f"{cache_dir}/{uuid.uuid4().hex}"
    return load_in_chunks(
        spark, path, schema, table_path, chunk_bytes, file_paths=file_paths
    )


def _read_lines(
    spark: SparkSession,
    path: str,
    chunk_bytes: int | None,
    file_paths: Collection[str] | None = None,
) -> DataFrame:
    # Pin these configs so every scan uses the same split boundaries, regardless of executor count.
    session = clone_session(spark)
    session.conf.set(
        "spark.sql.files.maxPartitionBytes", _resolve_chunk_size(spark, chunk_bytes)
    )
    session.conf.set("spark.sql.files.minPartitionNum", 1)
    session.conf.unset("spark.sql.files.maxPartitionNum")
    return files.filter_by_file_paths(
        session.read.text(path, lineSep="\n"), file_paths
    ).select(
        F.xxhash64("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("chunk"),
        F.col("value").cast("binary").alias("line"),
    )


@contextmanager
def _parse_fields(
    lines: DataFrame,
    names: list[str],
    split: Splitter,
    further: Iterable[StructField] = (),
) -> Iterator[DataFrame]:
    """Yield a DataFrame with each record's binary fields and any extra columns from ``split``."""
    output_schema = StructType(
        [*(StructField(name, BinaryType()) for name in names), *further]
    )
    continuations = lines.sparkSession.sparkContext.broadcast(
        _find_record_continuations(lines)
    )
    fields_df = _parse_single_chunk_records(
        lines, continuations, names, split, output_schema
    )
    if continuations.value:
        fields_df = fields_df.unionByName(
            _parse_cross_chunk_records(lines, continuations, split, output_schema)
        )
    try:
        yield fields_df
    finally:
        continuations.unpersist()


def _find_record_continuations(lines: DataFrame) -> dict[tuple[int, int], int]:
    """Map each (file, chunk) that starts mid-record to the chunk where that record starts.

    The result is safe to collect: it has at most one entry per input split, and Spark already
    lists all splits on the driver.
    """

    def compute_quote_transitions(batches: Batches) -> Iterator[pa.RecordBatch]:
        for chunk_key, line_batches in csv_records.iter_chunks(batches):
            opens_quote = False
            stays_open = True
            ends_record = False
            for line_batch in line_batches:
                opens_quote = csv_records.in_quotes_after(line_batch, opens_quote)[-1]
                quote_states = csv_records.in_quotes_after(line_batch, stays_open)
                stays_open = quote_states[-1]
                ends_record = ends_record or not quote_states.all()
            values = *chunk_key, bool(opens_quote), bool(stays_open), ends_record
            yield pa.record_batch([[value] for value in values], names=list("abcde"))

    transition_schema = (
        "file long, chunk long, opens boolean, stays_open boolean, ends_record boolean"
    )
    file_window = Window.partitionBy("file").orderBy("chunk")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    flip_count = F.col("flips")
    resets_state = F.col("opens") == F.col("stays_open")
    flips_before_reset = F.coalesce(
        F.max(F.when(resets_state, flip_count)).over(preceding_window), F.lit(0)
    )
    starts_open = F.col("starts_open")
    is_last_chunk = F.lead("chunk").over(file_window).isNull()
    starts_record = ~starts_open | F.col("ends_record")
    ends_open = F.when(starts_open, F.col("stays_open")).otherwise(F.col("opens"))

    # A line without quotes cannot change the quote state, so its bytes need not leave the JVM.
    quoted_line = F.when(
        F.col("line").cast("string").contains('"'), F.col("line")
    ).otherwise(b"")
    chunks = (
        lines.withColumn("line", quoted_line)
        .mapInArrow(compute_quote_transitions, transition_schema)
        .withColumn("flips", F.count_if("opens").over(preceding_window))
        .withColumn("starts_open", (flip_count - flips_before_reset) % 2 == 1)
        .withColumn(
            "origin",
            F.max(F.when(starts_record, F.col("chunk"))).over(preceding_window),
        )
        .withColumn("is_unclosed", is_last_chunk & ends_open)
        .filter(starts_open | F.col("is_unclosed"))
        .collect()
    )
    if any(row.is_unclosed for row in chunks):
        raise ValueError("a CSV file ends within a quoted field")
    return {(row.file, row.chunk): row.origin for row in chunks}


def _parse_single_chunk_records(
    lines: DataFrame,
    continuations: Broadcast,
    names: list[str],
    split: Splitter,
    output_schema: StructType,
) -> DataFrame:
    """Parse records contained in a single chunk, validating and dropping each file's header."""

    def parse_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for chunk_key, line_batches in csv_records.iter_chunks(batches):
            expects_header = chunk_key[1] == 0
            for kind, records in csv_records.assemble_records(
                line_batches, chunk_key in continuations.value
            ):
                if kind == "whole" and len(fields := split(records, *chunk_key)):
                    if expects_header:
                        header = [
                            (fields[name][0].as_py() or b"").decode() for name in names
                        ]
                        if [name.lower() for name in header] != [
                            name.lower() for name in names
                        ]:
                            raise ValueError(f"the CSV header is {header}, not {names}")
                        fields, expects_header = fields[1:], False
                    yield from fields.to_batches()
            if expects_header:
                raise ValueError("a CSV file does not begin with its header")

    return lines.mapInArrow(parse_batches, output_schema)


def _parse_cross_chunk_records(
    lines: DataFrame,
    continuations: Broadcast,
    split: Splitter,
    output_schema: StructType,
) -> DataFrame:
    """Reassemble and parse records that cross one or more chunk boundaries."""

    def extract_fragments(batches: Batches) -> Iterator[pa.RecordBatch]:
        for (file_id, chunk_offset), line_batches in csv_records.iter_chunks(batches):
            start_offsets = {
                "head": continuations.value.get((file_id, chunk_offset)),
                "tail": chunk_offset,
            }
            for kind, fragment in csv_records.assemble_records(
                line_batches, start_offsets["head"] is not None
            ):
                if kind in start_offsets:
                    yield pa.record_batch(
                        [[file_id], [start_offsets[kind]], [chunk_offset], fragment],
                        list("abcd"),
                    )

    def parse_fragments(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_id, start_offset, fragments in zip(
                *(column.to_pylist() for column in batch.columns)
            ):
                yield from split(
                    pa.array([b"\n".join(fragments)]), file_id, start_offset
                ).to_batches()

    chunk_offsets = {offset for _, offset in continuations.value}.union(
        continuations.value.values()
    )
    return (
        lines.filter(f"chunk IN ({', '.join(map(str, chunk_offsets))})")
        .mapInArrow(
            extract_fragments, "file long, origin long, chunk long, piece binary"
        )
        .groupBy("file", "origin")
        .agg(F.sort_array(F.collect_list(F.struct("chunk", "piece"))).alias("pieces"))
        .select("file", "origin", "pieces.piece")
        .mapInArrow(parse_fragments, output_schema)
    )


def _decode_utf8(column_name: str) -> Column:
    return F.make_valid_utf8(F.col(column_name).cast("string"))


def _value(field: StructField) -> Column:
    """Cast the field to its schema type, returning null if it cannot be parsed."""
    text = _decode_utf8(field.name)
    value = text.try_cast(field.dataType)
    if field.dataType == TimestampType():
        epoch, naive_ts = (
            column.try_cast("timestamp_ntz") for column in (F.lit("1970-01-01"), text)
        )
        utc_ts = F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, naive_ts))
        value = F.when(text.rlike(_NAIVE_TIMESTAMP_PATTERN), utc_ts).otherwise(value)
    return value


def _cast_field(field: StructField) -> Column:
    text = _decode_utf8(field.name)
    if field.dataType == StringType():
        return text.alias(field.name)
    error_message = F.concat(F.lit(f"unreadable {field.name} in a CSV file: "), text)
    return F.when(
        text != "", F.coalesce(_value(field), F.raise_error(error_message))
    ).alias(field.name)
