"""Helpers for running NumPy and Arrow code in Spark tasks on size-bounded batch slices."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_SIZE = 2 * 1024 * 1024

# Fixed per-row overhead added to the text size. Caps the number of short rows in a slice.
ROW_SIZE = 256


def get_sizes(column: pa.Array) -> np.ndarray:
    """Return per-row sizes: byte length for text, length for lists, or the value for integers."""
    if pa.types.is_list(column.type):
        column = pc.list_value_length(column)
    elif not pa.types.is_integer(column.type):
        column = pc.binary_length(column)
    return column.fill_null(0).to_numpy().astype(np.int64)


def slices(
    batches: Iterable[pa.RecordBatch], by: str = "text", size: int = SLICE_SIZE
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of about ``size``, measured on column ``by``."""
    for batch in batches:
        slice_ids = np.cumsum(get_sizes(batch[by]) + ROW_SIZE) // size
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)
            # Workers are reused across tasks, and NumPy cannot use memory held by Arrow's pool.
            pa.default_memory_pool().release_unused()


def map_slices(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str | StructType,
    by: str = "text",
) -> DataFrame:
    """Map each slice to any number of rows, which ``func`` returns as a sequence of columns."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, by):
            yield pa.record_batch(list(func(batch)), schema=arrow_schema)

    return rows.mapInArrow(process_partition, schema)


def annotate(
    rows: DataFrame,
    input_cols: Sequence[str],
    func: Callable[..., Sequence],
    fields: str,
) -> DataFrame:
    """Add or replace the columns in ``fields``, computed from the Arrow arrays of ``input_cols``.

    Unlike a scalar UDF, ``func`` is never evaluated twice as a result of predicate pushdown.
    Columns are temporarily renamed by position, so arbitrary column names are supported.
    """
    added_schema = StructType.fromDDL(fields)
    names = rows.columns
    lower_names = [name.lower() for name in names]
    positional_df = rows.toDF(*(f"_{i}" for i in range(len(names))))
    source_cols = [f"_{lower_names.index(name)}" for name in input_cols]
    passthrough = [
        i for i, name in enumerate(lower_names) if name not in added_schema.names
    ]
    schema = StructType(
        [*(positional_df.schema[i] for i in passthrough), *added_schema]
    )

    def append_columns(batch: pa.RecordBatch) -> list:
        return [
            *batch.select(passthrough).columns,
            *func(*batch.select(source_cols).columns),
        ]

    result_df = map_slices(positional_df, append_columns, schema, source_cols[0])
    return result_df.toDF(*(names[i] for i in passthrough), *added_schema.names)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    sort_cols: Sequence[str],
    func_factory: Callable[[], Callable[[Iterator[tuple]], Iterable[tuple]]],
    fields: str,
) -> DataFrame:
    """Map each group to any number of rows containing the group keys and ``fields``.

    Each task calls ``func_factory`` once and applies the returned function to every group. That
    function receives the non-key columns as an iterator of tuples sorted by ``sort_cols``. Unlike
    with ``applyInArrow``, small groups share batches, and a large group need not fit in memory.
    """
    schema = StructType([*rows.select(*keys).schema, *StructType.fromDDL(fields)])
    arrow_schema, num_keys = to_arrow_schema(schema), len(keys)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        func, results, bytes_since_flush = func_factory(), [], 0

        def iter_rows() -> Iterator[tuple]:
            nonlocal bytes_since_flush
            for batch in batches:
                step = max(1, len(batch) * SLICE_SIZE // max(batch.nbytes, 1))
                for chunk in (
                    batch.slice(start, step) for start in range(0, len(batch), step)
                ):
                    yield from zip(*(column.to_pylist() for column in chunk.columns))
                    bytes_since_flush += chunk.nbytes

        for key, group in groupby(iter_rows(), lambda row: row[:num_keys]):
            results += (
                key + values for values in func(row[num_keys:] for row in group)
            )
            if results and bytes_since_flush >= SLICE_SIZE:
                yield pa.record_batch(list(zip(*results)), schema=arrow_schema)
                results, bytes_since_flush = [], 0
        if results:
            yield pa.record_batch(list(zip(*results)), schema=arrow_schema)

    shuffled_df = rows.select(*keys, *rows.drop(*keys).columns).repartition(*keys)
    return shuffled_df.sortWithinPartitions(*keys, *sort_cols).mapInArrow(
        process_partition, schema
    )


class _PickledByValue:
    def __init__(self, value: object):
        self.pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self.pickled,)


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a size-bounded object with its class. Each worker deserializes it once."""
    return spark.sparkContext.broadcast(_PickledByValue(value))
