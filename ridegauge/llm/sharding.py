"""Deterministic global shuffle into equal-sized shards, by permuting row numbers."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridegauge.functions.logic import let
from ridegauge.llm.common import arrays, frames

FEISTEL_ROUNDS = 8

# Rows are numbered within id ranges. Several ranges per shuffle partition reduce task skew.
_RANGES_PER_PARTITION = 8
_MAX_RANGES = 100_000
_NUM_SALTS = 64


@dataclass(frozen=True)
class FeistelShuffle:
    """A keyed permutation of ``range(rows)``, distributed round-robin across shards.

    A Feistel network operates on the smallest even bit width that fits all row numbers.
    Out-of-range results are permuted again until they are in range (cycle walking), which takes
    fewer than four passes on average. The mapping is stateless, so a data loader can compute any
    position independently.
    """

    rows: int
    shards: int
    seed: int

    def place_of(self, row_numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the shard and slot of each row number."""
        slots, shards = np.divmod(self._walk(row_numbers, self._keys()), self.shards)
        return shards, slots

    def row_at(self, shards: np.ndarray, slots: np.ndarray) -> np.ndarray:
        """Return the row number for each (shard, slot) pair."""
        return self._walk(np.asarray(slots) * self.shards + shards, self._keys()[::-1])

    def _keys(self) -> np.ndarray:
        return arrays.random_keys(self.seed, FEISTEL_ROUNDS)

    def _walk(self, values: np.ndarray, keys: np.ndarray) -> np.ndarray:
        values = np.asarray(values).astype(np.uint64)
        if (values >= self.rows).any():
            raise ValueError(f"there are only {self.rows} rows")
        half_bits = np.uint64(max(1, ((self.rows - 1).bit_length() + 1) // 2))
        mask = (np.uint64(1) << half_bits) - np.uint64(1)
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & mask
            for key in keys:
                left, right = right, left ^ (arrays.mix64(right ^ key) & mask)
            # Undo the final swap so that the same network with reversed keys computes the inverse.
            values[pending] = right << half_bits | left
            pending = pending[values[pending] >= self.rows]
        return values.astype(np.int64)


def assign_row_numbers(documents: DataFrame) -> tuple[DataFrame, int]:
    """Add a contiguous, 0-based ``row_number`` in ``doc_id`` order, and also return the row count.

    Each id range is sorted independently and offset by the sizes of the preceding ranges. A heavily
    skewed id is either null or a range boundary, so rows with those ids are salted by text hash.
    """
    spark = documents.sparkSession
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    boundaries = frames.compute_id_boundaries(
        documents, min(_RANGES_PER_PARTITION * n_partitions, _MAX_RANGES)
    )
    doc_id = F.col("doc_id")
    text_hash = F.xxhash64("text")
    salt = F.pmod(text_hash, _NUM_SALTS)
    # Even indices are ranges between boundaries, odd indices are boundary ids, and -1 is null.
    range_index = frames.count_boundaries_below(
        doc_id, boundaries
    ) + frames.count_boundaries_below(doc_id, boundaries, or_equal=True)
    bucket_id = let(
        F.when(doc_id.isNull(), -1).otherwise(range_index),
        lambda i: i * _NUM_SALTS + F.when(i % 2 != 0, salt).otherwise(0),
    )

    bucket_col = frames.temp_column_name()
    offset_col = frames.temp_column_name()
    bucketed_df = documents.withColumn(bucket_col, bucket_id)
    sizes = bucketed_df.groupBy(bucket_col).count().toArrow().sort_by(bucket_col)
    offsets = arrays.sizes_to_offsets(sizes["count"].to_numpy())
    offsets_df = spark.createDataFrame(
        pa.table({bucket_col: sizes[bucket_col], offset_col: offsets[:-1]})
    )

    # Sort every id's rows by salt, so the order does not depend on which ids are boundaries.
    bucket_row_number = F.row_number().over(
        Window.partitionBy(bucket_col).orderBy(doc_id, salt, text_hash)
    )
    numbered_df = bucketed_df.join(F.broadcast(offsets_df), bucket_col)
    numbered_df = numbered_df.withColumn(
        "row_number", F.col(offset_col) + bucket_row_number - 1
    )
    return numbered_df.drop(bucket_col, offset_col), int(offsets[-1])


def assign_shards(documents: DataFrame, shards: int, seed: int = 42) -> DataFrame:
    """Add ``row_number``, plus the ``shard`` and ``slot`` assigned by a :class:`FeistelShuffle`.

    Shard sizes differ by at most one row, and slots are contiguous from 0. Assignments depend only
    on the ids and the seed, not on how the input is stored or partitioned. Every row gets a unique
    (shard, slot) pair regardless of its text. Null ids are numbered first, and duplicate ids are
    ordered by text hash; the order of rows with the same id and text is unspecified.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    numbered_df, n_rows = assign_row_numbers(documents)
    shuffle = FeistelShuffle(n_rows, shards, seed)

    @F.arrow_udf("shard int, slot long")
    def compute_location(row_numbers: pa.Array) -> pa.Array:
        shard, slot = shuffle.place_of(row_numbers.to_numpy())
        return pa.StructArray.from_arrays(
            [shard.astype(np.int32), slot], ["shard", "slot"]
        )

    location_col = frames.temp_column_name()
    df = numbered_df.withColumn(location_col, compute_location("row_number"))
    return df.withColumns(
        {name: df[location_col][name] for name in ("shard", "slot")}
    ).drop(location_col)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write sharded rows to a new directory as Parquet, partitioned by ``shard``.

    Multiple tasks write each shard. Reading its files in name order yields rows in slot order.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
