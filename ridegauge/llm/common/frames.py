"""DataFrame transformations that tolerate skewed keys."""

import json
import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridegauge.functions.logic import let
from ridegauge.operators.joins import ROW_OVERHEAD_BYTES
from ridegauge.runtime import BROADCAST_BYTES

# Join key for per-document results. The hash distinguishes different texts with the same id.
DOCUMENT_KEYS = ["doc_id", "text_hash"]


def temp_column_name() -> str:
    return f"_{uuid.uuid4().hex}"


def select_keyed_documents(documents: DataFrame, *columns: str | Column) -> DataFrame:
    """Select ``DOCUMENT_KEYS``, ``text`` and ``columns`` from rows with a non-null id and text."""
    non_null = documents.filter(F.col("doc_id").isNotNull() & F.col("text").isNotNull())
    key_cols = F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias(
        "text_hash"
    )
    return non_null.select(*key_cols, F.col("text").alias("text"), *columns)


def join_document_results(
    documents: DataFrame,
    results: DataFrame,
    derive_columns: Callable[[Column], Mapping[str, Column]],
    distinct: bool = False,
) -> DataFrame:
    """Left-join one result row per document and add or replace the columns derived from it.

    ``derive_columns`` receives that row as a struct, which is null for unmatched documents. With
    ``distinct``, rows are deduplicated by id and text without an extra shuffle.
    """
    key_col = temp_column_name()
    result_col = temp_column_name()
    key_type = "struct<doc_id:long,text_hash:long>"
    join_key = F.struct("doc_id", F.xxhash64("text")).cast(key_type)
    result_structs = results.select(
        F.struct(*DOCUMENT_KEYS).cast(key_type).alias(key_col),
        F.struct(*results.drop(*DOCUMENT_KEYS).columns).alias(result_col),
    )
    keyed = documents.withColumn(key_col, join_key)
    if distinct:
        # Each task deduplicates map-side before the join, so few duplicates are shuffled.
        row_num_col = temp_column_name()
        row_num = F.row_number().over(Window.partitionBy(key_col).orderBy(key_col))
        keyed = (
            keyed.withColumn(row_num_col, row_num)
            .filter(F.col(row_num_col) == 1)
            .drop(row_num_col)
        )
    joined = keyed.join(result_structs, key_col, "left")
    return joined.withColumns(dict(derive_columns(F.col(result_col)))).drop(
        key_col, result_col
    )


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    having: Column | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Add group aggregates to each row, keeping only the groups that satisfy ``having``.

    A window would shuffle a whole group into one task, so groups are pre-aggregated map-side and
    the aggregates are joined back. The rebalance hint gives them a separate shuffle, without which
    adaptive query execution would not split a skewed join key. ``df`` is read twice.
    """
    condition = F.lit(True) if having is None else having
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    groups = (
        df.groupBy(*keys).agg(condition.alias("_wanted"), *agg_exprs).filter("_wanted")
    )
    return df.join(groups.drop("_wanted").hint("rebalance"), list(keys))


def distinct_ids(materialized: DataFrame, column: str) -> DataFrame:
    """Return distinct ids for a semi-join, broadcasting small inputs to avoid a shuffle."""
    ids = materialized.select(column).distinct()
    can_broadcast = materialized.count() * ROW_OVERHEAD_BYTES <= BROADCAST_BYTES.value(
        materialized.sparkSession
    )
    return F.broadcast(ids) if can_broadcast else ids


def _array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal that, unlike ``F.lit``, sends all values to the JVM in one call."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def compute_id_boundaries(documents: DataFrame, n_ranges: int) -> list[int]:
    """Return sorted ids that split the documents into at most ``n_ranges`` similar-sized ranges."""
    if n_ranges < 2:
        return []
    quantiles = _array_literal([i / n_ranges for i in range(1, n_ranges)], "double")
    boundaries = F.percentile_approx(
        F.col("doc_id").cast("long"), quantiles, max(1000, 4 * n_ranges)
    )
    return sorted(set(documents.agg(boundaries).first()[0] or []))


def count_boundaries_below(
    value: Column, boundaries: Sequence[int], or_equal: bool = False
) -> Column:
    """Count the ascending ``boundaries`` below ``value`` by binary search. Return 0 for null."""
    boundary_array = _array_literal(boundaries, "long")
    strides = [F.lit(1 << bit) for bit in range(len(boundaries).bit_length(), -1, -1)]

    def advance(acc: Column, stride: Column) -> Column:
        boundary = F.get(boundary_array, acc + stride - 1)
        return F.when(
            boundary <= value if or_equal else boundary < value, acc + stride
        ).otherwise(acc)

    return F.aggregate(F.array(*strides), F.lit(0), advance)


def split_lines(text: Column) -> Column:
    """Split text on line feeds. Null or empty text yields one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def remove_lines(text: Column, line_indices: Column) -> Column:
    """Remove the lines at the zero-based ``line_indices``. A null array leaves the text as is."""

    def join_remaining(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_indices
        )
        return F.array_join(F.transform(remaining_indices, lambda i: lines[i]), "\n")

    return F.when(line_indices.isNull(), text).otherwise(
        let(split_lines(text), join_remaining)
    )
