"""Assign sequential ids at scale, without sorting the rows or moving them to one partition."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridegauge.operators.joins import join_lookup
from ridegauge.runtime import checkpoint

# Number of low bits that monotonically_increasing_id uses for the row index within a partition.
_ROW_BITS = 33


def with_sequential_ids(df: DataFrame, id_col: str, start: int) -> DataFrame:
    """Add ``id_col`` with consecutive ids from ``start``, in the current row order.

    Rows are numbered within each partition and offset by the preceding partitions' sizes. A
    checkpoint keeps the ids stable, since recomputing the DataFrame could change the row order.
    """
    indexed_df = checkpoint(df.withColumn("_place", F.monotonically_increasing_id()))
    indexed_df = indexed_df.withColumn("_partition", F.shiftright("_place", _ROW_BITS))
    offset = F.sum("count").over(Window.orderBy("_partition")) - F.col("count")
    offsets = (
        indexed_df.groupBy("_partition")
        .count()
        .select("_partition", offset.alias("_before"))
    )
    row_id = F.col("_before") + F.col("_place") % 2**_ROW_BITS + start
    numbered_df = join_lookup(indexed_df, offsets, ["_partition"]).withColumn(
        id_col, row_id
    )
    return numbered_df.drop("_place", "_partition", "_before")
