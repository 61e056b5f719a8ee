"""Order-dependent calculations for groups too large for one task.

A plain window sends a whole group to one task. These functions take a ``bucket`` expression that
is non-decreasing in the sort order, sort each bucket independently, and pass only one row per
bucket through the group-level window.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridegauge.operators.joins import LookupTable, union_all
from ridegauge.runtime import ROWS_PER_KEY

SAMPLES_PER_HOT_KEY = 200
NUMBERS_PER_BLOCK = 4096


def split_hot_keys(
    rows: DataFrame,
    key: str,
    bucket: Column,
    transform: Callable[[DataFrame, Column | None], DataFrame],
) -> DataFrame:
    """Apply an order-dependent transform to all rows, bucketing only the hot keys.

    Keys with at most ``spark.ridegauge.rowsPerKey`` rows are repartitioned once by key and passed
    to ``transform`` without a bucket. Rows of hot keys are deduplicated before the shuffle, so
    the result must not depend on duplicates.
    """
    hot_keys = LookupTable(_find_hot_keys(rows, key))
    if not hot_keys.size_in_bytes:
        return transform(rows.repartition(key), None)
    flagged = hot_keys.attach_to(rows, [key])
    regular_rows = (
        flagged.filter(F.col("_rows").isNull()).drop("_rows").repartition(key)
    )
    hot_rows = flagged.filter(F.col("_rows").isNotNull()).drop("_rows")
    return transform(regular_rows, None).unionByName(
        transform(hot_rows.distinct(), bucket)
    )


def _find_hot_keys(rows: DataFrame, key: str) -> DataFrame:
    # An estimate is enough: it only selects each key's code path, and both process all its rows.
    limit = ROWS_PER_KEY.value(rows.sparkSession)
    fraction = min(1.0, SAMPLES_PER_HOT_KEY / limit)
    counts = (
        rows.select(key)
        .sample(fraction, seed=0)
        .groupBy(key)
        .agg(F.count("*").alias("_rows"))
    )
    return counts.filter(F.col("_rows") > limit * fraction)


def with_running_sums(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    sum_cols: Sequence[str],
) -> DataFrame:
    """Add the inclusive running sum ``running_<col>`` and the group total ``total_<col>``."""
    rows = rows.withColumn("_bucket", bucket)
    group_window = Window.partitionBy(*keys).orderBy("_bucket")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bucket_offsets = (
        rows.groupBy(*keys, "_bucket")
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
        .select(
            *keys,
            "_bucket",
            F.lit(True).alias("_opening"),
            *(F.sum(name).over(preceding_window).alias(name) for name in sum_cols),
            *(
                F.sum(name).over(full_window).alias(f"total_{name}")
                for name in sum_cols
            ),
        )
    )
    running_window = (
        Window.partitionBy(*keys, "_bucket")
        .orderBy(F.asc_nulls_last("_opening"), *order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_sums = {
        f"running_{name}": F.sum(name).over(running_window) for name in sum_cols
    }
    totals = {
        f"total_{name}": F.max(f"total_{name}").over(running_window)
        for name in sum_cols
    }
    return (
        union_all([rows, bucket_offsets])
        .withColumns(running_sums | totals)
        .filter(F.col("_opening").isNull())
        .drop("_bucket", "_opening")
    )


def with_each_number(
    rows: DataFrame, name: str, first: Column, last: Column
) -> DataFrame:
    """Explode each row into one row per integer from ``first`` to ``last``, inclusive.

    Requires ``first <= last``. The range is generated in blocks, so an outlier date does not
    produce one huge array.
    """
    block_start = F.col("_block")
    blocks = F.sequence(first, last, F.lit(NUMBERS_PER_BLOCK))
    numbers = F.sequence(
        block_start, F.least(block_start + NUMBERS_PER_BLOCK - 1, last)
    )
    block_rows = rows.withColumn("_block", F.explode(blocks))
    return block_rows.withColumn(name, F.explode(numbers)).drop("_block")


def with_next(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column | None,
    name: str,
) -> DataFrame:
    """Add ``name``, the ``lead`` of the first ``order`` column (null for a group's last row).

    That order column must not contain nulls. Without a bucket, each group is sorted in one task.
    """
    column = order[0]
    if bucket is None:
        return rows.withColumn(
            name, F.lead(column).over(Window.partitionBy(*keys).orderBy(*order))
        )
    bucket_window = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    with_lead = rows.withColumn("_bucket", bucket).withColumns(
        {
            name: F.lead(column).over(bucket_window),
            "_first": F.first(column).over(bucket_window),
        }
    )
    is_last_in_bucket = F.col(name).isNull()
    next_bucket_first = F.lead("_first").over(
        Window.partitionBy(*keys).orderBy("_bucket")
    )
    boundary_rows = with_lead.filter(is_last_in_bucket).withColumn(
        name, next_bucket_first
    )
    return (
        with_lead.filter(~is_last_in_bucket)
        .unionByName(boundary_rows)
        .drop("_bucket", "_first")
    )
