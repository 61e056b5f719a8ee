"""Exact quantiles, z-scores and outlier bounds, without collecting a group in one task."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ridegauge.functions import ColumnOrName
from ridegauge.functions.numeric import finite, is_finite, magnitude_bucket
from ridegauge.operators.joins import join_groups, join_lookup


def _with_magnitude_bucket(df: DataFrame, column: str) -> DataFrame:
    return df.filter(is_finite(column)).withColumn("_bucket", magnitude_bucket(column))


def bucket_counts(
    df: DataFrame, column: str, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute ``count`` and ``extra_aggs`` per bucket (first pass of :func:`exact_quantiles`)."""
    return (
        _with_magnitude_bucket(df, column)
        .groupBy(*keys, "_bucket")
        .agg(F.count("*").alias("count"), *extra_aggs)
    )


def exact_quantiles(
    df: DataFrame,
    column: str,
    quantiles: Mapping[str, float],
    keys: Sequence[str] = (),
    lazy: bool = False,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Compute the named quantiles of each group's finite values, using linear interpolation.

    Spark's ``percentile`` holds a group's distinct values in one task's memory. Here one pass
    counts values in narrow buckets, and a second sorts only the buckets containing a target rank.
    The first pass runs eagerly so that the second can filter out other rows before the shuffle.
    With ``lazy`` (required for views), nothing runs until the result is read. Pass precomputed
    :func:`bucket_counts` as ``counts`` to reuse them.
    """
    value = F.col("_value")
    count = F.col("count")
    position = F.col("_place")
    values = _with_magnitude_bucket(df, column).select(
        *keys, F.col(column).cast("double").alias("_value"), "_bucket"
    )
    counts = bucket_counts(df, column, keys) if counts is None else counts
    target_buckets = _locate_quantile_positions(counts, keys, quantiles.values())
    join_fn = join_groups if lazy else join_lookup
    bucket_window = Window.partitionBy(*keys, "_fraction", "_bucket").orderBy(value)
    ranked = (
        join_fn(values, target_buckets, [*keys, "_bucket"])
        .filter(position.isNotNull())
        .groupBy(*target_buckets.columns, value)
        .count()
        .withColumn("_through", F.sum(count).over(bucket_window))
    )

    def interpolate(fraction: float) -> Column:
        is_target = F.col("_fraction") == fraction
        running_count = F.col("_through")
        lower, upper = (
            F.max(
                F.when(
                    is_target & rank.between(running_count - count, running_count - 1),
                    value,
                )
            )
            for rank in (F.floor(position), F.ceil(position))
        )
        return lower + (upper - lower) * F.max(
            F.when(is_target, position - F.floor(position))
        )

    return ranked.groupBy(*keys).agg(
        *(interpolate(q).alias(name) for name, q in quantiles.items())
    )


def _locate_quantile_positions(
    counts: DataFrame, keys: Sequence[str], fractions: Iterable[float]
) -> DataFrame:
    """Find the buckets each quantile needs, with ``_place`` as its offset from the bucket start.

    A quantile that falls between two buckets has a row for each.
    """
    count, position = F.col("count"), F.col("_place")
    group_window = Window.partitionBy(*keys, "_fraction")
    group_position = (F.sum(count).over(group_window) - 1) * F.col("_fraction")
    bucket_offset = F.sum(count).over(group_window.orderBy("_bucket")) - count
    return (
        counts.select(*keys, "_bucket", "count")
        .withColumn("_fraction", F.explode(F.lit(sorted(set(map(float, fractions))))))
        .withColumn("_place", group_position - bucket_offset)
        .filter((position > -1) & (position < count))
        .drop("count")
    )


def remove_iqr_outliers(
    df: DataFrame, column: str, multiplier: float = 3.0
) -> DataFrame:
    """Keep rows with ``column`` in ``[Q1 - multiplier * IQR, Q3 + multiplier * IQR]``.

    Both bounds are inclusive. Rows without a finite value are dropped.
    """
    q1, q3 = exact_quantiles(df, column, {"lower": 0.25, "upper": 0.75}).first()
    if q1 is None:
        return df.limit(0)
    # Literal bounds allow predicate pushdown to the scan.
    margin = multiplier * (q3 - q1)
    return df.filter(
        is_finite(column) & F.col(column).between(q1 - margin, q3 + margin)
    )


def zscore_stats(value: ColumnOrName, over: WindowSpec | None = None) -> Column:
    """Build an aggregate (or window) struct of the group statistics used by :func:`zscore`."""
    value = finite(value)
    mean, stddev, min_value, max_value = (
        agg_fn(value) if over is None else agg_fn(value).over(over)
        for agg_fn in (F.avg, F.stddev_samp, F.min, F.max)
    )
    is_constant = stddev.isNotNull() & (min_value == max_value)
    return F.struct(
        mean.alias("mean"), stddev.alias("deviation"), is_constant.alias("constant")
    )


def zscore(
    value: ColumnOrName, stats: Column, if_constant: float | None = 0.0
) -> Column:
    """Compute a z-score from the mean and sample standard deviation in :func:`zscore_stats`.

    Returns null for groups with fewer than two values, and ``if_constant`` for groups with two or
    more values that are all equal.
    """
    score = F.try_divide(finite(value) - stats["mean"], stats["deviation"])
    return F.when(stats["constant"], F.lit(if_constant).cast("double")).otherwise(score)


def with_zscore(
    df: DataFrame, column: str, keys: Sequence[str] = (), output_col: str = "zscore"
) -> DataFrame:
    """Standardize a column within each group, or over the whole table.

    The statistics are aggregated first and then joined back, which avoids sorting the rows.
    """
    stats = df.groupBy(*keys).agg(zscore_stats(column).alias("_spread"))
    if keys:
        with_stats = join_lookup(df, stats, keys)
    else:
        with_stats = df.withColumn("_spread", stats.scalar())
    return with_stats.withColumn(output_col, zscore(column, F.col("_spread"))).drop(
        "_spread"
    )
