"""Exact distinct driver counts over any period, computed from the supply snapshot's bitmaps.

The input has a ``request_date``, location keys, a ``word`` index, and 64-bit ``active`` and
``available`` bitmaps with one bit per driver. Unions, intersections and cardinalities are computed
per word, which avoids rescanning driver reports and distributes even the largest city across many
tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SET_NAMES = ("active", "available")


def _bitmap_cardinality(bitmap: Column, prefix: str) -> Column:
    return F.sum(F.bit_count(bitmap)).alias(f"{prefix}_drivers")


def _bitmap_difference(left: Column, right: Column) -> Column:
    return left.bitwiseAND(F.bitwise_not(right))


def drivers_by_period(bitmaps: DataFrame, keys: Sequence[str] = ("city",)) -> DataFrame:
    """Count distinct active and available drivers per day, week (starting Monday) and month.

    Periods with no driver reports are omitted.
    """
    day = F.col("request_date")
    union_aggs = [F.bit_or(name).alias(name) for name in _SET_NAMES]
    period_starts = {
        "day": day,
        "week": F.trunc(day, "week"),
        "month": F.trunc(day, "month"),
    }
    period_cols = ["period", "period_start"]
    return (
        bitmaps.groupBy(day, *keys, "word")
        .agg(*union_aggs)
        .withColumns(period_starts)
        .unpivot([*keys, "word", *_SET_NAMES], list(period_starts), *period_cols)
        .groupBy(*period_cols, *keys, "word")
        .agg(*union_aggs)
        .groupBy(*period_cols, *keys)
        .agg(*(_bitmap_cardinality(F.col(name), name) for name in _SET_NAMES))
    )


def driver_retention(bitmaps: DataFrame, keys: Sequence[str] = ("city",)) -> DataFrame:
    """Compute weekly driver retention and churn per location, omitting weeks with no reports there.

    An active driver is retained if active in that location the previous week, new if never active
    there before, and returned otherwise. Lapsed drivers were active the previous week but not the
    current one. ``retention`` is the fraction of the previous week's drivers who were retained, or
    null if that week had no active drivers.
    """
    week = F.col("week_start")
    bitmap = F.col("active")
    null_bitmap = F.lit(None).cast("long")
    # Also emit each word for the following week, which may have no row if all its drivers lapsed.
    stacked = F.stack(
        F.lit(2), week, bitmap, null_bitmap, F.date_add(week, 7), null_bitmap, bitmap
    )
    week_window = Window.partitionBy(*keys, "word").orderBy(week)
    history_window = week_window.rowsBetween(Window.unboundedPreceding, -1)
    curr, prev, history = map(F.zeroifnull, ("now", "before", "ever"))
    retained = F.col("retained_drivers")
    lapsed = F.col("lapsed_drivers")
    return (
        bitmaps.groupBy(
            F.trunc("request_date", "week").alias("week_start"), *keys, "word"
        )
        .agg(F.bit_or("active").alias("active"))
        .select(*keys, "word", stacked.alias("week_start", "now", "before"))
        .groupBy(week, *keys, "word")
        .agg(F.bit_or("now").alias("now"), F.bit_or("before").alias("before"))
        .withColumn("ever", F.bit_or("now").over(history_window))
        .groupBy(week, *keys)
        .agg(
            _bitmap_cardinality(curr, "active"),
            _bitmap_cardinality(curr.bitwiseAND(prev), "retained"),
            _bitmap_cardinality(
                _bitmap_difference(curr.bitwiseAND(history), prev), "returned"
            ),
            _bitmap_cardinality(_bitmap_difference(curr, history), "new"),
            _bitmap_cardinality(_bitmap_difference(prev, curr), "lapsed"),
            F.count("now").alias("words"),
        )
        .filter(F.col("words") > 0)
        .drop("words")
        .withColumn("retention", F.try_divide(retained, retained + lapsed))
    )
