"""Match timestamped events to time periods, which may overlap or be arbitrarily long."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridegauge.functions.numeric import flag
from ridegauge.functions.times import MICROS_PER_HOUR, epoch_hour
from ridegauge.operators.joins import join_lookup, union_all
from ridegauge.operators.ordered import with_running_sums

# Timelines are partitioned into blocks of this many hours, so no task gets a key's full history.
BLOCK_HOURS = 720


def count_in_periods(
    events: DataFrame,
    time_col: str,
    periods: DataFrame,
    key: str,
    conditions: Mapping[str, Column],
) -> DataFrame:
    """Count the events with a matching ``key`` in each period ``[start_time, end_time)``.

    ``conditions`` maps output column names to the condition an event must meet. The result has one
    row per distinct combination of the periods' other columns, with counts summed over those
    periods. Empty or reversed periods and null keys contribute zero.

    To avoid a range join on the periods, their boundaries split each key's timeline into slots.
    Events are counted per slot before the shuffle, and a period's count is the running sum at its
    end minus the running sum at its start.
    """
    group_cols = [
        name for name in periods.columns if name not in ("start_time", "end_time")
    ]
    boundaries = periods.select(
        *group_cols,
        F.stack(
            F.lit(2),
            F.lit(-1),
            "start_time",
            F.lit(1),
            F.greatest("start_time", "end_time"),
        ).alias("sign", "at"),
    )
    slot_counts = (
        _with_slots(events, time_col, boundaries.select(key, "at"), key)
        .groupBy(key, "at")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            )
        )
    )
    # A boundary sorts before the slot it starts, so its running sum excludes that slot.
    timeline = union_all([boundaries, slot_counts]).withColumn(
        "is_slot", F.col("sign").isNull()
    )
    block = F.floor(epoch_hour("at") / BLOCK_HOURS)
    running_sums = with_running_sums(
        timeline, [key], ["at", "is_slot"], block, list(conditions)
    )
    period_counts = [
        F.coalesce(F.sum(F.col("sign") * F.col(f"running_{name}")), F.lit(0)).alias(
            name
        )
        for name in conditions
    ]
    return (
        running_sums.filter(~F.col("is_slot")).groupBy(*group_cols).agg(*period_counts)
    )


def _with_slots(
    events: DataFrame, time_col: str, boundaries: DataFrame, key: str
) -> DataFrame:
    """Add ``at``, the latest period boundary or hour start at or before each event."""
    hour_window = Window.partitionBy(key, "_hour").orderBy("at")
    slots = (
        boundaries.distinct()
        .withColumn("_hour", epoch_hour("at"))
        .withColumn("_until", F.lead("at").over(hour_window))
    )
    event_time = F.col(time_col)
    slot_end = F.col("_until")
    joined = join_lookup(
        events.filter(F.col(key).isNotNull()).withColumn("_hour", epoch_hour(time_col)),
        slots,
        [key, "_hour"],
        where=(F.col("at") <= event_time)
        & (slot_end.isNull() | (event_time < slot_end)),
    )
    hour_start = F.timestamp_micros(F.col("_hour") * MICROS_PER_HOUR)
    return joined.withColumn("at", F.coalesce("at", hour_start))


def with_overlap_flag(
    df: DataFrame, time_col: str, periods: DataFrame, key: str, output_col: str
) -> DataFrame:
    """Add ``output_col``: 1 if a period ``[start_time, end_time)`` with the same key overlaps the
    hour containing ``time_col``, else 0. No rows are added or dropped.
    """
    hour = epoch_hour(time_col)
    joined = join_lookup(
        df.withColumn("_block", F.floor(hour / BLOCK_HOURS)),
        _merge_covered_intervals(periods, key),
        [key, "_block"],
        where=hour.between(F.col("_first"), F.col("_last")),
    )
    flagged = joined.withColumn(output_col, flag(F.col("_first").isNotNull()))
    return flagged.drop("_block", "_first", "_last")


def _merge_covered_intervals(periods: DataFrame, key: str) -> DataFrame:
    """Return the covered hours per key and block as disjoint intervals ``[_first, _last]``."""
    inclusive_end = F.timestamp_micros(F.unix_micros("end_time") - 1)
    first_hour = F.col("_first")
    last_hour = F.col("_last")
    blocks = F.sequence(
        F.floor(first_hour / BLOCK_HOURS), F.floor(last_hour / BLOCK_HOURS)
    )
    preceding_window = (
        Window.partitionBy(key, "_block")
        .orderBy(first_hour, last_hour)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        periods.filter(
            F.col(key).isNotNull() & (F.col("end_time") > F.col("start_time"))
        )
        .select(
            key,
            epoch_hour("start_time").alias("_first"),
            epoch_hour(inclusive_end).alias("_last"),
        )
        .groupBy(key, "_first")
        .agg(F.max(last_hour).alias("_last"))
        .withColumn("_block", F.explode(blocks))
        .withColumn(
            "_first",
            F.greatest(first_hour, F.max(last_hour).over(preceding_window) + 1),
        )
        .filter(first_hour <= last_hour)
    )
