"""Event flags and demand uplift for local events such as concerts and matches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegauge.functions import times
from ridegauge.functions.numeric import uplift_percent
from ridegauge.operators.periods import count_in_periods, with_overlap_flag


def with_event_flag(rows: DataFrame, local_events: DataFrame, time: str) -> DataFrame:
    """Add ``is_event_hour``: 1 if an event in the row's zone overlaps the row's hour, else 0."""
    return with_overlap_flag(rows, time, local_events, "zone_id", "is_event_hour")


def event_demand_uplift(
    local_events: DataFrame,
    trips: DataFrame,
    baseline_hours: int = times.HOURS_PER_WEEK,
) -> DataFrame:
    """Compare zone requests during each event with the same period ``baseline_hours`` earlier."""
    event_keys = ["event_id", "zone_id", "event_type"]
    offset_hours = F.when(F.col("is_baseline"), -baseline_hours).otherwise(0)
    periods = local_events.withColumn(
        "is_baseline", F.explode(F.lit([False, True]))
    ).select(
        *event_keys,
        "is_baseline",
        times.add_hours("start_time", offset_hours).alias("start_time"),
        times.add_hours("end_time", offset_hours).alias("end_time"),
    )
    counts = count_in_periods(
        trips, "request_time", periods, "zone_id", {"trips": F.lit(True)}
    )
    return (
        counts.groupBy(*event_keys)
        .agg(
            F.sum(F.when(~F.col("is_baseline"), F.col("trips"))).alias("requests"),
            F.sum(F.when(F.col("is_baseline"), F.col("trips"))).alias(
                "baseline_requests"
            ),
        )
        .withColumn("uplift_pct", uplift_percent("requests", "baseline_requests"))
    )
