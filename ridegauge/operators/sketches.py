"""Approximate aggregates from fixed-size sketches, for when exact ones would shuffle every trip."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegauge.functions import times
from ridegauge.functions.numeric import finite
from ridegauge.functions.status import is_completed

MEASURES = ("fare_amount", "duration_min", "distance_km")
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Every input task can emit a sketch for a hot key, so these are pre-merged in this many buckets.
MERGE_BUCKETS = 64


def _merge_bucket() -> Column:
    return F.pmod(F.spark_partition_id(), F.lit(MERGE_BUCKETS))


def approx_active_users(trips: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct riders and drivers per city by day, week and month.

    Daily Theta sketches are built once and rolled up into weeks and months. Counts are exact up to
    ``2 ** precision`` distinct ids, and beyond that have a standard error of about 0.8%.
    """

    def build_sketch(name: str) -> Column:
        # Hash the ids first because sketches ignore empty strings.
        return F.theta_sketch_agg(
            F.when(F.col(name).isNotNull(), F.xxhash64(name)), precision
        )

    def estimate_count(name: str) -> Column:
        return F.theta_sketch_estimate(F.theta_union_agg(name, precision)).alias(name)

    bucketed = trips.withColumns(
        {"day": times.utc_date("request_time"), "part": _merge_bucket()}
    )
    daily = bucketed.groupBy("city", "day", "part").agg(
        F.count("*").alias("requests"),
        build_sketch("rider_id").alias("riders"),
        build_sketch("driver_id").alias("drivers"),
    )
    return (
        daily.withColumns(
            {"week": F.trunc("day", "week"), "month": F.trunc("day", "month")}
        )
        .unpivot(
            ["city", "requests", "riders", "drivers"],
            ["day", "week", "month"],
            "period",
            "period_start",
        )
        .groupBy("period", "period_start", "city")
        .agg(
            F.sum("requests").alias("requests"),
            estimate_count("riders"),
            estimate_count("drivers"),
        )
    )


def approx_trip_quantiles(
    trips: DataFrame,
    quantiles: Mapping[str, float] = QUANTILES,
    sketch_size: int = 4_096,
) -> DataFrame:
    """Estimate quantiles of completed trips per zone and measure using KLL sketches.

    Each quantile is an observed value from its group. Results are exact up to ``sketch_size``
    values, and beyond that the rank error is typically below 0.05%.
    """

    def summarize(name: str) -> Column:
        sketch = F.kll_sketch_agg_double(finite(name), sketch_size)
        return F.struct(F.count(finite(name)).alias("n"), sketch.alias("sketch")).alias(
            name
        )

    estimates = [
        F.kll_sketch_get_quantile_double(F.col("sketch"), F.lit(fraction)).alias(name)
        for name, fraction in quantiles.items()
    ]
    return (
        trips.filter(is_completed())
        .select("zone_id", _merge_bucket().alias("part"), *MEASURES)
        .groupBy("zone_id", "part")
        .agg(*map(summarize, MEASURES))
        .unpivot("zone_id", list(MEASURES), "measure", "summary")
        .filter(F.col("summary.n") > 0)
        .groupBy("zone_id", "measure")
        .agg(
            F.sum("summary.n").alias("n"),
            F.kll_merge_agg_double("summary.sketch", sketch_size).alias("sketch"),
        )
        .select("zone_id", "measure", "n", *estimates)
    )
