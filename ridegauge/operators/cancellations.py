"""Ride cancellation rates and breakdowns by cancelling party and reason."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridegauge.functions import times
from ridegauge.functions.logic import first_true_name
from ridegauge.functions.numeric import flag, percent, round_half_up
from ridegauge.functions.status import is_cancelled, is_completed, is_unserved
from ridegauge.operators.joins import join_groups
from ridegauge.operators.statistics import exact_quantiles
from ridegauge.operators.versions import deduplicate_by_key
from ridegauge.runtime import checkpoint

# Reason codes defined by the app. Any other text is reported as "other".
REASON_CODES = (
    "wait_too_long",
    "price",
    "wrong_pickup",
    "changed_mind",
    "driver_unavailable",
)

_SLOT_KEYS = ("zone_id", "city", "hour_of_day", "weekday")


def with_cancelling_party(trips: DataFrame, cancellations: DataFrame) -> DataFrame:
    """Add ``by_rider`` and ``by_driver``, true if that party has a cancellation for the trip.

    Cancellations are aggregated to one row per trip, so the join never fans out. If ``trips`` is
    skewed on one trip ID, adaptive query execution (AQE) splits that partition.
    """
    records = cancellations.dropna(subset="trip_id")
    party_flags = records.groupBy("trip_id").agg(
        F.bool_or(F.col("cancelled_by") == "rider").alias("by_rider"),
        F.bool_or(F.col("cancelled_by") == "driver").alias("by_driver"),
    )
    # AQE handles skew only in joins that read two shuffles directly. A plain join would reuse the
    # aggregate's partitioning; the null-safe join forces a reshuffle of the small aggregate.
    return join_groups(trips, party_flags, ["trip_id"], "left")


def _cancellation_rate_per_slot(trips: DataFrame, *extra_aggs: Column) -> DataFrame:
    cancelled_count = F.count_if(is_cancelled())
    return (
        trips.withColumn("hour_of_day", times.hour_of_day("request_time"))
        .withColumn("weekday", times.weekday_from_sunday("request_time"))
        .groupBy(*_SLOT_KEYS)
        .agg(
            F.count("*").alias("total_requests"),
            cancelled_count.alias("total_cancellations"),
            round_half_up(percent(cancelled_count, F.count("*")), 2).alias(
                "cancel_rate_pct"
            ),
            *extra_aggs,
        )
    )


def cancellation_rate(trips: DataFrame, cancellations: DataFrame) -> DataFrame:
    """Compute cancellation rates per zone, city, hour of day and weekday.

    The rider and driver shares use all requests as the denominator.
    """
    return _cancellation_rate_per_slot(
        with_cancelling_party(trips, cancellations),
        F.avg(flag(F.col("by_rider"))).alias("rider_cancel_share"),
        F.avg(flag(F.col("by_driver"))).alias("driver_cancel_share"),
    )


def top_cancellation_slots(trips: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the slots with the highest cancellation rate.

    The same zone and hour can appear once per city and weekday.
    """
    return (
        _cancellation_rate_per_slot(trips)
        .orderBy(F.desc("cancel_rate_pct"), *map(F.asc_nulls_last, _SLOT_KEYS))
        .limit(top_n)
        .drop("city", "weekday")
    )


def cancellation_patterns(cancellations: DataFrame, trips: DataFrame) -> DataFrame:
    """Count cancellations per city, party and reason, with median wait and mean ETA.

    Cancellations without a matching trip are excluded.
    """
    raw_code = F.col("cancel_reason")
    reason = F.when(
        raw_code.isNull() | raw_code.isin(*REASON_CODES), raw_code
    ).otherwise("other")
    keys = ["city", "cancelled_by", "reason"]
    records = cancellations.select(
        "trip_id",
        "cancelled_by",
        reason.alias("reason"),
        "wait_time_sec",
        "eta_at_request",
    )
    cities = deduplicate_by_key(trips.select("trip_id", "city"), ["trip_id"])
    matched = checkpoint(
        deduplicate_by_key(records, ["trip_id"]).join(cities, "trip_id").drop("trip_id")
    )
    city_total = F.sum("cancellations").over(Window.partitionBy("city"))
    counts = (
        matched.groupBy(*keys)
        .agg(
            F.count("*").alias("cancellations"),
            F.avg("eta_at_request").alias("avg_eta_sec"),
        )
        .withColumn("city_share", F.col("cancellations") / city_total)
    )
    medians = exact_quantiles(matched, "wait_time_sec", {"median_wait_sec": 0.5}, keys)
    return join_groups(counts, medians, keys, "left").select(
        *keys, "cancellations", "city_share", "median_wait_sec", "avg_eta_sec"
    )


def request_waterfall(trips: DataFrame, cancellations: DataFrame) -> DataFrame:
    """Count each city's requests by ``outcome``, with drop-off steps before completions.

    ``remain`` is the number of requests left after each step.
    """
    outcomes = {
        "no_driver": is_unserved(),
        "cancelled_by_rider": is_cancelled() & F.col("by_rider"),
        "cancelled_by_driver": is_cancelled() & F.col("by_driver"),
        "cancelled_by_unknown": is_cancelled(),
        "unknown_status": ~is_completed().eqNullSafe(True),
        "completed": is_completed(),
    }
    step = F.array_position(F.lit(list(outcomes)), F.col("outcome")).cast("int")
    city_window = Window.partitionBy("city")
    city_total = F.sum("requests").over(city_window)
    return (
        with_cancelling_party(trips, cancellations)
        .groupBy("city", first_true_name(outcomes).alias("outcome"))
        .agg(F.count("*").alias("requests"))
        .select("city", step.alias("step"), "outcome", "requests")
        .withColumn("share_pct", percent("requests", city_total))
        .withColumn(
            "remain", city_total - F.sum("requests").over(city_window.orderBy("step"))
        )
    )
