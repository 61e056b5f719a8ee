"""Fare statistics for completed trips, and how fares vary with distance, time and surge."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridegauge import settings
from ridegauge.functions import times
from ridegauge.functions.numeric import finite, flag, is_finite, round_half_up
from ridegauge.functions.status import is_completed
from ridegauge.operators.joins import join_groups
from ridegauge.operators.statistics import bucket_counts, exact_quantiles
from ridegauge.runtime import checkpoint

# Longer trips are rare outliers that would skew the regression, so they are excluded from it.
FIT_DISTANCE_LIMIT_KM = 50.0


def _round_to_cents(amount: Column | str) -> Column:
    return round_half_up(amount, 2)


def _filter_metered_trips(trips: DataFrame) -> DataFrame:
    return trips.filter(
        is_completed() & is_finite("fare_amount") & is_finite("distance_km")
    )


def filter_paid_trips(trips: DataFrame) -> DataFrame:
    """Return completed trips with a positive fare and distance."""
    return _filter_metered_trips(trips).filter(
        (F.col("fare_amount") > 0) & (F.col("distance_km") > 0)
    )


def filter_trips_for_fit(
    trips: DataFrame, limit_km: float = FIT_DISTANCE_LIMIT_KM
) -> DataFrame:
    """Return completed trips with a finite fare and a distance below ``limit_km``."""
    return _filter_metered_trips(trips).filter(F.col("distance_km") < limit_km)


def fare_analysis(trips: DataFrame, lazy: bool = False) -> DataFrame:
    """Compute fare statistics for :func:`filter_paid_trips` per zone, city and hour of day.

    The median is exact; ``lazy`` is passed to :func:`exact_quantiles`. The other statistics are
    aggregated in its first pass, so the trips are scanned only twice.
    """
    keys = ["zone_id", "city", "hour_of_day"]
    paid_trips = filter_paid_trips(trips).withColumn(
        "hour_of_day", times.hour_of_day("request_time")
    )
    fare = F.col("fare_amount")
    distance = F.col("distance_km")
    buckets = bucket_counts(
        paid_trips,
        "fare_amount",
        keys,
        F.sum(fare).alias("fares"),
        F.var_pop(fare).alias("variance"),
        F.min(fare).alias("min_fare"),
        F.max(fare).alias("max_fare"),
        F.sum(distance).alias("distances"),
        F.sum(fare / distance).alias("rates"),
        F.sum(finite("surge_multiplier")).alias("surges"),
        F.count(finite("surge_multiplier")).alias("surges_known"),
    )
    buckets = buckets if lazy else checkpoint(buckets)

    window = Window.partitionBy(*keys)
    count = F.col("count")
    n = F.sum("count")
    mean_diff = F.col("fares") / count - F.sum("fares").over(window) / n.over(window)
    sums_of_squares = buckets.withColumn(
        "squares", count * (F.col("variance") + mean_diff**2)
    )
    fare_stats = sums_of_squares.groupBy(*keys).agg(
        _round_to_cents(F.sum("fares") / n).alias("avg_fare"),
        _round_to_cents(F.sqrt(F.try_divide(F.sum("squares"), n - 1))).alias(
            "stddev_fare"
        ),
        F.min("min_fare").alias("min_fare"),
        F.max("max_fare").alias("max_fare"),
        _round_to_cents(F.sum("distances") / n).alias("avg_distance_km"),
        _round_to_cents(F.sum("rates") / n).alias("avg_fare_per_km"),
        F.try_divide(F.sum("surges"), F.sum("surges_known")).alias(
            "avg_surge_multiplier"
        ),
    )
    medians = exact_quantiles(
        paid_trips, "fare_amount", {"median": 0.5}, keys, lazy, buckets
    )
    return join_groups(fare_stats, medians, keys).select(
        *keys,
        "avg_fare",
        _round_to_cents("median").alias("median_fare"),
        "stddev_fare",
        "min_fare",
        "max_fare",
        "avg_distance_km",
        "avg_fare_per_km",
        "avg_surge_multiplier",
    )


def revenue_by_payment(trips: DataFrame) -> DataFrame:
    """Aggregate completed trips and revenue per payment type and city. Refunds reduce revenue."""
    fare = finite("fare_amount")
    return (
        trips.filter(is_completed())
        .groupBy("payment_type", "city")
        .agg(
            F.count("*").alias("trips"),
            _round_to_cents(F.sum(fare)).alias("total_revenue"),
            _round_to_cents(F.avg(fare)).alias("avg_fare"),
        )
    )


def fare_trends(
    trips: DataFrame, threshold: float = settings.SURGE_THRESHOLD
) -> DataFrame:
    """Aggregate weekly fares per zone and surge flag, and add the previous week's fare per km."""
    weekly_fares = (
        filter_paid_trips(trips)
        .groupBy(
            "zone_id",
            F.trunc(times.utc_date("request_time"), "week").alias("week_start"),
            flag(finite("surge_multiplier") > threshold).alias("is_surge"),
        )
        .agg(
            F.count("*").alias("trips"),
            F.avg("fare_amount").alias("avg_fare"),
            (F.sum("fare_amount") / F.sum("distance_km")).alias("fare_per_km"),
        )
    )
    prev_week_window = (
        Window.partitionBy("zone_id", "is_surge")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    return weekly_fares.withColumn(
        "previous_fare_per_km", F.first("fare_per_km").over(prev_week_window)
    )


def fare_distance_fit(trips: DataFrame) -> DataFrame:
    """Return one row with the least-squares fit of fare on distance, R-squared and distance range.

    The coefficients are null without two distinct distances; R-squared is 1 if all fares are equal.
    """
    distance = F.col("distance_km")
    fare = F.col("fare_amount")
    is_defined = F.min(distance) < F.max(distance)
    slope = F.when(
        is_defined, F.try_divide(F.covar_pop(distance, fare), F.var_pop(distance))
    )
    explained_variance_ratio = F.try_divide(
        slope * F.covar_pop(distance, fare), F.var_pop(fare)
    )
    r2 = F.when(is_defined & (F.min(fare) == F.max(fare)), 1.0).otherwise(
        explained_variance_ratio
    )
    return filter_trips_for_fit(trips).agg(
        F.count("*").alias("trips"),
        slope.alias("slope"),
        (F.avg(fare) - slope * F.avg(distance)).alias("intercept"),
        r2.alias("r2"),
        F.min(distance).alias("shortest_km"),
        F.max(distance).alias("longest_km"),
    )


def sample_fitted_line(fit: DataFrame, points: int = 100) -> DataFrame:
    """Return evenly spaced points on a :func:`fare_distance_fit` line, including both endpoints."""
    distance_range = F.col("longest_km") - F.col("shortest_km")
    distance = F.col("shortest_km") + distance_range * F.col("point") / (points - 1)
    return (
        fit.filter(F.col("trips") > 0)
        .withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
        .select(
            "point",
            distance.alias("distance_km"),
            (F.col("intercept") + F.col("slope") * distance).alias("predicted_fare"),
        )
    )
