"""Reports on fares, distances and durations."""

from pyspark.sql import DataFrame, SparkSession

from ridegauge.functions.numeric import with_finite_numbers
from ridegauge.operators import fares, sketches, statistics, trip_measures
from ridegauge.sources.extracts import load_table


def fare_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fare statistics per zone and hour of day."""
    return fares.fare_analysis(load_table(spark, data_dir, "trips"))


def revenue_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate completed trips and revenue per payment type and city."""
    return fares.revenue_by_payment(load_table(spark, data_dir, "trips"))


def fare_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weekly fares per zone, with and without surge pricing."""
    return fares.fare_trends(load_table(spark, data_dir, "trips"))


def fare_distance_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares regression of fare on distance for completed trips."""
    fit = fares.fare_distance_fit(load_table(spark, data_dir, "trips"))
    return fit.select("trips", "slope", "intercept", "r2")


def fare_zscore_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the z-score of each trip's fare within its pickup zone."""
    trips = load_table(spark, data_dir, "trips").select(
        "trip_id", "zone_id", "fare_amount"
    )
    return statistics.with_zscore(
        with_finite_numbers(trips), "fare_amount", ["zone_id"]
    )


def iqr_filter(
    spark: SparkSession,
    data_dir: str,
    column: str = "fare_amount",
    multiplier: float = 3.0,
) -> DataFrame:
    """Keep trips whose ``column`` value (fare by default) is within the IQR outlier bounds."""
    inliers = statistics.remove_iqr_outliers(
        load_table(spark, data_dir, "trips"), column, multiplier
    )
    return inliers.select("trip_id", "request_time", "status", "zone_id", column)


def trip_outliers(
    spark: SparkSession, data_dir: str, max_zscore: float = 3.0
) -> DataFrame:
    """Return completed trips whose absolute fare or duration z-score exceeds ``max_zscore``."""
    return trip_measures.trip_outliers(load_table(spark, data_dir, "trips"), max_zscore)


def trip_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of trip duration and distance, with cumulative shares."""
    return trip_measures.trip_distributions(load_table(spark, data_dir, "trips"))


def approx_trip_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of fare, duration and distance per zone."""
    return sketches.approx_trip_quantiles(load_table(spark, data_dir, "trips"))
