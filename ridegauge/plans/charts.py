"""Datasets for the dashboard's charts and point maps."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from ridegauge.functions import times
from ridegauge.operators import charts, fares
from ridegauge.sources.extracts import load_table


def demand_time_series(
    spark: SparkSession, data_dir: str, width: timedelta = times.HOUR
) -> DataFrame:
    """Return total demand per time bucket (hourly by default), with a weekend flag."""
    return charts.demand_time_series(load_table(spark, data_dir, "trips"), width)


def weekday_hour_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a matrix of request counts by weekday and hour of day."""
    return charts.weekday_hour_matrix(load_table(spark, data_dir, "trips"))


def pickup_density_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 20,000 pickup points for the density heat map."""
    return charts.density_sample(load_table(spark, data_dir, "trips"))


def pickup_hour_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 30,000 completed pickups, labelled by hour of day for the animated map."""
    return charts.pickup_hour_frames(load_table(spark, data_dir, "trips"))


def fare_scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 10,000 trips for the fare vs. distance scatter plot."""
    return charts.fare_scatter_sample(load_table(spark, data_dir, "trips"))


def fare_regression_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 100 points along the regression line of fare on distance."""
    return fares.sample_fitted_line(
        fares.fare_distance_fit(load_table(spark, data_dir, "trips"))
    )
