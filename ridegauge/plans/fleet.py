"""Reports on driver supply and utilization."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from ridegauge.functions import times
from ridegauge.operators import status_log, supply, utilization
from ridegauge.sources.extracts import load_table


def hourly_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active and available drivers for each zone and hour with a status update.

    Does not write a snapshot.
    """
    return supply.hourly_supply(load_table(spark, data_dir, "drivers"))


def supply_by_unit(
    spark: SparkSession, data_dir: str, width: timedelta = times.HOUR
) -> DataFrame:
    """Count active and available drivers per time bucket (hourly by default), zone and city."""
    return supply.supply_by_unit(load_table(spark, data_dir, "drivers"), width=width)


def driver_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip count, earnings and the share of time spent driving per driver and city."""
    return utilization.driver_utilization(load_table(spark, data_dir, "trips"))


def city_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean trip count, utilization and earnings of each city's drivers."""
    return utilization.city_utilization(driver_utilization(spark, data_dir))


def driver_idle_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute idle minutes between trips per driver and day."""
    return utilization.driver_idle_time(load_table(spark, data_dir, "trips"))


def driver_status_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute idle and busy driver-minutes per zone and hour from the status log."""
    return status_log.driver_status_minutes(load_table(spark, data_dir, "drivers"))


def driver_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the status log into driver shifts, with the share of each spent on trips."""
    return status_log.driver_shifts(load_table(spark, data_dir, "drivers"))
