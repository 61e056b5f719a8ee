"""Predicates on trip and driver status. Comparisons are exact and case-sensitive."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_completed() -> Column:
    return F.col("status") == "completed"


def is_cancelled() -> Column:
    return F.col("status") == "cancelled"


def is_unserved() -> Column:
    return F.col("status") == "no_driver"


def is_available() -> Column:
    """Check whether the driver is online and waiting for a trip."""
    return F.col("current_status") == "online"


def is_busy() -> Column:
    """Check whether the driver is on a trip."""
    return F.col("current_status") == "on_trip"


def is_working() -> Column:
    return is_available() | is_busy()
