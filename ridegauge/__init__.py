"""Ride-hailing analytics on Spark: when, where and why demand exceeds supply."""

__version__ = "0.1.0"
