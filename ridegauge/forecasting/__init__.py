"""Hourly demand forecasting for all zones in parallel.

A *series table* has key columns, ``hour`` and ``demand``, with one row per series and hour.
A *forecaster* takes a series table, its keys and a horizon, and returns the keys, ``step``,
``hour`` and ``yhat``. Trips are aggregated to hourly counts first, so series length depends on the
date range (8,760 rows per year) rather than on trip volume.
"""
