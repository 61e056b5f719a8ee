"""Runnable jobs. Each takes a SparkSession and the extracts directory, and returns a DataFrame.

Jobs that write output also take an ``output_dir``, which defaults to a new subdirectory of the
cluster's shared directory. ``sql/`` contains DuckDB reference queries for most jobs, and the tests
validate job output against them.
"""
