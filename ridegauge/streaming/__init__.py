"""Structured Streaming jobs that incrementally update stored tables.

Late-arriving rows are always processed, so no job uses a watermark. Every sink is idempotent,
which together with Spark checkpointing provides exactly-once semantics.
"""
