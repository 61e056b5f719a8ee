"""As-of joins: match each row to the latest reading at or before its timestamp.

Each reading is converted to a validity interval, which is exploded into the time buckets it
overlaps. Rows are then matched to readings with an equi-join on the join keys and the bucket.
The large side is never sorted, and is not shuffled if the intervals are small enough to broadcast.
Otherwise, bucketing and salting the hottest buckets distribute a skewed key across many tasks.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegauge.functions import times
from ridegauge.functions.logic import all_not_null
from ridegauge.operators.joins import join_lookup
from ridegauge.operators.ordered import with_each_number, with_next

BUCKETS_PER_BLOCK = 720


def join_asof(
    df: DataFrame,
    time_col: str,
    readings: DataFrame,
    reading_time_col: str,
    keys: Sequence[str],
    max_age: timedelta,
    bucket_width: timedelta = times.HOUR,
) -> DataFrame:
    """Left-join each row to the latest reading with the same keys at or before its timestamp.

    The reading's columns are null if there is no match or it is older than ``max_age``. The row
    count is preserved, and null keys or timestamps never match. Timestamp ties resolve to the
    reading with the greatest values. ``bucket_width`` affects only performance and should be close
    to the typical interval between readings.
    """
    if max_age < timedelta(0):
        raise ValueError("the greatest age of a reading cannot be negative")
    reading_keys = [*keys, reading_time_col]
    valid_from = F.col(reading_time_col)
    valid_to = F.col("_until")
    expiry = F.unix_micros(valid_from) + max_age // timedelta(microseconds=1)
    first, last = (
        times.bucket_number(ts, bucket_width) for ts in (valid_from, valid_to)
    )
    intervals = (
        readings.filter(all_not_null(reading_keys))
        .groupBy(*reading_keys)
        .agg(F.max(F.struct(*readings.drop(*reading_keys).columns)).alias("_reading"))
        .transform(
            with_next,
            keys,
            [reading_time_col],
            F.floor(first / BUCKETS_PER_BLOCK),
            "_next",
        )
        .withColumn(
            "_until", F.timestamp_micros(F.least(expiry, F.unix_micros("_next") - 1))
        )
        .transform(with_each_number, "_bucket", first, last)
        .select(*reading_keys, "_reading.*", "_until", "_bucket")
    )
    return join_lookup(
        df.withColumn("_bucket", times.bucket_number(time_col, bucket_width)),
        intervals,
        [*keys, "_bucket"],
        where=F.col(time_col).between(valid_from, valid_to),
    ).drop("_until", "_bucket")
