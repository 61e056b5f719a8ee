"""Top-N selection and sampling of tens of thousands of rows from a table of any size.

A plain sort with a limit of N sends N rows from every partition to one task. These functions
compute a cutoff first and sort only the rows within it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegauge import settings
from ridegauge.functions import ColumnOrName
from ridegauge.functions.numeric import uniform_hash
from ridegauge.operators.versions import deduplicate_by_key
from ridegauge.runtime import checkpoint

OVERSAMPLING = 2

_BUCKET_COUNT_SCHEMA = "struct<bucket: bigint, count: bigint>"


def take_ordered(
    df: DataFrame, order: Sequence[ColumnOrName], bucket: Column, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows sorted by ``order``.

    ``bucket`` must be an integer expression that is non-decreasing in that order.
    """
    bucket_counts = (
        df.groupBy(bucket.alias("bucket")).count().orderBy("bucket").limit(limit)
    )

    def accumulate_bucket(acc: Column, entry: Column) -> Column:
        updated = F.struct(
            entry["bucket"], (acc["count"] + entry["count"]).alias("count")
        )
        return F.when(acc["count"] >= limit, acc).otherwise(
            updated.cast(_BUCKET_COUNT_SCHEMA)
        )

    initial = F.struct(F.lit(None), F.lit(0)).cast(_BUCKET_COUNT_SCHEMA)
    sorted_counts = F.sort_array(F.collect_list(F.struct("bucket", "count")))
    cutoff = bucket_counts.agg(
        F.aggregate(sorted_counts, initial, accumulate_bucket)["bucket"]
    )
    return df.filter(bucket <= cutoff.scalar()).orderBy(*order).limit(limit)


def deterministic_sample(
    df: DataFrame, key: str, size: int, seed: int = settings.SEED
) -> DataFrame:
    """Uniformly sample exactly ``size`` keys (all if there are fewer), returning one row per key.

    Keys are ranked by a seeded hash, so row order, partitioning and duplicates have no effect.
    """
    key_hash = uniform_hash(F.lit(seed), key)
    approx_key_count = df.agg(F.approx_count_distinct(key)).first()[0]
    fraction = OVERSAMPLING * size / max(approx_key_count, 1)
    while True:
        candidates = checkpoint(
            deduplicate_by_key(df.filter(key_hash < fraction), [key])
        )
        if fraction >= 1 or candidates.count() >= size:
            return candidates.orderBy(key_hash, key).limit(size)
        fraction *= OVERSAMPLING
