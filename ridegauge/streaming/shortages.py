"""Driver shortage alerts backed by a counter table instead of the streaming state store.

The counter table has one row per driver per zone-hour, plus a row with a null ``driver_id`` for the
running request count. Updates are idempotent: repeated drivers are deduplicated, and each request
count records the last batch it includes, so a replayed batch is never counted twice.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridegauge.operators.joins import union_all
from ridegauge.runtime import checkpoint
from ridegauge.sources.tables import StoredTable
from ridegauge.sources.versioned import VersionedTable
from ridegauge.streaming.runner import BATCH_NUMBER
from ridegauge.warehouse import layout

ZONE_HOUR_KEYS = ("hour", "city", "zone_id")

_COUNTER_KEYS = (*ZONE_HOUR_KEYS, "driver_id")
_ZONE_HOUR_SCHEMA = (
    "hour timestamp, city string, zone_id string, month string, request_date date"
)
_COUNTER_SCHEMA = (
    f"{layout.HOUR_NUMBER} long, driver_id string, demand long, last_batch long"
)
_ALERT_SCHEMA = "demand long, supply long, gap long, ratio double, version long"


class ShortageMonitor:
    """Maintains the ``alerts`` table and a sibling counter table, both owned by a single stream."""

    def __init__(self, spark: SparkSession, path: str, max_ratio: float):
        counter_schema = StructType.fromDDL(f"{_ZONE_HOUR_SCHEMA}, {_COUNTER_SCHEMA}")
        empty_alerts = spark.createDataFrame(
            [], f"{_ZONE_HOUR_SCHEMA}, {_ALERT_SCHEMA}"
        )
        self._max_ratio = max_ratio
        self._tallies = StoredTable(
            spark, f"{path}_tallies", counter_schema, **layout.HOURLY_LAYOUT
        )
        self.alerts = VersionedTable.for_rows(
            empty_alerts,
            path,
            ZONE_HOUR_KEYS,
            "version",
            partition_by=layout.DAY_PARTITION_COLUMNS,
        )

    def merge(self, events: DataFrame) -> None:
        """Merge a numbered batch of zone-hour events, each with a ``trip`` or a ``driver_id``.

        Only the counters for the batch's hours are read. Counters are written last, so a replay
        before that write produces the same alerts. The alerts table is not read.
        """
        self._tallies.finish_rewrite()
        batch_counts = events.groupBy(*_COUNTER_KEYS, BATCH_NUMBER).agg(
            F.count("trip").alias("added")
        )
        increments = checkpoint(layout.with_hour(batch_counts, "hour"))
        partitions, hour_filter = self._tallies.clusters_of(increments)
        if not partitions:
            return
        counters = checkpoint(
            _merged(self._tallies.read(partitions).filter(hour_filter), increments)
        )
        alert_changes = checkpoint(self._judge(counters))
        self.alerts.change(
            alert_changes.filter("is_short"),
            removed=alert_changes.filter("NOT is_short"),
        )
        self._tallies.append(counters.filter("is_new"))
        if to_compact := list(filter(self._tallies.is_crowded, partitions)):
            latest = (
                self._tallies.read(to_compact)
                .groupBy(*_COUNTER_KEYS)
                .agg(*_max_aggregates("demand", "last_batch"))
            )
            self._tallies.rewrite_partitions(layout.with_hour(latest, "hour"))

    def _judge(self, counters: DataFrame) -> DataFrame:
        """Return the changed zone-hours that have a driver shortage before or after the batch."""

        def has_shortage(demand_col: str) -> Column:
            supply = F.count_if(
                F.col("driver_id").isNotNull() & F.col(demand_col).isNotNull()
            )
            return F.try_divide(F.sum(demand_col), supply) > self._max_ratio

        return (
            counters.groupBy(*ZONE_HOUR_KEYS, *layout.DAY_PARTITION_COLUMNS)
            .agg(
                F.sum("demand").alias("demand"),
                F.count("driver_id").alias("supply"),
                has_shortage("demand").alias("is_short"),
                has_shortage("before").alias("was_short"),
                F.bool_or("is_new").alias("has_changed"),
            )
            .filter("has_changed AND (is_short OR was_short)")
            .withColumn("gap", F.col("demand") - F.col("supply"))
            .withColumn("ratio", F.try_divide("demand", "supply"))
            .withColumn("version", F.col("demand") + F.col("supply"))
        )


def _max_aggregates(*columns: str) -> list[Column]:
    """Build a max aggregate per column. Counters never decrease, so the max is the latest value."""
    return [F.max(name).alias(name) for name in columns]


def _merged(existing: DataFrame, increments: DataFrame) -> DataFrame:
    """Apply a batch to the counters. ``before`` holds the previous demand, or null for a new key."""
    previous_demand = F.col("before")
    added = F.col("added")
    batch_id = F.col(BATCH_NUMBER)
    needs_update = previous_demand.isNull() | (
        (added > 0) & (F.col("last_batch") < batch_id)
    )
    return (
        union_all([existing.withColumnRenamed("demand", "before"), increments])
        .groupBy(*_COUNTER_KEYS)
        .agg(*_max_aggregates("before", "last_batch", "added", BATCH_NUMBER))
        .select(
            *_COUNTER_KEYS,
            previous_demand,
            needs_update.alias("is_new"),
            F.when(needs_update, F.zeroifnull(previous_demand) + added)
            .otherwise(previous_demand)
            .alias("demand"),
            F.greatest("last_batch", batch_id).alias("last_batch"),
        )
        .transform(layout.with_hour, "hour")
    )
