"""Hourly supply snapshot that stays exact with late-arriving data, without storing raw reports.

Distinct counts are not additive, but sets can be merged. Each driver gets a permanent surrogate
key, and the drivers in a zone-hour are stored as a sparse bitmap of those keys, with one row per
64-bit word in use. Words are pre-aggregated with ``bit_or`` before the shuffle, and a hot zone's
words are spread across tasks. New keys are assigned city by city to keep each zone's bitmap dense.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridegauge.functions import times
from ridegauge.functions.status import is_available, is_working
from ridegauge.operators.joins import join_lookup, union_all
from ridegauge.operators.numbering import with_sequential_ids
from ridegauge.runtime import checkpoint
from ridegauge.sources.tables import StoredTable
from ridegauge.warehouse import layout

WORD_BITS = 64

_GROUP_KEYS = ("hour", "city", "zone_id")
_STATUS_PREDICATES = {"active": is_working, "available": is_available}
_GROUP_SCHEMA = "hour timestamp, city string, zone_id string"
_DAY_PARTITION_SCHEMA = "month string, request_date date"


class SupplySnapshot:
    """Materialized :func:`~ridegauge.operators.supply.hourly_supply` of all reports merged so far.

    Merges are idempotent, and batches may arrive in any order. An interrupted batch must be
    replayed, either before or after other batches.
    """

    def __init__(self, spark: SparkSession, path: str):
        """Open the snapshot at ``path``. A new snapshot starts empty."""

        def open_table(name: str, ddl: str, **options) -> StoredTable:
            return StoredTable(
                spark, f"{path}/{name}", StructType.fromDDL(ddl), **options
            )

        counts_ddl = f"{_GROUP_SCHEMA}, active_drivers long, available_drivers long, {_DAY_PARTITION_SCHEMA}"
        bitmap_ddl = f"{_GROUP_SCHEMA}, word long, active long, available long, {_DAY_PARTITION_SCHEMA}"
        self.table = open_table(
            "hourly_supply", counts_ddl, partition_by=layout.DAY_PARTITION_COLUMNS
        )
        self._sets = open_table(
            "driver_sets",
            f"{bitmap_ddl}, {layout.HOUR_NUMBER} long",
            **layout.HOURLY_LAYOUT,
        )
        self._numbers = open_table("driver_numbers", "driver_id string, number long")

    def read(self) -> DataFrame:
        return self.table.read().drop(*layout.DAY_PARTITION_COLUMNS)

    def driver_sets(self) -> DataFrame:
        """Return the bitmaps for :mod:`~ridegauge.operators.driver_sets`. A word may span rows."""
        return self._sets.read()

    def merge(self, reports_df: DataFrame) -> None:
        """Merge a batch, reading only its day partitions and overwriting those that change.

        Bitmaps are written last, so a replay before then finds the same additions and partitions.
        """
        self._sets.finish_rewrite()
        statuses_df = checkpoint(
            reports_df.withColumn("hour", times.hour_start("driver_status_ts"))
            .groupBy(*_GROUP_KEYS, "driver_id")
            .agg(
                *(
                    F.bool_or(predicate()).alias(name)
                    for name, predicate in _STATUS_PREDICATES.items()
                )
            )
        )
        self._number_new_drivers(statuses_df)
        stored_df = self._sets.read(
            self.table.partitions_of(layout.with_day(statuses_df, "hour"))
        )
        merged_df = checkpoint(_merged(stored_df, self._as_bits(statuses_df)))
        additions_df = merged_df.filter("is_new")
        if changed_partitions := self.table.partitions_of(additions_df):
            counts = (
                F.sum(F.bit_count(name)).alias(f"{name}_drivers")
                for name in _STATUS_PREDICATES
            )
            grouped = merged_df.filter(self.table.is_in(changed_partitions)).groupBy(
                *_GROUP_KEYS, *layout.DAY_PARTITION_COLUMNS
            )
            self.table.overwrite_partitions(grouped.agg(*counts))
            self._sets.append(additions_df)
            if partitions_to_compact := list(
                filter(self._sets.is_crowded, changed_partitions)
            ):
                self._sets.rewrite_partitions(
                    _merged(self._sets.read(partitions_to_compact))
                )

    def _number_new_drivers(self, statuses_df: DataFrame) -> None:
        existing_df = self._numbers.read()
        active_df = statuses_df.filter(F.col("active") & F.col("driver_id").isNotNull())
        city_hashes_df = active_df.groupBy("driver_id").agg(
            F.min(F.xxhash64("city")).alias("home")
        )
        if not (
            new_df := checkpoint(
                city_hashes_df.join(existing_df, "driver_id", "left_anti")
            )
        ).isEmpty():
            next_number = existing_df.agg(
                F.coalesce(F.max("number") + 1, F.lit(0))
            ).first()[0]
            sorted_df = new_df.orderBy("home", "driver_id")
            self._numbers.append(with_sequential_ids(sorted_df, "number", next_number))

    def _as_bits(self, statuses_df: DataFrame) -> DataFrame:
        """Encode drivers as bits. Inactive drivers emit an empty word 0 to preserve their group."""
        numbered_df = join_lookup(statuses_df, self._numbers.read(), ["driver_id"])
        word_index = F.when(F.col("active"), F.expr(f"number div {WORD_BITS}"))
        bitmask = F.expr(f"shiftleft(1L, int(number % {WORD_BITS}))")
        status_bits = (
            F.when(F.col(name), bitmask).alias(name) for name in _STATUS_PREDICATES
        )
        return numbered_df.select(
            *_GROUP_KEYS, word_index.alias("word"), *status_bits
        ).fillna(0, ["word", *_STATUS_PREDICATES])


def _merged(stored_df: DataFrame, *incoming_dfs: DataFrame) -> DataFrame:
    """Merge bitmaps into one row per group and word. ``is_new`` flags new or changed words."""
    stored_columns = {f"stored_{name}": F.col(name) for name in _STATUS_PREDICATES}

    def is_unchanged(name: str) -> Column:
        return F.bit_or(name).eqNullSafe(F.bit_or(f"stored_{name}"))

    grouped = union_all([stored_df.withColumns(stored_columns), *incoming_dfs]).groupBy(
        *_GROUP_KEYS, "word"
    )
    is_new = ~(is_unchanged("active") & is_unchanged("available"))
    merged_df = grouped.agg(
        *(F.bit_or(name).alias(name) for name in _STATUS_PREDICATES),
        is_new.alias("is_new"),
    )
    return layout.with_hour(merged_df, "hour")
