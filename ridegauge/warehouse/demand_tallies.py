"""Incrementally maintain the hourly demand snapshot by retracting old trips and adding new ones.

Each group stores partial aggregates (counts and sums) alongside its metrics. Sums are decimal so
that retractions leave no rounding error. Very large values are summed separately by order of
magnitude, which avoids overflow and preserves the precision of smaller values.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegauge.functions.status import is_cancelled, is_completed, is_unserved
from ridegauge.operators.demand import request_hour
from ridegauge.operators.joins import union_all
from ridegauge.sources import files
from ridegauge.sources.tables import StoredTable
from ridegauge.warehouse import layout
from ridegauge.warehouse.corrections import ChangeSet, CurrentTrips

LARGE_VALUE_THRESHOLD = 1e9

_GROUP_KEYS = ("hour", "city", "zone_id", "h3_index")
_OUTCOME_PREDICATES = {
    "completed": is_completed,
    "cancelled": is_cancelled,
    "no_driver": is_unserved,
}
_COUNT_COLUMNS = ("requests", *_OUTCOME_PREDICATES)
# All measures except surge are averaged over completed trips only.
_MEASURE_COLUMNS = {
    "surge": "surge_multiplier",
    "fare": "fare_amount",
    "duration": "duration_min",
    "distance": "distance_km",
}


class DemandSnapshot:
    """Materialized :func:`~ridegauge.operators.demand.hourly_demand_cell` of :class:`CurrentTrips`.

    Each batch reads and rewrites only the affected day partitions, without scanning the trips table.
    """

    TRIP_COLUMNS = (
        *("trip_id", "request_time", "city", "zone_id", "h3_pickup", "status"),
        *_MEASURE_COLUMNS.values(),
    )

    def __init__(self, trips: CurrentTrips, path: str):
        """Open the snapshot at ``path``, building it from ``trips`` if it is new.

        ``trips`` must index ``TRIP_COLUMNS``, and all later updates must go through :meth:`merge`.
        """
        self.trips = trips
        empty_snapshot = _merge_partial_aggregates(
            _tallies(trips.table.read([]), 1), ""
        )
        self.table = StoredTable.for_rows(
            empty_snapshot, path, layout.DAY_PARTITION_COLUMNS
        )
        if not files.exists(self.table.spark, marker_path := f"{path}/_created"):
            self.table.overwrite(
                _merge_partial_aggregates(_tallies(trips.table.read(), 1), "")
            )
            files.write_text_file(self.table.spark, marker_path, "")

    def merge(self, updates: DataFrame) -> None:
        """Upsert a batch of trips and refresh the snapshot for their old and new request dates."""
        self.trips.merge(updates, self._refresh)

    def read(self) -> DataFrame:
        return self.table.read().drop(
            "tallies", "last_change", *layout.DAY_PARTITION_COLUMNS
        )

    def _refresh(self, change: ChangeSet) -> None:
        """Apply a change once. Rewrites are atomic, so any row with its name proves it was applied."""
        self.table.finish_rewrite()
        existing = self.table.read(change.days)
        if existing.filter(F.col("last_change") == change.name).count() == 0:
            existing_partials = existing.select(*_GROUP_KEYS, F.inline("tallies"))
            partials = union_all(
                [
                    existing_partials,
                    _tallies(change.added, 1),
                    _tallies(change.replaced, -1),
                ]
            )
            self.table.rewrite_partitions(
                _merge_partial_aggregates(partials, change.name), vacated=change.days
            )


def _tallies(trips: DataFrame, sign: int) -> DataFrame:
    """Return per-trip partial aggregates, with ``sign`` 1 to add trips or -1 to retract them."""

    def signed_indicator(condition: Column) -> Column:
        return F.when(condition, sign).otherwise(0)

    exprs = {
        name: signed_indicator(predicate())
        for name, predicate in _OUTCOME_PREDICATES.items()
    }
    for name, column in _MEASURE_COLUMNS.items():
        value = (
            F.col(column) if name == "surge" else F.when(is_completed(), F.col(column))
        )
        exponent = F.when(
            F.abs(value) >= LARGE_VALUE_THRESHOLD, F.floor(F.log10(F.abs(value)))
        ).otherwise(0)
        exprs[f"power_{name}"], exprs[f"count_{name}"] = exponent, signed_indicator(
            value.isNotNull()
        )
        exprs[f"sum_{name}"] = (sign * value / F.pow(10.0, exponent)).cast(
            "decimal(38,18)"
        )
    keys = request_hour(), "city", "zone_id", F.col("h3_pickup").alias("h3_index")
    partial_cols = (expr.alias(name) for name, expr in exprs.items())
    return trips.select(*keys, F.lit(sign).alias("requests"), *partial_cols)


def _merge_partial_aggregates(partials: DataFrame, change_id: str) -> DataFrame:
    """Return one row per non-empty group, with its metrics and merged partials (``tallies``)."""

    def mean(name: str) -> Column:
        total = F.sum(F.col(f"sum_{name}") * F.pow(10.0, f"power_{name}"))
        return F.try_divide(total, F.sum(f"count_{name}")).alias(f"avg_{name}")

    exponent_cols = [f"power_{name}" for name in _MEASURE_COLUMNS]
    additive_cols = [
        *_COUNT_COLUMNS,
        *(
            f"{prefix}_{name}"
            for prefix in ("count", "sum")
            for name in _MEASURE_COLUMNS
        ),
    ]
    aggregated = (
        partials.groupBy(*_GROUP_KEYS, *exponent_cols)
        .agg(*(F.sum(name).alias(name) for name in additive_cols))
        .filter(F.col("requests") > 0)
        .withColumn("tally", F.struct(*exponent_cols, *additive_cols))
        .groupBy(*_GROUP_KEYS)
        .agg(
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
            *map(mean, _MEASURE_COLUMNS),
            F.collect_list("tally").alias("tallies"),
            F.lit(change_id).alias("last_change"),
        )
    )
    return layout.with_day(aggregated, "hour")
