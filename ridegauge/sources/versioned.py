"""Merge-on-read tables that append changes as small files instead of rewriting existing data."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegauge.operators.joins import join_groups
from ridegauge.operators.versions import latest_per_key
from ridegauge.sources.tables import StoredTable

SETTLED = "settled"
CHANGED = "changed"
REMOVED = "removed"


def _with_row_state(rows: DataFrame, state: str) -> DataFrame:
    return rows.withColumn("row_state", F.lit(state))


@dataclass(frozen=True)
class VersionedTable:
    """A merge-on-read table exposing the row with the highest ``version`` per key and partition.

    Changes are appended and must be no older than the rows they replace. Applying a change is
    idempotent. Reads deduplicate only the changes and drop superseded base rows with an anti-join.
    A partition is compacted to its current rows once :meth:`~StoredTable.is_crowded` is true.
    """

    log: StoredTable
    keys: tuple[str, ...]
    version: str

    @classmethod
    def for_rows(
        cls,
        rows: DataFrame,
        path: str,
        keys: tuple[str, ...],
        version_col: str,
        **layout,
    ) -> "VersionedTable":
        """Define a table with the schema of ``rows``. See :meth:`StoredTable.for_rows` for layout."""
        return cls(
            StoredTable.for_rows(_with_row_state(rows, SETTLED), path, **layout),
            keys,
            version_col,
        )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot of the whole table or the given partitions."""
        log_df = self.log.read(partitions)
        state = F.col("row_state")
        keys = [*self.log.partition_by, *self.keys]
        changes_df = log_df.filter(state != SETTLED)
        unchanged_df = join_groups(
            log_df.filter(state == SETTLED), changes_df.select(keys), keys, "anti"
        )
        upserts_df = latest_per_key(changes_df, keys, self.version).filter(
            state == CHANGED
        )
        return unchanged_df.unionByName(upserts_df).drop("row_state")

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, which must have unique keys."""
        self.log.overwrite(_with_row_state(rows, SETTLED))

    def change(self, rows: DataFrame, removed: DataFrame | None = None) -> list[str]:
        """Upsert ``rows``, write tombstones for ``removed`` and return the affected partitions."""
        self.log.finish_rewrite()
        changes_df = _with_row_state(rows, CHANGED)
        if removed is not None:
            changes_df = changes_df.unionByName(
                _with_row_state(removed, REMOVED), allowMissingColumns=True
            )
        if partitions := self.log.partitions_of(changes_df):
            self.log.append(changes_df)
        if to_compact := list(filter(self.log.is_crowded, partitions)):
            self.compact(to_compact)
        return partitions

    def compact(self, partitions: Collection[str]) -> None:
        """Rewrite the given partitions, keeping only their current rows."""
        self.log.finish_rewrite()
        self.log.rewrite_partitions(
            _with_row_state(self.read(partitions), SETTLED), vacated=partitions
        )
