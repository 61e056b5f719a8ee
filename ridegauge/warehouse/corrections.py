"""Incrementally upsert trip corrections, at a cost proportional to the batch size."""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegauge.functions.numeric import with_finite_numbers
from ridegauge.operators.versions import latest_per_key, deduplicate_by_key
from ridegauge.sources import files
from ridegauge.sources.schemas import TRIPS
from ridegauge.sources.versioned import VersionedTable
from ridegauge.warehouse import layout
from ridegauge.warehouse.trip_index import TRIPS_PER_BUCKET, TripIndex


def to_base_versions(trips: DataFrame) -> DataFrame:
    """Add a null ``update_id`` so these trips never supersede an update or an existing trip."""
    return trips.withColumn("update_id", F.lit(None).cast("long"))


@dataclass(frozen=True)
class ChangeSet:
    """A batch's new versions, the index entries they replaced, and the day partitions of both.

    An interrupted change set is replayed under the same ``name`` before any later one.
    """

    name: str
    added: DataFrame
    replaced: DataFrame
    days: list[str]


class CurrentTrips:
    """The latest version of each trip, partitioned by request month and date.

    The highest ``update_id`` takes precedence, and any update supersedes the original, whose id is
    null. Merges are therefore idempotent, and batches may arrive out of order.

    A merge looks up each trip's current partition and version in a :class:`TripIndex`. It appends
    newer versions to ``table``, plus a tombstone in the old partition of any trip whose date
    changed. The trips table is not scanned.
    """

    def __init__(
        self,
        base_trips: DataFrame,
        path: str,
        indexed: Sequence[str] = (),
        trips_per_bucket: int = TRIPS_PER_BUCKET,
    ):
        """Open the table at ``path``, initializing it from ``base_trips`` if it is new.

        The table keeps the trip columns present in ``base_trips``. The ``indexed`` columns are also
        stored in the index so that a :class:`ChangeSet` can report their previous values.
        """
        self._spark = base_trips.sparkSession
        self._pending = f"{path}/_pending"
        self._columns = [*base_trips.columns, "update_id"]
        self._indexed = list(
            dict.fromkeys(
                ["trip_id", "update_id", *layout.DAY_PARTITION_COLUMNS, *indexed]
            )
        )

        base_versions = self._as_stored(
            to_base_versions(deduplicate_by_key(base_trips, TRIPS.key))
        )
        self.table = VersionedTable.for_rows(
            base_versions,
            f"{path}/table",
            TRIPS.key,
            "update_id",
            partition_by=layout.DAY_PARTITION_COLUMNS,
        )
        self._index = TripIndex(
            base_versions.select(self._indexed), f"{path}/index", trips_per_bucket
        )
        if not self._index.is_built:
            self.table.overwrite(base_versions)
            index_entries = self.table.log.read().select(self._indexed)
            self._index.rebuild(index_entries, base_trips.count())

    def read(self) -> DataFrame:
        return self.table.read()

    def merge(
        self, updates: DataFrame, on_change: Callable[[ChangeSet], None] | None = None
    ) -> None:
        """Upsert a batch of updates and pass any resulting changes to ``on_change``.

        Upserts are staged before the table changes, so the next merge can finish an interrupted one.
        """
        latest = latest_per_key(updates.select(self._columns), TRIPS.key, "update_id")
        latest = self._as_stored(latest)
        old_entry = F.struct(*self._indexed).alias("old")
        staging_reader = self._spark.read.schema(latest.select("*", old_entry).schema)

        def apply_pending() -> None:
            if change_id := files.read_text_file(
                self._spark, f"{self._pending}/name.txt"
            ):
                self._apply(
                    change_id,
                    staging_reader.parquet(f"{self._pending}/winners"),
                    on_change,
                )
                files.write_text_file(self._spark, f"{self._pending}/name.txt", "")

        apply_pending()
        existing = self._index.find(updates.select("trip_id")).select(
            "trip_id", old_entry
        )
        new_version = F.col("update_id")
        old_version = F.col("old.update_id")
        is_newer = F.col("old").isNull() | F.coalesce(
            new_version > old_version, new_version.isNotNull()
        )
        upserts = latest.join(existing, "trip_id", "left").filter(is_newer)
        upserts.write.parquet(f"{self._pending}/winners", mode="overwrite")
        files.write_text_file(
            self._spark, f"{self._pending}/name.txt", uuid.uuid4().hex
        )
        apply_pending()

    def _apply(
        self,
        change_id: str,
        upserts: DataFrame,
        on_change: Callable[[ChangeSet], None] | None,
    ) -> None:
        moved_trips = upserts.filter(F.col("request_date") != F.col("old.request_date"))
        tombstones = moved_trips.select(
            "trip_id",
            "update_id",
            *(f"old.{name}" for name in layout.DAY_PARTITION_COLUMNS),
        )
        if partitions := self.table.change(upserts, tombstones):
            if on_change:
                replaced = upserts.filter(F.col("old").isNotNull()).select("old.*")
                on_change(
                    ChangeSet(change_id, upserts.drop("old"), replaced, partitions)
                )
            self._index.add(upserts.select(self._indexed))

    @staticmethod
    def _as_stored(versions: DataFrame) -> DataFrame:
        return layout.with_derived_columns(with_finite_numbers(versions), TRIPS)
