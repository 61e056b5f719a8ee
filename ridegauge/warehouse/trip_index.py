"""Hash index for looking up stored trip versions without a full scan.

Entries are sorted by ``slot``, a trip ID hash range holding about a thousand trips, and are written
in small row groups. A lookup pushes its slot filter down to the scan, so Parquet dictionary
filtering skips row groups with no matching slot. Entries are also partitioned by ``bucket``, a
wider hash range, so a small lookup opens only a few files.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegauge.functions.numeric import uniform_hash
from ridegauge.operators.versions import latest_per_key
from ridegauge.sources import files
from ridegauge.sources.tables import COMPACTED_SHARE, StoredTable
from ridegauge.warehouse.layout import BUCKET_PARTITION_COLUMNS

TRIPS_PER_BUCKET = 4_000_000
TRIPS_PER_SLOT = 1_000
SLOTS_PER_ROW_GROUP = 4

# A longer IN list would bloat the query plan, so batches with more slots fall back to a full scan.
MAX_PUSHED_SLOTS = 100_000


class TripIndex:
    """Index keyed by ``trip_id``, where the entry with the highest ``update_id`` is current.

    New entries are appended to a single ``recent`` directory. The index is rebuilt, with resized
    slots and buckets, only once that grows to a quarter of the size of ``settled``. Rebuilds
    alternate between two directories and write the ``_layout`` commit marker last, so an
    interrupted rebuild leaves the previous index active.
    """

    def __init__(
        self, entries_df: DataFrame, path: str, trips_per_bucket: int = TRIPS_PER_BUCKET
    ):
        """Open the index at ``path`` using the columns of ``entries_df``. Nothing is written."""
        self._spark = entries_df.sparkSession
        self._path = path
        self._columns = entries_df.columns
        self._trips_per_bucket = trips_per_bucket
        self._read_layout()
        self._schema = self._placed(entries_df, 1).schema

    @property
    def is_built(self) -> bool:
        return self._generation >= 0

    def rebuild(self, entries_df: DataFrame, row_count: int) -> None:
        """Rebuild the index from roughly ``row_count`` entries, which must have unique trip IDs."""
        self._generation += 1
        self._buckets = row_count // self._trips_per_bucket + 1
        self._slots = row_count // TRIPS_PER_SLOT + 1
        try:
            settled, recent = self._tables()
            settled.overwrite(self._placed(entries_df, self._buckets))
            if files.exists(self._spark, recent.path):
                recent.overwrite(recent.read([]))
            layout = f"{self._generation} {self._buckets} {self._slots}"
            files.write_text_file(
                self._spark, f"{self._path}/{self._generation % 2}/_layout", layout
            )
        finally:
            self._read_layout()

    def find(self, trip_ids_df: DataFrame) -> DataFrame:
        """Return the latest entry for each given trip ID that exists in the index."""
        settled, recent = self._tables()
        recent.finish_rewrite()
        bucket_slots_df = (
            self._placed(trip_ids_df, self._buckets).select("bucket", "slot").distinct()
        )
        bucket_slots = bucket_slots_df.limit(MAX_PUSHED_SLOTS + 1).collect()
        if len(bucket_slots) > MAX_PUSHED_SLOTS:
            candidates_df = settled.read().union(recent.read())
        else:
            partitions = {f"bucket={bucket}" for bucket, _ in bucket_slots}
            slots = ", ".join(str(slot) for _, slot in bucket_slots) or "NULL"
            candidates_df = (
                settled.read(partitions)
                .union(recent.read())
                .filter(f"slot IN ({slots})")
            )
        # A semi join avoids shuffling the entries when the batch is small enough to broadcast.
        return self._current(candidates_df.join(trip_ids_df, "trip_id", "left_semi"))

    def add(self, entries_df: DataFrame) -> None:
        """Append newer entries, compacting if needed. This operation is idempotent."""
        settled, recent = self._tables()
        recent.finish_rewrite()
        recent.append(self._placed(entries_df, 1))
        if recent.is_crowded("bucket=0"):
            if recent.size() > COMPACTED_SHARE * settled.size():
                combined_df = settled.read().union(recent.read())
                self.rebuild(self._current(combined_df), combined_df.count())
            else:
                recent.rewrite_partitions(self._placed(self._current(recent.read()), 1))

    def _read_layout(self) -> None:
        markers = (
            files.read_text_file(self._spark, f"{self._path}/{subdir}/_layout")
            for subdir in (0, 1)
        )
        layouts = [tuple(map(int, marker.split())) for marker in markers if marker]
        self._generation, self._buckets, self._slots = max(layouts, default=(-1, 1, 1))

    def _tables(self) -> list[StoredTable]:
        return [
            StoredTable(
                self._spark,
                f"{self._path}/{self._generation % 2}/{name}",
                self._schema,
                partition_by=BUCKET_PARTITION_COLUMNS,
                cluster_by="slot",
                rows_per_group=SLOTS_PER_ROW_GROUP * TRIPS_PER_SLOT,
            )
            for name in ("settled", "recent")
        ]

    def _current(self, entries_df: DataFrame) -> DataFrame:
        return latest_per_key(
            entries_df.select(self._columns), ["trip_id"], "update_id"
        )

    def _placed(self, entries_df: DataFrame, buckets: int) -> DataFrame:
        trip_hash = uniform_hash("trip_id")
        range_counts = {"bucket": buckets, "slot": self._slots}
        return entries_df.withColumns(
            {name: F.floor(trip_hash * n) for name, n in range_counts.items()}
        )
