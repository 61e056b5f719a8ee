"""Read, write and maintain Parquet tables."""

import re
from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridegauge.runtime import WRITES_PER_PARTITION, default_settings
from ridegauge.sources import files

COMPACTED_SHARE = 0.25

# Estimated cost of opening a file, expressed as the equivalent number of bytes read.
_OPENING_BYTES = 1024 * 1024

_END_OF_NOTE = "end"

# File creation dominates the cost of small writes, so parallelize them across all cores too.
_SPREAD_SMALL_WRITES = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}

# Spark part file names contain the task number and the write's UUID.
_WRITE_ID = re.compile(r"part-\d+-([0-9a-f-]{36})")


@dataclass(frozen=True)
class StoredTable:
    """A Parquet table with a known schema and optional partitioning.

    Partitions are identified by directory name, e.g. ``month=2024_02``. Partition columns hold
    calendar periods or bucket numbers, so the partition count stays low regardless of table size.
    Concurrent writers are not supported.

    Rows are rebalanced by the partition columns before writing to avoid small files. Disable
    ``gather`` to skip this shuffle when each task already covers only a few partitions.

    ``cluster_by`` names a finer-grained time column used to sort each file. Filters on it can skip
    row groups and pages, without the small files that finer partitioning would create.
    ``rows_per_group`` limits the row group size for tables read with highly selective filters.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: tuple[str, ...] = ()
    gather: bool = True
    cluster_by: str | None = None
    rows_per_group: int | None = None

    @classmethod
    def for_rows(
        cls, rows: DataFrame, path: str, partition_by: tuple[str, ...] = (), **layout
    ) -> "StoredTable":
        """Define a table with the schema of ``rows`` without writing any data."""
        return cls(rows.sparkSession, path, rows.schema, partition_by, **layout)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or the given partitions without listing files in any others.

        Missing tables and partitions are treated as empty.
        """
        if partitions is None:
            paths = [self.path] if files.exists(self.spark, self.path) else []
        else:
            paths = files.filter_existing_paths(
                self.spark, map(self._folder, partitions)
            )
        reader = (
            self.spark.read.option("basePath", self.path) if paths else self.spark.read
        )
        return reader.schema(self.schema).parquet(*paths).select(*self.schema.names)

    def size(self) -> int:
        """Return the table size in bytes, excluding data staged by the last rewrite."""
        return files.get_total_size(self.spark, self.path) - files.get_total_size(
            self.spark, self._pending_rows
        )

    def is_crowded(self, partition: str) -> bool:
        """Check whether a partition needs compaction.

        It must contain files from more than ``spark.ridegauge.writesPerPartition`` writes, and the
        smaller writes combined must cost at least 25% as much to read as the largest. This bounds
        write amplification regardless of partition size.
        """
        max_writes = WRITES_PER_PARTITION.value(self.spark)
        partition_dir = self._folder(partition)
        if files.count_entries(self.spark, partition_dir) <= max_writes:
            return False
        read_costs = Counter()
        for name, size in files.list_sizes(self.spark, partition_dir).items():
            if match := _WRITE_ID.match(name):
                read_costs[match[1]] += size + _OPENING_BYTES
        return len(read_costs) > max_writes and read_costs.total() >= (
            1 + COMPACTED_SHARE
        ) * max(read_costs.values())

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the sorted names of the partitions that ``rows`` belong to."""
        partitions_df = (
            rows.select(*self.partition_by).distinct().select(self._partition())
        )
        return sorted(name for (name,) in partitions_df.collect())

    def is_in(self, partitions: Collection[str]) -> Column:
        """Build a predicate that matches rows in the given partitions."""
        return self._partition().isin(list(partitions))

    def clusters_of(self, rows: DataFrame) -> tuple[list[str], Column]:
        """Return the partition names for ``rows`` and a filter on their ``cluster_by`` values."""
        clusters_df = rows.select(*self.partition_by, self.cluster_by).distinct()
        clusters = clusters_df.select(self._partition(), self.cluster_by).collect()
        # Unlike ``isin``, a SQL expression needs only one JVM call regardless of list length.
        in_list = (
            ", ".join(f"{value}L" for _, value in clusters if value is not None)
            or "NULL"
        )
        return sorted({name for name, _ in clusters}), F.expr(
            f"{self.cluster_by} IN ({in_list})"
        )

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the whole table."""
        self._write(rows, "overwrite", partitionOverwriteMode="static")

    def append(self, rows: DataFrame) -> None:
        self._write(rows, "append")

    def overwrite_partitions(
        self, rows: DataFrame, vacated: Collection[str] = ()
    ) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite).

        Partitions listed in ``vacated`` are truncated if they receive no rows.
        """
        existing = {
            name for name in vacated if files.exists(self.spark, self._folder(name))
        }
        to_truncate = existing and existing - set(self.partitions_of(rows))
        self._write(rows, "overwrite", partitionOverwriteMode="dynamic")
        for partition in to_truncate:
            empty_df = rows.drop(*self.partition_by).limit(0)
            empty_df.write.parquet(self._folder(partition), mode="overwrite")

    def rewrite_partitions(
        self, rows: DataFrame, vacated: Collection[str] = ()
    ) -> None:
        """Safely run :meth:`overwrite_partitions` with rows derived from the same partitions.

        Spark does not replace partition directories atomically, so an interruption could lose
        data. The new rows are staged first, along with a manifest that lets
        :meth:`finish_rewrite` retry the overwrite.
        """
        rows.write.parquet(self._pending_rows, mode="overwrite")
        files.write_text_file(
            self.spark, self._pending_note, "\n".join([*vacated, _END_OF_NOTE])
        )
        self.finish_rewrite()

    def finish_rewrite(self) -> None:
        """Complete any pending rewrite. Call this before computing the next one."""
        *vacated, last_line = files.read_text_file(
            self.spark, self._pending_note
        ).split("\n")
        if last_line == _END_OF_NOTE:
            staged_df = self.spark.read.schema(self.schema).parquet(self._pending_rows)
            self.overwrite_partitions(staged_df, vacated)
            files.write_text_file(self.spark, self._pending_note, "")

    @property
    def _pending_rows(self) -> str:
        return f"{self.path}/_rewrite/rows"

    @property
    def _pending_note(self) -> str:
        return f"{self.path}/_rewrite/pending.txt"

    def _folder(self, partition: str) -> str:
        return f"{self.path}/{partition}"

    def _partition(self) -> Column:
        segments = [
            F.concat(F.lit(f"{name}="), F.col(name).cast("string"))
            for name in self.partition_by
        ]
        return F.concat_ws("/", *segments)

    def _write(self, rows: DataFrame, mode: str, **options: str) -> None:
        rows = rows.select(*self.schema.names)
        if should_rebalance := self.partition_by and self.gather:
            # Unlike repartitioning, rebalancing splits a skewed partition across multiple tasks.
            rows = rows.hint("rebalance", *self.partition_by)
        if self.cluster_by:
            rows = rows.sortWithinPartitions(*self.partition_by, self.cluster_by)
        if self.rows_per_group:
            options["parquet.block.row.count.limit"] = str(self.rows_per_group)
        with default_settings(
            rows.sparkSession, _SPREAD_SMALL_WRITES if should_rebalance else {}
        ):
            rows.write.options(**options).parquet(
                self.path, mode, list(self.partition_by)
            )


def overwrite_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and read it back."""
    table = StoredTable.for_rows(rows, path)
    table.overwrite(rows)
    return table.read()
