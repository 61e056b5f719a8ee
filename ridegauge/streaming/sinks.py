"""Idempotent, insert-only sink for streaming micro-batches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ridegauge.operators.versions import deduplicate_by_key
from ridegauge.sources.tables import StoredTable


def insert_new(table: StoredTable, batch: DataFrame, keys: Sequence[str]) -> None:
    """Append one row per key not yet in the table. A key must always map to the same cluster.

    Deduplicating against the target table avoids unbounded streaming state. The anti join reads
    only the clusters that the batch touches.
    """
    partitions, cluster_filter = table.clusters_of(batch)
    if partitions:
        existing = table.read(partitions).filter(cluster_filter)
        table.append(
            deduplicate_by_key(batch, keys).join(existing, list(keys), "left_anti")
        )
