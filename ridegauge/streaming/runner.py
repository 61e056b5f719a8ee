"""Run streaming queries continuously or until all available data is processed."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridegauge.runtime import default_settings
from ridegauge.sources.tables import StoredTable, overwrite_table
from ridegauge.sources.versioned import VersionedTable

BATCH_NUMBER = "batch_number"

# State never expires here, so use RocksDB to keep it on disk rather than on the executor heap.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def await_completion(query: StreamingQuery) -> None:
    """Wait for a self-terminating query to finish, stopping it if the wait is interrupted."""
    try:
        query.awaitTermination()
    finally:
        query.stop()


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame, its target table and its micro-batch writer.

    Sinks read each micro-batch more than once. With ``stateful``, the batch is first materialized
    in the checkpoint directory so that it passes through the state store only once.
    With ``numbered``, rows get a ``batch_number`` column that is stable across replays.
    """

    rows: DataFrame
    table: StoredTable | VersionedTable
    write_batch: Callable[[DataFrame], object]
    stateful: bool = False
    numbered: bool = False

    def start(self, checkpoint_dir: str, **trigger) -> StreamingQuery:
        """Start the query in the background, resuming from any checkpoint in ``checkpoint_dir``.

        ``trigger`` is passed to Spark, for example ``processingTime="1 minute"``.
        """

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            if self.numbered:
                batch = batch.withColumn(BATCH_NUMBER, F.lit(batch_id).cast("long"))
            self.write_batch(
                overwrite_table(batch, f"{checkpoint_dir}/batch")
                if self.stateful
                else batch
            )

        writer = (
            self.rows.writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint_dir)
            .foreachBatch(process_batch)
        )
        # A streaming query copies the session configuration when it starts.
        with default_settings(self.rows.sparkSession, STATE_DEFAULTS):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, checkpoint_dir: str) -> DataFrame:
        """Process all available data in micro-batches, then stop and return the target table."""
        await_completion(self.start(checkpoint_dir, availableNow=True))
        return self.table.read()
