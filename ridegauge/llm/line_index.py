"""Incremental index of line hashes, stored as sorted runs with levelled (LSM-style) compaction."""

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegauge.operators.joins import union_all
from ridegauge.sources import files

_INDEX_SCHEMA = "line_hash BINARY, doc_id BIGINT"


def live_runs(n_batches: int, fanout: int) -> list[range]:
    """Return each live run's batch range after adding and compacting ``n_batches``, newest first.

    Level 0 has one run per recent batch. Each deeper level is a single run, and the levels above
    are merged into it whenever they hold ``fanout ** level`` batches.
    """
    end = n_batches - n_batches % fanout
    runs = [
        range(batch_id, batch_id + 1) for batch_id in reversed(range(end, n_batches))
    ]
    capacity = fanout
    while end:
        capacity *= fanout
        start = end - end % capacity
        if start < end:
            runs.append(range(start, end))
        end = start
    return runs


class LineIndex:
    """Index of ``(line_hash, doc_id)`` runs stored under ``folder``. Use as a context manager.

    Each run is a Parquet table bucketed and sorted by hash, so a batch can be sort-merge joined
    against it without shuffling the run. Runs are immutable, and the batch id determines which are
    live. A later session can therefore resume from the next batch, and retrying a batch after an
    interruption returns the stored result. Superseded runs are not deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        fanout: int = 3,
        buckets: int | None = None,
    ):
        if fanout < 2:
            raise ValueError("fanout must be at least 2")
        self._spark = spark
        self._folder = folder
        self._tables = {}
        buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        layout_path = f"{folder}/layout.json"
        if not files.read_text_file(spark, layout_path):
            files.write_text_file(spark, layout_path, json.dumps([fanout, buckets]))
        self._fanout, self._buckets = json.loads(
            files.read_text_file(spark, layout_path)
        )

    def __enter__(self) -> "LineIndex":
        return self

    def __exit__(self, *_) -> None:
        """Drop the run tables from the catalog. They are external, so their files are retained."""
        for table in self._tables.values():
            self._spark.sql(f"DROP TABLE IF EXISTS {table}")

    def add(self, batch_id: int, lines: DataFrame) -> DataFrame:
        """Add batch ``batch_id`` (zero-based) and return the hashes not seen in earlier batches.

        Each hash is paired with the largest ``doc_id`` that contains it in this batch.
        """
        batch_run = range(batch_id, batch_id + 1)
        if batch_id and not self._is_stored(range(batch_id - 1, batch_id)):
            raise ValueError(f"batch {batch_id - 1} has not been added")
        if not self._is_stored(batch_run):
            new_hashes = lines.groupBy("line_hash").agg(F.max("doc_id").alias("doc_id"))
            new_hashes = new_hashes.repartition(self._buckets, "line_hash")
            for run in self._compacted_runs(batch_id):
                bucketed = self._spark.table(self._table(run))
                new_hashes = new_hashes.join(
                    bucketed.hint("merge"), "line_hash", "left_anti"
                )
            self._write(batch_run, new_hashes)
        return self._read(batch_run)

    def _compacted_runs(self, n_batches: int) -> list[range]:
        runs = live_runs(n_batches, self._fanout)
        if runs and not self._is_stored(runs[0]):
            old_runs = [
                range(n_batches - 1, n_batches),
                *live_runs(n_batches - 1, self._fanout),
            ]
            merged = union_all(
                self._read(run) for run in old_runs if run.start in runs[0]
            )
            self._write(runs[0], merged.repartition(self._buckets, "line_hash"))
        return runs

    def _path(self, run: range) -> str:
        return f"{self._folder}/run-{run.start:06}-{run.stop:06}"

    def _is_stored(self, run: range) -> bool:
        return files.is_write_complete(self._spark, self._path(run))

    def _table(self, run: range) -> str:
        if run not in self._tables:
            self._tables[run] = f"line_run_{uuid.uuid4().hex}"
            self._spark.sql(f"""
                CREATE TABLE {self._tables[run]} ({_INDEX_SCHEMA}) USING parquet
                CLUSTERED BY (line_hash) SORTED BY (line_hash) INTO {self._buckets} BUCKETS
                LOCATION {json.dumps(self._path(run))}
                """)
        return self._tables[run]

    def _read(self, run: range) -> DataFrame:
        return self._spark.read.schema(_INDEX_SCHEMA).parquet(self._path(run))

    def _write(self, run: range, df: DataFrame) -> None:
        df.write.insertInto(self._table(run), overwrite=True)
