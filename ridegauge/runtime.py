"""Helpers for Spark sessions, shared storage, reliable checkpoints and concurrent jobs."""

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


@dataclass(frozen=True)
class SessionLimit:
    """A per-session size threshold at which operators switch strategy. It never affects results."""

    setting: str
    default: int

    def value(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


BROADCAST_BYTES = SessionLimit("spark.ridegauge.broadcastBytes", 64 * 1024 * 1024)
CSV_CHUNK_BYTES = SessionLimit("spark.ridegauge.csvChunkBytes", 128 * 1024 * 1024)
JOIN_SALTS = SessionLimit("spark.ridegauge.joinSalts", 64)
ROWS_PER_KEY = SessionLimit("spark.ridegauge.rowsPerKey", 100_000)
WRITES_PER_PARTITION = SessionLimit("spark.ridegauge.writesPerPartition", 16)


def build_session(
    master: str | None = None, options: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended config. The library works with any session."""
    builder = SparkSession.builder.appName("ridegauge")
    if master:
        builder = builder.master(master)
    return builder.config(map=SESSION_DEFAULTS | (options or {})).getOrCreate()


def clone_session(spark: SparkSession) -> SparkSession:
    """Create a session on the same SparkContext, copying the config but not the temporary views."""
    session = spark.newSession()
    initial_conf = session.conf.getAll
    for key, value in spark.conf.getAll.items():
        if initial_conf.get(key) != value:
            # A builder can leave cluster-level configs in a session; these can't be set at runtime.
            with suppress(AnalysisException):
                session.conf.set(key, value)
    return session


@contextmanager
def default_settings(spark: SparkSession, defaults: dict[str, str]) -> Iterator[None]:
    """Apply defaults to unset session config keys for the duration of a ``with`` block."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    A local session without the setting gets a temporary folder that lasts until the process
    ends. On a cluster such a folder would exist on one machine only, so the setting is required.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_CONF_KEY, None)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured_dir or _get_temp_folder(sc.master))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def _get_temp_folder(master: str) -> str:
    if not re.fullmatch(r"local(\[.+\])?", master):
        raise RuntimeError(
            f"set {SHARED_FOLDER_CONF_KEY} to a folder that all executors share"
        )
    folder = tempfile.mkdtemp(prefix="ridegauge-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def resolve_output_folder(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the shared folder."""
    if output_dir:
        return str(output_dir).rstrip("/")
    return f"{get_shared_folder(spark)}/ridegauge-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan before expensive per-row work, but only if it has few partitions."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() < parallelism
        else df
    )


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one independent Spark job per item concurrently, so that small jobs share the cluster."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
