"""Store intermediate tables on shared cluster storage so they survive executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from ridegauge.runtime import checkpoint, resolve_output_folder
from ridegauge.sources import files

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files when a query ends, without waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


class Scratch:
    """Context manager for a temporary directory of intermediate tables, deleted on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = resolve_output_folder(spark)
        self._numbers = count()

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        fs, path = files.locate(self._spark, self._folder)
        fs.delete(path, True)

    def new_path(self) -> str:
        return f"{self._folder}/step-{next(self._numbers)}"

    def save(self, df: DataFrame, *partition_by: str) -> DataFrame:
        """Materialize ``df`` as Parquet and return a scan that is valid until the context exits."""
        path = self.new_path()
        with freeing_shuffles(self._spark):
            df.write.partitionBy(*partition_by).parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def keep(self, df: DataFrame) -> DataFrame:
        """Checkpoint a result that is needed after the context exits."""
        with freeing_shuffles(self._spark):
            return checkpoint(df)
