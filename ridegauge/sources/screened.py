"""Read and write validated tables, partitioned into accepted and quarantined rows."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from ridegauge.functions import times
from ridegauge.sources.tables import StoredTable

ACCEPTED, QUARANTINED = "accepted", "quarantined"


@dataclass(frozen=True)
class ValidationResult:
    """Rows that passed validation, and quarantined rows with their failure ``reason``."""

    accepted: DataFrame
    quarantined: DataFrame


def write_validated(
    df: DataFrame, path: str, partition_by: tuple[str, ...] = ()
) -> ValidationResult:
    """Write rows with a null ``reason`` as accepted and quarantine the rest.

    Output goes to ``<path>/outcome=accepted`` and ``<path>/outcome=quarantined`` in one write, so
    the input is computed once and both partitions reflect the same batch. If ``partition_by`` is
    set, rows are rebalanced first so that tasks do not each write a file to every partition.
    """
    outcome = F.when(F.col("reason").isNull(), ACCEPTED).otherwise(QUARANTINED)
    df = df.withColumn("outcome", outcome)
    table = StoredTable.for_rows(
        df, path, ("outcome", *partition_by), gather=bool(partition_by)
    )
    table.overwrite(df)
    return _split_by_outcome(table.read())


def read_validated(
    spark: SparkSession, path: str, schema: StructType
) -> ValidationResult:
    """Read the output of :func:`write_validated` from any session, given its input schema."""
    table_schema = StructType(list(schema)).add("outcome", "string")
    return _split_by_outcome(StoredTable(spark, path, table_schema).read())


def _split_by_outcome(df: DataFrame) -> ValidationResult:
    return ValidationResult(
        accepted=df.filter(F.col("outcome") == ACCEPTED).drop("outcome", "reason"),
        quarantined=df.filter(F.col("outcome") == QUARANTINED).drop("outcome"),
    )


def read_accepted(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    schema: StructType,
    since: Column | None = None,
) -> DataFrame:
    """Read the rows accepted by :func:`write_validated`, selecting the columns in ``schema``.

    All rows in an unvalidated Parquet directory are treated as accepted. If ``since`` is set,
    earlier month partitions are pruned.
    """
    read_schema = (
        StructType(list(schema)).add("outcome", "string").add("month", "string")
    )
    predicate = ~F.col("outcome").eqNullSafe(QUARANTINED)
    if since is not None:
        predicate &= F.col("month").isNull() | (
            F.col("month") >= times.month_label(since)
        )
    return (
        reader.schema(read_schema).parquet(path).filter(predicate).select(*schema.names)
    )
