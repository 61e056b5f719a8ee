"""Load extracts into warehouse tables, enforcing every declared constraint."""

from collections.abc import Mapping
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegauge.operators.constraints import validate_table
from ridegauge.operators.joins import union_all
from ridegauge.runtime import run_concurrently
from ridegauge.sources.schemas import TABLES
from ridegauge.sources.screened import ValidationResult, write_validated
from ridegauge.warehouse.layout import MONTH_PARTITION_COLUMNS, with_derived_columns


def ingest(
    spark: SparkSession, extracts: Mapping[str, DataFrame], folder: str
) -> dict[str, ValidationResult]:
    """Write each extract's accepted and quarantined rows, overwriting any previous run.

    Invalid rows are not repaired. Foreign keys are checked against accepted rows, so rejecting a
    trip also rejects its cancellation. Independent tables load concurrently.
    """
    results: dict[str, ValidationResult] = {}

    def ingest_table(name: str) -> ValidationResult:
        spec = TABLES[name]
        parent_tables = {parent: result.accepted for parent, result in results.items()}
        validated = with_derived_columns(
            validate_table(extracts[name], spec, parent_tables), spec
        )
        return write_validated(
            validated,
            f"{folder}/{name}",
            MONTH_PARTITION_COLUMNS if spec.month_of else (),
        )

    foreign_keys = {name: TABLES[name].foreign_key for name in extracts}
    sorter = TopologicalSorter(
        {name: [fk.parent] if fk else [] for name, fk in foreign_keys.items()}
    )
    sorter.prepare()
    while ready := sorter.get_ready():
        results.update(zip(ready, run_concurrently(spark, ingest_table, ready)))
        sorter.done(*ready)
    return results


def build_ingest_report(
    extracts: Mapping[str, DataFrame], results: Mapping[str, ValidationResult]
) -> DataFrame:
    """Return the read, duplicate, rejected and loaded row counts for each table.

    ``rows_read`` comes from the source extract and the other counts from the written output, so
    they reconcile only if no row was lost.
    """
    one = F.lit(1)
    duplicate_count = (F.col("copies") - 1).alias("duplicates")
    counts = union_all(
        df.withColumn("table_name", F.lit(name))
        for name, result in results.items()
        for df in (
            extracts[name].select(one.alias("rows_read")),
            result.quarantined.select(one.alias("rejected"), duplicate_count),
            result.accepted.select(one.alias("loaded"), duplicate_count),
            # Add a placeholder row so that empty tables still appear in the report.
            result.accepted.sparkSession.range(0, 1, numPartitions=1).select(),
        )
    )
    metric_cols = ("rows_read", "duplicates", "rejected", "loaded")
    return counts.groupBy("table_name").agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in metric_cols)
    )
