"""Load raw extracts and collect data quality metrics in the same pass."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegauge.operators.constraints import count_violations, build_row_violation_flags
from ridegauge.runtime import run_concurrently
from ridegauge.sources.observed import observe_write
from ridegauge.sources.schemas import TABLES, TableSpec
from ridegauge.sources.tables import StoredTable, overwrite_table
from ridegauge.warehouse.layout import MONTH_PARTITION_COLUMNS, with_derived_columns


class AuditFailure(ValueError):
    """Raised when a rule's violation rate exceeds the allowed threshold."""


def get_raw_table(df: DataFrame, spec: TableSpec, folder: str) -> StoredTable:
    """Return a raw table handle. Logs are roughly time-ordered, so month partitions need no shuffle."""
    output_df = with_derived_columns(df, spec)
    partition_cols = MONTH_PARTITION_COLUMNS if spec.month_of else ()
    return StoredTable.for_rows(
        output_df, f"{folder}/{spec.name}", partition_cols, gather=False
    )


def write_with_metrics(
    spark: SparkSession, extracts: Mapping[str, DataFrame], folder: str
) -> dict[str, dict[str, int]]:
    """Overwrite each table with its extract, scanning the extract exactly once.

    Returns each table's row count (``rows``) and the violation count for each row-level rule.
    """

    def write_table(name: str) -> dict[str, int]:
        spec, df = TABLES[name], extracts[name]
        violation_counts = {
            rule: F.count_if(flag)
            for rule, flag in build_row_violation_flags(spec).items()
        }
        output_df = with_derived_columns(df, spec)
        overwrite = get_raw_table(df, spec, folder).overwrite
        return observe_write(
            output_df, overwrite, rows=F.count("*"), **violation_counts
        )

    return dict(zip(extracts, run_concurrently(spark, write_table, extracts)))


def load_and_audit(
    spark: SparkSession,
    extracts: Mapping[str, DataFrame],
    folder: str,
    max_share: float = 1.0,
) -> DataFrame:
    """Write the seven tables and an ``audit`` table of ``violations`` per table and rule.

    Only primary and foreign key checks need a second scan, limited to the key columns. If a rule's
    violation rate (``share``) exceeds ``max_share``, the job fails after the audit is written.
    """
    metrics = write_with_metrics(spark, extracts, folder)
    tables = {
        name: get_raw_table(df, TABLES[name], folder).read()
        for name, df in extracts.items()
    }
    row_count_entries = [
        F.lit(value)
        for name, stats in metrics.items()
        for value in (name, stats["rows"])
    ]
    violation_counts = count_violations(tables, metrics).withColumn(
        "row_count", F.create_map(*row_count_entries)[F.col("table_name")].cast("long")
    )
    violation_rate = F.try_divide("violations", "row_count")
    audit = overwrite_table(
        violation_counts.withColumn("share", violation_rate), f"{folder}/audit"
    )
    if failed_rules := audit.filter(F.col("share") > max_share).collect():
        details = (
            f"{row.table_name} {row.rule} ({row.share:.1%})"
            for row in sorted(failed_rules)
        )
        raise AuditFailure(f"too many rows break these rules: {', '.join(details)}")
    return audit
