"""The declared constraints, as an audit of the extracts and as a gate to the warehouse."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegauge.functions.logic import all_not_null, any_of, first_true_name
from ridegauge.operators.joins import join_lookup, union_all
from ridegauge.sources.schemas import TABLES, WAREHOUSE_TABLES, TableSpec

RULES = ("primary_key", "not_null", "allowed_values", "foreign_key", "max_length")


def build_row_violation_flags(spec: TableSpec) -> dict[str, Column]:
    """Whether a row breaks each of the rules that need no other row. Null breaks only not_null."""
    fields = spec.fields
    return {
        "not_null": any_of(F.col(f.name).isNull() for f in fields if f.required),
        "allowed_values": any_of(
            ~F.col(f.name).isin(*f.allowed) for f in fields if f.allowed
        ),
        "max_length": any_of(
            F.length(f.name) > f.max_length for f in fields if f.max_length
        ),
    }


def _key_counts(rows: DataFrame, spec: TableSpec) -> DataFrame:
    return rows.filter(all_not_null(spec.key)).groupBy(*spec.key).count()


def _parent_keys(spec: TableSpec, tables: Mapping[str, DataFrame]) -> DataFrame:
    """The values that the table's foreign key may take, under that column's name."""
    link = spec.foreign_key
    counts = _key_counts(tables[link.parent], TABLES[link.parent])
    # Using the count keeps this shuffle equal to that of the parent's key check, so it runs once.
    return counts.filter(F.col("count") > 0).drop("count").toDF(link.name)


def count_violations(
    tables: Mapping[str, DataFrame],
    observed: Mapping[str, Mapping[str, int]] | None = None,
) -> DataFrame:
    """``violations`` for every ``table_name`` and ``rule`` of the warehouse tables.

    A key counts its surplus rows. Every other rule counts the rows that break it. Where a table's
    :func:`row_faults` were ``observed`` while it was written, only its keys are read.
    """
    findings = union_all(
        part.withColumn("table_name", F.lit(spec.name))
        for spec in WAREHOUSE_TABLES
        for part in _count_table_violations(
            spec, tables, (observed or {}).get(spec.name)
        )
    )
    return (
        findings.groupBy("table_name")
        .agg(*(F.coalesce(F.sum(rule), F.lit(0)).alias(rule) for rule in RULES))
        .unpivot("table_name", list(RULES), "rule", "violations")
    )


def _count_table_violations(
    spec: TableSpec, tables: Mapping[str, DataFrame], observed: Mapping[str, int] | None
) -> list[DataFrame]:
    """Partial counts for one table, in columns named after the rules."""
    rows = tables[spec.name]
    faults = build_row_violation_flags(spec)
    if observed:
        one_row = rows.sparkSession.range(0, 1, numPartitions=1)
        faulty = one_row.select(*(F.lit(observed[rule]).alias(rule) for rule in faults))
    else:
        faulty = rows.agg(
            *(F.count_if(fault).alias(rule) for rule, fault in faults.items())
        )
    findings = [
        faulty,
        _key_counts(rows, spec).select((F.col("count") - 1).alias("primary_key")),
    ]
    if link := spec.foreign_key:
        uses = rows.filter(F.col(link.name).isNotNull()).groupBy(link.name).count()
        orphans = uses.join(_parent_keys(spec, tables), link.name, "left_anti")
        findings.append(orphans.select(F.col("count").alias("foreign_key")))
    return findings


def validate_table(
    rows: DataFrame, spec: TableSpec, loaded: Mapping[str, DataFrame]
) -> DataFrame:
    """One row per distinct row, with its number of ``copies`` and the broken rule as ``reason``.

    ``loaded`` holds the tables that this one may refer to. Different rows under one key are all
    turned away, as nothing says which of them is right.
    """
    checked = _deduplicate_rows(rows, spec)
    faults = build_row_violation_flags(spec) | {"primary_key": F.col("_contested")}
    if link := spec.foreign_key:
        parents = _parent_keys(spec, loaded).withColumn("_known", F.lit(True))
        if spec.key == (link.name,):
            # One row per value cannot be skewed, and such a parent is as large as the table.
            checked = checked.join(parents, link.name, "left")
        else:
            checked = join_lookup(checked, parents, [link.name])
        faults["foreign_key"] = F.col(link.name).isNotNull() & F.col("_known").isNull()
    return checked.select(
        *spec.columns, "copies", first_true_name(faults).alias("reason")
    )


def _deduplicate_rows(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Find copies and ``_contested`` keys in one shuffle by key.

    Copies fold together before the shuffle, so a key holds only its different rows, normally one.
    The first of these stands for all surplus copies. Rows that lack a key are grouped by content.
    """
    row = F.struct(*spec.columns)
    keyless = F.when(~all_not_null(spec.key), F.xxhash64(row))
    versions = F.col("_versions")
    copies = F.when(F.col("pos") == 0, F.col("_count") - versions + 1).otherwise(1)
    return (
        rows.groupBy(*spec.key, keyless)
        .agg(
            F.array_distinct(F.collect_set(row)).alias("_rows"),
            F.count("*").alias("_count"),
        )
        .select(F.size("_rows").alias("_versions"), "_count", F.posexplode("_rows"))
        .select("col.*", copies.alias("copies"), (versions > 1).alias("_contested"))
    )
