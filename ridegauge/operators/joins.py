"""Join helpers that handle skewed keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegauge.functions.logic import all_of
from ridegauge.runtime import BROADCAST_BYTES, JOIN_SALTS, checkpoint

ROW_OVERHEAD_BYTES = 32

# Maximum number of hot keys to salt. Any other key accounts for less than 0.01% of the rows.
SALTED_KEYS = 10_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_groups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, matching how ``groupBy`` compares keys."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = all_of(
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    )
    if where is not None:
        condition &= where
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    where: Column | None = None,
) -> DataFrame:
    """Left-join a lookup table to a large fact table. See :class:`LookupTable`."""
    return LookupTable(lookup).attach_to(facts, keys, where)


class LookupTable:
    """A lookup table, checkpointed and sized once, for left joins to much larger tables.

    If it fits within ``spark.ridegauge.broadcastBytes``, it is broadcast to avoid shuffling the
    large side. Otherwise, a salted join shuffles both sides and spreads hot keys over many tasks.
    Spark's own size estimate is unreliable for this choice, as it ignores how grouping and
    exploding change a table's size.
    """

    def __init__(self, rows: DataFrame):
        # JSON text is longer than the binary row, so this errs towards not broadcasting.
        row_bytes = (
            F.octet_length(F.to_json(F.struct(*rows.columns))) + ROW_OVERHEAD_BYTES
        )
        self.rows = checkpoint(rows)
        self.size_in_bytes = self.rows.agg(F.sum(row_bytes)).first()[0] or 0

    def attach_to(
        self, facts: DataFrame, keys: Sequence[str], where: Column | None = None
    ) -> DataFrame:
        """Add the lookup's non-key columns to ``facts`` with a null-safe left join."""
        if self.size_in_bytes <= BROADCAST_BYTES.value(facts.sparkSession):
            return join_groups(facts, F.broadcast(self.rows), keys, "left", where)
        return _salted_join(facts, self.rows, keys, where)


def _salted_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], where: Column | None
) -> DataFrame:
    """Left-join with hot keys salted across tasks, replicating their lookup rows for each salt."""
    num_salts = JOIN_SALTS.value(facts.sparkSession)
    key_counts = (
        facts.groupBy(*keys).agg(F.count("*").alias("_load")).orderBy(F.desc("_load"))
    )
    hot_keys = checkpoint(key_counts.limit(SALTED_KEYS))
    salts_per_key = F.when(F.col("_load").isNull(), 1).otherwise(num_salts)

    def with_salt(rows: DataFrame, salt: Column) -> DataFrame:
        with_key_counts = join_groups(rows, F.broadcast(hot_keys), keys, "left")
        return with_key_counts.withColumn("_salt", salt).drop("_load")

    # Salting by input partition id also spreads identical rows and is stable across task retries.
    salted_facts = with_salt(facts, F.pmod(F.spark_partition_id(), salts_per_key))
    salted_lookup = with_salt(
        lookup, F.explode(F.sequence(F.lit(0), salts_per_key - 1))
    )
    return join_groups(
        salted_facts, salted_lookup.hint("merge"), [*keys, "_salt"], "left", where
    ).drop("_salt")
