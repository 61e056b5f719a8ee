"""SQL UDFs. Spark inlines them into the calling query, so they never invoke Python."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegauge.operators.joins import ROW_OVERHEAD_BYTES, union_all
from ridegauge.runtime import BROADCAST_BYTES

CELLS_PER_BUCKET = 8

_ZONE_LOOKUP_SIGNATURE = "h3_dropoff_to_zone_id(h3 STRING) RETURNS STRING"
_HELPER_FUNCTIONS = {
    "finite(x DOUBLE) RETURNS DOUBLE": "if(abs(x) < double('inf'), x, NULL)",
    "two_decimals(x DOUBLE) RETURNS DOUBLE": "round(round(x, 10), 2)",
    "hour_number(moment TIMESTAMP) RETURNS BIGINT": "floor(unix_seconds(moment) / 3600)",
}


def register_functions(spark: SparkSession) -> None:
    """Register the helper UDFs and the cell-to-zone lookup on ``cell_zones`` (null if unmatched).

    If that view fits within ``spark.ridegauge.broadcastBytes``, it is sent to the tasks as a hash
    table, and the lookup works in any clause without a shuffle. A larger view falls back to a join,
    which Spark allows in SELECT and WHERE but not in the ON clause of another join.
    """
    cell_zones_df = spark.table("cell_zones").dropna()
    row_bytes = F.octet_length(F.concat("cell", "zone_id")) + ROW_OVERHEAD_BYTES
    row_count, total_bytes = cell_zones_df.agg(F.count("*"), F.sum(row_bytes)).first()
    if (total_bytes or 0) <= BROADCAST_BYTES.value(spark):
        buckets = row_count // CELLS_PER_BUCKET + 1
        _build_hash_table(cell_zones_df, buckets).createOrReplaceTempView(
            "_zone_lookup"
        )
        lookup_sql = f"try_element_at((SELECT * FROM _zone_lookup)[pmod(hash(h3), {buckets})], h3)"
    else:
        lookup_sql = "SELECT min(zone_id) FROM cell_zones WHERE cell = h3"
    for signature, body in {
        _ZONE_LOOKUP_SIGNATURE: lookup_sql,
        **_HELPER_FUNCTIONS,
    }.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")


def _build_hash_table(cell_zones_df: DataFrame, buckets: int) -> DataFrame:
    """Build an array with one small map per hash bucket, since Spark map lookups are linear."""
    entries_df = cell_zones_df.groupBy("cell").agg(
        F.struct("cell", F.min("zone_id")).alias("entry")
    )
    bucketed_df = entries_df.select(
        "entry", F.pmod(F.hash("cell"), F.lit(buckets)).alias("id")
    )
    return (
        union_all(
            [bucketed_df, cell_zones_df.sparkSession.range(0, buckets, numPartitions=1)]
        )
        .groupBy("id")
        .agg(F.collect_list("entry").alias("entries"))
        .agg(F.sort_array(F.collect_list(F.struct("id", "entries"))).alias("buckets"))
        .select(F.transform("buckets.entries", F.map_from_entries).alias("buckets"))
    )
