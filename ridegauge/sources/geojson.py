"""Read zone boundaries and write map layers as GeoJSON feature collections."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from ridegauge.functions.geo import parse_json_object, polygon_rings
from ridegauge.functions.numeric import with_finite_numbers
from ridegauge.sources.schemas import ZONES
from ridegauge.sources.tables import overwrite_table

# Each collection is a single JSON document, so it cannot be split across tasks.
FEATURES_PER_FILE = 2_000


def read_zones(spark: SparkSession, path: str) -> DataFrame:
    """Read a feature collection, or a directory of them, returning one zone per feature.

    Features without a parseable Polygon are kept with null ``rings``. ``created_at`` is the load
    timestamp. Invalid JSON fails the job.
    """
    properties_schema = StructType(
        [field for field in ZONES.schema if field.name != "geom"]
    )
    # Read geometry as a string because its nesting depth varies by geometry type.
    feature_schema = (
        StructType().add("geometry", StringType()).add("properties", properties_schema)
    )
    collections_df = spark.read.json(
        path,
        StructType().add("features", ArrayType(feature_schema)),
        multiLine=True,
        mode="FAILFAST",
    )
    zones_df = collections_df.select(F.inline("features")).select(
        "properties.zone_id",
        "properties.name",
        "properties.city",
        polygon_rings("geometry").alias("rings"),
        "properties.centroid_lat",
        "properties.centroid_lon",
        "properties.area_km2",
        F.current_timestamp().alias("created_at"),
    )
    return with_finite_numbers(zones_df)


def load_zones(spark: SparkSession, path: str, table_path: str) -> DataFrame:
    """Overwrite a table with the output of :func:`read_zones` and read it back."""
    return overwrite_table(read_zones(spark, path), table_path)


def write_features(
    df: DataFrame,
    output_dir: str,
    geometry_col: str = "geom",
    features_per_file: int = FEATURES_PER_FILE,
) -> None:
    """Write one feature per row, in collections of roughly ``features_per_file`` features.

    ``geometry_col`` holds GeoJSON strings; malformed values become null. All other columns become
    properties. The input is counted first, so pass a materialized table to avoid recomputation.
    """
    property_cols = [name for name in df.columns if name != geometry_col]
    file_count = max(1, math.ceil(df.count() / features_per_file))
    feature = F.struct(
        F.lit("Feature").alias("type"),
        parse_json_object(geometry_col).alias("geometry"),
        F.struct(*property_cols).alias("properties"),
    )
    collections_df = (
        with_finite_numbers(df)
        .groupBy(F.pmod(F.xxhash64(*property_cols), F.lit(file_count)))
        .agg(F.collect_list(feature).alias("features"))
        .select(F.lit("FeatureCollection").alias("type"), "features")
    )
    writer = collections_df.write.options(
        maxRecordsPerFile=1, ignoreNullFields=False, timeZone="UTC"
    )
    writer.json(output_dir, mode="overwrite")
