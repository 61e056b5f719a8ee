"""Publish the seven tables as CSV and GeoJSON, with pseudonymized ids and masked locations."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegauge import settings
from ridegauge.functions.geo import polygon_rings
from ridegauge.functions.numeric import with_finite_numbers
from ridegauge.operators import privacy
from ridegauge.runtime import run_concurrently
from ridegauge.sources import geojson
from ridegauge.sources.csv_files import read_csv, write_csv


def pseudonymize_tables(
    tables: Mapping[str, DataFrame],
    cell_zones: DataFrame,
    seed: int = settings.SEED,
    keep_cells: bool = True,
) -> dict[str, DataFrame]:
    """Hash ids and mask coordinates, preserving every row and keeping the tables joinable.

    Duplicates are preserved. Non-finite numbers and unparseable polygons become null. All other
    values are unchanged, including trip cell ids, which locate a trip to within about 460 metres
    for anyone who knows the grid. Set ``keep_cells=False`` to null those too.
    """
    masker = privacy.CoordinateMasker(tables["zones"], seed=seed)
    trips = masker.trips(tables["trips"], cell_zones).drop("dropoff_zone_id")
    if not keep_cells:
        trips = trips.withColumns(
            dict.fromkeys(privacy.CELL_IDS, F.lit(None).cast("string"))
        )
    valid_polygon = F.when(polygon_rings("geom").isNotNull(), F.col("geom"))
    masked = {
        "trips": trips,
        "drivers": masker.reports(tables["drivers"]),
        "zones": tables["zones"].withColumn("geom", valid_polygon),
    }
    return {
        name: with_finite_numbers(privacy.anonymize(df))
        for name, df in {**tables, **masked}.items()
    }


def publish(
    spark: SparkSession,
    private: Mapping[str, DataFrame],
    originals: Mapping[str, DataFrame],
    folder: str,
) -> dict[str, DataFrame]:
    """Overwrite ``zones.geojson`` and a ``<table>.csv`` for every other table, and read them back.

    Raises ``RuntimeError`` if a published table's row count differs from the original's.
    """

    def publish_table(name: str) -> DataFrame:
        if name == "zones":
            geojson.write_features(private[name], path := f"{folder}/zones.geojson")
            published = geojson.read_zones(spark, path)
        else:
            write_csv(private[name], path := f"{folder}/{name}.csv")
            published = read_csv(spark, path, private[name].schema)
        if (actual_count := published.count()) != (
            expected_count := originals[name].count()
        ):
            raise RuntimeError(
                f"{path} has {actual_count} rows instead of {expected_count}"
            )
        return published

    return dict(zip(private, run_concurrently(spark, publish_table, private)))
