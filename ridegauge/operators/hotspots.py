"""Trip hotspot detection: busiest cells, significant clusters and regions of dense grid squares."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridegauge import settings
from ridegauge.functions.numeric import flag
from ridegauge.functions.status import is_completed
from ridegauge.operators.grid import filter_to_grid
from ridegauge.operators.hexgrid import LATTICE_POINT, snap_to_lattice, with_cell_id
from ridegauge.operators.hexshapes import explode_neighbours, with_centre
from ridegauge.operators.joins import join_groups, join_lookup
from ridegauge.operators.regions import merge_adjacent_squares
from ridegauge.runtime import checkpoint


def busiest_cells(trips: DataFrame, top: int = 10) -> DataFrame:
    """Return each city's top pickup and dropoff cells by number of completed trips.

    Each cell is compared with the city's average cell. Ties for the last rank are all kept.
    """
    keys = ["kind", "city"]
    counts = checkpoint(
        trips.filter(is_completed())
        .withColumnsRenamed({"h3_pickup": "pickup", "h3_dropoff": "dropoff"})
        .unpivot("city", ["pickup", "dropoff"], "kind", "cell")
        .filter(F.col("cell").isNotNull())
        .groupBy(*keys, "cell")
        .agg(F.count("*").alias("trips"))
    )
    rank = F.rank().over(Window.partitionBy(*keys).orderBy(F.desc("trips")))
    top_cells = counts.withColumn("demand_rank", rank).filter(
        F.col("demand_rank") <= top
    )
    averages = counts.groupBy(*keys).agg(F.avg("trips").alias("average"))
    demand_multiple = (F.col("trips") / F.col("average")).alias("demand_multiple")
    return join_groups(top_cells, averages, keys).select(
        *keys, "cell", "trips", demand_multiple, "demand_rank"
    )


def hotspot_regions(trips: DataFrame, squares_per_degree: int = 512) -> DataFrame:
    """Find connected regions of grid squares with more pickups than the average non-empty square.

    A region is identified by its square with the lowest row, then the lowest column.
    """
    squares = checkpoint(
        filter_to_grid(trips, "pickup_lat", "pickup_lon", squares_per_degree)
        .groupBy("grid_row", "grid_col")
        .agg(
            F.lit(1).cast("long").alias("squares"),
            F.count("*").alias("pickups"),
            F.sum("pickup_lat").alias("sum_lat"),
            F.sum("pickup_lon").alias("sum_lon"),
        )
    )
    dense_squares = squares.filter(
        F.col("pickups") > squares.agg(F.avg("pickups")).scalar()
    )
    sum_cols = ["squares", "pickups", "sum_lat", "sum_lon"]
    return merge_adjacent_squares(dense_squares, sum_cols, squares_per_degree).select(
        "grid_row",
        "grid_col",
        "squares",
        "pickups",
        (F.col("sum_lat") / F.col("pickups")).alias("centre_lat"),
        (F.col("sum_lon") / F.col("pickups")).alias("centre_lon"),
    )


def hotspot_significance(
    trips: DataFrame,
    resolution: int = settings.HEX_RESOLUTION,
    min_zscore: float = settings.HOTSPOT_ZSCORE,
) -> DataFrame:
    """Compute the Gi* score (Ord and Getis, 1995) per city and H3 cell from its ring's pickups.

    A city's study area is the cells with pickups of any status, plus their neighbours. A ring is a
    cell and its neighbours within that area. Trips are aggregated first and each count is exploded
    to its ring, so the work scales with the number of cells and needs no self-join.
    """
    point = F.struct(*LATTICE_POINT)
    is_origin = F.col("origin") == F.col("h3_cell")

    def aggregate_rings(cells: DataFrame) -> DataFrame:
        """Collect the counts in each cell's ring. ``pickups`` is null for cells not in the input."""
        source_cells = cells.select("city", "h3_cell", "pickups", "point.*")
        ring_counts = F.collect_set(F.struct("origin", "pickups"))["pickups"]
        return (
            explode_neighbours(source_cells, "h3_cell", resolution)
            .groupBy("city", "h3_cell")
            .agg(
                F.max(F.when(is_origin, F.col("pickups"))).alias("pickups"),
                F.min(point).alias("point"),
                ring_counts.alias("ring"),
            )
        )

    pickups = trips.filter(F.col("city").isNotNull()).select(
        "city", "pickup_lat", "pickup_lon"
    )
    pickup_counts = checkpoint(
        snap_to_lattice(pickups, "pickup_lat", "pickup_lon", resolution)
        .groupBy("city", *LATTICE_POINT)
        .count()
        .transform(with_cell_id, "h3_cell", resolution, keep_point=True)
        .groupBy("city", "h3_cell")
        .agg(F.sum("count").alias("pickups"), F.min(point).alias("point"))
    )
    with_neighbours = checkpoint(
        aggregate_rings(pickup_counts).drop("ring").fillna(0, "pickups")
    )
    cells = checkpoint(
        aggregate_rings(with_neighbours).filter(F.col("pickups").isNotNull())
    )
    city_stats = cells.groupBy("city").agg(
        F.count("*").alias("n"),
        F.avg("pickups").alias("mean"),
        F.stddev_pop("pickups").alias("sd"),
    )
    n, ring_size = F.col("n"), F.size("ring")
    ring_total = F.aggregate("ring", F.lit(0).cast("long"), lambda acc, x: acc + x)
    std_error = F.col("sd") * F.sqrt(F.try_divide(ring_size * (n - ring_size), n - 1))
    gi_zscore = F.try_divide(ring_total - ring_size * F.col("mean"), std_error)
    cells_with_stats = join_lookup(cells, city_stats, ["city"]).select("*", "point.*")
    return with_centre(cells_with_stats, resolution).select(
        *("city", "h3_cell", "centre_lat", "centre_lon", "pickups"),
        ring_size.alias("ring_cells"),
        ring_total.alias("ring_pickups"),
        gi_zscore.alias("gi_zscore"),
        flag(gi_zscore > min_zscore).alias("is_hotspot"),
    )
