"""Connected components of grid squares, computed with hierarchical tiling.

Adjacent squares are merged within 512 x 512 tiles. A region that does not touch its tile's boundary
is complete. The rest are reduced to their boundary squares and merged in tiles eight times as wide.
The number of passes is therefore independent of region size, and the geometry bounds each task's
input: at 512 squares per degree, four passes and a few million rows even for a dense global grid.
"""

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegauge.functions.geo import MAX_LATITUDE, MAX_LONGITUDE
from ridegauge.kernels import tiles

INITIAL_TILE_SIZE = 512


def merge_adjacent_squares(
    squares: DataFrame, sum_cols: Sequence[str], squares_per_degree: int
) -> DataFrame:
    """Sum ``sum_cols`` over each connected region of squares that share edges or corners.

    Each region is identified by the ``grid_row`` and ``grid_col`` of its first square, ordered by
    row and then column. The grid does not wrap at the antimeridian.
    """
    y_offset = MAX_LATITUDE * squares_per_degree
    x_offset = MAX_LONGITUDE * squares_per_degree
    y = F.col("grid_row").cast("long") + y_offset
    x = F.col("grid_col").cast("long") + x_offset
    labelled = squares.select(
        y.alias("y"),
        x.alias("x"),
        (y * tiles.ROW_STRIDE + x).alias("region"),
        F.lit(INITIAL_TILE_SIZE).cast("long").alias("side"),
        *sum_cols,
    )
    tile_keys = [
        "side",
        F.floor(F.col("y") / F.col("side")),
        F.floor(F.col("x") / F.col("side")),
    ]

    def merge_tile(pdf: pd.DataFrame) -> pd.DataFrame:
        return tiles.merge_tile(pdf, list(sum_cols))

    # In the last pass, a single tile covers the whole grid.
    extra_passes = math.ceil(
        math.log((2 * x_offset + 1) / INITIAL_TILE_SIZE, tiles.TILE_GROWTH_FACTOR)
    )
    for _ in range(1 + max(extra_passes, 0)):
        labelled = labelled.groupBy(*tile_keys).applyInPandas(
            merge_tile, labelled.schema
        )
    return labelled.where(
        F.col("y") * tiles.ROW_STRIDE + F.col("x") == F.col("region")
    ).select(
        (F.col("y") - y_offset).cast("int").alias("grid_row"),
        (F.col("x") - x_offset).cast("int").alias("grid_col"),
        *sum_cols,
    )
