"""A square latitude/longitude grid, aligned to whole degrees."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegauge import settings
from ridegauge.functions.geo import grid_index, is_valid_coordinate


def with_grid_square(
    df: DataFrame,
    lat: str,
    lon: str,
    squares_per_degree: int = settings.SQUARES_PER_DEGREE,
) -> DataFrame:
    """Add ``grid_row`` and ``grid_col``; both are null for missing or invalid coordinates."""
    is_valid = is_valid_coordinate(lat, lon)
    return df.withColumns(
        {
            "grid_row": F.when(is_valid, grid_index(lat, squares_per_degree)),
            "grid_col": F.when(is_valid, grid_index(lon, squares_per_degree)),
        }
    )


def filter_to_grid(
    df: DataFrame, lat: str, lon: str, squares_per_degree: int
) -> DataFrame:
    """Filter to rows with valid coordinates and add ``grid_row`` and ``grid_col``."""
    return with_grid_square(
        df.filter(is_valid_coordinate(lat, lon)), lat, lon, squares_per_degree
    )
