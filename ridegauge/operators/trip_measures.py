"""Trip distances and durations: derived columns, distributions and outliers."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegauge.functions import times
from ridegauge.functions.geo import haversine_km
from ridegauge.functions.numeric import (
    round_float_noise,
    is_finite,
    magnitude_bucket,
    with_finite_numbers,
)
from ridegauge.functions.status import is_completed
from ridegauge.operators.ordered import with_running_sums
from ridegauge.operators.statistics import zscore_stats, zscore

BIN_WIDTHS = {"duration_min": 5.0, "distance_km": 1.0}


def with_haversine(trips: DataFrame) -> DataFrame:
    """Add ``haversine_km``, the great-circle distance from pickup to dropoff."""
    distance = haversine_km("pickup_lat", "pickup_lon", "dropoff_lat", "dropoff_lon")
    return trips.withColumn("haversine_km", distance)


def with_durations(trips: DataFrame) -> DataFrame:
    """Set ``wait_time_min`` and ``duration_min`` from the timestamps; negative if out of order."""
    return trips.withColumns(
        {
            "wait_time_min": times.minutes_between("request_time", "pickup_ts"),
            "duration_min": times.minutes_between("pickup_ts", "dropoff_ts"),
        }
    )


def trip_distributions(
    trips: DataFrame, widths: Mapping[str, float] = BIN_WIDTHS
) -> DataFrame:
    """Build a histogram of completed trips per measure in ``widths``, with cumulative shares."""
    value = F.col("value")
    width = F.coalesce(
        *(F.when(F.col("measure") == name, size) for name, size in widths.items())
    )
    # Floor via rint to stay in floating point, so large values cannot overflow the bin index.
    rounded = F.rint(value / width)
    bin_start = F.when(rounded * width > value, rounded - 1).otherwise(rounded) * width
    bins = (
        trips.filter(is_completed())
        .unpivot([], list(widths), "measure", "value")
        .filter(is_finite(value))
        .groupBy("measure", bin_start.alias("bin_start"))
        .agg(F.count("*").alias("trips"))
    )
    cumulative_bins = with_running_sums(
        bins, ["measure"], ["bin_start"], magnitude_bucket("bin_start"), ["trips"]
    )
    return cumulative_bins.select(
        "measure",
        "bin_start",
        (F.col("bin_start") + width).alias("bin_end"),
        "trips",
        (F.col("trips") / F.col("total_trips")).alias("share"),
        (F.col("running_trips") / F.col("total_trips")).alias("cumulative_share"),
    )


def trip_outliers(trips: DataFrame, max_zscore: float = 3.0) -> DataFrame:
    """Return completed trips whose absolute fare or duration z-score exceeds ``max_zscore``."""
    completed = trips.filter(is_completed()).select(
        "trip_id", "duration_min", "distance_km", "fare_amount", "surge_multiplier"
    )
    global_stats = completed.agg(
        F.struct(
            zscore_stats("fare_amount").alias("fare"),
            zscore_stats("duration_min").alias("duration"),
        )
    )
    scored = completed.withColumn("all", global_stats.scalar()).select(
        *completed.columns,
        zscore("fare_amount", F.col("all.fare"), if_constant=None).alias("fare_zscore"),
        zscore("duration_min", F.col("all.duration"), if_constant=None).alias(
            "dur_zscore"
        ),
    )
    outlier_score = F.greatest(F.abs("fare_zscore"), F.abs("dur_zscore"))
    # The cheap comparison comes first, so that only the few candidates are rounded.
    return with_finite_numbers(
        scored.filter(
            (outlier_score > max_zscore)
            & (round_float_noise(outlier_score) > max_zscore)
        )
    )
