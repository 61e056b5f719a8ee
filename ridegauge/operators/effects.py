"""Jointly estimate the effects of several factors on demand or cancellations.

The factors are binary and are encoded as a bitmask in the ``pattern`` column. Spark aggregates the
rows to counts per pattern, and the model coefficients are fitted on this small result.
"""

from collections.abc import Iterable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridegauge import settings
from ridegauge.functions import times
from ridegauge.functions.logic import all_not_null
from ridegauge.functions.numeric import finite, flag
from ridegauge.functions.status import is_cancelled, is_completed
from ridegauge.kernels import log_linear
from ridegauge.operators.demand import request_hour
from ridegauge.operators.events import with_event_flag
from ridegauge.operators.gap import has_driver_shortage, with_supply
from ridegauge.operators.supply import available_drivers
from ridegauge.operators.weather import with_weather


def _encode_bitmask(conditions: Iterable[Column]) -> Column:
    bits = (
        flag(condition) * 2**bit_index for bit_index, condition in enumerate(conditions)
    )
    return sum(bits).alias("pattern")


def _decode_bitmasks(patterns: np.ndarray, num_bits: int) -> np.ndarray:
    return patterns[:, None] >> np.arange(num_bits) & 1


def demand_factor_effects(
    features: DataFrame, zones: DataFrame, heavy_mm: float = settings.HEAVY_RAIN_MM
) -> DataFrame:
    """Estimate each city's hourly demand multipliers for heavy rain, local events and holidays.

    Demand is modelled as Poisson with a separate baseline per zone and hour of the week, so each
    factor is compared only within that stratum. A factor that never occurs has a multiplier of 1.
    """
    conditions = {
        "rain": F.col("precip_mm") > heavy_mm,
        "event": F.col("is_event_hour") == 1,
        "holiday": F.col("is_holiday") == 1,
    }
    names = list(conditions)
    patterns = range(2 ** len(conditions))
    factors = _decode_bitmasks(np.array(patterns), len(names))
    counts = {
        name: F.sum(flag(cond) * F.col("demand")) for name, cond in conditions.items()
    }
    hours_per_pattern = F.array(
        *(F.count_if(F.col("pattern") == pattern) for pattern in patterns)
    )
    strata = (
        features.select("*", _encode_bitmask(conditions.values()))
        .groupBy("zone_id", "weekday", "hour_of_day")
        .agg(
            hours_per_pattern.alias("hours"),
            F.sum("demand").alias("total"),
            *(count.alias(name) for name, count in counts.items()),
        )
        .join(zones.select("zone_id", "city"), "zone_id")
        # Merge strata with identical hours per pattern into one row, regardless of the zone count.
        .groupBy("city", "hours")
        .agg(
            F.count("*").alias("levels"),
            *(F.sum(name).alias(name) for name in ["total", *names]),
        )
    )

    def fit_city(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        exposures = np.stack(pdf["hours"])
        observed = pdf[names].sum().to_numpy()
        coefficients = log_linear.fit(
            observed, pdf["total"].to_numpy(), exposures, factors
        )
        return pd.DataFrame(
            {
                "city": key[0],
                "factor": names,
                "zone_hours": pdf["levels"].to_numpy() @ exposures @ factors,
                "requests": observed.astype(np.int64),
                "demand_multiple": np.exp(coefficients),
            }
        )

    schema = "city string, factor string, zone_hours long, requests long, demand_multiple double"
    return strata.groupBy("city").applyInPandas(fit_city, schema)


def cancellation_correlates(
    trips: DataFrame,
    drivers: DataFrame,
    weather: DataFrame,
    local_events: DataFrame,
    surge_threshold: float = settings.SURGE_THRESHOLD,
    heavy_mm: float = settings.HEAVY_RAIN_MM,
) -> DataFrame:
    """Estimate each factor's odds ratio for a trip being cancelled rather than completed.

    ``base`` is the odds when no factor applies. The shortage factor uses the previous hour in the
    trip's zone, so that a trip does not leak into its own predictor.
    """
    is_surge = finite("surge_multiplier") > surge_threshold
    outcomes = (
        F.struct(
            F.lit(bool(surge)).alias("surge"),
            F.count_if(
                (flag(is_surge) == surge) & (is_completed() | is_cancelled())
            ).alias("trips"),
            F.count_if((flag(is_surge) == surge) & is_cancelled()).alias("cancelled"),
        )
        for surge in (0, 1)
    )
    zone_keys = "city", "zone_id"
    hourly_demand = trips.groupBy(request_hour(), *zone_keys).agg(
        F.count("*").alias("demand"), F.array(*outcomes).alias("outcomes")
    )
    shortage_hour = F.when(
        all_not_null(zone_keys) & has_driver_shortage(), times.epoch_hour("hour")
    )
    prev_shortage_hour = F.lag(shortage_hour).over(
        Window.partitionBy(*zone_keys).orderBy("hour")
    )
    conditions = {
        "base": F.lit(True),
        "surge": F.col("surge"),
        "rain": F.col("precip_mm") > heavy_mm,
        "event": F.col("is_event_hour") == 1,
        "weekend": times.is_weekend("hour"),
        "shortage": F.col("last_short_hour") == times.epoch_hour("hour") - 1,
    }
    pattern_counts = (
        with_supply(hourly_demand, available_drivers(drivers, *zone_keys), *zone_keys)
        .withColumn("last_short_hour", prev_shortage_hour)
        .transform(with_weather, weather, "hour")
        .transform(with_event_flag, local_events, "hour")
        .select("*", F.inline("outcomes"))
        .groupBy(_encode_bitmask(conditions.values()))
        .agg(F.sum("trips"), F.sum("cancelled"))
    )

    # Safe to collect: at most 32 rows, regardless of the number of trips.
    patterns, totals, cancelled = (
        np.array(sorted(pattern_counts.collect()), np.int64).reshape(-1, 3).T
    )
    factors = _decode_bitmasks(patterns, len(conditions))
    outcome_factors = np.stack([factors, np.zeros_like(factors)], axis=1)
    coefficients = log_linear.fit(
        cancelled @ factors, totals, np.ones((len(totals), 2)), outcome_factors
    )
    report = {
        "factor": list(conditions),
        "trips": totals @ factors,
        "cancelled": cancelled @ factors,
        "odds_ratio": np.exp(coefficients),
    }
    return trips.sparkSession.createDataFrame(pa.table(report))
