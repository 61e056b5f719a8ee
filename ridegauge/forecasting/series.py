"""Hourly time series construction and utilities shared by all forecasters."""

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridegauge.functions import times
from ridegauge.functions.logic import all_not_null
from ridegauge.operators.demand import trip_count_aggregates
from ridegauge.operators.ordered import with_each_number
from ridegauge.runtime import checkpoint

Keys = Sequence[str]
Forecaster = Callable[[DataFrame, Keys, int], DataFrame]

ZONE_KEYS = ("zone_id",)


def hourly_series(
    trips: DataFrame,
    keys: Keys = ZONE_KEYS,
    extras: Sequence[Column] = (),
    target: str = "requests",
) -> DataFrame:
    """Aggregate hourly ``demand`` from each series' first request through the table's last hour.

    ``target`` selects one of the :func:`~ridegauge.operators.demand.trip_count_aggregates`. Hours
    without requests are zero-filled, so a lag of n rows is a lag of n hours. ``extras`` are
    additional hourly aggregates and are null in filled hours. Rows with null keys are dropped.
    """
    (demand,) = trip_count_aggregates(target)
    counts = checkpoint(
        trips.groupBy(*keys, times.epoch_hour("request_time").alias("_counted")).agg(
            demand.cast("double").alias("demand"), *extras
        )
    )
    next_observed_hour = F.lead("_counted").over(
        Window.partitionBy(*keys).orderBy("_counted")
    )
    max_hour = counts.agg(F.max("_counted")).scalar()
    is_observed = F.col("_hour") == F.col("_counted")
    extra_columns = counts.columns[len(keys) + 2 :]
    return (
        repartition_by_series(counts.where(all_not_null(keys)), keys)
        .withColumn("_through", F.coalesce(next_observed_hour - 1, max_hour))
        .transform(with_each_number, "_hour", F.col("_counted"), F.col("_through"))
        .select(
            *keys,
            times.from_epoch_hour("_hour").alias("hour"),
            F.when(is_observed, F.col("demand")).otherwise(0.0).alias("demand"),
            *(F.when(is_observed, F.col(name)).alias(name) for name in extra_columns),
        )
    )


def with_recency_rank(series: DataFrame, keys: Keys) -> DataFrame:
    """Add ``age``, the row number within each series, starting at 1 for the latest hour."""
    latest_first = Window.partitionBy(*keys).orderBy(F.desc("hour"))
    return series.withColumn("age", F.row_number().over(latest_first))


def with_forecast_steps(models: DataFrame, horizon: int) -> DataFrame:
    """Explode each row into steps 1 to ``horizon``, with ``hour`` set to ``last_hour + step``."""
    if horizon < 1:
        raise ValueError("the horizon must be at least one hour")
    steps = models.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    return steps.withColumn("hour", times.add_hours("last_hour", F.col("step")))


def repartition_by_series(df: DataFrame, keys: Keys, waves: int = 1) -> DataFrame:
    """Repartition by series key into ``waves`` times the configured number of shuffle partitions.

    Series are small but compute-heavy, so adaptive query execution would otherwise coalesce them
    into one task. Several waves of smaller tasks reduce the skew caused by slow fits.
    """
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(waves * shuffle_partitions, *keys)


def fit_per_series(
    series: DataFrame,
    keys: Keys,
    fit_fn: Callable[[pd.DataFrame], dict],
    param_types: dict[str, str],
    min_hours: int,
    extras: Sequence[str] = (),
    waves: int = 1,
    tolerant: bool = False,
) -> DataFrame:
    """Fit each series with at least ``min_hours`` rows and return one row of parameters per series.

    ``fit_fn`` receives one series sorted by time, with ``hour`` (hours since the epoch), ``demand``
    and the ``extras``. ``param_types`` maps the parameters it returns to Spark types.
    An ``ArithmeticError`` or ``ValueError`` fails the job and reports the series key. If
    ``tolerant``, that series gets null parameters instead, with the message in an ``error`` column.
    """
    hour = times.epoch_hour("hour").alias("hour")
    demand = F.col("demand").cast("double")
    training_df = series.select(*keys, hour, demand, *extras)
    schema = training_df.select(
        *keys,
        F.col("hour").alias("last_hour"),
        *(F.lit(None).cast(dtype).alias(name) for name, dtype in param_types.items()),
    ).schema
    if tolerant:
        schema = schema.add("error", "string")

    def fit_group(key: tuple, history: pd.DataFrame) -> pd.DataFrame:
        if len(history) < min_hours:
            return pd.DataFrame()
        model = dict.fromkeys(schema.names) | dict(
            zip(keys, key), last_hour=history["hour"].max()
        )
        try:
            model |= fit_fn(history.sort_values("hour", ignore_index=True))
        except (ArithmeticError, ValueError) as exc:
            if not tolerant:
                raise ValueError(f"the series {key} cannot be fitted: {exc}") from exc
            model["error"] = str(exc)
        return pd.DataFrame([model])

    models = (
        repartition_by_series(training_df, keys, waves)
        .groupBy(*keys)
        .applyInPandas(fit_group, schema)
    )
    return models.withColumn("last_hour", times.from_epoch_hour("last_hour"))
