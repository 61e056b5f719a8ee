"""Collect metrics during a write, avoiding a separate pass over the data."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation


def observe_write(
    rows: DataFrame, write_fn: Callable[[DataFrame], object], /, **metrics: Column
) -> dict[str, int]:
    """Call ``write_fn`` on ``rows`` and return the observed metrics by name.

    ``write_fn`` must not shuffle the rows. Only a job's final stage is guaranteed to count each
    task exactly once if an executor is lost.
    """
    observation = Observation()
    write_fn(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return dict.fromkeys(metrics, 0) | observation.get
