"""Forecast error metrics as aggregates. Rows with a missing actual or prediction are skipped."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from ridegauge.functions import ColumnOrName
from ridegauge.functions.numeric import finite

MAPE_EPSILON = 1e-8


def _absolute_error(actual: ColumnOrName, predicted: ColumnOrName) -> Column:
    return F.abs(finite(actual) - finite(predicted))


def _mean(value: Column, over: WindowSpec | None) -> Column:
    return F.avg(value) if over is None else F.avg(value).over(over)


def mae(
    actual: ColumnOrName, predicted: ColumnOrName, over: WindowSpec | None = None
) -> Column:
    """Return the mean absolute error."""
    return _mean(_absolute_error(actual, predicted), over)


def rmse(
    actual: ColumnOrName, predicted: ColumnOrName, over: WindowSpec | None = None
) -> Column:
    """Return the root mean squared error."""
    return F.sqrt(_mean(F.pow(_absolute_error(actual, predicted), 2), over))


def mape(
    actual: ColumnOrName,
    predicted: ColumnOrName,
    over: WindowSpec | None = None,
    epsilon: float = MAPE_EPSILON,
) -> Column:
    """Return the mean absolute percentage error.

    Zero actuals are included, so a single error on one of them dominates the mean.
    """
    return 100 * _mean(
        _absolute_error(actual, predicted) / (F.abs(actual) + epsilon), over
    )


METRICS = {"mae": mae, "rmse": rmse, "mape": mape}


def error_metrics(
    actual: ColumnOrName, predicted: ColumnOrName, over: WindowSpec | None = None
) -> list[Column]:
    """Return all three metrics as columns ``mae``, ``rmse`` and ``mape``."""
    return [
        metric(actual, predicted, over).alias(name) for name, metric in METRICS.items()
    ]
