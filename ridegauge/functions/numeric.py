"""Safe arithmetic for dirty data: undefined results are null rather than NaN or an error."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegauge.functions import ColumnOrName, as_column

STABLE_DECIMALS = 10
BUCKETS_PER_LOG_UNIT = 256


def is_finite(value: ColumnOrName) -> Column:
    """Check that a value is neither infinite nor NaN. Supports Parquet predicate pushdown."""
    value = as_column(value)
    return (value > -math.inf) & (value < math.inf)


def finite(value: ColumnOrName) -> Column:
    """Replace infinite and NaN values with null."""
    value = as_column(value)
    return F.when(is_finite(value), value)


def with_finite_numbers(frame: DataFrame) -> DataFrame:
    """Apply :func:`finite` to every double column."""
    double_columns = [name for name, dtype in frame.dtypes if dtype == "double"]
    return frame.withColumns({name: finite(name) for name in double_columns})


def round_float_noise(value: ColumnOrName) -> Column:
    """Round off floating-point noise so that ties do not depend on summation order."""
    return F.round(value, STABLE_DECIMALS)


def round_half_up(value: ColumnOrName, decimals: int) -> Column:
    """Round half away from zero, as in decimal arithmetic: 1.005 becomes 1.01."""
    return F.round(round_float_noise(value), decimals)


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    return F.try_divide(as_column(numerator) * 100.0, denominator)


def uplift_percent(value: ColumnOrName, baseline: ColumnOrName) -> Column:
    return (F.try_divide(value, baseline) - 1) * 100


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def clip_at_zero(value: ColumnOrName) -> Column:
    """Clip negative values to zero. Unlike ``greatest``, this preserves nulls."""
    value = as_column(value)
    return F.when(value < 0, 0).otherwise(value)


def magnitude_bucket(value: ColumnOrName) -> Column:
    """Assign an order-preserving log-scale bucket about 0.4% wide. No value range is required."""
    return F.floor(F.signum(value) * F.log1p(F.abs(value)) * BUCKETS_PER_LOG_UNIT)


def uniform_hash(*values: ColumnOrName) -> Column:
    """Hash the given values to a deterministic pseudo-random number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*values), 11) * 2.0**-53
