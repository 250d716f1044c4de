"""Mean and standard deviation aggregates that are exact for constant values.

Floating-point sums leave a rounding error of about 1e-16 on a stuck sensor. Dividing by such a small standard
deviation would amplify that noise, so both aggregates detect constant input by comparing its min and max.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Squaring values above this limit may overflow. Scaling by a power of two loses no precision.
_SQUARABLE_LIMIT = 2.0**480
_OVERFLOW_SCALE_FACTOR = 2.0**560


def safe_scale_factor(min_value: Column, max_value: Column) -> Column:
    """Return a divisor that keeps sums of squares in this range from overflowing, or 1 if none is needed."""
    return F.when(
        F.greatest(-min_value, max_value) > _SQUARABLE_LIMIT, _OVERFLOW_SCALE_FACTOR
    ).otherwise(1.0)


def _aggregate_without_overflow(
    agg_func: Callable[[Column], Column], value: str | Column
) -> Column:
    value = F.col(value) if isinstance(value, str) else value
    needs_scaling = safe_scale_factor(F.min(value), F.max(value)) > 1
    return F.when(
        needs_scaling, agg_func(value / _OVERFLOW_SCALE_FACTOR) * _OVERFLOW_SCALE_FACTOR
    ).otherwise(agg_func(value))


def is_constant(value: str | Column) -> Column:
    return F.min(value) == F.max(value)


def mean(value: str | Column) -> Column:
    return F.when(is_constant(value), F.min(value)).otherwise(
        _aggregate_without_overflow(F.avg, value)
    )


def std(value: str | Column) -> Column:
    """Return the population standard deviation."""
    return F.when(is_constant(value), 0.0).otherwise(
        _aggregate_without_overflow(F.stddev_pop, value)
    )


def scale(value: str | Column) -> Column:
    """Return the standardisation divisor: the population standard deviation, or 1 for a constant column."""
    return F.when(std(value) == 0, 1.0).otherwise(std(value))
