"""Deterministic rounding and averaging, independent of summation order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, rint, try_divide

# Measurements and scores have at most four decimal places, so they are integers at this scale.
FIXED_POINT_SCALE = 10_000

# The correction exceeds the floating-point error of a few double operations, but is smaller than
# the distance between any pitch measurement and a rounding tie.
_TIE_CORRECTION_FACTOR = 1 + 1e-11


def round_half_up(value: Column, digits: int) -> Column:
    """Round half away from zero, matching decimal arithmetic on the inputs.

    `F.round` converts each double to a BigDecimal via a string, which is too slow to run several
    times per tracked position. Adding 0.0 normalizes negative zero.
    """
    scale = 10.0**digits
    return rint(value * (scale * _TIE_CORRECTION_FACTOR)) / scale + 0.0


def to_fixed_point(value: Column) -> Column:
    """Convert a value to an integer scaled by `FIXED_POINT_SCALE`, so it can be summed exactly."""
    return floor(value * float(FIXED_POINT_SCALE) + 0.5)


def from_fixed_point(scaled_value: Column) -> Column:
    """Convert a fixed-point integer back to a double. Inverse of `to_fixed_point`."""
    return scaled_value / float(FIXED_POINT_SCALE)


def rounded_ratio(numerator: Column, denominator: Column, digits: int) -> Column:
    """Return the exact quotient of two integers, rounded half away from zero, or null on division by zero."""
    return F.round(
        try_divide(numerator.cast("decimal(20,0)"), denominator), digits
    ).cast("double")


def fixed_point_mean(total: Column, count: Column, digits: int) -> Column:
    """Return the exact, rounded mean of `count` values, where `total` is their `to_fixed_point` sum."""
    return rounded_ratio(total, count * FIXED_POINT_SCALE, digits)


def percentage(count: Column, total: Column, digits: int | None = None) -> Column:
    """Return `count` as a percentage of `total`, rounded exactly if `digits` is given."""
    if digits is None:
        return try_divide(count * 100.0, total)
    return rounded_ratio(count * 100, total, digits)
