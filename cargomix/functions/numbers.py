"""Sum and ratio expressions that handle missing values and division by zero."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    lit,
    nanvl,
    rint,
    sqrt,
    try_divide,
    when,
)

# Decimal places used to compare computed shares, so that summation order cannot break ties.
COMPARISON_DECIMALS = 9


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def measure(value: Column | str) -> Column:
    """Cast a weight or amount to double, replacing NaN with null."""
    return nanvl(as_column(value).cast("double"), lit(None))


def coalesce_zero(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def total(value: Column | str) -> Column:
    """Sum a column, ignoring null and NaN. Return 0 if there are no values."""
    return coalesce_zero(F.sum(measure(value)))


def sum_money(amount: Column | str, over: WindowSpec | None = None) -> Column:
    """Sum like ``total``, but exactly for whole cents, so that credit notes net to exactly 0.

    Cents are summed as integers, which doubles represent exactly up to 2**53. This is independent
    of order and much cheaper than wide decimals. Fractional cents are summed separately, unrounded.
    """
    amount = measure(amount)
    cents = rint(amount * 100)
    cents_sum = F.sum(cents)
    remainder_sum = F.sum(amount - cents / 100)
    if over is not None:
        cents_sum = cents_sum.over(over)
        remainder_sum = remainder_sum.over(over)
    return coalesce_zero(cents_sum / 100 + remainder_sum)


def safe_divide(numerator: Column | str, divisor: Column | str) -> Column:
    """Return ``numerator / divisor``, or 0 if the divisor is 0 or either input is null."""
    return coalesce_zero(try_divide(numerator, divisor))


def divide_if_positive(numerator: Column | str, divisor: Column | str) -> Column:
    """Return ``numerator / divisor`` if the divisor is positive, otherwise 0."""
    divisor = as_column(divisor)
    return when(divisor > 0, as_column(numerator) / divisor).otherwise(0.0)


def growth(current: Column | str, previous: Column | str) -> Column:
    """Return the relative change, or null if ``previous`` is null or 0."""
    return try_divide(current, previous) - 1


def round_for_comparison(value: Column | str) -> Column:
    """Round ``value`` to remove the floating-point error of a distributed sum."""
    return F.round(value, COMPARISON_DECIMALS)


def zero_below(value: Column, tolerance: float) -> Column:
    """Zero out magnitudes below ``tolerance`` to remove rounding error left when terms cancel."""
    return when(F.abs(value) < tolerance, 0.0).otherwise(value)


def root_mean_square(error: Column) -> Column:
    return sqrt(avg(error * error))


def mean_absolute(error: Column | str) -> Column:
    return avg(F.abs(error))
