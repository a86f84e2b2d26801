"""Cleaning, exact arithmetic and formatting for numeric columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_TEXT = r"\A-?\d+(?:\.\d+)?\z"


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null so that aggregates skip it."""
    return F.nanvl(value, F.lit(None).cast("double"))


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null.

    The modulo turns infinities into NaN and preserves all other numbers, so an expensive input is evaluated only once.
    """
    return nan_to_null(value % float("inf"))


def or_zero(value: Column | str) -> Column:
    """Replace null with zero."""
    return F.coalesce(value, F.lit(0))


def zero_to_null(value: Column) -> Column:
    """Replace zero with null, for sources that use 0 as a missing-value sentinel."""
    return F.when(value != 0, value)


def cap(value: Column, limit: float) -> Column:
    """Cap the value at `limit`. Unlike `least`, this preserves nulls."""
    return F.when(value > limit, F.lit(limit)).otherwise(value)


def to_exact_decimal(value: Column) -> Column:
    """Cast to a decimal of scale 6 so that sums are independent of row order. Magnitudes >= 1e22 become null."""
    return value.try_cast("decimal(28,6)")


def exact_quotient(total: Column, count: Column) -> Column:
    """Divide a sum of `to_exact_decimal` values by their count, to 20 decimal places.

    This is enough to distinguish an exact rounding tie from a near tie for up to 10^13 values.
    """
    return F.try_divide(total.try_cast("decimal(24,6)"), count.cast("bigint"))


def round_half_even(value: Column, places: int) -> Column:
    """Round the value half to even using decimal arithmetic."""
    return _round_with_fallback(to_exact_decimal(value), value, places)


def rounded_sum(value: Column, places: int) -> Column:
    """Return the sum of a group's non-null values, rounded half to even."""
    return _round_with_fallback(_exact_sum(value), _approx_sum(value, F.lit(1)), places)


def rounded_mean(value: Column, places: int) -> Column:
    """Return the mean of a group's non-null values, rounded half to even."""
    return _round_with_fallback(
        exact_quotient(_exact_sum(value), F.count(value)),
        _approx_sum(value, F.count(value)),
        places,
    )


def _round_with_fallback(
    decimal_value: Column, double_value: Column, places: int
) -> Column:
    """Round the decimal result, falling back to the double result on decimal overflow."""
    return F.coalesce(
        F.bround(decimal_value, places).cast("double"), F.bround(double_value, places)
    )


def _may_overflow_decimal(value: Column) -> Column:
    return F.abs(value) >= 1e21


def _exact_sum(value: Column) -> Column:
    return F.when(
        ~F.bool_or(_may_overflow_decimal(value)), F.try_sum(to_exact_decimal(value))
    )


def _approx_sum(value: Column, divisor: Column) -> Column:
    """Sum doubles and divide by `divisor`.

    Large values are scaled down and summed separately to avoid precision loss and overflow.
    """
    scale = 2.0**64
    regular_sum = F.sum(F.when(_may_overflow_decimal(value), 0.0).otherwise(value))
    large_sum = F.sum(F.when(_may_overflow_decimal(value), value / scale))
    return (
        F.try_divide(regular_sum, divisor)
        + F.try_divide(or_zero(large_sum), divisor) * scale
    )


def format_fixed_point(value: Column, places: int) -> Column:
    """Format the number with exactly `places` decimal places, rounding half up."""
    overflow_fallback = F.when(
        value.isNotNull(), F.format_string(f"%.{places}f", value)
    )
    return F.coalesce(
        value.try_cast(f"decimal(38,{places})").cast("string"), overflow_fallback
    )
