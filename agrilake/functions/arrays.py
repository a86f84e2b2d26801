"""Per-row array aggregations that require no shuffle."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from agrilake.functions.numbers import to_exact_decimal, exact_quotient, or_zero


def null_to_empty(values: Column | str) -> Column:
    """Replace null with an empty array."""
    return F.coalesce(values, F.array())


def size_or_zero(values: Column | str) -> Column:
    """Return the array size, or 0 for null."""
    return or_zero(F.array_size(values))


def array_sum(values: Column) -> Column:
    """Return the sum of an array with no null elements, or null if it is empty."""
    return F.when(
        F.size(values) > 0, F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
    )


def mean(values: Column) -> Column:
    """Return the mean of an array with no null elements, or null if it is empty."""
    return F.try_divide(array_sum(values), F.size(values))


def exact_mean(values: Column) -> Column:
    """Return the order-independent decimal mean of the non-null elements; null if there are none or on overflow."""
    non_null = F.array_compact(values)
    sum_type = "decimal(36,6)"
    total = F.aggregate(
        non_null,
        F.lit(0).cast(sum_type),
        lambda acc, x: (acc + to_exact_decimal(x)).try_cast(sum_type),
    )
    return exact_quotient(total, F.array_size(non_null))


def approx_mean(values: Column) -> Column:
    """Average the non-null elements as doubles, adding the largest magnitudes first so they can cancel out."""
    return mean(F.array_sort(F.array_compact(values), _compare_abs_desc))


def _compare_abs_desc(a: Column, b: Column) -> Column:
    return (F.abs(a) < F.abs(b)).cast("int") - (F.abs(a) > F.abs(b)).cast("int")


def names_where(conditions: dict[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in input order."""
    # `array_compact` over nulls would be shorter, but disables codegen for the whole projection.
    names = [
        F.when(condition, name).otherwise("") for name, condition in conditions.items()
    ]
    return F.array_remove(F.array(*names), "")


def int_array_literal(numbers: Sequence[int]) -> Column:
    """Build an integer array literal from one JSON string, avoiding the JVM call per element that `lit` makes."""
    return F.from_json(F.lit(json.dumps(list(numbers))), "array<bigint>")
