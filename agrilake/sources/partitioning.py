"""Partitioning strategies for stored tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from agrilake.functions.times import utc_date


@dataclass(frozen=True)
class Partitioning:
    """An integer partition column, derived from each row and the warehouse's hash bucket count.

    All versions of a record must map to the same partition. Set `is_fine` for fine-grained partitioning, where each
    task writes to so many partitions that appending without a shuffle would produce many small files.
    """

    column: str
    value: Callable[[int], Column]
    is_fine: bool = False

    def of_row(self, num_buckets: int = 1) -> Column:
        """Return the partition column expression, mapping nulls to partition 0."""
        return F.coalesce(self.value(num_buckets).cast("int"), F.lit(0)).alias(
            self.column
        )


def month_number(date: Column) -> Column:
    """Return the date's year and month as a YYYYMM integer."""
    return F.year(date) * 100 + F.month(date)


def by_hash(*columns: str) -> Partitioning:
    """Partition into hash buckets on the given columns."""
    return Partitioning(
        "bucket",
        lambda num_buckets: F.pmod(F.xxhash64(*columns), num_buckets),
        is_fine=True,
    )


def by_month(date_column: str) -> Partitioning:
    """Partition by the month of a date column."""
    return Partitioning("month", lambda _: month_number(F.col(date_column)))


def by_utc_month(timestamp_column: str) -> Partitioning:
    """Partition by the UTC month of a timestamp column."""
    return Partitioning(
        "month", lambda _: month_number(utc_date(F.col(timestamp_column)))
    )


def by_utc_day(timestamp_column: str) -> Partitioning:
    """Partition by the UTC date of a timestamp column, as a YYYYMMDD integer."""

    def build_date_key(_: int) -> Column:
        date = utc_date(F.col(timestamp_column))
        return month_number(date) * 100 + F.dayofmonth(date)

    return Partitioning("day", build_date_key, is_fine=True)
