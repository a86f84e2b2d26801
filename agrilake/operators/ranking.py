"""Deduplicate, rank and number rows without sorting an entire table or group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agrilake.functions.arrays import int_array_literal
from agrilake.operators.joins import lookup
from agrilake.operators.reuse import materialize


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the row with the greatest `order_by` value for each key, with nulls sorting lowest.

    Partial aggregation leaves only one candidate per key and task before the shuffle.
    """
    values = F.struct(*[name for name in df.columns if name not in keys])
    latest = df.groupBy(*keys).agg(
        F.max_by(values, F.struct(*order_by)).alias("_winner")
    )
    return latest.select(*keys, "_winner.*").select(*df.columns)


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows per key by `order_by`, with their 1-based rank in `rank_col`.

    Spark applies the limit within each task before the shuffle, so a hot key sends at most `n` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def with_duplicate_salt(df: DataFrame, salt_col: str) -> DataFrame:
    """Add a unique salt to each row, so that a sort can spread a large group of duplicates across tasks.

    The input must be read directly from files; otherwise the salt is not deterministic across task retries.
    """
    return df.withColumn(salt_col, F.monotonically_increasing_id())


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Assign gapless, 1-based global row numbers by `order_by`. Tied rows get consecutive numbers.

    Rows are sorted and materialized once, keeping the range partitions stable across task retries. A row's number
    is its position in its partition plus the sizes of all preceding partitions. Only partition stats are collected.
    """
    position_cols = {
        "_range": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    sorted_df = materialize(
        df.orderBy(*order_by).withColumns(position_cols), "numbering"
    )
    partition_stats = (
        sorted_df.groupBy("_range").agg(F.count("*"), F.min("_place")).collect()
    )
    offsets = [0] * (
        max((partition_id for partition_id, _, _ in partition_stats), default=0) + 1
    )
    next_row_number = 1
    for partition_id, row_count, min_row_id in sorted(partition_stats):
        offsets[partition_id] = next_row_number - min_row_id
        next_row_number += row_count
    return sorted_df.withColumn(
        output_col, F.col("_place") + int_array_literal(offsets)[F.col("_range")]
    ).drop(*position_cols)


def number_rows_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Assign 1-based row numbers per key by `order_by`. Unlike a window, this spreads a hot key across tasks."""
    numbered = number_rows(df, [*keys, *order_by], output_col)
    key_offsets = numbered.groupBy(*keys).agg(F.min(output_col).alias("_start"))
    return (
        lookup(numbered, key_offsets, keys)
        .withColumn(output_col, F.col(output_col) - F.col("_start") + 1)
        .drop("_start")
    )
