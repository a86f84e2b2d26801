"""Nest the rows of a child table as arrays of structs in a parent table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrilake.operators.joins import lookup, anti_join
from agrilake.operators.ranking import number_rows_per_key, with_duplicate_salt


def nest(
    df: DataFrame, keys: Sequence[str], fields: Sequence[str], output_col: str
) -> DataFrame:
    """Collect `fields` into one array of structs per key, sorted by those fields.

    Each array must fit in a single task's memory. Use `with_page` when a key may have millions of rows.
    """
    return df.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct(*fields))).alias(output_col)
    )


def with_page(
    df: DataFrame, keys: Sequence[str], fields: Sequence[str], page_size: int
) -> DataFrame:
    """Paginate each key's rows in `fields` order, returning `keys`, `fields` and a 1-based `page` number.

    The input must be read directly from files; see `with_duplicate_salt`.
    """
    if page_size < 1:
        raise ValueError("page_size must be at least 1")
    salted = with_duplicate_salt(df.select(*keys, *fields), "_copy")
    numbered = number_rows_per_key(salted, keys, [*fields, "_copy"], "_number")
    return numbered.select(
        *keys, *fields, F.expr(f"(_number - 1) div {page_size} + 1").alias("page")
    )


def embed(
    parents: DataFrame,
    parent_key: str,
    children: DataFrame,
    child_key: str,
    fields: Sequence[str],
    output_col: str,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add a possibly empty array of children to each parent. Parents must be distinct, and null keys never match.

    Returns one row per parent and distinct value of its children's `group_cols`, which are null for childless parents.
    Uses an inner join because an outer join cannot split a skewed parent key. Arrays are built last and never shuffled.
    """
    child_structs = children.select(
        F.col(child_key).alias(parent_key),
        *group_cols,
        F.struct(*fields).alias(output_col),
    )
    joined = lookup(child_structs.dropna(subset=parent_key), parents, [parent_key])
    unmatched = anti_join(
        parents, child_structs.select(parent_key).dropna().distinct(), [parent_key]
    )
    by_parent = joined.unionByName(unmatched, allowMissingColumns=True).groupBy(
        *parents.columns, *group_cols
    )
    return by_parent.agg(F.sort_array(F.collect_list(output_col)).alias(output_col))
