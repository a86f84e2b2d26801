"""Skew-tolerant equi-joins. All join keys use null-safe equality."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a fact table with possibly skewed keys to a dimension table of any size.

    There is no broadcast hint: Spark broadcasts the dimension only if its size is under the threshold.
    Otherwise, adaptive query execution (AQE) splits skewed partitions, but only if both sides come directly
    from a shuffle. With `=`, a dimension that was just grouped by the join key would reuse that partitioning.
    Null-safe equality forces a separate shuffle on each side, and makes a downstream `groupBy` on the same
    keys run a partial aggregation within the split tasks first.
    """
    key_aliases = {key: f"_dimension_{key}" for key in keys}
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return facts.join(
        dimension.withColumnsRenamed(key_aliases), join_condition, how
    ).drop(*key_aliases.values())


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `left` whose join key occurs in `right`."""
    return lookup(left, right.select(*keys).distinct(), keys, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `left` whose join key is absent from `right`. `right` must not have heavily repeated keys."""
    return lookup(left, right.select(*keys), keys, "left_anti")


def replace_matching(
    existing: DataFrame, updates: DataFrame, delete_keys: DataFrame
) -> DataFrame:
    """Remove the existing rows that match `delete_keys` on all of its columns, then append `updates`."""
    return anti_join(existing, delete_keys, delete_keys.columns).unionByName(
        updates.select(*existing.columns)
    )
