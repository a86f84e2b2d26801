"""Field-level upserts: a partial update overwrites only the fields it sets and preserves the rest.

A patch is a row with a `set_at` struct that holds, for every field, the version of the update that set it, or
null if none did. Stored rows have the same schema, so merging is a single associative and commutative aggregation.
It supports partial aggregation before the shuffle, and neither arrival order nor batch boundaries affect the result.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agrilake.functions.structs import build_struct


@dataclass(frozen=True)
class FieldMerge:
    """Merge rules for patches that share a key. `totals` maps extra columns to aggregate functions such as `F.sum`."""

    keys: Sequence[str]
    fields: Sequence[str]
    totals: Mapping[str, Callable[[str], Column]]

    def set_at_type(self, version_type: str) -> str:
        """Return the DDL type of `set_at` for use in table schemas."""
        return (
            f"struct<{', '.join(f'{field}: {version_type}' for field in self.fields)}>"
        )

    def set_at(
        self, version: Column, is_set: Mapping[str, Column] | None = None
    ) -> Column:
        """Build an update's `set_at` column. Non-null fields count as set unless `is_set` is provided."""
        is_set = is_set or {field: F.col(field).isNotNull() for field in self.fields}
        return build_struct(
            **{field: F.when(is_set[field], version) for field in self.fields}
        ).alias("set_at")

    def aggregates(self) -> list[Column]:
        """Return the aggregates that merge a key's patches, taking each field from the latest patch that set it."""
        versions = {field: F.col("set_at")[field] for field in self.fields}
        return [
            *[
                F.max_by(field, version).alias(field)
                for field, version in versions.items()
            ],
            build_struct(
                **{field: F.max(version) for field, version in versions.items()}
            ).alias("set_at"),
            *[aggregate(name).alias(name) for name, aggregate in self.totals.items()],
        ]

    def reduce(self, patches: DataFrame) -> DataFrame:
        """Merge the patches into one per key."""
        return patches.groupBy(*self.keys).agg(*self.aggregates())
