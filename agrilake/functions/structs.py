"""Helpers for building and updating struct columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def aliased_columns(**values) -> list[Column]:
    """Alias each column or literal with its keyword name, for use in `select` or `agg`."""
    return [F.lit(value).alias(name) for name, value in values.items()]


def build_struct(*columns: Column | str, **values) -> Column:
    """Build a struct from existing columns followed by named columns or literals."""
    return F.struct(*columns, *aliased_columns(**values))


def select_fields(parent: str, *fields: str) -> Column:
    """Project the given fields of `parent` into a new struct, which is never null itself."""
    return F.struct(*[F.col(parent)[field].alias(field) for field in fields])


def with_fields(struct: Column, struct_schema: StructType, **values) -> Column:
    """Add or replace struct fields. Unlike `withField`, this also sets them when the struct is null."""
    return build_struct(
        **{**{name: struct[name] for name in struct_schema.names}, **values}
    )
