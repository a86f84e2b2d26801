"""Snapshot tables: JSON values with string keys and a TTL, ready to be served by a key-value cache."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agrilake.functions.structs import aliased_columns, build_struct
from agrilake.functions.times import MICROS_PER_SECOND
from agrilake.sources.changes import ChangeTable, ChangeTableSpec
from agrilake.sources.files import JSON_WITH_NULLS

DEFAULT_TTL_SECONDS = 3600
SNAPSHOT_SCHEMA = "cache_key string, body string, cached_at timestamp, ttl_seconds int"
HEADER_FIELDS = (
    "cache_timestamp timestamp, data_version string, refresh_interval_sec int"
)


def snapshot_table_spec(
    name: str, extra_schema: str | None = None, order: Sequence[str] = ()
) -> ChangeTableSpec:
    """Build the spec for a snapshot table. A null `ttl_seconds` means that the entry never expires.

    A new entry replaces the existing one for its key, unless the existing entry has higher `order` values.
    """
    schema = f"{SNAPSHOT_SCHEMA}, {extra_schema}" if extra_schema else SNAPSHOT_SCHEMA
    return ChangeTableSpec(name, schema, ["cache_key"], order)


def to_json_body(value: Column) -> Column:
    """Serialise a struct to JSON, including null fields."""
    return F.to_json(value, JSON_WITH_NULLS)


def entries(
    df: DataFrame,
    key: Column,
    value: Column,
    as_of: datetime,
    ttl_seconds: int,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Build one snapshot entry per row, with the `value` struct as its JSON body and `extra_columns` passed through."""
    return df.select(
        *aliased_columns(
            cache_key=key,
            body=to_json_body(value),
            cached_at=as_of,
            ttl_seconds=ttl_seconds,
        ),
        *extra_columns,
    )


def build_versioned_entries(
    df: DataFrame, key: Column, as_of: datetime, ttl_seconds: int = DEFAULT_TTL_SECONDS
) -> DataFrame:
    """Build one entry per row, prepending the cache timestamp, data version and refresh interval to its body."""
    header = aliased_columns(
        cache_timestamp=as_of,
        data_version=f"v{int(as_of.timestamp())}",
        refresh_interval_sec=ttl_seconds,
    )
    return entries(df, key, build_struct(*header, *df.columns), as_of, ttl_seconds)


def flush(table: ChangeTable, key: str | None = None, prefix: str | None = None) -> int:
    """Delete entries by exact key or literal key prefix and return their count. An empty prefix matches all keys."""
    if (key is None) == (prefix is None):
        raise ValueError("give either a key or a prefix")
    return table.delete_where(
        F.col("cache_key") == key
        if prefix is None
        else F.col("cache_key").startswith(prefix)
    )


def scan(
    snapshots_df: DataFrame, prefix: str, body_schema: str, as_of: datetime
) -> DataFrame:
    """Return entries matching the key `prefix` and unexpired at `as_of`, with bodies parsed into typed columns."""
    matched_df = snapshots_df.filter(
        F.col("cache_key").startswith(prefix) & is_fresh(as_of)
    )
    return matched_df.select(
        "cache_key",
        "cached_at",
        "ttl_seconds",
        F.inline(F.array(F.from_json("body", body_schema))),
    )


def expires_at() -> Column:
    """Return an entry's expiry timestamp, or null if it never expires."""
    return F.timestamp_micros(
        F.unix_micros("cached_at")
        + F.col("ttl_seconds").cast("bigint") * MICROS_PER_SECOND
    )


def is_fresh(as_of: datetime) -> Column:
    """Return whether an entry is unexpired at `as_of`. The result is never null."""
    return F.coalesce(F.lit(as_of) < expires_at(), F.lit(True))
