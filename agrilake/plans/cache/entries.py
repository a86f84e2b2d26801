"""Reconstruct point-in-time cache state from the write log. A null body is a tombstone (delete marker)."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agrilake.functions import arrays
from agrilake.functions.json_values import as_list, as_number, as_string, get_field
from agrilake.functions.numbers import zero_to_null
from agrilake.functions.structs import aliased_columns, build_struct
from agrilake.functions.text import key_part
from agrilake.functions.times import parse_instant, seconds_between
from agrilake.operators.documents import with_json_fields
from agrilake.operators.ranking import latest_per_key
from agrilake.operators.reuse import materialize
from agrilake.sources import snapshots
from agrilake.sources.warehouse import Warehouse

SENSOR_PREFIX = "reading:"
CROP_PREFIX = "agri:"
WRITE_ORDER = ("cached_at", "write_id")
FALLBACK_TTL_SECONDS = 30

PURGED_SNAPSHOTS = snapshots.snapshot_table_spec(
    "purged_snapshots", "write_id bigint", WRITE_ORDER
)
FALLBACK_SNAPSHOTS = snapshots.snapshot_table_spec("fallback_snapshots")


def to_snapshot_entries(
    writes: DataFrame, prefix: str = "", as_of: datetime | None = None
) -> DataFrame:
    """Convert writes to snapshot entries, optionally filtered by key prefix and an inclusive `as_of` cutoff."""
    entries = writes.withColumnRenamed("written_at", "cached_at")
    if prefix:
        entries = entries.filter(F.col("cache_key").startswith(prefix))
    return entries if as_of is None else entries.filter(F.col("cached_at") <= as_of)


def get_latest_writes(
    writes: DataFrame, as_of: datetime, prefix: str = ""
) -> DataFrame:
    """Return the latest write per cache key, including expired entries and tombstones."""
    return latest_per_key(
        to_snapshot_entries(writes, prefix, as_of), ["cache_key"], WRITE_ORDER
    )


def _with_parsed_body(entries: DataFrame, *keys: str) -> DataFrame:
    """Parse the given top-level keys from each entry's JSON body for access through `_body_field`."""
    return with_json_fields(entries, F.col("body"), {key: key for key in keys})


def _body_field(key: str) -> Column:
    return F.col("document")[key]


def get_key_freshness(writes: DataFrame, as_of: datetime) -> DataFrame:
    """Return each cache key's liveness, remaining TTL in seconds, data version, element count and sync status."""
    is_live = F.col("body").isNotNull() & snapshots.is_fresh(as_of)
    remaining_ttl = F.when(
        is_live, seconds_between(F.lit(as_of), snapshots.expires_at())
    ).otherwise(0)
    interval = F.coalesce(
        zero_to_null(as_number(_body_field("refresh_interval_sec"))),
        F.lit(snapshots.DEFAULT_TTL_SECONDS),
    )
    entries = get_latest_writes(writes, as_of).withColumn(
        "body", F.when(is_live, F.col("body"))
    )
    freshness_df = _with_parsed_body(
        entries, "data", "data_version", "refresh_interval_sec"
    ).select(
        "cache_key",
        *aliased_columns(
            alive=is_live,
            ttl_left=remaining_ttl,
            data_version=as_string(_body_field("data_version")),
            data_count=arrays.size_or_zero(as_list(_body_field("data"))),
            interval=interval,
        ),
    )
    scaled_ttl = F.col("ttl_left") * 5
    status = (
        F.when(~F.col("alive") | (scaled_ttl < F.col("interval")), "out-of-sync")
        .when(scaled_ttl < 3 * F.col("interval"), "partial")
        .otherwise("full")
    )
    return freshness_df.withColumn("sync_status", status).drop("interval")


def invalidate(
    warehouse: Warehouse,
    writes: DataFrame,
    as_of: datetime,
    key: str | None = None,
    prefix: str | None = None,
) -> DataFrame:
    """Upsert new writes into the snapshot table, purge expired entries and tombstones, and flush a key or prefix.

    Each write is applied only once, so a flushed key remains absent until it is written again. Returns the outcome
    for every key.
    """
    table = warehouse.table(PURGED_SNAPSHOTS)
    latest_writes = materialize(get_latest_writes(writes, as_of), "keys")
    new_writes = table.unseen(latest_writes, "write_id")
    table.upsert(new_writes, sources=new_writes.select("write_id"))
    purged_count = table.delete_where(
        F.col("body").isNull() | ~snapshots.is_fresh(as_of)
    )
    warehouse.report(
        "invalidate", purged=purged_count, flushed=snapshots.flush(table, key, prefix)
    )

    outcome = (
        F.when(F.col("body").isNull(), "deleted")
        .when(~snapshots.is_fresh(as_of), "expired")
        .when(F.col("kept").isNull(), "flushed")
        .otherwise("kept")
    )
    retained = table.read().select(
        "cache_key",
        build_struct("body", expires_at=snapshots.expires_at()).alias("kept"),
    )
    return latest_writes.join(retained, "cache_key", "left").select(
        "cache_key", "write_id", outcome.alias("outcome"), "kept.*"
    )


def flatten_crop_snapshots(
    writes: DataFrame, as_of: datetime, prefix: str = CROP_PREFIX
) -> DataFrame:
    """Explode the `data` array of each unexpired `<prefix><farm>:<crop>` entry into typed rows."""
    fresh_entries = get_latest_writes(writes, as_of, prefix).filter(
        snapshots.is_fresh(as_of)
    )
    key = F.col("cache_key")
    parsed = _with_parsed_body(fresh_entries, "data", "data_version").select(
        key,
        *aliased_columns(
            farm_id=key_part(key, ":", 1),
            crop=key_part(key, ":", 2),
            data_version=as_string(_body_field("data_version")),
            data=as_list(_body_field("data")),
        ),
    )
    element = F.col("element")
    values = aliased_columns(
        sensor_code=as_string(get_field(element, "sensorId")),
        reading=as_number(get_field(element, "reading")),
    )
    exploded = parsed.select("*", F.posexplode("data").alias("list_index", "element"))
    return exploded.select(
        key, "list_index", "farm_id", "crop", *values, "data_version"
    )


def lookup_with_fallback(
    warehouse: Warehouse, writes: DataFrame, as_of: datetime
) -> DataFrame:
    """Look up each sensor key's unexpired entry, falling back to its most recently updated document on a miss.

    Fallback results are cached with a short TTL.
    """
    parsed = _with_parsed_body(
        to_snapshot_entries(writes, SENSOR_PREFIX, as_of), "updatedAt"
    )
    is_document = F.col("document").isNotNull()
    updated_at = parse_instant(as_string(_body_field("updatedAt"))).alias("updated_at")
    versions = parsed.select(
        "cache_key",
        *aliased_columns(
            answer=build_struct("write_id", "body"),
            is_hit=is_document & snapshots.is_fresh(as_of),
            written=build_struct(*WRITE_ORDER),
            updated=F.when(is_document, build_struct(updated_at, *WRITE_ORDER)),
        ),
    )
    candidates = versions.groupBy("cache_key").agg(
        *aliased_columns(
            hit=F.max_by(F.when(F.col("is_hit"), F.col("answer")), "written"),
            stored=F.max_by("answer", "updated"),
        )
    )
    source = (
        F.when(F.col("hit").isNotNull(), "cache")
        .when(F.col("stored").isNotNull(), "db")
        .otherwise("none")
    )
    resolved = candidates.select(
        "cache_key", *aliased_columns(source=source, answer=F.coalesce("hit", "stored"))
    )
    results = materialize(resolved.select("cache_key", "source", "answer.*"), "answers")

    ttl_columns = aliased_columns(cached_at=as_of, ttl_seconds=FALLBACK_TTL_SECONDS)
    warehouse.table(FALLBACK_SNAPSHOTS).upsert(
        results.filter(F.col("source") == "db").select("*", *ttl_columns)
    )
    values = aliased_columns(
        reading=as_number(_body_field("reading")), unit=as_string(_body_field("unit"))
    )
    return _with_parsed_body(results, "reading", "unit").select(
        "cache_key", "source", "write_id", *values
    )
