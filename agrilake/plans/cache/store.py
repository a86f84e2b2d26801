"""Backing store for the sensor cache. Each write updates only the top-level keys present in its body."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agrilake.functions.json_values import as_number, as_string
from agrilake.functions.structs import aliased_columns, build_struct
from agrilake.operators.documents import with_json_fields
from agrilake.operators.patches import FieldMerge
from agrilake.operators.reuse import persisted
from agrilake.plans.cache.entries import SENSOR_PREFIX, WRITE_ORDER, to_snapshot_entries
from agrilake.sources.changes import ChangeTableSpec
from agrilake.sources.snapshots import snapshot_table_spec
from agrilake.sources.warehouse import Warehouse

# Maps each stored field to its path in the body and the parser for its required JSON type.
BODY_FIELDS = {
    "reading": ("reading", as_number),
    "unit": ("unit", as_string),
    "updated_at": ("updatedAt", as_string),
    "author": ("meta.author", as_string),
}

_VERSION = "struct<cached_at: timestamp, write_id: bigint>"
_MERGE = FieldMerge(["sensor_code"], list(BODY_FIELDS), {})
_CACHING_MERGE = FieldMerge(["sensor_code"], list(BODY_FIELDS), {"last_entry": F.max})
_COUNTING_MERGE = FieldMerge(
    ["sensor_code"], list(BODY_FIELDS), {"write_count": F.sum, "last_write": F.max}
)
_STORE_COLUMNS = f"""
    sensor_code string, reading double, unit string, updated_at string, author string,
    set_at {_MERGE.set_at_type(_VERSION)}
"""

WRITE_THROUGH_STORE = ChangeTableSpec(
    "write_through_store", _STORE_COLUMNS, _MERGE.keys, aggregates=_MERGE.aggregates
)
WRITE_THROUGH_SNAPSHOTS = snapshot_table_spec(
    "write_through_snapshots", "write_id bigint", WRITE_ORDER
)
WRITE_BEHIND_STORE = ChangeTableSpec(
    "write_behind_store",
    f"{_STORE_COLUMNS}, write_count bigint, last_write {_VERSION}",
    _COUNTING_MERGE.keys,
    aggregates=_COUNTING_MERGE.aggregates,
)


def _sensor_code() -> Column:
    return F.substr(F.col("cache_key"), F.lit(len(SENSOR_PREFIX) + 1)).alias(
        "sensor_code"
    )


def _with_parsed_body(entries: DataFrame) -> DataFrame:
    """Parse each field from the JSON body, along with its top-level key as `<field>_key`."""
    value_paths = {name: path for name, (path, _) in BODY_FIELDS.items()}
    key_paths = {
        f"{name}_key": path.partition(".")[0] for name, path in value_paths.items()
    }
    return with_json_fields(entries, F.col("body"), value_paths | key_paths)


def _body_values() -> list[Column]:
    return [
        parse(F.col("document")[name]).alias(name)
        for name, (_, parse) in BODY_FIELDS.items()
    ]


def _build_patches(entries: DataFrame) -> DataFrame:
    """Build patches from entries whose body is a JSON object. Any key present sets its field, even to null."""
    has_key = {
        name: F.col("document")[f"{name}_key"].isNotNull() for name in BODY_FIELDS
    }
    set_at = _MERGE.set_at(build_struct(*WRITE_ORDER), has_key)
    parsed = _with_parsed_body(entries).filter(F.col("document").isNotNull())
    return parsed.select(*entries.columns, _sensor_code(), *_body_values(), set_at)


def write_through(warehouse: Warehouse, writes: DataFrame) -> None:
    """Merge sensor writes into the store and cache each sensor's latest body with no TTL.

    Both upserts resolve conflicts by write order, so retrying a load that failed between them brings the two
    tables back in sync.
    """
    patches = _build_patches(to_snapshot_entries(writes, SENSOR_PREFIX))
    last_entry = build_struct(*WRITE_ORDER, "cache_key", "body")
    with persisted(
        _CACHING_MERGE.reduce(patches.withColumn("last_entry", last_entry))
    ) as sensors:
        warehouse.table(WRITE_THROUGH_STORE).upsert(sensors)
        cache_entries = sensors.select(
            "last_entry.*", *aliased_columns(ttl_seconds=F.lit(None).cast("int"))
        )
        warehouse.table(WRITE_THROUGH_SNAPSHOTS).upsert(cache_entries)


def compare_store_to_cache(warehouse: Warehouse) -> DataFrame:
    """Return each sensor's stored fields and cached body, and whether the two match on every field."""
    cache_entries = _with_parsed_body(
        warehouse.table(WRITE_THROUGH_SNAPSHOTS).read()
    ).select(
        _sensor_code(),
        F.col("body").alias("cached_body"),
        "cached_at",
        build_struct(*_body_values()).alias("cached_fields"),
    )
    joined = (
        warehouse.table(WRITE_THROUGH_STORE)
        .read()
        .drop("set_at")
        .join(cache_entries, "sensor_code", "left")
    )
    is_complete = build_struct(*BODY_FIELDS).eqNullSafe(F.col("cached_fields"))
    return joined.withColumn("cache_complete", is_complete).drop("cached_fields")


def flush(warehouse: Warehouse, writes: DataFrame) -> None:
    """Bulk merge queued sensor writes into the store, deduplicating by `write_id` within and across flushes."""
    table = warehouse.table(WRITE_BEHIND_STORE)
    queued = to_snapshot_entries(writes, SENSOR_PREFIX).drop("ttl_seconds")
    with persisted(
        table.unseen(queued, "write_id").dropDuplicates(["write_id"])
    ) as new_writes:
        patches = _build_patches(new_writes).select(
            "*", *aliased_columns(write_count=1, last_write=build_struct(*WRITE_ORDER))
        )
        table.upsert(table.merged(patches), sources=new_writes.select("write_id"))
