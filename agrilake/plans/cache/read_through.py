"""Persistent read-through cache of each device's last ingested reading, backed by the readings collection."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrilake.functions.structs import aliased_columns, build_struct
from agrilake.functions.times import seconds_between
from agrilake.operators.joins import semi_join, anti_join
from agrilake.operators.ranking import latest_per_key
from agrilake.plans.readings.collection import MEASURES, with_measures
from agrilake.sources import snapshots
from agrilake.sources.warehouse import Warehouse

DEVICE_SNAPSHOTS = snapshots.snapshot_table_spec("device_lookup_snapshots")
DEVICE_PREFIX = "device:"
TTL_SECONDS = 30

_FIELDS = {
    "doc_id": "bigint",
    "farm_id": "string",
    "ts": "string",
    **dict.fromkeys(MEASURES, "double"),
}


def lookup_devices(
    warehouse: Warehouse,
    readings: DataFrame,
    devices: DataFrame | Sequence[str],
    as_of: datetime,
    ttl_seconds: int = TTL_SECONDS,
) -> DataFrame:
    """Look up each distinct `device_id` and return its reading and `source` (`cache`, `database` or `none`).

    The collection is queried only for cache misses, and the results are cached. A cache hit does not reset
    the TTL, and unknown devices are not cached.
    """
    if not isinstance(devices, DataFrame):
        readings = readings.filter(F.col("device_id").isin(list(devices)))
        devices = warehouse.spark.createDataFrame(
            [(device,) for device in devices], "device_id string"
        )
    cache_key = F.concat(F.lit(DEVICE_PREFIX), "device_id")
    requested = (
        devices.select("device_id")
        .dropna()
        .distinct()
        .withColumn("cache_key", cache_key)
    )

    cache = warehouse.table(DEVICE_SNAPSHOTS)
    hits = cache.read(like=requested.select("cache_key")).filter(
        snapshots.is_fresh(as_of)
    )
    uncached_readings = semi_join(
        with_measures(readings),
        anti_join(requested, hits, ["cache_key"]),
        ["device_id"],
    )
    candidates = uncached_readings.select("device_id", "ingested_at", *_FIELDS)
    latest = latest_per_key(candidates, ["device_id"], ["ingested_at", "doc_id"])
    cached = cache.upsert(
        snapshots.entries(latest, cache_key, build_struct(*_FIELDS), as_of, ttl_seconds)
    )
    warehouse.report("look_up", cached=cached)

    resolved = hits.select("*", *aliased_columns(source="cache")).union(
        cache.last_change().select("*", *aliased_columns(source="database"))
    )
    result_columns = aliased_columns(
        source=F.coalesce("source", F.lit("none")),
        ttl_left=seconds_between(F.lit(as_of), snapshots.expires_at()).cast("int"),
        value=F.from_json(
            "body",
            ", ".join(f"{name} {data_type}" for name, data_type in _FIELDS.items()),
        ),
    )
    results = requested.join(resolved, "cache_key", "left").select(
        "device_id", *result_columns
    )
    return results.select("device_id", "source", "ttl_left", "value.*")
