"""Entry points for the cache jobs."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrilake.plans import DEFAULT_AS_OF
from agrilake.plans.cache import entries, read_through, store
from agrilake.sources import replay
from agrilake.sources.files import read_table
from agrilake.sources.warehouse import Warehouse


def _read_cache_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cache_writes")


def write_through_upsert(
    spark: SparkSession, data_dir: str, *, root: str | None = None, loads: int = 2
) -> DataFrame:
    """Upsert sensor writes into both the store and the cache, and flag cached values with missing fields."""
    warehouse = Warehouse(spark, root)
    for batch in replay.split_into_batches(
        _read_cache_writes(spark, data_dir), "written_at", loads
    ):
        store.write_through(warehouse, batch)
    return store.compare_store_to_cache(warehouse)


def cache_lookup_with_fallback(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    keys: Sequence[str] | None = None,
) -> DataFrame:
    """Look up sensor keys in the cache, falling back to the latest document when there is no fresh entry.

    Covers all sensor keys unless `keys` is given. Each result includes its source.
    """
    writes = _read_cache_writes(spark, data_dir)
    if keys is not None:
        writes = writes.filter(F.col("cache_key").isin(list(keys)))
    return entries.lookup_with_fallback(Warehouse(spark, root), writes, as_of)


def cache_read_through(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    first_crop: str = "Barley",
    later_seconds: Sequence[int] = (20, 30),
    ttl_seconds: int = read_through.TTL_SECONDS,
) -> DataFrame:
    """Look up one crop's devices in a cold read-through cache, then all devices at each `later_seconds` offset."""
    warehouse = Warehouse(spark, root)
    sensors, readings = (
        read_table(spark, data_dir, name) for name in ("sensors", "farm_readings")
    )
    cache = warehouse.table(read_through.DEVICE_SNAPSHOTS)
    cache.overwrite(cache.read().limit(0))
    requests = [
        (0, sensors.filter(F.col("crop") == first_crop)),
        *[(seconds, sensors) for seconds in later_seconds],
    ]
    results = []
    for lookup_no, (seconds, devices) in enumerate(requests, 1):
        result = read_through.lookup_devices(
            warehouse,
            readings,
            devices,
            as_of + timedelta(seconds=seconds),
            ttl_seconds,
        )
        results.append(result.select(F.lit(lookup_no).alias("lookup_no"), "*"))
    return reduce(DataFrame.unionByName, results)


def cache_freshness_report(
    spark: SparkSession, data_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Report each key's liveness, remaining TTL, version, size and sync status."""
    return entries.get_key_freshness(_read_cache_writes(spark, data_dir), as_of)


def cache_invalidate(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    prefix: str = entries.CROP_PREFIX,
    key: str | None = None,
) -> DataFrame:
    """Purge expired and deleted entries, invalidate a key or prefix, and return each key's outcome.

    `key` takes precedence over `prefix`. An empty prefix matches all keys.
    """
    target = {"prefix": prefix} if key is None else {"key": key}
    return entries.invalidate(
        Warehouse(spark, root), _read_cache_writes(spark, data_dir), as_of, **target
    )


def cache_prefix_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    prefix: str = entries.CROP_PREFIX,
) -> DataFrame:
    """Parse the unexpired JSON snapshots under a key prefix into typed rows."""
    return entries.flatten_crop_snapshots(
        _read_cache_writes(spark, data_dir), as_of, prefix
    )
