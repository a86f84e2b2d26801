"""Entry points that backfill a source table through a streaming job and return the job's output.

The table is replayed in several micro-batches. Rerunning with the same `root` resumes an interrupted backfill from
its checkpoint and processes any new source rows in additional batches.
"""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from agrilake.functions.structs import aliased_columns
from agrilake.plans import DEFAULT_AS_OF
from agrilake.plans.cache import store
from agrilake.plans.migration.register import MEASURES
from agrilake.plans.readings import posts
from agrilake.plans.stations import rollups
from agrilake.sources import replay, schemas
from agrilake.sources.files import read_table, table_path
from agrilake.sources.warehouse import Warehouse
from agrilake.streaming import readings, soil, weather

BACKFILL_BATCHES = 3

# Schema and arrival-order column for each source table.
_SOURCES = {
    "reading_posts": (schemas.READING_POSTS, "received_at"),
    "farm_readings": (schemas.FARM_READINGS, "ingested_at"),
    "cache_writes": (schemas.CACHE_WRITES, "written_at"),
    "soil_readings": (schemas.SOIL_READINGS, "reading_id"),
    "weather_observations": (schemas.WEATHER_OBSERVATIONS, "ingest_time_utc"),
}


def _create_backfill(
    warehouse: Warehouse,
    data_dir: str,
    table_name: str,
    job_name: str,
    columns: Sequence[str] = (),
) -> replay.Backfill:
    """Create a backfill of the source rows the job has not yet processed, optionally selecting only `columns`."""
    ddl, order_column = _SOURCES[table_name]
    fields = [
        field
        for field in StructType.fromDDL(ddl)
        if not columns or field.name in (*columns, order_column)
    ]
    backfill = replay.Backfill(
        warehouse.root / "backfills" / job_name, StructType(fields)
    )
    backfill.take_new_rows(
        table_path(data_dir, table_name), order_column, BACKFILL_BATCHES
    )
    return backfill


def _process_backfill(
    backfill: replay.Backfill,
    warehouse: Warehouse,
    start: Callable[..., StreamingQuery],
    interval: str = "0 seconds",
) -> None:
    """Run a streaming job until the backfill is complete, processing each chunk as a separate micro-batch."""
    query = start(backfill.stream(), warehouse, interval=interval)
    try:
        for _ in backfill.deliveries():
            query.processAllAvailable()
    finally:
        query.stop()


def stream_ingest_readings(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Validate and ingest incoming posts, quarantine invalid ones, and return the accepted readings."""
    warehouse = Warehouse(spark, root)
    backfill = _create_backfill(warehouse, data_dir, "reading_posts", "ingest")
    _process_backfill(backfill, warehouse, readings.start_ingest)
    accepted = warehouse.table(posts.ACCEPTED).read()
    return accepted.select(
        "post_id",
        "device_id",
        "farm_id",
        "sensor.*",
        "gps.*",
        "note",
        "measured_at",
        "ingested_at",
    )


def stream_write_behind(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    interval: str = readings.FLUSH_INTERVAL
) -> DataFrame:
    """Flush queued partial sensor updates with one bulk upsert per interval, and return the resulting table."""
    warehouse = Warehouse(spark, root)
    backfill = _create_backfill(warehouse, data_dir, "cache_writes", "write_behind")
    _process_backfill(backfill, warehouse, readings.start_write_behind, interval)
    last_write_id = F.col("last_write.write_id").alias("last_write_id")
    sensor_state = warehouse.table(store.WRITE_BEHIND_STORE).read()
    return sensor_state.select(
        "sensor_code", *store.BODY_FIELDS, "write_count", last_write_id
    )


def stream_farm_stats(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Incrementally update and return each farm's reading count, mean conditions and latest reading time."""
    warehouse = Warehouse(spark, root)
    backfill = _create_backfill(
        warehouse, data_dir, "farm_readings", "farm_stats", ["farm_id", "sensor", "ts"]
    )
    _process_backfill(backfill, warehouse, readings.start_farm_stats)
    return warehouse.table(readings.FARM_STATS).read()


def stream_weather_rollup(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Update the weather rollups per station, and return the hourly rows joined with their daily aggregates."""
    warehouse = Warehouse(spark, root)
    backfill = _create_backfill(
        warehouse,
        data_dir,
        "weather_observations",
        "weather_rollup",
        weather.ROLLUP_INPUT_COLUMNS,
    )
    _process_backfill(
        backfill, warehouse, partial(weather.start_rollup, clock=lambda: as_of)
    )

    hourly = rollups.with_hourly_means(warehouse.table(weather.LIVE_HOURLY).read())
    metrics = aliased_columns(
        day_temperature_c=F.col("avg_temperature_c"),
        day_rainfall_mm=F.col("total_rainfall_mm"),
    )
    daily = (
        warehouse.table(weather.LIVE_DAILY)
        .read()
        .select("station_id", "obs_date", *metrics)
    )
    return hourly.join(daily, ["station_id", "obs_date"]).select(
        "station_id",
        "hour_start",
        "avg_temperature_c",
        "max_temperature_c",
        "min_temperature_c",
        "avg_humidity_percent",
        F.col("total_rainfall_mm").alias("rainfall_mm"),
        "observation_count",
        "day_temperature_c",
        "day_rainfall_mm",
    )


def weather_scheduled_sync(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Incrementally sync the daily and monthly weather rollups, including late data, and return their union."""
    warehouse = Warehouse(spark, root)
    backfill = _create_backfill(
        warehouse,
        data_dir,
        "weather_observations",
        "weather_sync",
        weather.ROLLUP_INPUT_COLUMNS,
    )
    for _ in backfill.deliveries():
        weather.start_scheduled_sync(
            backfill.stream(), warehouse, as_of
        ).awaitTermination()

    metrics = [
        "avg_temperature_c",
        "total_rainfall_mm",
        "avg_humidity_percent",
        "observation_count",
        "last_ingest_time",
    ]
    daily, monthly = (
        warehouse.table(spec).read()
        for spec in (weather.SYNCED_DAILY, weather.SYNCED_MONTHLY)
    )
    daily = daily.select(
        "station_id",
        *aliased_columns(grain="day", period_start=F.col("obs_date")),
        *metrics
    )
    monthly = monthly.select(
        "station_id",
        *aliased_columns(grain="month", period_start=F.col("month_start")),
        *metrics
    )
    return daily.unionByName(monthly)


def stream_dedup_observations(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Deduplicate redelivered observations and return the resulting table."""
    warehouse = Warehouse(spark, root)
    backfill = _create_backfill(
        warehouse, data_dir, "weather_observations", "observation_dedup"
    )
    _process_backfill(backfill, warehouse, weather.start_deduplication)
    return (
        warehouse.table(weather.UNIQUE_OBSERVATIONS)
        .read()
        .drop("api_request_id", "etl_batch_id")
    )


def stream_migrate_readings(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Migrate incoming readings into shards by farm and day, and return the shard index."""
    warehouse = Warehouse(spark, root)
    backfill = _create_backfill(
        warehouse,
        data_dir,
        "soil_readings",
        "migration",
        ["sensor_id", "ts_utc", *MEASURES],
    )
    _process_backfill(
        backfill,
        warehouse,
        partial(soil.start_migration, sensors=read_table(spark, data_dir, "sensors")),
    )
    return warehouse.table(soil.SHARD_INDEX).read()


def stream_sensor_outages(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Detect gaps of more than six hours in each sensor's readings. Late readings can close existing gaps."""
    warehouse = Warehouse(spark, root)
    backfill = _create_backfill(
        warehouse, data_dir, "soil_readings", "outages", ["sensor_id", "ts_utc"]
    )
    _process_backfill(backfill, warehouse, soil.start_outages)
    return soil.read_outages(warehouse)
