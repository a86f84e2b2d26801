"""Streaming jobs for weather station observations, which may overlap, be duplicated or arrive late."""

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from agrilake.functions.times import utc_date
from agrilake.operators.joins import semi_join
from agrilake.operators.reuse import persisted
from agrilake.plans.stations import rollups, serving
from agrilake.sources import schemas
from agrilake.sources.changes import ChangeTable, ChangeTableSpec
from agrilake.sources.partitioning import Partitioning, by_utc_day, month_number
from agrilake.sources.snapshots import snapshot_table_spec
from agrilake.sources.tables import Load
from agrilake.sources.warehouse import Warehouse
from agrilake.streaming.batches import start_foreach_batch

# Keep the latest delivery. The remaining columns only serve as deterministic tie-breakers.
DELIVERY_ORDER = (
    "ingest_time_utc",
    "source_timestamp",
    "temperature_c",
    "rainfall_mm",
    "humidity_percent",
    "wind_speed_ms",
    "pressure_pa",
    "observed_at",
    "station_id",
    "etl_batch_id",
    "api_request_id",
)
ROLLUP_INPUT_COLUMNS = (
    "station_id",
    "observed_at",
    "temperature_c",
    "rainfall_mm",
    "humidity_percent",
    "ingest_time_utc",
)


def _month_from_observation_id(_: int) -> Column:
    """Derive the partition month from the epoch-seconds suffix of the observation ID.

    This puts all duplicates of an ID in the same partition and limits new IDs to a few partitions.
    """
    epoch = (
        F.substring_index("observation_id", "_", -1)
        .try_cast("decimal(10,0)")
        .cast("bigint")
    )
    return month_number(utc_date(F.timestamp_seconds(epoch)))


def _hourly_table_spec(name: str) -> ChangeTableSpec:
    schema = """station_id string, hour_start timestamp, observation_count bigint, temperature_sum double,
    humidity_count bigint, humidity_sum double, total_rainfall_mm double,
    max_temperature_c double, min_temperature_c double, last_ingest_time timestamp"""
    keys = ["station_id", "hour_start"]
    return ChangeTableSpec(
        name,
        schema,
        keys,
        aggregates=rollups.HOURLY_AGGREGATES,
        partitioning=by_utc_day("hour_start"),
    )


def _period_table_spec(name: str, period_column: str) -> ChangeTableSpec:
    base_spec = rollups.period_table_spec(name, "station_id", period_column)
    return ChangeTableSpec(
        name, base_spec.schema, base_spec.keys, partitioning=base_spec.partitioning
    )


UNIQUE_OBSERVATIONS = ChangeTableSpec(
    "unique_observations",
    schemas.WEATHER_OBSERVATIONS,
    ["observation_id"],
    DELIVERY_ORDER,
    partitioning=Partitioning("month", _month_from_observation_id),
)
LIVE_HOURLY = _hourly_table_spec("live_hourly_weather")
LIVE_DAILY = _period_table_spec("live_daily_weather", "obs_date")
SYNCED_HOURLY = _hourly_table_spec("synced_hourly_weather")
SYNCED_DAILY = _period_table_spec("synced_daily_weather", "obs_date")
SYNCED_MONTHLY = _period_table_spec("synced_monthly_weather", "month_start")
SYNCED_SNAPSHOTS = snapshot_table_spec("synced_weather_snapshots")


def _merge_hourly_and_recompute_daily(
    hourly: ChangeTable, totals: DataFrame, load: Load
) -> DataFrame:
    """Merge a batch's hourly totals idempotently, then recompute daily rollups, reading only the affected days."""
    hourly.upsert(totals, load=load)
    days = rollups.roll_up_hourly_to_daily(
        hourly.read(hourly.partitions_of(totals), like=totals.select("station_id"))
    )
    return semi_join(
        days, rollups.with_hourly_means(totals), ["station_id", "obs_date"]
    )


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumn("month_start", F.trunc("obs_date", "month"))


def start_rollup(
    observations: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    clock: Callable[[], datetime] = lambda: datetime.now(UTC),
) -> StreamingQuery:
    """Maintain the hourly and daily rollups. Late observations update the hour and day of their event time."""
    hourly = warehouse.table(LIVE_HOURLY)
    daily = warehouse.table(LIVE_DAILY)

    def update_rollups(batch: DataFrame, load: Load) -> None:
        with persisted(rollups.aggregate_hourly_totals(batch)) as totals:
            rollups.store_periods(
                daily, _merge_hourly_and_recompute_daily(hourly, totals, load), clock()
            )

    rollup_input = observations.select(*ROLLUP_INPUT_COLUMNS)
    return start_foreach_batch(
        rollup_input,
        warehouse,
        "weather_rollup",
        update_rollups,
        interval,
        [hourly, daily],
    )


def start_scheduled_sync(
    observations: DataFrame, warehouse: Warehouse, as_of: datetime
) -> StreamingQuery:
    """Process observations received since the last run and refresh the affected days, months and snapshots."""
    tables = [
        warehouse.table(spec)
        for spec in (SYNCED_HOURLY, SYNCED_DAILY, SYNCED_MONTHLY, SYNCED_SNAPSHOTS)
    ]
    hourly, daily, monthly, snapshots = tables

    def sync(batch: DataFrame, load: Load) -> None:
        with persisted(rollups.aggregate_hourly_totals(batch)) as totals:
            affected_periods = _with_month(rollups.with_hourly_means(totals))
            stations = totals.select("station_id")
            days_loaded = rollups.store_periods(
                daily, _merge_hourly_and_recompute_daily(hourly, totals, load), as_of
            )

            months = rollups.roll_up_daily_to_monthly(
                daily.read(daily.partitions_of(affected_periods), like=stations)
            )
            updated_months = semi_join(
                months, affected_periods, ["station_id", "month_start"]
            )
            months_loaded = rollups.store_periods(monthly, updated_months, as_of)

            period_rollups = [table.read(like=stations) for table in (daily, monthly)]
            snapshots.upsert(
                serving.build_all_snapshots(*period_rollups, "station_id", as_of)
            )
            warehouse.report(
                "weather_sync",
                batch_id=load.number,
                load_time=as_of,
                load_mode="incremental",
                rows_loaded=totals.agg(F.sum("observation_count")).first()[0] or 0,
                days_loaded=days_loaded,
                months_loaded=months_loaded,
            )

    return start_foreach_batch(
        observations.select(*ROLLUP_INPUT_COLUMNS),
        warehouse,
        "weather_sync",
        sync,
        None,
        tables,
    )


def start_deduplication(
    observations: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate observations by ID, keeping the latest version even if records arrive out of order."""
    table = warehouse.table(UNIQUE_OBSERVATIONS)

    def upsert_latest(batch: DataFrame, _: Load) -> None:
        table.upsert(table.merged(batch))

    return start_foreach_batch(
        observations, warehouse, "observation_dedup", upsert_latest, interval, [table]
    )
