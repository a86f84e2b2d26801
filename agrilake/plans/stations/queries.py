"""Entry points of the weather station jobs."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrilake.functions.structs import aliased_columns
from agrilake.operators.reuse import materialize
from agrilake.plans import DEFAULT_AS_OF
from agrilake.plans.stations import (
    audits,
    cached_serving,
    fetches,
    forecasts,
    full_sync,
    retention,
    rollups,
    serving,
)
from agrilake.sources import replay, snapshots
from agrilake.sources.files import read_table, write_parquet
from agrilake.sources.warehouse import Warehouse

_ROLLUP_COLUMNS = (
    "avg_temperature_c",
    "total_rainfall_mm",
    "avg_humidity_percent",
    "max_temperature_c",
    "min_temperature_c",
    "observation_count",
    "rows_loaded",
    "load_mode",
    "sync_interval_min",
)


def station_weather_full_sync(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Run every station stage from fetch files to snapshots, and return each city's published overview."""
    warehouse = Warehouse(spark, root)
    with replay.json_files(spark, data_dir, "station_fetches") as path:
        full_sync.sync_fetch_files(warehouse, path, as_of)
    monthly_snapshots = serving.read_monthly_snapshots(
        warehouse.table(full_sync.CITY_SNAPSHOTS).read(), "city", as_of
    )
    return serving.build_overviews(monthly_snapshots, "city")


def station_fetch_enrich(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Load the fetch documents into the raw and enriched tables, and return the metrics for each fetch."""
    warehouse = Warehouse(spark, root)
    fetches.store_fetches(
        warehouse, read_table(spark, data_dir, "station_fetches"), as_of
    )
    enriched = warehouse.table(fetches.ENRICHED_FETCHES).read()
    return enriched.select(
        "fetch_id", "metrics.*", "ingest.sync_type", "ingest.transform_status"
    )


def station_observation_load(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    mode: str = "incremental",
) -> DataFrame:
    """Flatten the fetches' nested observations into the observation table, and return that table."""
    warehouse = Warehouse(spark, root)
    fetches.load_observations(
        warehouse, read_table(spark, data_dir, "station_fetches"), as_of, mode
    )
    return warehouse.table(fetches.OBSERVATIONS).read().drop("city", "ingest_time_utc")


def weather_daily_rollup(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Refresh and return the daily station rollup, without double-counting overlapping rainfall reports."""
    table = Warehouse(spark, root).table(rollups.STATION_DAILY)
    rollups.store_periods(
        table,
        rollups.aggregate_daily_weather(
            read_table(spark, data_dir, "weather_observations")
        ),
        as_of,
    )
    return table.read().select("station_id", "obs_date", *_ROLLUP_COLUMNS)


def weather_monthly_rollup(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Refresh and return the monthly station rollup, weighting each day equally."""
    table = Warehouse(spark, root).table(rollups.STATION_MONTHLY)
    rollups.store_periods(
        table,
        rollups.aggregate_monthly_weather(
            read_table(spark, data_dir, "weather_observations")
        ),
        as_of,
    )
    calendar_cols = aliased_columns(
        obs_year=F.year("month_start"), obs_month=F.month("month_start")
    )
    return table.read().select("station_id", *calendar_cols, *_ROLLUP_COLUMNS)


def weather_monthly_snapshot(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Publish each station's latest 12 months as a JSON snapshot, and return the published months."""
    table = Warehouse(spark, root).table(serving.STATION_SNAPSHOTS)
    months = rollups.aggregate_monthly_weather(
        read_table(spark, data_dir, "weather_observations")
    )
    table.upsert(serving.build_monthly_snapshots(months, "station_id", as_of))
    return serving.read_monthly_snapshots(table.read(), "station_id", as_of).select(
        "cache_key",
        F.inline("monthly_data"),
        "overall_averages.period_months",
        F.col("overall_averages.avg_temperature_c").alias("overall_temperature_c"),
        F.col("overall_averages.total_rainfall_mm").alias("overall_rainfall_mm"),
        F.col("overall_averages.avg_humidity_percent").alias(
            "overall_humidity_percent"
        ),
    )


def weather_daily_snapshot(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Publish each station's latest 30 days as a JSON snapshot, and return the published days."""
    table = Warehouse(spark, root).table(serving.STATION_SNAPSHOTS)
    days = rollups.aggregate_daily_weather(
        read_table(spark, data_dir, "weather_observations")
    )
    table.upsert(serving.build_daily_snapshots(days, "station_id", as_of))
    daily_snapshots = serving.read_daily_snapshots(table.read(), "station_id", as_of)
    return daily_snapshots.select(
        "*", F.posexplode("daily_data").alias("position", "day")
    ).select(
        "cache_key",
        "day.obs_date",
        (F.col("position") + 1).alias("day_rank"),
        "day.avg_temperature_c",
        "day.total_rainfall_mm",
        "day.avg_humidity_percent",
        "refresh_interval_sec",
    )


def weather_dashboard_feed(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Write each station's latest 90 days for the dashboard, and return its monthly rainfall chart data."""
    days = materialize(
        rollups.aggregate_daily_weather(
            read_table(spark, data_dir, "weather_observations")
        ),
        "days",
    )
    recent_days = serving.with_capped_humidity(
        serving.get_latest_periods(
            days, "station_id", "obs_date", serving.DASHBOARD_DAYS
        )
    )
    write_parquet(recent_days, Warehouse(spark, root).path("station_dashboard_days"))
    return serving.build_dashboard_feed(rollups.roll_up_daily_to_monthly(days))


def observation_delivery_report(
    spark: SparkSession, data_dir: str, *, late_after_hours: float = 24
) -> DataFrame:
    """Count redelivered, corrected and late-arriving observations per station."""
    return audits.deliveries(
        read_table(spark, data_dir, "weather_observations"),
        timedelta(hours=late_after_hours),
    )


def weather_monthly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the hours the rollups cover and the rainfall they exclude or deduplicate, per station and month."""
    return audits.compute_monthly_coverage(
        read_table(spark, data_dir, "weather_observations")
    )


def weather_cache_serving(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    publish: bool = True,
    published_at: datetime = DEFAULT_AS_OF - timedelta(minutes=30),
    ingested_before: datetime = DEFAULT_AS_OF - timedelta(days=30),
    flush_prefixes: Sequence[str] = ("weather:WX0001",),
    flush_stations: Sequence[str] = ("WX00002W",),
    stations: Sequence[str] = ("WX-NONE",),
    all_stations: bool = True,
) -> DataFrame:
    """Optionally rebuild the cache, flush the given keys, and serve station summaries, using the warehouse on a cache miss."""
    warehouse = Warehouse(spark, root)
    observations = read_table(spark, data_dir, "weather_observations")
    cache = warehouse.table(cached_serving.SERVED_SNAPSHOTS)
    if publish:
        months = rollups.aggregate_monthly_weather(
            observations.filter(F.col("ingest_time_utc") < ingested_before)
        )
        cache.overwrite(
            serving.build_monthly_snapshots(months, "station_id", published_at)
        )

    flush_targets = [{"prefix": prefix} for prefix in flush_prefixes]
    flush_targets += [
        {"key": f"{serving.KEY_PREFIX}{station}{serving.MONTHLY_SUFFIX}"}
        for station in flush_stations
    ]
    for target in flush_targets:
        warehouse.report("flush", **target, deleted=snapshots.flush(cache, **target))

    requested_stations = spark.range(1).select(
        F.explode(F.lit(list(stations)).cast("array<string>")).alias("station_id")
    )
    if all_stations:
        requested_stations = requested_stations.unionByName(
            observations.select("station_id")
        )
    else:
        observations = observations.filter(F.col("station_id").isin(list(stations)))
    return cached_serving.get_station_summaries(
        cache.read(), observations, requested_stations, as_of
    )


def observation_retention(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    retention_days: int = 365,
) -> DataFrame:
    """Move observations past their retention period from the live table to the archive, and summarize both tiers."""
    warehouse = Warehouse(spark, root)
    retention.append_missing_observations(
        warehouse, read_table(spark, data_dir, "weather_observations")
    )
    retention.archive_expired(warehouse, as_of, timedelta(days=retention_days))
    return retention.summarize_tiers(warehouse)


def forecast_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate temperature forecasts against station observations, per city and forecast horizon."""
    return forecasts.compute_forecast_errors(
        read_table(spark, data_dir, "station_fetches")
    )
