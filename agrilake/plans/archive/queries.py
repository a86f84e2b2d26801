"""Entry points for the weather archive jobs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrilake.plans import DEFAULT_AS_OF
from agrilake.plans.archive import daily, history, hourly, soil
from agrilake.plans.archive.payloads import SOIL
from agrilake.sources import replay, schemas
from agrilake.sources.files import read_json, read_table
from agrilake.sources.warehouse import Warehouse

_AUDIT_COLUMNS = ("warehouse_load_time", "load_mode", "sync_interval_min")


def _read_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_payloads")


def daily_weather_load(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Load enriched daily documents from the latest payload per city and team, and return their metrics."""
    warehouse = Warehouse(spark, root)
    with replay.json_files(spark, data_dir, "weather_payloads") as path:
        daily.load_by_owner(
            warehouse, read_json(spark, path, schemas.WEATHER_PAYLOADS), as_of
        )
    documents = warehouse.table(daily.DOCUMENTS_BY_OWNER).read()
    return documents.select(
        "payload_id", "list_index", "city", "team", "obs_date", "metrics.*"
    )


def daily_weather_warehouse_averages(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    team: str = "agronomy",
) -> DataFrame:
    """Load a team's rows into the flat table, cache its overall averages, and return daily and overall averages."""
    warehouse = Warehouse(spark, root)
    daily.append_team_days(warehouse, _read_payloads(spark, data_dir), team, as_of)
    daily_df = warehouse.table(daily.FLAT_DAYS).read().filter(F.col("team") == team)
    daily.cache_overall_averages(warehouse, daily_df, team, as_of)
    daily_averages = daily.compute_averages(
        daily_df.withColumn("scope", F.col("obs_date").cast("string")), "scope"
    )
    return daily_averages.unionByName(
        daily.compute_averages(daily_df).withColumn("scope", F.lit("overall"))
    )


def daily_weather_full_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Rebuild all daily layers from each city's latest payload, and return the cached series."""
    warehouse = Warehouse(spark, root)
    with replay.json_files(spark, data_dir, "weather_payloads") as path:
        daily.full_refresh(
            warehouse, read_json(spark, path, schemas.WEATHER_PAYLOADS), as_of
        )
    series = daily.read_cached_series(warehouse, as_of)
    return series.select(
        "city", "payload_id", "etl_batch_id", "day_count", "series", "ttl_seconds"
    )


def daily_weather_range_replace(
    spark: SparkSession, data_dir: str, *, root: str | None = None, loads: int = 2
) -> DataFrame:
    """Merge overlapping payloads, each overwriting the date range it covers, and return the resulting history."""
    warehouse = Warehouse(spark, root)
    for batch in replay.split_into_batches(
        _read_payloads(spark, data_dir), "fetched_at", loads
    ):
        history.apply_payloads(warehouse, batch)
    return warehouse.table(history.HISTORY).read().drop("fetched_at")


def trailing_year_monthly(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Compute, cache and return monthly statistics for the year ending on each city's latest date."""
    warehouse = Warehouse(spark, root)
    history.sync_trailing_year(warehouse, _read_payloads(spark, data_dir), as_of)
    return (
        warehouse.table(history.TRAILING_MONTHS)
        .read()
        .drop("warehouse_load_time", "sync_interval_min")
    )


def hourly_weather_load(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Load the hourly payloads as one warehouse row per hour, and return the rows."""
    warehouse = Warehouse(spark, root)
    hourly.load_hours(warehouse, _read_payloads(spark, data_dir), as_of)
    return warehouse.table(hourly.HOURS).read().drop("fetched_at", *_AUDIT_COLUMNS)


def city_monthly_weather(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Aggregate hourly weather by city and month, cache each city's series, and return the monthly rows."""
    warehouse = Warehouse(spark, root)
    hourly.refresh_months(
        warehouse,
        hourly.explode_hourly_payloads(_read_payloads(spark, data_dir)),
        as_of,
    )
    return warehouse.table(hourly.MONTHS).read().drop(*_AUDIT_COLUMNS)


def soil_weather_daily_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Load soil payloads through the raw, enriched and warehouse layers, and return the daily summary view."""
    warehouse = Warehouse(spark, root)
    soil.load_layers(warehouse, _read_payloads(spark, data_dir), as_of)
    return soil.create_summary_view(warehouse)


def soil_weather_day_keys(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Cache each city's latest seven daily soil summaries under separate keys, and return the cached values."""
    warehouse = Warehouse(spark, root)
    hourly_df = SOIL.current_entries(
        _read_payloads(spark, data_dir), *soil.SUMMARY_MEASURES
    )
    soil.publish_days(warehouse, soil.daily_summary(hourly_df), as_of)
    metric_columns = [
        "total_rain",
        "temp_high",
        "temp_low",
        "soil_moisture",
        "peak_humidity",
    ]
    return soil.read_published_days(warehouse, as_of).select(
        "cache_key", "report_date", *metric_columns, "ttl_seconds"
    )


def weather_rollup_by_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each city's temperature and rainfall by day, week and month."""
    return daily.averages_by_grain(_read_payloads(spark, data_dir))
