"""Hourly weather in each city's local time, and its monthly summary."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrilake.functions.numbers import or_zero
from agrilake.functions.structs import aliased_columns
from agrilake.functions.text import coalesce_text
from agrilake.functions.weather import to_fahrenheit
from agrilake.operators.joins import semi_join
from agrilake.operators.nesting import nest
from agrilake.operators.ranking import latest_per_key
from agrilake.operators.reuse import persisted
from agrilake.plans.archive.payloads import BAD_ENTRIES, ENTRY_ORDER, HOURLY
from agrilake.plans.load_audit import AUDIT_COLUMNS, with_load_audit
from agrilake.sources import schemas, snapshots
from agrilake.sources.partitioning import by_month, by_utc_month
from agrilake.sources.tables import TableSpec
from agrilake.sources.warehouse import Warehouse

RAW_PAYLOADS = TableSpec(
    "hourly_payloads_raw",
    schemas.WEATHER_PAYLOADS,
    ["payload_id"],
    by_utc_month("fetched_at"),
)
HOURS = TableSpec(
    "hourly_weather",
    f"""payload_id bigint, list_index int, city string, state string, local_time timestamp_ntz, obs_date date,
    temperature_c double, temperature_f double, humidity_percent double, rainfall_mm double,
    wind_speed_mps double, wind_gust_mps double, api_request_id string, etl_batch_id string,
    fetched_at timestamp, {AUDIT_COLUMNS}""",
    ["payload_id", "list_index"],
    by_month("obs_date"),
)
MONTHS = TableSpec(
    "city_monthly_weather",
    f"""city string, month_start date, avg_temp_c double, total_rain_mm double, rows_loaded bigint,
    cache_key string, {AUDIT_COLUMNS}""",
    ["city", "month_start"],
    by_month("month_start"),
)
MONTH_SNAPSHOTS = snapshots.snapshot_table_spec("city_monthly_snapshots")


def explode_hourly_payloads(payloads: DataFrame) -> DataFrame:
    """Explode payloads into one row per valid hour. Null rainfall and gusts become 0; other measures stay null."""
    entries = HOURLY.entries(payloads).withColumns(
        {
            "state": F.col("place.state"),
            "obs_date": F.col("local_time").cast("date"),
            "temperature_f": to_fahrenheit(F.col("temperature_c")),
            "rainfall_mm": or_zero("rainfall_mm"),
            "wind_gust_mps": or_zero("wind_gust_mps"),
            "api_request_id": coalesce_text("metadata.api_request_id"),
            "etl_batch_id": F.col("metadata.etl_batch_id"),
        }
    )
    return entries.drop("time", "place", "metadata")


def load_hours(warehouse: Warehouse, payloads: DataFrame, as_of: datetime) -> dict:
    """Append raw payloads, hourly rows and entries with invalid timestamps, skipping existing records."""
    payloads = HOURLY.payloads(payloads)
    return warehouse.report(
        "load_hours",
        payloads=warehouse.table(RAW_PAYLOADS).insert_new(payloads),
        rows_loaded=warehouse.table(HOURS).insert_new(
            with_load_audit(explode_hourly_payloads(payloads), as_of)
        ),
        bad_times=warehouse.table(BAD_ENTRIES).insert_new(HOURLY.bad_entries(payloads)),
    )


def aggregate_city_months(hourly_df: DataFrame) -> DataFrame:
    """Compute mean temperature and total rainfall per city and local month, using the latest record per hour."""
    readings = hourly_df.select(
        "city", "local_time", "temperature_c", "rainfall_mm", *ENTRY_ORDER
    )
    latest = latest_per_key(readings, ["city", "local_time"], ENTRY_ORDER)
    monthly_df = latest.groupBy(
        "city", F.trunc(F.col("local_time").cast("date"), "month").alias("month_start")
    ).agg(
        *aliased_columns(
            avg_temp_c=F.avg("temperature_c"),
            total_rain_mm=F.sum("rainfall_mm"),
            rows_loaded=F.count("*"),
        )
    )
    return monthly_df.withColumn(
        "cache_key", F.concat(F.lit("weather:"), F.lower("city"), F.lit(":monthly"))
    )


def refresh_months(warehouse: Warehouse, hourly_df: DataFrame, as_of: datetime) -> None:
    """Upsert monthly aggregates and republish the snapshots of the affected cities.

    `hourly_df` must contain all rows for each city and month it covers. City names that differ only in case share a
    cache key, so each monthly record in a snapshot includes its city.
    """
    table = warehouse.table(MONTHS)
    with persisted(aggregate_city_months(hourly_df)) as monthly_df:
        table.upsert(with_load_audit(monthly_df, as_of))
        snapshot_columns = ["month_start", "city", "avg_temp_c", "total_rain_mm"]
        snapshot_df = nest(
            semi_join(table.read(), monthly_df, ["cache_key"]),
            ["cache_key"],
            snapshot_columns,
            "data",
        )
        warehouse.table(MONTH_SNAPSHOTS).upsert(
            snapshots.build_versioned_entries(snapshot_df, F.col("cache_key"), as_of)
        )
