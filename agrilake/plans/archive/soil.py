"""Hourly soil and air readings per city: three storage layers, a daily summary and one cache key per day."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrilake.functions.numbers import round_half_even, rounded_mean, rounded_sum
from agrilake.functions.structs import aliased_columns, build_struct
from agrilake.functions.text import key_part
from agrilake.functions.times import parse_date
from agrilake.operators.joins import semi_join
from agrilake.operators.ranking import top_per_key
from agrilake.operators.reuse import persisted
from agrilake.plans.archive.payloads import ENTRY_ORDER, SOIL
from agrilake.plans.load_audit import AUDIT_COLUMNS, with_load_audit
from agrilake.sources import snapshots
from agrilake.sources.changes import ChangeTableSpec
from agrilake.sources.partitioning import by_month, by_utc_month
from agrilake.sources.tables import TableSpec
from agrilake.sources.warehouse import Warehouse

SUMMARY_VIEW = "soil_daily_summary"
SUMMARY_MEASURES = ("rain", "temperature", "soil_moisture", "relative_humidity")
PUBLISHED_DAYS = 7
KEY_PREFIX = "weather:"

_SOURCE_FIELDS = ("team", "source_database", "api_request_id", "etl_batch_id")
_MEASURES_SCHEMA = ", ".join(f"{name} double" for name in SOIL.measures)
_SOURCE_SCHEMA = ", ".join(f"{name} string" for name in _SOURCE_FIELDS)
_ORIGIN_SCHEMA = "payload_id bigint, list_index int, fetched_at timestamp, city string"
_DAY_BODY_SCHEMA = "total_rain double, temp_high double, temp_low double, soil_moisture double, peak_humidity double"

RAW_HOURS = TableSpec(
    "soil_hours_raw",
    f"raw_id string, {_ORIGIN_SCHEMA}, time string, {_MEASURES_SCHEMA}, {_SOURCE_SCHEMA}",
    ["payload_id", "list_index"],
    by_utc_month("fetched_at"),
)
ENRICHED_HOURS = TableSpec(
    "soil_hours_enriched",
    f"""raw_id string, {_ORIGIN_SCHEMA}, data struct<time string, {_MEASURES_SCHEMA}>,
    metadata struct<{_SOURCE_SCHEMA}, ingest_time_utc timestamp, transform_status string>""",
    ["payload_id", "list_index"],
    by_utc_month("fetched_at"),
)
HOURS = ChangeTableSpec(
    "soil_hourly_weather",
    f"{_ORIGIN_SCHEMA}, local_time timestamp_ntz, {_MEASURES_SCHEMA}, {AUDIT_COLUMNS}",
    ["city", "local_time"],
    ENTRY_ORDER,
    partitioning=by_month("local_time"),
)
DAY_SNAPSHOTS = snapshots.snapshot_table_spec("soil_day_snapshots", "city string")


def load_layers(warehouse: Warehouse, payloads: DataFrame, as_of: datetime) -> dict:
    """Insert raw rows and enriched documents linked by `raw_id`, then upsert the latest record per city and hour."""
    hourly_df = SOIL.entries(payloads).select(
        "*",
        F.concat_ws("-", "payload_id", "list_index").alias("raw_id"),
        *[f"metadata.{name}" for name in _SOURCE_FIELDS],
    )
    documents = hourly_df.withColumns(
        {
            "data": build_struct("time", *SOIL.measures),
            "metadata": build_struct(
                *_SOURCE_FIELDS, ingest_time_utc=as_of, transform_status="enriched"
            ),
        }
    )
    raw_count = warehouse.table(RAW_HOURS).insert_new(hourly_df)
    enriched_count = warehouse.table(ENRICHED_HOURS).insert_new(documents)
    hourly_table = warehouse.table(HOURS)
    hourly_table.upsert(hourly_table.merged(with_load_audit(hourly_df, as_of)))
    return warehouse.report(
        "load_layers", raw_rows=raw_count, enriched_documents=enriched_count
    )


def daily_summary(hourly_df: DataFrame) -> DataFrame:
    """Compute rounded metrics per city and local date. Decimal arithmetic makes them independent of row order."""
    return hourly_df.groupBy(
        "city", F.col("local_time").cast("date").alias("report_date")
    ).agg(
        *aliased_columns(
            total_rain=rounded_sum(F.col("rain"), 2),
            max_temp=round_half_even(F.max("temperature"), 1),
            min_temp=round_half_even(F.min("temperature"), 1),
            avg_temp=rounded_mean(F.col("temperature"), 1),
            soil_moisture=rounded_mean(F.col("soil_moisture"), 4),
            peak_humidity=round_half_even(F.max("relative_humidity"), 1),
        )
    )


def create_summary_view(warehouse: Warehouse, name: str = SUMMARY_VIEW) -> DataFrame:
    """Register the daily summary of the hourly table as the temporary view `name`, and return it."""
    summary = daily_summary(warehouse.table(HOURS).read())
    summary.createOrReplaceTempView(name)
    return summary


def publish_days(
    warehouse: Warehouse,
    summary: DataFrame,
    as_of: datetime,
    num_days: int = PUBLISHED_DAYS,
) -> None:
    """Cache each city's latest daily summaries under `weather:<date>:<city>`, replacing all its existing keys."""
    recent_days = top_per_key(
        summary, ["city"], [F.desc("report_date")], num_days, "age"
    )
    key = F.concat(
        F.lit(KEY_PREFIX), F.col("report_date").cast("string"), F.lit(":"), "city"
    )
    temp_columns = aliased_columns(
        temp_high=F.col("max_temp"), temp_low=F.col("min_temp")
    )
    value = build_struct("total_rain", *temp_columns, "soil_moisture", "peak_humidity")
    table = warehouse.table(DAY_SNAPSHOTS)
    with persisted(
        snapshots.entries(
            recent_days, key, value, as_of, snapshots.DEFAULT_TTL_SECONDS, ["city"]
        )
    ) as entries:
        table.upsert(entries, deleted=semi_join(table.read(), entries, ["city"]))


def read_published_days(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Read unexpired daily summaries as typed rows, parsing `report_date` from the cache key."""
    daily_df = snapshots.scan(
        warehouse.table(DAY_SNAPSHOTS).read(), KEY_PREFIX, _DAY_BODY_SCHEMA, as_of
    )
    return daily_df.withColumn(
        "report_date", parse_date(key_part(F.col("cache_key"), ":", 1))
    )
