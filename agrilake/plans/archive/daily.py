"""Daily weather jobs: nested daily documents, the flattened warehouse table, and aggregate averages."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrilake.functions.numbers import or_zero
from agrilake.functions.structs import aliased_columns, build_struct
from agrilake.functions.text import coalesce_text
from agrilake.functions.times import explode_periods
from agrilake.functions.weather import daily_mean_temperature, rain_category
from agrilake.operators.nesting import embed
from agrilake.operators.ranking import latest_per_key
from agrilake.operators.reuse import persisted
from agrilake.plans.archive.payloads import (
    BAD_ENTRIES,
    DAILY,
    PAYLOAD_COLUMNS,
    PAYLOAD_ORDER,
)
from agrilake.plans.load_audit import AUDIT_COLUMNS, with_load_audit
from agrilake.sources import schemas, snapshots
from agrilake.sources.partitioning import by_hash, by_month
from agrilake.sources.tables import TableSpec
from agrilake.sources.warehouse import Warehouse

SERIES_TTL_SECONDS = 600

ENTRY_KEY = ["payload_id", "list_index"]
DOCUMENT_CONTENT_SCHEMA = """
    payload_id bigint, list_index int, city string, obs_date date,
    location struct<city: string, state: string, latitude: double, longitude: double>,
    metrics struct<
        temp_max_c: double, temp_min_c: double, temp_avg_c: double, precip_mm: double, precip_category: string
    >
"""
_DOCUMENT_SCHEMA = f"""
    {DOCUMENT_CONTENT_SCHEMA}, team string, metadata struct<{schemas.PAYLOAD_METADATA_FIELDS}>, ingested_at timestamp
"""
_FLAT_SCHEMA = f"""
    payload_id bigint, list_index int, obs_date date, city string, state string, latitude double, longitude double,
    temp_max_c double, temp_min_c double, temp_avg_c double, precip_mm double, precip_category string,
    team string, source_database string, api_request_id string, etl_batch_id string, {AUDIT_COLUMNS}
"""
_SERIES_BODY_SCHEMA = """
    city string, payload_id bigint, etl_batch_id string, day_count int,
    series array<struct<obs_date: date, max_temp_c: double, min_temp_c: double, precip_mm: double>>
"""

DOCUMENTS_BY_OWNER = TableSpec(
    "daily_weather_documents", _DOCUMENT_SCHEMA, ENTRY_KEY, by_hash("city")
)
FLAT_DAYS = TableSpec(
    "daily_weather_flat", _FLAT_SCHEMA, ENTRY_KEY, by_month("obs_date")
)
AVERAGE_SNAPSHOTS = snapshots.snapshot_table_spec("daily_average_snapshots")
LATEST_PAYLOADS = TableSpec(
    "newest_daily_payloads", schemas.WEATHER_PAYLOADS, ["city"], by_hash("city")
)
LATEST_DOCUMENTS = TableSpec(
    "newest_daily_documents", _DOCUMENT_SCHEMA, ENTRY_KEY, by_hash("city")
)
LATEST_FLAT_DAYS = TableSpec(
    "newest_daily_flat", _FLAT_SCHEMA, ENTRY_KEY, by_hash("city")
)
SERIES_SNAPSHOTS = snapshots.snapshot_table_spec("daily_series_snapshots")


def build_daily_documents(payloads: DataFrame, as_of: datetime) -> DataFrame:
    """Build one nested document per valid daily entry, adding mean temperature and precipitation category."""
    return DAILY.entries(payloads).select(
        *ENTRY_KEY,
        "city",
        "obs_date",
        "metadata.team",
        "metadata",
        *aliased_columns(
            location=build_struct(
                "city", "place.state", "place.latitude", "place.longitude"
            ),
            metrics=build_struct(
                "temp_max_c",
                "temp_min_c",
                temp_avg_c=daily_mean_temperature(
                    F.col("temp_max_c"), F.col("temp_min_c")
                ),
                precip_mm=F.col("precip_mm"),
                precip_category=rain_category(F.col("precip_mm")),
            ),
            ingested_at=as_of,
        ),
    )


def flatten_daily_documents(documents: DataFrame) -> DataFrame:
    """Flatten daily documents into warehouse rows, filling nulls with an empty string or 0."""
    measures = [f"metrics.{name}" for name in (*DAILY.measures, "temp_avg_c")]
    numeric_fields = ("location.latitude", "location.longitude", *measures)
    string_fields = (
        "location.state",
        "metrics.precip_category",
        "metadata.team",
        "metadata.source_database",
        "metadata.api_request_id",
        "metadata.etl_batch_id",
    )
    return documents.select(
        *ENTRY_KEY,
        "obs_date",
        "city",
        *[or_zero(path).alias(path.partition(".")[2]) for path in numeric_fields],
        *[coalesce_text(path).alias(path.partition(".")[2]) for path in string_fields],
    )


def load_by_owner(warehouse: Warehouse, payloads: DataFrame, as_of: datetime) -> dict:
    """Replace the daily documents of each city and team in the batch with those from its latest payload.

    Entries in that payload with invalid dates are recorded in `BAD_ENTRIES`.
    """
    daily_payloads = DAILY.payloads(payloads).select(
        *PAYLOAD_COLUMNS, "daily", "metadata.team"
    )
    with persisted(
        latest_per_key(daily_payloads, ["city", "team"], PAYLOAD_ORDER)
    ) as latest:
        warehouse.table(DOCUMENTS_BY_OWNER).replace_slices(
            build_daily_documents(latest, as_of), latest.select("city", "team")
        )
        bad_date_count = warehouse.table(BAD_ENTRIES).insert_new(
            DAILY.bad_entries(latest)
        )
    return warehouse.report("load_by_owner", bad_dates=bad_date_count)


def append_team_days(
    warehouse: Warehouse, payloads: DataFrame, team: str, as_of: datetime
) -> dict:
    """Append one team's daily rows to the flat table without deduplicating dates across payloads."""
    documents = build_daily_documents(
        payloads.filter(F.col("metadata.team") == team), as_of
    )
    rows_loaded = warehouse.table(FLAT_DAYS).insert_new(
        with_load_audit(flatten_daily_documents(documents), as_of)
    )
    return warehouse.report("append_team_days", rows_loaded=rows_loaded)


_AVERAGES = {"avg_temperature_c": "temp_avg_c", "avg_rainfall_mm": "precip_mm"}


def compute_averages(daily_df: DataFrame, *keys: str) -> DataFrame:
    """Compute row count, mean temperature and mean rainfall by `keys`; with no keys, return exactly one row."""
    avg_exprs = [F.avg(column).alias(name) for name, column in _AVERAGES.items()]
    return daily_df.groupBy(*keys).agg(F.count("*").alias("row_count"), *avg_exprs)


def cache_overall_averages(
    warehouse: Warehouse, daily_df: DataFrame, team: str, as_of: datetime
) -> None:
    """Cache the team's overall mean temperature, mean rainfall and update time under separate keys."""
    values = {**{name: F.col(name) for name in _AVERAGES}, "last_updated": F.lit(as_of)}
    cache_entries = [
        build_struct(
            cache_key=f"weather:{team}:{name}",
            body=snapshots.to_json_body(build_struct(value=value)),
        )
        for name, value in values.items()
    ]
    ttl_columns = aliased_columns(
        cached_at=as_of, ttl_seconds=snapshots.DEFAULT_TTL_SECONDS
    )
    warehouse.table(AVERAGE_SNAPSHOTS).upsert(
        compute_averages(daily_df).select(
            F.inline(F.array(*cache_entries)), *ttl_columns
        )
    )


def full_refresh(warehouse: Warehouse, payloads: DataFrame, as_of: datetime) -> dict:
    """Rebuild the raw, document, flat and snapshot tables using only each city's latest daily payload.

    Each city's series comes from a single payload, so its size is bounded by the input array length.
    """
    raw_table, document_table, flat_table = map(
        warehouse.table, (LATEST_PAYLOADS, LATEST_DOCUMENTS, LATEST_FLAT_DAYS)
    )
    city_count = raw_table.overwrite(
        latest_per_key(DAILY.payloads(payloads), ["city"], PAYLOAD_ORDER)
    )
    document_table.overwrite(build_daily_documents(raw_table.read(), as_of))
    day_count = flat_table.overwrite(
        with_load_audit(
            flatten_daily_documents(document_table.read()), as_of, "overwrite"
        )
    )

    daily_df = flat_table.read().withColumnsRenamed(
        {"temp_max_c": "max_temp_c", "temp_min_c": "min_temp_c"}
    )
    series_columns = ["obs_date", "list_index", "max_temp_c", "min_temp_c", "precip_mm"]
    payload_metadata = raw_table.read().select(
        "city", "payload_id", "metadata.etl_batch_id"
    )
    snapshot_df = embed(
        payload_metadata, "payload_id", daily_df, "payload_id", series_columns, "series"
    ).withColumns(
        {
            "series": F.transform("series", lambda day: day.dropFields("list_index")),
            "day_count": F.size("series"),
        }
    )
    key = F.concat(F.lit("weather:"), "city", F.lit(":daily"))
    warehouse.table(SERIES_SNAPSHOTS).overwrite(
        snapshots.build_versioned_entries(snapshot_df, key, as_of, SERIES_TTL_SECONDS)
    )
    return warehouse.report("full_refresh", cities=city_count, days=day_count)


def read_cached_series(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Read the unexpired series cached by `full_refresh` as one typed row per city."""
    return snapshots.scan(
        warehouse.table(SERIES_SNAPSHOTS).read(), "weather:", _SERIES_BODY_SCHEMA, as_of
    )


def averages_by_grain(payloads: DataFrame) -> DataFrame:
    """Average each city's temperature and rainfall by day, week and month, using the latest entry per date."""
    daily_df = DAILY.current_entries(payloads).select(
        "*", explode_periods(F.col("obs_date"))
    )
    return daily_df.groupBy("city", "grain", "period_start").agg(
        *aliased_columns(
            day_count=F.count("*").cast("int"),
            avg_temperature_c=F.avg(
                daily_mean_temperature(F.col("temp_max_c"), F.col("temp_min_c"))
            ),
            avg_rainfall_mm=F.avg("precip_mm"),
        )
    )
