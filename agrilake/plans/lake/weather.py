"""Export weather payloads to the data lake and mark source documents as loaded."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agrilake.functions.structs import with_fields
from agrilake.plans.archive.daily import (
    DOCUMENT_CONTENT_SCHEMA,
    ENTRY_KEY,
    build_daily_documents,
)
from agrilake.plans.archive.payloads import DAILY
from agrilake.sources import schemas
from agrilake.sources.changes import ChangeTableSpec
from agrilake.sources.partitioning import by_month, by_utc_month
from agrilake.sources.tables import TableSpec
from agrilake.sources.warehouse import Warehouse

_METADATA_COLUMN = f"metadata struct<{schemas.PAYLOAD_METADATA_FIELDS}, author: string>"

RAW = TableSpec(
    "raw_observations",
    f"{schemas.PAYLOAD_CONTENT}, {_METADATA_COLUMN}",
    ["payload_id"],
    by_utc_month("fetched_at"),
)
ENRICHED = TableSpec(
    "enriched_observations",
    f"{DOCUMENT_CONTENT_SCHEMA}, {_METADATA_COLUMN}, ingested_at timestamp",
    ENTRY_KEY,
    by_month("obs_date"),
)
SOURCE_PAYLOADS = ChangeTableSpec(
    "source_payloads", schemas.WEATHER_PAYLOADS, ["payload_id"]
)


def export_daily_payloads(
    warehouse: Warehouse, payloads: DataFrame, team: str, author: str, as_of: datetime
) -> dict:
    """Append daily payloads and their documents to the lake with the given team and author, skipping existing keys."""
    metadata = with_fields(
        F.col("metadata"),
        payloads.schema["metadata"].dataType,
        team=team,
        author=author,
    )
    tagged_payloads = DAILY.payloads(payloads).withColumn("metadata", metadata)
    raw_count = warehouse.table(RAW).insert_new(tagged_payloads)
    enriched_count = warehouse.table(ENRICHED).insert_new(
        build_daily_documents(tagged_payloads, as_of)
    )
    return warehouse.report(
        "export_daily_payloads", raw_documents=raw_count, day_documents=enriched_count
    )


def belongs_to_team(team: str) -> Column:
    """Return a null-safe predicate that matches the given team's payloads."""
    return F.col("metadata.team").eqNullSafe(team)


def mark_loaded(
    warehouse: Warehouse, team: str, as_of: datetime, load_mode: str = "incremental"
) -> dict:
    """Set the load mode and load time in the metadata of a team's stored payloads, leaving other fields unchanged."""
    updated_metadata = (
        F.col("metadata")
        .withField("load_mode", F.lit(load_mode))
        .withField("warehouse_load_time", F.lit(as_of))
    )
    table = warehouse.table(SOURCE_PAYLOADS)
    marked_count = table.upsert(
        table.read()
        .filter(belongs_to_team(team))
        .withColumn("metadata", updated_metadata)
    )
    return warehouse.report("mark_loaded", marked=marked_count)
