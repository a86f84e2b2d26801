"""Archival of expired observations from the live table. The tables have no primary key, so duplicates are preserved."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrilake.functions.structs import aliased_columns
from agrilake.functions.times import utc_date
from agrilake.sources import schemas
from agrilake.sources.changes import ChangeTableSpec
from agrilake.sources.partitioning import by_utc_month
from agrilake.sources.tables import Load, TableSpec
from agrilake.sources.warehouse import Warehouse

LIVE_OBSERVATIONS = TableSpec(
    "live_observations", schemas.WEATHER_OBSERVATIONS, [], by_utc_month("observed_at")
)
ARCHIVED_OBSERVATIONS = ChangeTableSpec(
    "archived_observations",
    LIVE_OBSERVATIONS.schema,
    [],
    partitioning=LIVE_OBSERVATIONS.partitioning,
)

_RETENTION_LOAD_NAME = "retention"


def append_missing_observations(warehouse: Warehouse, observations: DataFrame) -> None:
    """Append source rows that are not yet in either tier to the live table."""
    _delete_archived_from_live(warehouse)
    live_table = warehouse.table(LIVE_OBSERVATIONS)
    if live_table.folder.exists():
        observations = observations.select(*live_table.schema.names).exceptAll(
            read_all_tiers(warehouse).drop("tier")
        )
    live_table.append(observations)


def archive_expired(
    warehouse: Warehouse, as_of: datetime, retention: timedelta
) -> dict:
    """Archive rows observed before `as_of - retention`, rewriting only the affected month partitions.

    Both tables record their last retention load number, so a run interrupted between the two writes is completed by
    the next run.
    """
    _delete_archived_from_live(warehouse)
    archive_table = warehouse.table(ARCHIVED_OBSERVATIONS)
    expired_rows = (
        warehouse.table(LIVE_OBSERVATIONS)
        .read()
        .filter(F.col("observed_at") < as_of - retention)
    )
    archived_count = archive_table.upsert(
        expired_rows,
        load=Load(
            _RETENTION_LOAD_NAME,
            archive_table.finished_loads().get(_RETENTION_LOAD_NAME, -1) + 1,
        ),
    )
    _delete_archived_from_live(warehouse)
    return warehouse.report("archive_expired", rows_moved=archived_count)


def read_all_tiers(warehouse: Warehouse) -> DataFrame:
    """Union the live and archived observations, with a `tier` column identifying each row's source."""
    live_rows, archived_rows = (
        warehouse.table(spec).read()
        for spec in (LIVE_OBSERVATIONS, ARCHIVED_OBSERVATIONS)
    )
    return live_rows.withColumn("tier", F.lit("live")).unionByName(
        archived_rows.withColumn("tier", F.lit("archive"))
    )


def summarize_tiers(warehouse: Warehouse) -> DataFrame:
    """Return the row count, distinct observation count and time range per tier, station and UTC month."""
    month_start = F.trunc(utc_date(F.col("observed_at")), "month").alias("month_start")
    aggregates = aliased_columns(
        row_count=F.count("*"),
        observation_count=F.count_distinct("observation_id"),
        first_observed_at=F.min("observed_at"),
        last_observed_at=F.max("observed_at"),
    )
    return (
        read_all_tiers(warehouse)
        .groupBy("tier", "station_id", month_start)
        .agg(*aggregates)
    )


def _delete_archived_from_live(warehouse: Warehouse) -> None:
    """Delete exactly the rows of the latest archive load from the live table, unless that load is already applied."""
    live_table = warehouse.table(LIVE_OBSERVATIONS)
    archive_table = warehouse.table(ARCHIVED_OBSERVATIONS)
    latest_load = Load(
        _RETENTION_LOAD_NAME,
        archive_table.finished_loads().get(_RETENTION_LOAD_NAME, -1),
    )
    if not live_table.has_load(latest_load):
        archived_rows = archive_table.last_change()
        live_table.rewrite(
            live_table.partitions_of(archived_rows),
            lambda live_rows: live_rows.exceptAll(archived_rows),
            latest_load,
        )
