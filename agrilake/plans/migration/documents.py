"""Migrate relational rows to nested, checksummed documents. Readings with no matching sensor are dropped."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agrilake.functions.numbers import format_fixed_point
from agrilake.functions.structs import aliased_columns, build_struct
from agrilake.functions.text import canonical_text, coalesce_text, stable_id
from agrilake.functions.times import iso_millis
from agrilake.operators.observing import observe_count
from agrilake.operators.reuse import materialize
from agrilake.plans.migration import register, shards
from agrilake.plans.migration.quality import quality_flags
from agrilake.plans.migration.register import MEASURES, SENSOR_COLUMNS, UNKNOWN
from agrilake.sources import files, schemas
from agrilake.sources.warehouse import Warehouse

SHARDS_FOLDER = "migrated_readings/shards"
INDEX_FOLDER = "migrated_readings/index"
PREVIEW_DOCUMENTS = 3
SOURCE_TABLES = ["sensors", "soil_readings"]
UNITS = {"soil_moisture": "%", "temp_c": "C", "battery_v": "V"}


@dataclass(frozen=True)
class MigrationRun:
    """Run metadata recorded in every document. If omitted, `batch_id` is derived from the sync time."""

    sync_time: datetime
    batch_id: str | None = None
    author: str = "agrilake"
    source_db: str = "farm_telemetry"


def content_checksum() -> Column:
    """Return the MD5 of a reading's farm ID, device ID, timestamp and measures rounded to two decimal places."""
    measures = [format_fixed_point(F.col(name), 2) for name in MEASURES]
    return F.md5(
        canonical_text(F.col("farm_id"), F.col("device_id"), F.col("ts_utc"), *measures)
    )


def merge_readings(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Resolve aliases in both exports, join migratable readings to their sensors and add a `shard` column."""
    latest_sensors = register.get_latest_sensors(
        register.normalize_sensors(sensors), *SENSOR_COLUMNS, "model"
    )
    merged = register.join_sensors(
        register.filter_migratable_readings(readings).drop("used_alias"), latest_sensors
    )
    return merged.withColumn("shard", shards.shard_as_written())


def enriched_document_columns(
    run: MigrationRun, anomaly_flags: Sequence[Column | str] = ()
) -> list[Column | str]:
    """Return the document columns for a merged reading: a stable ID, the content, and checksum and lineage metadata.

    If `anomaly_flags` is empty, `anomaly_detected` defaults to false.
    """
    doc_id = stable_id("soil_readings", F.col("reading_id")).alias("doc_id")
    metadata = build_struct(
        doc_id,
        checksum_md5=content_checksum(),
        author=run.author,
        sync_time_utc=iso_millis(F.lit(run.sync_time)),
        source_db=run.source_db,
        source_tables=SOURCE_TABLES,
        ingest_batch_id=run.batch_id
        or f"batch_{int(run.sync_time.timestamp() * 1000)}",
        lineage=F.concat(coalesce_text("device_id", UNKNOWN), F.lit("/"), "ts_utc"),
        units=build_struct(**UNITS),
        quality_flags=build_struct(
            *quality_flags(),
            *(anomaly_flags or aliased_columns(anomaly_detected=False)),
        ),
        record_source="relational_export",
        transform_status="merged",
    )
    return [doc_id, *shards.plain_document(), metadata.alias("metadata")]


def migrate(
    warehouse: Warehouse, readings: DataFrame, sensors: DataFrame, run: MigrationRun
) -> DataFrame:
    """Write the documents and their shard index, overwriting any previous output, and return the documents.

    Also report the input and output row counts and a preview of the first few documents.
    """
    document_columns = enriched_document_columns(run)
    readings, get_reading_count = observe_count(readings)
    merged = materialize(
        merge_readings(readings, sensors).drop("sensor_id", "model"), "merged"
    )
    reading_count = get_reading_count()
    is_large = reading_count > shards.MAX_PLAIN_READINGS
    shards.write_shards(
        merged, document_columns, warehouse.path(SHARDS_FOLDER), compressed=is_large
    )
    shard_stats = merged.groupBy("shard").agg(
        *aliased_columns(doc_count=F.count("*"), first_reading_id=F.min("reading_id"))
    )
    index = shards.write_index(shard_stats, warehouse.path(INDEX_FOLDER))

    shard_count, document_count = index.agg(F.count("*"), F.sum("doc_count")).first()
    preview = _get_preview_readings(merged, index).select(*document_columns).collect()
    warehouse.report(
        "migrate",
        sensors=sensors.count(),
        readings=reading_count,
        documents=document_count or 0,
        shards=shard_count,
        preview=[row.asDict(recursive=True) for row in preview],
    )
    return merged.select(*document_columns)


def _get_preview_readings(merged: DataFrame, index: DataFrame) -> DataFrame:
    """Return the first few readings by ID. An upper bound from the shard index lets the scan skip most files."""
    first_id_rows = (
        index.select("first_reading_id")
        .orderBy("first_reading_id")
        .take(PREVIEW_DOCUMENTS)
    )
    if len(first_id_rows) == PREVIEW_DOCUMENTS:
        merged = merged.filter(
            F.col("reading_id") <= first_id_rows[-1].first_reading_id
        )
    return merged.orderBy("reading_id").limit(PREVIEW_DOCUMENTS)


def migrate_files(
    warehouse: Warehouse, readings_path: str, sensors_path: str, run: MigrationRun
) -> DataFrame:
    """Load the reading and sensor exports from JSON array files and run `migrate`."""
    readings = files.read_json(
        warehouse.spark, readings_path, schemas.SOIL_READINGS, whole_files=True
    )
    sensors = files.read_json(
        warehouse.spark, sensors_path, schemas.SENSORS, whole_files=True
    )
    # Materialize the sensors: JSON inflates their size estimate, which would force a shuffle join even for a small table.
    return migrate(warehouse, readings, materialize(sensors, "sensors"), run)
