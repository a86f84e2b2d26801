"""Lenient migration that keeps orphan readings and fills missing sensor attributes with defaults."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agrilake.functions.numbers import format_fixed_point, zero_to_null
from agrilake.functions.structs import aliased_columns, build_struct
from agrilake.functions.text import canonical_text, first_non_empty
from agrilake.functions.times import iso_millis, parse_instant
from agrilake.operators.reuse import materialize
from agrilake.plans.migration.documents import SOURCE_TABLES
from agrilake.plans.migration.register import (
    MEASURES,
    SENSOR_COLUMNS,
    get_latest_sensors,
    join_sensors,
)
from agrilake.plans.migration.shards import hash_shard
from agrilake.sources.files import write_json
from agrilake.sources.warehouse import Warehouse

DOCUMENTS_FOLDER = "readings_with_orphans"
CHECKSUM_PLACES = 6


def _format_number(name: str) -> Column:
    return format_fixed_point(F.col(name), CHECKSUM_PLACES)


def _build_sensor_lookup(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Precompute sensor attributes once per sensor ID in the readings to avoid recomputing them for every reading."""
    latest_sensors = get_latest_sensors(sensors, *SENSOR_COLUMNS).withColumn(
        "matched", F.lit(True)
    )
    referenced_sensors = (
        readings.select("sensor_id")
        .dropna()
        .distinct()
        .join(latest_sensors, "sensor_id", "left")
    )
    with_defaults = referenced_sensors.select(
        "sensor_id",
        *aliased_columns(
            matched=F.col("matched").isNotNull(),
            farm_id=first_non_empty(F.col("farm_id"), default="FARM-UNKNOWN"),
            device_id=first_non_empty(
                F.col("device_id"),
                F.concat(F.lit("SNS-"), F.col("sensor_id").cast("string")),
            ),
            crop=first_non_empty(F.col("crop"), default="Unknown"),
            lat=zero_to_null(F.col("lat")),
            lon=zero_to_null(F.col("lon")),
        ),
    )
    checksum_fields = [
        F.col("crop"),
        F.col("device_id"),
        F.col("farm_id"),
        _format_number("lat"),
        _format_number("lon"),
    ]
    return with_defaults.withColumns(
        {
            "shard_id": hash_shard(F.col("device_id")),
            "sensor_text": canonical_text(*checksum_fields),
        }
    )


def merge_keeping_orphans(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Return one flat row per reading with a sensor ID. Zeros mean "not measured" in this export and become null.

    The checksum covers the reading and sensor values, ordered by column name.
    """
    sensor_lookup = materialize(_build_sensor_lookup(readings, sensors), "sensors")
    cleaned = join_sensors(readings, sensor_lookup).withColumns(
        {
            "ts_iso": iso_millis(parse_instant(F.col("ts_utc"))),
            **{name: zero_to_null(F.col(name)) for name in MEASURES},
        }
    )
    moisture, temperature, battery = map(_format_number, MEASURES)
    content = canonical_text(
        battery, F.col("sensor_text"), moisture, temperature, F.col("ts_iso")
    )
    checksum = F.sha2(content, 256).alias("checksum_sha256")
    return cleaned.select(
        "reading_id",
        "matched",
        *SENSOR_COLUMNS,
        "ts_iso",
        *MEASURES,
        "shard_id",
        checksum,
    )


def migrate(
    warehouse: Warehouse, readings: DataFrame, sensors: DataFrame, created_at: datetime
) -> DataFrame:
    """Write the merged readings as nested JSON documents with lookup metadata and return the flat rows."""
    merged = merge_keeping_orphans(readings, sensors)
    metadata = build_struct(
        "matched",
        "checksum_sha256",
        source_tables=SOURCE_TABLES,
        lookup_key="sensor_id",
        created_at=iso_millis(F.lit(created_at)),
    )
    nested_columns = aliased_columns(
        gps=build_struct("lat", "lon"),
        measures=build_struct(*MEASURES),
        metadata=metadata,
    )
    documents = merged.select(
        "reading_id",
        "farm_id",
        "device_id",
        "crop",
        "ts_iso",
        "shard_id",
        *nested_columns,
    )
    write_json(documents, warehouse.path(DOCUMENTS_FOLDER))
    return merged
