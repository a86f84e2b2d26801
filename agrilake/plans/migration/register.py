"""Normalize the sensor and reading exports and join readings to the sensor register."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agrilake.functions.text import is_non_empty
from agrilake.operators.documents import fill_from_aliases
from agrilake.operators.joins import lookup
from agrilake.operators.ranking import latest_per_key

# Fallback keys in `extra` used to fill null columns, in priority order.
SENSOR_ALIASES = {
    "sensor_id": ("sensorId", "id"),
    "device_id": ("deviceId",),
    "farm_id": ("farmId",),
    "lat": ("latitude",),
    "lon": ("longitude",),
}
READING_ALIASES = {
    "sensor_id": ("sensorId",),
    "ts_utc": ("ts", "timestamp"),
    "soil_moisture": ("value",),
    "temp_c": ("temperature_c", "temperature"),
    "battery_v": ("batt_v",),
}

MEASURES = ("soil_moisture", "temp_c", "battery_v")
SENSOR_COLUMNS = ("farm_id", "device_id", "crop", "lat", "lon")
UNKNOWN = "UNKNOWN"


def _normalize(df: DataFrame, aliases: dict) -> DataFrame:
    return fill_from_aliases(
        df, {name: keys for name, keys in aliases.items() if name in df.columns}
    )


def normalize_sensors(sensors: DataFrame) -> DataFrame:
    """Fill nulls in sensor columns from their aliases, skipping columns absent from the input."""
    return _normalize(sensors, SENSOR_ALIASES)


def normalize_readings(readings: DataFrame) -> DataFrame:
    """Fill nulls in reading columns from their aliases, skipping columns absent from the input."""
    return _normalize(readings, READING_ALIASES)


def is_migratable() -> Column:
    """Return a null-safe predicate that matches readings with a sensor ID and a non-empty timestamp string."""
    return F.col("sensor_id").isNotNull() & is_non_empty(F.col("ts_utc"))


def filter_migratable_readings(readings: DataFrame) -> DataFrame:
    """Resolve aliases and return the readings that can be migrated."""
    return normalize_readings(readings).filter(is_migratable())


def filter_unmigratable_readings(readings: DataFrame) -> DataFrame:
    """Return the IDs and keys of readings that cannot be migrated. Aliases are resolved only for rows missing a key."""
    candidates = readings.filter(~is_migratable()).select(
        "reading_id", "sensor_id", "ts_utc", "extra"
    )
    return normalize_readings(candidates).filter(~is_migratable())


def raw_date_text() -> Column:
    """Extract the date prefix from a reading's timestamp string, without validation or UTC conversion."""
    return F.substring("ts_utc", 1, 10)


def get_latest_sensors(sensors: DataFrame, *columns: str) -> DataFrame:
    """Return the latest record (highest `row_no`) for each sensor ID, with the given columns."""
    valid_sensors = sensors.filter(F.col("sensor_id").isNotNull()).select(
        "sensor_id", "row_no", *columns
    )
    return latest_per_key(valid_sensors, ["sensor_id"], ["row_no"]).drop("row_no")


def join_sensors(readings: DataFrame, sensor_lookup: DataFrame) -> DataFrame:
    """Join readings to a sensor lookup, such as the output of `get_latest_sensors`, dropping unmatched readings."""
    return lookup(
        readings.filter(F.col("sensor_id").isNotNull()), sensor_lookup, ["sensor_id"]
    )


def filter_readings_by_crop(
    readings: DataFrame, sensors: DataFrame, crop: str
) -> DataFrame:
    """Return readings from sensors currently assigned to `crop`, using a case-insensitive literal match."""
    latest_sensors = get_latest_sensors(sensors, "device_id", "farm_id", "crop")
    return join_sensors(
        readings, latest_sensors.filter(F.lower("crop") == F.lower(F.lit(crop)))
    )
