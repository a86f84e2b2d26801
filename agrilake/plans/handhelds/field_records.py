"""Validation rules and alerts for records entered by farmers in the field."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agrilake.functions import arrays
from agrilake.functions.structs import aliased_columns
from agrilake.operators.reuse import with_columns_once
from agrilake.operators.validation import LATITUDE_RANGE, LONGITUDE_RANGE

SAMPLES_PER_RECORD = 5
PHOTO_EXTENSIONS = ("jpg", "jpeg", "png", "webp")
DRY_SOIL_PERCENT = 12.0


def record_rules() -> dict[str, Column]:
    """Return the validation rules that a complete field record must satisfy."""
    samples = F.col("sensor_readings")
    extension = F.substring_index("crop_photo", ".", -1)
    return {
        "sensor_readings": (F.size(samples) == SAMPLES_PER_RECORD)
        & F.forall(samples, F.isnotnull),
        "crop_photo": F.col("crop_photo").contains(".")
        & extension.rlike(rf"(?i)\A(?:{'|'.join(PHOTO_EXTENSIONS)})\z"),
        "farmer_note": F.col("farmer_note").rlike(r"[^ \t\r\n]"),
        "gps": F.col("gps.lat").between(*LATITUDE_RANGE)
        & F.col("gps.lng").between(*LONGITUDE_RANGE),
        "taken_at": F.col("taken_at").isNotNull(),
    }


def build_dry_soil_alerts(
    records: DataFrame, threshold: float = DRY_SOIL_PERCENT
) -> DataFrame:
    """Return one flat alert row per record whose exact sample mean is below `threshold`.

    Samples that overflow the decimal type are averaged as doubles. `avg_moisture` is null if the mean does not
    fit in decimal(5,2).
    """
    samples = F.col("sensor_readings")
    exact_mean = F.col("mean")
    approx_mean = arrays.approx_mean(samples)
    with_mean = with_columns_once(records, mean=arrays.exact_mean(samples))
    dry_records = with_mean.filter(
        F.coalesce(
            exact_mean < F.lit(threshold).cast("decimal(18,6)"), approx_mean < threshold
        )
    )
    avg_moisture = F.coalesce(
        exact_mean.try_cast("decimal(5,2)"), approx_mean.try_cast("decimal(5,2)")
    )
    return dry_records.select(
        "record_id",
        "field_id",
        "crop",
        *aliased_columns(avg_moisture=avg_moisture, alert_flag=True),
    )
