"""Approximate distinct counts and percentiles using mergeable sketches of bounded size per group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrilake.functions.text import first_non_empty
from agrilake.functions.times import explode_periods, utc_date
from agrilake.plans.migration.register import get_latest_sensors, join_sensors

# 2^14 entries give a standard error of 0.8 percent, and exact counts below that cardinality.
SKETCH_SIZE_LOG2 = 14
# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000
PERCENTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def active_devices(readings: DataFrame) -> DataFrame:
    """Count readings and estimate distinct devices and farms per ingestion day, week and month.

    Weekly and monthly rollups merge the daily sketches, so the readings are scanned once. A merged theta sketch
    retains the smallest hashes of its values, which makes the estimate independent of row order and duplicates.
    """
    id_columns = {
        "active_devices": F.col("device_id"),
        "active_farms": F.col("farm_id"),
    }
    daily_sketches = readings.groupBy(utc_date(F.col("ingested_at")).alias("day")).agg(
        F.count("*").alias("reading_count"),
        *[
            F.theta_sketch_agg(first_non_empty(ids), SKETCH_SIZE_LOG2).alias(name)
            for name, ids in id_columns.items()
        ],
    )
    return (
        daily_sketches.select("*", explode_periods(F.col("day")))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("reading_count").alias("reading_count"),
            *[
                F.theta_sketch_estimate(
                    F.theta_union_agg(name, SKETCH_SIZE_LOG2)
                ).alias(name)
                for name in id_columns
            ],
        )
    )


def estimate_moisture_percentiles(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Return the count and approximate p10, p50 and p90 of each farm's soil moisture readings."""
    farm_readings = join_sensors(
        readings.dropna(subset="soil_moisture"),
        get_latest_sensors(sensors, "farm_id").dropna(),
    )
    estimates = F.percentile_approx(
        "soil_moisture", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return farm_readings.groupBy("farm_id").agg(
        F.count("*").alias("reading_count"),
        *[estimates[index].alias(name) for index, name in enumerate(PERCENTILES)],
    )
