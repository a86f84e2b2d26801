"""Data quality audits for station observations: delivery metrics and monthly coverage."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrilake.functions.text import row_hash
from agrilake.functions.times import utc_date, utc_hour

MEASURES = (
    "temperature_c",
    "rainfall_mm",
    "humidity_percent",
    "wind_speed_ms",
    "pressure_pa",
)


def deliveries(observations: DataFrame, late_threshold: timedelta) -> DataFrame:
    """Count each station's observations that were redelivered, corrected, or late on first delivery.

    The maximum delay across all deliveries gives the lookback window that an incremental load needs.
    """
    measures_hash = row_hash(*MEASURES)
    delay = F.unix_seconds("ingest_time_utc") - F.unix_seconds("observed_at")
    per_observation = observations.groupBy("station_id", "observation_id").agg(
        F.count("*").alias("deliveries"),
        (F.min(measures_hash) != F.max(measures_hash)).alias("is_corrected"),
        F.min(delay).alias("first_delay"),
        F.max(delay).alias("last_delay"),
    )
    return per_observation.groupBy("station_id").agg(
        F.sum("deliveries").alias("delivery_count"),
        F.count("*").alias("observation_count"),
        F.count_if(F.col("deliveries") > 1).alias("redelivered_count"),
        F.count_if("is_corrected").alias("corrected_count"),
        F.count_if(F.col("first_delay") > late_threshold.total_seconds()).alias(
            "late_count"
        ),
        F.max("last_delay").alias("max_delay_seconds"),
    )


def compute_monthly_coverage(observations: DataFrame) -> DataFrame:
    """Compute the fraction of hours in the rollups and the effect of hourly aggregation, per station and UTC month.

    `counted_rainfall_mm` is the rainfall in the monthly table. `measured_rainfall_mm` also includes reports that the
    rollups skip because temperature is null, and `reported_rainfall_mm` sums all reports, including overlapping ones.
    `weighted_temperature_c` weights every report equally, whereas the monthly table weights every day equally.
    """
    has_temperature = F.col("temperature_c").isNotNull()
    hourly = observations.groupBy(
        "station_id", utc_hour(F.col("observed_at")).alias("hour_start")
    ).agg(
        F.count("temperature_c").alias("reports"),
        F.sum("temperature_c").alias("temperature_sum"),
        F.max(F.when(has_temperature, F.col("rainfall_mm"))).alias(
            "counted_rainfall_mm"
        ),
        F.max("rainfall_mm").alias("measured_rainfall_mm"),
        F.sum("rainfall_mm").alias("reported_rainfall_mm"),
    )
    covered_hours = F.count_if(F.col("reports") > 0)
    hourly_with_month = hourly.withColumn(
        "month_start", F.trunc(utc_date(F.col("hour_start")), "month")
    )
    return hourly_with_month.groupBy("station_id", "month_start").agg(
        covered_hours.alias("covered_hours"),
        (covered_hours / (F.dayofmonth(F.last_day("month_start")) * 24)).alias(
            "coverage"
        ),
        *[
            F.sum(f"{kind}_rainfall_mm").alias(f"{kind}_rainfall_mm")
            for kind in ("counted", "measured", "reported")
        ],
        F.try_divide(F.sum("temperature_sum"), F.sum("reports")).alias(
            "weighted_temperature_c"
        ),
    )
