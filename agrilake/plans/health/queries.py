"""Entry point for the table health check."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from agrilake.plans.health import checks

EXPECTED_TABLES = (
    "soil_readings",
    "farm_readings",
    "weather_observations",
    "weather_payloads",
    "monthly_agg",
)


def table_health_report(
    spark: SparkSession, data_dir: str, *, tables: Sequence[str] = EXPECTED_TABLES
) -> DataFrame:
    """Report whether the expected tables exist, are non-empty and are readable, without raising on failed checks."""
    return checks.build_health_report(spark, data_dir, tables)
