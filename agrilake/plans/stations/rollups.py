"""Hourly, daily and monthly weather rollups per station or city.

Stations report trailing one-hour rainfall several times an hour, so summing the reports would double-count it.
Rollups therefore aggregate by hour first, taking the maximum reported rainfall. Daily and monthly averages are
unweighted means of the next finer grain, so hours or days with more reports carry no extra weight.

Every level is a plain aggregation with partial aggregation before the shuffle. `place` is the name of the location
column to group by, normally `station_id`.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agrilake.functions.structs import aliased_columns
from agrilake.functions.times import utc_date, utc_hour
from agrilake.operators.reuse import persisted
from agrilake.plans.load_audit import AUDIT_COLUMNS, with_load_audit
from agrilake.sources import changes
from agrilake.sources.partitioning import by_month
from agrilake.sources.tables import Table, TableSpec

# Aggregate functions for merging hourly totals across loads.
HOURLY_AGGREGATES = changes.totals(
    observation_count=F.sum,
    temperature_sum=F.sum,
    humidity_count=F.sum,
    humidity_sum=F.sum,
    total_rainfall_mm=F.max,
    max_temperature_c=F.max,
    min_temperature_c=F.min,
    last_ingest_time=F.max,
)

_PERIOD_COLUMNS = f"""
    avg_temperature_c double, total_rainfall_mm double, avg_humidity_percent double,
    max_temperature_c double, min_temperature_c double, observation_count bigint, last_ingest_time timestamp,
    rows_loaded bigint, {AUDIT_COLUMNS}
"""


def period_table_spec(name: str, place: str, period: str) -> TableSpec:
    """Build the table spec for a daily or monthly weather rollup."""
    return TableSpec(
        name,
        f"{place} string, {period} date, {_PERIOD_COLUMNS}",
        [place, period],
        by_month(period),
    )


STATION_DAILY = period_table_spec("station_daily_weather", "station_id", "obs_date")
STATION_MONTHLY = period_table_spec(
    "station_monthly_weather", "station_id", "month_start"
)


def aggregate_hourly_totals(
    observations: DataFrame, place: str = "station_id"
) -> DataFrame:
    """Compute sums, counts and min/max values per location and UTC hour.

    Reports with a null temperature are excluded entirely, including their rainfall.
    """
    valid_observations = observations.filter(F.col("temperature_c").isNotNull())
    return valid_observations.groupBy(
        place, utc_hour(F.col("observed_at")).alias("hour_start")
    ).agg(
        *aliased_columns(
            observation_count=F.count("*"),
            temperature_sum=F.sum("temperature_c"),
            humidity_count=F.count("humidity_percent"),
            humidity_sum=F.sum("humidity_percent"),
            total_rainfall_mm=F.max("rainfall_mm"),
            max_temperature_c=F.max("temperature_c"),
            min_temperature_c=F.min("temperature_c"),
            last_ingest_time=F.max("ingest_time_utc"),
        )
    )


def with_hourly_means(totals: DataFrame) -> DataFrame:
    """Add the UTC date, mean temperature and mean humidity to the hourly totals."""
    return totals.select(
        "*",
        *aliased_columns(
            obs_date=utc_date(F.col("hour_start")),
            avg_temperature_c=F.try_divide("temperature_sum", "observation_count"),
            avg_humidity_percent=F.try_divide("humidity_sum", "humidity_count"),
        ),
    )


def _roll_up(df: DataFrame, place: str, period: Column | str) -> DataFrame:
    return df.groupBy(place, period).agg(
        *aliased_columns(
            avg_temperature_c=F.avg("avg_temperature_c"),
            total_rainfall_mm=F.sum("total_rainfall_mm"),
            avg_humidity_percent=F.avg("avg_humidity_percent"),
            max_temperature_c=F.max("max_temperature_c"),
            min_temperature_c=F.min("min_temperature_c"),
            observation_count=F.sum("observation_count"),
            last_ingest_time=F.max("last_ingest_time"),
        )
    )


def roll_up_hourly_to_daily(totals: DataFrame, place: str = "station_id") -> DataFrame:
    """Roll up the output of `aggregate_hourly_totals` to one row per location and UTC day (`obs_date`)."""
    return _roll_up(with_hourly_means(totals), place, "obs_date")


def roll_up_daily_to_monthly(days: DataFrame, place: str = "station_id") -> DataFrame:
    """Roll up daily rows to one row per location and month (`month_start`)."""
    return _roll_up(days, place, F.trunc("obs_date", "month").alias("month_start"))


def aggregate_daily_weather(
    observations: DataFrame, place: str = "station_id"
) -> DataFrame:
    """Aggregate observations to one row per location and UTC day."""
    return roll_up_hourly_to_daily(aggregate_hourly_totals(observations, place), place)


def aggregate_monthly_weather(
    observations: DataFrame, place: str = "station_id"
) -> DataFrame:
    """Aggregate observations to one row per location and month."""
    return roll_up_daily_to_monthly(aggregate_daily_weather(observations, place), place)


def store_periods(
    table: Table | changes.ChangeTable, periods: DataFrame, as_of: datetime
) -> int:
    """Upsert daily or monthly rollups into the table and return the number of rows loaded."""
    with persisted(periods):
        return table.upsert(
            with_load_audit(periods, as_of).withColumn(
                "rows_loaded", F.lit(periods.count())
            )
        )
