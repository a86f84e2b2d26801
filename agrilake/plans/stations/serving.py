"""Serving layer for the weather dashboard: snapshots of each location's latest months and days, and the chart feed.

Rows are limited to the latest periods before `collect_list` and window aggregations, so list and window sizes are bounded.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agrilake.functions.numbers import cap, or_zero
from agrilake.functions.structs import aliased_columns, build_struct
from agrilake.functions.times import month_label
from agrilake.functions.weather import (
    MAX_HUMIDITY_PERCENT,
    sky_description,
    to_fahrenheit,
)
from agrilake.operators.ranking import top_per_key
from agrilake.sources import snapshots

SNAPSHOT_MONTHS = 12
SNAPSHOT_DAYS = 30
DASHBOARD_DAYS = 90
KEY_PREFIX = "weather:"
MONTHLY_SUFFIX = ":monthly_averages"
DAILY_SUFFIX = ":daily_averages"
STATION_SNAPSHOTS = snapshots.snapshot_table_spec("station_weather_snapshots")

_METRIC_COLUMNS = ("avg_temperature_c", "total_rainfall_mm", "avg_humidity_percent")
_METRIC_FIELDS_DDL = ", ".join(f"{name}: double" for name in _METRIC_COLUMNS)
_MONTHLY_BODY_SCHEMA = f"""
    overall_averages struct<{_METRIC_FIELDS_DDL}, period_months: int>,
    monthly_data array<struct<month_start: date, {_METRIC_FIELDS_DDL}, observation_count: bigint>>
"""
_DAILY_BODY_SCHEMA = f"daily_data array<struct<obs_date: date, {_METRIC_FIELDS_DDL}>>"


def get_latest_periods(
    periods: DataFrame, place: str, period: str, num_periods: int
) -> DataFrame:
    """Return the latest `num_periods` available periods per location; they need not be consecutive."""
    return top_per_key(periods, [place], [F.desc(period)], num_periods, "_age").drop(
        "_age"
    )


def with_capped_humidity(periods: DataFrame) -> DataFrame:
    """Cap mean humidity at 100 percent, since faulty stations report higher values."""
    return periods.withColumn(
        "avg_humidity_percent", cap(F.col("avg_humidity_percent"), MAX_HUMIDITY_PERCENT)
    )


def _cache_key(place: str, suffix: str) -> Column:
    return F.concat(F.lit(KEY_PREFIX), place, F.lit(suffix))


def _collect_latest_first(*fields: str) -> Column:
    return F.sort_array(F.collect_list(F.struct(*fields)), asc=False)


def monthly_cache_key(place: str) -> Column:
    """Build the cache key for a location's monthly snapshot."""
    return _cache_key(place, MONTHLY_SUFFIX)


def build_monthly_content(
    months: DataFrame, place: str, num_months: int = SNAPSHOT_MONTHS
) -> DataFrame:
    """Build one row per location with its latest months and their `overall_averages`, which treat null metrics as 0."""
    overall_averages = build_struct(
        avg_temperature_c=F.avg(or_zero("avg_temperature_c")),
        total_rainfall_mm=F.sum(or_zero("total_rainfall_mm")),
        avg_humidity_percent=F.avg(or_zero("avg_humidity_percent")),
        period_months=F.count("*"),
    )
    return (
        with_capped_humidity(
            get_latest_periods(months, place, "month_start", num_months)
        )
        .groupBy(place)
        .agg(
            *aliased_columns(
                overall_averages=overall_averages,
                monthly_data=_collect_latest_first(
                    "month_start", *_METRIC_COLUMNS, "observation_count"
                ),
            )
        )
    )


def build_overviews(content: DataFrame, place: str) -> DataFrame:
    """Flatten the output of `build_monthly_content` into overall metrics, latest month and total observation count."""
    observation_count = F.aggregate(
        "monthly_data.observation_count",
        F.lit(0).cast("bigint"),
        lambda acc, count: acc + count,
    )
    return content.select(
        place,
        "overall_averages.period_months",
        F.array_max("monthly_data.month_start").alias("latest_month"),
        *[f"overall_averages.{name}" for name in _METRIC_COLUMNS],
        observation_count.alias("observation_count"),
    )


def build_monthly_snapshots(
    months: DataFrame, place: str, as_of: datetime, num_months: int = SNAPSHOT_MONTHS
) -> DataFrame:
    """Build one snapshot entry per location from the output of `build_monthly_content`."""
    return snapshots.build_versioned_entries(
        build_monthly_content(months, place, num_months),
        monthly_cache_key(place),
        as_of,
    )


def build_daily_snapshots(
    days: DataFrame, place: str, as_of: datetime, num_days: int = SNAPSHOT_DAYS
) -> DataFrame:
    """Build one snapshot entry per location with its latest days."""
    recent_days = get_latest_periods(days, place, "obs_date", num_days)
    content = recent_days.groupBy(place).agg(
        _collect_latest_first("obs_date", *_METRIC_COLUMNS).alias("daily_data")
    )
    return snapshots.build_versioned_entries(
        content, _cache_key(place, DAILY_SUFFIX), as_of
    )


def build_all_snapshots(
    days: DataFrame, months: DataFrame, place: str, as_of: datetime
) -> DataFrame:
    """Build the monthly and daily snapshot entries for every location."""
    return build_monthly_snapshots(months, place, as_of).unionByName(
        build_daily_snapshots(days, place, as_of)
    )


def _read(
    entries: DataFrame, place: str, suffix: str, body_schema: str, as_of: datetime
) -> DataFrame:
    matching_entries = entries.filter(F.col("cache_key").endswith(suffix))
    return snapshots.scan(
        matching_entries,
        KEY_PREFIX,
        f"{snapshots.HEADER_FIELDS}, {place} string, {body_schema}",
        as_of,
    )


def read_monthly_snapshots(
    entries: DataFrame, place: str, as_of: datetime
) -> DataFrame:
    """Parse each unexpired monthly snapshot in `entries` into a typed row."""
    return _read(entries, place, MONTHLY_SUFFIX, _MONTHLY_BODY_SCHEMA, as_of)


def read_daily_snapshots(entries: DataFrame, place: str, as_of: datetime) -> DataFrame:
    """Parse each unexpired daily snapshot in `entries` into a typed row."""
    return _read(entries, place, DAILY_SUFFIX, _DAILY_BODY_SCHEMA, as_of)


def build_dashboard_feed(
    months: DataFrame, place: str = "station_id", num_months: int = SNAPSHOT_MONTHS
) -> DataFrame:
    """Return each location's latest months with a label, rainfall relative to the wettest of them, and a description."""
    place_window = Window.partitionBy(place)
    rainfall = or_zero("total_rainfall_mm")
    feed = get_latest_periods(months, place, "month_start", num_months).select(
        place,
        "month_start",
        *aliased_columns(
            month_label=month_label(F.col("month_start")),
            rainfall_mm=rainfall,
            rain_intensity=rainfall
            / F.greatest(F.max(rainfall).over(place_window), F.lit(1.0)),
            overall_temperature_f=to_fahrenheit(
                F.avg("avg_temperature_c").over(place_window)
            ),
        ),
    )
    return feed.withColumn(
        "description", sky_description(F.col("overall_temperature_f"))
    )
