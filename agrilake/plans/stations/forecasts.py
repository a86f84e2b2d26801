"""Evaluation of the station service's temperature forecasts against observed temperatures."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agrilake.functions.structs import aliased_columns, build_struct
from agrilake.functions.times import MICROS_PER_SECOND, SECONDS_PER_HOUR, parse_instant
from agrilake.functions.weather import repair_temperature, to_celsius
from agrilake.operators.joins import lookup
from agrilake.operators.reuse import with_columns_once
from agrilake.plans.stations.fetches import concat_report_values

_PERIOD_MICROS = 12 * SECONDS_PER_HOUR * MICROS_PER_SECOND


def compute_forecast_errors(fetches: DataFrame) -> DataFrame:
    """Compute forecast count, scored count, bias and mean absolute error per city and forecast horizon."""
    periods = fetches.select("city", F.posexplode("forecast").alias("place", "period"))
    forecasts = _with_epoch_micros(periods, "period.start_time").select(
        "city",
        "micros",
        *aliased_columns(
            period_no=F.col("place") + 1,
            expected_c=to_celsius(F.col("period.temperature")),
        )
    )
    forecasts = forecasts.dropna(subset="expected_c")

    reports = fetches.select(
        "city", F.explode(concat_report_values("properties")).alias("report")
    )
    grouped_reports = _with_epoch_micros(reports, "report.timestamp").groupBy(
        "city", "micros"
    )
    observations = grouped_reports.agg(
        F.avg(repair_temperature(F.col("report.temperature.value"))).alias("observed_c")
    )

    period_means = _average_observations_by_period(
        observations, forecasts.select("city", "micros").distinct()
    )
    error = F.col("expected_c") - F.col("observed_c")
    error_metrics = aliased_columns(
        forecast_count=F.count("*"),
        scored_count=F.count(error),
        bias_c=F.avg(error),
        mae_c=F.avg(F.abs(error)),
    )
    return (
        lookup(forecasts, period_means, ["city", "micros"], "left")
        .groupBy("city", "period_no")
        .agg(*error_metrics)
    )


def _with_epoch_micros(df: DataFrame, timestamp_col: str) -> DataFrame:
    return with_columns_once(
        df, micros=F.unix_micros(parse_instant(F.col(timestamp_col)))
    ).dropna(subset="micros")


def _average_observations_by_period(
    observations: DataFrame, period_starts: DataFrame
) -> DataFrame:
    """Compute the mean observed temperature for each city and forecast period.

    Time is split into buckets one period long, so each period spans the tail of one bucket and the head of the next.
    Both parts come from running sums within their bucket, which avoids a range join between periods and observations.
    """
    micros = F.col("micros")
    bucket_start = micros - F.pmod(micros, _PERIOD_MICROS)

    def explode_tail_and_head(head_bucket_start: Column, head_end: Column) -> Column:
        tail = build_struct(slot=bucket_start, is_head=False, reach=-micros)
        head = build_struct(slot=head_bucket_start, is_head=True, reach=head_end)
        return F.inline(F.array(tail, head))

    observation_rows = observations.select(
        "city", "observed_c", explode_tail_and_head(bucket_start, micros)
    )
    boundary_rows = period_starts.select(
        "city",
        "micros",
        explode_tail_and_head(
            bucket_start + _PERIOD_MICROS, micros + _PERIOD_MICROS - 1
        ),
    )
    running_window = Window.partitionBy("city", "slot", "is_head").orderBy("reach")
    running_totals = observation_rows.unionByName(
        boundary_rows, allowMissingColumns=True
    ).select(
        "city",
        "micros",
        *aliased_columns(
            total=F.sum("observed_c").over(running_window),
            instants=F.count("observed_c").over(running_window),
        )
    )
    mean = F.try_divide(F.sum("total"), F.sum("instants"))
    return (
        running_totals.dropna(subset="micros")
        .groupBy("city", "micros")
        .agg(mean.alias("observed_c"))
    )
