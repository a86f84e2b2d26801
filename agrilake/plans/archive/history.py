"""Daily weather history per city, where each payload overwrites the date range it covers."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agrilake.functions.numbers import or_zero
from agrilake.functions.structs import aliased_columns
from agrilake.functions.times import parse_date, year_before
from agrilake.operators.joins import lookup
from agrilake.operators.nesting import nest
from agrilake.operators.reuse import materialize, persisted, with_columns_once
from agrilake.plans.archive.payloads import DAILY, PAYLOAD_ORDER
from agrilake.plans.load_audit import AUDIT_COLUMNS, SYNC_INTERVAL_MIN, with_load_audit
from agrilake.sources import snapshots
from agrilake.sources.changes import ChangeTableSpec
from agrilake.sources.partitioning import by_month
from agrilake.sources.tables import TableSpec
from agrilake.sources.warehouse import Warehouse

HISTORY = ChangeTableSpec(
    "daily_weather_history",
    """payload_id bigint, list_index int, city string, obs_date date,
    temp_max_c double, temp_min_c double, precipitation_mm double, fetched_at timestamp""",
    ["city", "payload_id", "list_index"],
    partitioning=by_month("obs_date"),
)
SPANS = ChangeTableSpec(
    "daily_weather_spans",
    """span_city string, span_month date, span_first date, span_last date,
    span_payload struct<fetched_at: timestamp, payload_id: bigint>""",
    ["span_city", "span_month", "span_first", "span_last"],
    ["span_payload"],
    partitioning=by_month("span_month"),
)
TRAILING_MONTHS = TableSpec(
    "trailing_year_months",
    f"""city string, month_start date, avg_temp_max_c double, avg_temp_min_c double,
    total_precipitation_mm double, rows_loaded bigint, {AUDIT_COLUMNS}""",
    ["city", "month_start"],
    by_month("month_start"),
)
TRAILING_SNAPSHOTS = snapshots.snapshot_table_spec("trailing_year_snapshots")


def covered_spans(payloads: DataFrame) -> DataFrame:
    """Split payload date ranges at month boundaries and return each span with its latest payload.

    There are at most 496 distinct spans per city and month, regardless of the number of payloads.
    """
    payload_dates = payloads.select(
        "city", *PAYLOAD_ORDER, F.transform("daily.time", parse_date).alias("dates")
    )
    date_ranges = with_columns_once(
        payload_dates, first=F.array_min("dates"), last=F.array_max("dates")
    )
    months = F.sequence(
        F.trunc("first", "month"), F.trunc("last", "month"), F.expr("INTERVAL 1 MONTH")
    )
    return (
        date_ranges.withColumn("span_month", F.explode(months))
        .groupBy(
            F.col("city").alias("span_city"),
            "span_month",
            F.greatest("first", "span_month").alias("span_first"),
            F.least("last", F.last_day("span_month")).alias("span_last"),
        )
        .agg(F.max(F.struct(*PAYLOAD_ORDER)).alias("span_payload"))
    )


def _is_superseded() -> Column:
    """Match entries within a later payload's span. City and month keys turn the range join into an equi-join."""
    same_city_month = (F.col("city") == F.col("span_city")) & (
        F.trunc("obs_date", "month") == F.col("span_month")
    )
    in_span = F.col("obs_date").between(F.col("span_first"), F.col("span_last"))
    return (
        same_city_month & in_span & (F.col("span_payload") > F.struct(*PAYLOAD_ORDER))
    )


def apply_payloads(warehouse: Warehouse, payloads: DataFrame) -> None:
    """Merge payloads into the history table as if they were applied sequentially in fetch order.

    An entry is kept if and only if no later payload for its city covers its date, so no iteration is needed. Covered
    spans are also stored, which makes loads idempotent and order-independent.
    """
    history_table = warehouse.table(HISTORY)
    span_table = warehouse.table(SPANS)
    entries = DAILY.entries(payloads).withColumnRenamed("precip_mm", "precipitation_mm")
    with persisted(covered_spans(payloads)) as new_spans:
        span_table.upsert(new_spans)
        partitions = span_table.partitions_of(new_spans)
        cities = new_spans.select("span_city")
        spans = span_table.read(partitions, like=cities)
        existing = history_table.read(partitions, like=cities.toDF("city"))
        superseded = existing.join(spans, _is_superseded(), "left_semi")
        history_table.upsert(
            entries.join(spans, _is_superseded(), "left_anti"), deleted=superseded
        )


def trailing_year_months(history: DataFrame) -> DataFrame:
    """Compute monthly statistics for the year ending on each city's latest date, treating null measures as 0."""
    period_starts = history.groupBy("city").agg(
        year_before(F.max("obs_date")).alias("period_start")
    )
    with_period_start = lookup(history, materialize(period_starts, "periods"), ["city"])
    trailing_year_df = with_period_start.filter(
        F.col("obs_date") >= F.col("period_start")
    )
    return trailing_year_df.groupBy(
        "city", F.trunc("obs_date", "month").alias("month_start")
    ).agg(
        *aliased_columns(
            avg_temp_max_c=F.avg(or_zero("temp_max_c")),
            avg_temp_min_c=F.avg(or_zero("temp_min_c")),
            total_precipitation_mm=F.sum(or_zero("precipitation_mm")),
            rows_loaded=F.count("*"),
        )
    )


def sync_trailing_year(
    warehouse: Warehouse,
    payloads: DataFrame,
    as_of: datetime,
    sync_interval_min: int = SYNC_INTERVAL_MIN,
) -> dict:
    """Update the history, rebuild the monthly table, and publish snapshots with a TTL that covers one missed sync."""
    apply_payloads(warehouse, payloads)
    table = warehouse.table(TRAILING_MONTHS)
    monthly_df = trailing_year_months(warehouse.table(HISTORY).read())
    month_count = table.overwrite(
        with_load_audit(monthly_df, as_of, "overwrite", sync_interval_min)
    )

    snapshot_df = nest(
        table.read(), ["city"], monthly_df.drop("city").columns, "months"
    )
    key = F.concat(F.lit("weather:"), "city", F.lit(":trailing_year"))
    ttl_seconds = 2 * 60 * sync_interval_min
    warehouse.table(TRAILING_SNAPSHOTS).upsert(
        snapshots.build_versioned_entries(snapshot_df, key, as_of, ttl_seconds)
    )
    return warehouse.report("sync_trailing_year", months=month_count)
