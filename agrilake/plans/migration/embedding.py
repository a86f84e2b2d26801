"""Build denormalized documents that embed related rows as arrays."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrilake.functions import arrays
from agrilake.functions.numbers import or_zero
from agrilake.functions.structs import build_struct
from agrilake.functions.text import coalesce_text, stable_id
from agrilake.functions.times import iso_millis
from agrilake.operators.nesting import embed, with_page
from agrilake.plans.migration.register import (
    MEASURES,
    UNKNOWN,
    get_latest_sensors,
    raw_date_text,
)
from agrilake.sources.files import JSON_OPTIONS


def customer_documents(
    customers: DataFrame,
    nations: DataFrame,
    orders: DataFrame,
    sync_time: datetime,
    page_size: int | None = None,
) -> DataFrame:
    """Build one document per customer, with the nation, orders and order total in `raw` and lineage in `meta`.

    If `page_size` is set, orders are paginated across documents, each with its own `page` number and total.
    """
    order_fields, page_columns = ["o_orderkey", "o_orderstatus", "o_totalprice"], []
    if page_size is not None:
        orders, page_columns = with_page(
            orders, ["o_custkey"], order_fields, page_size
        ), ["page"]
    base_customers = customers.select("c_custkey", "c_name", "c_nationkey")
    with_profile = embed(
        base_customers,
        "c_nationkey",
        nations,
        "n_nationkey",
        ["n_nationkey", "n_name"],
        "profile",
    )
    with_orders = embed(
        with_profile,
        "c_custkey",
        orders,
        "o_custkey",
        order_fields,
        "children",
        page_columns,
    ).fillna(1, page_columns)
    order_total = or_zero(arrays.array_sum(F.array_compact("children.o_totalprice")))
    meta = build_struct(
        doc_id=stable_id(
            "customer", *[F.col("raw")[name] for name in ("c_custkey", *page_columns)]
        ),
        sync_time=iso_millis(F.lit(sync_time)),
        checksum=F.length(F.to_json("raw", JSON_OPTIONS)),
        source_tables=["customer", "nation", "orders"],
        source_db_type="SQL",
    )
    raw = build_struct(
        "c_custkey",
        *page_columns,
        "c_name",
        "profile",
        "children",
        child_total=order_total
    )
    return with_orders.select(raw.alias("raw")).withColumn("meta", meta)


def build_sensor_day_documents(
    readings: DataFrame, sensors: DataFrame, page_size: int | None = None
) -> DataFrame:
    """Embed readings in one document per registered sensor and day. Sensors with no readings get one empty document.

    If `page_size` is set, each day's readings are paginated across documents, identified by `page`. Use it when
    data skew could make a single sensor-day exceed task memory or the document store's size limit.
    """
    group_columns = ["day_bucket"]
    reading_fields = ["reading_id", "ts_utc", *MEASURES]
    dated_readings = readings.withColumn(
        "day_bucket", coalesce_text(raw_date_text(), UNKNOWN)
    )
    if page_size is not None:
        dated_readings = with_page(
            dated_readings, ["sensor_id", *group_columns], reading_fields, page_size
        )
        group_columns = [*group_columns, "page"]
    latest_sensors = get_latest_sensors(sensors, "device_id", "farm_id")
    sensor_days = embed(
        latest_sensors,
        "sensor_id",
        dated_readings,
        "sensor_id",
        reading_fields,
        "readings",
        group_columns,
    )
    reading_count = F.size("readings").cast("bigint").alias("reading_count")
    documents = sensor_days.fillna(UNKNOWN, group_columns).fillna(1, group_columns)
    return documents.select(
        "sensor_id", *group_columns, "device_id", "farm_id", reading_count, "readings"
    )
