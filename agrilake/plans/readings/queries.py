"""Job entry points for posted and stored farm readings."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrilake.functions.structs import aliased_columns
from agrilake.operators.validation import CollectionSchema
from agrilake.plans import DEFAULT_AS_OF
from agrilake.plans.readings import posts
from agrilake.plans.readings.search import Search, run_searches
from agrilake.sources.files import read_csv, read_table, write_csv
from agrilake.sources.warehouse import Warehouse

DEFAULT_SEARCHES = (
    Search(1, "ingest", 10, device_id="DV-0000002", since="2026-06-01T00:00:00Z"),
    Search(2, "ingest", 10, farm_id="FM-00001", device_id="DV-0000001"),
    Search(3, "measurement", 500, since="2026-06-30T14:40:00Z", strictly_after=True),
    Search(4, "measurement", 25, farm_id="FM-00001"),
)


def ingest_posted_readings(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Normalize and store valid posts, quarantine invalid ones, and return every post's outcome."""
    warehouse = Warehouse(spark, root)
    posts.ingest(warehouse, read_table(spark, data_dir, "reading_posts"))
    outcome_columns = aliased_columns(
        accepted=True, errors=F.array().cast("array<string>")
    )
    accepted = warehouse.table(posts.ACCEPTED).read()
    accepted = accepted.select(
        "post_id",
        *outcome_columns,
        "device_id",
        "farm_id",
        "sensor.*",
        "gps.*",
        "measured_at"
    )
    rejected = (
        warehouse.table(posts.QUARANTINE)
        .read()
        .select("post_id", *aliased_columns(accepted=False), "errors")
    )
    return accepted.unionByName(rejected, allowMissingColumns=True)


def posted_measure_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each farm's measures directly from raw posts, where numbers may be encoded as strings."""
    return posts.compute_measure_stats(read_table(spark, data_dir, "reading_posts"))
