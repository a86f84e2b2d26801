"""Streaming jobs for reading ingestion, farm statistics and write-behind sensor updates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from agrilake.plans.cache import store
from agrilake.plans.readings import collection, posts
from agrilake.sources.changes import ChangeTableSpec
from agrilake.sources.warehouse import Warehouse
from agrilake.streaming.batches import start_foreach_batch

FLUSH_INTERVAL = "3 seconds"

FARM_STATS = ChangeTableSpec(
    "running_farm_stats",
    """farm_id string, reading_count bigint,
    avg_temp_c double, avg_moisture double, avg_humidity double, last_reading_at timestamp""",
    ["farm_id"],
)


def start_ingest(
    arriving_posts: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Accept or quarantine each post exactly once, even with duplicate or late deliveries."""
    return start_foreach_batch(
        arriving_posts,
        warehouse,
        "ingest",
        lambda batch, _: posts.ingest(warehouse, batch),
        interval,
    )


def start_write_behind(
    writes: DataFrame, warehouse: Warehouse, interval: str | None = FLUSH_INTERVAL
) -> StreamingQuery:
    """Flush queued sensor writes to the store with one bulk upsert per interval."""
    table = warehouse.table(store.WRITE_BEHIND_STORE)
    return start_foreach_batch(
        writes,
        warehouse,
        "write_behind",
        lambda batch, _: store.flush(warehouse, batch),
        interval,
        [table],
    )


def start_farm_stats(
    readings: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain running statistics per farm. The state store holds one row per farm, and updated rows are upserted."""
    by_farm = (
        collection.with_measures(readings).dropna(subset="farm_id").groupBy("farm_id")
    )
    stats = by_farm.agg(
        F.count("*").alias("reading_count"),
        *collection.mean_conditions(),
        collection.last_reading_at()
    )
    table = warehouse.table(FARM_STATS)
    return start_foreach_batch(
        stats,
        warehouse,
        "farm_stats",
        lambda updates, _: table.upsert(updates),
        interval,
        [table],
        "update",
    )
