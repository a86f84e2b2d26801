"""Streaming jobs for soil readings: continuous migration into shards and sensor outage detection."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from agrilake.functions.structs import aliased_columns, build_struct
from agrilake.functions.times import floor_instant, parse_instant, seconds_between
from agrilake.operators.reuse import persisted, with_columns_once
from agrilake.plans.migration import register, shards
from agrilake.plans.migration.quality import DEFAULT_THRESHOLDS
from agrilake.sources.changes import ChangeTableSpec, totals
from agrilake.sources.partitioning import Partitioning
from agrilake.sources.tables import Load, TableSpec
from agrilake.sources.warehouse import Warehouse
from agrilake.streaming.batches import start_foreach_batch

MAX_NORMAL_GAP = timedelta(hours=6)

DOCUMENTS = TableSpec(
    "streamed_reading_documents",
    """reading_id bigint, farm_id string, device_id string, crop string, gps struct<lat: double, lon: double>,
    ts_utc string, soil_moisture double, temp_c double, battery_v double, shard string, batch_id bigint""",
    ["reading_id"],
    Partitioning("batch", lambda _: F.col("batch_id")),
)
SHARD_INDEX = ChangeTableSpec(
    "streamed_shard_index",
    "shard string, doc_count bigint, low_battery_count bigint, last_reading_id bigint",
    ["shard"],
    aggregates=totals(doc_count=F.sum, low_battery_count=F.sum, last_reading_id=F.max),
)
# In addition to its outages, each sensor has two open-ended gaps: before its first reading and after its last.
SENSOR_GAPS = ChangeTableSpec(
    "sensor_outages",
    "sensor_id bigint, silent_from timestamp, silent_until timestamp, gap_seconds bigint",
    ["sensor_id", "silent_from"],
)


def start_migration(
    readings: DataFrame,
    warehouse: Warehouse,
    sensors: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Convert incoming readings to documents with a shard name, and update the shard index.

    Each batch writes its own partition, which is overwritten on retry. Index counts are computed from the written data.
    """
    documents = warehouse.table(DOCUMENTS)
    index = warehouse.table(SHARD_INDEX)
    latest_sensors = register.get_latest_sensors(sensors, *register.SENSOR_COLUMNS)

    def migrate_batch(batch: DataFrame, load: Load) -> None:
        enriched = register.join_sensors(batch, latest_sensors).withColumn(
            "shard", shards.shard_as_written()
        )
        documents.replace_partitions(
            enriched.select(
                *shards.plain_document(), *aliased_columns(batch_id=load.number)
            )
        )
        aggregates = aliased_columns(
            doc_count=F.count("*"),
            low_battery_count=F.count_if(
                F.col("battery_v") < DEFAULT_THRESHOLDS.low_battery_v
            ),
            last_reading_id=F.max("reading_id"),
        )
        index.upsert(
            documents.read([load.number]).groupBy("shard").agg(*aggregates), load=load
        )

    valid_readings = readings.filter(register.is_migratable()).drop("extra")
    return start_foreach_batch(
        valid_readings, warehouse, "migration", migrate_batch, interval, [index]
    )


def compute_activity_spans(readings: DataFrame, longest_gap: timedelta) -> DataFrame:
    """Return the first and last reading timestamps per sensor and tumbling window of length `longest_gap`.

    An outage cannot fit within one window, so the readings between those two timestamps can be ignored.
    """
    parsed = with_columns_once(
        readings.select("sensor_id", "ts_utc"), at=parse_instant(F.col("ts_utc"))
    ).dropna()
    grouped = parsed.groupBy(
        "sensor_id",
        floor_instant(F.col("at"), int(longest_gap.total_seconds())).alias("slot"),
    )
    return grouped.agg(*aliased_columns(first=F.min("at"), last=F.max("at"))).drop(
        "slot"
    )


def update_gaps(gaps: DataFrame, spans: DataFrame, longest_gap: timedelta) -> DataFrame:
    """Recompute sensor gaps after applying new activity spans.

    A sweep-line pass per sensor adds +1 when activity starts and -1 when it ends; gaps are where the running sum
    is 0. Each outage or span contributes two events, so the window partition size is bounded by the time range.
    """

    def to_events(df: DataFrame, start_column: str, end_column: str) -> DataFrame:
        boundaries = F.array(
            build_struct(at=F.col(start_column), step=1),
            build_struct(at=F.col(end_column), step=-1),
        )
        return df.select("sensor_id", F.inline(boundaries)).dropna()

    window = Window.partitionBy("sensor_id").orderBy("at", F.desc("step"))
    is_first = F.row_number().over(window) == 1
    is_gap_start = (
        F.sum("step").over(window.rowsBetween(Window.unboundedPreceding, 0)) == 0
    )
    all_events = to_events(gaps, "silent_until", "silent_from").unionByName(
        to_events(spans, "first", "last")
    )
    candidate_gaps = all_events.select(
        "sensor_id",
        *aliased_columns(
            is_silence=is_first | is_gap_start,
            silent_from=F.when(~is_first, F.col("at")),
            silent_until=F.when(is_first, F.col("at")).otherwise(
                F.lead("at").over(window)
            ),
        ),
    )
    gap_micros = F.unix_micros("silent_until") - F.unix_micros("silent_from")
    exceeds_threshold = gap_micros.isNull() | (
        gap_micros > longest_gap // timedelta(microseconds=1)
    )
    updated_gaps = candidate_gaps.filter(F.col("is_silence") & exceeds_threshold).drop(
        "is_silence"
    )
    return updated_gaps.withColumn(
        "gap_seconds", seconds_between(F.col("silent_from"), F.col("silent_until"))
    )


def start_outages(
    readings: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    longest_gap: timedelta = MAX_NORMAL_GAP,
) -> StreamingQuery:
    """Maintain the sensor gaps table. A late reading splits or closes the outage that contains it.

    Each batch recomputes gaps only for the sensors it contains, and writes only the added or removed gaps.
    """
    table = warehouse.table(SENSOR_GAPS)

    def upsert_gaps(batch: DataFrame, _: Load) -> None:
        with persisted(compute_activity_spans(batch, longest_gap)) as spans:
            existing_gaps = table.read(like=spans.select("sensor_id"))
            with persisted(
                update_gaps(existing_gaps, spans, longest_gap)
            ) as updated_gaps:
                table.upsert(
                    updated_gaps.subtract(existing_gaps),
                    deleted=existing_gaps.subtract(updated_gaps),
                )

    return start_foreach_batch(
        readings.select("sensor_id", "ts_utc"),
        warehouse,
        "outages",
        upsert_gaps,
        interval,
        [table],
    )


def read_outages(warehouse: Warehouse) -> DataFrame:
    """Read the stored sensor outages, excluding open-ended gaps."""
    return warehouse.table(SENSOR_GAPS).read().dropna()
