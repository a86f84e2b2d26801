"""Validate and store the JSON payloads posted by devices."""

from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrilake.functions.json_values import as_numeric, as_string, is_present, is_string
from agrilake.functions.structs import aliased_columns, build_struct
from agrilake.functions.times import parse_utc_instant
from agrilake.operators.documents import with_json_fields
from agrilake.operators.reuse import persisted
from agrilake.operators.validation import LATITUDE_RANGE, LONGITUDE_RANGE, failed_rules
from agrilake.sources.partitioning import by_utc_day
from agrilake.sources.tables import TableSpec
from agrilake.sources.warehouse import Warehouse

# Map each column name to its JSON path in the post body.
MEASURE_PATHS = {
    "temp_c": "sensor.tempC",
    "moisture": "sensor.moisture",
    "humidity": "sensor.humidity",
}
REQUIRED_PATHS = {
    "device_id": "deviceId",
    "farm_id": "farmId",
    **MEASURE_PATHS,
    "lat": "gps.lat",
    "lon": "gps.lon",
    "measured_at": "timestamp",
}
BODY_ERROR_PATH = "body"
ERROR_PATHS = (BODY_ERROR_PATH, *REQUIRED_PATHS.values())

ACCEPTED = TableSpec(
    "posted_readings",
    """post_id bigint, device_id string, farm_id string,
    sensor struct<temp_c: double, moisture: double, humidity: double>, gps struct<lat: double, lon: double>,
    note string, measured_at timestamp, ingested_at timestamp""",
    ["post_id"],
    by_utc_day("ingested_at"),
)
QUARANTINE = TableSpec(
    "quarantined_posts",
    "post_id bigint, received_at timestamp, body string, errors array<string>",
    ["post_id"],
    by_utc_day("received_at"),
)


def validate_posts(posts: DataFrame) -> DataFrame:
    """Deduplicate posts and add typed columns and `errors`, the JSON paths that fail validation (empty if valid)."""
    document = F.col("document")
    parsed = with_json_fields(
        posts.dropDuplicates(["post_id"]),
        F.col("body"),
        {**REQUIRED_PATHS, "note": "note"},
    )
    typed = parsed.withColumn("time_text", as_string(document["measured_at"])).select(
        *posts.columns,
        *[
            F.trim(as_string(document[name])).alias(name)
            for name in ("device_id", "farm_id")
        ],
        *[
            as_numeric(document[name]).alias(name)
            for name in (*MEASURE_PATHS, "lat", "lon")
        ],
        *aliased_columns(
            measured_at=parse_utc_instant(F.col("time_text")),
            note=as_string(document["note"]),
            is_object=document.isNotNull(),
        ),
    )
    rule_overrides = {
        "device_id": F.col("device_id") != "",
        "farm_id": F.col("farm_id") != "",
        "lat": F.col("lat").between(*LATITUDE_RANGE),
        "lon": F.col("lon").between(*LONGITUDE_RANGE),
    }
    rules = {
        path: rule_overrides.get(name, F.col(name).isNotNull())
        for name, path in REQUIRED_PATHS.items()
    }
    errors = F.when(F.col("is_object"), failed_rules(rules)).otherwise(
        F.lit([BODY_ERROR_PATH])
    )
    return typed.withColumn("errors", errors).drop("is_object")


def ingest(warehouse: Warehouse, posts: DataFrame) -> dict:
    """Store valid posts as nested readings and quarantine invalid ones, skipping posts that are already stored.

    A redelivered post has the same arrival time, so only that day's partition is checked for its id.
    """
    is_valid = F.size("errors") == 0
    reading_columns = {
        "sensor": build_struct(*MEASURE_PATHS),
        "gps": build_struct("lat", "lon"),
        "ingested_at": F.col("received_at"),
    }
    with persisted(
        validate_posts(posts).withColumn("body", F.when(~is_valid, F.col("body")))
    ) as validated:
        inserted_count = warehouse.table(ACCEPTED).insert_new(
            validated.filter(is_valid).withColumns(reading_columns)
        )
        inserted_count += warehouse.table(QUARANTINE).insert_new(
            validated.filter(~is_valid)
        )
        error_aggregates = {
            path: F.count_if(F.array_contains("errors", path)) for path in ERROR_PATHS
        }
        accepted, rejected, error_counts = validated.agg(
            F.count_if(is_valid),
            F.count_if(~is_valid),
            build_struct(**error_aggregates),
        ).first()
    return warehouse.report(
        "ingest_posts",
        accepted=accepted,
        rejected=rejected,
        already_stored=accepted + rejected - inserted_count,
        failures={
            path: count for path, count in error_counts.asDict().items() if count
        },
    )


def compute_measure_stats(posts: DataFrame) -> DataFrame:
    """Average the parseable measures in unvalidated posts per farm, and count numeric strings and invalid values."""
    document = F.col("document")
    deduplicated = posts.select("post_id", "body").dropDuplicates(["post_id"])
    typed = with_json_fields(
        deduplicated, F.col("body"), {"farm_id": "farmId", **MEASURE_PATHS}
    ).select(
        document,
        as_string(document["farm_id"]).alias("farm_id"),
        *[as_numeric(document[name]).alias(name) for name in MEASURE_PATHS],
    )
    string_counts = [
        F.count_if(F.col(name).isNotNull() & is_string(document[name]))
        for name in MEASURE_PATHS
    ]
    invalid_counts = [
        F.count_if(F.col(name).isNull() & is_present(document[name]))
        for name in MEASURE_PATHS
    ]
    stats = typed.groupBy("farm_id").agg(
        F.count("*").alias("post_count"),
        *[F.avg(name).alias(f"avg_{name}") for name in MEASURE_PATHS],
        *aliased_columns(
            text_values=reduce(add, string_counts),
            bad_values=reduce(add, invalid_counts),
        ),
    )
    return stats.dropna(subset="farm_id")
