"""Flatten and validate envelopes: batches of records with sender metadata, uploaded by handhelds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agrilake.functions import arrays
from agrilake.functions.numbers import or_zero
from agrilake.functions.structs import aliased_columns
from agrilake.functions.times import parse_instant
from agrilake.operators.ranking import latest_per_key
from agrilake.operators.reuse import materialize
from agrilake.sources.partitioning import by_utc_month
from agrilake.sources.tables import TableSpec
from agrilake.sources.warehouse import Warehouse

BATCH_SIZE = 10
ENVELOPE_ORDER = ("received_at", "envelope_id")
RECORD_ORDER = (*ENVELOPE_ORDER, "list_index")
RECORD_ORDER_COLUMNS = "received_at timestamp, envelope_id bigint, list_index int"

ACCEPTED_RECORDS = TableSpec(
    "accepted_sync_records",
    f"""{RECORD_ORDER_COLUMNS}, author string,
    record_id bigint, sensor_code string, reading double, ts string, notes string, tags array<string>""",
    ["envelope_id", "list_index"],
    by_utc_month("received_at"),
)
ACCEPTED_BATCHES = TableSpec(
    "accepted_sync_batches",
    "envelope_id bigint, received_at timestamp, author string, last_sync string, uuid_source string, inserted_docs int",
    ["envelope_id"],
    by_utc_month("received_at"),
)


def filter_with_author(envelopes: DataFrame) -> DataFrame:
    """Return the envelopes with a non-null author."""
    return envelopes.filter(F.col("metadata.author").isNotNull())


def truncate_to_batch_size(envelopes: DataFrame) -> DataFrame:
    """Keep only the first `BATCH_SIZE` records of each envelope."""
    return envelopes.withColumn("records", F.slice("records", 1, BATCH_SIZE))


def explode_records(envelopes: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode envelopes into one row per record, with `list_index`, `record_id`, envelope columns and metadata.

    If `keep_empty` is set, an envelope with no records produces one row with null record columns.
    """
    envelope_columns = envelopes.drop("metadata", "records").columns
    explode = F.posexplode_outer if keep_empty else F.posexplode
    exploded = envelopes.select(
        *envelope_columns, "metadata", explode("records").alias("list_index", "record")
    )
    return exploded.select(
        *envelope_columns, "metadata.*", "list_index", "record.*"
    ).withColumnRenamed("id", "record_id")


def measured_at() -> Column:
    """Parse a record's measurement timestamp, returning null if it is invalid."""
    return parse_instant(F.col("ts"))


def validate_envelopes(envelopes: DataFrame) -> DataFrame:
    """Deduplicate envelopes and accept or reject each as a whole.

    A valid envelope has exactly `BATCH_SIZE` records, non-null metadata, and timestamps that all end in Z.
    """
    with_counts = envelopes.dropDuplicates(["envelope_id"]).withColumns(
        {
            "record_count": arrays.size_or_zero("records"),
            "bad_time_count": arrays.size_or_zero(
                F.filter("records.ts", lambda ts: ts.isNull() | ~ts.endswith("Z"))
            ),
        }
    )
    status = (
        F.when(F.col("record_count") != BATCH_SIZE, "wrong_count")
        .when(F.col("metadata").isNull(), "no_metadata")
        .when(F.col("bad_time_count") > 0, "bad_timestamp")
        .otherwise("accepted")
    )
    inserted_docs = F.when(status == "accepted", BATCH_SIZE).otherwise(0)
    return with_counts.withColumns({"verdict": status, "inserted_docs": inserted_docs})


def ingest_valid_batches(warehouse: Warehouse, envelopes: DataFrame) -> DataFrame:
    """Insert the records and metadata of accepted envelopes, and return validation results for all envelopes."""
    validated = materialize(validate_envelopes(envelopes), "verdicts")
    accepted = validated.filter(F.col("verdict") == "accepted")
    warehouse.table(ACCEPTED_RECORDS).insert_new(explode_records(accepted))
    warehouse.table(ACCEPTED_BATCHES).insert_new(accepted.select("*", "metadata.*"))
    return validated.select(
        "envelope_id",
        "metadata.author",
        "record_count",
        "bad_time_count",
        "verdict",
        "inserted_docs",
    )


def records_with_batch_mean(envelopes: DataFrame) -> DataFrame:
    """Return the records of each full batch with the batch's mean reading, treating null readings as 0."""
    batches = truncate_to_batch_size(envelopes.filter(F.size("records") >= BATCH_SIZE))
    mean = or_zero(arrays.array_sum(F.array_compact("records.reading"))) / BATCH_SIZE
    projected_records = F.arrays_zip(
        *[
            F.col("records")[name].alias(name)
            for name in ("id", "sensor_code", "reading")
        ]
    )
    deduplicated = batches.select(
        "envelope_id", "metadata", projected_records.alias("records")
    ).dropDuplicates(["envelope_id"])
    return explode_records(deduplicated.withColumn("batch_mean", mean))


def reconcile_record_ids(envelopes: DataFrame) -> DataFrame:
    """Check that each author sent exactly ids 1 to 10, list missing ids, and summarize the expected records found."""
    records = explode_records(filter_with_author(envelopes), keep_empty=True).select(
        "author", "record_id", "reading", "ts", *RECORD_ORDER
    )
    is_expected = F.col("record_id").between(1, BATCH_SIZE)
    author_stats = (
        latest_per_key(records, ["author", "record_id"], RECORD_ORDER)
        .groupBy("author")
        .agg(
            *aliased_columns(
                found=F.collect_set(F.when(is_expected, F.col("record_id"))),
                extra_count=F.count_if(~is_expected),
                mean_reading=F.avg(F.when(is_expected, F.col("reading"))),
                latest_at=F.max(F.when(is_expected, measured_at())),
            )
        )
    )
    is_exact_match = (F.size("found") == BATCH_SIZE) & (F.col("extra_count") == 0)
    expected_ids = F.sequence(F.lit(1).cast("bigint"), F.lit(BATCH_SIZE))
    return author_stats.select(
        "author",
        *aliased_columns(
            found_count=F.size("found"),
            missing_ids=F.array_except(expected_ids, "found"),
        ),
        "extra_count",
        F.when(is_exact_match, "ok").otherwise("mismatch").alias("status"),
        "mean_reading",
        "latest_at",
    )
