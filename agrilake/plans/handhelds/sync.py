"""Sync envelopes into a central table keyed by author and record id, using full-row upserts or field-level merges.

A third mode, for crews that always upload a full snapshot, overwrites all of an author's records at once.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agrilake.functions.structs import aliased_columns
from agrilake.functions.times import parse_instant
from agrilake.operators.joins import lookup
from agrilake.operators.observing import observe_count
from agrilake.operators.patches import FieldMerge
from agrilake.operators.reuse import persisted
from agrilake.plans.handhelds.envelopes import (
    BATCH_SIZE,
    ENVELOPE_ORDER,
    RECORD_ORDER,
    RECORD_ORDER_COLUMNS,
    truncate_to_batch_size,
    measured_at,
    explode_records,
    filter_with_author,
)
from agrilake.sources import schemas
from agrilake.sources.changes import ChangeTableSpec
from agrilake.sources.partitioning import by_utc_month
from agrilake.sources.tables import TableSpec
from agrilake.sources.warehouse import Warehouse

RECORD_KEY = ["author", "record_id"]

REPLACED_RECORDS = ChangeTableSpec(
    "synced_records",
    f"""author string, record_id bigint, sensor_code string, reading double, measured_at timestamp, notes string,
    {RECORD_ORDER_COLUMNS}, last_sync string, uuid_source string""",
    RECORD_KEY,
    RECORD_ORDER,
)
LATEST_ENVELOPES = ChangeTableSpec(
    "synced_authors",
    "author string, last_envelope struct<received_at: timestamp, envelope_id: bigint>",
    ["author"],
    ["last_envelope"],
)
REJECTED_ENVELOPES = TableSpec(
    "refused_envelopes",
    "envelope_id bigint, received_at timestamp, author string, refusal string",
    ["envelope_id"],
    by_utc_month("received_at"),
)

_VERSION = f"struct<{RECORD_ORDER_COLUMNS}>"
RECORD_MERGE = FieldMerge(
    keys=RECORD_KEY,
    fields=["sensor_code", "reading", "measured_at", "notes", "tags"],
    totals={"last_update": F.max, "update_count": F.sum},
)
MERGED_RECORDS = ChangeTableSpec(
    "merged_records",
    f"""author string, record_id bigint,
    sensor_code string, reading double, measured_at timestamp, notes string, tags array<string>,
    set_at {RECORD_MERGE.set_at_type(_VERSION)}, last_update {_VERSION}, update_count bigint""",
    RECORD_KEY,
    aggregates=RECORD_MERGE.aggregates,
)
LATEST_UPLOADS = ChangeTableSpec(
    "newest_uploads",
    f"author string, {schemas.SYNC_ENVELOPES}",
    ["author"],
    ENVELOPE_ORDER,
)


def _rejection_reason() -> Column:
    """Return the reason for rejecting an entire envelope, or null if it is valid."""
    has_invalid_time = F.exists("records.ts", lambda ts: parse_instant(ts).isNull())
    return F.when(F.col("metadata.author").isNull(), "no_author").when(
        has_invalid_time, "invalid_time"
    )


def replace_records(warehouse: Warehouse, envelopes: DataFrame) -> dict:
    """Upsert records as full rows. Records with an id above 10 expire with their author's next envelope.

    Envelopes with no author or an invalid timestamp in their batch go to `REJECTED_ENVELOPES` instead. The latest
    envelope is tracked per row and per author, so loads are idempotent and may arrive out of order.
    """
    envelope_version = F.struct(*ENVELOPE_ORDER)
    authors_table = warehouse.table(LATEST_ENVELOPES)
    records_table = warehouse.table(REPLACED_RECORDS)
    with persisted(
        truncate_to_batch_size(envelopes).withColumn("refusal", _rejection_reason())
    ) as validated:
        rejected = (
            validated.dropna(subset="refusal")
            .select(*ENVELOPE_ORDER, "metadata.author", "refusal")
            .distinct()
        )
        rejected_count = warehouse.table(REJECTED_ENVELOPES).insert_new(rejected)

        accepted = validated.filter(F.col("refusal").isNull())
        author_versions = accepted.groupBy("metadata.author").agg(
            F.max(envelope_version).alias("last_envelope")
        )
        authors_table.upsert(author_versions)
        author_versions = authors_table.read(like=author_versions.select("author"))

        records = (
            explode_records(accepted)
            .dropna(subset="record_id")
            .withColumn("measured_at", measured_at())
        )
        changes, existing = (
            lookup(df, author_versions, ["author"])
            for df in (records_table.merged(records), records_table.read())
        )
        is_expired = (F.col("record_id") > BATCH_SIZE) & (
            envelope_version < F.col("last_envelope")
        )
        records_table.upsert(
            changes.filter(~is_expired), deleted=existing.filter(is_expired)
        )
    return warehouse.report("replace_records", refused_envelopes=rejected_count)


def count_rows_per_author(warehouse: Warehouse) -> DataFrame:
    """Count the rows stored by `replace_records` per author, including authors with no rows."""
    counts = (
        warehouse.table(REPLACED_RECORDS)
        .read()
        .groupBy("author")
        .agg(F.count("*").alias("stored_rows"))
    )
    return (
        warehouse.table(LATEST_ENVELOPES)
        .read()
        .select("author")
        .join(counts, "author", "left")
        .fillna(0)
    )


def merge_records(warehouse: Warehouse, envelopes: DataFrame) -> dict:
    """Upsert only the non-null fields of each record. Envelopes are deduplicated within and across loads."""
    table = warehouse.table(MERGED_RECORDS)
    version = F.struct(*RECORD_ORDER)
    with persisted(
        table.unseen(filter_with_author(envelopes), "envelope_id").dropDuplicates(
            ["envelope_id"]
        )
    ) as new_envelopes:
        patches = (
            explode_records(new_envelopes)
            .dropna(subset="record_id")
            .withColumn("measured_at", measured_at())
            .select(
                "*",
                RECORD_MERGE.set_at(version),
                *aliased_columns(last_update=version, update_count=1),
            )
        )
        existing_keys = table.read().select(
            *RECORD_KEY, *aliased_columns(is_stored=True)
        )
        changes, get_updated_count = observe_count(
            lookup(table.merged(patches), existing_keys, RECORD_KEY, "left"),
            F.col("is_stored"),
        )
        upserted_count = table.upsert(
            changes, sources=new_envelopes.select("envelope_id")
        )
    return warehouse.report(
        "merge_records",
        inserted=upserted_count - get_updated_count(),
        updated=get_updated_count(),
    )


def reload_authors(warehouse: Warehouse, envelopes: DataFrame) -> dict:
    """Overwrite all of each author's records with their latest envelope, even if it is empty."""
    table = warehouse.table(LATEST_UPLOADS)
    latest_uploads = table.merged(
        filter_with_author(envelopes).select("*", "metadata.author")
    )
    return warehouse.report("reload_authors", authors=table.upsert(latest_uploads))


def find_records(
    warehouse: Warehouse, record_ids: Collection[int], author: str | None = None
) -> DataFrame:
    """Return the records stored by `reload_authors` that match `record_ids`, with the match count per author."""
    uploads = warehouse.table(LATEST_UPLOADS).read()
    if author is not None:
        uploads = uploads.filter(F.col("author") == author)
    match_count = F.size(
        F.filter("records.id", lambda record_id: record_id.isin(list(record_ids)))
    )
    records = explode_records(
        uploads.drop("author").withColumn("verified_count", match_count.cast("bigint"))
    )
    return records.filter(F.col("record_id").isin(list(record_ids)))
