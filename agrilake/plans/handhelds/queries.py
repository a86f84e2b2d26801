"""Entry points for the handheld data jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrilake.operators.validation import rule_results
from agrilake.plans.handhelds import envelopes, field_records, sync
from agrilake.sources import replay, schemas
from agrilake.sources.files import read_json, read_table, write_parquet
from agrilake.sources.warehouse import Warehouse


def _read_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sync_envelopes")


def sync_replace_upsert(
    spark: SparkSession, data_dir: str, *, root: str | None = None, loads: int = 2
) -> DataFrame:
    """Upsert full rows from envelope files, write row counts per author, and return the target table."""
    warehouse = Warehouse(spark, root)
    with replay.json_files(spark, data_dir, "sync_envelopes") as path:
        for batch in replay.split_into_batches(
            read_json(spark, path, schemas.SYNC_ENVELOPES), "received_at", loads
        ):
            sync.replace_records(warehouse, batch)
    write_parquet(
        sync.count_rows_per_author(warehouse), warehouse.path("synced_rows_per_author")
    )
    return (
        warehouse.table(sync.REPLACED_RECORDS).read().drop("received_at", "list_index")
    )


def sync_merge_upsert(
    spark: SparkSession, data_dir: str, *, root: str | None = None, loads: int = 2
) -> DataFrame:
    """Upsert records with a field-level merge that preserves omitted fields, and return the target table."""
    warehouse = Warehouse(spark, root)
    for batch in replay.split_into_batches(
        _read_envelopes(spark, data_dir), "received_at", loads
    ):
        sync.merge_records(warehouse, batch)
    last_envelope_id = F.col("last_update.envelope_id").alias("last_envelope_id")
    merged = warehouse.table(sync.MERGED_RECORDS).read()
    return merged.select(
        *sync.RECORD_KEY, *sync.RECORD_MERGE.fields, last_envelope_id, "update_count"
    )


def author_records_reload(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    loads: int = 2,
    reload: bool = True,
    record_ids: Sequence[int] = range(1, envelopes.BATCH_SIZE + 1),
    author: str | None = None,
) -> DataFrame:
    """Replace each author's stored records with their latest upload if `reload` is set, then look up `record_ids`."""
    warehouse = Warehouse(spark, root)
    if reload:
        for batch in replay.split_into_batches(
            _read_envelopes(spark, data_dir), "received_at", loads
        ):
            sync.reload_authors(warehouse, batch)
    fields = ["record_id", "sensor_code", "reading", "ts", "notes"]
    matched_records = sync.find_records(warehouse, record_ids, author)
    return matched_records.select(
        "author", "list_index", "envelope_id", "last_sync", *fields, "verified_count"
    )


def sync_batch_gate(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Accept or reject each uploaded batch as a whole, store accepted batches, and return the validation results."""
    return envelopes.ingest_valid_batches(
        Warehouse(spark, root), _read_envelopes(spark, data_dir)
    )


def sync_batch_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attach each full batch's author and mean reading to all of its records."""
    return envelopes.records_with_batch_mean(_read_envelopes(spark, data_dir)).select(
        "envelope_id",
        "list_index",
        "record_id",
        "sensor_code",
        "reading",
        "author",
        "last_sync",
        "batch_mean",
    )


def sync_count_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify that exactly the ten expected records were received from each author, and list any missing ids."""
    return envelopes.reconcile_record_ids(_read_envelopes(spark, data_dir))


def soil_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    below: float = field_records.DRY_SOIL_PERCENT,
) -> DataFrame:
    """Write and return a flat alert table of field records with mean soil moisture below the threshold."""
    alerts = field_records.build_dry_soil_alerts(
        read_table(spark, data_dir, "field_records"), below
    )
    return write_parquet(alerts, Warehouse(spark, root).path("soil_alerts"))


def field_record_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each field record against the five record rules and report the result of each rule."""
    return rule_results(
        read_table(spark, data_dir, "field_records"),
        field_records.record_rules(),
        "record_id",
    )
