"""Entry points for the migration jobs and their audits."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from agrilake.operators.reuse import materialize
from agrilake.plans import DEFAULT_AS_OF
from agrilake.plans.migration import (
    anomalies,
    audits,
    batches,
    documents,
    embedding,
    lenient,
    quality,
    register,
    verification,
)
from agrilake.sources import replay
from agrilake.sources.files import read_table, write_json
from agrilake.sources.warehouse import Warehouse


def _read_exports(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "soil_readings"), read_table(
        spark, data_dir, "sensors"
    )


def migrate_readings_to_documents(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    batch_id: str | None = None,
) -> DataFrame:
    """Migrate the exports into checksummed JSON documents, sharded by farm and day, and return the documents."""
    run = documents.MigrationRun(as_of, batch_id)
    with (
        replay.json_files(
            spark, data_dir, "soil_readings", arrays=True
        ) as readings_path,
        replay.json_files(spark, data_dir, "sensors", arrays=True) as sensors_path,
    ):
        migrated = documents.migrate_files(
            Warehouse(spark, root), readings_path, sensors_path, run
        )
    content_columns = migrated.drop("shard", "metadata").columns
    return migrated.select(
        *content_columns, "metadata.checksum_md5", "metadata.lineage", "shard"
    )


def migrate_and_verify_shards(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    verify_only: bool = False,
) -> DataFrame:
    """Run the migration unless `verify_only` is set, then verify each shard against the exported readings."""
    warehouse = Warehouse(spark, root)
    readings, sensors = _read_exports(spark, data_dir)
    if not verify_only:
        documents.migrate(warehouse, readings, sensors, documents.MigrationRun(as_of))
    return verification.verify_shards(warehouse, readings, sensors)


def stored_shard_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each shard of a previous migration against the archived source tables and the shard index."""
    table_names = (
        "archived_readings",
        "archived_sensors",
        "shard_documents",
        "shard_index",
    )
    return verification.audit_flat_shards(
        *[read_table(spark, data_dir, name) for name in table_names]
    )


def stored_document_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing, duplicated, modified, misplaced or unexpected readings in a previous migration's shards."""
    table_names = ("archived_readings", "archived_sensors", "shard_documents")
    return verification.find_document_faults(
        *[read_table(spark, data_dir, name) for name in table_names]
    )


def migrate_keeping_orphans(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Migrate every reading that has a sensor ID, registered or not, and return the documents as flat rows."""
    return lenient.migrate(
        Warehouse(spark, root), *_read_exports(spark, data_dir), as_of
    )


def migration_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row reconciliation of the migration's input and output counts."""
    return audits.reconcile_row_counts(*_read_exports(spark, data_dir))


def normalize_reading_aliases(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Normalize readings with aliased field names or numeric strings to a single typed schema."""
    readings = read_table(spark, data_dir, "soil_readings")
    Warehouse(spark, root).report(
        "normalize_readings",
        dropped=register.filter_unmigratable_readings(readings).count(),
    )
    return register.filter_migratable_readings(readings)


def embed_related_rows(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    page_size: int | None = None,
) -> DataFrame:
    """Write and return customer JSON documents with the nation and orders embedded, optionally paginated."""
    tables = [
        read_table(spark, data_dir, name) for name in ("customer", "nation", "orders")
    ]
    customer_documents = materialize(
        embedding.customer_documents(*tables, as_of, page_size), "customers"
    )
    write_json(customer_documents, Warehouse(spark, root).path("customer_documents"))
    return customer_documents.select(
        "raw.*",
        "meta.source_tables",
        "meta.source_db_type",
        "meta.doc_id",
        "meta.checksum",
    )


def sensor_day_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one document per sensor and day with its readings embedded."""
    return embedding.build_sensor_day_documents(*_read_exports(spark, data_dir))


def sensor_day_pages(
    spark: SparkSession, data_dir: str, *, page_size: int = 200
) -> DataFrame:
    """Build paginated sensor-day documents with at most `page_size` readings each."""
    return embedding.build_sensor_day_documents(
        *_read_exports(spark, data_dir), page_size
    )


def crop_readings_lookup(
    spark: SparkSession, data_dir: str, *, crop: str = "barley"
) -> DataFrame:
    """Return all readings for a crop, matching its name case-insensitively."""
    crop_readings = register.filter_readings_by_crop(
        *_read_exports(spark, data_dir), crop
    )
    return crop_readings.select(
        "reading_id", "device_id", "farm_id", "crop", "ts_utc", "soil_moisture"
    )


def orphan_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the readings that the migration would drop because their sensor is not registered."""
    return audits.summarize_orphan_readings(*_read_exports(spark, data_dir))


def sensor_match_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether matching sensors by first record, last record or row position yields different devices."""
    return audits.compare_match_rules(*_read_exports(spark, data_dir))


def reading_quality_flags(
    spark: SparkSession,
    data_dir: str,
    *,
    thresholds: quality.QualityThresholds = quality.DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return per-reading flags for low battery, abnormal temperature, out-of-range values and missing measures."""
    flags = quality.quality_flags(thresholds)
    return read_table(spark, data_dir, "soil_readings").select(
        "reading_id", "sensor_id", *flags
    )


def reading_anomaly_flags(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    score_limit: float = anomalies.SCORE_THRESHOLD,
) -> DataFrame:
    """Fit per-sensor baselines, populate the anomaly flags on the migrated documents and return the flags."""
    run = documents.MigrationRun(as_of)
    flagged = anomalies.flag_documents(
        Warehouse(spark, root), *_read_exports(spark, data_dir), run, score_limit
    )
    flags = [
        f"metadata.quality_flags.{name}"
        for name in ("anomaly_detected", "anomalous_measures", "anomaly_score")
    ]
    return flagged.select(
        "doc_id",
        "reading_id",
        "farm_id",
        "device_id",
        "ts_utc",
        *register.MEASURES,
        *flags,
    )


def ingest_batch_numbering(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    batch_size: int = 10,
) -> DataFrame:
    """Assign consecutive sequence numbers and ingest batch IDs to all readings."""
    readings = read_table(spark, data_dir, "soil_readings").select(
        "reading_id", "sensor_id"
    )
    return batches.assign_batches(readings, as_of.astimezone(UTC).date(), batch_size)


def duplicate_reading_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate readings by content, distinguishing repeated exports from retries."""
    return audits.find_duplicates(read_table(spark, data_dir, "soil_readings"))
