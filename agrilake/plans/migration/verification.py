"""Reconcile stored shards against their relational source before the source is retired."""

from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agrilake.functions.arrays import names_where
from agrilake.functions.numbers import or_zero
from agrilake.functions.structs import aliased_columns
from agrilake.functions.text import row_hash
from agrilake.operators.reuse import materialize
from agrilake.plans.migration import register, shards
from agrilake.plans.migration.documents import (
    INDEX_FOLDER,
    SHARDS_FOLDER,
    content_checksum,
    merge_readings,
)
from agrilake.plans.migration.register import MEASURES, SENSOR_COLUMNS
from agrilake.sources.files import find_corrupt_gzip_files
from agrilake.sources.warehouse import Warehouse

_STORED_FIELDS = """
    reading_id bigint, farm_id string, device_id string, crop string, gps struct<lat: double, lon: double>,
    ts_utc string, soil_moisture double, temp_c double, battery_v double, shard string,
    metadata struct<checksum_md5: string>, safe_name string
"""
_CONTENT_COLUMNS = ("reading_id", "ts_utc", *SENSOR_COLUMNS, *MEASURES)
_FLAT_CONTENT_COLUMNS = ("reading_id", "farm_id", "device_id", "ts_utc", *MEASURES)
_COUNT_COLUMNS = [
    "expected_docs",
    "stored_docs",
    "indexed_docs",
    "checksum_mismatches",
    "misplaced_docs",
]


def verify_shards(
    warehouse: Warehouse, readings: DataFrame, sensors: DataFrame
) -> DataFrame:
    """Run `build_shard_report` on the files written by `documents.migrate`, without modifying them.

    A document is counted under its `shard` value and is misplaced if stored outside that shard's folder. Malformed
    JSON lines and the unreadable remainder of a corrupt gzip file are counted under the null shard. The scan for
    corrupt files runs only after a read failure, so intact shards are read once.
    """
    spark = warehouse.spark
    path = warehouse.path(SHARDS_FOLDER)
    expected = merge_readings(readings, sensors)
    index = spark.read.json(
        warehouse.path(INDEX_FOLDER), "shard string, doc_count bigint"
    )
    is_misplaced = (F.col("safe_name") != shards.shard_folder(F.col("shard"))).alias(
        "is_misplaced"
    )

    def build_report(documents: DataFrame) -> DataFrame:
        stored = documents.select("*", "gps.*", "metadata.*", is_misplaced)
        return materialize(
            build_shard_report(expected, stored, index, _CONTENT_COLUMNS),
            "verification",
        )

    try:
        return build_report(spark.read.json(path, _STORED_FIELDS))
    except Py4JJavaError:
        corrupt_files = materialize(find_corrupt_gzip_files(spark, path), "broken")
        if corrupt_files.isEmpty():
            raise
    readable = spark.read.option("ignoreCorruptFiles", True).json(path, _STORED_FIELDS)
    return build_report(readable.unionByName(corrupt_files, allowMissingColumns=True))


def audit_flat_shards(
    readings: DataFrame, sensors: DataFrame, documents: DataFrame, index: DataFrame
) -> DataFrame:
    """Run `build_shard_report` on a table of flat documents whose `shard` column records where each is stored."""
    return build_shard_report(
        _build_flat_documents(readings, sensors),
        _with_misplaced_flag(documents),
        index,
        _FLAT_CONTENT_COLUMNS,
    )


def build_shard_report(
    expected: DataFrame,
    stored: DataFrame,
    index: DataFrame,
    content_columns: Sequence[str],
) -> DataFrame:
    """Return expected, stored and indexed document counts per shard, with the first failed check as `status`.

    `checksum_mismatches` counts documents whose recomputed checksum differs from the stored one. Both sides are reduced
    to a count and an order-independent digest of `content_columns` per shard, so no document is shuffled or joined.
    """
    digest = F.sum(row_hash(*content_columns).cast("decimal(20,0)"))
    expected = expected.groupBy("shard").agg(
        *aliased_columns(expected_docs=F.count("*"), expected_digest=digest)
    )
    stored = stored.groupBy("shard").agg(
        *aliased_columns(stored_docs=F.count("*"), stored_digest=digest),
        *_integrity_aggregates()
    )
    index = index.groupBy("shard").agg(F.sum("doc_count").alias("indexed_docs"))
    status = (
        F.when(F.col("stored_docs") != F.col("expected_docs"), "wrong_count")
        .when(F.col("misplaced_docs") > 0, "misplaced")
        .when(
            (F.col("stored_digest") != F.col("expected_digest"))
            | (F.col("checksum_mismatches") > 0),
            "altered",
        )
        .when(F.col("indexed_docs") != F.col("stored_docs"), "stale_index")
        .otherwise("ok")
    )
    joined = (
        expected.join(stored, "shard", "full")
        .join(index, "shard", "full")
        .fillna(0, _COUNT_COLUMNS)
    )
    return joined.select("shard", *_COUNT_COLUMNS, status.alias("status"))


def find_document_faults(
    readings: DataFrame, sensors: DataFrame, documents: DataFrame
) -> DataFrame:
    """Return all `faults` for each `reading_id` that is not stored exactly once, unchanged and in the correct shard.

    Documents without an id are grouped into one row with a null id. Only ids and hashes are shuffled.
    """
    content_hash = row_hash(*_FLAT_CONTENT_COLUMNS)
    expected = _build_flat_documents(readings, sensors).select(
        "reading_id", content_hash.alias("wanted")
    )
    copy_aggregates = aliased_columns(
        stored_copies=F.count("*"),
        least=F.min(content_hash),
        greatest=F.max(content_hash),
    )
    stored = (
        _with_misplaced_flag(documents)
        .groupBy("reading_id")
        .agg(*copy_aggregates, *_integrity_aggregates())
    )
    fault_conditions = {
        "missing": F.col("stored_copies").isNull(),
        "unknown": F.col("wanted").isNull(),
        "repeated": F.col("stored_copies") > 1,
        "altered": (F.col("least") != F.col("wanted"))
        | (F.col("greatest") != F.col("wanted")),
        "misplaced": F.col("misplaced_docs") > 0,
        "wrong_checksum": F.col("checksum_mismatches") > 0,
    }
    reconciled = expected.join(stored, "reading_id", "full").select(
        "reading_id",
        *aliased_columns(
            stored_copies=or_zero("stored_copies"), faults=names_where(fault_conditions)
        )
    )
    return reconciled.filter(F.size("faults") > 0)


def _build_flat_documents(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    latest_sensors = register.get_latest_sensors(sensors, "farm_id", "device_id")
    joined = register.join_sensors(
        readings.filter(register.is_migratable()), latest_sensors
    )
    return joined.withColumn("shard", shards.shard_as_written())


def _with_misplaced_flag(documents: DataFrame) -> DataFrame:
    return documents.withColumn(
        "is_misplaced", F.col("shard") != shards.shard_as_written()
    )


def _integrity_aggregates() -> list[Column]:
    """Return aggregates that count checksum mismatches and misplaced documents without needing the source data."""
    checksum_matches = content_checksum().eqNullSafe(F.col("checksum_md5"))
    return aliased_columns(
        checksum_mismatches=F.count_if(~checksum_matches),
        misplaced_docs=F.count_if("is_misplaced"),
    )
