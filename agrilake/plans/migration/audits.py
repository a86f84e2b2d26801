"""Migration audit reports for dropped rows, duplicates and ambiguous sensor matches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agrilake.functions.numbers import exact_quotient, format_fixed_point, or_zero
from agrilake.functions.structs import aliased_columns
from agrilake.functions.text import canonical_text, coalesce_text
from agrilake.operators.joins import lookup, anti_join
from agrilake.operators.ranking import number_rows
from agrilake.operators.reuse import materialize
from agrilake.plans.migration import register
from agrilake.plans.migration.register import MEASURES, UNKNOWN


def reconcile_row_counts(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Return a single row with counts of dropped, orphaned and merged readings, plus shard statistics."""
    normalized_readings = register.normalize_readings(
        readings.select("sensor_id", "ts_utc", "extra")
    )
    by_sensor_day = normalized_readings.groupBy(
        "sensor_id",
        *aliased_columns(day=register.raw_date_text(), usable=register.is_migratable())
    )
    normalized_sensors = register.normalize_sensors(
        sensors.select("row_no", "sensor_id", "farm_id", "extra")
    )
    farm_lookup = register.get_latest_sensors(normalized_sensors, "farm_id").select(
        "sensor_id", coalesce_text("farm_id", UNKNOWN).alias("farm")
    )
    by_farm_day = lookup(
        by_sensor_day.count(), farm_lookup, ["sensor_id"], "left"
    ).groupBy("usable", "farm", "day")

    is_usable = F.col("usable")
    is_merged = is_usable & F.col("farm").isNotNull()

    def count_readings_where(condition: Column) -> Column:
        return or_zero(F.sum(F.when(condition, F.col("readings"))))

    totals = by_farm_day.agg(F.sum("count").alias("readings")).agg(
        *aliased_columns(
            total_readings=or_zero(F.sum("readings")),
            dropped_readings=count_readings_where(~is_usable),
            orphan_readings=count_readings_where(is_usable & ~is_merged),
            merged_documents=count_readings_where(is_merged),
            unique_farms=F.count_distinct(F.when(is_merged, F.col("farm"))),
            unique_days=F.count_distinct(F.when(is_merged, F.col("day"))),
            total_shards=F.count_if(is_merged),
        )
    )
    avg_docs_per_shard = exact_quotient(
        F.col("merged_documents"), F.col("total_shards")
    ).cast("decimal(18,2)")
    total_sensors = sensors.agg(F.count("*")).scalar()
    return totals.select(
        total_sensors.alias("total_sensors"),
        "*",
        avg_docs_per_shard.alias("avg_docs_per_shard"),
    )


def summarize_orphan_readings(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Summarize readings per unregistered sensor ID. Readings with a null sensor ID are grouped into one row."""
    normalized_readings = register.normalize_readings(
        readings.select("reading_id", "sensor_id", "extra")
    )
    normalized_sensors = register.normalize_sensors(
        sensors.select("sensor_id", "extra")
    )
    registered_ids = normalized_sensors.select("sensor_id").dropna().distinct()
    orphan_stats = (
        anti_join(normalized_readings, registered_ids, ["sensor_id"])
        .groupBy("sensor_id")
        .agg(
            *aliased_columns(
                row_count=F.count("*"),
                distinct_readings=F.count_distinct("reading_id"),
                first_reading_id=F.min("reading_id"),
                last_reading_id=F.max("reading_id"),
            )
        )
    )
    reason = F.when(F.col("sensor_id").isNull(), "no_key").otherwise("unknown_sensor")
    return orphan_stats.select(
        "sensor_id", reason.alias("reason"), *orphan_stats.columns[1:]
    )


def compare_match_rules(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Compare the devices matched by first record, last record and row position for each sensor ID in the readings."""
    reading_counts = (
        readings.dropna(subset="sensor_id")
        .groupBy("sensor_id")
        .agg(F.count("*").alias("reading_count"))
    )
    register_stats = sensors.groupBy("sensor_id").agg(
        *aliased_columns(
            register_rows=F.count("*"),
            first_device_id=F.min_by("device_id", "row_no"),
            last_device_id=F.max_by("device_id", "row_no"),
        )
    )
    devices = sensors.select("row_no", F.col("device_id").alias("positional_device_id"))
    devices_by_position = number_rows(devices, ["row_no"], "sensor_id").drop("row_no")
    last_device_id = F.col("last_device_id")
    rules_agree = last_device_id.eqNullSafe(
        F.col("first_device_id")
    ) & last_device_id.eqNullSafe(F.col("positional_device_id"))
    comparison = reading_counts.join(register_stats, "sensor_id", "left").join(
        devices_by_position, "sensor_id", "left"
    )
    return comparison.withColumns(
        {"register_rows": or_zero("register_rows"), "rules_agree": rules_agree}
    )


def find_duplicates(readings: DataFrame) -> DataFrame:
    """Return one row per group of duplicates. An `id_count` of 1 indicates repeated exports; more indicates retries.

    The first pass shuffles only a hash of sensor ID and timestamp. Only rows sharing a hash are compared by content.
    """
    hashed = readings.dropna(subset=["sensor_id", "ts_utc"]).withColumn(
        "moment", F.xxhash64("sensor_id", "ts_utc")
    )
    duplicate_hashes = materialize(
        hashed.groupBy("moment").count().filter(F.col("count") > 1).drop("count"),
        "recurring",
    )
    candidates = lookup(hashed, duplicate_hashes, ["moment"], "left_semi")

    rounded_measures = {name: format_fixed_point(F.col(name), 2) for name in MEASURES}
    content_columns = ["sensor_id", "ts_utc", *MEASURES]
    counts_by_id = (
        candidates.withColumns(rounded_measures)
        .groupBy(*content_columns, "reading_id")
        .count()
    )
    counts_by_content = counts_by_id.groupBy(*content_columns).agg(
        *aliased_columns(
            row_count=F.sum("count"),
            id_count=F.count("*"),
            first_reading_id=F.min("reading_id"),
        )
    )
    checksum = F.md5(canonical_text(*map(F.col, content_columns))).alias("checksum_md5")
    return (
        counts_by_content.filter(F.col("row_count") > 1)
        .select(checksum, "*")
        .drop(*MEASURES)
    )
