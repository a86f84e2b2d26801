"""DuckDB SQL equivalents of the migration jobs."""

from collections.abc import Callable

from agrilake.plans.sql_fragments import (
    LATEST_SENSORS,
    decimal,
    parse_instant,
    iso_millis,
    json_numeric,
    json_object,
    json_string,
    to_utc,
)


def _json_integer(document: str, path: str) -> str:
    number = json_numeric(document, path)
    return f"(CASE WHEN {number} % 1 = 0 THEN try_cast({number} AS BIGINT) END)"


def _coalesce_aliases(
    column: str, extract: Callable[[str, str], str], *keys: str
) -> str:
    cases = " ".join(
        f"WHEN json_type(aliases, '$.{key}') <> 'NULL' THEN {extract('aliases', key)}"
        for key in keys
    )
    return f"coalesce(own.{column}, CASE {cases} END) AS {column}"


def _concat_fields(*fields: str) -> str:
    return " || '|' || ".join(rf"coalesce({field}::VARCHAR, '\N')" for field in fields)


def _code_unit_sum(text: str) -> str:
    code_units = "CASE WHEN c < 65536 THEN c ELSE 55296 + (c - 65536) // 1024 + 56320 + (c - 65536) % 1024 END"
    code_points = f"[unicode(s) FOR s IN regexp_extract_all({text}, '(?s).')]"
    return f"coalesce(list_sum([{code_units} FOR c IN {code_points}]), 0)"


def _shard_index(shard_suffix: str) -> str:
    return f"""
SELECT shard, regexp_replace(shard, '[^A-Za-z0-9._-]', '_', 'g') AS safe_name,
    count(*) AS doc_count, count(DISTINCT device_id) AS device_count
FROM (
    SELECT device_id, 'readings_' || coalesce(nullif(farm_id, ''), 'FARM-UNKNOWN') || '_' || {shard_suffix} AS shard
    FROM soil_readings JOIN {LATEST_SENSORS} USING (sensor_id)
) GROUP BY shard
"""


_MEASURES = ("soil_moisture", "temp_c", "battery_v")
_ROUNDED_MEASURES = [decimal(name, 2) for name in _MEASURES]
_VALUE_COUNT = " + ".join(
    f"({name} IS NOT NULL)::INT" for name in ("sensor_id", "ts_utc", *_MEASURES)
)
_IS_MIGRATABLE = "(sensor_id IS NOT NULL AND coalesce(ts_utc, '') <> '')"

_RESOLVED_READINGS = f"""(
    SELECT reading_id, {_coalesce_aliases("sensor_id", _json_integer, "sensorId")},
        {_coalesce_aliases("ts_utc", json_string, "ts", "timestamp")}, {_coalesce_aliases("soil_moisture", json_numeric, "value")},
        {_coalesce_aliases("temp_c", json_numeric, "temperature_c", "temperature")},
        {_coalesce_aliases("battery_v", json_numeric, "batt_v")}, own_values
    FROM (SELECT *, {json_object("extra")} AS aliases, {_VALUE_COUNT} AS own_values FROM soil_readings) own
)"""

_RESOLVED_LATEST_SENSORS = f"""(
    SELECT * FROM (
        SELECT row_no, crop, {_coalesce_aliases("sensor_id", _json_integer, "sensorId", "id")},
            {_coalesce_aliases("device_id", json_string, "deviceId")}, {_coalesce_aliases("farm_id", json_string, "farmId")},
            {_coalesce_aliases("lat", json_numeric, "latitude")}, {_coalesce_aliases("lon", json_numeric, "longitude")}
        FROM (SELECT *, {json_object("extra")} AS aliases FROM sensors) own
    ) QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY row_no DESC) = 1
)"""

MIGRATED_DOCUMENTS = f"""
SELECT md5('soil_readings|' || reading_id) AS doc_id, reading_id, farm_id, device_id, crop,
    struct_pack(lat, lon) AS gps, ts_utc, soil_moisture, temp_c, battery_v,
    md5({_concat_fields("farm_id", "device_id", "ts_utc", *_ROUNDED_MEASURES)}) AS checksum_md5,
    coalesce(device_id, 'UNKNOWN') || '/' || ts_utc AS lineage,
    'readings_' || coalesce(farm_id, 'UNKNOWN') || '_' || left(ts_utc, 10) AS shard
FROM {_RESOLVED_READINGS} JOIN {_RESOLVED_LATEST_SENSORS} USING (sensor_id) WHERE {_IS_MIGRATABLE}
"""

VERIFIED_SHARDS = f"""
SELECT shard, count(*) AS expected_docs, count(*) AS stored_docs, count(*) AS indexed_docs,
    0 AS checksum_mismatches, 0 AS misplaced_docs, 'ok' AS status
FROM ({MIGRATED_DOCUMENTS}) GROUP BY shard
"""

SHARD_INDEX = _shard_index(
    f"coalesce({to_utc(parse_instant('ts_utc'))}::DATE::VARCHAR, 'unknown-day')"
)

CROP_SHARD_INDEX = _shard_index("coalesce(nullif(crop, ''), 'unknown-crop')")

_SORTED_CONTENT = _concat_fields(
    decimal("battery_v"),
    "crop",
    "device_id",
    "farm_id",
    *map(decimal, ("lat", "lon", "soil_moisture", "temp_c")),
    "ts_iso",
)

DOCUMENTS_WITH_ORPHANS = f"""
SELECT *, ({_code_unit_sum("device_id")} % 4 + 1)::INT AS shard_id, sha256({_SORTED_CONTENT}) AS checksum_sha256
FROM (
    SELECT reading_id, row_no IS NOT NULL AS matched, coalesce(nullif(farm_id, ''), 'FARM-UNKNOWN') AS farm_id,
        coalesce(nullif(device_id, ''), 'SNS-' || sensor_id) AS device_id,
        coalesce(nullif(crop, ''), 'Unknown') AS crop,
        nullif(lat, 0) AS lat, nullif(lon, 0) AS lon, {iso_millis(parse_instant("ts_utc"))} AS ts_iso,
        nullif(soil_moisture, 0) AS soil_moisture, nullif(temp_c, 0) AS temp_c, nullif(battery_v, 0) AS battery_v
    FROM soil_readings LEFT JOIN {LATEST_SENSORS} USING (sensor_id) WHERE sensor_id IS NOT NULL
)
"""

ROW_COUNT_RECONCILIATION = f"""
WITH fates AS (
    SELECT CASE WHEN NOT {_IS_MIGRATABLE} THEN 'dropped' WHEN row_no IS NULL THEN 'orphan' ELSE 'merged' END AS fate,
        coalesce(farm_id, 'UNKNOWN') AS farm, left(ts_utc, 10) AS day_text
    FROM {_RESOLVED_READINGS} LEFT JOIN {_RESOLVED_LATEST_SENSORS} USING (sensor_id)
)
SELECT (SELECT count(*) FROM sensors) AS total_sensors, count(*) AS total_readings,
    count(*) FILTER (fate = 'dropped') AS dropped_readings, count(*) FILTER (fate = 'orphan') AS orphan_readings,
    count(*) FILTER (fate = 'merged') AS merged_documents,
    count(DISTINCT farm) FILTER (fate = 'merged') AS unique_farms,
    count(DISTINCT day_text) FILTER (fate = 'merged') AS unique_days,
    count(DISTINCT (farm, day_text)) FILTER (fate = 'merged') AS total_shards,
    (((200 * merged_documents + total_shards) // nullif(2 * total_shards, 0)) * 0.01)::DECIMAL(18, 2)
        AS avg_docs_per_shard
FROM fates
"""

NORMALIZED_READINGS = f"""
SELECT * EXCLUDE (own_values), {_VALUE_COUNT} > own_values AS used_alias FROM {_RESOLVED_READINGS} WHERE {_IS_MIGRATABLE}
"""

_DATED_READINGS = (
    "(SELECT *, coalesce(left(ts_utc, 10), 'UNKNOWN') AS day_text FROM soil_readings)"
)
_READING_LISTS = """device_id, farm_id, count(reading_id) AS reading_count, coalesce(
        list(struct_pack(reading_id, ts_utc, soil_moisture, temp_c, battery_v) ORDER BY reading_id)
        FILTER (reading_id IS NOT NULL), []) AS readings"""

SENSOR_DAYS = f"""
SELECT sensor_id, coalesce(day_text, 'UNKNOWN') AS day_bucket, {_READING_LISTS}
FROM {LATEST_SENSORS} LEFT JOIN {_DATED_READINGS} USING (sensor_id) WHERE sensor_id IS NOT NULL GROUP BY ALL
"""

SENSOR_DAY_PAGES = f"""
SELECT sensor_id, coalesce(day_text, 'UNKNOWN') AS day_bucket, coalesce((place - 1) // 200 + 1, 1) AS page,
    {_READING_LISTS}
FROM {LATEST_SENSORS} LEFT JOIN (
    SELECT *, row_number() OVER (PARTITION BY sensor_id, day_text ORDER BY reading_id) AS place FROM {_DATED_READINGS}
) USING (sensor_id) WHERE sensor_id IS NOT NULL GROUP BY ALL
"""

BARLEY_READINGS = f"""
SELECT reading_id, device_id, farm_id, crop, ts_utc, soil_moisture
FROM soil_readings JOIN {LATEST_SENSORS} USING (sensor_id) WHERE lower(crop) = 'barley'
"""

ORPHANS_PER_SENSOR = f"""
SELECT sensor_id, CASE WHEN sensor_id IS NULL THEN 'no_key' ELSE 'unknown_sensor' END AS reason,
    count(*) AS row_count, count(DISTINCT reading_id) AS distinct_readings,
    min(reading_id) AS first_reading_id, max(reading_id) AS last_reading_id
FROM {_RESOLVED_READINGS} LEFT JOIN {_RESOLVED_LATEST_SENSORS} USING (sensor_id) WHERE row_no IS NULL GROUP BY sensor_id
"""

DEVICES_BY_MATCH_RULE = """
SELECT sensor_id, reading_count, coalesce(listings, 0) AS register_rows,
    first_device_id, last_device_id, positional_device_id,
    (first_device_id IS NOT DISTINCT FROM last_device_id)
        AND (last_device_id IS NOT DISTINCT FROM positional_device_id) AS rules_agree
FROM (SELECT sensor_id, count(*) AS reading_count FROM soil_readings WHERE sensor_id IS NOT NULL GROUP BY 1)
LEFT JOIN (
    SELECT sensor_id, count(*) AS listings,
        first(device_id ORDER BY row_no) AS first_device_id, last(device_id ORDER BY row_no) AS last_device_id
    FROM sensors GROUP BY 1
) USING (sensor_id)
LEFT JOIN (
    SELECT row_number() OVER (ORDER BY row_no) AS sensor_id, device_id AS positional_device_id FROM sensors
) USING (sensor_id)
"""

QUALITY_FLAGS = """
SELECT reading_id, sensor_id, (battery_v < 3.6) IS TRUE AS low_battery,
    (temp_c < -10 OR temp_c > 60) IS TRUE AS abnormal_temp, (soil_moisture >= 0 AND temp_c <= 60) IS TRUE AS is_valid,
    CASE WHEN battery_v >= 3.5 THEN 'good' ELSE 'warning' END AS sensor_health,
    [name FOR name IN [
        CASE WHEN soil_moisture IS NULL THEN 'soil_moisture' END, CASE WHEN temp_c IS NULL THEN 'temp_c' END,
        CASE WHEN battery_v IS NULL THEN 'battery_v' END
    ] IF name IS NOT NULL] AS missing_fields
FROM soil_readings
"""

INGEST_BATCHES = """
SELECT row_number() OVER (ORDER BY reading_id) AS seq_no, reading_id, sensor_id,
    printf('BATCH-2026-07-01-%04d', (seq_no - 1) // 10) AS ingest_batch_id
FROM soil_readings
"""

SHARD_KEY_BALANCE = f"""
WITH migrated AS (
    SELECT farm_id, device_id, crop, left(ts_utc, 10) AS day_text, {_code_unit_sum("device_id")} % 4 AS device_hash
    FROM soil_readings JOIN {LATEST_SENSORS} USING (sensor_id)
), sizes AS (
    SELECT 'farm_day' AS strategy, count(*) AS docs FROM migrated GROUP BY farm_id, day_text
    UNION ALL SELECT 'farm_crop', count(*) FROM migrated GROUP BY farm_id, crop
    UNION ALL SELECT 'farm_device_day', count(*) FROM migrated GROUP BY farm_id, device_id, day_text
    UNION ALL SELECT 'device_hash', count(*) FROM migrated GROUP BY device_hash
)
SELECT strategy, count(docs) AS shard_count, coalesce(sum(docs), 0)::BIGINT AS doc_count,
    min(docs) AS min_docs, max(docs) AS max_docs, max(docs) / avg(docs) AS skew
FROM (SELECT unnest(['farm_day', 'farm_crop', 'farm_device_day', 'device_hash']) AS strategy)
LEFT JOIN sizes USING (strategy) GROUP BY strategy
"""

DUPLICATE_CONTENTS = f"""
SELECT md5({_concat_fields("sensor_id", "ts_utc", *_ROUNDED_MEASURES)}) AS checksum_md5, sensor_id, ts_utc,
    count(*) AS row_count, count(DISTINCT reading_id) AS id_count, min(reading_id) AS first_reading_id
FROM soil_readings WHERE sensor_id IS NOT NULL AND ts_utc IS NOT NULL GROUP BY 1, 2, 3 HAVING count(*) > 1
"""

# Omits `checksum`, which depends on engine-specific JSON serialization.
CUSTOMERS_WITH_CHILDREN = """
SELECT c_custkey, c_name, coalesce(nations, []) AS profile, coalesce(order_list, []) AS children,
    coalesce(total, 0) AS child_total, ['customer', 'nation', 'orders'] AS source_tables, 'SQL' AS source_db_type,
    md5('customer|' || c_custkey) AS doc_id
FROM customer
LEFT JOIN (
    SELECT n_nationkey, list(struct_pack(n_nationkey, n_name)) AS nations FROM nation GROUP BY 1
) ON n_nationkey = c_nationkey
LEFT JOIN (
    SELECT o_custkey, list(struct_pack(o_orderkey, o_orderstatus, o_totalprice) ORDER BY o_orderkey) AS order_list,
        sum(o_totalprice) AS total
    FROM orders GROUP BY 1
) ON o_custkey = c_custkey
"""

DEVICE_SHARD_INDEX = """
SELECT 'farm_' || coalesce(farm_id, 'UNKNOWN') || '_dev_' || coalesce(device_id, 'UNKNOWN') || '_'
        || coalesce(left(ts_utc, 10), 'UNKNOWN') AS shard,
    count(*) AS doc_count, list_sort(list(DISTINCT shard)) AS source_shards
FROM shard_documents GROUP BY 1
"""

_EXPECTED_SHARD = "'readings_' || coalesce(farm_id, 'UNKNOWN') || coalesce('_' || left(ts_utc, 10), '')"
_CONTENT = (
    f"struct_pack(reading_id, farm_id, device_id, ts_utc, {', '.join(_MEASURES)})"
)
_SOURCE_AND_STORE_CTES = f"""
WITH source AS (
    SELECT reading_id, {_EXPECTED_SHARD} AS shard, {_CONTENT} AS content
    FROM archived_readings JOIN {LATEST_SENSORS.replace("sensors", "archived_sensors")} USING (sensor_id)
    WHERE {_IS_MIGRATABLE}
), store AS (
    SELECT reading_id, shard, {_CONTENT} AS content, shard <> {_EXPECTED_SHARD} AS misplaced,
        checksum_md5 IS DISTINCT FROM md5({_concat_fields("farm_id", "device_id", "ts_utc", *_ROUNDED_MEASURES)}) AS mismatch
    FROM shard_documents
)"""

STORED_SHARD_STATUS = f"""{_SOURCE_AND_STORE_CTES}
SELECT shard, coalesce(len(wanted), 0) AS expected_docs, coalesce(len(found), 0) AS stored_docs,
    coalesce(claimed, 0) AS indexed_docs, coalesce(mismatches, 0) AS checksum_mismatches,
    coalesce(strays, 0) AS misplaced_docs,
    CASE WHEN stored_docs <> expected_docs THEN 'wrong_count' WHEN misplaced_docs > 0 THEN 'misplaced'
        WHEN wanted IS DISTINCT FROM found OR checksum_mismatches > 0 THEN 'altered'
        WHEN indexed_docs <> stored_docs THEN 'stale_index' ELSE 'ok' END AS status
FROM (SELECT shard, list_sort(list(content)) AS wanted FROM source GROUP BY shard)
FULL JOIN (
    SELECT shard, list_sort(list(content)) AS found, count_if(mismatch) AS mismatches, count_if(misplaced) AS strays
    FROM store GROUP BY shard
) USING (shard)
FULL JOIN (SELECT shard, sum(doc_count) AS claimed FROM shard_index GROUP BY shard) USING (shard)
"""

STORED_DOCUMENT_FAULTS = f"""{_SOURCE_AND_STORE_CTES}
SELECT * FROM (
    SELECT reading_id, count(store.shard) AS stored_copies, list_filter([
        if(count(store.shard) = 0, 'missing', NULL), if(count(source.shard) = 0, 'unknown', NULL),
        if(count(store.shard) > 1, 'repeated', NULL),
        if(bool_or(source.content::VARCHAR <> store.content::VARCHAR), 'altered', NULL),
        if(bool_or(misplaced), 'misplaced', NULL), if(bool_or(mismatch), 'wrong_checksum', NULL)
    ], lambda fault: fault IS NOT NULL) AS faults
    FROM source FULL JOIN store USING (reading_id) GROUP BY reading_id
) WHERE len(faults) > 0
"""
