"""DuckDB SQL reference queries for the cache jobs."""

from agrilake.plans.sql_fragments import (
    RUN_TIME,
    parse_instant,
    json_number,
    json_object,
    json_string,
    nan_to_null,
)

_WRITE_ORDER_DESC = "written_at DESC, write_id DESC"
WRITE_ORDER_BY = "ORDER BY written_at, write_id"

_WRITES = f"""(
    SELECT DISTINCT *, {json_object("body")} AS document, written_at + to_seconds(ttl_seconds) AS expiry,
        ttl_seconds IS NULL OR {RUN_TIME} < expiry AS fresh
    FROM cache_writes
)"""
_LATEST_WRITES = f"""(
    SELECT * FROM {_WRITES} WHERE written_at <= {RUN_TIME}
    QUALIFY row_number() OVER (PARTITION BY cache_key ORDER BY {_WRITE_ORDER_DESC}) = 1
)"""

SENSOR_WRITES = f"""(
    SELECT *, substr(cache_key, 9) AS sensor_code FROM {_WRITES}
    WHERE starts_with(cache_key, 'reading:') AND document IS NOT NULL
)"""
_FIELDS = {
    "reading": ("reading", json_number("document", "reading")),
    "unit": ("unit", json_string("document", "unit")),
    "updated_at": ("updatedAt", json_string("document", "updatedAt")),
    "author": ("meta", json_string("document", "meta.author")),
}
STORED_FIELDS = ", ".join(
    f"last({value} {WRITE_ORDER_BY}) FILTER (json_exists(document, '$.{key}')) AS {name}"
    for name, (key, value) in _FIELDS.items()
)
_BODY_IS_COMPLETE = " AND ".join(
    f"({name} IS NOT DISTINCT FROM last({value} {WRITE_ORDER_BY}))"
    for name, (_, value) in _FIELDS.items()
)

STORE_CACHE_COMPARISON = f"""
SELECT sensor_code, {STORED_FIELDS}, last(body {WRITE_ORDER_BY}) AS cached_body, max(written_at) AS cached_at,
    {_BODY_IS_COMPLETE} AS cache_complete
FROM {SENSOR_WRITES} GROUP BY sensor_code
"""

LOOKUPS_WITH_SOURCE = f"""
WITH candidates AS (
    SELECT 1 AS preference, 'cache' AS source, * FROM {_LATEST_WRITES} WHERE fresh AND document IS NOT NULL
    UNION ALL BY NAME
    SELECT 2 AS preference, 'db' AS source, * FROM {SENSOR_WRITES} WHERE written_at <= {RUN_TIME}
    UNION ALL BY NAME
    SELECT 3 AS preference, 'none' AS source, cache_key FROM {_LATEST_WRITES}
)
SELECT cache_key, source, write_id,
    {json_number("document", "reading")} AS reading, {json_string("document", "unit")} AS unit
FROM candidates WHERE starts_with(cache_key, 'reading:')
QUALIFY row_number() OVER (
    PARTITION BY cache_key
    ORDER BY preference, {parse_instant(json_string("document", "updatedAt"))} DESC NULLS LAST, {_WRITE_ORDER_DESC}
) = 1
"""

KEY_FRESHNESS = f"""
SELECT * EXCLUDE (refresh), CASE WHEN NOT alive OR ttl_left < refresh / 5 THEN 'out-of-sync'
    WHEN ttl_left < 3 * refresh / 5 THEN 'partial' ELSE 'full' END AS sync_status
FROM (
    SELECT cache_key, body IS NOT NULL AND fresh AS alive,
        CASE WHEN alive THEN (epoch_us(expiry) - epoch_us({RUN_TIME})) // 1000000 ELSE 0 END AS ttl_left,
        CASE WHEN alive THEN {json_string("document", "data_version")} END AS data_version,
        coalesce(CASE WHEN alive THEN json_array_length(document, '$.data') END, 0)::INT AS data_count,
        coalesce(nullif({json_number("document", "refresh_interval_sec")}, 0), 3600) AS refresh
    FROM {_LATEST_WRITES}
)
"""

PURGE_OUTCOMES = f"""
SELECT cache_key, write_id,
    CASE WHEN w.body IS NULL THEN 'deleted' WHEN NOT fresh THEN 'expired'
        WHEN starts_with(cache_key, 'agri:') THEN 'flushed' ELSE 'kept' END AS outcome,
    CASE WHEN outcome = 'kept' THEN w.body END AS body, CASE WHEN outcome = 'kept' THEN expiry END AS expires_at
FROM {_LATEST_WRITES} w
"""

CROP_SNAPSHOT_ROWS = f"""
SELECT cache_key, list_index, string_split(cache_key, ':')[2] AS farm_id, string_split(cache_key, ':')[3] AS crop,
    {json_string("element", "sensorId")} AS sensor_code, {json_number("element", "reading")} AS reading,
    {json_string("document", "data_version")} AS data_version
FROM (
    SELECT *, json_extract(document, '$.data[' || list_index || ']') AS element
    FROM (
        SELECT *, unnest(range(json_array_length(document, '$.data')::BIGINT))::INT AS list_index
        FROM {_LATEST_WRITES} WHERE fresh AND starts_with(cache_key, 'agri:')
    )
)
"""

DEVICE_LOOKUPS = f"""
WITH newest AS (
    SELECT device_id, doc_id, farm_id, ts, {nan_to_null("sensor.temp_c")} AS temp_c,
        {nan_to_null("sensor.moisture")} AS moisture, {nan_to_null("sensor.humidity")} AS humidity
    FROM farm_readings QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY ingested_at DESC, doc_id DESC) = 1
), devices AS (
    SELECT device_id, bool_or(crop IS NOT DISTINCT FROM 'Barley') AS is_early
    FROM sensors WHERE device_id IS NOT NULL GROUP BY device_id
), courses(is_early, lookup_no, origin, seconds) AS (
    VALUES (true, 1, 'database', 30), (true, 2, 'cache', 10), (true, 3, 'database', 30),
        (false, 2, 'database', 30), (false, 3, 'cache', 20)
)
SELECT lookup_no, device_id, if(doc_id IS NULL, 'none', origin) AS source,
    if(doc_id IS NULL, NULL, seconds) AS ttl_left, newest.* EXCLUDE (device_id)
FROM devices JOIN courses USING (is_early) LEFT JOIN newest USING (device_id)
"""
