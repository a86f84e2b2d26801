"""DuckDB SQL equivalents of the farm readings jobs."""

from agrilake.plans.sql_fragments import (
    RUN_TIME,
    decimal,
    mean_half_even,
    parse_instant,
    iso_millis,
    json_number,
    json_numeric,
    json_object,
    json_string,
    nan_to_null,
)

_MEASURES = {
    "temp_c": "sensor.tempC",
    "moisture": "sensor.moisture",
    "humidity": "sensor.humidity",
}
_POSTS = f"(SELECT DISTINCT post_id, received_at, {json_object('body')} AS document FROM reading_posts)"

READINGS = f"""(
    SELECT *, {parse_instant("ts")} AS measured_at, {", ".join(f"{nan_to_null(f'sensor.{m}')} AS {m}" for m in _MEASURES)}
    FROM farm_readings
)"""
MEANS = ", ".join(f"avg({name}) AS avg_{name}" for name in _MEASURES)

VALIDATED_POSTS = f"""(
    SELECT *, CASE WHEN document IS NULL THEN ['body'] ELSE [path FOR path IN [
        CASE WHEN coalesce(device_id, '') = '' THEN 'deviceId' END,
        CASE WHEN coalesce(farm_id, '') = '' THEN 'farmId' END,
        {", ".join(f"CASE WHEN {name} IS NULL THEN '{path}' END" for name, path in _MEASURES.items())},
        CASE WHEN lat IS NULL OR abs(lat) > 90 THEN 'gps.lat' END,
        CASE WHEN lon IS NULL OR abs(lon) > 180 THEN 'gps.lon' END,
        CASE WHEN measured_at IS NULL OR NOT ends_with(time_text, 'Z') THEN 'timestamp' END
    ] IF path IS NOT NULL] END AS errors
    FROM (
        SELECT *, trim({json_string("document", "deviceId")}, ' ') AS device_id,
            trim({json_string("document", "farmId")}, ' ') AS farm_id,
            {", ".join(f"{json_numeric('document', path)} AS {name}" for name, path in _MEASURES.items())},
            {json_numeric("document", "gps.lat")} AS lat, {json_numeric("document", "gps.lon")} AS lon,
            {json_string("document", "note")} AS note,
            {json_string("document", "timestamp")} AS time_text, {parse_instant("time_text")} AS measured_at
        FROM {_POSTS}
    )
)"""

POST_OUTCOMES = f"""
WITH checked AS {VALIDATED_POSTS}
SELECT post_id, true AS accepted, errors, device_id, farm_id, temp_c, moisture, humidity, lat, lon, measured_at
FROM checked WHERE len(errors) = 0
UNION ALL BY NAME
SELECT post_id, false AS accepted, errors FROM checked WHERE len(errors) > 0
"""

_TEXT_VALUE_COUNT = " + ".join(
    f"count({json_numeric('document', path)}) - count({json_number('document', path)})"
    for path in _MEASURES.values()
)
_INVALID_VALUE_COUNT = " + ".join(
    f"count(nullif(json_type(document, '$.{path}'), 'NULL')) - count({json_numeric('document', path)})"
    for path in _MEASURES.values()
)

POSTED_MEASURES_PER_FARM = f"""
SELECT {json_string("document", "farmId")} AS farm_id, count(*) AS post_count,
    {", ".join(f"avg({json_numeric('document', path)}) AS avg_{name}" for name, path in _MEASURES.items())},
    {_TEXT_VALUE_COUNT} AS text_values, {_INVALID_VALUE_COUNT} AS bad_values
FROM {_POSTS} WHERE farm_id IS NOT NULL GROUP BY 1
"""

_ROUNDED_MEANS = ", ".join(
    f"{m} := {mean_half_even(f'sum({decimal(m)})', f'count({m})', 2)}"
    for m in _MEASURES
)

FARM_STATS = f"""
SELECT farm_id, count(*) AS reading_count, struct_pack({_ROUNDED_MEANS}) AS averages,
    {iso_millis("max(measured_at)")} AS last_reading, max(ingested_at) AS last_ingested_at
FROM {READINGS} WHERE farm_id IS NOT NULL GROUP BY farm_id
"""

OVERALL_STATS = f"""
SELECT count(*) AS total, {MEANS}, max(measured_at) AS last_reading_at,
    last(doc_id ORDER BY measured_at, doc_id) FILTER (measured_at IS NOT NULL) AS last_doc_id,
    last(device_id ORDER BY measured_at, doc_id) FILTER (measured_at IS NOT NULL) AS last_device_id,
    max(ingested_at) AS last_ingested_at
FROM {READINGS}
"""

DEVICE_STATS = f"""
SELECT farm_id, device_id, count(*) AS total, {MEANS},
    max(ingested_at) AS last_ingested_at, max(measured_at) AS last_reading_at
FROM {READINGS} WHERE ingested_at >= TIMESTAMPTZ '2026-06-01 00:00:00+00' GROUP BY 1, 2
"""

LATEST_READINGS = f"""
SELECT (row_number() OVER (ORDER BY measured_at DESC, doc_id DESC))::INT AS recency_rank,
    doc_id, device_id, farm_id, measured_at, temp_c, moisture, humidity, note
FROM {READINGS} WHERE measured_at >= {RUN_TIME} - INTERVAL 24 HOUR QUALIFY recency_rank <= 50
"""

LAST_INGESTED_PER_FARM = f"""
SELECT farm_id, (row_number() OVER (PARTITION BY farm_id ORDER BY ingested_at DESC, doc_id DESC))::INT AS recency_rank,
    doc_id, device_id, ts, ingested_at, temp_c, moisture, humidity
FROM {READINGS} WHERE farm_id IS NOT NULL QUALIFY recency_rank <= 10
"""

LATEST_PER_DEVICE = f"""
SELECT 'reading:' || device_id AS cache_key, doc_id, farm_id, measured_at, temp_c, moisture, humidity, note
FROM {READINGS} WHERE device_id <> '' AND measured_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY measured_at DESC, doc_id DESC) = 1
"""

FLAT_READINGS = f"""
SELECT doc_id, coalesce(device_id, '') AS device_id, coalesce(farm_id, '') AS farm_id,
    coalesce(temp_c, 0) AS temp_c, coalesce(moisture, 0) AS moisture, coalesce(humidity, 0) AS humidity,
    coalesce({nan_to_null("gps.lat")}, 0) AS lat, coalesce({nan_to_null("gps.lon")}, 0) AS lon,
    coalesce(note, '') AS note, coalesce({iso_millis("measured_at")}, '') AS ts_iso
FROM {READINGS}
"""

SCHEMA_VIOLATIONS = r"""
SELECT doc_id, farm_id, [name FOR name IN [
    CASE WHEN device_id IS NULL THEN 'device_id_required' END,
    CASE WHEN farm_id IS NULL THEN 'farm_id_required' END,
    CASE WHEN ts IS NULL THEN 'ts_required' END,
    CASE WHEN NOT regexp_full_match(ts, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?Z') THEN 'ts_pattern' END,
    CASE WHEN gps IS NULL THEN 'gps_required' END,
    CASE WHEN gps IS NOT NULL AND (gps.lat IS NULL OR abs(gps.lat) > 90) THEN 'lat_invalid' END,
    CASE WHEN gps IS NOT NULL AND (gps.lon IS NULL OR abs(gps.lon) > 180) THEN 'lon_invalid' END
] IF name IS NOT NULL] AS violations
FROM farm_readings WHERE len(violations) > 0
"""

SEARCH_RESULTS = f"""
WITH matches AS (
    SELECT 1 AS search_id, 10 AS most, ingested_at AS clock_time, * FROM {READINGS}
    WHERE device_id = 'DV-0000002' AND ingested_at >= TIMESTAMPTZ '2026-06-01T00:00:00Z'
    UNION ALL SELECT 2, 10, ingested_at, * FROM {READINGS} WHERE farm_id = 'FM-00001' AND device_id = 'DV-0000001'
    UNION ALL SELECT 3, 500, measured_at, * FROM {READINGS} WHERE measured_at > TIMESTAMPTZ '2026-06-30T14:40:00Z'
    UNION ALL SELECT 4, 25, measured_at, * FROM {READINGS} WHERE farm_id = 'FM-00001' AND measured_at IS NOT NULL
)
SELECT search_id,
    (row_number() OVER (PARTITION BY search_id ORDER BY clock_time DESC, doc_id DESC))::INT AS recency_rank,
    doc_id, device_id, farm_id, clock_time, temp_c, moisture, humidity
FROM matches QUALIFY recency_rank <= most
"""
