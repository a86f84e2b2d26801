"""DuckDB SQL reference queries for the handheld jobs."""

from agrilake.plans.sql_fragments import decimal, parse_instant

_ENVELOPES = "(SELECT DISTINCT ON (envelope_id) * FROM sync_envelopes)"
_RECORD_ORDER_BY = "ORDER BY received_at, envelope_id, list_index"
RECORD_ORDER_BY_DESC = "ORDER BY received_at DESC, envelope_id DESC, list_index DESC"

RECORDS = f"""(
    SELECT envelope_id, received_at, metadata.author AS author, metadata.last_sync AS last_sync,
        metadata.uuid_source AS uuid_source, len(records) AS record_count, list_index::INT AS list_index,
        r.id AS record_id, r.sensor_code AS sensor_code, r.reading AS reading, r.ts AS ts, r.notes AS notes,
        r.tags AS tags, {parse_instant("r.ts")} AS measured_at
    FROM (SELECT *, unnest(records) AS r, unnest(range(len(records))) AS list_index FROM {_ENVELOPES})
)"""

REPLACED_RECORDS = f"""
WITH batches AS (SELECT * FROM {RECORDS} WHERE list_index < 10),
applied AS (
    SELECT envelope_id,
        row_number() OVER (PARTITION BY metadata.author ORDER BY received_at DESC, envelope_id DESC) = 1 AS is_last
    FROM {_ENVELOPES}
    WHERE metadata.author IS NOT NULL AND envelope_id NOT IN (SELECT envelope_id FROM batches WHERE measured_at IS NULL)
)
SELECT author, record_id, sensor_code, reading, measured_at, notes, envelope_id, last_sync, uuid_source
FROM batches JOIN applied USING (envelope_id) WHERE record_id <= 10 OR (record_id > 10 AND is_last)
QUALIFY row_number() OVER (PARTITION BY author, record_id {RECORD_ORDER_BY_DESC}) = 1
"""

_LAST_VALUES = ", ".join(
    f"last({name} {_RECORD_ORDER_BY}) FILTER ({name} IS NOT NULL) AS {name}"
    for name in ("sensor_code", "reading", "measured_at", "notes", "tags")
)

MERGED_RECORDS = f"""
SELECT author, record_id, {_LAST_VALUES}, last(envelope_id {_RECORD_ORDER_BY}) AS last_envelope_id, count(*) AS update_count
FROM {RECORDS} WHERE author IS NOT NULL AND record_id IS NOT NULL GROUP BY 1, 2
"""

BATCH_VALIDATION_RESULTS = f"""
SELECT envelope_id, metadata.author AS author, coalesce(len(records), 0)::INT AS record_count,
    coalesce(len([r FOR r IN records IF r.ts IS NULL OR NOT ends_with(r.ts, 'Z')]), 0)::INT AS bad_time_count,
    CASE WHEN record_count <> 10 THEN 'wrong_count' WHEN metadata IS NULL THEN 'no_metadata'
        WHEN bad_time_count > 0 THEN 'bad_timestamp' ELSE 'accepted' END AS verdict,
    CASE WHEN verdict = 'accepted' THEN 10 ELSE 0 END AS inserted_docs
FROM {_ENVELOPES}
"""

RECORDS_WITH_BATCH_MEAN = f"""
SELECT envelope_id, list_index, record_id, sensor_code, reading, author, last_sync,
    sum(coalesce(reading, 0)) OVER (PARTITION BY envelope_id) / 10 AS batch_mean
FROM {RECORDS} WHERE record_count >= 10 AND list_index < 10
"""

AUTHOR_RECONCILIATION = f"""
WITH counting AS (
    SELECT *, record_id BETWEEN 1 AND 10 AS expected FROM {RECORDS}
    QUALIFY row_number() OVER (PARTITION BY author, record_id {RECORD_ORDER_BY_DESC}) = 1
), authors AS (
    SELECT author, coalesce(list(record_id) FILTER (expected), []) AS found,
        count(*) FILTER (NOT expected) AS extra_count,
        avg(reading) FILTER (expected) AS mean_reading, max(measured_at) FILTER (expected) AS latest_at
    FROM (SELECT DISTINCT metadata.author AS author FROM sync_envelopes) LEFT JOIN counting USING (author)
    WHERE author IS NOT NULL GROUP BY author
)
SELECT author, len(found)::INT AS found_count,
    [id FOR id IN range(1, 11) IF NOT list_contains(found, id)] AS missing_ids,
    extra_count, CASE WHEN found_count = 10 AND extra_count = 0 THEN 'ok' ELSE 'mismatch' END AS status,
    mean_reading, latest_at
FROM authors
"""

DRY_SOIL_ALERTS = f"""
SELECT record_id, field_id, crop,
    try_cast(sign(total) * (((200 * abs(total) + samples) * 1000000)::HUGEINT // (2000000 * samples))::BIGINT * 0.01
        AS DECIMAL(5, 2)) AS avg_moisture,
    true AS alert_flag
FROM (
    SELECT *, list_sum([{decimal("s")} FOR s IN sensor_readings]) AS total, list_count(sensor_readings) AS samples
    FROM field_records
) WHERE total < 12 * samples
"""

_RECORD_RULES = {
    "sensor_readings": "len(sensor_readings) = 5 AND list_count(sensor_readings) = 5",
    "crop_photo": r"regexp_matches(crop_photo, '(?i)\.(jpg|jpeg|png|webp)$')",
    "farmer_note": r"regexp_matches(farmer_note, '[^ \t\r\n]')",
    "gps": "abs(gps.lat) <= 90 AND abs(gps.lng) <= 180",
    "taken_at": "taken_at IS NOT NULL",
}

RECORD_RULE_RESULTS = "UNION ALL".join(f"""
SELECT '{name}' AS rule_name, count(*) FILTER (holds) AS passed_count, count(*) FILTER (NOT holds) AS failed_count,
    min(record_id) FILTER (NOT holds) AS first_failed_id, failed_count = 0 AS passed
FROM (SELECT record_id, ({rule}) IS TRUE AS holds FROM field_records)
""" for name, rule in _RECORD_RULES.items())

LATEST_UPLOAD_RECORDS = f"""
SELECT author, list_index, envelope_id, last_sync, record_id, sensor_code, reading, ts, notes,
    count(*) OVER (PARTITION BY author) AS verified_count
FROM {RECORDS}
WHERE record_id BETWEEN 1 AND 10 AND author IS NOT NULL AND envelope_id IN (
    SELECT last(envelope_id ORDER BY received_at, envelope_id) FROM sync_envelopes GROUP BY metadata.author
)
"""
