"""DuckDB SQL equivalents of the data lake loads."""

from agrilake.plans.graph.sql import PATHS
from agrilake.plans.handhelds.sql import RECORD_ORDER_BY_DESC, RECORDS
from agrilake.plans.sql_fragments import RUN_TIME, iso_millis, payload_entries, to_utc

HANDHELD_DOCUMENTS = f"""
SELECT author,
    'idx_' || coalesce(nullif(record_id, 0)::VARCHAR, nullif(sensor_code, ''), nullif(ts, ''), {iso_millis(RUN_TIME)})
        AS lake_id,
    record_id, sensor_code, reading, ts, notes, list_append(coalesce(tags, ['tablet']), 'author:' || author) AS tags,
    'IndexedDB' AS source_db, {RUN_TIME} AS ingested_at
FROM {RECORDS} WHERE author IS NOT NULL QUALIFY row_number() OVER (PARTITION BY author, lake_id {RECORD_ORDER_BY_DESC}) = 1
"""

GRAPH_DOCUMENTS = f"""
SELECT 'neo4j_' || coalesce(
        nullif(p.reading.id, ''),
        coalesce(nullif(p.farm.id, ''), nullif(p.farm.name, ''), 'farm')
            || '_' || coalesce(nullif(p.device.id, ''), nullif(p.device.type, ''), 'device')
            || '_' || strftime({to_utc(f"coalesce(p.reading.ts, {RUN_TIME})")}, '%Y-%m-%dT%H:%M:%SZ')
    ) AS lake_id,
    struct_pack(id := p.farm.id, name := p.farm.name, location := p.farm.location) AS farm,
    struct_pack(id := p.device.id, type := p.device.type, model := p.device.model) AS device,
    struct_pack(
        id := p.reading.id, metric := p.reading.metric, unit := p.reading.unit, value := p.reading.value,
        temp_c := p.reading.temp_c, moisture := p.reading.moisture, humidity := p.reading.humidity, ts := p.reading.ts
    ) AS reading,
    'Neo4j' AS source_db, ['graph'] AS tags, {RUN_TIME} AS ingested_at
FROM {PATHS} p
QUALIFY row_number() OVER (
    PARTITION BY lake_id ORDER BY reading_node_id DESC, device_node_id DESC, farm_node_id DESC
) = 1
"""

COMBINED_DOCUMENTS = f"""
SELECT 'neo4j_' || nullif(reading.id, '') AS lake_id, 'Neo4j' AS source_db,
    coalesce(nullif(farm.name, ''), 'Unknown Farm') AS farm_name,
    coalesce(nullif(device.type, ''), 'Unknown Device') AS device_type,
    coalesce(nullif(reading.unit, ''), 'unknown') AS unit,
    NULL::VARCHAR AS author, NULL::VARCHAR AS sensor_code, coalesce(reading.value, 0) AS reading_value
FROM {PATHS}
QUALIFY lake_id IS NULL OR row_number() OVER (PARTITION BY lake_id ORDER BY gen_edge_id DESC, has_edge_id DESC) = 1
UNION ALL
SELECT 'idx_' || author || '_' || record_id AS lake_id, 'IndexedDB', NULL, NULL, NULL, author, sensor_code, reading
FROM {RECORDS} QUALIFY lake_id IS NULL OR row_number() OVER (PARTITION BY lake_id {RECORD_ORDER_BY_DESC}) = 1
"""

EXPORTED_WEATHER_DOCUMENTS = f"""
SELECT * EXCLUDE (metadata), 'field_ops' AS team, 'export_job' AS author,
    metadata.source_database AS source_database, metadata.etl_batch_id AS etl_batch_id
FROM (
    SELECT 'raw_observations' AS collection, payload_id, -1 AS list_index, city, NULL::DATE AS obs_date, metadata
    FROM weather_payloads WHERE daily IS NOT NULL
    UNION ALL
    SELECT 'enriched_observations', payload_id, list_index, city, moment, metadata FROM {payload_entries("daily")}
)
"""

MARKED_PAYLOADS = f"""
SELECT payload_id, city, (p.metadata.team = 'irrigation') IS TRUE AS marked,
    CASE WHEN marked THEN struct_update(p.metadata, load_mode := 'incremental', warehouse_load_time := {RUN_TIME})
        ELSE p.metadata END AS metadata
FROM weather_payloads p
"""
