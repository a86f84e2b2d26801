"""DuckDB SQL reference queries for the graph jobs."""

PATHS = """(
    SELECT f.node_id AS farm_node_id, d.node_id AS device_node_id, r.node_id AS reading_node_id,
        f.props AS farm, d.props AS device, r.props AS reading, has.edge_id AS has_edge_id, gen.edge_id AS gen_edge_id
    FROM graph_nodes f
    JOIN graph_edges has ON has.src_id = f.node_id AND has.rel_type = 'HAS_DEVICE'
    JOIN graph_nodes d ON d.node_id = has.dst_id
    JOIN graph_edges gen ON gen.src_id = d.node_id AND gen.rel_type = 'GENERATES'
    JOIN graph_nodes r ON r.node_id = gen.dst_id
    WHERE f.node_label = 'Farm' AND d.node_label = 'Device' AND r.node_label = 'Reading'
)"""

_EDGES_WITH_ENDPOINTS = "graph_edges e JOIN graph_nodes s ON s.node_id = e.src_id JOIN graph_nodes d ON d.node_id = e.dst_id"


def _last_non_null(name: str) -> str:
    return f"last(props.{name} ORDER BY n.node_id) FILTER (props.{name} IS NOT NULL)"


ENTITIES = f"""
SELECT node_label, props.id AS business_id, min(n.node_id) AS node_id, count(*) AS merged_nodes,
    {_last_non_null("name")} AS name, {_last_non_null("location")} AS location, {_last_non_null("type")} AS device_type,
    {_last_non_null("model")} AS model, {_last_non_null("metric")} AS metric, {_last_non_null("unit")} AS unit,
    {_last_non_null("value")} AS reading_value, {_last_non_null("temp_c")} AS temp_c, {_last_non_null("moisture")} AS moisture,
    {_last_non_null("humidity")} AS humidity, {_last_non_null("ts")} AS ts
FROM graph_nodes n WHERE node_label IS NOT NULL AND props.id <> '' GROUP BY 1, 2
"""

RELATIONSHIPS = f"""
SELECT s.node_label AS src_label, s.props.id AS src_key, rel_type, d.node_label AS dst_label, d.props.id AS dst_key,
    min(edge_id) AS first_edge_id, count(*) AS edge_count
FROM {_EDGES_WITH_ENDPOINTS}
WHERE src_label IS NOT NULL AND dst_label IS NOT NULL AND src_key <> '' AND dst_key <> '' GROUP BY ALL
"""

DEGREES_WITHOUT_FARMS = """
WITH farms AS (SELECT node_id FROM graph_nodes WHERE node_label = 'Farm'),
edges AS (SELECT *, src_id IN (FROM farms) OR dst_id IN (FROM farms) AS lost FROM graph_edges)
SELECT node_id, node_label,
    (SELECT count(*) FROM edges WHERE src_id = node_id AND NOT lost) AS out_edges,
    (SELECT count(*) FROM edges WHERE dst_id = node_id AND NOT lost) AS in_edges,
    (SELECT count(*) FROM edges WHERE src_id = node_id AND lost)
        + (SELECT count(*) FROM edges WHERE dst_id = node_id AND lost) AS lost_edges
FROM graph_nodes WHERE node_label IS DISTINCT FROM 'Farm'
"""

NUMBERED_PATHS = f"""
SELECT row_number() OVER (
        ORDER BY farm.name NULLS LAST, device.id NULLS LAST, reading.ts NULLS LAST, gen_edge_id, has_edge_id
    ) AS seq_no,
    farm.id AS farm_id, farm.name AS farm_name, device.id AS device_id, device.type AS device_type,
    reading.id AS reading_key, reading.metric AS metric,
    coalesce(reading.value, reading.temp_c, reading.moisture, reading.humidity) AS reading_value,
    reading.unit AS unit, reading.ts AS ts
FROM {PATHS}
"""

COUNTS_PER_FARM = f"""
SELECT n.node_id AS farm_node_id, n.props.id AS farm_id, coalesce(devices, 0) AS device_count,
    coalesce(paths, 0) AS path_count, coalesce(readings, 0) AS reading_count
FROM graph_nodes n
LEFT JOIN (
    SELECT src_id, count(DISTINCT dst_id) AS devices FROM {_EDGES_WITH_ENDPOINTS}
    WHERE rel_type = 'HAS_DEVICE' AND d.node_label = 'Device' GROUP BY 1
) owned ON owned.src_id = n.node_id
LEFT JOIN (
    SELECT farm_node_id, count(*) AS paths, count(DISTINCT reading_node_id) AS readings FROM {PATHS} GROUP BY 1
) reached ON reached.farm_node_id = n.node_id
WHERE n.node_label = 'Farm'
"""

# Properties are omitted because JSON serialization differs between engines.
TRIPLE_ENDPOINTS = f"""
SELECT edge_id, rel_type, src_id, s.node_label AS src_label, s.props.id AS src_key,
    dst_id, d.node_label AS dst_label, d.props.id AS dst_key
FROM {_EDGES_WITH_ENDPOINTS}
"""
