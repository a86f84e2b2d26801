"""Brute-force DuckDB SQL reference queries that compute exact results for the insights jobs."""

from agrilake.plans.readings.sql import MEANS, READINGS
from agrilake.plans.sql_fragments import (
    LATEST_SENSORS,
    latest_payload_entries,
    parse_instant,
    to_utc,
)

NEAREST_VECTORS = """
WITH usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
), distances AS (
    SELECT q.vec_id AS query_id, c.vec_id AS neighbor_id,
        list_sum([(q.v[i] - c.v[i]) * (q.v[i] - c.v[i]) FOR i IN range(1, 65)]) AS distance
    FROM usable q, usable c
    WHERE q.vec_id IN (SELECT min(vec_id) FROM usable WHERE label IS NOT NULL GROUP BY label)
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY distance, neighbor_id))::INT AS neighbor_rank,
    neighbor_id, distance
FROM distances QUALIFY neighbor_rank <= 3
"""


def _min_max_scale(column: str) -> str:
    return f"coalesce(({column} - min({column}) OVER ()) / nullif(max({column}) OVER () - min({column}) OVER (), 0), 0)"


SCALED_CONDITIONS = f"""
SELECT farm_id, {_min_max_scale("avg_temp_c")} AS temp_scaled, {_min_max_scale("avg_moisture")} AS moisture_scaled,
    {_min_max_scale("avg_humidity")} AS humidity_scaled
FROM (SELECT farm_id, {MEANS} FROM {READINGS} GROUP BY farm_id)
WHERE farm_id IS NOT NULL AND avg_temp_c + avg_moisture + avg_humidity IS NOT NULL
"""

SIMILAR_FARMS = f"""
WITH farms AS MATERIALIZED ({SCALED_CONDITIONS}), distances AS (
    SELECT a.farm_id, b.farm_id AS neighbor_farm_id,
        pow(a.temp_scaled - b.temp_scaled, 2) + pow(a.moisture_scaled - b.moisture_scaled, 2)
            + pow(a.humidity_scaled - b.humidity_scaled, 2) AS distance
    FROM farms a, farms b
)
SELECT farm_id,
    (row_number() OVER (PARTITION BY farm_id ORDER BY farm_id <> neighbor_farm_id, distance, neighbor_farm_id))::INT
        AS neighbor_rank,
    neighbor_farm_id, distance
FROM distances QUALIFY neighbor_rank <= 3
"""

FARM_DAYS_WITH_RAIN = f"""
WITH farm_days AS (
    SELECT farm_id, {to_utc(parse_instant("ts_utc"))}::DATE AS obs_date,
        count(*) AS reading_count, avg(soil_moisture) AS avg_moisture
    FROM soil_readings JOIN {LATEST_SENSORS} USING (sensor_id)
    WHERE soil_moisture IS NOT NULL AND obs_date IS NOT NULL AND farm_id IS NOT NULL GROUP BY 1, 2
), cities AS (
    SELECT props.id AS farm_id, last(props.location ORDER BY node_id) AS city
    FROM graph_nodes WHERE node_label = 'Farm' AND props.location IS NOT NULL GROUP BY 1
)
SELECT farm_days.*, cities.city, precipitation_sum AS rain_mm
FROM farm_days LEFT JOIN cities USING (farm_id)
LEFT JOIN {latest_payload_entries("daily", "precipitation_sum")} w ON w.city = cities.city AND w.moment = obs_date
"""

# Ground truth for the sketch estimates.
EXACT_ACTIVE_DEVICES = f"""
SELECT grain, date_trunc(grain, {to_utc("ingested_at")})::DATE AS period_start, count(*) AS reading_count,
    count(DISTINCT nullif(device_id, '')) AS active_devices, count(DISTINCT nullif(farm_id, '')) AS active_farms
FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM farm_readings) GROUP BY 1, 2
"""

MOISTURE_VALUES_PER_FARM = f"""
SELECT farm_id, list(soil_moisture) AS moisture_values FROM soil_readings JOIN {LATEST_SENSORS} USING (sensor_id)
WHERE soil_moisture IS NOT NULL AND farm_id IS NOT NULL GROUP BY farm_id
"""

HELD_OUT_TEMPERATURES = f"""
WITH highs AS (
    SELECT city, moment AS obs_date, temperature_2m_max AS high
    FROM {latest_payload_entries("daily", "temperature_2m_max")} WHERE temperature_2m_max IS NOT NULL
)
SELECT today.city, today.obs_date, today.high AS actual_max_c, yesterday.high AS previous_max_c
FROM highs today JOIN highs yesterday ON today.city = yesterday.city AND today.obs_date = yesterday.obs_date + 1
WHERE today.obs_date >= DATE '2026-05-01'
"""
