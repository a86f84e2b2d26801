"""DuckDB reference queries for the weather archive jobs."""

from agrilake.plans.sql_fragments import (
    latest_payload_entries,
    decimal,
    mean_half_even,
    payload_entries,
)

_DAILY_MEASURES = ("temperature_2m_max", "temperature_2m_min", "precipitation_sum")
_HOURLY_MEASURES = (
    "temperature_2m",
    "relative_humidity_2m",
    "precipitation",
    "wind_speed_10m",
    "wind_gusts_10m",
)
_DAILY_ENTRIES = payload_entries("daily", *_DAILY_MEASURES)


def _latest_daily_payloads(partition_by: str) -> str:
    return f"""(
    SELECT * FROM weather_payloads WHERE daily IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {partition_by} ORDER BY fetched_at DESC, payload_id DESC) = 1
)"""


DAYS_BY_OWNER = f"""
SELECT payload_id, list_index, city, metadata.team AS team, moment AS obs_date,
    temperature_2m_max AS temp_max_c, temperature_2m_min AS temp_min_c, (temp_max_c + temp_min_c) / 2 AS temp_avg_c,
    precipitation_sum AS precip_mm,
    CASE WHEN precip_mm IS NULL THEN 'unknown' WHEN precip_mm = 0 THEN 'dry' WHEN precip_mm < 2 THEN 'light'
        WHEN precip_mm < 10 THEN 'moderate' ELSE 'heavy' END AS precip_category
FROM {_DAILY_ENTRIES} WHERE payload_id IN (SELECT payload_id FROM {_latest_daily_payloads("city, metadata.team")})
"""

TEAM_AVERAGES = f"""
SELECT coalesce(moment::VARCHAR, 'overall') AS scope, count(*) AS row_count,
    avg(coalesce((temperature_2m_max + temperature_2m_min) / 2, 0)) AS avg_temperature_c,
    avg(coalesce(precipitation_sum, 0)) AS avg_rainfall_mm
FROM {_DAILY_ENTRIES} WHERE metadata.team = 'agronomy' GROUP BY ROLLUP (moment)
"""

LATEST_SERIES = f"""
WITH series AS (
    SELECT payload_id, list(struct_pack(
        obs_date := moment, max_temp_c := coalesce(temperature_2m_max, 0),
        min_temp_c := coalesce(temperature_2m_min, 0), precip_mm := coalesce(precipitation_sum, 0)
    ) ORDER BY moment, list_index) AS entries
    FROM {_DAILY_ENTRIES} GROUP BY payload_id
)
SELECT city, payload_id, metadata.etl_batch_id AS etl_batch_id, coalesce(len(entries), 0)::INT AS day_count,
    coalesce(entries, []) AS series, 600 AS ttl_seconds
FROM {_latest_daily_payloads("city")} LEFT JOIN series USING (payload_id)
"""

DAILY_HISTORY = f"""
WITH entries AS {_DAILY_ENTRIES},
ranges AS (
    SELECT city, fetched_at, payload_id, min(moment) AS first_day, max(moment) AS last_day FROM entries GROUP BY ALL
)
SELECT payload_id, list_index, city, moment AS obs_date, temperature_2m_max AS temp_max_c,
    temperature_2m_min AS temp_min_c, precipitation_sum AS precipitation_mm
FROM entries e
WHERE NOT EXISTS (
    SELECT 1 FROM ranges r
    WHERE r.city = e.city AND e.moment BETWEEN r.first_day AND r.last_day
        AND (r.fetched_at > e.fetched_at OR (r.fetched_at = e.fetched_at AND r.payload_id > e.payload_id))
)
"""

TRAILING_YEAR_MONTHS = f"""
SELECT city, date_trunc('month', obs_date)::DATE AS month_start,
    avg(coalesce(temp_max_c, 0)) AS avg_temp_max_c, avg(coalesce(temp_min_c, 0)) AS avg_temp_min_c,
    sum(coalesce(precipitation_mm, 0)) AS total_precipitation_mm, count(*) AS rows_loaded, 'overwrite' AS load_mode
FROM (SELECT *, max(obs_date) OVER (PARTITION BY city) AS newest FROM ({DAILY_HISTORY}))
WHERE obs_date >= (newest - INTERVAL 1 YEAR)::DATE + (strftime(newest, '%m-%d') = '02-29')::INT
GROUP BY 1, 2
"""

HOURLY_ROWS = f"""
SELECT payload_id, list_index, city, place.state AS state, moment AS local_time, moment::DATE AS obs_date,
    temperature_2m AS temperature_c, temperature_2m * 9 / 5 + 32 AS temperature_f,
    relative_humidity_2m AS humidity_percent, coalesce(precipitation, 0) AS rainfall_mm,
    wind_speed_10m AS wind_speed_mps, coalesce(wind_gusts_10m, 0) AS wind_gust_mps,
    coalesce(metadata.api_request_id, '') AS api_request_id, metadata.etl_batch_id AS etl_batch_id
FROM {payload_entries("hourly", *_HOURLY_MEASURES)}
"""

CITY_MONTHS = f"""
SELECT city, date_trunc('month', moment)::DATE AS month_start, avg(temperature_2m) AS avg_temp_c,
    sum(coalesce(precipitation, 0)) AS total_rain_mm, count(*) AS rows_loaded,
    'weather:' || lower(city) || ':monthly' AS cache_key
FROM {latest_payload_entries("hourly", *_HOURLY_MEASURES)} GROUP BY 1, 2
"""

SOIL_DAYS = f"""
SELECT city, moment::DATE AS report_date,
    {mean_half_even(f"sum({decimal('rain')})", "1", 2)} AS total_rain,
    {mean_half_even(f"max({decimal('temperature_2m')})", "1", 1)} AS max_temp,
    {mean_half_even(f"min({decimal('temperature_2m')})", "1", 1)} AS min_temp,
    {mean_half_even(f"sum({decimal('temperature_2m')})", "count(temperature_2m)", 1)} AS avg_temp,
    {mean_half_even(f"sum({decimal('soil_moisture')})", "count(soil_moisture)", 4)} AS soil_moisture,
    {mean_half_even(f"max({decimal('relative_humidity_2m')})", "1", 1)} AS peak_humidity
FROM {latest_payload_entries("soil", "rain", "temperature_2m", "soil_moisture", "relative_humidity_2m")}
GROUP BY 1, 2
"""

SOIL_DAY_KEYS = f"""
SELECT 'weather:' || report_date::VARCHAR || ':' || city AS cache_key, report_date, total_rain,
    max_temp AS temp_high, min_temp AS temp_low, soil_moisture, peak_humidity, 3600 AS ttl_seconds
FROM ({SOIL_DAYS}) QUALIFY row_number() OVER (PARTITION BY city ORDER BY report_date DESC) <= 7
"""

AVERAGES_BY_GRAIN = f"""
SELECT city, grain, date_trunc(grain, moment)::DATE AS period_start, count(*)::INT AS day_count,
    avg((temperature_2m_max + temperature_2m_min) / 2) AS avg_temperature_c, avg(precipitation_sum) AS avg_rainfall_mm
FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM {latest_payload_entries("daily", *_DAILY_MEASURES)})
GROUP BY 1, 2, 3
"""
