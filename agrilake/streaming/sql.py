"""DuckDB reference queries for the output of each streaming job after all input has been processed."""

from agrilake.plans.cache.sql import WRITE_ORDER_BY, SENSOR_WRITES, STORED_FIELDS
from agrilake.plans.readings.sql import VALIDATED_POSTS, MEANS, READINGS
from agrilake.plans.sql_fragments import LATEST_SENSORS, parse_instant
from agrilake.plans.stations.sql import build_rollup_ctes

ACCEPTED_READINGS = f"""
SELECT post_id, device_id, farm_id, temp_c, moisture, humidity, lat, lon, note, measured_at, received_at AS ingested_at
FROM {VALIDATED_POSTS} WHERE len(errors) = 0
"""

SENSOR_STORE = f"""
SELECT sensor_code, {STORED_FIELDS}, count(*) AS write_count, last(write_id {WRITE_ORDER_BY}) AS last_write_id
FROM {SENSOR_WRITES} GROUP BY sensor_code
"""

RUNNING_FARM_STATS = f"""
SELECT farm_id, count(*) AS reading_count, {MEANS}, max(measured_at) AS last_reading_at
FROM {READINGS} WHERE farm_id IS NOT NULL GROUP BY farm_id
"""

HOURLY_WITH_DAILY_ROLLUPS = f"""{build_rollup_ctes()}
SELECT h.station_id, timezone('UTC', hour_start) AS hour_start, h.avg_temperature_c, h.max_temperature_c,
    h.min_temperature_c, h.avg_humidity_percent, h.total_rainfall_mm AS rainfall_mm, h.observation_count,
    d.avg_temperature_c AS day_temperature_c, d.total_rainfall_mm AS day_rainfall_mm
FROM hours h JOIN days d ON d.station_id = h.station_id AND d.obs_date = h.hour_start::DATE
"""

_PERIOD_METRIC_COLUMNS = "avg_temperature_c, total_rainfall_mm, avg_humidity_percent, observation_count, last_ingest_time"

DAILY_AND_MONTHLY_ROLLUPS = f"""{build_rollup_ctes()}
SELECT station_id, 'day' AS grain, obs_date AS period_start, {_PERIOD_METRIC_COLUMNS} FROM days
UNION ALL
SELECT station_id, 'month', month_start, {_PERIOD_METRIC_COLUMNS} FROM months
"""

UNIQUE_OBSERVATIONS = """
SELECT * EXCLUDE (api_request_id, etl_batch_id) FROM weather_observations
QUALIFY row_number() OVER (
    PARTITION BY observation_id
    ORDER BY ingest_time_utc DESC, source_timestamp DESC, temperature_c DESC NULLS LAST, rainfall_mm DESC NULLS LAST,
        humidity_percent DESC NULLS LAST, wind_speed_ms DESC NULLS LAST, pressure_pa DESC NULLS LAST,
        observed_at DESC, station_id DESC
) = 1
"""

RUNNING_SHARD_INDEX = f"""
SELECT 'readings_' || coalesce(farm_id, 'UNKNOWN') || '_' || left(ts_utc, 10) AS shard, count(*) AS doc_count,
    count(*) FILTER (battery_v < 3.6) AS low_battery_count, max(reading_id) AS last_reading_id
FROM soil_readings JOIN {LATEST_SENSORS} USING (sensor_id) WHERE ts_utc <> '' GROUP BY 1
"""

SENSOR_OUTAGES = f"""
SELECT sensor_id, moment AS silent_from, lead(moment) OVER (PARTITION BY sensor_id ORDER BY moment) AS silent_until,
    (epoch_us(silent_until) - epoch_us(moment)) // 1000000 AS gap_seconds
FROM (SELECT DISTINCT sensor_id, {parse_instant("ts_utc")} AS moment FROM soil_readings)
WHERE sensor_id IS NOT NULL AND moment IS NOT NULL
QUALIFY epoch_us(silent_until) - epoch_us(moment) > 6 * 3600e6
"""
