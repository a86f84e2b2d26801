"""Explicit input schemas. Schema inference is never used for files or streams."""

SENSORS = """
    row_no bigint, sensor_id bigint, device_id string, farm_id string, crop string,
    lat double, lon double, model string, extra string
"""

SOIL_READINGS = """
    reading_id bigint, sensor_id bigint, ts_utc string,
    soil_moisture double, temp_c double, battery_v double, extra string
"""

READING_POSTS = "post_id bigint, received_at timestamp, body string"

FARM_READINGS = """
    doc_id bigint, device_id string, farm_id string,
    sensor struct<temp_c: double, moisture: double, humidity: double>,
    gps struct<lat: double, lon: double>,
    note string, ts string, ingested_at timestamp
"""

SYNC_ENVELOPES = """
    envelope_id bigint, received_at timestamp,
    metadata struct<author: string, last_sync: string, uuid_source: string>,
    records array<struct<
        id: bigint, sensor_code: string, reading: double, ts: string, notes: string, tags: array<string>
    >>
"""

CACHE_WRITES = "write_id bigint, written_at timestamp, cache_key string, body string, ttl_seconds int"

_STATION_REPORTS = """
    array<struct<properties: struct<
        timestamp: string,
        station: string,
        temperature: struct<value: double>,
        precipitation_last_hour: struct<value: double>,
        relative_humidity: struct<value: double>,
        wind_speed: struct<value: double>,
        sea_level_pressure: struct<value: double>
    >>>
"""

STATION_FETCHES = f"""
    fetch_id bigint, source_timestamp timestamp, api_request_id string, etl_batch_id string,
    sync_type string, city string,
    place struct<state: string, latitude: double, longitude: double>,
    forecast array<struct<start_time: string, temperature: double>>,
    observations {_STATION_REPORTS},
    historical_observations {_STATION_REPORTS}
"""

WEATHER_OBSERVATIONS = """
    observation_id string, station_id string, observed_at timestamp,
    temperature_c double, rainfall_mm double, humidity_percent double, wind_speed_ms double, pressure_pa double,
    ingest_time_utc timestamp, source_timestamp timestamp, api_request_id string, etl_batch_id string
"""

PAYLOAD_PLACE = (
    "struct<state: string, latitude: double, longitude: double, timezone: string>"
)

PAYLOAD_METADATA_FIELDS = """
    team: string, source_database: string, api_request_id: string, etl_batch_id: string,
    load_mode: string, warehouse_load_time: timestamp
"""

PAYLOAD_CONTENT = f"""
    payload_id bigint, fetched_at timestamp, city string, place {PAYLOAD_PLACE},
    daily struct<
        time: array<string>, temperature_2m_max: array<double>, temperature_2m_min: array<double>,
        precipitation_sum: array<double>
    >,
    hourly struct<
        time: array<string>, temperature_2m: array<double>, relative_humidity_2m: array<double>,
        precipitation: array<double>, wind_speed_10m: array<double>, wind_gusts_10m: array<double>
    >,
    soil struct<
        time: array<string>, temperature_2m: array<double>, relative_humidity_2m: array<double>,
        rain: array<double>, soil_temperature: array<double>, soil_moisture: array<double>
    >
"""

WEATHER_PAYLOADS = f"{PAYLOAD_CONTENT}, metadata struct<{PAYLOAD_METADATA_FIELDS}>"
