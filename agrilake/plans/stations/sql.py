"""DuckDB SQL equivalents of the station jobs."""

from agrilake.plans.sql_fragments import parse_instant, to_utc


def build_rollup_ctes(
    source_relation: str = "weather_observations", group_key: str = "station_id"
) -> str:
    """Build a WITH clause that defines the `hours`, `days` and `months` rollups."""
    rollup_aggregates = """
        avg(avg_temperature_c) AS avg_temperature_c, sum(total_rainfall_mm) AS total_rainfall_mm,
        avg(avg_humidity_percent) AS avg_humidity_percent,
        max(max_temperature_c) AS max_temperature_c, min(min_temperature_c) AS min_temperature_c,
        sum(observation_count)::BIGINT AS observation_count, max(last_ingest_time) AS last_ingest_time"""
    return f"""
WITH hours AS (
    SELECT {group_key}, date_trunc('hour', {to_utc("observed_at")}) AS hour_start,
        avg(temperature_c) AS avg_temperature_c, max(rainfall_mm) AS total_rainfall_mm,
        avg(humidity_percent) AS avg_humidity_percent,
        max(temperature_c) AS max_temperature_c, min(temperature_c) AS min_temperature_c,
        count(*) AS observation_count, max(ingest_time_utc) AS last_ingest_time
    FROM {source_relation} WHERE temperature_c IS NOT NULL GROUP BY 1, 2
), days AS (
    SELECT {group_key}, hour_start::DATE AS obs_date, {rollup_aggregates} FROM hours GROUP BY 1, 2
), months AS (
    SELECT {group_key}, date_trunc('month', obs_date)::DATE AS month_start, {rollup_aggregates} FROM days GROUP BY 1, 2
)"""


def _latest_months_sql(partition_key: str) -> str:
    return f"""(
    SELECT * REPLACE (if(avg_humidity_percent > 100, 100, avg_humidity_percent) AS avg_humidity_percent)
    FROM months QUALIFY row_number() OVER (PARTITION BY {partition_key} ORDER BY month_start DESC) <= 12
)"""


def _to_celsius(value: str) -> str:
    return f"CASE WHEN {value} > 100 THEN {value} - 273.15 ELSE {value} END"


def _to_millimetres(value: str) -> str:
    return f"CASE WHEN {value} < 1 THEN {value} * 1000 ELSE {value} END"


_FETCHED_OBSERVATIONS = f"""(
    SELECT fetch_id, origin, list_index::INT AS list_index,
        coalesce(nullif(string_split(o.properties.station, '/')[-1], ''), 'unknown') AS station_id,
        date_trunc('second', {parse_instant("o.properties.timestamp")}) AS observed_at,
        {_to_celsius("o.properties.temperature.value")} AS temperature_c,
        {_to_millimetres("o.properties.precipitation_last_hour.value")} AS rainfall_mm,
        o.properties.relative_humidity.value AS humidity_percent,
        o.properties.wind_speed.value AS wind_speed_ms, o.properties.sea_level_pressure.value AS pressure_pa,
        source_timestamp, coalesce(api_request_id, '') AS api_request_id, etl_batch_id, city, NULL AS ingest_time_utc
    FROM (
        SELECT *, 'current' AS origin, unnest(observations) AS o, unnest(range(len(observations))) AS list_index
        FROM station_fetches
        UNION ALL
        SELECT *, 'historical', unnest(historical_observations), unnest(range(len(historical_observations)))
        FROM station_fetches
    )
    WHERE observed_at IS NOT NULL
)"""

CITY_OVERVIEWS = f"""{build_rollup_ctes(_FETCHED_OBSERVATIONS, "city")}
SELECT city, count(*)::INT AS period_months, max(month_start) AS latest_month,
    coalesce(sum(avg_temperature_c), 0) / count(*) AS avg_temperature_c,
    coalesce(sum(total_rainfall_mm), 0) AS total_rainfall_mm,
    coalesce(sum(avg_humidity_percent), 0) / count(*) AS avg_humidity_percent,
    sum(observation_count)::BIGINT AS observation_count
FROM {_latest_months_sql("city")} GROUP BY city
"""

FETCH_METRICS = f"""
WITH measured AS (
    SELECT fetch_id, sync_type, len(reports) AS observation_count,
        list_concat(
            [{_to_celsius("o.properties.temperature.value")} FOR o IN reports],
            [(f.temperature - 32) * 5 / 9 FOR f IN coalesce(forecast[1:7], [])]
        ) AS temperatures,
        [{_to_millimetres("o.properties.precipitation_last_hour.value")} FOR o IN reports] AS rainfalls,
        [o.properties.relative_humidity.value FOR o IN reports] AS humidities
    FROM (SELECT *, coalesce(observations, []) || coalesce(historical_observations, []) AS reports FROM station_fetches)
)
SELECT fetch_id, list_avg(temperatures) AS avg_temperature_c, list_sum(rainfalls) AS total_rainfall_mm,
    list_avg(rainfalls) AS avg_rainfall_mm, list_avg(humidities) AS avg_humidity_percent,
    observation_count::INT AS observation_count, list_count(temperatures)::INT AS temperature_count,
    list_count(rainfalls)::INT AS rainfall_count, list_count(humidities)::INT AS humidity_count,
    coalesce(sync_type, 'full') AS sync_type, 'enriched' AS transform_status
FROM measured
"""

FLAT_OBSERVATIONS = f"""
SELECT fetch_id, origin, list_index, station_id || '_' || epoch(observed_at)::BIGINT AS observation_id,
    * EXCLUDE (fetch_id, origin, list_index, city, ingest_time_utc)
FROM {_FETCHED_OBSERVATIONS}
"""

_AUDIT_COLUMNS = "count(*) OVER () AS rows_loaded, 'incremental' AS load_mode, 60 AS sync_interval_min"

STATION_DAYS = f"{build_rollup_ctes()} SELECT * EXCLUDE (last_ingest_time), {_AUDIT_COLUMNS} FROM days"

STATION_MONTHS = f"""{build_rollup_ctes()}
SELECT station_id, year(month_start)::INT AS obs_year, month(month_start)::INT AS obs_month,
    * EXCLUDE (station_id, month_start, last_ingest_time), {_AUDIT_COLUMNS}
FROM months
"""

MONTHLY_SNAPSHOT_CONTENT = f"""{build_rollup_ctes()}
SELECT 'weather:' || station_id || ':monthly_averages' AS cache_key, month_start,
    avg_temperature_c, total_rainfall_mm, avg_humidity_percent, observation_count,
    (count(*) OVER station)::INT AS period_months,
    coalesce(sum(avg_temperature_c) OVER station, 0) / period_months AS overall_temperature_c,
    coalesce(sum(total_rainfall_mm) OVER station, 0) AS overall_rainfall_mm,
    coalesce(sum(avg_humidity_percent) OVER station, 0) / period_months AS overall_humidity_percent
FROM {_latest_months_sql("station_id")} WINDOW station AS (PARTITION BY station_id)
"""

DAILY_SNAPSHOT_CONTENT = f"""{build_rollup_ctes()}
SELECT 'weather:' || station_id || ':daily_averages' AS cache_key, obs_date,
    (row_number() OVER (PARTITION BY station_id ORDER BY obs_date DESC))::INT AS day_rank,
    avg_temperature_c, total_rainfall_mm, avg_humidity_percent, 3600 AS refresh_interval_sec
FROM days QUALIFY day_rank <= 30
"""

DASHBOARD_MONTHS = f"""{build_rollup_ctes()}
SELECT station_id, month_start, strftime(month_start, '%b %Y') AS month_label,
    coalesce(total_rainfall_mm, 0) AS rainfall_mm,
    rainfall_mm / greatest(max(total_rainfall_mm) OVER station, 1) AS rain_intensity,
    avg(avg_temperature_c) OVER station * 9 / 5 + 32 AS overall_temperature_f,
    CASE WHEN overall_temperature_f > 75 THEN 'Sunny' WHEN overall_temperature_f > 60 THEN 'Partly Cloudy'
        WHEN overall_temperature_f > 45 THEN 'Cloudy' ELSE 'Cool' END AS description
FROM {_latest_months_sql("station_id")} WINDOW station AS (PARTITION BY station_id)
"""

DELIVERIES_PER_STATION = """
SELECT station_id, sum(deliveries)::BIGINT AS delivery_count, count(*) AS observation_count,
    count(*) FILTER (deliveries > 1) AS redelivered_count, count(*) FILTER (versions > 1) AS corrected_count,
    count(*) FILTER (first_delay > 24 * 3600) AS late_count, max(last_delay) AS max_delay_seconds
FROM (
    SELECT station_id, count(*) AS deliveries, min(delay) AS first_delay, max(delay) AS last_delay,
        count(DISTINCT [temperature_c, rainfall_mm, humidity_percent, wind_speed_ms, pressure_pa]) AS versions
    FROM (
        SELECT *, (floor(epoch(ingest_time_utc)) - floor(epoch(observed_at)))::BIGINT AS delay
        FROM weather_observations
    )
    GROUP BY station_id, observation_id
) GROUP BY station_id
"""

MONTHLY_COVERAGE = f"""
SELECT station_id, date_trunc('month', hour_start)::DATE AS month_start,
    count(*) FILTER (reports > 0) AS covered_hours,
    covered_hours / (day(last_day(min(hour_start)::DATE)) * 24) AS coverage,
    sum(counted) AS counted_rainfall_mm, sum(measured) AS measured_rainfall_mm, sum(reported) AS reported_rainfall_mm,
    sum(temperature_sum) / nullif(sum(reports), 0) AS weighted_temperature_c
FROM (
    SELECT station_id, date_trunc('hour', {to_utc("observed_at")}) AS hour_start,
        count(temperature_c) AS reports, sum(temperature_c) AS temperature_sum,
        max(rainfall_mm) FILTER (temperature_c IS NOT NULL) AS counted,
        max(rainfall_mm) AS measured, sum(rainfall_mm) AS reported
    FROM weather_observations GROUP BY 1, 2
) GROUP BY 1, 2
"""


def _station_overviews_sql(source_relation: str) -> str:
    return f"""{build_rollup_ctes(source_relation)}
SELECT station_id, count(*)::INT AS period_months, sum(observation_count)::BIGINT AS observation_count,
    avg(avg_temperature_c) AS avg_temperature_c, coalesce(sum(total_rainfall_mm), 0) AS total_rainfall_mm
FROM {_latest_months_sql("station_id")} GROUP BY station_id"""


_EARLY_OBSERVATIONS = "(FROM weather_observations WHERE ingest_time_utc < TIMESTAMPTZ '2026-06-01 00:00:00Z')"

SERVED_STATIONS = f"""
WITH cached AS (
    FROM ({_station_overviews_sql(_EARLY_OBSERVATIONS)})
    WHERE NOT starts_with(station_id, 'WX0001') AND station_id <> 'WX00002W'
), answers AS (
    SELECT 'cache' AS origin, 'full' AS status, * FROM cached
    UNION ALL
    SELECT 'warehouse', 'partial', * FROM ({_station_overviews_sql("weather_observations")})
    ANTI JOIN cached USING (station_id)
)
SELECT station_id, coalesce(origin, 'none') AS data_source, coalesce(status, 'out-of-sync') AS sync_status,
    period_months, observation_count, avg_temperature_c, total_rainfall_mm
FROM (SELECT station_id FROM weather_observations UNION SELECT 'WX-NONE') LEFT JOIN answers USING (station_id)
"""

TIER_SUMMARY = f"""
SELECT if(observed_at < TIMESTAMPTZ '2025-07-01 00:00:00Z', 'archive', 'live') AS tier, station_id,
    date_trunc('month', {to_utc("observed_at")})::DATE AS month_start,
    count(*) AS row_count, count(DISTINCT observation_id) AS observation_count,
    min(observed_at) AS first_observed_at, max(observed_at) AS last_observed_at
FROM weather_observations GROUP BY 1, 2, 3
"""

FORECAST_ERRORS = f"""
WITH forecasts AS (
    SELECT fetch_id, city, (list_index + 1)::INT AS period_no, {parse_instant("f.start_time")} AS starts,
        (f.temperature - 32) * 5 / 9 AS expected_c
    FROM (SELECT *, unnest(forecast) AS f, unnest(range(len(forecast))) AS list_index FROM station_fetches)
    WHERE starts IS NOT NULL AND expected_c IS NOT NULL
), instants AS (
    SELECT city AS observed_in, {parse_instant("o.properties.timestamp")} AS observed_at,
        avg({_to_celsius("o.properties.temperature.value")}) AS observed_c
    FROM (SELECT city, unnest(list_concat(observations, historical_observations)) AS o FROM station_fetches)
    GROUP BY 1, 2
), errors AS (
    SELECT city, period_no, expected_c - avg(observed_c) AS error
    FROM forecasts LEFT JOIN instants
        ON city = observed_in AND observed_at >= starts AND observed_at < starts + INTERVAL 12 HOURS
    GROUP BY fetch_id, city, period_no, expected_c
)
SELECT city, period_no, count(*) AS forecast_count, count(error) AS scored_count,
    avg(error) AS bias_c, avg(abs(error)) AS mae_c
FROM errors GROUP BY 1, 2
"""
