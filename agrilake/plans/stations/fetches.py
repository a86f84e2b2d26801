"""Raw ingestion, metric enrichment and flattening of documents fetched from the station service."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agrilake.functions import arrays
from agrilake.functions.structs import aliased_columns, build_struct
from agrilake.functions.text import first_non_empty, coalesce_text
from agrilake.functions.times import floor_instant, parse_instant
from agrilake.functions.weather import repair_rainfall, repair_temperature, to_celsius
from agrilake.operators.joins import anti_join
from agrilake.operators.observing import observe_count
from agrilake.operators.reuse import with_columns_once
from agrilake.sources import schemas
from agrilake.sources.changes import ChangeTableSpec
from agrilake.sources.partitioning import by_utc_month
from agrilake.sources.tables import TableSpec
from agrilake.sources.warehouse import Warehouse

RECORD_SOURCE = "station_service"
FORECAST_PERIODS = 7
REPORT_LISTS = ("observations", "historical_observations")

_INGEST_COLUMN = """
    ingest struct<ingest_time_utc: timestamp, record_source: string, sync_type: string, transform_status: string>
"""

RAW_FETCHES = TableSpec(
    "station_fetches_raw",
    f"{schemas.STATION_FETCHES}, {_INGEST_COLUMN}",
    ["fetch_id"],
    by_utc_month("source_timestamp"),
)
ENRICHED_FETCHES = TableSpec(
    "station_fetches_enriched",
    f"""{schemas.STATION_FETCHES}, {_INGEST_COLUMN},
    metrics struct<
        avg_temperature_c: double, total_rainfall_mm: double, avg_rainfall_mm: double, avg_humidity_percent: double,
        observation_count: int, temperature_count: int, rainfall_count: int, humidity_count: int
    >""",
    ["fetch_id"],
    by_utc_month("source_timestamp"),
)
OBSERVATIONS = TableSpec(
    "station_observations",
    f"fetch_id bigint, origin string, list_index int, city string, {schemas.WEATHER_OBSERVATIONS}",
    ["fetch_id", "origin", "list_index"],
    by_utc_month("observed_at"),
)
LOADED_FETCHES = ChangeTableSpec("station_fetches_loaded", "fetch_id bigint", keys=[])


def _with_ingest_metadata(
    fetches: DataFrame, as_of: datetime, status: str
) -> DataFrame:
    ingest = build_struct(
        ingest_time_utc=as_of,
        record_source=RECORD_SOURCE,
        sync_type=coalesce_text("sync_type", "full"),
        transform_status=status,
    )
    return fetches.withColumn("ingest", ingest)


def concat_report_values(field_path: str) -> Column:
    """Concatenate a field's values from a fetch's current and historical reports, in that order."""
    return F.concat(
        *[
            arrays.null_to_empty(f"{array_col}.{field_path}")
            for array_col in REPORT_LISTS
        ]
    )


def with_metrics(fetches: DataFrame) -> DataFrame:
    """Add a `metrics` struct of means, sums and counts over each fetch's observations and first forecast periods."""

    def get_non_null_values(name: str) -> Column:
        return F.array_compact(concat_report_values(f"properties.{name}.value"))

    forecast_temperatures = F.array_compact(
        F.slice(arrays.null_to_empty("forecast.temperature"), 1, FORECAST_PERIODS)
    )
    measurement_cols = {
        "_temperatures": F.concat(
            F.transform(get_non_null_values("temperature"), repair_temperature),
            F.transform(forecast_temperatures, to_celsius),
        ),
        "_rainfalls": F.transform(
            get_non_null_values("precipitation_last_hour"), repair_rainfall
        ),
        "_humidities": get_non_null_values("relative_humidity"),
    }
    temperatures, rainfalls, humidities = map(F.col, measurement_cols)
    metrics = build_struct(
        avg_temperature_c=arrays.mean(temperatures),
        total_rainfall_mm=arrays.array_sum(rainfalls),
        avg_rainfall_mm=arrays.mean(rainfalls),
        avg_humidity_percent=arrays.mean(humidities),
        observation_count=arrays.size_or_zero("observations")
        + arrays.size_or_zero("historical_observations"),
        temperature_count=F.size(temperatures),
        rainfall_count=F.size(rainfalls),
        humidity_count=F.size(humidities),
    )
    return (
        fetches.withColumns(measurement_cols)
        .withColumn("metrics", metrics)
        .drop(*measurement_cols)
    )


def store_fetches(warehouse: Warehouse, fetches: DataFrame, as_of: datetime) -> dict:
    """Insert new fetches into the raw table and, with their metrics, into the enriched table."""
    raw_count = warehouse.table(RAW_FETCHES).insert_new(
        _with_ingest_metadata(fetches, as_of, "raw")
    )
    enriched_count = warehouse.table(ENRICHED_FETCHES).insert_new(
        _with_ingest_metadata(with_metrics(fetches), as_of, "enriched")
    )
    return warehouse.report(
        "store_fetches", raw_documents=raw_count, enriched_documents=enriched_count
    )


def flatten_observations(fetches: DataFrame) -> DataFrame:
    """Explode nested observations into rows, in Celsius and millimetres; `observed_at` is null for invalid timestamps."""
    reports = fetches.select(
        "fetch_id",
        "city",
        "source_timestamp",
        coalesce_text("api_request_id").alias("api_request_id"),
        "etl_batch_id",
        arrays.size_or_zero("observations").alias("current_count"),
        F.posexplode(concat_report_values("properties")).alias("position", "report"),
    )
    parsed_reports = with_columns_once(
        reports, instant=parse_instant(F.col("report.timestamp"))
    )
    is_current = F.col("position") < F.col("current_count")
    station_id = first_non_empty(
        F.substring_index("report.station", "/", -1), default="unknown"
    )
    return parsed_reports.select(
        "fetch_id",
        *aliased_columns(
            origin=F.when(is_current, "current").otherwise("historical"),
            list_index=F.col("position")
            - F.when(is_current, 0).otherwise(F.col("current_count")),
            observation_id=F.concat_ws("_", station_id, F.unix_seconds("instant")),
            station_id=station_id,
            observed_at=floor_instant(F.col("instant")),
            temperature_c=repair_temperature(F.col("report.temperature.value")),
            rainfall_mm=repair_rainfall(F.col("report.precipitation_last_hour.value")),
            humidity_percent=F.col("report.relative_humidity.value"),
            wind_speed_ms=F.col("report.wind_speed.value"),
            pressure_pa=F.col("report.sea_level_pressure.value"),
        ),
        "source_timestamp",
        "api_request_id",
        "etl_batch_id",
        "city",
    )


def get_observation_times(fetches: DataFrame) -> DataFrame:
    """Return `observed_at` for every nested observation, null where the timestamp is invalid."""
    raw_timestamps = fetches.select(
        F.explode(concat_report_values("properties.timestamp")).alias("time")
    )
    return with_columns_once(
        raw_timestamps, observed_at=parse_instant(F.col("time"))
    ).drop("time")


def get_pending_fetches(warehouse: Warehouse, fetches: DataFrame) -> DataFrame:
    """Return the fetches not marked as loaded at call time; later loads do not change the result."""
    return anti_join(fetches, warehouse.table(LOADED_FETCHES).read(), ["fetch_id"])


def prepare_observations(observations: DataFrame, as_of: datetime) -> DataFrame:
    """Drop flattened observations without a valid timestamp and add `ingest_time_utc`."""
    return observations.dropna(subset="observed_at").withColumn(
        "ingest_time_utc", F.lit(as_of)
    )


def load_observations(
    warehouse: Warehouse, fetches: DataFrame, as_of: datetime, mode: str = "incremental"
) -> dict:
    """Load the fetches' observations: `incremental` inserts new rows, `overwrite` replaces the table.

    A fetch is marked as loaded once all its rows are written, so later incremental loads do not flatten it again.
    """
    table = warehouse.table(OBSERVATIONS)
    loaded_fetches = warehouse.table(LOADED_FETCHES)
    writers = {"incremental": table.insert_new, "overwrite": table.overwrite}
    if mode not in writers:
        raise ValueError(f"mode must be one of {sorted(writers)}, not {mode!r}")
    if mode == "overwrite":
        loaded_fetches.overwrite(fetches.limit(0))
    pending_fetches = get_pending_fetches(warehouse, fetches)

    observations, get_skipped_count = observe_count(
        flatten_observations(pending_fetches), F.col("observed_at").isNull()
    )
    loaded_count = writers[mode](prepare_observations(observations, as_of))
    loaded_fetches.upsert(pending_fetches)
    return warehouse.report(
        "load_observations",
        rows_loaded=loaded_count,
        observations_skipped=get_skipped_count(),
    )
