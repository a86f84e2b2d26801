"""Explode the parallel arrays in weather payloads into rows."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agrilake.functions.times import parse_date, parse_local_minute
from agrilake.operators.ranking import latest_per_key
from agrilake.operators.reuse import with_columns_once
from agrilake.sources.partitioning import by_utc_month
from agrilake.sources.tables import TableSpec

PAYLOAD_COLUMNS = ("payload_id", "fetched_at", "city", "place", "metadata")
PAYLOAD_ORDER = ("fetched_at", "payload_id")
ENTRY_ORDER = (*PAYLOAD_ORDER, "list_index")

BAD_ENTRIES = TableSpec(
    "bad_payload_entries",
    "series string, payload_id bigint, list_index int, fetched_at timestamp, city string, time string",
    ["payload_id", "series", "list_index"],
    by_utc_month("fetched_at"),
)


@dataclass(frozen=True)
class Series:
    """A time series stored as a struct of parallel arrays, with its `time` parser and column-to-array mapping."""

    struct: str
    time_column: str
    parse_time: Callable[[Column], Column]
    measures: Mapping[str, str]

    def payloads(self, payloads: DataFrame) -> DataFrame:
        """Return the payloads that contain this series, even if it is empty."""
        return payloads.filter(F.col(self.struct).isNotNull())

    def entries(self, payloads: DataFrame, *measures: str) -> DataFrame:
        """Return one row per valid time value, with `list_index`, payload columns and `measures` (default: all).

        A measure is null where its array is too short or missing. Elements past the end of `time` are ignored.
        """
        measures = measures or tuple(self.measures)
        measure_arrays = [
            F.coalesce(F.col(self.struct)[self.measures[name]], F.array()).alias(name)
            for name in measures
        ]
        zipped = F.arrays_zip(F.col(self.struct)["time"].alias("time"), *measure_arrays)
        exploded = payloads.select(
            *PAYLOAD_COLUMNS, F.posexplode(zipped).alias("list_index", "entry")
        )
        flattened = exploded.select(*PAYLOAD_COLUMNS, "list_index", "entry.*")
        parsed = with_columns_once(
            flattened, **{self.time_column: self.parse_time(F.col("time"))}
        )
        return parsed.filter(F.col(self.time_column).isNotNull())

    def current_entries(self, payloads: DataFrame, *measures: str) -> DataFrame:
        """Deduplicate entries by city and time, keeping the entry from the latest payload."""
        measures = measures or tuple(self.measures)
        keys = ["city", self.time_column]
        entries = self.entries(payloads, *measures).select(
            *keys, *measures, *ENTRY_ORDER
        )
        return latest_per_key(entries, keys, ENTRY_ORDER)

    def bad_entries(self, payloads: DataFrame) -> DataFrame:
        """Return the entries rejected for a missing, malformed or invalid time value."""
        times = F.posexplode(F.col(self.struct)["time"]).alias("list_index", "time")
        entries = payloads.select(
            F.lit(self.struct).alias("series"),
            "payload_id",
            "fetched_at",
            "city",
            times,
        )
        return entries.filter(self.parse_time(F.col("time")).isNull())


DAILY = Series(
    "daily",
    "obs_date",
    parse_date,
    {
        "temp_max_c": "temperature_2m_max",
        "temp_min_c": "temperature_2m_min",
        "precip_mm": "precipitation_sum",
    },
)
HOURLY = Series(
    "hourly",
    "local_time",
    parse_local_minute,
    {
        "temperature_c": "temperature_2m",
        "humidity_percent": "relative_humidity_2m",
        "rainfall_mm": "precipitation",
        "wind_speed_mps": "wind_speed_10m",
        "wind_gust_mps": "wind_gusts_10m",
    },
)
SOIL = Series(
    "soil",
    "local_time",
    parse_local_minute,
    {
        "temperature": "temperature_2m",
        "relative_humidity": "relative_humidity_2m",
        "rain": "rain",
        "soil_temperature": "soil_temperature",
        "soil_moisture": "soil_moisture",
    },
)
