"""Serve station requests from cached snapshots, falling back to the warehouse on a cache miss."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrilake.functions.structs import aliased_columns
from agrilake.operators.joins import semi_join, anti_join
from agrilake.plans.stations import rollups, serving
from agrilake.sources.snapshots import snapshot_table_spec

SERVED_SNAPSHOTS = snapshot_table_spec("served_weather_snapshots")


def get_station_summaries(
    cache_entries: DataFrame,
    observations: DataFrame,
    stations: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Return one summary per distinct requested `station_id`, with its `data_source` and corresponding `sync_status`.

    Summaries are computed from the observations only for stations with no unexpired cache entry.
    """
    requested = stations.select("station_id").distinct()
    requested_entries = semi_join(
        cache_entries,
        requested.select(serving.monthly_cache_key("station_id").alias("cache_key")),
        ["cache_key"],
    )
    cached = serving.build_overviews(
        serving.read_monthly_snapshots(requested_entries, "station_id", as_of),
        "station_id",
    )
    uncached_observations = semi_join(
        observations, anti_join(requested, cached, ["station_id"]), ["station_id"]
    )
    computed = serving.build_overviews(
        serving.build_monthly_content(
            rollups.aggregate_monthly_weather(uncached_observations), "station_id"
        ),
        "station_id",
    )

    summaries = cached.select(
        "*", *aliased_columns(data_source="cache", sync_status="full")
    ).unionByName(
        computed.select(
            "*", *aliased_columns(data_source="warehouse", sync_status="partial")
        )
    )
    return requested.join(summaries, "station_id", "left").select(
        "station_id",
        *aliased_columns(
            data_source=F.coalesce("data_source", F.lit("none")),
            sync_status=F.coalesce("sync_status", F.lit("out-of-sync")),
        ),
        "period_months",
        "observation_count",
        "avg_temperature_c",
        "total_rainfall_mm",
    )
