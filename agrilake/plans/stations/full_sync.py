"""End-to-end station pipeline: fetch documents, observations, and per-city rollups and snapshots."""

from datetime import datetime

from pyspark.sql import DataFrame

from agrilake.operators.joins import semi_join
from agrilake.operators.reuse import materialize, persisted
from agrilake.plans.stations import fetches, rollups, serving
from agrilake.sources import files, schemas
from agrilake.sources.snapshots import snapshot_table_spec
from agrilake.sources.tables import Table
from agrilake.sources.warehouse import Warehouse

CITY_DAILY = rollups.period_table_spec("city_daily_station_weather", "city", "obs_date")
CITY_MONTHLY = rollups.period_table_spec(
    "city_monthly_station_weather", "city", "month_start"
)
CITY_SNAPSHOTS = snapshot_table_spec("city_station_snapshots")


def _load_observations(
    warehouse: Warehouse, documents: DataFrame, cities: DataFrame, as_of: datetime
) -> tuple[dict, DataFrame]:
    """Load the documents' observations. Return the load metrics and all observations for the affected cities and months.

    The table is read back only if an affected month partition already existed. Otherwise those partitions contain only
    the rows just loaded.
    """
    table = warehouse.table(fetches.OBSERVATIONS)
    existing_partitions = table.partitions()
    pending_fetches = fetches.get_pending_fetches(warehouse, documents)
    metrics = fetches.load_observations(warehouse, documents, as_of)
    overlapping_partitions = table.partitions_of(
        table.within(
            fetches.get_observation_times(documents).dropna(), existing_partitions
        )
    )
    if not overlapping_partitions:
        return metrics, fetches.prepare_observations(
            fetches.flatten_observations(pending_fetches), as_of
        )
    new_partitions = table.partitions() - existing_partitions
    return metrics, semi_join(
        table.read([*overlapping_partitions, *new_partitions]), cities, ["city"]
    )


def _upsert_periods(
    table: Table, periods: DataFrame, cities: DataFrame, as_of: datetime
) -> tuple[int, DataFrame]:
    """Upsert cached daily or monthly rollups. Return the upserted row count and all periods for the given cities.

    New month partitions contain only the upserted rows, so they are not read back.
    """
    existing_partitions = table.partitions()
    loaded_count = rollups.store_periods(table, periods, as_of)
    stored_periods = semi_join(
        table.read(existing_partitions), cities, ["city"]
    ).select(*periods.columns)
    return loaded_count, stored_periods.unionByName(
        table.within(periods, table.partitions() - existing_partitions)
    )


def _refresh_city_rollups_and_snapshots(
    warehouse: Warehouse, cities: DataFrame, observations: DataFrame, as_of: datetime
) -> dict:
    """Recompute the daily and monthly rollups for these observations, then refresh the cities' snapshots."""
    with (
        persisted(rollups.aggregate_daily_weather(observations, "city")) as days,
        persisted(rollups.roll_up_daily_to_monthly(days, "city")) as months,
    ):
        day_count, all_days = _upsert_periods(
            warehouse.table(CITY_DAILY), days, cities, as_of
        )
        month_count, all_months = _upsert_periods(
            warehouse.table(CITY_MONTHLY), months, cities, as_of
        )
        snapshot_count = warehouse.table(CITY_SNAPSHOTS).upsert(
            serving.build_all_snapshots(all_days, all_months, "city", as_of)
        )
    return {"days": day_count, "months": month_count, "snapshots": snapshot_count}


def sync_fetch_files(warehouse: Warehouse, path: str, as_of: datetime) -> dict:
    """Run all pipeline stages on the JSON fetch documents at `path`, stopping at the first failure.

    Every stage is idempotent, so a failed run can safely be retried. Cities and months that do not appear in the
    files are left unchanged.
    """
    with persisted(
        files.read_json(warehouse.spark, path, schemas.STATION_FETCHES)
    ) as documents:
        metrics = fetches.store_fetches(warehouse, documents, as_of)
        cities = materialize(documents.select("city").distinct(), "cities")
        load_metrics, observations = _load_observations(
            warehouse, documents, cities, as_of
        )
        metrics |= load_metrics | _refresh_city_rollups_and_snapshots(
            warehouse, cities, observations, as_of
        )
    return warehouse.report("sync_fetch_files", **metrics)
