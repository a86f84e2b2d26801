"""Test the data that the station jobs persist, in addition to the rows they return."""

import json
from datetime import date, timedelta
from unittest.mock import patch

import pytest

from agrilake.plans.stations import (
    fetches,
    full_sync,
    queries,
    retention,
    rollups,
    serving,
)
from agrilake.sources.changes import ChangeTable
from agrilake.sources.files import write_json
from agrilake.sources.staging import Staging
from agrilake.sources.tables import Table
from tests.support import (
    parse_utc,
    list_parquet_files,
    collect_dicts,
    stopped_at,
    collect_sorted_tuples,
)
from tests.tables import make_fetch, make_df, make_observation, report, write_tables

FIRST_RUN = parse_utc("2026-07-01")
SECOND_RUN = parse_utc("2026-07-02")
MAY_FETCH = make_fetch(
    1, "Ames", [report("2026-05-01T10:05:00Z", 10.0, 2.0), report("not a time")]
)
SECOND_MAY_FETCH = make_fetch(2, "Ames", [report("2026-05-01T10:35:00Z", 20.0, 3.0)])
JUNE_FETCH = make_fetch(3, "Bend", [report("2026-06-01T00:00:00Z", 30.0)])


def test_incremental_load_appends_new_fetches_and_overwrite_replaces_all(warehouse):
    def load(documents: list, mode: str = "incremental", as_of=SECOND_RUN) -> dict:
        return fetches.load_observations(
            warehouse, make_df("station_fetches", documents), as_of, mode
        )

    table = warehouse.table(fetches.OBSERVATIONS)
    assert load([MAY_FETCH], as_of=FIRST_RUN) == {
        "rows_loaded": 1,
        "observations_skipped": 1,
    }
    assert load([MAY_FETCH, JUNE_FETCH])["rows_loaded"] == 1
    assert collect_sorted_tuples(table.read(), "fetch_id", "ingest_time_utc") == [
        (1, FIRST_RUN),
        (3, SECOND_RUN),
    ]

    load([SECOND_MAY_FETCH], "overwrite")
    assert collect_sorted_tuples(table.read(), "fetch_id") == [(2,)]
    with pytest.raises(ValueError, match="mode"):
        load([MAY_FETCH], "merge")


def test_rollup_overwrites_only_affected_days(warehouse):
    table = warehouse.table(rollups.STATION_DAILY)
    initial = [
        make_observation("A", f"2026-05-0{day}T10:00", 10.0, 1.0) for day in (1, 2)
    ]
    overlapping = [
        make_observation("A", f"2026-05-02T{time}", 20.0, 2.0)
        for time in ("10:00", "10:30", "11:00")
    ]

    for batch, as_of in [(initial, FIRST_RUN), (overlapping, SECOND_RUN)]:
        rollups.store_periods(
            table,
            rollups.aggregate_daily_weather(make_df("weather_observations", batch)),
            as_of,
        )

    assert collect_sorted_tuples(
        table.read(),
        "obs_date",
        "total_rainfall_mm",
        "rows_loaded",
        "warehouse_load_time",
    ) == [
        (date(2026, 5, 1), 1.0, 2, FIRST_RUN),
        (date(2026, 5, 2), 4.0, 1, SECOND_RUN),
    ]


def test_full_sync_aborts_on_failure_and_resumes_without_duplicates(
    warehouse, tmp_path
):
    def sync(name: str, documents: list, as_of) -> dict:
        write_json(make_df("station_fetches", documents), str(tmp_path / name))
        return full_sync.sync_fetch_files(warehouse, str(tmp_path / name), as_of)

    snapshots = warehouse.table(full_sync.CITY_SNAPSHOTS)
    assert sync("first", [MAY_FETCH, JUNE_FETCH], FIRST_RUN)["snapshots"] == 4
    published_files = list_parquet_files(snapshots.folder.path)
    with stopped_at(rollups, "store_periods", call=2):
        sync("second", [SECOND_MAY_FETCH], SECOND_RUN)
    assert list_parquet_files(snapshots.folder.path) == published_files

    sync("second", [SECOND_MAY_FETCH], SECOND_RUN)

    for spec, status in [
        (fetches.RAW_FETCHES, "raw"),
        (fetches.ENRICHED_FETCHES, "enriched"),
    ]:
        stored_rows = collect_sorted_tuples(
            warehouse.table(spec).read(), "fetch_id", "ingest.transform_status"
        )
        assert stored_rows == [(1, status), (2, status), (3, status)]
    monthly_df = warehouse.table(full_sync.CITY_MONTHLY).read()
    assert collect_sorted_tuples(
        monthly_df,
        "city",
        "avg_temperature_c",
        "total_rainfall_mm",
        "observation_count",
    ) == [
        ("Ames", 15.0, 3.0, 2),
        ("Bend", 30.0, None, 1),
    ]
    assert collect_sorted_tuples(
        snapshots.read(), "cache_key", "cached_at", "ttl_seconds"
    ) == [
        ("weather:Ames:daily_averages", SECOND_RUN, 3600),
        ("weather:Ames:monthly_averages", SECOND_RUN, 3600),
        ("weather:Bend:daily_averages", FIRST_RUN, 3600),
        ("weather:Bend:monthly_averages", FIRST_RUN, 3600),
    ]


@pytest.fixture
def sync_fetches(warehouse, tmp_path):
    def sync(*documents: dict) -> dict:
        write_json(
            make_df("station_fetches", list(documents)), str(tmp_path / "fetches")
        )
        return full_sync.sync_fetch_files(
            warehouse, str(tmp_path / "fetches"), FIRST_RUN
        )

    return sync


def read_published_overviews(warehouse) -> list[tuple]:
    snapshots_df = serving.read_monthly_snapshots(
        warehouse.table(full_sync.CITY_SNAPSHOTS).read(), "city", FIRST_RUN
    )
    return collect_sorted_tuples(
        serving.build_overviews(snapshots_df, "city"),
        "city",
        "avg_temperature_c",
        "observation_count",
    )


def test_full_sync_does_not_reread_newly_created_months(sync_fetches):
    original_read, tables_read = Table.read, set()

    def track_read(table: Table, *partitions):
        df = original_read(table, *partitions)
        if df.inputFiles():
            tables_read.add(table.spec.name)
        return df

    with patch.object(Table, "read", track_read):
        sync_fetches(MAY_FETCH)
        assert not tables_read
        sync_fetches(JUNE_FETCH)
        assert fetches.OBSERVATIONS.name not in tables_read
        assert {full_sync.CITY_DAILY.name, full_sync.CITY_MONTHLY.name} <= tables_read


def test_full_sync_merges_new_and_existing_months(warehouse, sync_fetches):
    sync_fetches(MAY_FETCH)
    redelivered_fetch = make_fetch(1, "Ames", [report("2026-04-02T00:00:00Z", 99.0)])
    sync_fetches(
        redelivered_fetch, make_fetch(4, "Ames", [report("2026-04-01T00:00:00Z", 0.0)])
    )
    assert read_published_overviews(warehouse) == [("Ames", 5.0, 2)]

    sync_fetches(SECOND_MAY_FETCH, JUNE_FETCH)
    assert read_published_overviews(warehouse) == [("Ames", 7.5, 3), ("Bend", 30.0, 1)]


def test_initial_sync_is_idempotent_with_duplicate_and_incomplete_fetches(
    warehouse, sync_fetches
):
    null_city_fetch = make_fetch(
        4,
        None,
        [
            report("2026-05-02T00:00:00Z", 5.0),
            report("2026-06-02T00:00:00Z", None),
            None,
        ],
    )
    for _ in range(2):
        sync_fetches(
            MAY_FETCH,
            MAY_FETCH,
            null_city_fetch,
            make_fetch(5, "Bend", None),
            make_fetch(None, "Bend", [report(None)]),
        )
        monthly_df = warehouse.table(full_sync.CITY_MONTHLY).read()
        expected = [(None, 5.0, 1), ("Ames", 10.0, 2)]
        assert (
            collect_sorted_tuples(
                monthly_df, "city", "avg_temperature_c", "observation_count"
            )
            == expected
        )
        assert read_published_overviews(warehouse) == expected[1:]


def test_initial_sync_failure_before_recording_fetches_creates_no_duplicates(
    warehouse, sync_fetches
):
    with stopped_at(ChangeTable, "upsert"):
        sync_fetches(MAY_FETCH)
    sync_fetches(MAY_FETCH, JUNE_FETCH)
    assert read_published_overviews(warehouse) == [("Ames", 10.0, 1), ("Bend", 30.0, 1)]


def test_month_staged_by_failed_sync_is_not_treated_as_new(warehouse, sync_fetches):
    sync_fetches(MAY_FETCH)
    with stopped_at(Staging, "publish", call=2):
        sync_fetches(JUNE_FETCH)
    sync_fetches(make_fetch(4, "Bend", [report("2026-04-01T00:00:00Z", 10.0)]))
    assert read_published_overviews(warehouse) == [("Ames", 10.0, 1), ("Bend", 20.0, 2)]


def test_snapshot_is_versioned_json_with_latest_month_first():
    observations = [
        make_observation("A", "2026-04-01", 10.0, humidity=120.0),
        make_observation("A", "2026-06-01", 20.0),
    ]
    monthly_df = rollups.aggregate_monthly_weather(
        make_df("weather_observations", observations)
    )

    (entry,) = collect_dicts(
        serving.build_monthly_snapshots(monthly_df, "station_id", FIRST_RUN)
    )

    body = json.loads(entry["body"])
    assert (body["cache_timestamp"], body["data_version"]) == (
        "2026-07-01T00:00:00.000000Z",
        "v1782864000",
    )
    assert [month["month_start"] for month in body["monthly_data"]] == [
        "2026-06-01",
        "2026-04-01",
    ]
    assert body["overall_averages"] == {
        "avg_temperature_c": 15.0,
        "total_rainfall_mm": 0.0,
        "avg_humidity_percent": 50.0,
        "period_months": 2,
    }


def test_dashboard_feed_writes_latest_90_days_with_capped_humidity(
    spark, warehouse, tmp_path
):
    days = [date(2026, month, day) for month in range(1, 5) for day in range(1, 26)]
    observations = [
        make_observation("A", day.isoformat(), humidity=130.0) for day in days
    ]
    data_dir = write_tables(tmp_path / "input", weather_observations=observations)

    queries.weather_dashboard_feed(spark, data_dir, root=warehouse.root.path)

    dashboard_df = spark.read.parquet(warehouse.path("station_dashboard_days"))
    assert collect_sorted_tuples(dashboard_df, "obs_date", "avg_humidity_percent") == [
        (day, 100.0) for day in days[-90:]
    ]


def test_stations_are_served_from_cache_until_flushed_or_expired(
    spark, warehouse, tmp_path
):
    rows = [
        make_observation(station, "2026-05-01", 10.0, ingested="2026-05-02")
        for station in ("A1", "A2", "B", "C")
    ]
    rows += [
        make_observation("C", "2026-06-01", 20.0, 3.0),
        make_observation("mute", "2026-05-01", None),
    ]
    data_dir = write_tables(tmp_path / "input", weather_observations=rows)

    def serve(**options) -> dict[str, tuple]:
        responses = collect_sorted_tuples(
            queries.weather_cache_serving(
                spark, data_dir, root=warehouse.root.path, **options
            )
        )
        return {station: tuple(response) for station, *response in responses}

    first = serve(flush_prefixes=["weather:A"], flush_stations=[])
    assert (first["C"], first["A1"][:2]) == (
        ("cache", "full", 1, 1, 10.0, 0.0),
        ("warehouse", "partial"),
    )
    assert (
        first["mute"]
        == first["WX-NONE"]
        == ("none", "out-of-sync", None, None, None, None)
    )

    common_options = {"publish": False, "flush_prefixes": [], "all_stations": False}
    second = serve(
        **common_options, flush_stations=["B"], stations=["A1", "B", "C", "C"]
    )
    assert [response[0] for response in second.values()] == [
        "warehouse",
        "warehouse",
        "cache",
    ]
    expired = serve(
        **common_options,
        flush_stations=[],
        stations=["C"],
        as_of=parse_utc("2026-07-01T00:30"),
    )
    assert expired == {"C": ("warehouse", "partial", 2, 2, 15.0, 3.0)}
    assert [flush["deleted"] for flush in warehouse.reports("flush")] == [2, 1]


@pytest.mark.parametrize(
    "stop",
    [(Table, "rewrite"), (Staging, "publish")],
    ids=["between_writes", "in_a_write"],
)
def test_failed_archival_resumes_without_data_loss_or_duplicates(warehouse, stop):
    def archive(as_of) -> int:
        return retention.archive_expired(warehouse, as_of, timedelta(days=1))[
            "rows_moved"
        ]

    rows = [
        make_observation("A", day)
        for day in ("2026-06-29", "2026-06-29", "2026-06-30", "2026-07-01")
    ]
    retention.append_missing_observations(
        warehouse, make_df("weather_observations", rows)
    )
    with stopped_at(*stop):
        archive(FIRST_RUN)
    warehouse.table(retention.LIVE_OBSERVATIONS).append(
        make_df("weather_observations", rows[:1])
    )

    assert [archive(SECOND_RUN), archive(SECOND_RUN)] == [2, 0]
    tiers = [
        (tier, time.day)
        for tier, time in collect_sorted_tuples(
            retention.read_all_tiers(warehouse), "tier", "observed_at"
        )
    ]
    assert tiers == [("archive", 29)] * 3 + [("archive", 30), ("live", 1)]


def test_forecast_is_scored_against_observations_in_12_hour_window(spark, tmp_path):
    start_times = [
        "2026-05-01T08:00:00+02:00",
        "noon",
        "2026-05-01T00:00:00Z",
        "2026-05-09T00:00:00Z",
    ]
    periods = [{"start_time": start, "temperature": 68.0} for start in start_times]
    temperature_by_time = {
        "05:59:59.999999": 2.0,
        "06:00:00": 10.0,
        "17:59:59": 293.15,
        "18:00:00": 50.0,
        "12:00:00": None,
    }
    observations = [
        report(f"2026-05-01T{time}Z", temperature)
        for time, temperature in temperature_by_time.items()
    ]
    documents = [
        make_fetch(1, "Ames", observations, forecast=periods),
        make_fetch(
            2,
            "Ames",
            None,
            historical_observations=[report("2026-05-01T06:00:00Z", 14.0)],
        ),
        make_fetch(
            3,
            "Ames",
            None,
            forecast=[
                periods[0] | {"temperature": 50.0},
                periods[0] | {"temperature": None},
            ],
        ),
        make_fetch(4, "ames", None, forecast=periods[:1]),
    ]
    assert collect_sorted_tuples(
        queries.forecast_verification(
            spark, write_tables(tmp_path, station_fetches=documents)
        )
    ) == [
        ("Ames", 1, 2, 2, -1.0, 5.0),
        ("Ames", 3, 1, 1, 13.0, 13.0),
        ("Ames", 4, 1, 0, None, None),
        ("ames", 1, 1, 0, None, None),
    ]
