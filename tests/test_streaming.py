"""Test that streaming results match batch results despite mid-run failures and late or out-of-order data."""

import random
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import ExitStack
from datetime import timedelta
from functools import partial
from itertools import pairwise
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from agrilake.plans.cache import store
from agrilake.plans.readings import posts
from agrilake.sources import schemas
from agrilake.sources.changes import ChangeTable
from agrilake.sources.files import read_file_stream
from agrilake.sources.tables import Table
from agrilake.sources.warehouse import COMPACT_AFTER, Warehouse
from agrilake.streaming import queries, readings, soil, weather
from tests.support import (
    INJECTED_FAILURE_MESSAGE,
    parse_utc,
    list_parquet_files,
    collect_dicts,
    inject_failure,
    count_parquet_rows,
    collect_sorted_tuples,
)
from tests.tables import make_arrow_table, make_edge_case_tables, make_observation

# Maps each job to the (table, class, method, call number) where a failure leaves its second batch partially written.
FAILURE_POINTS = {
    queries.stream_ingest_readings: (posts.QUARANTINE, Table, "append", 2),
    queries.stream_write_behind: (store.WRITE_BEHIND_STORE, ChangeTable, "upsert", 2),
    queries.stream_farm_stats: (readings.FARM_STATS, ChangeTable, "upsert", 2),
    queries.stream_weather_rollup: (weather.LIVE_DAILY, ChangeTable, "upsert", 2),
    queries.weather_scheduled_sync: (weather.SYNCED_MONTHLY, ChangeTable, "upsert", 2),
    queries.stream_dedup_observations: (
        weather.UNIQUE_OBSERVATIONS,
        ChangeTable,
        "upsert",
        2,
    ),
    queries.stream_migrate_readings: (soil.SHARD_INDEX, ChangeTable, "upsert", 2),
    queries.stream_sensor_outages: (soil.SENSOR_GAPS, ChangeTable, "upsert", 2),
}


def write_input_file(folder: Path, table: str, rows: list) -> str:
    """Write the rows to a new Parquet file in the folder and return the folder path."""
    folder.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(table, rows),
        folder / f"part-{len(list(folder.iterdir()))}.parquet",
    )
    return str(folder)


@pytest.fixture(scope="module")
def shuffled_dir(tmp_path_factory) -> str:
    """Write each edge-case table with its rows randomly split across three files."""
    folder = tmp_path_factory.mktemp("shuffled")
    for table, rows in make_edge_case_tables().items():
        random.Random(4).shuffle(rows)
        for part in range(3):
            write_input_file(folder / f"{table}.parquet", table, rows[part::3])
    return str(folder)


@pytest.fixture(
    scope="module", params=[COMPACT_AFTER, 2], ids=["appending", "compacting"]
)
def resumed(request, spark, shuffled_dir, tmp_path_factory) -> dict[object, Future]:
    """Return each job's result after an injected failure and a restart. Jobs run concurrently in one warehouse."""
    root = str(tmp_path_factory.mktemp("warehouse"))

    def fail_and_restart(job) -> list[dict]:
        with pytest.raises(StreamingQueryException, match=INJECTED_FAILURE_MESSAGE):
            job(spark, shuffled_dir, root=root)
        return collect_dicts(job(spark, shuffled_dir, root=root))

    with ExitStack() as patches, ThreadPoolExecutor(len(FAILURE_POINTS)) as pool:
        patches.enter_context(
            patch.object(
                queries, "Warehouse", partial(Warehouse, compact_after=request.param)
            )
        )
        for spec, *failure_point in FAILURE_POINTS.values():
            path = f"{root}/{spec.name}"
            patches.enter_context(
                inject_failure(
                    *failure_point,
                    counts=lambda writer, path=path: writer.folder.path == path,
                )
            )
        return {job: pool.submit(fail_and_restart, job) for job in FAILURE_POINTS}


def test_scheduled_sync_updates_only_affected_rows(spark, warehouse, tmp_path):
    def run_sync(rows: list, as_of) -> None:
        input_dir = write_input_file(tmp_path / "inbox", "weather_observations", rows)
        stream_df = read_file_stream(spark, input_dir, schemas.WEATHER_OBSERVATIONS)
        weather.start_scheduled_sync(stream_df, warehouse, as_of).awaitTermination()

    first_run = parse_utc("2026-07-01")
    second_run = parse_utc("2026-07-02")
    daily_table = warehouse.table(weather.SYNCED_DAILY)
    run_sync(
        [
            make_observation("A", "2026-04-01"),
            make_observation("A", "2026-05-01"),
            make_observation("B", "2026-05-01"),
        ],
        first_run,
    )
    initial_files = list_parquet_files(warehouse.root.path)
    run_sync([make_observation("A", "2026-05-01T05:00")], second_run)

    daily_rows = collect_sorted_tuples(
        daily_table.read(), "station_id", "observation_count", "warehouse_load_time"
    )
    assert daily_rows == [
        ("A", 1, first_run),
        ("A", 2, second_run),
        ("B", 1, first_run),
    ]
    # Expect one hourly, one daily and one monthly row, plus the station's two snapshots.
    assert (
        count_parquet_rows(list_parquet_files(warehouse.root.path) - initial_files) == 5
    )
    snapshots = collect_sorted_tuples(
        warehouse.table(weather.SYNCED_SNAPSHOTS).read(), "cache_key", "cached_at"
    )
    assert [cached_at for _, cached_at in snapshots] == [
        second_run,
        second_run,
        first_run,
        first_run,
    ]
    runs = warehouse.reports("weather_sync")
    assert [
        (run["rows_loaded"], run["days_loaded"], run["months_loaded"]) for run in runs
    ] == [(3, 3, 3), (1, 1, 1)]


def test_outages_match_brute_force_after_each_batch(spark, warehouse, tmp_path):
    rng = random.Random(8)
    seen = set()
    for _ in range(3):
        batch = [
            (
                rng.randrange(3),
                parse_utc("2026-06-01") + timedelta(hours=rng.randrange(200)),
            )
            for _ in range(40)
        ]
        rows = [(0, sensor, ts.isoformat()) for sensor, ts in batch]
        stream_df = read_file_stream(
            spark,
            write_input_file(tmp_path / "inbox", "soil_readings", rows),
            schemas.SOIL_READINGS,
        )
        soil.start_outages(stream_df, warehouse).awaitTermination()

        seen.update(batch)
        expected = [
            (sensor, ts, next_ts)
            for (sensor, ts), (next_sensor, next_ts) in pairwise(sorted(seen))
            if sensor == next_sensor and next_ts - ts > timedelta(hours=6)
        ]
        assert (
            collect_sorted_tuples(
                soil.read_outages(warehouse), "sensor_id", "silent_from", "silent_until"
            )
            == expected
        )


def test_write_behind_flushes_periodically_and_deduplicates_redelivered_writes(
    spark, warehouse, tmp_path
):
    older = (1, parse_utc("2026-06-30T10:00"), "reading:a", '{"reading":1,"unit":"%"}')
    newer = (2, parse_utc("2026-06-30T11:00"), "reading:a", '{"reading":2}')
    input_dir = write_input_file(tmp_path / "inbox", "cache_writes", [newer])
    write_input_file(tmp_path / "inbox", "cache_writes", [older, newer])

    stream_df = read_file_stream(
        spark, input_dir, schemas.CACHE_WRITES, max_batch_bytes=1
    )
    query = readings.start_write_behind(
        stream_df, warehouse, interval="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()

    table = warehouse.table(store.WRITE_BEHIND_STORE)
    assert [
        progress.batchId for progress in query.recentProgress if progress.numInputRows
    ] == [0, 1]
    assert collect_sorted_tuples(table.read(), "reading", "unit", "write_count") == [
        (2.0, "%", 2)
    ]
