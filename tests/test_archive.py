"""Tests for the tables written by the weather archive jobs across successive loads."""

import json
import random
from datetime import date, timedelta

from agrilake.plans.archive import daily, history, hourly, queries, soil
from agrilake.plans.archive.payloads import BAD_ENTRIES
from tests.support import parse_utc, list_parquet_files, collect_sorted_tuples
from tests.tables import make_daily_series, make_df, make_payload, write_tables

AS_OF = parse_utc("2026-07-01")


def payloads(*rows: dict):
    return make_df("weather_payloads", list(rows))


def make_single_day_payload(
    payload_id: int, city: str, team: str | None = "agronomy"
) -> dict:
    return make_payload(
        payload_id,
        city,
        f"2026-06-{payload_id:02}",
        team,
        daily=make_daily_series(["2026-05-01"], [20.0], [10.0]),
    )


def read_snapshot_bodies(warehouse, spec) -> dict[str, tuple]:
    entries = collect_sorted_tuples(
        warehouse.table(spec).read(), "cache_key", "body", "ttl_seconds"
    )
    return {key: (json.loads(body), ttl) for key, body, ttl in entries}


def test_load_replaces_history_only_for_matching_owner_and_city(warehouse):
    initial_df = payloads(
        make_single_day_payload(1, "Ames"),
        make_single_day_payload(2, "Ames", None),
        make_single_day_payload(3, "Ames", "crew"),
        make_single_day_payload(4, "Bend"),
    )
    invalid_date_payload = make_payload(
        6, "Ames", "2026-06-06", None, daily=make_daily_series(["2026-02-30"])
    )

    daily.load_by_owner(warehouse, initial_df, AS_OF)
    report = daily.load_by_owner(
        warehouse,
        payloads(make_single_day_payload(5, "Ames"), invalid_date_payload),
        AS_OF,
    )

    assert collect_sorted_tuples(
        warehouse.table(daily.DOCUMENTS_BY_OWNER).read(), "payload_id"
    ) == [(3,), (4,), (5,)]
    assert report == {"bad_dates": 1}
    assert collect_sorted_tuples(
        warehouse.table(BAD_ENTRIES).read(), "payload_id", "list_index", "time"
    ) == [(6, 0, "2026-02-30")]


def test_overall_averages_include_defaults_and_are_cached_under_three_keys(warehouse):
    missing_temps_payload = make_payload(
        2, "Ames", "2026-06-02", daily=make_daily_series(["2026-05-02"], rain=[3.0])
    )
    daily.append_team_days(
        warehouse,
        payloads(make_single_day_payload(1, "Ames"), missing_temps_payload),
        "agronomy",
        AS_OF,
    )
    daily_df = warehouse.table(daily.FLAT_DAYS).read()

    daily.cache_overall_averages(warehouse, daily_df, "agronomy", AS_OF)

    assert collect_sorted_tuples(daily_df, "temp_avg_c", "state", "latitude") == [
        (0.0, "", 0.0),
        (15.0, "", 0.0),
    ]
    assert read_snapshot_bodies(warehouse, daily.AVERAGE_SNAPSHOTS) == {
        "weather:agronomy:avg_temperature_c": ({"value": 7.5}, 3600),
        "weather:agronomy:avg_rainfall_mm": ({"value": 1.5}, 3600),
        "weather:agronomy:last_updated": (
            {"value": "2026-07-01T00:00:00.000000Z"},
            3600,
        ),
    }


def test_full_refresh_overwrites_all_existing_data(warehouse):
    daily.full_refresh(
        warehouse,
        payloads(
            make_single_day_payload(1, "Ames"), make_single_day_payload(2, "Bend")
        ),
        AS_OF,
    )
    daily.full_refresh(warehouse, payloads(make_single_day_payload(3, "Cary")), AS_OF)

    for spec in (daily.LATEST_PAYLOADS, daily.LATEST_DOCUMENTS, daily.LATEST_FLAT_DAYS):
        assert collect_sorted_tuples(warehouse.table(spec).read(), "city") == [
            ("Cary",)
        ]
    assert collect_sorted_tuples(
        daily.read_cached_series(warehouse, AS_OF), "city", "day_count", "ttl_seconds"
    ) == [("Cary", 1, 600)]


def test_range_replacement_matches_sequential_updates_regardless_of_arrival_order(
    warehouse,
):
    rng = random.Random(5)
    rows, expected = [], []
    for payload_id in range(40):
        city, start = rng.choice(["Ames", "Bend"]), date(2026, 1, 1) + timedelta(
            rng.randrange(120)
        )
        dates = [start + timedelta(rng.randrange(45)) for _ in range(rng.randrange(6))]
        rows.append(
            make_payload(
                payload_id,
                city,
                "2026-06-01",
                daily=make_daily_series([day.isoformat() for day in dates]),
            )
        )
        if dates:
            expected = [
                row
                for row in expected
                if row[1] != city or not min(dates) <= row[2] <= max(dates)
            ]
            expected += [(payload_id, city, day) for day in dates]

    for batch in (rows[10:25], rows[25:], rows[:10], rows[10:25]):
        history.apply_payloads(warehouse, payloads(*batch))

    assert collect_sorted_tuples(
        warehouse.table(history.HISTORY).read(), "payload_id", "city", "obs_date"
    ) == sorted(expected)


def test_trailing_year_snapshot_ttl_covers_one_missed_sync(warehouse):
    series = make_daily_series(
        ["2026-05-10", "2025-05-10", "2025-05-09"], rain=[1.0, 2.0, 4.0]
    )
    history.sync_trailing_year(
        warehouse,
        payloads(make_payload(1, "Ames", "2026-06-01", daily=series)),
        AS_OF,
        30,
    )

    body, ttl_seconds = read_snapshot_bodies(warehouse, history.TRAILING_SNAPSHOTS)[
        "weather:Ames:trailing_year"
    ]
    monthly_rain = [
        (month["month_start"], month["total_precipitation_mm"])
        for month in body["months"]
    ]
    assert monthly_rain == [("2025-05-01", 2.0), ("2026-05-01", 1.0)]
    assert ttl_seconds == 3600


def test_hourly_load_is_idempotent_and_partitioned_by_month(warehouse):
    times = ["2026-04-30T23:00", "2026-04-31T00:00", "2026-05-01T00:00"]
    batch_df = payloads(
        make_payload(1, "Ames", "2026-06-01", hourly={"time": times}),
        make_single_day_payload(2, "Ames"),
    )

    assert hourly.load_hours(warehouse, batch_df, AS_OF) == {
        "payloads": 1,
        "rows_loaded": 2,
        "bad_times": 1,
    }
    assert hourly.load_hours(warehouse, batch_df, AS_OF) == {
        "payloads": 0,
        "rows_loaded": 0,
        "bad_times": 0,
    }
    partition_dirs = {
        path.parent.name
        for path in list_parquet_files(warehouse.table(hourly.HOURS).folder.path)
    }
    assert partition_dirs == {"month=202604", "month=202605"}


def test_refresh_replaces_only_recomputed_months_in_snapshot(warehouse):
    def refresh(times: list[str], rain: list[float]) -> None:
        batch_df = payloads(
            make_payload(
                1, "Ames", "2026-06-01", hourly={"time": times, "precipitation": rain}
            )
        )
        hourly.refresh_months(
            warehouse, hourly.explode_hourly_payloads(batch_df), AS_OF
        )

    refresh(["2026-04-01T00:00", "2026-05-01T00:00"], [1.0, 2.0])
    refresh(["2026-05-01T00:00"], [5.0])

    body, _ = read_snapshot_bodies(warehouse, hourly.MONTH_SNAPSHOTS)[
        "weather:ames:monthly"
    ]
    assert [month["total_rain_mm"] for month in body["data"]] == [1.0, 5.0]


def test_soil_layers_preserve_lineage_and_summary_ignores_stale_payload(
    spark, warehouse
):
    for payload_id, fetched_at, rain in [
        (1, "2026-06-02", 0.125),
        (2, "2026-06-01", 9.0),
    ]:
        series = {"time": ["2026-05-01T00:00"], "rain": [rain]}
        soil.load_layers(
            warehouse,
            payloads(make_payload(payload_id, "Ames", fetched_at, soil=series)),
            AS_OF,
        )
    soil.create_summary_view(warehouse, "soil_days")

    raw_rows = collect_sorted_tuples(
        warehouse.table(soil.RAW_HOURS).read(), "raw_id", "rain", "team"
    )
    assert raw_rows == [("1-0", 0.125, "agronomy"), ("2-0", 9.0, "agronomy")]
    assert (
        collect_sorted_tuples(
            warehouse.table(soil.ENRICHED_HOURS).read(),
            "raw_id",
            "data.rain",
            "metadata.team",
        )
        == raw_rows
    )
    assert collect_sorted_tuples(
        spark.sql("SELECT city, total_rain FROM soil_days")
    ) == [("Ames", 0.12)]


def test_only_latest_seven_days_per_city_have_active_cache_keys(
    spark, warehouse, tmp_path
):
    def publish_day_keys(city: str, last_day: int, as_of) -> list[str]:
        series = {"time": [f"2026-05-{day:02}T00:00" for day in range(1, last_day + 1)]}
        payload = make_payload(1, city, "2026-06-01", soil=series)
        data_dir = write_tables(tmp_path / str(last_day), weather_payloads=[payload])
        keys_df = queries.soil_weather_day_keys(
            spark, data_dir, root=warehouse.root.path, as_of=as_of
        )
        return [key for (key,) in collect_sorted_tuples(keys_df, "cache_key")]

    publish_day_keys("Ames", 7, AS_OF)
    assert publish_day_keys("Ames", 9, AS_OF) == [
        f"weather:2026-05-0{day}:Ames" for day in range(3, 10)
    ]
    assert publish_day_keys("Bend", 1, AS_OF + timedelta(hours=1)) == [
        "weather:2026-05-01:Bend"
    ]
