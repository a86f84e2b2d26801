"""Test report jobs on small synthetic datasets, with expected values calculated by hand rather than with SQL."""

from datetime import date
from decimal import Decimal
from hashlib import md5

import pytest

from agrilake.cli import discover_jobs
from tests.support import parse_utc, collect_sorted_tuples
from tests.tables import (
    NAN,
    make_daily_series,
    make_envelope,
    make_observation,
    make_payload,
    make_sync_record,
    write_tables,
)

TIME = "2026-06-30T10:00:00Z"
STORED_READINGS = [
    (
        1,
        "D1",
        "F",
        (0.12, NAN, None),
        None,
        None,
        "2026-06-30T23:00:00+12:00",
        parse_utc("2026-06-01"),
    ),
    (
        2,
        "D2",
        "F",
        (0.13, 0.135, None),
        None,
        None,
        "2026-06-30T12:00:00.0019Z",
        parse_utc("2026-06-02"),
    ),
    (3, "D3", "", None, None, None, "2027-01-01T00:00", parse_utc("2026-06-04")),
    (
        4,
        None,
        None,
        (2.75, None, None),
        None,
        None,
        "2026-06-30T13:00:00.0019+01:00",
        parse_utc("2026-06-03"),
    ),
]
GRAPH = {
    "graph_nodes": [
        (1, "Farm", {"id": "F1"}),
        (2, "Farm", {"id": "F2", "name": "apple"}),
        (3, "Farm", {"id": "F2", "name": "Zeta"}),
        (4, "Farm", None),
        (5, "farm", {"id": "F5"}),
        (10, "Device", {"id": "D"}),
        (20, "Reading", {"id": "late", "value": 0.0, "temp_c": 7.0}),
        (
            21,
            "Reading",
            {
                "id": "early",
                "moisture": 5.0,
                "humidity": 6.0,
                "ts": parse_utc("2026-06-01"),
            },
        ),
    ],
    "graph_edges": [
        *[
            (index, farm, 10, "HAS_DEVICE")
            for index, farm in enumerate([1, 2, 3, 3, 5])
        ],
        (5, 4, 99, "HAS_DEVICE"),
        (6, 10, 4, "HAS_DEVICE"),
        *[(reading, 10, reading, "GENERATES") for reading in (20, 21, 99)],
    ],
}


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, *columns, **tables: collect_sorted_tuples(
        discover_jobs()[job](spark, write_tables(tmp_path, **tables)), *columns
    )


def test_posted_measure_stats(run):
    bodies = [
        '{"farmId":" F","sensor":{"tempC":"1.5","moisture":"NaN","humidity":null}}',
        '{"farmId":" F","sensor":{"tempC":2.5,"moisture":true,"humidity":[1]}}',
        '{"farmId":"F","sensor":"broken"}',
        '{"farmId":7,"sensor":{"tempC":1}}',
        '{"farmId":"F"',
    ]
    posts = [
        (index, parse_utc("2026-06-30"), body) for index, body in enumerate(bodies)
    ]
    assert run("posted_measure_stats", reading_posts=posts * 2) == [
        (" F", 2, 2.0, None, None, 1, 3),
        ("F", 1, None, None, None, 0, 0),
    ]


def test_migration_audit(run):
    sensors = [
        (1, 1, "D", "old"),
        (2, 1, "D", None),
        {"row_no": 3, "extra": '{"id":"2","farmId":"UNKNOWN"}'},
    ]
    merged_readings = [
        (1, 1, TIME),
        (2, 2, TIME),
        *[(day, 1, f"day {day}") for day in range(3, 10)],
    ]
    readings = [
        *merged_readings,
        (10, None, TIME),
        (11, 9, ""),
        (12, 9, TIME),
        (12, 9, TIME),
    ]
    audit = run("migration_audit", sensors=sensors, soil_readings=readings)
    assert audit == [(3, 13, 2, 2, 9, 1, 8, 8, Decimal("1.13"))]


def test_orphan_readings(run):
    sensors = [(1, 1), (2, 1), {"row_no": 3, "extra": '{"id":2}'}]
    readings = [
        (1, 1),
        (2, 2),
        (3, 9),
        (3, 9),
        {"reading_id": 7, "extra": '{"sensorId":"9"}'},
        (5, None),
    ]
    assert run("orphan_readings", sensors=sensors, soil_readings=readings) == [
        (None, "no_key", 1, 1, 5, 5),
        (9, "unknown_sensor", 3, 2, 3, 7),
    ]


def test_sensor_match_rules(run):
    sensors = [(10, 1, "A"), (20, 2, "B"), (30, None, "C"), (40, 2, None)]
    readings = [(1, 1), (1, 1), (2, 2), (3, 3), (4, 9), (5, None)]
    assert run("sensor_match_rules", sensors=sensors, soil_readings=readings) == [
        (1, 2, 1, "A", "A", "A", True),
        (2, 1, 2, "B", None, "B", False),
        (3, 1, 0, None, None, "C", False),
        (9, 1, 0, None, None, None, True),
    ]


def test_duplicate_reading_report(run):
    retried_readings = [(5, 1, TIME, 1.005, None, 4.0), (3, 1, TIME, 1.01, None, 4.0)]
    tz_offset_reading = (6, 1, "2026-06-30T11:00:00+01:00", 1.01, None, 4.0)
    readings = [
        *retried_readings,
        tz_offset_reading,
        *[(7, 2, "")] * 3,
        *[(8, None, TIME)] * 2,
    ]
    assert set(run("duplicate_reading_report", soil_readings=readings)) == {
        (md5(rb"1|2026-06-30T10:00:00Z|1.01|\N|4.00").hexdigest(), 1, TIME, 2, 2, 3),
        (md5(rb"2||\N|\N|\N").hexdigest(), 2, "", 3, 1, 7),
    }


def test_sync_batch_mean(run):
    oversized_batch = make_envelope(
        1,
        None,
        "2026-05-01",
        [
            make_sync_record(1, None),
            *[make_sync_record(1, 2.0)] * 9,
            make_sync_record(11, 1000.0),
        ],
    )
    incomplete_batch = make_envelope(2, "ann", "2026-05-01", [make_sync_record(1)] * 9)
    assert run(
        "sync_batch_mean",
        sync_envelopes=[oversized_batch, oversized_batch, incomplete_batch],
    ) == [
        (1, position, 1, "S1", 2.0 if position else None, None, None, 1.8)
        for position in range(10)
    ]


def test_sync_count_reconcile(run):
    full_batch = [make_sync_record(record_id) for record_id in range(1, 11)]
    envelopes = [
        make_envelope(1, "ann", "2026-05-01", full_batch),
        make_envelope(
            2,
            "ann",
            "2026-05-01",
            [
                make_sync_record(1, 99.0),
                make_sync_record(1, 11.0, "2026-06-01T09:00:00+02:00"),
            ],
        ),
        make_envelope(
            3,
            "bo",
            "2026-05-01",
            [
                *full_batch[2:],
                make_sync_record(3, None),
                make_sync_record(0, 9.0, TIME),
                make_sync_record(None),
            ],
        ),
        make_envelope(4, "cy", "2026-05-01", None),
    ]
    assert run("sync_count_reconcile", sync_envelopes=envelopes) == [
        ("ann", 10, [], 0, "ok", 2.0, parse_utc("2026-06-01T08:00")),
        ("bo", 8, [1, 2], 1, "mismatch", 1.0, parse_utc("2026-06-01T08:00")),
        ("cy", 0, list(range(1, 11)), 0, "mismatch", None, None),
    ]


def test_cache_freshness_report(run):
    payload = '{"data":[1,2],"data_version":"v7","refresh_interval_sec":100}'
    entries = [
        ("a", payload, 20),
        ("b", payload, 21),
        ("c", payload, 61),
        ("d", "{", None),
        ("e", None, 99),
    ]
    writes = [
        (index, parse_utc("2026-06-30T23:59:59.5"), *entry)
        for index, entry in enumerate(entries)
    ]
    writes += [
        (8, parse_utc("2026-06-30T23:59"), "f", payload, 60),
        (9, parse_utc("2026-07-01T00:00:01"), "e", payload, 99),
    ]
    assert run("cache_freshness_report", cache_writes=writes) == [
        ("a", True, 19, "v7", 2, "out-of-sync"),
        ("b", True, 20, "v7", 2, "partial"),
        ("c", True, 60, "v7", 2, "full"),
        ("d", True, None, None, 0, "full"),
        ("e", False, 0, None, 0, "out-of-sync"),
        ("f", False, 0, None, 0, "out-of-sync"),
    ]


def test_graph_path_rows(run):
    early, late = ("early", 5.0), ("late", 0.0)
    farm_names = ["Zeta"] * 4 + ["apple"] * 2 + [None] * 2
    paths = zip(
        farm_names, [early, early, late, late, early, late, early, late], strict=True
    )
    expected = [
        (seq_no, farm_name, *reading)
        for seq_no, (farm_name, reading) in enumerate(paths, 1)
    ]
    assert (
        run(
            "graph_path_rows",
            "seq_no",
            "farm_name",
            "reading_key",
            "reading_value",
            **GRAPH,
        )
        == expected
    )


def test_graph_path_counts(run):
    expected = [
        (1, "F1", 1, 2, 2),
        (2, "F2", 1, 2, 2),
        (3, "F2", 1, 4, 2),
        (4, None, 0, 0, 0),
    ]
    assert run("graph_path_counts", **GRAPH) == expected


def test_farm_daily_conditions(run):
    tables = {
        "sensors": [(1, 1, "D", "F"), (2, 2, "D", "G"), (3, 3, "D", None)],
        "soil_readings": [
            *[(1, 1, TIME, 10.0)] * 2,
            (2, 1, "2026-07-01T01:00:00+02:00", 40.0),
            (3, 1, "2026-06-29T00:00:00Z", 1.0),
            *[
                (4, 1, TIME, None),
                (5, 1, "junk", 9.0),
                (6, 2, TIME, 5.0),
                (7, 3, TIME, 5.0),
            ],
        ],
        "graph_nodes": [
            (node_id, "Farm", {"id": "F", "location": city})
            for node_id, city in enumerate(["Bend", "Ames", None])
        ],
        "weather_payloads": [
            make_payload(
                1,
                "Ames",
                "2026-07-01",
                daily=make_daily_series(["2026-06-29", "2026-06-30"], rain=[1.0, 2.0]),
            ),
            make_payload(
                2, "Ames", "2026-07-01", daily=make_daily_series(["2026-06-29"])
            ),
        ],
    }
    assert run("farm_daily_conditions", **tables) == [
        ("F", date(2026, 6, 29), 1, 1.0, "Ames", None),
        ("F", date(2026, 6, 30), 3, 20.0, "Ames", 2.0),
        ("G", date(2026, 6, 30), 1, 5.0, None, None),
    ]


def test_weather_rollup_by_grain(run):
    dates = ["2025-12-31", "2026-01-04", "2026-01-05", "2026-01-04"]
    series = make_daily_series(dates, [4.0, 99.0, 6.0, 9.0], [2.0] * 3, [1.0, 9.0])
    assert run(
        "weather_rollup_by_grain",
        weather_payloads=[make_payload(1, "Ames", "2026-06-01", daily=series)],
    ) == [
        ("Ames", "day", date(2025, 12, 31), 1, 3.0, 1.0),
        ("Ames", "day", date(2026, 1, 4), 1, None, None),
        ("Ames", "day", date(2026, 1, 5), 1, 4.0, None),
        ("Ames", "month", date(2025, 12, 1), 1, 3.0, 1.0),
        ("Ames", "month", date(2026, 1, 1), 2, 4.0, None),
        ("Ames", "week", date(2025, 12, 29), 2, 3.0, 1.0),
        ("Ames", "week", date(2026, 1, 5), 1, 4.0, None),
    ]


def test_soil_weather_day_keys(run):
    series = {
        "time": ["2026-05-01T00:00", "2026-05-01T23:00", "2026-05-01T24:00"],
        "rain": [0.1, 0.025, 9.0],
        "temperature_2m": [0.25, -0.35],
        "soil_moisture": [0.0001, 0.0002],
    }
    assert run(
        "soil_weather_day_keys",
        weather_payloads=[make_payload(1, "A:B", "2026-06-01", soil=series)],
    ) == [
        (
            "weather:2026-05-01:A:B",
            date(2026, 5, 1),
            0.12,
            0.2,
            -0.4,
            0.0002,
            None,
            3600,
        )
    ]


def test_observation_delivery_report(run):
    rows = [
        *[make_observation("A", "2026-05-31", ingested="2026-06-01")] * 2,
        make_observation("A", "2026-05-30", 20.0, ingested="2026-05-31T00:00:01"),
        make_observation("A", "2026-05-30", None, 20.0, ingested="2026-06-02"),
        make_observation("A", "2026-06-01"),
    ]
    assert run("observation_delivery_report", weather_observations=rows) == [
        ("A", 5, 3, 2, 1, 1, 3 * 86_400)
    ]


def test_weather_monthly_coverage(run):
    observations = [
        ("10:00", 10.0, 1.0),
        ("10:30", 10.0, 2.0),
        ("10:45", None, 4.0),
        ("11:00", 40.0),
        ("12:00", None, 8.0),
    ]
    rows = [
        make_observation("A", f"2026-02-01T{time}", *values)
        for time, *values in observations
    ]
    assert run("weather_monthly_coverage", weather_observations=rows) == [
        ("A", date(2026, 2, 1), 2, 2 / (28 * 24), 2.0, 12.0, 15.0, 20.0)
    ]
