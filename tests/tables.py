"""Builders for small input tables that cover edge cases. All rows, including the corrupt ones, are synthetic."""

import json
from hashlib import md5
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from agrilake.sources import schemas
from tests.support import parse_utc

NAN, INFINITY = float("nan"), float("inf")

SCHEMAS = {
    "sensors": schemas.SENSORS,
    "soil_readings": schemas.SOIL_READINGS,
    "reading_posts": schemas.READING_POSTS,
    "farm_readings": schemas.FARM_READINGS,
    "sync_envelopes": schemas.SYNC_ENVELOPES,
    "cache_writes": schemas.CACHE_WRITES,
    "station_fetches": schemas.STATION_FETCHES,
    "weather_observations": schemas.WEATHER_OBSERVATIONS,
    "weather_payloads": schemas.WEATHER_PAYLOADS,
    "field_records": """record_id bigint, field_id string, crop string, sensor_readings array<double>,
        crop_photo string, farmer_note string, gps struct<lat: double, lng: double>, taken_at timestamp""",
    "graph_nodes": """node_id bigint, node_label string, props struct<
        id: string, name: string, location: string, type: string, model: string, metric: string, unit: string,
        value: double, temp_c: double, moisture: double, humidity: double, ts: timestamp>""",
    "graph_edges": "edge_id bigint, src_id bigint, dst_id bigint, rel_type string",
    "archived_sensors": schemas.SENSORS.replace(", extra string", ""),
    "archived_readings": schemas.SOIL_READINGS.replace(", extra string", ""),
    "shard_documents": """line_id bigint, shard string, reading_id bigint, farm_id string, device_id string,
        ts_utc string, soil_moisture double, temp_c double, battery_v double, checksum_md5 string""",
    "shard_index": "entry_id bigint, shard string, doc_count int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "customer": "c_custkey bigint, c_name string, c_nationkey int",
    "nation": "n_nationkey int, n_name string",
    "orders": "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double",
}

INVALID_TIMESTAMPS = [
    None,
    "",
    "n/a",
    "2026-02-30T10:00:00Z",
    "2026-06-30T24:00:00Z",
    "2026-06-30T10:00:60Z",
    "2026-06-30T10:00:00+24:00",
    "2026-02-30T10:00:00+19:00",
    "2026-06-30T10:00:00",
    "2026-06-30T10:00Z",
    "2026-06-30 10:00:00Z",
    "2026-06-30T10:00:00Z\n",
    "0000-00-00T00:00:00Z",
]


def make_arrow_table(schema: str, rows: list) -> pa.Table:
    """Build an Arrow table from dicts or tuples of the leading columns. `schema` is a table name or a DDL string."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    row_dicts = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=False))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def make_df(schema: str, rows: list) -> DataFrame:
    return SparkSession.active().createDataFrame(
        make_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def write_tables(folder: Path, **tables: list) -> str:
    """Write every input table to a folder as Parquet. Tables that are not provided are written empty."""
    folder.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def report(
    time,
    temperature=20.0,
    rain=None,
    humidity=None,
    station="https://example.org/stations/KAAA",
) -> dict:
    measurements = {
        "temperature": temperature,
        "precipitation_last_hour": rain,
        "relative_humidity": humidity,
    }
    return {
        "properties": {
            "timestamp": time,
            "station": station,
            **{k: {"value": v} for k, v in measurements.items()},
        }
    }


def make_fetch(fetch_id, city, observations, **overrides) -> dict:
    required_fields = {
        "source_timestamp": parse_utc("2026-06-01T00:00:00.000123"),
        "etl_batch_id": f"b{fetch_id}",
    }
    return {
        "fetch_id": fetch_id,
        "city": city,
        "observations": observations,
        **required_fields,
        **overrides,
    }


def make_observation(
    station, time, temperature=20.0, rain=None, humidity=None, ingested="2026-06-01"
) -> tuple:
    observed_at = parse_utc(time)
    ingested_at = parse_utc(ingested)
    observation_id = f"{station}_{int(observed_at.timestamp())}"
    measurements = temperature, rain, humidity, None, None
    return (
        observation_id,
        station,
        observed_at,
        *measurements,
        ingested_at,
        ingested_at,
        "request",
        "batch",
    )


def make_payload(payload_id, city, fetched_at, team="agronomy", **series) -> dict:
    metadata = team and {"team": team, "etl_batch_id": f"b{payload_id}"}
    return {
        "payload_id": payload_id,
        "city": city,
        "fetched_at": parse_utc(fetched_at),
        "metadata": metadata,
        **series,
    }


def make_daily_series(dates, max_temps=None, min_temps=None, rain=None) -> dict:
    return {
        "time": dates,
        "temperature_2m_max": max_temps,
        "temperature_2m_min": min_temps,
        "precipitation_sum": rain,
    }


def make_sync_record(
    record_id, reading=1.0, ts="2026-06-01T08:00:00Z", **overrides
) -> dict:
    return {
        "id": record_id,
        "sensor_code": f"S{record_id}",
        "reading": reading,
        "ts": ts,
        **overrides,
    }


def make_envelope(envelope_id, author, received_at, records) -> tuple:
    return (
        envelope_id,
        parse_utc(received_at),
        {"author": author, "uuid_source": f"u{envelope_id}"},
        records,
    )


def make_post_body(**overrides) -> str:
    body = {
        "deviceId": "D1",
        "farmId": "F1",
        "sensor": {"tempC": 21.5, "moisture": 30, "humidity": "55.5"},
        "gps": {"lat": 90, "lon": "-180"},
        "timestamp": "2026-06-30T10:00:00.1234567Z",
    }
    return json.dumps(body | overrides)


def _migration_tables() -> dict:
    time = "2026-06-30T10:00:00Z"
    readings = [
        (1, time, 30.0, 21.005, 3.6),
        (1, time, 30.0, 21.005, 3.6),
        (1, "2026-06-30T16:00:00Z", 0.0, -0.001, 3.5),
        (1, "2026-06-30T22:00:00.000001Z", -1.0, 60.0, 3.49),
        (1, "2026-06-30T23:30:00-07:00", None, None, None),
        (2, "1970-01-01T00:00:05Z", 655.35, -127.0, 4.0),
        (2, "1970-01-01T00:00:00.5+05:30", 1.0, 85.0, 4.0),
        (2, "2026-06-29T00:00:00Z", 12.0, -10.0, 4.0),
        (2, "2026-06-29T11:00:00Z", 12.0, 20.0, 4.0),
        *[
            (sensor_id, time, 5.0, 5.0, 4.0)
            for sensor_id in (3, 4, 5, 6, 7, 99, -1, None)
        ],
        *[(1, invalid_ts, 9.0, 9.0, 4.0) for invalid_ts in INVALID_TIMESTAMPS],
        (
            None,
            None,
            None,
            None,
            None,
            f'{{"sensorId":"2","ts":null,"timestamp":"{time}","value":"7.50","batt_v":4}}',
        ),
        (None, time, None, None, None, '{"sensorId":2.0,"value":"1e3","batt_v":true}'),
        (
            None,
            time,
            None,
            None,
            None,
            '{"sensorId":2,"temperature_c":"x","temperature":5}',
        ),
        (None, time, None, None, None, '{"sensorId":2.5}'),
        (None, time, None, None, None, '{"SENSORID":2}'),
        (1, None, None, None, None, f'{{"ts":"","timestamp":"{time}"}}'),
        (1, None, None, None, None, '{"ts":1782813600}'),
        (1, time, None, 1.0, 4.0, '{"value":0}'),
        (1, time, None, 2.0, 4.0, '{"value":3} trailing'),
        (1, time, None, 3.0, 4.0, '[{"value":3}]'),
        (2, "2026-06-29T05:30:00Z", 12.0, 20.0, 4.0),
    ]
    readings_with_ids = [(10 * index, *values) for index, values in enumerate(readings)]
    sensors = [
        (1, 1, "D-old", "F-old", "barley", 1.0, 1.0, "M1"),
        (2, 2, "Dé🌱", "F 7/annex", "BARLEY", 0.0, 0.0, "M1"),
        (5, 1, "D1", "F1", "oats", 37.1234565, -121.5, "M1"),
        (6, 3, None, None, None),
        (7, 4, "", "", " barley"),
        (
            9,
            None,
            None,
            None,
            "Barley",
            None,
            None,
            "M2",
            '{"id":"5","deviceId":"D5","farmId":"F1","latitude":"1.5"}',
        ),
        (10, None, "D-none", "F-none", "barley"),
        (11, 7, "D7", "F_7_annex", "barley malt"),
        (12, 8, "D-silent", "F1", "oats"),
    ]
    return {
        "sensors": sensors,
        "soil_readings": [
            *readings_with_ids,
            readings_with_ids[0],
            readings_with_ids[14],
        ],
    }


def _retired_tables() -> dict:
    """Build ten daily archived readings and their shards. Only the first shard is valid."""

    def make_shard_document(day: int, **overrides) -> dict:
        time = f"2026-06-{day:02}T10:00:00Z"
        checksum = md5(
            rf"F|D|{time}|{overrides.get('soil_moisture', 30):.2f}|\N|\N".encode()
        ).hexdigest()
        content = {
            "reading_id": day,
            "farm_id": "F",
            "device_id": "D",
            "ts_utc": time,
            "soil_moisture": 30.0,
        }
        return {
            "shard": f"readings_F_{time[:10]}",
            **content,
            "checksum_md5": checksum,
            **overrides,
        }

    documents = [
        *map(make_shard_document, (1, 2, 3, 3)),
        make_shard_document(4, soil_moisture=31.0),
        make_shard_document(5, checksum_md5=None),
        make_shard_document(6, shard="readings_F_2026-06-07"),
        make_shard_document(7, shard="readings_F_2026-06-06"),
        make_shard_document(8, reading_id=99),
        make_shard_document(
            9, reading_id=None, farm_id=None, device_id="", ts_utc=None
        ),
        make_shard_document(
            9,
            reading_id=None,
            farm_id="UNKNOWN",
            device_id="",
            ts_utc="UNKNOWN",
            shard="Lost",
        ),
    ]
    readings = [(day, 1, f"2026-06-{day:02}T10:00:00Z", 30.0) for day in range(1, 11)]
    return {
        "archived_sensors": [
            (1, 1, "D-old", "F"),
            (2, 1, "D", "F"),
            (3, None, "D-none", "F"),
        ],
        "archived_readings": [
            *readings,
            (11, 1, ""),
            (12, None, "2026-06-01T10:00:00Z"),
            (13, 5, "time"),
        ],
        "shard_documents": [
            {"line_id": index, **document} for index, document in enumerate(documents)
        ],
        "shard_index": [
            (1, "readings_F_2026-06-01", 1),
            (2, "readings_F_2026-06-01", None),
            (3, "Ghost", 4),
        ],
    }


def _reading_tables() -> dict:
    bodies = [
        make_post_body(),
        make_post_body(deviceId="  D2 ", farmId="\tF2", note="ok", extra=[1]),
        make_post_body(note=5),
        make_post_body(deviceId="   ", farmId=7),
        make_post_body(sensor=[1], gps=None),
        make_post_body(sensor={"tempC": "NaN", "moisture": True, "humidity": ""}),
        make_post_body(sensor={"tempC": " 5", "moisture": None, "humidity": 1e2}),
        make_post_body(gps={"lat": 90.000001, "lon": "180.1"}),
        make_post_body(timestamp="2026-06-30T10:00:00+00:00"),
        *[make_post_body(timestamp=invalid_ts) for invalid_ts in INVALID_TIMESTAMPS],
        make_post_body()[:-1],
        make_post_body() + make_post_body(),
        make_post_body() + ",1",
        f"[{make_post_body()}]",
        f" \n{make_post_body()} ",
        "{'deviceId': 'D1'}",
        "{}",
        "null",
        "",
        None,
    ]
    posts = [
        (index, parse_utc(f"2026-06-{24 + index % 3}T12:00"), body)
        for index, body in enumerate(bodies)
    ]

    notes = [
        None,
        "",
        ' a, "b" \\ ',
        "line\r\nbreak\rand\nmore",
        '\\"',
        "#🌱",
        "null",
        '""',
        "\x00\t",
    ]
    reading_cases = [
        ("D1", "F1", (1.005, NAN, 50.0), (90.0, -180.0), "2026-06-30T12:00:00Z"),
        ("D1", "F1", (1.005, 2.0, None), (90.1, 0.0), "2026-06-30T14:00:00+02:00"),
        ("D1", "F1", None, None, "2026-06-30T00:00:00Z"),
        ("D2", "f1", (1.015, 1e-7, 1e10), (None, 181.0), "2026-06-29T23:59:59.999999Z"),
        ("D2", "", (-1.025, 7.0, 10.0), (0.0, 0.0), "2027-03-14T02:30:00.0509Z"),
        ("", "F3", (NAN, NAN, NAN), (0.0, 0.0), "2026-06-30T13:00:00.5Z"),
        (None, None, (5.0, 5.0, 5.0), (0.0, 0.0), "2027-03-14T02:30:00.0509Z"),
        *[
            ("D3", "F4", (20.0, 30.0, 40.0), (0.0, 0.0), invalid_ts)
            for invalid_ts in INVALID_TIMESTAMPS
        ],
        *[
            (
                f"T{index}",
                f"twin{index}",
                (20.0, 30.0, 40.0),
                None,
                "2026-06-01T00:00:00Z",
            )
            for index in range(9)
        ],
    ]
    ingestion_times = [
        parse_utc("2026-05-31T23:59:59.999999"),
        parse_utc("2026-06-01"),
        parse_utc("2026-06-08T03:00"),
    ]
    farm_readings = [
        (
            index,
            device,
            farm,
            sensor,
            gps,
            notes[index % len(notes)],
            ts,
            ingestion_times[index % 3],
        )
        for index, (device, farm, sensor, gps, ts) in enumerate(reading_cases)
    ]
    return {
        "reading_posts": [*posts, posts[0], posts[3]],
        "farm_readings": farm_readings,
    }


def _handheld_tables() -> dict:
    base_records = [
        make_sync_record(record_id, float(record_id)) for record_id in range(1, 11)
    ]
    envelopes = [
        make_envelope(1, "ann", "2026-05-01", base_records),
        make_envelope(
            2,
            "ann",
            "2026-05-02",
            [
                make_sync_record(11),
                make_sync_record(1, 5.0, notes="first", tags=["a", None]),
            ],
        ),
        make_envelope(
            4,
            "ann",
            "2026-06-20",
            [
                make_sync_record(1, None, tags=[]),
                make_sync_record(2, 0.0),
                make_sync_record(2, 7.0),
                make_sync_record(12),
            ],
        ),
        make_envelope(
            3, "ann", "2026-06-20", [make_sync_record(2, 9.0), make_sync_record(13)]
        ),
        make_envelope(
            5,
            "bo",
            "2026-05-01",
            [
                make_sync_record(11),
                make_sync_record(0),
                make_sync_record(-3),
                make_sync_record(None),
                make_sync_record(None),
            ],
        ),
        make_envelope(6, "bo", "2026-06-21", None),
        make_envelope(
            7, "cy", "2026-05-01", [*base_records, make_sync_record(11, ts="junk")]
        ),
        make_envelope(
            8,
            "cy",
            "2026-06-21",
            [*base_records[:9], make_sync_record(10, None, ts="2026-02-30T00:00:00Z")],
        ),
        make_envelope(9, "di", "2026-06-21", [*base_records[:9], None]),
        make_envelope(
            10,
            "ed",
            "2026-06-21",
            [*base_records[:9], make_sync_record(10, ts="2026-06-01T08:00:00+01:00")],
        ),
        make_envelope(11, "", "2026-06-21", []),
        make_envelope(12, None, "2026-06-21", base_records),
        (13, parse_utc("2026-06-21"), None, base_records),
        make_envelope(
            14,
            "fay",
            "2026-06-22",
            [{"id": 0, "sensor_code": "", "ts": "t"}, {"sensor_code": "", "ts": ""}],
        ),
    ]
    taken_at = parse_utc("2026-06-01")
    field_records = [
        (1, "A", "oats", [12.0] * 5, "a.JPG", "fine", (90.0, -180.0), taken_at),
        (
            2,
            "A",
            None,
            [11.9, 12.1, 11.7, 12.3],
            "a.jpg\n",
            " \t\r\n",
            (90.1, 0.0),
            None,
        ),
        (
            3,
            None,
            "oats",
            [11.995, None, None, None, None],
            "jpg",
            None,
            None,
            taken_at,
        ),
        (4, "B", "oats", [1.0, 1.01], "a.png ", " ", (None, 0.0), taken_at),
        (5, "B", "oats", [-1000.0], ".webp", "x", (0.0, 0.0), taken_at),
        (6, "B", "oats", [-1.0, -1.01], None, "x", (0.0, 0.0), taken_at),
        (7, "B", "oats", []),
        (8, "B", "oats", [None]),
        (9,),
    ]
    return {
        "sync_envelopes": [*envelopes, envelopes[0], envelopes[4]],
        "field_records": field_records,
    }


def _cache_tables() -> dict:
    reading_json = '{"reading":1.5,"unit":"%","updatedAt":"2026-06-30T23:00:00Z","meta":{"author":"ann"}}'
    listing_json = '{"data":[{"sensorId":"a","reading":1},{"sensorId":2,"reading":"3"},null,7],"data_version":"v1"}'
    writes = [
        ("22:00:00", "reading:a", reading_json, None),
        (
            "23:59:30",
            "reading:a",
            '{"reading":2,"updatedAt":"2026-06-30T23:30:00+02:00"}',
            30,
        ),
        ("22:00:00", "reading:b", reading_json, None),
        ("23:59:30.000001", "reading:b", '{"reading":"2","unit":null,"meta":null}', 30),
        ("22:00:00", "reading:c", reading_json, None),
        ("22:00:00", "reading:c", None, None),
        ("23:00:00", "reading:d", '{"reading":', None),
        ("22:00:00", "reading:e:1", None, None),
        ("23:00:00", "reading:e:1", '{"meta":"ann","unit":5}', 2_000_000_000),
        ("23:00:00", "reading:", "{}", 0),
        ("23:00:00", "Reading:f", reading_json, None),
        ("23:12:00", "agri:F1:oats", listing_json, 3600),
        ("23:11:59", "agri:F1", listing_json, 3600),
        (
            "23:36:00",
            "agri:F2:oats:x",
            '{"data":{"a":1},"data_version":3,"refresh_interval_sec":0}',
            3600,
        ),
        ("23:59:00", "agri:F3:oats", '{"data":[],"refresh_interval_sec":600}', 300),
        ("22:00:00", "agri:F4:oats", listing_json, 60),
        ("23:00:00", "author:ann", "[1]", None),
    ]
    rows = [
        (index, parse_utc(f"2026-06-30T{time}"), *rest)
        for index, (time, *rest) in enumerate(writes)
    ]
    boundary_writes = [
        (90, parse_utc("2026-07-01"), "reading:now", reading_json, 1),
        (91, parse_utc("2026-07-01T00:00:01"), "reading:a", reading_json, None),
    ]
    return {"cache_writes": [*rows, rows[0], *boundary_writes]}


def _graph_tables() -> dict:
    noon = parse_utc("2026-06-01T12:00:00.5")
    nodes = [
        (1, "Farm", {"id": "F1", "name": "Éden", "location": "Old town"}),
        (2, "Farm", {"id": "F1", "name": "", "location": "Ames"}),
        (3, "Farm", {"id": "", "name": "zeta"}),
        (4, "Farm", None),
        (5, "farm", {"id": "F1"}),
        (6, None, {"id": "X"}),
        (7, "Farm", {"id": "F1"}),
        (10, "Device", {"id": "D1", "type": "probe"}),
        (11, "Device", {"type": ""}),
        (12, "Device", {"id": "D3"}),
        (
            20,
            "Reading",
            {"id": "R1", "value": 0.0, "temp_c": 3.0, "ts": noon, "unit": ""},
        ),
        (21, "Reading", {"id": "R1", "moisture": 5.0}),
        (22, "Reading", {"id": "", "humidity": 7.0, "ts": noon}),
        (23, "Reading", None),
    ]
    device_edges = [
        (1, 10),
        (1, 10),
        (2, 10),
        (3, 10),
        (3, 11),
        (4, 11),
        (5, 10),
        (1, 12),
        (1, 99),
        (10, 1),
        (1, 20),
        (1, 2),
    ]
    reading_edges = [
        (10, 20),
        (10, 20),
        (10, 21),
        (10, 22),
        (11, 22),
        (11, 23),
        (20, 10),
        (12, 12),
        (99, 21),
        (6, 99),
    ]
    edges = [(*endpoints, "HAS_DEVICE") for endpoints in device_edges] + [
        (*endpoints, "GENERATES") for endpoints in reading_edges
    ]
    return {
        "graph_nodes": nodes,
        "graph_edges": [(index, *edge) for index, edge in enumerate(edges)],
    }


def _weather_tables() -> dict:
    months = [f"{2025 + index // 12}-{index % 12 + 1:02}" for index in range(14)]
    invalid_ts_reports = [None, {"properties": None}, *map(report, INVALID_TIMESTAMPS)]
    fetches = [
        make_fetch(
            1,
            "Ames",
            [
                report("2026-05-31T23:10:00.9Z", 293.15, 0.002, 120.0),
                *invalid_ts_reports,
            ],
            historical_observations=[
                report("2026-06-01T01:50:00+02:00", 100.0, 1.0, station="KBBB")
            ],
            forecast=[
                {"temperature": 50.0},
                None,
                *[{"temperature": 68.0}] * 5,
                {"temperature": 999.0},
            ],
        ),
        make_fetch(
            2,
            "Ames",
            None,
            historical_observations=[
                report(f"{m}-01T00:00:00Z", station="x/") for m in months
            ],
        ),
        make_fetch(
            3,
            "Bend",
            [report("2026-05-01T00:00:00Z", None, 5.0, station=None)],
            sync_type="partial",
        ),
        make_fetch(4, "Cary", [], forecast=[]),
    ]
    observations = [
        make_observation("A", "2026-05-31T23:05", 10.0, 2.0, 120.0),
        make_observation("A", "2026-05-31T23:05", 10.0, 2.0, 120.0),
        make_observation("A", "2026-05-31T23:05", None, 9.0, 120.0),
        make_observation("A", "2026-05-31T23:55", 13.0, 3.0, None, "2026-06-15"),
        make_observation("A", "2026-05-31T23:55", 12.0, None, None, "2026-06-30"),
        make_observation("A", "2026-05-31T00:00", 30.0, 0.5, 110.0, "2026-06-30"),
        make_observation("A", "2026-06-01T00:00", 30.0, 0.25, 50.0),
        make_observation("unknown", "2026-03-08T10:30", -5.0, 0.5),
        make_observation("mute", "2026-05-01T00:00", None, 4.0, 40.0),
        *[
            make_observation("B", f"{month}-{day:02}T12:00", 24.0)
            for month in months
            for day in (1, 9, 28)
        ],
    ]
    hours = [
        "2026-03-08T02:00",
        "2026-03-08T02:00",
        "2026-03-08T03:00",
        "2026-03-31T24:00",
        None,
        "2026-04-01T00:00",
    ]
    daily_timestamps = [f"2026-05-{day:02}T00:00" for day in range(1, 10)]
    truncated_arrays = make_daily_series(
        ["2026-06-28", "2026-06-29", "2026-06-30"], [9.0, 8.0], [1.0], [0.0]
    )
    duplicate_dates = make_daily_series(
        ["2026-06-30", "2026-06-28", "2026-06-30"], rain=[2.0, 10.0, 1.9, 7.0]
    )
    invalid_dates = make_daily_series(
        ["2026-05-31", "2026-02-30", None, "2026-6-1", "2026-06-28"]
    )
    leap_year = make_daily_series(
        ["2023-02-28", "2023-03-01", "2024-02-29"], rain=[-1.0]
    )
    complete_temps = make_daily_series(
        ["2026-05-01", "2026-05-02"], [20.0, 22.0], [10.0, 11.0]
    )
    revised_hour = {
        "time": hours,
        "temperature_2m": [1.0, 2.0, 4.0],
        "precipitation": [5.0],
    }
    rounding_ties = {
        "time": hours,
        "temperature_2m": [9.0, 0.05, 0.25],
        "rain": [9.0, 0.1, 0.025],
    }
    payloads = [
        make_payload(9, "Ames", "2026-06-01", daily=truncated_arrays),
        make_payload(2, "Ames", "2026-06-30", daily=duplicate_dates),
        make_payload(1, "Ames", "2026-06-30", None, daily=invalid_dates),
        make_payload(3, "Bend", "2026-06-01", "irrigation", daily=leap_year),
        make_payload(
            4, "Bend", "2026-06-29", "irrigation", daily=make_daily_series(None)
        ),
        make_payload(5, "Cary", "2026-06-01", "Agronomy", daily=complete_temps),
        make_payload(6, "Ames", "2026-06-01", hourly=revised_hour),
        make_payload(
            7,
            "AMES",
            "2026-06-01",
            None,
            hourly={"time": hours[:1], "wind_gusts_10m": [3.0, 4.0]},
        ),
        make_payload(8, "A:B", "2026-06-01", soil=rounding_ties),
        make_payload(
            10,
            "Bend",
            "2026-06-01",
            soil={"time": daily_timestamps, "soil_moisture": [0.00015, 0.00025] * 4},
        ),
        make_payload(11, "Dale", "2026-06-01", None),
    ]
    return {
        "station_fetches": fetches,
        "weather_observations": observations,
        "weather_payloads": payloads,
    }


def _other_tables() -> dict:
    def make_vector(first_value) -> list:
        return [first_value] + [0.5] * 63

    invalid_vectors = [
        make_vector(None),
        make_vector(NAN),
        make_vector(INFINITY),
        make_vector(-INFINITY),
        [1.0],
        [],
        None,
    ]
    valid_rows = [
        (make_vector(1.0), None),
        *[(make_vector(1.0), 1)] * 3,
        (make_vector(3.0), 2),
        (make_vector(5.0), 2),
    ]
    return {
        "embeddings": [
            (index, *row)
            for index, row in enumerate([(v, 1) for v in invalid_vectors] + valid_rows)
        ],
        "customer": [(1, "Ann", 1), (2, None, None), (3, "Cy", 7)],
        "nation": [(1, "PERU"), (None, "NOWHERE")],
        "orders": [
            (9, 1, "F", 2.5),
            (4, 1, None, None),
            (5, 2, "O", None),
            (6, None, "O", 1.0),
            (7, 8, "O", 1.0),
        ],
    }


def make_edge_case_tables() -> dict[str, list]:
    """Build rows for every input table, covering nulls, duplicates, ties, boundary values and malformed data."""
    farm_tables = (
        _migration_tables()
        | _reading_tables()
        | _handheld_tables()
        | _cache_tables()
        | _graph_tables()
    )
    return farm_tables | _retired_tables() | _weather_tables() | _other_tables()
