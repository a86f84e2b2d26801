"""Tests for migration output files, shard verification and anomaly detection."""

import gzip
import json
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from agrilake.plans.migration import (
    anomalies,
    documents,
    lenient,
    queries,
    sql,
    verification,
)
from agrilake.plans.migration.quality import QualityThresholds
from tests.support import (
    assert_same_rows,
    parse_utc,
    read_json_lines,
    collect_dicts,
    run_sql,
    collect_sorted_tuples,
)
from tests.tables import make_df, write_tables

MIGRATION_RUN = documents.MigrationRun(parse_utc("2026-07-01"), "batch-7")
SENSORS = [
    (1, 1, "D1", "F/1", "oats", 1.5, 2.5, "M1"),
    (2, 2, "D2", "F2", "rye", None, None, "M1"),
]
READINGS = [
    (4, 1, "2026-06-29T10:00:00Z", 30.0, 21.0, 3.5),
    (3, 1, "2026-06-30T10:00:00Z", 31.0, 22.0, 3.9),
    (2, 2, "2026-06-29T10:00:00Z", 32.0, 23.0, 3.9),
    (1, 2, "2026-06-30T10:00:00Z", 33.0, 24.0, 3.9),
    (5, 9, "2026-06-30T10:00:00Z", 34.0, 25.0, 3.9),
]


def make_export_dfs(readings: list = READINGS, sensors: list = SENSORS) -> tuple:
    return make_df("soil_readings", readings), make_df("sensors", sensors)


def make_single_shard_readings(count: int) -> list[tuple]:
    """Return `count` readings that all belong to the same shard."""
    return [
        (100 + i, 1, "2026-06-28T10:00:00Z", i % 997 / 10, i % 31 + 0.5, 3.9)
        for i in range(count)
    ]


def test_migration_reads_exports_from_json_array_files(spark, tmp_path):
    (tmp_path / "sensors.json").write_text(
        json.dumps([{"row_no": 1, "sensor_id": 1, "farm_id": "F"}], indent=2)
    )
    (tmp_path / "soil_readings.json").write_text(
        json.dumps([{"reading_id": 8, "sensor_id": 1, "ts_utc": "2026"}])
    )
    migrated_df = queries.migrate_readings_to_documents(spark, str(tmp_path))
    assert collect_sorted_tuples(migrated_df, "reading_id", "lineage", "shard") == [
        (8, "UNKNOWN/2026", "readings_F_2026")
    ]


def test_verification_detects_altered_and_malformed_documents(warehouse):
    documents.migrate(warehouse, *make_export_dfs(), MIGRATION_RUN)

    def corrupt_shard(shard: str, old: str, new: str) -> None:
        folder = (
            warehouse.root / documents.SHARDS_FOLDER / f"safe_name=readings_{shard}"
        )
        file = folder / folder.names()[0]
        file.write_text(file.read_text().replace(old, new))

    # Simulate corruption: an altered measurement, an altered field not covered by the checksum, and a truncated line.
    corrupt_shard("F_1_2026-06-29", '"temp_c":21.0', '"temp_c":12.0')
    corrupt_shard("F_1_2026-06-30", "oats", "hops")
    corrupt_shard("F2_2026-06-29", '{"doc_id"', "")

    report_df = verification.verify_shards(warehouse, *make_export_dfs())
    assert collect_sorted_tuples(
        report_df, "shard", "stored_docs", "checksum_mismatches", "status"
    ) == [
        (None, 1, 1, "wrong_count"),
        ("readings_F/1_2026-06-29", 1, 1, "altered"),
        ("readings_F/1_2026-06-30", 1, 0, "altered"),
        ("readings_F2_2026-06-29", 0, 0, "wrong_count"),
        ("readings_F2_2026-06-30", 1, 0, "ok"),
    ]


def test_verify_only_checks_existing_output_without_rewriting(
    spark, warehouse, tmp_path
):
    data_dir = write_tables(tmp_path / "input", soil_readings=READINGS, sensors=SENSORS)
    queries.migrate_and_verify_shards(spark, data_dir, root=warehouse.root.path)
    folder = warehouse.root / documents.SHARDS_FOLDER
    altered_file, emptied_file, moved_file, _ = [
        folder / name / (folder / name).names()[0]
        for name in folder.names()
        if "=" in name
    ]
    # Simulate corruption: alter one file, empty another and move a third to the wrong partition.
    altered_file.write_text(altered_file.read_text().replace("32.0", "23.0"))
    emptied_file.write_text("")
    moved_file.rename_to(folder / "safe_name=readings_F2_2026-06-29" / "stray.json")
    corrupted_docs = read_json_lines(folder.path)

    report_df = queries.migrate_and_verify_shards(
        spark, data_dir, root=warehouse.root.path, verify_only=True
    )

    statuses = [
        status for _, status in collect_sorted_tuples(report_df, "shard", "status")
    ]
    assert statuses == ["misplaced", "ok", "altered", "wrong_count"]
    assert read_json_lines(folder.path) == corrupted_docs


def test_large_shards_use_bounded_gzip_files_and_verification_handles_corruption(
    spark, warehouse, tmp_path
):
    data_dir = write_tables(
        tmp_path / "input",
        soil_readings=READINGS + make_single_shard_readings(50_001),
        sensors=SENSORS,
    )

    def run_verification(**options) -> list[tuple]:
        report_df = queries.migrate_and_verify_shards(
            spark, data_dir, root=warehouse.root.path, **options
        )
        return collect_sorted_tuples(report_df, "shard", "stored_docs", "status")

    def list_shard_files(shard: str) -> list[Path]:
        return list(
            Path(
                warehouse.path(documents.SHARDS_FOLDER), f"safe_name=readings_{shard}"
            ).glob("*.json.gz")
        )

    def corrupt_shard(shard: str, transform) -> None:
        (file,) = list_shard_files(shard)
        file.write_bytes(transform(file.read_bytes()))
        file.with_name(f".{file.name}.crc").unlink()

    assert [status for *_, status in run_verification()] == ["ok"] * 5
    line_counts = [
        gzip.decompress(file.read_bytes()).count(b"\n")
        for file in list_shard_files("F_1_2026-06-28")
    ]
    assert sum(line_counts) == 50_001 and max(line_counts) <= 50_000

    # Simulate corruption: an altered measurement, a truncated gzip trailer, and a file truncated after its header.
    corrupt_shard(
        "F_1_2026-06-29",
        lambda compressed: gzip.compress(
            gzip.decompress(compressed).replace(b":21.0", b":12.0")
        ),
    )
    corrupt_shard("F_1_2026-06-30", lambda compressed: compressed[:-4])
    corrupt_shard("F2_2026-06-29", lambda compressed: compressed[:12])

    assert run_verification(verify_only=True) == [
        (None, 2, "wrong_count"),
        ("readings_F/1_2026-06-28", 50_001, "ok"),
        ("readings_F/1_2026-06-29", 1, "altered"),
        ("readings_F/1_2026-06-30", 1, "ok"),
        ("readings_F2_2026-06-29", 0, "wrong_count"),
        ("readings_F2_2026-06-30", 1, "ok"),
    ]


def test_audit_reports_each_fault_in_previous_migration(spark, awkward_dir):
    assert collect_sorted_tuples(
        queries.stored_document_faults(spark, awkward_dir), "reading_id", "faults"
    ) == [
        (None, ["unknown", "repeated", "misplaced", "wrong_checksum"]),
        (3, ["repeated"]),
        (4, ["altered"]),
        (5, ["wrong_checksum"]),
        *[(reading_id, ["misplaced"]) for reading_id in (6, 7)],
        *[(reading_id, ["missing"]) for reading_id in (8, 9, 10)],
        (99, ["unknown"]),
    ]
    status_by_shard = dict(
        collect_sorted_tuples(
            queries.stored_shard_audit(spark, awkward_dir), "shard", "status"
        )
    )
    expected_daily_statuses = [
        "ok",
        "stale_index",
        "wrong_count",
        "altered",
        "altered",
        "misplaced",
        "misplaced",
        "altered",
    ]
    assert [
        status_by_shard[f"readings_F_2026-06-0{day}"] for day in range(1, 9)
    ] == expected_daily_statuses
    assert (status_by_shard["Ghost"], status_by_shard["readings_F_2026-06-10"]) == (
        "stale_index",
        "wrong_count",
    )


def make_device_documents_df(device_ids: list[str]):
    schema = "line_id bigint, shard string, farm_id string, device_id string, ts_utc string, temp_c double"
    return make_df(
        schema,
        [
            (line_id, "old", "F", device_id, "2026-06-03T10", line_id / 3)
            for line_id, device_id in enumerate(device_ids)
        ],
    )


def test_lenient_migration_writes_unmatched_reading_with_defaults(warehouse):
    lenient.migrate(warehouse, *make_export_dfs(), MIGRATION_RUN.sync_time)
    docs_by_id = {
        document["reading_id"]: document
        for document in read_json_lines(warehouse.path(lenient.DOCUMENTS_FOLDER))
    }
    assert sorted(docs_by_id) == [1, 2, 3, 4, 5]
    assert (docs_by_id[5]["device_id"], docs_by_id[5]["farm_id"]) == (
        "SNS-9",
        "FARM-UNKNOWN",
    )
    assert (
        docs_by_id[5]["metadata"]["matched"],
        docs_by_id[5]["metadata"]["lookup_key"],
    ) == (False, "sensor_id")


def test_dropped_and_normalized_counts_sum_to_input_count(
    spark, awkward_dir, warehouse
):
    normalized_count = queries.normalize_reading_aliases(
        spark, awkward_dir, root=warehouse.root.path
    ).count()
    (report,) = warehouse.reports("normalize_readings")
    assert report["dropped"] > 0
    assert [{"n": normalized_count + report["dropped"]}] == run_sql(
        "SELECT count(*) AS n FROM soil_readings", awkward_dir
    )


def test_quality_thresholds_are_configurable(spark, tmp_path):
    data_dir = write_tables(tmp_path, soil_readings=READINGS[:2])
    flags_df = queries.reading_quality_flags(
        spark, data_dir, thresholds=QualityThresholds(low_battery_v=3.3, max_temp_c=21)
    )
    assert collect_sorted_tuples(
        flags_df, "reading_id", "low_battery", "abnormal_temp"
    ) == [(3, False, True), (4, False, False)]


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
def test_embedded_documents_match_reference_sql_and_output_files(
    request, spark, warehouse, tables
):
    data_dir = request.getfixturevalue(tables)
    embedded_df = queries.embed_related_rows(spark, data_dir, root=warehouse.root.path)
    assert_same_rows(
        collect_dicts(embedded_df.drop("checksum")),
        run_sql(sql.CUSTOMERS_WITH_CHILDREN, data_dir),
    )

    lines = [
        line
        for (line,) in collect_sorted_tuples(
            spark.read.text(warehouse.path("customer_documents"))
        )
    ]
    raw_payloads = [
        line.removeprefix('{"raw":').rpartition(',"meta":')[0] for line in lines
    ]
    payload_lengths = sorted(
        (json.loads(raw)["c_custkey"], len(raw)) for raw in raw_payloads
    )
    assert (
        collect_sorted_tuples(embedded_df, "c_custkey", "checksum") == payload_lengths
    )


def test_customer_orders_are_paginated(spark, awkward_dir):
    pages_df = queries.embed_related_rows(spark, awkward_dir, page_size=1)
    orders = collect_sorted_tuples(pages_df, "c_custkey", "page", "children.o_orderkey")
    assert orders == [(1, 1, [4]), (1, 2, [9]), (2, 1, [5]), (3, 1, [])]
    assert len(set(collect_sorted_tuples(pages_df, "doc_id"))) == 4


@pytest.mark.parametrize(
    ("normal", "faults"),
    [
        ([(30.0, 20.0, 12 + i % 3 / 100) for i in range(50)], []),
        (
            [(30 + i % 5 / 2, 20.0, 3.9) for i in range(50)],
            [(3.0, 20.0, 3.9), (57.0, 20.0, 3.9)],
        ),
        (
            [(30.0 + i, 20.0 - i, 3.9) for i in range(5)],
            [(655.35, 20.0, 3.9), (30.0, -127.0, 3.9)],
        ),
    ],
    ids=[
        "steady_at_twelve_volts",
        "jumps_from_steady_moisture",
        "error_codes_of_a_new_model",
    ],
)
def test_anomaly_baseline_is_learned_from_sensor_readings(warehouse, normal, faults):
    readings = [
        (index, 1, "2026-06-30T10:00:00Z", *values)
        for index, values in enumerate(faults + normal)
    ]
    flagged_df = anomalies.flag_documents(
        warehouse, *make_export_dfs(readings), MIGRATION_RUN
    )
    anomalous_ids = collect_sorted_tuples(
        flagged_df.filter("metadata.quality_flags.anomaly_detected"), "reading_id"
    )
    assert anomalous_ids == [(index,) for index in range(len(faults))]


def test_anomaly_detection_uses_per_sensor_baselines(warehouse):
    rng = random.Random(3)
    timestamp = "2026-06-30T10:00:00Z"
    dry_sensor, wet_sensor, new_sensor = 1, 2, 3
    normal = [
        (sensor, rng.gauss(moisture, 3), rng.gauss(20, 2), rng.gauss(3.9, 0.05))
        for sensor, moisture in [(dry_sensor, 10), (wet_sensor, 70)] * 100
    ]
    normal += [(new_sensor, 40.0, 20.0, 3.9), (dry_sensor, None, None, None)]
    # Inject anomalies. The first value is normal for the wet sensor, and the repeated outlier would skew a mean.
    faults = [
        (dry_sensor, 70.0, 20.0, 3.9),
        *[(wet_sensor, 70.0, -127.0, 3.9)] * 15,
        (new_sensor, 40.0, 85.0, 2.0),
    ]
    readings = [
        (index, sensor, timestamp, *values)
        for index, (sensor, *values) in enumerate(faults + normal)
    ]
    sensors = [
        (sensor, sensor, f"D{sensor}", "F", "oats", None, None, "M1")
        for sensor in (dry_sensor, wet_sensor, new_sensor)
    ]

    flagged_df = anomalies.flag_documents(
        warehouse, *make_export_dfs(readings, sensors), MIGRATION_RUN
    )

    flags_df = flagged_df.select("reading_id", "metadata.quality_flags.*")
    expected = [["soil_moisture"], *[["temp_c"]] * 15, ["temp_c", "battery_v"]]
    assert collect_sorted_tuples(
        flags_df.filter("anomaly_detected"), "reading_id", "anomalous_measures"
    ) == list(enumerate(expected))
    assert flags_df.filter("NOT anomaly_detected").count() == len(normal)


def test_sample_sensor_error_codes_are_flagged_with_few_false_positives(
    spark, sample_dir
):
    rows = collect_dicts(queries.reading_anomaly_flags(spark, sample_dir))
    flags = {True: [], False: []}
    for row in rows:
        flags[row["temp_c"] in (85, -127) or row["soil_moisture"] == 655.35].append(
            row["anomaly_detected"]
        )
    assert len(rows) == len(run_sql(sql.MIGRATED_DOCUMENTS, sample_dir))
    assert flags[True] and all(flags[True])
    assert sum(flags[False]) < 0.03 * len(rows)
