"""Test warehouse tables, file I/O and the shared checkpoint directory."""

from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from agrilake import Warehouse, configure
from agrilake.operators.observing import observe_count
from agrilake.operators.reuse import intermediate_tables, materialize
from agrilake.sources import files, replay
from agrilake.sources.folders import Folder, get_shared_folder
from agrilake.sources.partitioning import Partitioning
from agrilake.sources.staging import Staging
from agrilake.sources.tables import Load, Table, TableSpec
from tests.support import (
    parse_utc,
    list_parquet_files,
    stopped_at,
    collect_sorted_tuples,
)
from tests.tables import make_arrow_table, make_df

COUNTS_SPEC = TableSpec(
    "counts",
    "key int, total bigint",
    ["key"],
    Partitioning("tens", lambda _: F.expr("key div 10")),
)


def make_counts_df(*rows: tuple):
    return make_df(COUNTS_SPEC.schema, list(rows))


@pytest.fixture
def table(warehouse) -> Table:
    counts_table = warehouse.table(COUNTS_SPEC)
    counts_table.upsert(make_counts_df((None, 5), (1, 10), (2, None), (11, 30)))
    return counts_table


def test_upsert_rewrites_only_affected_partitions(table):
    unaffected_files = list_parquet_files(f"{table.folder.path}/tens=1")
    assert table.upsert(make_counts_df((None, 6), (1, 11), (21, 40))) == 3
    assert collect_sorted_tuples(table.read()) == [
        (None, 6),
        (1, 11),
        (2, None),
        (11, 30),
        (21, 40),
    ]
    assert list_parquet_files(f"{table.folder.path}/tens=1") == unaffected_files


def test_insert_new_skips_existing_keys(table):
    assert table.insert_new(make_counts_df((None, 0), (1, 0), (3, 7))) == 1
    assert collect_sorted_tuples(table.read([0])) == [
        (None, 5),
        (1, 10),
        (2, None),
        (3, 7),
    ]


def test_append_does_not_commit_stale_task_output(table):
    make_counts_df((3, 7)).write.parquet(
        f"{table.folder.path}/_temporary/0/task_1_0001_m_000000/tens=0"
    )
    table.insert_new(make_counts_df((3, 7)))
    assert collect_sorted_tuples(table.read().filter("key = 3")) == [(3, 7)]


def test_replace_slices_deletes_slices_without_new_rows(table):
    table.replace_slices(
        make_counts_df((1, 1), (1, 2)), make_df("key int", [(1,), (11,)])
    )
    assert collect_sorted_tuples(table.read()) == [(None, 5), (1, 1), (1, 2), (2, None)]


@pytest.mark.parametrize(
    "stop",
    [(Folder, "write_text"), (Staging, "publish"), (Folder, "rename_to")],
    ids=["while_staging", "before_the_copy", "after_the_copy"],
)
def test_retrying_failed_load_is_idempotent(table, stop):
    def load():
        table.rewrite(
            [0, 1],
            lambda df: df.withColumn("total", F.col("total") + 1),
            Load("daily", 7),
        )

    with stopped_at(*stop):
        load()
    load()
    load()
    assert collect_sorted_tuples(table.read()) == [
        (None, 6),
        (1, 11),
        (2, None),
        (11, 31),
    ]


def test_partition_lost_in_failed_overwrite_is_recovered(table):
    with stopped_at(Staging, "publish"):
        table.upsert(make_counts_df((1, 11)))
    make_counts_df().write.mode("overwrite").parquet(f"{table.folder.path}/tens=0")

    table.upsert(make_counts_df((12, 1)))

    assert collect_sorted_tuples(table.read()) == [
        (None, 5),
        (1, 11),
        (2, None),
        (11, 30),
        (12, 1),
    ]


def test_compaction_merges_files_and_preserves_rows(table):
    table.append(make_counts_df((3, 1)))
    rows_before = collect_sorted_tuples(table.read())
    table.compact([0])
    assert len(list_parquet_files(f"{table.folder.path}/tens=0")) == 1
    assert collect_sorted_tuples(table.read()) == rows_before


def test_warehouse_bucket_count_is_persisted_and_immutable(spark, tmp_path):
    Warehouse(spark, str(tmp_path), buckets=5)
    assert Warehouse(spark, str(tmp_path)).buckets == 5
    with pytest.raises(ValueError, match="5 buckets"):
        Warehouse(spark, str(tmp_path), buckets=6)


def test_reports_are_returned_in_write_order(warehouse):
    warehouse.report("load", rows=1)
    warehouse.report("load", rows=2, note="é")
    assert warehouse.reports("load") == [{"rows": 1}, {"rows": 2, "note": "é"}]


def test_materialize_writes_to_session_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path
        for path in materialize(make_counts_df((1, 1)), "test").inputFiles()
    )


def test_intermediate_tables_are_deleted_on_context_exit(spark):
    with intermediate_tables(spark, "passing") as materialize_temp:
        assert collect_sorted_tuples(materialize_temp(make_counts_df((1, 1)))) == [
            (1, 1)
        ]
        assert any("passing" in name for name in get_shared_folder(spark).names())
    assert not any("passing" in name for name in get_shared_folder(spark).names())


@pytest.mark.parametrize("wanted", [3, -1], ids=["some_are_left", "none_is_left"])
def test_observe_count_is_unaffected_by_downstream_filters(spark, wanted):
    df, get_count = observe_count(spark.range(10), F.col("id") > 1)
    materialize(
        df.filter(F.col("id") == wanted)
        .groupBy(F.col("id") % 2)
        .count()
        .select("count")
        .distinct(),
        "test",
    )
    assert get_count() == 8


def test_checkpoint_dir_is_required_on_cluster():
    cluster_session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_configure_preserves_user_settings(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.codegen.hugeMethodLimit", "9000")
    configure(session)
    assert session.conf.get("spark.sql.codegen.hugeMethodLimit") == "9000"
    assert session.conf.get("spark.sql.variant.allowDuplicateKeys") == "true"


def test_json_arrays_respect_rows_per_file_and_round_trip(spark, tmp_path):
    rows = [
        (
            index,
            parse_utc("2026-06-01T00:00:00.000123"),
            'a "b"\n]' if index % 2 else None,
        )
        for index in range(7)
    ]
    df = make_df("id int, taken_at timestamp, note string", rows).coalesce(1)
    files.write_json_arrays(df, str(tmp_path), rows_per_file=3)
    result_df = files.read_json(spark, str(tmp_path), df.schema, whole_files=True)
    assert len(result_df.inputFiles()) == 3
    assert collect_sorted_tuples(result_df) == rows


def test_json_arrays_are_compressed(spark, tmp_path):
    files.write_json_arrays(spark.range(5000).toDF("reading_id"), str(tmp_path))
    uncompressed_size = sum(
        len(line) for (line,) in collect_sorted_tuples(spark.read.text(str(tmp_path)))
    )
    assert (
        0
        < sum(file.stat().st_size for file in tmp_path.glob("part-*"))
        < uncompressed_size / 4
    )


@pytest.mark.parametrize("name", ["", "missing"])
def test_read_json_raises_when_no_files_exist(spark, tmp_path, name):
    with pytest.raises(FileNotFoundError, match="no JSON files"):
        files.read_json(spark, str(tmp_path / name), "id int")


def test_source_json_is_used_in_place_and_converted_json_is_cleaned_up(
    spark, tmp_path, awkward_dir
):
    (tmp_path / "sensors.json").write_text('{"row_no": 1}')
    with replay.json_files(spark, str(tmp_path), "sensors") as source_path:
        assert source_path == str(tmp_path / "sensors.json")
    with replay.json_files(spark, awkward_dir, "sensors") as converted_path:
        assert Path(converted_path).exists()
    assert Path(source_path).exists() and not Path(converted_path).exists()


def test_split_into_batches_returns_each_row_once_in_order():
    times = [
        parse_utc("1969-12-31T23:59:59.5"),
        parse_utc("1970-01-01T00:00:01"),
        parse_utc("1970-01-01T00:00:04.999"),
    ]
    batches = replay.split_into_batches(
        make_df("arrived timestamp", [(time,) for time in times]), "arrived", 3
    )
    assert [row for batch_df in batches for row in collect_sorted_tuples(batch_df)] == [
        (time,) for time in times
    ]


@pytest.mark.parametrize("first_files", [1, 5])
def test_backfill_picks_up_added_rows_from_new_and_rewritten_files(
    spark, tmp_path, first_files
):
    source_dir = tmp_path / "a table 100%"
    source_dir.mkdir()
    backfill = replay.Backfill(
        Folder(spark, tmp_path / "landing"), make_counts_df().schema
    )

    def run_backfill(**rows_by_file: list) -> list[tuple]:
        for name, rows in rows_by_file.items():
            pq.write_table(
                make_arrow_table(COUNTS_SPEC.schema, rows),
                source_dir / f"{name}.parquet",
            )
        backfill.take_new_rows(str(source_dir), "key", 3)
        list(backfill.deliveries())
        return collect_sorted_tuples(
            spark.read.parquet(backfill.inbox.path, recursiveFileLookup=True)
        )

    initial = [(key, 0) for key in range(5)]
    assert (
        run_backfill(
            **{
                f"part{index}": initial[index::first_files]
                for index in range(first_files)
            }
        )
        == initial
    )
    assert run_backfill() == initial
    assert run_backfill(late=[(2, 0), (-1, 1)]) == sorted([*initial, (2, 0), (-1, 1)])
    assert run_backfill(late=[(2, 0), (-1, 1), (-1, 1)]) == sorted(
        [*initial, (2, 0), (-1, 1), (-1, 1)]
    )
