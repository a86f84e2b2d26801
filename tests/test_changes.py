"""Tests for append-only, merge-on-read change tables."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from agrilake.sources.changes import ChangeTableSpec, totals
from agrilake.sources.folders import Folder
from agrilake.sources.partitioning import Partitioning
from agrilake.sources.tables import Load
from tests.support import (
    list_parquet_files,
    physical_plan,
    stopped_at,
    count_parquet_rows,
    collect_sorted_tuples,
)
from tests.tables import make_df

LATEST_SPEC = ChangeTableSpec("latest", "key int, total bigint", ["key"])
SUMS_SPEC = replace(LATEST_SPEC, name="sums", aggregates=totals(total=F.sum))


def make_counts_df(*rows: tuple):
    return make_df(LATEST_SPEC.schema, list(rows))


@pytest.mark.parametrize("size", [1000, 10_000])
def test_single_row_upsert_writes_one_row_regardless_of_table_size(
    spark, warehouse, size
):
    table = warehouse.table(SUMS_SPEC)
    table.upsert(spark.range(size).selectExpr("id AS key", "1 AS total"))
    files_before = list_parquet_files(warehouse.root.path)

    assert table.upsert(make_counts_df((7, 5))) == 1

    files_after = list_parquet_files(warehouse.root.path)
    assert (
        files_before <= files_after
        and count_parquet_rows(files_after - files_before) == 1
    )
    lookup_df = table.read().filter("key = 7")
    assert collect_sorted_tuples(lookup_df) == [(7, 6)]
    assert "EqualTo(key,7)" in physical_plan(lookup_df)


def test_upsert_keeps_latest_write_unless_order_columns_are_set(warehouse):
    ordered_spec = replace(LATEST_SPEC, name="greatest", order=["total"])
    for spec, expected in [
        (LATEST_SPEC, [(None, 1), (1, None)]),
        (ordered_spec, [(None, 5), (1, 2)]),
    ]:
        table = warehouse.table(spec)
        table.upsert(make_counts_df((None, 5), (1, 2)))
        table.upsert(make_counts_df((None, 1), (1, None)))
        assert collect_sorted_tuples(table.read()) == expected


def test_deleted_row_is_excluded_until_reinserted(warehouse):
    table = warehouse.table(LATEST_SPEC)
    table.upsert(make_counts_df((1, 10), (2, None), (3, 30)))
    pre_delete_df = table.read()
    assert [table.delete_where(F.col("total") >= 10) for _ in range(2)] == [2, 0]
    table.upsert(make_counts_df((1, 11)))
    assert collect_sorted_tuples(table.read()) == [(1, 11), (2, None)]
    assert len(collect_sorted_tuples(pre_delete_df)) == 3
    with pytest.raises(ValueError, match="cannot be deleted"):
        warehouse.table(SUMS_SPEC).delete_where(F.lit(True))


@pytest.mark.parametrize("stop", ["write_text", "rename_to"])
def test_upsert_with_source_tracking_is_atomic_and_idempotent(warehouse, stop):
    table = warehouse.table(SUMS_SPEC)

    def upsert_new_keys(*keys: int) -> None:
        new_df = table.unseen(make_counts_df(*[(key, 1) for key in keys]), "key")
        table.upsert(new_df, sources=new_df.select("key"))

    upsert_new_keys(1, 2)
    with stopped_at(Folder, stop):
        upsert_new_keys(3)
    upsert_new_keys(4)
    upsert_new_keys(2, 3)
    assert collect_sorted_tuples(table.read()) == [(1, 1), (2, 1), (3, 1), (4, 1)]


def test_compaction_preserves_rows_loads_and_sources_and_overwrite_resets_them(
    warehouse,
):
    table = warehouse.table(SUMS_SPEC)
    for batch_id in range(2):
        table.upsert(
            make_counts_df((1, 1)),
            sources=make_df("id int", [(batch_id,)]),
            load=Load("stream", batch_id),
        )

    assert table.compact() == 1
    assert table.upsert(make_counts_df((1, 1)), load=Load("stream", 1)) == 0
    assert collect_sorted_tuples(table.read()) == [
        (1, 2)
    ] and "Exchange" not in physical_plan(table.read())
    assert collect_sorted_tuples(
        table.unseen(make_counts_df((1, 0), (2, 0)), "key")
    ) == [(2, 0)]

    table.overwrite(make_counts_df((5, 5)))
    assert (collect_sorted_tuples(table.read()), table.finished_loads()) == (
        [(5, 5)],
        {},
    )


def test_read_prunes_to_requested_partitions(warehouse):
    table = warehouse.table(
        replace(
            SUMS_SPEC, partitioning=Partitioning("tens", lambda _: F.expr("key div 10"))
        )
    )
    for _ in range(2):
        table.upsert(make_counts_df((1, 1), (11, 1), (12, 1)))
    pruned_df = table.read(
        table.partitions_of(make_counts_df((11, 0))),
        like=make_df("key int", [(11,), (1,)]),
    )
    assert collect_sorted_tuples(pruned_df) == [(11, 2)]
    assert all("tens=1" in path for path in pruned_df.inputFiles())
