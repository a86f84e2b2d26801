"""Tests that jump consistent hashing in Spark SQL matches the published algorithm and that slots are contiguous."""

import random
from collections import Counter
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from agrilake.llm import queries
from agrilake.llm.sharding import assign_shards, jump_hash, shard_of, write_shards
from tests.llm.corpus import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, make_documents_df
from tests.support import physical_plan, collect_dicts, run_sql, collect_sorted_tuples
from tests.tables import make_df


def reference_jump_hash(key: int, num_shards: int) -> int:
    shard = next_shard = 0
    while next_shard < num_shards:
        key = (key * 2862933555777941757 + 1) % 2**64
        shard = next_shard
        next_shard = int((next_shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(assignments: list[tuple[int, int]]) -> None:
    shard_sizes = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (shard, slot)
        for shard in sorted(shard_sizes)
        for slot in range(shard_sizes[shard])
    ]


@pytest.mark.parametrize("shards", [1, 2, 16, 1000, 2**31 - 1])
def test_jump_hash_matches_arbitrary_precision_reference(shards):
    rng = random.Random(shards)
    keys = sorted(
        [
            0,
            1,
            -1,
            2**32 - 1,
            2**63 - 1,
            -(2**63),
            *[rng.randrange(-(2**63), 2**63) for _ in range(300)],
        ]
    )
    hashed_df = make_df("key bigint", [(key,) for key in (None, *keys)]).select(
        "key", jump_hash(F.col("key"), shards)
    )
    assert collect_sorted_tuples(hashed_df) == [
        (None, None),
        *[(key, reference_jump_hash(key, shards)) for key in keys],
    ]


def test_adding_shard_rebalances_evenly_and_moves_keys_only_to_new_shard(spark):
    transitions_df = (
        spark.range(34_000)
        .groupBy(shard_of(F.col("id"), 16), shard_of(F.col("id").cast("int"), 17))
        .count()
    )
    counts = {(old, new): count for old, new, count in transitions_df.collect()}
    assert set(counts) == {(old, new) for old in range(16) for new in (old, 16)}
    assert all(
        1800 < counts[old, old] < 2200 and 80 < counts[old, 16] < 170
        for old in range(16)
    )
    assert "Python" not in physical_plan(
        transitions_df
    ) and "Arrow" not in physical_plan(transitions_df)


def test_shard_count_must_be_positive():
    with pytest.raises(ValueError, match="positive"):
        jump_hash(F.lit(1), 0)


def test_handles_null_keys_hot_keys_and_column_name_collisions():
    extra_df = make_df(DOCUMENTS_SCHEMA, [(7, "copy")] * 300 + [(None, None)] * 3)
    docs_df = make_documents_df(EDGE_CASE_TEXTS).unionByName(
        extra_df, allowMissingColumns=True
    )
    sharded_df = assign_shards(docs_df, 4)
    passthrough_columns = docs_df.drop("shard", "slot").columns
    assert collect_sorted_tuples(
        sharded_df, *passthrough_columns
    ) == collect_sorted_tuples(docs_df, *passthrough_columns)
    assert_contiguous_slots(collect_sorted_tuples(sharded_df, "shard", "slot"))
    assert (
        len(set(collect_sorted_tuples(sharded_df, "doc_id", "shard")))
        == len(EDGE_CASE_TEXTS) + 1
    )
    assert collect_sorted_tuples(assign_shards(make_documents_df([]), 4)) == []


def test_writes_each_row_to_its_shard_partition(spark, tmp_path):
    docs_df = make_documents_df(EDGE_CASE_TEXTS)
    write_shards(docs_df, str(tmp_path / "shards"), 3)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted_tuples(
        written_df, "doc_id", "text", "shard"
    ) == collect_sorted_tuples(assign_shards(docs_df, 3), "doc_id", "text", "shard")


def test_shard_manifest_matches_sample_documents(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in run_sql("FROM documents", sample_dir)
    }
    manifest = collect_dicts(queries.document_shards(spark, sample_dir))
    metadata_by_id = {
        row["doc_id"]: (row["size"], row["text_crc32"], row["law"]) for row in manifest
    }
    assert metadata_by_id == {
        doc_id: (len(text) + 1, crc32(text), "key") for doc_id, text in texts.items()
    }
    assert_contiguous_slots([(row["shard"], row["slot"]) for row in manifest])
    assert {
        row["grown_shard"] for row in manifest if row["grown_shard"] != row["shard"]
    } == {16}
