"""Tests for exact deduplication using chunk manifests."""

import re

import pytest
from pyspark.sql import functions as F

from agrilake.llm import queries, sql
from agrilake.llm.exact_duplicates import (
    build_chunk_manifests,
    chunk_documents,
    group_exact_duplicates,
)
from tests.llm.corpus import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, make_documents_df, prose
from tests.support import (
    assert_same_rows,
    physical_plan,
    collect_dicts,
    run_sql,
    collect_sorted_tuples,
)
from tests.tables import make_df

TEXTS = [
    *EDGE_CASE_TEXTS,
    *[
        "a b",
        "a  b",
        "a\r\nb",
        "a\tb",
        " a b",
        "a b ",
        "a b\n\n",
        "A b",
        "a\u00a0b",
        "ab",
    ],
    *[
        f"{prose(first)} {prose(second)}"
        for first, second in [(1, 2), (2, 1), (1, 1), (1, 2)]
    ],
    *["la " * 500, "la " * 501, "la\n" * 500],
    *[prose(3)] * 200,
]


def normalized(text: str | None) -> str:
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


@pytest.mark.parametrize("mean_words", [1, 4, 256])
def test_groups_documents_by_normalized_text(mean_words):
    texts = list(map(normalized, TEXTS))
    expected = [
        (doc_id, texts.index(text), texts.count(text), texts.index(text) == doc_id)
        for doc_id, text in enumerate(texts)
    ]
    assert (
        collect_sorted_tuples(
            group_exact_duplicates(make_documents_df(TEXTS), mean_words)
        )
        == expected
    )


def test_manifests_reconstruct_texts_despite_fingerprint_collisions():
    chunks_df = chunk_documents(make_documents_df(TEXTS), 4).withColumn(
        "fingerprint", F.length("chunk")
    )
    chunks_by_ref = {
        (doc_id, position): chunk
        for doc_id, position, chunk, _ in collect_sorted_tuples(chunks_df)
    }
    manifests_df = build_chunk_manifests(chunks_df)
    refs_by_doc = {
        row["doc_id"]: [tuple(ref.values()) for ref in row["recipe"]]
        for row in collect_dicts(manifests_df)
    }
    assert [
        " ".join(map(chunks_by_ref.get, refs_by_doc[doc_id]))
        for doc_id in range(len(TEXTS))
    ] == list(map(normalized, TEXTS))
    assert len({ref for manifest in refs_by_doc.values() for ref in manifest}) == len(
        set(chunks_by_ref.values())
    )
    assert "Python" not in physical_plan(
        manifests_df
    ) and "InArrow" not in physical_plan(manifests_df)


def test_insertion_changes_only_nearby_chunks():
    chunks = collect_sorted_tuples(
        chunk_documents(
            make_documents_df([prose(1, 2000), f"new {prose(1, 2000)}"]), 16
        ),
        "doc_id",
        "chunk",
    )
    before, after = (
        {chunk for doc_id, chunk in chunks if doc_id == target_id}
        for target_id in (0, 1)
    )
    assert len(before) > 50 and len(after - before) <= 2


def test_distinguishes_long_texts_that_differ_only_at_the_end():
    text = prose(4, 200_000)
    grouped_df = group_exact_duplicates(
        make_documents_df([f"{text} a", f"{text} b", f"{text}\na"])
    )
    assert collect_sorted_tuples(grouped_df, "doc_id", "keep_id") == [
        (0, 0),
        (1, 1),
        (2, 0),
    ]


def test_handles_duplicate_ids_null_ids_and_empty_input():
    docs_df = make_df(
        DOCUMENTS_SCHEMA, [(1, "b"), (1, "b"), (2, "a"), (2, "b"), (None, "b")]
    )
    assert collect_sorted_tuples(group_exact_duplicates(docs_df)) == [
        (1, 1, 2, True),
        (2, 1, 2, False),
    ]
    assert collect_sorted_tuples(group_exact_duplicates(make_documents_df([]))) == []


def test_sample_documents_match_reference_sql(spark, sample_dir):
    assert_same_rows(
        collect_dicts(queries.exact_duplicate_groups(spark, sample_dir)),
        run_sql(sql.EXACT_DUPLICATE_GROUPS, sample_dir),
    )
