"""Tests that each corpus pipeline stage drops exactly the expected documents."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from agrilake.operators.reuse import materialize
from tests.llm.corpus import prose
from tests.support import collect_sorted_tuples
from tests.tables import make_arrow_table

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, kept string, predicted int",
    "labels": "doc_id bigint, quality int",
    "benchmark": "item_id bigint, text string",
}
BENCHMARK_ITEM = prose(5000, 30)


def make_corrupted_text(seed: int) -> str:
    """Generate low-quality text by uppercasing prose and inserting symbols."""
    return prose(seed).upper().replace(" ", "$$ ")


CLEAN_DOCUMENTS = {doc_id: prose(doc_id, 200) for doc_id in range(40)} | {90: None}
DROPPED_BY_STAGE = {
    "quality": {doc_id: make_corrupted_text(doc_id) for doc_id in range(100, 110)},
    "exact_dedup": {
        200: CLEAN_DOCUMENTS[1],
        201: CLEAN_DOCUMENTS[2].replace(" ", "\n"),
        202: "",
    },
    "near_dedup": {
        300: f"{CLEAN_DOCUMENTS[3]} and more",
        301: f"well {CLEAN_DOCUMENTS[3]}",
    },
    "decontamination": {400: f"{prose(400)} {BENCHMARK_ITEM} {prose(401)}"},
}


def write_corpus(output_dir, **tables: list) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory) -> str:
    rows = [
        (doc_id, text, None, "clash", 0)
        for texts in (CLEAN_DOCUMENTS, *DROPPED_BY_STAGE.values())
        for doc_id, text in texts.items()
    ]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=[*rows, rows[0], (None, "no id")],
        labels=[
            *[(doc_id, 1) for doc_id in range(30)],
            *[(doc_id, 0) for doc_id in range(100, 106)],
        ],
        benchmark=[(1, BENCHMARK_ITEM)],
    )


def test_each_stage_drops_expected_documents_and_preserves_columns(spark, corpus_dir):
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    expected = {row for row in collect_sorted_tuples(docs_df) if row[0] is not None}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, corpus_dir), name)
        expected = {row for row in expected if row[0] not in DROPPED_BY_STAGE[name]}
        assert collect_sorted_tuples(docs_df) == sorted(expected), name


def test_pipeline_returns_tokenized_clean_documents(spark, corpus_dir):
    clean_df = spark.createDataFrame(
        CLEAN_DOCUMENTS.items(), "doc_id bigint, text string"
    ).fillna("")
    encoded_df = corpus_pipeline.run(spark, corpus_dir)
    assert collect_sorted_tuples(
        encoded_df, "doc_id", "decoded_sha256"
    ) == collect_sorted_tuples(clean_df.select("doc_id", F.sha2("text", 256)))
    assert all(
        len(ids) == count
        for count, ids in collect_sorted_tuples(encoded_df, "n_tokens", "ids")
    )


def test_empty_tables_produce_no_rows(spark, tmp_path):
    assert (
        collect_sorted_tuples(corpus_pipeline.run(spark, write_corpus(tmp_path))) == []
    )
