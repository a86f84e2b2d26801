"""Corpus preprocessing pipeline: quality filtering, deduplication, benchmark decontamination and tokenization.

Each stage consumes the output of the previous one. All stages except the last preserve the input schema and return
one row per `doc_id`: null IDs are dropped, and duplicate IDs keep the lexicographically greatest text. Empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from agrilake.llm import bpe, queries
from agrilake.llm.decontamination import find_matches
from agrilake.llm.documents import deduplicate_by_id, exclude_documents
from agrilake.llm.exact_duplicates import group_exact_duplicates
from agrilake.llm.near_duplicates import group_near_duplicates
from agrilake.operators.reuse import intermediate_tables, materialize
from agrilake.sources.files import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier.

    Null and empty texts are scored with the mean label. If there are no labels, all documents are kept.
    """
    docs = deduplicate_by_id(docs)
    return exclude_documents(
        docs,
        queries.predict_quality(docs, read_table(spark, sf_dir, "labels")).filter(
            "predicted = 0"
        ),
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact duplicates after whitespace normalization, keeping the lowest ID. Null text is treated as empty."""
    docs = deduplicate_by_id(docs)
    return exclude_documents(docs, group_exact_duplicates(docs).filter("NOT kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the lowest ID in each cluster.

    Documents are clustered at 80% similarity over five-word shingles. Documents with no words are always kept.
    """
    docs = deduplicate_by_id(docs)
    return exclude_documents(docs, group_near_duplicates(docs).filter("NOT kept"))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    docs = deduplicate_by_id(docs)
    return exclude_documents(
        docs,
        find_matches(docs, read_table(spark, sf_dir, "benchmark"))
        .select("doc_id")
        .distinct(),
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token `ids`, token count, and digests of the IDs and decoded text. Null text has no tokens."""
    tokenizer = queries.byte_pair_tokenizer()
    return bpe.round_trip(docs, tokenizer).select(
        "doc_id", *queries.round_trip_digests(), "ids"
    )


STAGES = [
    ("quality", keep_good_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the `documents` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *filters, encode = (stage for _, stage in STAGES)
    with intermediate_tables(spark, "corpus") as write_intermediate:
        for stage in filters:
            docs = write_intermediate(stage(spark, docs, sf_dir))
        return materialize(encode(spark, docs, sf_dir), "tokens")
