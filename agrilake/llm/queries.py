"""Queries that run each operator over a full table in a data directory, replacing large outputs with digests.

The tables are `documents` (doc_id, text), `labels` (doc_id, quality, toxic) and `benchmark` (item_id, text).
Vocabularies are read from `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agrilake.functions.structs import aliased_columns
from agrilake.llm import (
    bpe,
    decontamination,
    exact_duplicates,
    near_duplicates,
    repeats,
    sharding,
    token_counts,
)
from agrilake.llm.documents import deduplicate_by_id, select_texts
from agrilake.llm.quality import fit_quality, score_quality
from agrilake.llm.toxicity import fit_toxicity, score_toxicity
from agrilake.sources.files import read_table

BYTE_PAIR_RANKS = "byte_bpe_multi_50k.tiktoken"
WORD_PIECE_MODEL = "piece_bpe_32k.model"


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a k-NN classifier, holding out a quarter of the labels."""
    return predict_quality(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.5
) -> DataFrame:
    """Score each document's toxicity with a factorization machine, holding out a fifth of the labels."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _fold_index(5) == 0
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", F.col("toxic").alias("label"))
    )
    return _to_predictions(
        score_toxicity(documents, fit_toxicity(documents, labels)), held_out, threshold
    )


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document to byte-level BPE ids, decode them, and return digests of both results."""
    tokenizer = byte_pair_tokenizer(tokenizer_dir)
    round_trip = bpe.decode(
        bpe.encode(read_table(spark, data_dir, "documents"), tokenizer), tokenizer
    )
    return round_trip.select("doc_id", *round_trip_digests())


def word_piece_counts(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the words, greedy WordPiece tokens and unknown words in each document."""
    pieces = token_counts.read_word_pieces(
        _vocabulary_path(tokenizer_dir, WORD_PIECE_MODEL)
    )
    automaton = token_counts.PieceAutomaton.from_word_pieces(pieces)
    return token_counts.count_tokens(
        read_table(spark, data_dir, "documents"), automaton
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items that each document contains, verbatim or paraphrased."""
    documents, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contaminated(documents, benchmark)


def repeated_spans(
    spark: SparkSession, data_dir: str, *, window: int = 100
) -> DataFrame:
    """Deduplicate long substrings and summarize the removed and retained bytes of each document."""
    return repeats.remove_repeats(
        read_table(spark, data_dir, "documents"), window
    ).select(
        "doc_id",
        "n_bytes",
        *aliased_columns(
            n_removed=F.col("n_bytes") - F.length("kept"),
            n_spans=F.size("removed").cast("bigint"),
            kept_sha256=F.sha2("kept", 256),
        ),
    )


def document_shards(
    spark: SparkSession, data_dir: str, *, shards: int = 16
) -> DataFrame:
    """Assign each document a shard and slot by id, and compute the shard it would get if one shard were added."""
    manifest = select_texts(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *aliased_columns(
            size=F.octet_length("text").cast("bigint") + 1,
            text_crc32=F.crc32("text"),
            law="key",
        ),
    )
    sharded = sharding.assign_shards(manifest, shards)
    return sharded.withColumn(
        "grown_shard", sharding.shard_of(F.col("doc_id"), shards + 1)
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text after whitespace normalization, marking the first of each group as kept."""
    documents = read_table(spark, data_dir, "documents")
    digest = F.sha2(exact_duplicates.normalized(F.col("text")), 256)
    digests = deduplicate_by_id(select_texts(documents)).select(
        "doc_id", digest.alias("text_sha256")
    )
    return exact_duplicates.group_exact_duplicates(documents).join(digests, "doc_id")


def near_copies(
    spark: SparkSession, data_dir: str, *, shingle_words: int = 2, percent: int = 80
) -> DataFrame:
    """Group near-duplicates into connected components by shingle similarity, marking the first of each as kept."""
    config = near_duplicates.SimilarityConfig(shingle_words, percent)
    return near_duplicates.group_near_duplicates(
        read_table(spark, data_dir, "documents"), config
    )


def predict_quality(
    documents: DataFrame, labels: DataFrame, threshold: float = 0.7
) -> DataFrame:
    """Fit on the training split of `labels.quality`; return `doc_id`, `held_out`, `score` and `predicted` for every row."""
    held_out = _fold_index(4) == 2
    model = fit_quality(
        documents,
        labels.filter(~held_out).select("doc_id", F.col("quality").alias("label")),
    )
    return _to_predictions(score_quality(documents, model), held_out, threshold)


def byte_pair_tokenizer(tokenizer_dir: str | None = None) -> bpe.BytePairTokenizer:
    """Load the multilingual byte-level BPE tokenizer."""
    return bpe.BytePairTokenizer.from_rank_file(
        _vocabulary_path(tokenizer_dir, BYTE_PAIR_RANKS)
    )


def round_trip_digests() -> list[Column]:
    """Return columns for the token count and the SHA-256 digests of the comma-joined `ids` and the `decoded` bytes."""
    return aliased_columns(
        n_tokens=F.size("ids").cast("bigint"),
        ids_sha256=F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256),
        decoded_sha256=F.sha2("decoded", 256),
    )


def _vocabulary_path(tokenizer_dir: str | None, name: str) -> Path:
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _fold_index(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def _to_predictions(scores: DataFrame, held_out: Column, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
