"""Detect verbatim or paraphrased benchmark contamination using latent semantic retrieval.

Documents and benchmark items are split into overlapping passages. The first pass over the corpus counts terms for the
TF-IDF weights, and the second computes a randomised SVD of all passages. The third projects each passage into the
latent space, retrieves candidates by cosine similarity and verifies them by word overlap. Documents are never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from agrilake.functions.structs import aliased_columns
from agrilake.llm import latent
from agrilake.llm.blocks import (
    Columns,
    broadcast,
    map_batches,
    text_blocks,
    expand_run_lengths,
)
from agrilake.llm.documents import select_texts
from agrilake.llm.latent import SparseRows
from agrilake.llm.words import Words
from agrilake.operators.reuse import materialize

PASSAGE_WORDS = 32
_TERM_BITS = 18
_CLOSING_WORDS = 4
_PRODUCTS_PER_BLOCK = 1 << 20
_CHECKS_PER_BLOCK = 2048
_MATCH_SCHEMA = "doc_id bigint, item_id bigint, word bigint, cosine float, overlap float, has_answer boolean"


@dataclass(frozen=True)
class SearchConfig:
    """Contamination thresholds and index size limits.

    A passage pair is a candidate if its cosine score is at least `min_cosine`. Its overlap is the IDF-weighted fraction
    of the item passage that appears as a subsequence of the surrounding document text. A candidate is a match if its
    overlap is at least `min_overlap`, or at least `min_overlap_with_answer` when the item's answer appears nearby.

    Items with fewer than `min_item_words` words are too short to indicate contamination and are skipped. Each index
    holds up to `index_chars` characters, or a single oversized item. Larger benchmarks are split across several
    indexes, which are searched sequentially.
    """

    min_cosine: float = 0.25
    min_overlap: float = 0.7
    min_overlap_with_answer: float = 0.5
    min_item_words: int = 5
    rank: int = 256
    index_chars: int = 500_000


@dataclass(frozen=True)
class Passages:
    """Flattened word `hashes` with per-text offsets in `bounds`, plus each passage's text index and start offset."""

    hashes: np.ndarray
    bounds: np.ndarray
    text: np.ndarray
    start: np.ndarray

    @classmethod
    def of(
        cls, block: pa.Array, min_words: int = 1, stride: int = PASSAGE_WORDS // 2
    ) -> "Passages":
        """Split each text into passages starting every `stride` words, stopping once a passage reaches the end."""
        words = Words.normalized(block)
        counts = np.maximum(1, (words.lengths - PASSAGE_WORDS - 1) // stride + 2)
        text_idx, window_idx = expand_run_lengths(
            counts * (words.lengths >= max(1, min_words))
        )
        return cls(
            words.hashes(),
            words.bounds,
            text_idx,
            words.bounds[text_idx] + window_idx * stride,
        )

    def words(
        self, indices: np.ndarray | slice = slice(None), margin: int = 0
    ) -> np.ndarray:
        """Return word hashes per passage, with `margin` context words on each side, zero-padded outside the text."""
        text_idx = self.text[indices, None]
        positions = self.start[indices, None] + np.arange(
            -margin, PASSAGE_WORDS + margin
        )
        in_bounds = (positions >= self.bounds[text_idx]) & (
            positions < self.bounds[text_idx + 1]
        )
        return self.hashes.take(positions, mode="clip") * in_bounds

    def term_counts(self) -> SparseRows:
        words = self.words().ravel()
        nonzero_idx = np.flatnonzero(words)
        return SparseRows.counting(
            nonzero_idx // PASSAGE_WORDS, words[nonzero_idx], len(self.text), _TERM_BITS
        )

    def of_text(self, text_idx: int) -> np.ndarray:
        return self.hashes[self.bounds[text_idx] : self.bounds[text_idx + 1]]


@dataclass(frozen=True)
class BenchmarkIndex:
    """Latent semantic index of item passages. `column_of_term` maps the items' vocabulary to column indices."""

    item_ids: pa.Array
    items: Passages
    answers: list[np.ndarray]
    idf: np.ndarray
    column_of_term: np.ndarray
    basis: np.ndarray
    vectors: np.ndarray

    def candidates(
        self, passages: Passages, min_cosine: float
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield blocks of (passage index, item passage index, cosine) for pairs scoring at least `min_cosine`.

        The score is the cosine similarity to the item's latent projection, divided by the item's own similarity to that
        projection. This preserves recall for items that the latent space represents poorly.
        """
        projected = (
            passages.term_counts()
            .tf_idf(self.idf)
            .renumbered(self.column_of_term)
            .times(self.basis)
        )
        sq_norms = np.maximum(np.einsum("ij,ij->i", self.vectors, self.vectors), 1e-12)
        # By the Cauchy-Schwarz inequality, vectors with a smaller norm cannot meet the threshold for any item.
        viable = np.flatnonzero(
            np.einsum("ij,ij->i", projected, projected)
            >= max(min_cosine, 0) ** 2 * sq_norms.min()
        )
        for passage_idx in _iter_blocks(
            viable, max(1, _PRODUCTS_PER_BLOCK // len(sq_norms))
        ):
            cosines = projected[passage_idx] @ self.vectors.T / sq_norms
            for hits in _iter_blocks(
                np.flatnonzero(cosines >= min_cosine), _CHECKS_PER_BLOCK
            ):
                yield passage_idx[hits // len(sq_norms)], hits % len(
                    sq_norms
                ), cosines.ravel()[hits]

    def matches(self, block: pa.RecordBatch, config: SearchConfig) -> Iterator[Columns]:
        """Yield the candidates in a block of documents that meet the overlap thresholds."""
        passages = Passages.of(block["text"])
        for passage_idx, item_passage_idx, cosine in self.candidates(
            passages, config.min_cosine
        ):
            item_words = self.items.words(item_passage_idx)
            weights = self.idf[item_words >> (64 - _TERM_BITS)] * (item_words != 0)
            overlap = common_subsequence_share(
                item_words, weights, passages.words(passage_idx, margin=PASSAGE_WORDS)
            )
            text_idx = passages.text[passage_idx]
            item_idx = self.items.text[item_passage_idx]
            word_offset = passages.start[passage_idx] - passages.bounds[text_idx]
            has_answer = np.zeros(len(passage_idx), bool)
            for i in np.flatnonzero(overlap >= config.min_overlap_with_answer):
                radius = (
                    len(self.items.of_text(item_idx[i]))
                    + len(self.answers[item_idx[i]])
                    + 2 * PASSAGE_WORDS
                )
                context = passages.of_text(text_idx[i])[
                    max(0, word_offset[i] - radius) : word_offset[i] + radius
                ]
                has_answer[i] = _contains(context, self.answers[item_idx[i]])
            is_match = has_answer | (overlap >= config.min_overlap)
            ids = block["doc_id"].take(text_idx[is_match]), self.item_ids.take(
                item_idx[is_match]
            )
            yield *ids, word_offset[is_match], cosine[is_match], overlap[
                is_match
            ], has_answer[is_match]


def find_matches(
    documents: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return one row per matching pair of document and benchmark passages.

    The output columns are `doc_id`, `item_id`, `word` (the passage's word offset in the document), `cosine`, `overlap`
    and `has_answer`.

    `benchmark` has an integer `item_id`, a `text` and an optional `answer`. A missing answer defaults to the item's
    last words, as in a completion task. Case and punctuation are ignored. Null and empty texts on either side never
    match. Duplicate items count once, and ids are passed through unchanged.
    """
    spark = documents.sparkSession
    documents = select_texts(documents)
    idf, passage_count = latent.compute_idf(documents, _term_counts, _TERM_BITS)
    matches = spark.createDataFrame([], _MATCH_SCHEMA).limit(0)
    for items in _iter_item_batches(benchmark, config.index_chars):
        if index := build_index(documents, items, idf, passage_count, config):
            matches = matches.unionByName(_search_index(documents, index, config))
    return matches


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return each `doc_id` with a `contaminated` flag, the matching `item_ids` and the maximum `overlap` (0 if none).

    Rows with the same id are evaluated together, and rows with a null id are dropped. See `find_matches` for details.
    """
    by_document = find_matches(documents, benchmark, config).groupBy("doc_id")
    stats = by_document.agg(
        *aliased_columns(
            item_ids=F.sort_array(F.collect_set("item_id")), overlap=F.max("overlap")
        )
    )
    ids = select_texts(documents).select("doc_id").dropna().distinct()
    return ids.join(stats, "doc_id", "left").select(
        "doc_id",
        *aliased_columns(
            contaminated=F.col("overlap").isNotNull(),
            item_ids=F.coalesce("item_ids", F.array()),
            overlap=F.coalesce(F.round(F.col("overlap").cast("double"), 4), F.lit(0.0)),
        ),
    )


def build_index(
    documents: DataFrame,
    items: list[Row],
    idf: np.ndarray,
    passage_count: float,
    config: SearchConfig,
) -> BenchmarkIndex | None:
    """Build an index from the SVD of the corpus and item passages, giving both sets equal total weight.

    `passage_count` is the number of corpus passages. Terms absent from every item do not affect dot products with
    items, so they only contribute to a passage's norm. Return None if no item is long enough.
    """
    item_ids, item_texts, answer_texts = zip(*items, strict=True)
    passages = Passages.of(pa.array(item_texts), config.min_item_words)
    if not len(passages.text):
        return None
    counts = passages.term_counts()
    terms = np.unique(counts.columns)
    column_of_term = np.full(len(idf), -1, np.int32)
    column_of_term[terms] = np.arange(len(terms))
    item_matrix = counts.tf_idf(idf).renumbered(column_of_term)

    def vectorize(block: pa.Array) -> SparseRows:
        return _term_counts(block).tf_idf(idf).renumbered(column_of_term)

    def apply_item_gram(subspace: np.ndarray) -> np.ndarray:
        return item_matrix.gram_times(subspace)[1] / item_matrix.height

    def apply_combined_gram(subspace: np.ndarray) -> np.ndarray:
        return apply_item_gram(subspace) + latent.gram_times(
            documents, vectorize, subspace
        ) / max(passage_count, 1)

    basis = latent.singular_vectors(
        [apply_item_gram, apply_combined_gram], len(terms), config.rank
    )
    answer_passages = Passages.of(pa.array(answer_texts))
    answers = [
        (
            answer_passages.of_text(i)
            if len(answer_passages.of_text(i))
            else passages.of_text(i)[-_CLOSING_WORDS:]
        )
        for i in range(len(items))
    ]
    ids = pa.array(item_ids, pa.int64())
    return BenchmarkIndex(
        ids, passages, answers, idf, column_of_term, basis, item_matrix.times(basis)
    )


def common_subsequence_share(
    item_words: np.ndarray, weights: np.ndarray, doc_words: np.ndarray
) -> np.ndarray:
    """Return each row's weighted longest common subsequence score as a fraction of the total `item_words` weight."""
    scores = np.zeros((len(doc_words), doc_words.shape[1] + 1), np.float32)
    for word, weight in zip(item_words.T, weights.T, strict=True):
        extended = scores[:, :-1] + weight[:, None] * (doc_words == word[:, None])
        scores[:, 1:] = np.maximum.accumulate(
            np.maximum(scores[:, 1:], extended), axis=1
        )
    return scores[:, -1] / weights.sum(axis=1)


def _search_index(
    documents: DataFrame, index: BenchmarkIndex, config: SearchConfig
) -> DataFrame:
    broadcast_index = broadcast(documents.sparkSession, index)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in text_blocks(batches):
            yield from broadcast_index.value.matches(block, config)

    try:
        return materialize(
            map_batches(documents, search_partition, _MATCH_SCHEMA), "matches"
        )
    finally:
        broadcast_index.unpersist()


def _iter_item_batches(benchmark: DataFrame, max_chars: int) -> Iterator[list[Row]]:
    """Yield distinct (id, text, answer) rows in size-bounded batches, holding one batch in memory at a time."""
    answer = (
        F.col("answer").cast("string") if "answer" in benchmark.columns else F.lit("")
    )
    items = (
        benchmark.select(
            F.col("item_id").cast("bigint"), "text", answer.alias("answer")
        )
        .fillna("")
        .distinct()
    )
    batch, batch_chars = [], 0
    for item in items.orderBy(items.columns).toLocalIterator():
        item_chars = len(item.text) + len(item.answer) + 1
        if batch and batch_chars + item_chars > max_chars:
            yield batch
            batch, batch_chars = [], 0
        batch.append(item)
        batch_chars += item_chars
    if batch:
        yield batch


def _term_counts(block: pa.Array) -> SparseRows:
    """Return term counts for the IDF and SVD passes, using non-overlapping passages so each word counts once."""
    return Passages.of(block, stride=PASSAGE_WORDS).term_counts()


def _iter_blocks(values: np.ndarray, size: int) -> Iterator[np.ndarray]:
    return (values[start : start + size] for start in range(0, len(values), size))


def _contains(words: np.ndarray, phrase: np.ndarray) -> bool:
    return len(words) >= len(phrase) and bool(
        (sliding_window_view(words, len(phrase)) == phrase).all(axis=1).any()
    )
