"""Document quality classifier using k-nearest neighbors in a latent semantic space."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from agrilake.llm import latent
from agrilake.llm.blocks import Columns, to_list_array, broadcast, map_blocks
from agrilake.llm.documents import select_texts
from agrilake.llm.examples import labelled_sample
from agrilake.llm.latent import SparseRows
from agrilake.llm.words import Words, hash_strings, mix64
from agrilake.operators.reuse import intermediate_tables

_TERM_BITS = 14
_PRODUCTS_PER_BLOCK = 1 << 20
# Dot products of unit vectors quantized to this grid are exact in float32, so scores do not depend on summation order.
_GRID = 2048
# A word shape collapses each run of uppercase letters, other letters or digits to one character and keeps the rest.
_SHAPE_RULES = (
    (r"[\p{Ll}\p{Lo}\p{Lm}\pM]+", "a"),
    (r"[\p{Lu}\p{Lt}]+", "A"),
    (r"\pN+", "0"),
)


@dataclass(frozen=True)
class LatentSpace:
    """IDF weights and the singular vectors that TF-IDF features are projected onto."""

    idf: np.ndarray
    basis: np.ndarray

    def embed(self, block: pa.Array) -> np.ndarray:
        """Embed each text as a unit vector, or as a zero vector if it has no known terms."""
        vectors = _term_counts(block).tf_idf(self.idf).times(self.basis)
        norms = np.linalg.norm(vectors, axis=1, keepdims=True)
        return np.round(vectors / np.where(norms > 1e-6, norms, np.inf) * _GRID) / _GRID


@dataclass(frozen=True)
class QualityModel:
    """k-NN model holding the embeddings and labels of the training examples."""

    space: LatentSpace
    vectors: np.ndarray
    labels: np.ndarray
    neighbors: int

    def vote(self, queries: np.ndarray) -> np.ndarray:
        """Return the cosine-weighted mean label of each query's k nearest neighbors, including ties with the k-th."""
        scores = np.full(len(queries), self.labels.mean() if len(self.labels) else 1.0)
        if not len(self.labels):
            return scores
        k = min(self.neighbors, len(self.labels))
        batch_size = max(1, _PRODUCTS_PER_BLOCK // len(self.labels))
        for start in range(0, len(queries), batch_size):
            similarities = queries[start : start + batch_size] @ self.vectors.T
            kth_similarity = np.partition(similarities, -k, axis=1)[:, -k, None]
            neighbor_idx = np.flatnonzero(
                similarities >= np.maximum(kth_similarity, _GRID**-2)
            )
            query_idx, example_idx = np.divmod(neighbor_idx, len(self.labels))
            weights = similarities.ravel()[neighbor_idx].astype(np.float64)
            weight_sums = np.bincount(query_idx, weights, len(similarities))
            weighted_label_sums = np.bincount(
                query_idx, weights * self.labels[example_idx], len(similarities)
            )
            np.divide(
                weighted_label_sums,
                weight_sums,
                out=scores[start : start + batch_size],
                where=weight_sums > 0,
            )
        return scores


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 20_000,
    rank: int = 48,
    neighbors: int = 9,
) -> QualityModel:
    """Fit a latent space on the `labelled_sample` and embed its examples.

    `max_examples` caps the sample size, which limits the model to `max_examples * rank` floats plus the basis.
    `neighbors` is capped at one per hundred examples so that rare text types are not outvoted.
    """
    with intermediate_tables(documents.sparkSession, "quality") as materialize_temp:
        examples = materialize_temp(labelled_sample(documents, labels, max_examples))
        idf, _ = latent.compute_idf(examples, _term_counts, _TERM_BITS)

        def multiply_by_gram(directions: np.ndarray) -> np.ndarray:
            return latent.gram_times(
                examples, lambda block: _term_counts(block).tf_idf(idf), directions
            )

        space = LatentSpace(
            idf, latent.singular_vectors([multiply_by_gram] * 2, len(idf), rank)
        )

        def embed_block(block: pa.RecordBatch) -> Columns:
            vectors = space.embed(block["text"])
            bounds = np.arange(len(block) + 1) * vectors.shape[1]
            return (
                block["doc_id"],
                block["label"],
                to_list_array(bounds, vectors.ravel()),
            )

        embeddings = map_blocks(
            examples, embed_block, "doc_id bigint, label double, vector array<float>"
        ).toArrow()
    embeddings = embeddings.sort_by("doc_id")
    vectors = (
        embeddings["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(embeddings), space.basis.shape[1])
    )
    return QualityModel(
        space,
        vectors,
        embeddings["label"].to_numpy(),
        max(1, min(neighbors, len(embeddings) // 100)),
    )


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return `doc_id` and a `score` in [0, 1] for every row, without a shuffle. Duplicates and null ids are preserved.

    The score depends only on the full text. A text similar to no training example, such as a null or empty one, gets
    the mean label. A model with no examples has no basis for rejecting documents and scores them all as 1.
    """
    broadcast_model = broadcast(documents.sparkSession, model)

    def score_block(block: pa.RecordBatch) -> Columns:
        return block["doc_id"], broadcast_model.value.vote(
            broadcast_model.value.space.embed(block["text"])
        )

    return map_blocks(
        select_texts(documents), score_block, "doc_id bigint, score double"
    )


def _term_counts(block: pa.Array) -> SparseRows:
    """Count two hashed terms per word: topic (lowercase form) and style (shape and whether it repeats the previous word)."""
    words = Words.between_spaces(block)
    shapes = words.spellings
    for pattern, replacement in _SHAPE_RULES:
        shapes = pc.replace_substring_regex(shapes, pattern, replacement)
    text_idx, position = words.places()
    is_repeat = (words.codes == np.roll(words.codes, 1)) & (position > 0)
    topic_hashes = hash_strings(pc.utf8_lower(words.spellings))[words.codes]
    style_hashes = mix64(hash_strings(shapes)[words.codes] + is_repeat)
    return SparseRows.counting(
        np.tile(text_idx, 2),
        np.concatenate([topic_hashes, style_hashes]),
        len(block),
        _TERM_BITS,
    )
