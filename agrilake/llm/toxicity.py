"""Toxicity classifier using a factorization machine over hashed terms (Rendle, "Factorization machines", 2010).

Each term has a linear weight and a small factor vector, and each pair of terms in a text adds their dot product.
This lets the model learn that an insult and a group name are toxic together even if neither is toxic alone.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrilake.functions.numbers import or_zero
from agrilake.llm.blocks import (
    Columns,
    to_list_array,
    broadcast,
    map_blocks,
    offsets,
    expand_run_lengths,
)
from agrilake.llm.documents import select_texts
from agrilake.llm.examples import labelled_sample
from agrilake.llm.latent import SparseRows
from agrilake.llm.words import Words, hash_strings, mix64
from agrilake.operators.reuse import intermediate_tables

_TERM_BITS = 31
# Each word's prefix is also a term, acting as a stem shared by its inflected forms.
_STEM_LETTERS = 5
# Roughly the highest chi-square reached by chance among many thousands of uninformative terms.
_CHANCE_CHI_SQUARE = 20
_STEPS = 1500
_BATCH_EXAMPLES = 256
_LEARNING_RATE = 0.1
# Fraction of an example's terms dropped during training, so that insults that usually co-occur also count individually.
_DROPOUT = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted hashes of the selected terms, with the linear weight and factor vector of each."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, block: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        features = term_presence(block, self.terms)
        adjusted_weights = self.weights - (self.factors**2).sum(axis=1) / 2
        sums = features.times(np.column_stack([adjusted_weights, self.factors])).astype(
            np.float64
        )
        return _sigmoid(self.bias + sums[:, 0] + (sums[:, 1:] ** 2).sum(axis=1) / 2)


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 40_000,
    max_terms: int = 1024,
    factors: int = 8,
    penalty: float = 1.0,
) -> ToxicityModel:
    """Fit a factorization machine on the `labelled_sample`, using the `max_terms` terms most predictive of the label.

    Sampling, term counting and ranking run in Spark. The model is then fitted on a feature matrix of at most
    `max_examples * max_terms` bytes, regardless of text length. `penalty` is the L1 regularization strength relative
    to the summed log loss, scaled up for terms with weaker individual evidence (adaptive lasso).
    """
    with intermediate_tables(documents.sparkSession, "toxicity") as materialize_temp:
        examples = materialize_temp(labelled_sample(documents, labels, max_examples))
        terms, chi_squares = _select_top_terms(examples, max_terms)

        def extract_features(block: pa.RecordBatch) -> Columns:
            return (
                block["doc_id"],
                block["label"],
                _column_lists(term_presence(block["text"], terms)),
            )

        table = map_blocks(
            examples, extract_features, "doc_id bigint, label double, terms array<int>"
        ).toArrow()
    table = table.sort_by("doc_id")
    term_lists = table["terms"].combine_chunks()
    features = np.zeros((len(table), len(terms)), bool)
    features[
        expand_run_lengths(term_lists.value_lengths().to_numpy())[0],
        term_lists.flatten().to_numpy(),
    ] = True
    penalties = (penalty * (_CHANCE_CHI_SQUARE / (chi_squares + 1)) ** 2).astype(
        np.float32
    )
    return ToxicityModel(
        terms,
        *_fit_proximal_adam(
            features, table["label"].to_numpy().astype(np.float32), factors, penalties
        ),
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id` and a `score` in [0, 1] for every row, without a shuffle. Duplicates and null ids are preserved.

    Features record term presence anywhere in the text, so length does not dilute them. Null or empty text is scored
    from the bias alone, and a model with no training examples gives scores near 0.
    """
    broadcast_model = broadcast(documents.sparkSession, model)

    def score_block(block: pa.RecordBatch) -> Columns:
        return block["doc_id"], broadcast_model.value.score(block["text"])

    return map_blocks(
        select_texts(documents), score_block, "doc_id bigint, score double"
    )


def _term_counts(block: pa.Array) -> SparseRows:
    words = Words.normalized(block)
    stem_hashes = mix64(
        hash_strings(pc.utf8_slice_codeunits(words.spellings, 0, _STEM_LETTERS))
    )[words.codes]
    text_idx, _ = words.places()
    return SparseRows.counting(
        np.tile(text_idx, 2),
        np.concatenate([words.hashes(), stem_hashes]),
        len(block),
        _TERM_BITS,
    )


def term_presence(block: pa.Array, terms: np.ndarray) -> SparseRows:
    """Build a binary document-term matrix in which column j marks the texts containing `terms[j]`."""
    counts = _term_counts(block)
    column_idx = (
        pc.index_in(counts.columns, pa.array(terms, pa.int64()))
        .fill_null(-1)
        .to_numpy()
    )
    in_vocabulary = column_idx >= 0
    return SparseRows(
        counts.rows[in_vocabulary],
        column_idx[in_vocabulary],
        np.ones(in_vocabulary.sum(), np.float32),
        counts.height,
    )


def _column_lists(matrix: SparseRows) -> pa.ListArray:
    return to_list_array(
        offsets(np.bincount(matrix.rows, minlength=matrix.height)), matrix.columns
    )


def _select_top_terms(
    examples: DataFrame, max_terms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top terms by chi-square against the label, with their scores. Terms must occur in at least two examples."""
    num_examples, base_rate = examples.agg(F.count("*"), F.avg("label")).first()
    example_terms = map_blocks(
        examples,
        lambda block: (block["label"], _column_lists(_term_counts(block["text"]))),
        "label double, terms array<int>",
    )
    by_term = example_terms.select("label", F.explode("terms").alias("term")).groupBy(
        "term"
    )
    term_stats = by_term.agg(
        F.count("*").alias("seen"), F.sum("label").alias("toxic")
    ).filter("seen >= 2")
    doc_freq = F.col("seen")
    rate = F.lit(base_rate or 0.0)
    variance = (
        doc_freq
        * (num_examples + 1 - doc_freq)
        / (num_examples + 1)
        * rate
        * (1 - rate)
    )
    term_scores = term_stats.select(
        "term",
        or_zero(F.try_divide((F.col("toxic") - doc_freq * rate) ** 2, variance)).alias(
            "chi"
        ),
    )
    top_terms = (
        term_scores.orderBy(F.desc("chi"), "term")
        .limit(max_terms)
        .toArrow()
        .sort_by("term")
    )
    return top_terms["term"].to_numpy(), top_terms["chi"].to_numpy()


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _fit_proximal_adam(
    features: np.ndarray, labels: np.ndarray, num_factors: int, penalties: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Fit the bias, weights and factor vectors with proximal Adam. Column 0 of the parameters holds the weights."""
    rng = np.random.default_rng(0)
    num_examples, num_terms = features.shape
    base_rate = (labels.sum() + 0.01) / (num_examples + 1)
    bias = float(np.log(base_rate / (1 - base_rate)))
    parameters = rng.normal(0, 0.02, (num_terms, 1 + num_factors)).astype(np.float32)
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, _STEPS + 1 if num_examples else 0):
        lr_decay = 1 - step / (_STEPS + 1)
        batch_idx = rng.integers(num_examples, size=_BATCH_EXAMPLES)
        keep_mask = rng.random((_BATCH_EXAMPLES, num_terms), np.float32) >= _DROPOUT
        batch = (features[batch_idx] & keep_mask).astype(np.float32)
        weights = parameters[:, 0]
        vectors = parameters[:, 1:]
        factor_sums = batch @ vectors
        logits = (
            bias
            + batch @ (weights - (vectors**2).sum(axis=1) / 2)
            + (factor_sums**2).sum(axis=1) / 2
        )
        errors = (_sigmoid(logits) - labels[batch_idx]) / _BATCH_EXAMPLES
        weight_gradient = errors @ batch
        gradient = np.column_stack(
            [
                weight_gradient,
                batch.T @ (errors[:, None] * factor_sums)
                - weight_gradient[:, None] * vectors,
            ]
        )

        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        step_size = (
            _LEARNING_RATE
            * lr_decay
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-4)
        )
        updated = parameters - step_size * first_moment
        parameters = np.sign(updated) * np.maximum(
            np.abs(updated) - step_size * penalties[:, None] / num_examples, 0
        )
        bias -= lr_decay * float(errors.sum())
    return bias, parameters[:, 0], parameters[:, 1:]
