"""Tests for the toxicity factorization machine: held-out documents, feature interactions and edge cases."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from agrilake.llm import queries
from agrilake.llm.toxicity import (
    ToxicityModel,
    fit_toxicity,
    score_toxicity,
    term_presence,
)
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
)
from tests.support import physical_plan, collect_dicts, run_sql, collect_sorted_tuples
from tests.tables import make_df

# Synthetic insults and groups. Each insult is toxic only when paired with its group, which no linear model can learn.
MENTIONS = [
    ("grumph xylons", 1),
    ("snorfle quibs", 1),
    ("grumph quibs", 0),
    ("snorfle xylons", 0),
    *[(word, 0) for word in ("grumph", "snorfle", "xylons", "quibs", "", "", "", "")],
]


def example(seed: int) -> tuple[str, int]:
    words, label = MENTIONS[seed % len(MENTIONS)]
    return f"{prose(seed, 15)} {words.replace(' ', f' {prose(-seed, 5)} ')}", label


@pytest.fixture(scope="module")
def model() -> ToxicityModel:
    texts, labels = zip(*map(example, range(1200)), strict=True)
    return fit_toxicity(
        make_documents_df(texts), make_df(LABELS_SCHEMA, list(enumerate(labels)))
    )


def test_held_out_recall_meets_threshold_per_class(spark, large_dir):
    labels = {row["doc_id"]: row["toxic"] for row in run_sql("FROM labels", large_dir)}
    scores = collect_dicts(queries.toxicity_scores(spark, large_dir))
    assert len(scores) == len(run_sql("SELECT doc_id FROM documents", large_dir))
    for label, min_recall in ((0, 0.99), (1, 0.92)):
        held_out = [
            row
            for row in scores
            if row["held_out"] and labels.get(row["doc_id"]) == label
        ]
        assert np.mean([row["predicted"] == label for row in held_out]) >= min_recall


def test_insult_is_toxic_only_when_paired_with_its_group(model):
    scored_df = score_toxicity(
        make_df(
            DOCUMENTS_SCHEMA, [(seed, example(seed)[0]) for seed in range(2400, 2520)]
        ),
        model,
    )
    assert all(
        (score >= 0.5) == example(seed)[1]
        for seed, score in collect_sorted_tuples(scored_df)
    )
    assert "Exchange" not in physical_plan(scored_df)


def test_score_is_sigmoid_of_bias_linear_and_pairwise_terms(model):
    rng = np.random.default_rng(2)
    vocab_size = len(model.terms)
    dense_model = ToxicityModel(
        model.terms,
        -0.5,
        *[rng.normal(0, 0.2, shape) for shape in (vocab_size, (vocab_size, 3))],
    )
    texts = pa.array([example(seed)[0] for seed in range(24)])
    presence = term_presence(texts, model.terms)
    for row, score in enumerate(dense_model.score(texts)):
        term_indices = presence.columns[presence.rows == row]
        pairwise_sum = sum(
            dense_model.factors[a] @ dense_model.factors[b]
            for a, b in combinations(term_indices, 2)
        )
        assert score == pytest.approx(
            1
            / (
                1 + np.exp(0.5 - dense_model.weights[term_indices].sum() - pairwise_sum)
            ),
            abs=1e-5,
        )


def test_term_interactions_ignore_distance_and_case(model):
    filler = " ".join([prose(7, 20)] * 10_000)
    scores = collect_sorted_tuples(
        score_toxicity(
            make_documents_df([f"GRUMPH! {filler} (Xylons)", f"GRUMPH! {filler}"]),
            model,
        )
    )
    assert [score >= 0.5 for _, score in scores] == [True, False]


def test_edge_case_rows_get_bias_only_scores(model):
    documents_df = make_documents_df(EDGE_CASE_TEXTS).unionByName(
        make_df(DOCUMENTS_SCHEMA, [(None, ""), (1, "")]), allowMissingColumns=True
    )
    scores = [
        score for _, score in collect_sorted_tuples(score_toxicity(documents_df, model))
    ]
    assert scores == pytest.approx(
        [1 / (1 + np.exp(-model.bias))] * (len(EDGE_CASE_TEXTS) + 2)
    )
    assert collect_sorted_tuples(score_toxicity(make_documents_df([]), model)) == []


@pytest.mark.parametrize("label", [None, 0])
def test_scores_are_low_without_positive_training_labels(label):
    documents_df = make_documents_df([*EDGE_CASE_TEXTS, prose(1), prose(2)])
    fitted_model = fit_toxicity(
        documents_df, documents_df.select("doc_id", F.lit(label).alias("label"))
    )
    assert all(
        score < 0.1
        for _, score in collect_sorted_tuples(
            score_toxicity(documents_df, fitted_model)
        )
    )
