"""Tests for the quality classifier: held-out accuracy, parity with naive k-NN voting, and edge cases."""

import numpy as np
import pyarrow as pa
import pytest

from agrilake.llm import queries
from agrilake.llm.quality import QualityModel, fit_quality, score_quality
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
)
from tests.support import physical_plan, collect_dicts, run_sql, collect_sorted_tuples
from tests.tables import make_df


def made_up_text(seed: int) -> str:
    """Generate prose, corrupted for half of the seeds with either uppercase and punctuation or repeated words."""
    words = prose(seed, 30 + seed % 50).split()
    corrupted = {
        2: [f"{word.upper()}?!" for word in words],
        3: [word for word in words for _ in range(4)],
    }
    return " ".join(corrupted.get(seed % 4, words))


@pytest.fixture(scope="module")
def model() -> QualityModel:
    labels_df = make_df(
        LABELS_SCHEMA, [(seed, int(seed % 4 < 2)) for seed in range(400)]
    )
    return fit_quality(make_documents_df(map(made_up_text, range(400))), labels_df)


def test_classifies_held_out_sample_documents(spark, sample_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in run_sql("FROM labels", sample_dir)
    }
    scores = collect_dicts(queries.quality_scores(spark, sample_dir))
    assert len(scores) == len(run_sql("SELECT doc_id FROM documents", sample_dir))
    for label in (0, 1):
        held_out = [
            row
            for row in scores
            if row["held_out"] and labels.get(row["doc_id"]) == label
        ]
        assert np.mean([row["predicted"] == label for row in held_out]) >= 0.94


def test_classifies_unseen_texts_without_shuffle(model):
    scored_df = score_quality(
        make_df(
            DOCUMENTS_SCHEMA, [(seed, made_up_text(seed)) for seed in range(1000, 1040)]
        ),
        model,
    )
    assert all(
        (score >= 0.7) == (seed % 4 < 2)
        for seed, score in collect_sorted_tuples(scored_df)
    )
    assert "Exchange" not in physical_plan(scored_df)


def test_batched_voting_matches_naive_weighted_knn(model):
    labels = np.random.default_rng(1).integers(2, size=len(model.labels)).astype(float)
    noisy_model = QualityModel(model.space, model.vectors, labels, neighbors=7)
    vectors = model.space.embed(pa.array([made_up_text(seed) for seed in range(3000)]))
    expected = []
    for cosines in vectors.astype(float) @ model.vectors.T.astype(float):
        neighbor_mask = cosines >= np.sort(cosines)[-7]
        expected.append(
            np.average(labels[neighbor_mask], weights=cosines[neighbor_mask])
        )
    assert np.allclose(noisy_model.vote(vectors), expected, rtol=0, atol=1e-12)


def test_vote_includes_all_tied_neighbors(model):
    tied_model = QualityModel(
        model.space,
        np.eye(2, dtype=np.float32)[[0, 0, 0, 1]],
        np.array([1.0, 1.0, 0.0, 0.0]),
        1,
    )
    assert tied_model.vote(np.eye(2, dtype=np.float32)).tolist() == [2 / 3, 0]


def test_score_accounts_for_end_of_long_text(model):
    corrupted_text = " ".join(
        [prose(1, 300), *[made_up_text(seed) for seed in range(2, 4000, 4)]]
    )
    assert (
        collect_sorted_tuples(
            score_quality(make_documents_df([corrupted_text]), model)
        )[0][1]
        < 0.3
    )


def test_score_quality_handles_edge_case_rows(model):
    docs_df = make_documents_df(EDGE_CASE_TEXTS).unionByName(
        make_df(DOCUMENTS_SCHEMA, [(None, ""), (1, "")]), allowMissingColumns=True
    )
    scores = collect_sorted_tuples(score_quality(docs_df, model))
    assert scores[:6] == [
        (doc_id, model.labels.mean()) for doc_id in (None, 0, 1, 1, 2, 3)
    ]
    assert len(scores) == len(EDGE_CASE_TEXTS) + 2 and all(
        0 <= score <= 1 for _, score in scores
    )
    assert collect_sorted_tuples(score_quality(make_documents_df([]), model)) == []


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 1.0), ([(0, 0), (1, None)], 0.0)],
    ids=["none", "of_empty_texts"],
)
def test_model_without_usable_examples_returns_constant_score(labels, score):
    docs_df = make_documents_df([None, "some words"])
    assert collect_sorted_tuples(
        score_quality(docs_df, fit_quality(docs_df, make_df(LABELS_SCHEMA, labels)))
    ) == [(0, score), (1, score)]
