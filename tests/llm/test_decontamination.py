"""Tests that copied and paraphrased benchmark items are flagged and clean documents are not. All items are synthetic."""

import random
import re
from functools import cache

import numpy as np
import pytest

from agrilake.llm import queries
from agrilake.llm.decontamination import (
    SearchConfig,
    common_subsequence_share,
    find_matches,
    flag_contaminated,
)
from tests.llm.corpus import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, make_documents_df, prose
from tests.support import run_sql, collect_sorted_tuples
from tests.tables import make_df

BENCHMARK_SCHEMA = "item_id bigint, text string"


def make_benchmark_item(item_id: int) -> str:
    return prose(10_000 + item_id, 14 + item_id * 7 % 60)


def perturb_text(text: str, every: int) -> str:
    """Replace every n-th word (n = `every`) and insert a filler word once per nine words."""
    words = [
        f"other{position}" if position % every == 1 else word
        for position, word in enumerate(text.split())
    ]
    return " ".join(
        f"{word} indeed" if position % 9 == 4 else word
        for position, word in enumerate(words)
    )


def embed_in_prose(seed: int, passage: str) -> str:
    return f"{prose(seed, seed % 70)} {passage} {prose(-seed - 1000, seed * 3 % 50)}"


def test_flags_exactly_the_sample_documents_containing_benchmark_items(
    spark, sample_dir
):
    def normalize(text: str) -> str:
        return f" {' '.join(re.findall(r'\w+', text.casefold()))} "

    items = [
        (row["item_id"], normalize(row["text"]))
        for row in run_sql("FROM benchmark ORDER BY 1", sample_dir)
    ]
    texts = [
        (row["doc_id"], normalize(row["text"]))
        for row in run_sql("FROM documents ORDER BY 1", sample_dir)
    ]
    expected = [
        (doc_id, [item_id for item_id, item_text in items if item_text in text])
        for doc_id, text in texts
    ]
    actual = collect_sorted_tuples(
        queries.benchmark_contamination(spark, sample_dir),
        "doc_id",
        "item_ids",
        "contaminated",
    )
    assert actual == [
        (doc_id, item_ids, bool(item_ids)) for doc_id, item_ids in expected
    ]
    assert any(item_ids for _, item_ids in expected)


@pytest.mark.parametrize(
    "search",
    [SearchConfig(), SearchConfig(rank=64), SearchConfig(index_chars=20_000)],
    ids=["default", "low_rank", "several_indexes"],
)
def test_finds_copies_and_paraphrases_at_any_offset(search):
    num_items = 150
    shuffled = [
        " ".join(
            random.Random(0).sample(
                words := make_benchmark_item(index).split(), len(words)
            )
        )
        for index in range(num_items)
    ]
    injected_passages = [
        *[
            make_benchmark_item(index).upper().replace(" ", ", ")
            for index in range(num_items)
        ],
        *[
            perturb_text(make_benchmark_item(index), every=9)
            for index in range(num_items)
        ],
        *shuffled,
    ]
    docs_df = make_documents_df(
        embed_in_prose(seed, passage) for seed, passage in enumerate(injected_passages)
    )
    benchmark_df = make_df(
        BENCHMARK_SCHEMA,
        [(index, make_benchmark_item(index)) for index in range(num_items)],
    )

    matches = set(
        collect_sorted_tuples(
            find_matches(docs_df, benchmark_df, search), "doc_id", "item_id"
        )
    )

    copies, paraphrases = (
        {(offset + index, index) for index in range(num_items)}
        for offset in (0, num_items)
    )
    assert copies <= matches <= copies | paraphrases
    assert len(matches & paraphrases) >= 0.97 * num_items


def test_latent_search_has_high_recall_against_brute_force():
    docs_df = make_documents_df(
        embed_in_prose(
            seed, perturb_text(make_benchmark_item(seed % 40), every=3 + seed % 3)
        )
        for seed in range(120)
    )
    benchmark_df = make_df(
        BENCHMARK_SCHEMA, [(index, make_benchmark_item(index)) for index in range(40)]
    )
    matches, brute_force_matches = (
        set(
            collect_sorted_tuples(
                find_matches(docs_df, benchmark_df, search), "doc_id", "item_id"
            )
        )
        for search in (SearchConfig(rank=48), SearchConfig(min_cosine=-np.inf))
    )
    assert (
        len(brute_force_matches) > 60
        and matches <= brute_force_matches
        and len(matches) >= 0.95 * len(brute_force_matches)
    )


def test_loose_paraphrase_is_flagged_only_when_answer_is_present():
    question = " ".join(f"term{position}" for position in range(30))
    paraphrase = " ".join(
        word if position % 5 < 3 else "else"
        for position, word in enumerate(question.split())
    )
    with_answer, without_answer = (
        embed_in_prose(11, f"{paraphrase}: {suffix}")
        for suffix in ("forty-two Gleams.", "forty gleams.")
    )
    docs_df = make_documents_df([with_answer, without_answer, *map(prose, range(300))])
    benchmark_df = make_df(
        f"{BENCHMARK_SCHEMA}, answer string", [(7, question, "Forty two gleams")]
    )
    assert collect_sorted_tuples(
        flag_contaminated(docs_df, benchmark_df).filter("contaminated"),
        "doc_id",
        "item_ids",
    ) == [(0, [7])]


def test_finds_excerpt_of_long_item_at_end_of_long_document():
    long_item = prose(1, 2000)
    docs_df = make_documents_df(
        [f"{prose(2, 400_000)} {' '.join(long_item.split()[900:950])}"]
    )
    word_offsets = collect_sorted_tuples(
        find_matches(docs_df, make_df(BENCHMARK_SCHEMA, [(1, long_item)])), "word"
    )
    assert word_offsets and all(offset > 399_900 for (offset,) in word_offsets)


def test_common_subsequence_share_matches_recursive_weighted_lcs():
    rng = np.random.default_rng(3)
    item_tokens = rng.integers(1, 6, (50, 8))
    doc_tokens = rng.integers(1, 6, (50, 12))

    @cache
    def weighted_lcs(a: tuple, b: tuple) -> int:
        if not a or not b:
            return 0
        return max(
            weighted_lcs(a[1:], b),
            weighted_lcs(a, b[1:]),
            weighted_lcs(a[1:], b[1:]) + a[0] * (a[0] == b[0]),
        )

    expected = [
        weighted_lcs(tuple(a), tuple(b)) / a.sum()
        for a, b in zip(item_tokens, doc_tokens, strict=True)
    ]
    assert np.allclose(
        common_subsequence_share(item_tokens, item_tokens, doc_tokens), expected
    )


def test_flag_contaminated_handles_edge_case_rows():
    extra_df = make_df(
        DOCUMENTS_SCHEMA,
        [
            (None, make_benchmark_item(1)),
            (20, make_benchmark_item(1)),
            (20, None),
            (21, make_benchmark_item(2)),
            (22, "too short"),
        ],
    )
    docs_df = make_documents_df(EDGE_CASE_TEXTS).unionByName(
        extra_df, allowMissingColumns=True
    )
    benchmark_df = make_df(
        BENCHMARK_SCHEMA,
        [
            (1, make_benchmark_item(1)),
            (1, make_benchmark_item(1)),
            (None, make_benchmark_item(2)),
            (3, None),
            (4, ""),
            (5, "too short"),
        ],
    )
    clean_rows = [(doc_id, False, [], 0.0) for doc_id in range(len(EDGE_CASE_TEXTS))]
    expected = [
        *clean_rows,
        (20, True, [1], 1.0),
        (21, True, [], 1.0),
        (22, False, [], 0.0),
    ]
    assert collect_sorted_tuples(flag_contaminated(docs_df, benchmark_df)) == expected


@pytest.mark.parametrize(
    ("texts", "items"),
    [
        ([], [make_benchmark_item(1)]),
        ([None], [make_benchmark_item(1)]),
        ([make_benchmark_item(1)], []),
        (["a"], [None]),
    ],
)
def test_empty_or_null_inputs_flag_no_documents(texts, items):
    flagged_df = flag_contaminated(
        make_documents_df(texts), make_df(BENCHMARK_SCHEMA, list(enumerate(items)))
    )
    assert collect_sorted_tuples(flagged_df, "contaminated") == [(False,)] * len(texts)
