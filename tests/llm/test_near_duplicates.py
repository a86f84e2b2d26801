"""Tests for HyperMinHash similarity estimates and for near-duplicate grouping against an all-pairs reference."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from agrilake.llm import hyperminhash, queries, sql
from agrilake.llm.near_duplicates import (
    SLICE_BYTES,
    SimilarityConfig,
    group_near_duplicates,
)
from tests.llm.corpus import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, make_documents_df, prose
from tests.support import (
    assert_same_rows,
    collect_dicts,
    run_sql,
    collect_sorted_tuples,
)
from tests.tables import make_df


def brute_force_near_duplicates(
    texts: list[str | None], similarity: SimilarityConfig
) -> list[tuple]:
    size = similarity.shingle_words
    tokenized = [
        re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        for text in texts
    ]
    shingles = [
        {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))}
        - {()}
        for words in tokenized
    ]
    component_ids = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if shingles[a] and 100 * len(
            shingles[a] & shingles[b]
        ) >= similarity.percent * len(shingles[a] | shingles[b]):
            min_id, max_id = sorted([component_ids[a], component_ids[b]])
            component_ids = [
                min_id if component_id == max_id else component_id
                for component_id in component_ids
            ]
    return [
        (doc_id, len(shingles[doc_id]), component_id, component_id == doc_id)
        for doc_id, component_id in enumerate(component_ids)
    ]


def make_near_duplicate_texts() -> list[str | None]:
    """Build a corpus with a near-threshold cluster, a chain of small edits, shared boilerplate, ties and short texts."""
    rng = random.Random(7)

    def replace_random_words(text: str, num_edits: int) -> str:
        words = text.split()
        for position in rng.sample(range(len(words)), num_edits):
            words[position] = f"edit{rng.randrange(3)}"
        return " ".join(words)

    cluster = [
        replace_random_words(prose(1, 100), rng.randint(1, 7)) for _ in range(150)
    ]
    edit_chain = [prose(2, 100)]
    for _ in range(40):
        edit_chain.append(replace_random_words(edit_chain[-1], 2))
    boilerplate = [f"{prose(3, 60)} {prose(100 + seed, 15)}" for seed in range(40)]
    short_texts = [
        "a b c d e",
        "A b c d E f",
        "p q r s",
        "p q r s t",
        "one",
        "ONE",
        "É x",
        "é x",
        "one one",
        "one one one",
    ]
    texts = [
        *cluster,
        *edit_chain,
        *boilerplate,
        *short_texts,
        *EDGE_CASE_TEXTS,
        *[prose(4)] * 60,
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("similarity", "slice_bytes"),
    [
        (SimilarityConfig(2), SLICE_BYTES),
        (SimilarityConfig(2), 30_000),
        (SimilarityConfig(), SLICE_BYTES),
        (SimilarityConfig(3, 60), 50_000),
    ],
    ids=["whole_buckets", "tiled_buckets", "five_words", "low_threshold"],
)
def test_groups_match_brute_force(similarity, slice_bytes):
    actual = collect_sorted_tuples(
        group_near_duplicates(
            make_documents_df(make_near_duplicate_texts()), similarity, slice_bytes
        )
    )
    assert actual == brute_force_near_duplicates(
        make_near_duplicate_texts(), similarity
    )


def test_sample_documents_match_reference_sql(spark, sample_dir):
    assert_same_rows(
        collect_dicts(queries.near_copies(spark, sample_dir)),
        run_sql(sql.NEAR_DUPLICATE_COMPONENTS, sample_dir),
    )


@pytest.mark.parametrize("size", [5, 50, 50_000])
def test_sets_at_threshold_share_lsh_band_and_pass_jaccard_filter(size):
    rng = np.random.default_rng(size)
    unions = [rng.integers(2**64, size=size, dtype=np.uint64) for _ in range(100)]
    full_sketches, subset_sketches = (
        hyperminhash.sketch([np.sort(union[start:]) for union in unions])
        for start in (0, size // 5)
    )
    estimates, used_registers = hyperminhash.estimate_jaccard(
        full_sketches, size, subset_sketches, size - size // 5
    )
    assert estimates.mean() == pytest.approx(0.8, abs=0.01)
    assert hyperminhash.may_reach_threshold(0.8, estimates, used_registers).all()
    keys = [
        hyperminhash.band_keys(registers, hyperminhash.band_width(0.8))
        for registers in (full_sketches, subset_sketches)
    ]
    assert (keys[0] == keys[1]).any(axis=1).all()


def test_jaccard_estimate_corrects_for_random_collisions():
    rng = np.random.default_rng(8)
    registers = hyperminhash.sketch(
        np.sort(rng.integers(2**64, size=(400, 5000), dtype=np.uint64))
    )
    left = registers[:200, None]
    right = registers[None, 200:]
    corrected, _ = hyperminhash.estimate_jaccard(left, 5000, right, 5000)
    assert abs(corrected.mean()) < (left == right).mean() / 10


def test_register_encodes_leading_zeros_and_mantissa():
    bucket = 3
    leading_zeros = 4
    mantissa = 0b1010000001
    min_hash = bucket << 56 | (1 << 10 | mantissa) << (56 - leading_zeros - 11)
    registers = hyperminhash.sketch(
        [np.array([min_hash, min_hash + 2**54], np.uint64)]
    )[0]
    assert (
        registers[bucket] == (leading_zeros + 1) << 10 | mantissa
        and np.count_nonzero(registers) == 1
    )


def test_handles_long_texts_duplicate_ids_and_null_ids():
    prefix, suffix, other_suffix = (prose(seed, 100_000) for seed in (5, 6, 7))
    rows = [
        (-5, f"{prefix} {suffix}"),
        (3, f"{prefix} edit {suffix}"),
        (3, None),
        (4, f"{prefix} {other_suffix}"),
        (None, "a"),
    ]
    assert collect_sorted_tuples(
        group_near_duplicates(make_df(DOCUMENTS_SCHEMA, rows)), "doc_id", "component_id"
    ) == [(-5, -5), (3, -5), (4, 4)]


def test_handles_empty_input_and_rejects_invalid_threshold():
    assert collect_sorted_tuples(group_near_duplicates(make_documents_df([]))) == []
    with pytest.raises(ValueError, match="percent"):
        SimilarityConfig(5, 0)
