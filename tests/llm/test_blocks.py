"""Tests for the helpers shared by the LLM operators."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from agrilake.llm import latent
from agrilake.llm.blocks import BLOCK_BYTES, text_blocks
from agrilake.llm.documents import deduplicate_by_id, exclude_documents
from agrilake.llm.examples import labelled_sample
from agrilake.llm.latent import SparseRows
from agrilake.llm.words import Words
from tests.llm.corpus import DOCUMENTS_SCHEMA, LABELS_SCHEMA, make_documents_df, prose
from tests.support import collect_sorted_tuples
from tests.tables import make_df


def test_text_blocks_limit_size_without_splitting_texts():
    texts = ["a" * (BLOCK_BYTES // 3)] * 7 + ["b" * (3 * BLOCK_BYTES), "", "c"]
    batches = [
        pa.record_batch({"text": pa.array(batch_texts, pa.string())})
        for batch_texts in (texts, [])
    ]
    blocks = [block["text"].to_pylist() for block in text_blocks(batches)]
    assert [text for block in blocks for text in block] == texts
    assert all(len("".join(block[:-1])) <= BLOCK_BYTES for block in blocks)


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("ab é\t\n\x0b\x0c\r\x1c\x85\u00a0\x00"), min_size=1),
    st.integers(1, 5),
)
def test_hashed_shingles_preserve_ngram_set_sizes_and_overlaps(texts, size):
    tokenized = [re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts]
    ngrams = [
        {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))}
        - {()}
        for words in tokenized
    ]
    hashed = [
        set(shingles)
        for shingles in Words.between_spaces(pa.array(texts)).shingle_sets(size)
    ]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in ngrams for b in ngrams
    ]


def test_normalized_words_ignore_case_and_punctuation():
    words = Words.normalized(pa.array(["Straße, ÉTÉ!! a-b", "", "***", "STRASSE"]))
    assert words.spellings.take(words.codes).to_pylist() == [
        "strasse",
        "été",
        "a",
        "b",
        "strasse",
    ]
    assert words.lengths.tolist() == [4, 0, 0, 1]


def test_distributed_svd_finds_leading_singular_vectors():
    texts = [f"{prose(seed % 4, 40)} {prose(100 + seed, 5)}" for seed in range(60)]

    def count_terms(block: pa.Array) -> SparseRows:
        words = Words.between_spaces(block)
        return SparseRows.counting(words.places()[0], words.hashes(), len(block), 9)

    docs_df = make_documents_df(texts)
    idf, num_rows = latent.compute_idf(docs_df, count_terms, 9)
    passes = [
        lambda dense: latent.gram_times(
            docs_df, lambda block: count_terms(block).tf_idf(idf), dense
        )
    ] * 2
    approx_vectors = latent.singular_vectors(passes, 512, rank=4)

    matrix = (
        count_terms(pa.array(texts)).tf_idf(idf).times(np.eye(512, dtype=np.float32))
    )
    assert num_rows == 60
    assert np.allclose(idf, np.log1p(61 / (1 + (matrix > 0).sum(axis=0))))
    exact_vectors = np.linalg.svd(matrix).Vh[:4]
    assert np.allclose(np.linalg.svd(exact_vectors @ approx_vectors).S, 1, atol=1e-3)


def test_documents_are_deduplicated_and_excluded_by_id():
    docs_df = make_df(
        f"{DOCUMENTS_SCHEMA}, winner int",
        [(1, "a", 1), (1, "b", 2), (1, None, 3), (None, "c", 4), (2, None, 5)],
    )
    assert collect_sorted_tuples(deduplicate_by_id(docs_df)) == [
        (1, "b", 2),
        (2, None, 5),
    ]
    assert collect_sorted_tuples(
        exclude_documents(deduplicate_by_id(docs_df), docs_df.filter("doc_id = 1"))
    ) == [(2, None, 5)]


def test_labelled_sample_is_bounded_deterministic_and_deduplicated():
    docs_df = make_documents_df(
        [prose(seed, 10) for seed in range(200)] + [prose(0, 10)] * 100
    )
    labels_df = make_df(
        LABELS_SCHEMA,
        [*[(doc_id, 1) for doc_id in range(1, 400)], (0, None), (None, 1), (5, 0)],
    )
    full_sample = collect_sorted_tuples(
        labelled_sample(docs_df, labels_df, 1000), "doc_id", "label"
    )
    assert full_sample == [
        (doc_id, 0.5 if doc_id == 5 else 1.0) for doc_id in range(1, 201)
    ]
    samples = [
        collect_sorted_tuples(labelled_sample(df, labels_df, 20), "doc_id")
        for df in (docs_df, docs_df.coalesce(1))
    ]
    assert samples[0] == samples[1] and 5 < len(samples[0]) <= 20
