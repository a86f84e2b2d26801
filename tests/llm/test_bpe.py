"""Tests that byte-level BPE matches tiktoken's token ids and decodes them losslessly."""

from hashlib import sha256

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from agrilake.llm import bpe, queries
from tests.llm.corpus import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, make_documents_df, prose
from tests.support import physical_plan, run_sql, collect_sorted_tuples
from tests.tables import make_df

SINGLE_BYTES = [bytes([byte]) for byte in range(256)]


@pytest.fixture(scope="module")
def tokenizer() -> bpe.BytePairTokenizer:
    return queries.byte_pair_tokenizer()


@pytest.fixture(scope="module")
def library(tokenizer) -> tiktoken.Encoding:
    ranks = {token: rank for rank, token in enumerate(tokenizer.tokens.to_pylist())}
    return tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    texts=st.lists(st.text() | st.text(" \n\t\u00a0\x1c\x85's ta1é▁<unk>"), min_size=1)
)
def test_encoding_matches_tiktoken_and_round_trips(tokenizer, library, texts):
    ids = tokenizer.encode(pa.array(texts))
    assert ids.to_pylist() == [library.encode_ordinary(text) for text in texts]
    assert tokenizer.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_pretokenization_matches_tiktoken_across_unicode(tokenizer, library):
    code_points = [*range(0xD800), *range(0xE000, 0x34000), *range(0xE0000, 0xE0200)]
    texts = [
        "".join(f"{chr(code_point)}'s" for code_point in code_points[i : i + 64])
        for i in range(0, len(code_points), 64)
    ]
    encoded = tokenizer.encode(pa.array(texts)).to_pylist()
    assert [
        hex(ord(text[0]))
        for text, ids in zip(texts, encoded)
        if ids != library.encode_ordinary(text)
    ] == []


def test_merges_by_rank_and_matches_whole_tokens_unreachable_by_merges():
    tokenizer = bpe.BytePairTokenizer([*SINGLE_BYTES, b"bc", b"ab", b"aa", b"xyz"])
    assert tokenizer.merger.get_score(257) == -257
    expected = [[97, 256], [258, 97], [259], [120, 121, 122, 122]]
    assert (
        tokenizer.encode(pa.array(["abc", "aaa", "xyz", "xyzz"])).to_pylist()
        == expected
    )


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="every byte"):
        bpe.BytePairTokenizer(SINGLE_BYTES[1:])


def test_edge_case_and_long_texts_round_trip(tokenizer, library):
    texts = [*EDGE_CASE_TEXTS, "<|endoftext|>", prose(1, 400_000)]
    extra_rows = [(None, "no id"), (5, "a")]
    docs_df = make_documents_df(texts).unionByName(
        make_df(DOCUMENTS_SCHEMA, extra_rows), allowMissingColumns=True
    )
    expected = [
        extra_rows[0],
        *sorted([*enumerate(texts), extra_rows[1]], key=lambda row: row[0]),
    ]
    decoded_rows = collect_sorted_tuples(
        bpe.decode(bpe.encode(docs_df, tokenizer), tokenizer)
    )
    assert decoded_rows == collect_sorted_tuples(bpe.round_trip(docs_df, tokenizer))
    assert decoded_rows == [
        (doc_id, library.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in expected
    ]
    assert (
        collect_sorted_tuples(
            bpe.decode(bpe.encode(make_documents_df([]), tokenizer), tokenizer)
        )
        == []
    )


def test_null_token_ids_decode_to_empty_bytes():
    encoded_df = make_df(
        "doc_id int, ids array<bigint>", [(1, None), (2, [104, None, 105])]
    )
    decoded_df = bpe.decode(encoded_df, bpe.BytePairTokenizer(SINGLE_BYTES))
    assert collect_sorted_tuples(decoded_df, "doc_id", "decoded") == [
        (1, b""),
        (2, b"hi"),
    ]


def test_sample_document_digests_match_tiktoken(spark, sample_dir, library):
    expected = []
    for row in run_sql(
        "SELECT doc_id, coalesce(text, '') AS text FROM documents ORDER BY 1",
        sample_dir,
    ):
        ids = library.encode_ordinary(row["text"])
        digests = [
            sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), row["text"])
        ]
        expected.append((row["doc_id"], len(ids), *digests))
    result_df = queries.byte_pair_round_trip(spark, sample_dir)
    assert collect_sorted_tuples(result_df) == expected
    assert "Exchange" not in physical_plan(result_df)
