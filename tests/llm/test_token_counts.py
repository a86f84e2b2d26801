"""Tests that the automaton's token counts match greedy WordPiece tokenization."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from agrilake.llm import queries
from agrilake.llm.token_counts import PieceAutomaton, count_tokens, read_word_pieces
from tests.llm.corpus import DOCUMENTS_SCHEMA, make_documents_df, vocabulary_file
from tests.support import physical_plan, run_sql, collect_sorted_tuples
from tests.tables import make_df

PIECES = st.sets(st.text("ab#", min_size=1, max_size=4), max_size=12)


def greedy_token_count(
    word: str, initial_pieces: set[str], continuation_pieces: set[str]
) -> int:
    count = 0
    while word:
        candidates = continuation_pieces if count else initial_pieces
        match_length = max(
            (len(piece) for piece in candidates if word.startswith(piece)), default=0
        )
        if not match_length:
            return 0
        word, count = word[match_length:], count + 1
    return count


@pytest.fixture(scope="module")
def pieces() -> list[str]:
    return read_word_pieces(vocabulary_file(queries.WORD_PIECE_MODEL))


@pytest.fixture(scope="module")
def library_counts(pieces):
    vocabulary = {piece: index for index, piece in enumerate(["[UNK]", *pieces])}
    tokenizer = Tokenizer(
        models.WordPiece(vocabulary, unk_token="[UNK]", max_input_chars_per_word=10**6)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()

    def compute_counts(text: str | None) -> tuple[int, int, int]:
        encoded = tokenizer.encode(text or "")
        return len(set(encoded.word_ids)), len(encoded.ids), encoded.ids.count(0)

    return compute_counts


@settings(deadline=None, database=None, max_examples=500)
@given(PIECES, PIECES, st.lists(st.text("ab#", max_size=12), min_size=20))
def test_automaton_matches_greedy_tokenization(
    initial_pieces, continuation_pieces, words
):
    automaton = PieceAutomaton(initial_pieces, continuation_pieces)
    assert list(map(automaton.count, words)) == [
        greedy_token_count(word, initial_pieces, continuation_pieces) for word in words
    ]


def test_repeated_partial_matches_of_long_piece_take_linear_time():
    automaton = PieceAutomaton(["a"], ["a", "a" * 20_000 + "b"])
    assert collect_sorted_tuples(
        count_tokens(make_documents_df(["a" * 1_000_000]), automaton)
    ) == [(0, 1, 1_000_000, 0)]


def test_sample_document_counts_match_tokenizers_library(
    spark, sample_dir, library_counts
):
    rows = run_sql("SELECT doc_id, text FROM documents ORDER BY 1", sample_dir)
    result_df = queries.word_piece_counts(spark, sample_dir)
    assert collect_sorted_tuples(result_df) == [
        (row["doc_id"], *library_counts(row["text"])) for row in rows
    ]
    assert "Exchange" not in physical_plan(result_df)


def test_count_tokens_handles_edge_case_rows(pieces, library_counts):
    texts = [
        None,
        "",
        " \t\n",
        "##ing #",
        "un\U0010fffdknown, «ok»",
        "a\u00a0b\u2028c\x1cd\x85e\x00",
        "$5+x_y",
    ]
    automaton = PieceAutomaton.from_word_pieces(pieces)
    docs_df = make_documents_df(texts).unionByName(
        make_df(DOCUMENTS_SCHEMA, [(None, "a"), (0, None)]), allowMissingColumns=True
    )
    expected = [
        (None, 1, 1, 0),
        (0, 0, 0, 0),
        *[(index, *library_counts(text)) for index, text in enumerate(texts)],
    ]
    assert collect_sorted_tuples(count_tokens(docs_df, automaton)) == expected
    assert collect_sorted_tuples(count_tokens(make_documents_df([]), automaton)) == []
