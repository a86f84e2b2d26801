"""Tests for deduplicating documents with null or duplicate ids."""

from itertools import permutations

from agrilake.llm.documents import deduplicate_by_id
from tests.support import collect_sorted_tuples
from tests.tables import make_df

SCHEMA = "doc_id bigint, text string, winner string"


def test_keeps_max_text_per_id_and_drops_null_ids():
    rows = [
        (1, None, "x"),
        (1, "b", "y"),
        (1, "a", "z"),
        (2, None, None),
        (None, "c", None),
    ]
    assert collect_sorted_tuples(deduplicate_by_id(make_df(SCHEMA, rows))) == [
        (1, "b", "y"),
        (2, None, None),
    ]


def test_tie_breaking_is_independent_of_row_order():
    rows = [(1, "", "x"), (1, None, "y"), (1, "", None)]
    selected_rows = {
        row
        for permutation in permutations(rows)
        for row in collect_sorted_tuples(
            deduplicate_by_id(make_df(SCHEMA, list(permutation)))
        )
    }
    assert len(selected_rows) == 1
