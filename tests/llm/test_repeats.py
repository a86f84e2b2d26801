"""Tests that substring deduplication by suffix sorting matches a brute-force set lookup of every window."""

import random
import re
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from agrilake.llm import queries
from agrilake.llm.blocks import flatten_bytes, expand_run_lengths
from agrilake.llm.phrases import Parser
from agrilake.llm.repeats import HOT_CONTEXT_THRESHOLD, remove_repeats
from tests.llm.corpus import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, make_documents_df, prose
from tests.support import run_sql, collect_sorted_tuples
from tests.tables import make_df

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"\0", b"\0" * 9, b"ab", b"\xff", b"abcdefghijklmno"]), max_size=25
).map(b"".join)


def brute_force_repeats(
    texts: list[str | None], window: int
) -> list[tuple[int, list[dict], bytes]]:
    seen, results = set(), []
    for text in texts:
        content = (text or "").encode()
        removal_mask = bytearray(len(content))
        for start in range(len(content) - window + 1):
            if (substring := content[start : start + window]) in seen:
                removal_mask[start : start + window] = b"\1" * window
            seen.add(substring)
        spans = [
            {"start": run.start(), "length": len(run[0])}
            for run in re.finditer(b"\1+", removal_mask)
        ]
        results.append(
            (
                len(content),
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(content, removal_mask, strict=True)
                    if not is_removed
                ),
            )
        )
    return results


def make_overlapping_texts() -> list[str | None]:
    """Build texts from roughly window-sized excerpts of a few shared sources, plus periodic texts."""
    rng = random.Random(5)
    sources = [prose(seed, 150) for seed in range(3)]

    def sample_excerpt() -> str:
        start = rng.randrange(500)
        return rng.choice(sources)[
            start : start + rng.choice([15, 16, 17, 60, 99, 100, 101, 250])
        ]

    concatenated = [
        "".join(
            sample_excerpt() + rng.choice(["", "é", prose(rng.random(), 3)])
            for _ in range(6)
        )
        for _ in range(120)
    ]
    duplicates = ["0123456789" * 9 + "abcdefghij"] * 2
    periodic = [
        "ab" * 300,
        "\0" * 101,
        "\0" * 100 + "x",
        "🌱" * 60,
        "hello " * 40 + "!" + "hello " * 17,
    ]
    partial_windows = [duplicates[0][:50], duplicates[0][50:], duplicates[0][:99]]
    return [
        *EDGE_CASE_TEXTS,
        *partial_windows,
        *duplicates,
        *periodic,
        *concatenated,
        *concatenated[:5],
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(REPETITIVE_BYTES, min_size=1, max_size=6), st.sampled_from([16, 17, 31])
)
def test_parser_covers_each_window_once_and_finds_first_occurrences(texts, window):
    parser = Parser(window)
    bounds, content = flatten_bytes(pa.array(texts))
    parsed = parser.parse(bounds, content)
    phrase_indices, offsets = expand_run_lengths(parsed.windows)
    starts = [
        start
        for text_start, text_end in zip(bounds, bounds[1:])
        for start in range(text_start, text_end - window + 1)
    ]
    assert (parsed.start[phrase_indices] + offsets).tolist() == starts

    contexts = parser.contexts(content, parsed.start, parsed.windows)
    masks = parser.first_windows(
        *flatten_bytes(contexts), parsed.trigger - parsed.start
    )
    first_occurrences = {
        content[start : start + window].tobytes(): start for start in reversed(starts)
    }
    assert np.array(starts)[
        masks[phrase_indices] >> offsets & 1 == 1
    ].tolist() == sorted(first_occurrences.values())


@pytest.mark.parametrize(
    ("window", "crowded"), [(100, HOT_CONTEXT_THRESHOLD), (100, 3), (16, 20), (200, 3)]
)
def test_remove_repeats_matches_brute_force(window, crowded):
    expected = [
        (doc_id, *result)
        for doc_id, result in enumerate(
            brute_force_repeats(make_overlapping_texts(), window)
        )
    ]
    assert (
        collect_sorted_tuples(
            remove_repeats(make_documents_df(make_overlapping_texts()), window, crowded)
        )
        == expected
    )


def test_sample_documents_match_brute_force(spark, sample_dir):
    rows = run_sql("SELECT doc_id, text FROM documents ORDER BY 1", sample_dir)
    expected = [
        (
            row["doc_id"],
            size,
            size - len(retained_bytes),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        )
        for row, (size, spans, retained_bytes) in zip(
            rows, brute_force_repeats([row["text"] for row in rows], 100), strict=True
        )
    ]
    assert collect_sorted_tuples(queries.repeated_spans(spark, sample_dir)) == expected


def test_finds_distant_repeat_in_long_text():
    text = random.Random(6).randbytes(1_500_000).hex()
    removed_spans = collect_sorted_tuples(
        remove_repeats(make_documents_df([f"{text}#{text[:100]}"])), "removed"
    )
    assert removed_spans == [([{"start": len(text) + 1, "length": 100}],)]


def test_handles_duplicate_ids_null_ids_and_empty_input():
    text = prose(1)
    docs_df = make_df(
        DOCUMENTS_SCHEMA,
        [(-1, text), (-1, text), (None, text), (2**62, ""), (2**62, text)],
    )
    assert collect_sorted_tuples(remove_repeats(docs_df), "doc_id", "kept") == [
        (-1, text.encode()),
        (2**62, b""),
    ]
    assert collect_sorted_tuples(remove_repeats(make_documents_df([]))) == []
