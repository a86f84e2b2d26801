"""Tests for folding chat event logs and for render/parse round trips. All chat turns are synthetic."""

import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from agrilake.llm import chats
from tests.support import physical_plan, collect_dicts, collect_sorted_tuples
from tests.tables import make_df

MESSAGES_SCHEMA = (
    "conv_id bigint, turn bigint, message_id int, role string, text string"
)
EVENTS_SCHEMA = "conv_id bigint, turn bigint, message_id int, seq bigint, kind string, role string, text string"


def collect_parsed_parts(parts_df) -> list[dict]:
    formatted = F.col("formatted")
    parsed_columns = {
        "turns": chats.parse_turns(formatted),
        "learnt": chats.extract_loss_text(formatted, F.col("loss_spans")),
    }
    return collect_dicts(
        parts_df.withColumns(parsed_columns).orderBy(
            "conv_id", F.asc_nulls_last("part")
        )
    )


@pytest.mark.parametrize("crowded_events", [0, 14, chats.HOT_MESSAGE_THRESHOLD])
def test_fold_events_matches_sequential_replay(crowded_events):
    rng = random.Random(9)
    kinds = ["message", "edit", "regenerate", "delete", *["delta"] * 8]
    events = [
        (
            rng.randrange(8),
            turn := rng.randrange(6),
            0,
            seq,
            rng.choice(kinds),
            f"role{turn % 2}",
            f"<{seq}>",
        )
        for seq in range(600)
    ]
    state = {}
    for *key, _, kind, role, text in events:
        previous_text = state.get((*key, role), "")
        if kind == "delta":
            state[*key, role] = None if previous_text is None else previous_text + text
        else:
            state[*key, role] = None if kind == "delete" else text

    delivered_events = rng.sample(events + events[::7], len(events) + len(events[::7]))
    events_df = make_df(EVENTS_SCHEMA, delivered_events).withColumns(
        dict.fromkeys(["reset", "deltas", "events", "live_from"], F.lit(1))
    )
    messages_df = chats.fold_events(events_df, crowded_events=crowded_events)

    assert collect_sorted_tuples(messages_df) == sorted(
        (*key, text) for key, text in state.items() if text is not None
    )
    assert "Python" not in physical_plan(chats.render(messages_df))


def test_folding_and_rendering_share_one_shuffle():
    events = [(i % 7, i // 7, 0, 0, "message", "user", f"text {i}") for i in range(70)]
    parts_df = chats.render(chats.fold_events(make_df(EVENTS_SCHEMA, events)))
    assert len(parts_df.collect()) == 7
    final_plan = physical_plan(parts_df).split("== Initial Plan ==")[0]
    assert final_plan.count("Exchange hashpartitioning") == 1


def test_hot_message_is_compacted_before_grouping_by_conversation():
    drafts = [
        (1, 0, 0, seq, "regenerate", None if seq else "assistant", f"draft {seq}")
        for seq in range(2000)
    ]
    events_df = make_df(
        EVENTS_SCHEMA,
        [
            *drafts,
            *[(1, 0, 0, 2000, "delta", None, "!")] * 2000,
            (2, 0, 0, 0, "message", "user", "a"),
        ],
    )
    assert chats.compact_event_log(events_df, 100).count() == 3
    messages_df = chats.fold_events(events_df, crowded_events=100)
    assert collect_sorted_tuples(messages_df) == [
        (1, 0, 0, "assistant", "draft 1999!"),
        (2, 0, 0, "user", "a"),
    ]


@pytest.mark.parametrize("crowded_events", [0, chats.HOT_MESSAGE_THRESHOLD])
def test_fold_events_handles_nulls_and_sequence_ties(crowded_events):
    events = [
        (None, None, None, None, "message", None, None),
        (None, None, None, 1, "delta", None, "x"),
        (1, 0, 0, 5, "edit", "user", "a"),
        (1, 0, 0, 5, "edit", None, "b"),
        (1, 0, 0, 5, "delta", None, "2"),
        (1, 0, 0, 5, "delta", None, "1"),
        (1, 0, 0, None, "delta", None, "too early"),
        (1, 0, 0, 9, "typing", "ghost", "ignored"),
        (1, 1, 0, 9, None, "ghost", "ignored"),
    ]
    messages_df = chats.fold_events(
        make_df(EVENTS_SCHEMA, events), crowded_events=crowded_events
    )
    assert collect_sorted_tuples(messages_df) == [
        (None, None, None, "", "x"),
        (1, 0, 0, "user", "b12"),
    ]


def test_render_applies_chat_template_and_loss_mask():
    messages = [(1, 1, 0, "assistant", "🌱 </turn>"), (1, 0, 0, "user", "a < b \\")]
    formatted = (
        "<turn>user<text>a < b \\</turn>\n<turn>assistant<text>🌱 <\\/turn></turn>\n"
    )
    span = {"start": formatted.index("🌱"), "length": len("🌱 <\\/turn>")}
    assert collect_sorted_tuples(chats.render(make_df(MESSAGES_SCHEMA, messages))) == [
        (1, 0, formatted, [span])
    ]


def test_delimiters_and_escape_characters_round_trip():
    fragments = [
        "",
        "<",
        "\\",
        "/",
        "turn>",
        "text>",
        "</turn>\n",
        "<turn>",
        "<text>",
        "é",
    ]
    texts = ["".join(triple) for triple in product(fragments, repeat=3)]
    messages = [
        (i // 50, i % 50, 0, text if i % 3 else "assistant", text)
        for i, text in enumerate(texts)
    ]
    parts = collect_parsed_parts(chats.render(make_df(MESSAGES_SCHEMA, messages)))
    assert [tuple(turn.values()) for part in parts for turn in part["turns"]] == [
        row[3:] for row in messages
    ]
    assert "".join(part["learnt"] for part in parts) == "".join(texts[::3])


def test_long_conversation_is_split_into_bounded_parts():
    messages = [(1, turn, 0, "assistant", f"{turn},") for turn in range(1000)]
    parts = collect_parsed_parts(
        chats.render(make_df(MESSAGES_SCHEMA, messages), turns_per_part=300)
    )
    assert [len(part["turns"]) for part in parts] == [300, 300, 300, 100]
    assert "".join(part["learnt"] for part in parts) == "".join(
        text for *_, text in messages
    )


def test_render_handles_edge_case_messages_and_empty_input():
    long_text = "<" * 300_000 + "\\" * 300_000
    messages = [
        (None,) * 5,
        *[(None, 0, None, "assistant", long_text)] * 2,
        (None, 0, 1, "user", ""),
    ]
    parts = collect_parsed_parts(
        chats.render(
            make_df(MESSAGES_SCHEMA, messages).withColumns(
                {"part": F.lit(9), "end": F.lit(9)}
            )
        )
    )
    assert [[turn["role"] for turn in part["turns"]] for part in parts] == [
        ["user", "assistant", "assistant"],
        [""],
    ]
    assert [part["learnt"] for part in parts] == [long_text * 2, ""]
    assert (
        collect_sorted_tuples(
            chats.render(chats.fold_events(make_df(EVENTS_SCHEMA, [])))
        )
        == []
    )
