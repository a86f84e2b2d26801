"""Reconstruct chat transcripts for training from event logs, using only Spark SQL functions.

A log has one row per event, with these columns:

- `conv_id`, `turn` and `message_id` form the message key; messages are ordered by the last two, nulls last.
- `seq` is the sequence number that orders a message's events.
- `kind` is the event type: `message`, `edit` and `regenerate` replace the message's text with `text`, `delta` appends
  `text` to it, and `delete` removes the message.
- `role` is the speaker, which can be set on any of the message's events.

A message is rendered as `<turn>role<text>text</turn>` followed by a newline. Marker-like sequences in roles and texts
are escaped with an extra backslash after the `<`; all other text is unchanged.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agrilake.functions.structs import aliased_columns, build_struct
from agrilake.operators.joins import lookup, anti_join
from agrilake.operators.reuse import materialize

TURN_START = "<turn>"
TEXT_START = "<text>"
TURN_END = "</turn>\n"
TURNS_PER_PART = 256
HOT_MESSAGE_THRESHOLD = 16_384
_MARKER_LOOKAHEAD = r"(?=\\*+(?:turn|text|/turn)>)"
_MESSAGE_KEY = ["conv_id", "turn", "message_id"]
_RESET_EVENT_TYPES = ["message", "edit", "regenerate", "delete"]


def escape(text: Column) -> Column:
    """Escape any transcript markers in the text."""
    return F.regexp_replace(text, "<" + _MARKER_LOOKAHEAD, r"<\\")


def unescape(text: Column) -> Column:
    """Reverse the escaping applied by `escape`."""
    return F.regexp_replace(text, r"<\\" + _MARKER_LOOKAHEAD, "<")


def compact_event_log(
    events_df: DataFrame, crowded_events: int = HOT_MESSAGE_THRESHOLD
) -> DataFrame:
    """Drop superseded and duplicate events from hot messages without changing the final messages.

    A message is hot if it has more than `crowded_events` events. Counting uses map-side aggregation and reads no text.
    """
    events_df = events_df.filter(
        F.col("kind").isin(*_RESET_EVENT_TYPES, "delta")
    ).select(
        *_MESSAGE_KEY,
        "kind",
        "role",
        *aliased_columns(
            seq=F.coalesce(F.col("seq").cast("bigint"), F.lit(-(2**63))),
            text=F.coalesce("text", F.lit("")),
        ),
    )
    last_reset_seq = F.max(F.when(F.col("kind") != "delta", F.col("seq")))
    message_stats_df = events_df.groupBy(*_MESSAGE_KEY).agg(
        _last_role(),
        *aliased_columns(
            events=F.count("*"), live_from=F.coalesce(last_reset_seq, F.min("seq"))
        ),
    )
    hot_keys_df = materialize(
        message_stats_df.filter(F.col("events") > crowded_events), "crowded-messages"
    )
    active_df = lookup(events_df.drop("role"), hot_keys_df, _MESSAGE_KEY).filter(
        "seq >= live_from"
    )
    return anti_join(events_df, hot_keys_df, _MESSAGE_KEY).unionByName(
        active_df.select(events_df.columns).distinct()
    )


def fold_events(
    events_df: DataFrame,
    *,
    turns_per_part: int = TURNS_PER_PART,
    crowded_events: int = HOT_MESSAGE_THRESHOLD,
) -> DataFrame:
    """Return the final state of each message: `conv_id`, `turn`, `message_id`, `role` and `text`.

    A message consists of its latest reset (non-delta) event plus the deltas at or after that `seq`. It is dropped if
    that event is a delete. Texts are shuffled once, by conversation and part, and `render` reuses this partitioning
    given the same `turns_per_part`. `compact_event_log` runs first to limit skew, so a hot message sends no more than
    its final text to a task.

    Duplicate events count once, and events with a null or unknown kind are ignored. A null `seq` sorts first, and ties
    are broken by kind and text. Null texts and roles become empty strings; null is a valid key value.
    """
    part = _part_index(turns_per_part)
    is_delta = F.col("kind") == "delta"
    reset = F.col("reset")
    by_message = (
        compact_event_log(events_df, crowded_events)
        .repartition("conv_id", part)
        .groupBy(part, *_MESSAGE_KEY)
    )
    history_df = by_message.agg(
        F.max(F.when(~is_delta, F.struct("seq", "kind", "text"))).alias("reset"),
        F.sort_array(F.collect_set(F.when(is_delta, F.struct("seq", "text")))).alias(
            "deltas"
        ),
        _last_role(),
    )
    active_deltas = F.filter(
        "deltas", lambda delta: reset.isNull() | (delta["seq"] >= reset["seq"])
    )
    columns = aliased_columns(
        role=F.concat_ws("", "role"),
        text=F.concat_ws("", reset["text"], active_deltas["text"]),
    )
    return history_df.filter(~reset["kind"].eqNullSafe("delete")).select(
        *_MESSAGE_KEY, *columns
    )


def render(
    messages_df: DataFrame,
    *,
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render messages as transcripts with columns `conv_id`, `part`, `formatted` and `loss_spans`.

    Loss spans cover the escaped texts of the `loss_roles`, each with a zero-based `start` and a `length` in code
    points. Conversations are split into parts of `turns_per_part` turns to bound task and row size. Messages with a
    null turn go in the null part, which comes last. Null roles and texts become empty strings, and messages with
    duplicate keys are all kept, ordered by role and text.
    """
    header = F.concat(
        F.lit(TURN_START), escape(F.concat_ws("", "role")), F.lit(TEXT_START)
    )
    body = escape(F.concat_ws("", "text"))
    turns_df = messages_df.select(
        *_MESSAGE_KEY,
        *aliased_columns(
            part=_part_index(turns_per_part),
            rendered=F.concat(header, body, F.lit(TURN_END)),
            body_length=F.length(body),
            is_learnt=F.col("role").isin(*loss_roles),
        ),
    )
    order_by = [
        F.col("turn").asc_nulls_last(),
        F.col("message_id").asc_nulls_last(),
        "rendered",
    ]
    running_window = (
        Window.partitionBy("conv_id", "part")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets_df = turns_df.withColumn(
        "end", F.sum(F.length("rendered")).over(running_window)
    )
    span = build_struct(
        start=F.col("end") - len(TURN_END) - F.col("body_length"),
        length=F.col("body_length"),
    )
    return with_offsets_df.groupBy("conv_id", "part").agg(
        concat_ordered(F.col("rendered"), F.col("end")).alias("formatted"),
        F.sort_array(F.collect_list(F.when(F.col("is_learnt"), span))).alias(
            "loss_spans"
        ),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted transcript into an array of (`role`, `text`) structs, one per turn."""

    def parse_turn(turn: Column) -> Column:
        role = F.substring_index(F.substring_index(turn, TEXT_START, 1), TURN_START, -1)
        return build_struct(
            role=unescape(role), text=unescape(F.substring_index(turn, TEXT_START, -1))
        )

    return F.transform(F.array_remove(F.split(formatted, TURN_END), ""), parse_turn)


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Unescape the text covered by each loss span and concatenate it without a separator."""
    texts = F.transform(
        loss_spans,
        lambda span: unescape(
            F.substring(formatted, span["start"] + 1, span["length"])
        ),
    )
    return F.array_join(texts, "")


def concat_ordered(text: Column, sort_key: Column) -> Column:
    """Return an aggregate that concatenates a group's texts in `sort_key` order."""
    return F.array_join(
        F.sort_array(F.collect_list(build_struct(order=sort_key, text=text)))["text"],
        "",
    )


def _part_index(turns_per_part: int) -> Column:
    return F.expr(f"turn div {turns_per_part:d}")


def _last_role() -> Column:
    return F.max(F.when(F.col("role").isNotNull(), F.struct("seq", "role")))[
        "role"
    ].alias("role")
