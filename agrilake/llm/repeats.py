"""Exact substring deduplication using suffix order from a prefix-free parse. See `phrases` for terminology.

Identical windows share their first trigger, so the corpus suffix array splits into partitions that tasks can build
independently, and only to the depth of one window:

1. Count the triggers. A phrase with a unique trigger shares no suffix with another phrase and needs no sorting.
2. Deduplicate the remaining contexts, keeping first occurrences. Highly repetitive text shrinks to its distinct content.
3. Per trigger bucket, combine the dictionary and parse suffix arrays to find each window's first occurrence.
4. Join the first-occurrence masks back to the documents and remove the bytes covered by all other windows.

Hashes only select candidates for comparison; window equality is always checked on the bytes.
"""

from collections.abc import Callable, Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrilake.functions.structs import aliased_columns
from agrilake.llm.blocks import (
    Columns,
    to_binary_array,
    to_list_array,
    run_start_mask,
    flatten_bytes,
    map_batches,
    map_blocks,
    offsets,
    text_blocks,
    expand_run_lengths,
)
from agrilake.llm.documents import deduplicate_by_id, select_texts
from agrilake.llm.phrases import Parse, Parser
from agrilake.operators.joins import lookup
from agrilake.operators.reuse import intermediate_tables, materialize

HOT_CONTEXT_THRESHOLD = 1024
_CONTEXTS_PER_BUCKET = 2048
_CONTEXTS_PER_BATCH = 16_384


def remove_repeats(
    documents: DataFrame,
    window: int = 100,
    hot_context_threshold: int = HOT_CONTEXT_THRESHOLD,
) -> DataFrame:
    """Remove every byte covered by a `window`-byte substring that also starts earlier in the corpus.

    Earlier means in a document with a smaller id, or at a smaller offset in the same document. Texts are read as UTF-8,
    substrings never span documents, and all matching is against the original input. Returns `doc_id`, `n_bytes`, the
    maximal `removed` spans (0-based `start`, `length`) and the `kept` bytes, which may be cut mid-character.

    Null text is treated as empty, and text shorter than the window is unchanged. Null and duplicate ids are handled by
    `deduplicate_by_id`. To avoid skew, a trigger with more than `hot_context_threshold` distinct contexts is not sent
    to a single task; Spark groups by its individual windows instead, with the same result.
    """
    parser = Parser(window)
    documents = deduplicate_by_id(select_texts(documents))
    with intermediate_tables(documents.sparkSession, "repeats") as materialize_temp:
        unique_bitmaps = materialize_temp(_unique_phrase_bitmaps(documents, parser))
        contexts = materialize_temp(
            _earliest_occurrences(
                materialize_temp(
                    _shared_contexts(
                        documents.join(unique_bitmaps, "doc_id", "left"), parser
                    )
                )
            )
        )
        first_masks = _first_window_masks(
            contexts, parser, hot_context_threshold, materialize_temp
        )
        document_masks = materialize(
            unique_bitmaps.join(first_masks, "doc_id", "full"), "first-windows"
        )
    return map_blocks(
        documents.join(document_masks, "doc_id", "left"),
        partial(_remove_block_repeats, parser),
        "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, length: bigint>>, kept binary",
    )


def _unique_phrase_bitmaps(documents: DataFrame, parser: Parser) -> DataFrame:
    """Build a per-document bitmap, as indexed 64-bit words, of the phrases whose trigger is unique in the corpus."""

    def extract_triggers(block: pa.RecordBatch) -> Columns:
        bounds, content = flatten_bytes(block["text"])
        parse = parser.parse(bounds, content)
        return (
            parser.trigger_hashes(content, parse.trigger),
            block["doc_id"].take(parse.text),
            parse.ordinal,
        )

    triggers = map_blocks(
        documents, extract_triggers, "trigger bigint, doc_id bigint, ordinal int"
    )
    trigger_counts = triggers.groupBy("trigger").agg(
        *aliased_columns(
            uses=F.count("*"), doc_id=F.min("doc_id"), ordinal=F.min("ordinal")
        )
    )
    by_bitmap_word = trigger_counts.filter("uses = 1").groupBy(
        "doc_id", F.shiftright("ordinal", 6).alias("index")
    )
    return _collect_masks_by_document(
        by_bitmap_word.agg(F.expr("bit_or(shiftleft(1L, ordinal % 64))").alias("bits")),
        "lone",
    )


def _shared_contexts(documents: DataFrame, parser: Parser) -> DataFrame:
    """Extract the contexts of phrases with non-unique triggers, each with its first position in the batch."""

    def extract_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in text_blocks(batches):
            block = block.sort_by("doc_id")
            bounds, content = flatten_bytes(block["text"])
            parse = parser.parse(bounds, content)
            shared_idx = np.flatnonzero(~_is_unique_phrase(block["lone"], parse))
            for start in range(0, len(shared_idx), _CONTEXTS_PER_BATCH):
                phrase_idx = shared_idx[start : start + _CONTEXTS_PER_BATCH]
                encoded = parser.contexts(
                    content, parse.start[phrase_idx], parse.windows[phrase_idx]
                ).dictionary_encode()
                phrase_idx = phrase_idx[
                    np.unique(encoded.indices, return_index=True)[1]
                ]
                triggers = parse.trigger[phrase_idx]
                trigger_offsets = parse.trigger[phrase_idx] - parse.start[phrase_idx]
                position = (
                    block["doc_id"].take(parse.text[phrase_idx]),
                    parse.ordinal[phrase_idx],
                )
                yield parser.trigger_hashes(
                    content, triggers
                ), trigger_offsets, encoded.dictionary, *position

    return map_batches(
        documents,
        extract_contexts,
        "trigger bigint, lead int, context binary, doc_id bigint, ordinal int",
    )


def _earliest_occurrences(contexts: DataFrame) -> DataFrame:
    earliest = contexts.groupBy("trigger", "lead", "context").agg(
        F.min(F.struct("doc_id", "ordinal")).alias("place")
    )
    return earliest.select("trigger", "lead", "context", "place.*")


def _first_window_masks(
    contexts: DataFrame,
    parser: Parser,
    hot_context_threshold: int,
    materialize_temp: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Collect each document's per-phrase bitmasks of first-occurrence windows, omitting empty masks."""

    def compute_bucket_masks(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by([("doc_id", "ascending"), ("ordinal", "ascending")])
        _, trigger_idx, trigger_counts = np.unique(
            bucket["trigger"], return_inverse=True, return_counts=True
        )
        shares_trigger = trigger_counts[trigger_idx] > 1
        candidates = bucket.filter(shares_trigger)
        masks = np.full(len(bucket), -1)
        masks[shares_trigger] = parser.first_windows(
            *flatten_bytes(candidates["context"].combine_chunks()),
            candidates["lead"].to_numpy(),
        )
        return pa.table(
            {"doc_id": bucket["doc_id"], "index": bucket["ordinal"], "bits": masks}
        )

    hot_triggers = materialize_temp(
        contexts.groupBy("trigger")
        .count()
        .filter(F.col("count") > hot_context_threshold)
        .select("trigger")
    )
    num_buckets = max(1, ceil(contexts.count() / _CONTEXTS_PER_BUCKET))
    regular_contexts = lookup(
        contexts, hot_triggers, ["trigger"], "left_anti"
    ).withColumn("bucket", F.pmod("trigger", num_buckets))
    regular_masks = regular_contexts.groupBy("bucket").applyInArrow(
        compute_bucket_masks, "doc_id bigint, index int, bits bigint"
    )

    window_offsets = F.explode(
        F.sequence(F.lit(0), F.length("context") - parser.window)
    )
    hot_windows = lookup(contexts, hot_triggers, ["trigger"], "left_semi").withColumn(
        "offset", window_offsets
    )
    by_window = hot_windows.groupBy(
        F.substring("context", F.col("offset") + 1, parser.window)
    )
    hot_masks = by_window.agg(
        F.min(F.struct("doc_id", "ordinal", "offset")).alias("place")
    ).selectExpr(
        "place.doc_id", "place.ordinal AS index", "shiftleft(1L, place.offset) AS bits"
    )
    return _collect_masks_by_document(
        regular_masks.unionByName(hot_masks).filter("bits != 0"), "firsts"
    )


def _remove_block_repeats(parser: Parser, block: pa.RecordBatch) -> Columns:
    bounds, content = flatten_bytes(block["text"])
    parse = parser.parse(bounds, content)
    first_masks = np.where(
        _is_unique_phrase(block["lone"], parse),
        -1,
        _bits_at(block["firsts"], parse, parse.ordinal),
    )
    text_idx, starts, ends = _covered_runs(parse, first_masks, parser.window)
    spans = pa.StructArray.from_arrays(
        [starts - bounds[text_idx], ends - starts], ["start", "length"]
    )
    span_bounds = offsets(np.bincount(text_idx, minlength=len(block)))

    edges = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(content)]]
    )
    keep_mask = np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
    retained_bytes = to_binary_array(
        bounds - offsets(ends - starts)[span_bounds], content[keep_mask]
    )
    return (
        block["doc_id"],
        np.diff(bounds),
        to_list_array(span_bounds, spans),
        retained_bytes,
    )


def _covered_runs(
    parse: Parse, first_masks: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, start and end of each maximal byte range covered by windows not set in `first_masks`.

    A phrase with no first-occurrence windows is handled as one interval; others are checked window by window.
    """
    full_masks = (1 << parse.windows) - 1
    first_masks = first_masks & full_masks
    interval_counts = np.select(
        [first_masks == full_masks, first_masks == 0], [0, 1], parse.windows
    )
    phrase_idx, offset = expand_run_lengths(interval_counts)
    is_repeat = first_masks[phrase_idx] >> offset & 1 == 0
    phrase_idx, starts = (
        phrase_idx[is_repeat],
        (parse.start[phrase_idx] + offset)[is_repeat],
    )
    text_idx = parse.text[phrase_idx]
    ends = starts + (parse.windows - interval_counts)[phrase_idx] + window
    is_run_start = run_start_mask(text_idx) | (starts > np.roll(ends, 1))
    return text_idx[is_run_start], starts[is_run_start], ends[np.roll(is_run_start, -1)]


def _collect_masks_by_document(masks: DataFrame, output_col: str) -> DataFrame:
    """Collect each document's masks into one list, which is never larger than the document's text."""
    return masks.groupBy("doc_id").agg(
        F.collect_list(F.struct("index", "bits")).alias(output_col)
    )


def _bits_at(mask_lists: pa.ListArray, parse: Parse, index: np.ndarray) -> np.ndarray:
    """For each phrase, return the bitwise OR of its document's masks stored under the phrase's `index`."""
    text_idx, _ = expand_run_lengths(mask_lists.value_lengths().fill_null(0).to_numpy())
    mask_idx, bits = (field.to_numpy() for field in mask_lists.flatten().flatten())
    phrase_offsets = offsets(np.bincount(parse.text, minlength=len(mask_lists)))
    merged_masks = np.zeros(len(parse.text), np.int64)
    np.bitwise_or.at(merged_masks, phrase_offsets[text_idx] + mask_idx, bits)
    return merged_masks[phrase_offsets[parse.text] + index]


def _is_unique_phrase(bitmaps: pa.ListArray, parse: Parse) -> np.ndarray:
    return _bits_at(bitmaps, parse, parse.ordinal >> 6) >> (parse.ordinal & 63) & 1 == 1
