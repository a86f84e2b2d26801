"""Prefix-free parsing and the suffix ordering derived from it (Boucher et al., 2019).

A trigger is a fixed-length string selected by a rolling hash based only on its content. A phrase runs from just after
the start of one trigger to the end of the next. Because a trigger occurs only at the end of a phrase, no phrase suffix
containing the trigger is a prefix of another. Text suffixes can therefore be sorted by their phrase suffix in the
dictionary, with ties broken by the following suffix of the parse.

A *window* is a substring of `window` bytes, assigned to the phrase of its first trigger. The *context* of a phrase
occurrence is the range of text covered by its windows.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from agrilake.llm.blocks import (
    to_binary_array,
    run_start_mask,
    offsets,
    expand_run_lengths,
)
from agrilake.llm.words import mix64

_GRAM_BYTES = 8
# 2**64 divided by the golden ratio, the standard Fibonacci hashing multiplier.
_GOLDEN_RATIO_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Parse:
    """Text index, ordinal within the text, start offset, trigger offset and window count of each phrase occurrence."""

    text: np.ndarray
    ordinal: np.ndarray
    start: np.ndarray
    trigger: np.ndarray
    windows: np.ndarray


@dataclass(frozen=True)
class Parser:
    """Prefix-free parser that guarantees every window contains a complete trigger.

    A string is a trigger if its first or last 8-gram has the minimum hash of all its 8-grams. Unlike hash-modulo
    selection, this rule finds a trigger in any `span` consecutive positions, which bounds the phrase length.
    """

    window: int

    def __post_init__(self):
        if self.window < 2 * _GRAM_BYTES:
            raise ValueError(f"a window has at least {2 * _GRAM_BYTES} bytes")

    @property
    def span(self) -> int:
        """Maximum number of windows per phrase, capped so that they fit in a 64-bit mask."""
        return min(63, (self.window - _GRAM_BYTES) // 2)

    @property
    def trigger_bytes(self) -> int:
        return self.span + _GRAM_BYTES

    def parse(self, bounds: np.ndarray, content: np.ndarray) -> Parse:
        """Parse each text `content[bounds[i]:bounds[i + 1]]` into phrases, dropping phrases with no windows."""
        triggers = self._triggers(content)
        text_idx = np.repeat(
            np.arange(len(bounds) - 1), np.diff(np.searchsorted(triggers, bounds))
        )
        starts = np.maximum(np.concatenate([[0], triggers + 1])[:-1], bounds[text_idx])
        window_counts = (
            np.minimum(triggers, bounds[text_idx + 1] - self.window) + 1 - starts
        )
        has_windows = window_counts > 0
        text_idx, ordinals = expand_run_lengths(np.bincount(text_idx[has_windows]))
        return Parse(
            text_idx,
            ordinals,
            starts[has_windows],
            triggers[has_windows],
            window_counts[has_windows],
        )

    def trigger_hashes(self, content: np.ndarray, triggers: np.ndarray) -> np.ndarray:
        """Hash the trigger at each of the given offsets."""
        ngrams = _byte_ngrams(content)
        hashes = np.zeros(len(triggers), np.uint64)
        for offset in [*range(0, self.span, _GRAM_BYTES), self.span]:
            hashes = mix64(hashes ^ ngrams[triggers + offset])
        return hashes.view(np.int64)

    def contexts(
        self, content: np.ndarray, starts: np.ndarray, window_counts: np.ndarray
    ) -> pa.BinaryArray:
        """Extract the context of each phrase, given its start offset and window count."""
        sizes = window_counts + self.window - 1
        width = self.span + self.window
        return to_binary_array(
            offsets(sizes),
            _padded_substrings(content, starts, sizes, width)[
                np.arange(width) < sizes[:, None]
            ],
        )

    def first_windows(
        self, bounds: np.ndarray, content: np.ndarray, trigger_offsets: np.ndarray
    ) -> np.ndarray:
        """Return a bitmask per context marking the windows that appear in no earlier context.

        Context i is `content[bounds[i]:bounds[i + 1]]` and has `trigger_offsets[i]` bytes before its trigger.
        """
        sizes = np.diff(bounds)
        phrase_sizes = trigger_offsets + self.trigger_bytes
        phrase_width = self.span + self.trigger_bytes
        tail_width = self.window - self.trigger_bytes + 1
        phrases = _padded_substrings(content, bounds[:-1], phrase_sizes, phrase_width)
        tails = _padded_substrings(
            content, bounds[:-1] + phrase_sizes, sizes - phrase_sizes, tail_width
        )

        # Build inverse suffix arrays for the distinct phrases and for the parse, expanded to the depth of one window.
        unique_rows, phrase_ids = _lexicographic_ranks(phrases)
        entry_idx, suffix_starts = expand_run_lengths(trigger_offsets[unique_rows] + 1)
        source_idx = unique_rows[entry_idx]
        _, dictionary_rank = _lexicographic_ranks(
            _padded_substrings(
                content,
                bounds[source_idx] + suffix_starts,
                phrase_sizes[source_idx] - suffix_starts,
                phrase_width,
            )
        )
        _, parse_rank = _lexicographic_ranks(tails)

        context_idx, offset = expand_run_lengths(sizes - self.window + 1)
        suffix_rank = dictionary_rank[
            offsets(trigger_offsets[unique_rows] + 1)[phrase_ids[context_idx]] + offset
        ]
        order = np.argsort(suffix_rank * len(sizes) + parse_rank[context_idx])
        context_idx = context_idx[order]
        offset = offset[order]

        # Duplicate windows are now adjacent: they share a phrase suffix, and their tails match up to the window's end.
        is_new = run_start_mask(suffix_rank[order])
        tied = np.flatnonzero(~is_new)
        mismatches = tails[context_idx[tied]] != tails[context_idx[tied - 1]]
        mismatches[:, -1] = True
        is_new[tied] = (
            phrase_sizes[context_idx[tied]] - offset[tied] + mismatches.argmax(axis=1)
            < self.window
        )

        first_occurrences = np.minimum.reduceat(
            context_idx << 6 | offset, np.flatnonzero(is_new)
        )
        masks = np.zeros(len(sizes), np.int64)
        np.add.at(masks, first_occurrences >> 6, 1 << (first_occurrences & 63))
        return masks

    def _triggers(self, content: np.ndarray) -> np.ndarray:
        if len(content) < self.window:
            return np.empty(0, np.int64)
        hashes = (_byte_ngrams(content) * _GOLDEN_RATIO_MULTIPLIER >> 32).astype(
            np.uint32
        )
        rolling_min, width = hashes, 1
        while width <= self.span:
            step = min(width, self.span + 1 - width)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width = width + step
        return np.flatnonzero(
            rolling_min == np.minimum(hashes[: -self.span], hashes[self.span :])
        )


def _byte_ngrams(content: np.ndarray) -> np.ndarray:
    """View the eight bytes at each offset as one integer: a base-256 rolling hash that needs no arithmetic."""
    return np.ndarray(
        max(0, len(content) - _GRAM_BYTES + 1), "<u8", content, strides=(1,)
    )


def _padded_substrings(
    content: np.ndarray, starts: np.ndarray, sizes: np.ndarray, width: int
) -> np.ndarray:
    """Extract substrings as the rows of a zero-padded matrix."""
    rows = sliding_window_view(np.pad(content, (0, width)), width)[starts]
    return rows * np.tri(width + 1, width, -1, np.uint8)[sizes]


def _lexicographic_ranks(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct byte row, in lexicographic order, and the dense rank of every row."""
    _, first_indices, ranks = np.unique(
        strings.view(f"S{strings.shape[1]}").ravel(),
        return_index=True,
        return_inverse=True,
    )
    return first_indices, ranks
