"""Tokenize a batch of texts into dictionary-encoded arrays, so string operations run once per distinct token."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from agrilake.llm.blocks import (
    to_binary_array,
    run_start_mask,
    flatten_bytes,
    offsets,
    expand_run_lengths,
)

# The multipliers of the SplitMix64 finalizer.
_MIXERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
# Lowercase ASCII and map non-alphanumerics to spaces. Most text is ASCII, where a table is much faster than a regex.
_ASCII_FOLDING = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(_MIXERS[0])
    values = (values ^ (values >> 27)) * np.uint64(_MIXERS[1])
    return values ^ (values >> 31)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across machines."""
    byte_strings = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded tokens. The tokens of text i are `spellings[codes[bounds[i]:bounds[i + 1]]]`."""

    spellings: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_lists(cls, token_lists: pa.ListArray) -> "Words":
        """Dictionary-encode lists of tokens, dropping empty strings."""
        tokens = token_lists.flatten()
        is_nonempty = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.dictionary_encode()
        bounds = offsets(is_nonempty)[offsets(token_lists.value_lengths().to_numpy())]
        return cls(encoded.dictionary, encoded.indices.to_numpy()[is_nonempty], bounds)

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> "Words":
        """Tokenize texts on ASCII whitespace."""
        return cls.of_lists(pc.ascii_split_whitespace(texts))

    @classmethod
    def normalized(cls, texts: pa.Array) -> "Words":
        """Tokenize texts into lowercase runs of letters, combining marks and digits."""
        bounds, content = flatten_bytes(texts)
        folded = to_binary_array(
            bounds, np.frombuffer(content.tobytes().translate(_ASCII_FOLDING), np.uint8)
        )
        words = cls.between_spaces(
            pc.replace_substring_regex(folded.view(pa.string()), r"[^\pL\pM\pN ]", " ")
        )
        # Uppercasing maps ß to SS and both sigmas to one letter, so fold them to keep tokens case-insensitive.
        vocabulary = pc.replace_substring(
            pc.replace_substring(pc.utf8_lower(words.spellings), "ß", "ss"), "ς", "σ"
        )
        return cls(vocabulary, words.codes, words.bounds)

    @property
    def lengths(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.bounds)

    def places(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's text index and its position within that text."""
        return expand_run_lengths(self.lengths)

    def hashes(self) -> np.ndarray:
        """Return the hash of each token."""
        return hash_strings(self.spellings)[self.codes]

    def shingle_sets(self, size: int) -> list[np.ndarray]:
        """Return the sorted, distinct hashes of each text's shingles of `size` tokens.

        A text with fewer tokens yields one shingle containing all of them. A text with no tokens yields none.
        """
        lengths = self.lengths
        counts = np.where(lengths >= size, lengths - size + 1, np.minimum(lengths, 1))
        text_indices, _ = self.places()
        padded_hashes = np.zeros(
            len(text_indices) + size * (len(lengths) + 1), np.uint64
        )
        padded_hashes[np.arange(len(text_indices)) + size * text_indices] = (
            self.hashes()
        )
        shingles = padded_hashes[:-size]
        for shift in range(1, size):
            shingles = mix64(shingles) + padded_hashes[shift : shift - size]
        shingles = mix64(shingles)
        starts = self.bounds[:-1] + size * np.arange(len(lengths))
        return [
            distinct(shingles[start : start + count])
            for start, count in zip(starts, counts, strict=True)
        ]


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. For hashes, sorting is several times faster than `np.unique`."""
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]
