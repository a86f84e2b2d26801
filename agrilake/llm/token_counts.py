"""Count greedy WordPiece tokens in linear time, without materializing the tokens.

The vocabulary is stored as a trie. On a mismatch, greedy matching would emit the longest matching prefixes and restart
after them. Each node's failure link gives the resulting state and its pop count gives the number of tokens emitted, so
no character is read twice (Song et al., "Fast WordPiece tokenization", 2021).
"""

from collections import deque
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from agrilake.llm.blocks import Columns, broadcast, map_blocks, offsets
from agrilake.llm.documents import select_texts
from agrilake.llm.words import Words

_WORD_START, _INSIDE_WORD, _NOWHERE = 0, 1, -1
# Unicode punctuation and all ASCII symbols, each treated as a separate word.
_PUNCTUATION_PATTERN = r"([\pP!-/:-@\[-`{-~])"
_UNICODE_SPACE_PATTERN = r"[\pZ\x85]+"


class PieceAutomaton:
    """A trie with separate roots for word-initial pieces and continuation pieces."""

    def __init__(
        self, initial_pieces: Iterable[str], continuation_pieces: Iterable[str]
    ):
        self.children: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {
            self._insert(_WORD_START, piece) for piece in initial_pieces if piece
        }
        terminal_nodes |= {
            self._insert(_INSIDE_WORD, piece) for piece in continuation_pieces if piece
        }
        self.failures = [_NOWHERE] * len(self.children)
        self.pops = [0] * len(self.children)
        queue = deque([_WORD_START, _INSIDE_WORD])
        while queue:
            parent = queue.popleft()
            for char, node in self.children[parent].items():
                self.failures[node], self.pops[node] = (
                    (_INSIDE_WORD, 1)
                    if node in terminal_nodes
                    else self._fail(parent, char)
                )
                queue.append(node)

    @classmethod
    def from_word_pieces(cls, pieces: Iterable[str]) -> "PieceAutomaton":
        """Build the automaton from a WordPiece vocabulary, where `##` marks continuation pieces."""
        pieces = list(pieces)
        continuation_pieces = [piece[2:] for piece in pieces if piece.startswith("##")]
        return cls(
            [piece for piece in pieces if not piece.startswith("##")],
            continuation_pieces,
        )

    def count(self, word: str) -> int:
        """Return the number of pieces in a word, or 0 if greedy matching fails."""
        children = self.children
        node = _WORD_START
        num_pieces = 0
        for char in word:
            if char in children[node]:
                node = children[node][char]
                continue
            node, num_popped = self._fail(node, char)
            if node == _NOWHERE:
                return 0
            num_pieces += num_popped
        while node not in (_INSIDE_WORD, _NOWHERE):
            num_pieces += self.pops[node]
            node = self.failures[node]
        return num_pieces if node == _INSIDE_WORD else 0

    def _insert(self, node: int, piece: str) -> int:
        for char in piece:
            node = self.children[node].setdefault(char, len(self.children))
            if node == len(self.children):
                self.children.append({})
        return node

    def _fail(self, node: int, char: str) -> tuple[int, int]:
        """Follow failure links until `char` matches, then return the next node and the number of pieces popped."""
        num_popped = 0
        while self.failures[node] != _NOWHERE:
            num_popped += self.pops[node]
            node = self.failures[node]
            if char in self.children[node]:
                return self.children[node][char], num_popped
        return _NOWHERE, 0


def read_word_pieces(path: str | Path) -> list[str]:
    """Load a local SentencePiece model as a WordPiece vocabulary.

    Pieces prefixed with ▁ are word-initial and the rest are continuations. Single characters can be both.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=str(path))
    special_token_checks = (model.is_byte, model.is_control, model.is_unknown)
    pieces = [
        model.id_to_piece(index)
        for index in range(len(model))
        if not any(check(index) for check in special_token_checks)
    ]
    initial_pieces = {
        piece.removeprefix("▁")
        for piece in pieces
        if piece.startswith("▁") or len(piece) == 1
    }
    continuation_pieces = {
        f"##{piece}" for piece in pieces if not piece.startswith("▁")
    }
    return sorted(
        {piece for piece in initial_pieces if piece and not piece.startswith("##")}
        | continuation_pieces
    )


def count_tokens(documents: DataFrame, automaton: PieceAutomaton) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_tokens` and `n_unknown` for the full text of every row, without a shuffle.

    Words are split on whitespace, and each punctuation mark is a word. A word that cannot be tokenized counts as one
    unknown token; word length is unlimited. Null or empty text counts as 0. Duplicates and null ids are preserved.
    """
    broadcast_automaton = broadcast(documents.sparkSession, automaton)

    def count_block_tokens(block: pa.RecordBatch) -> Columns:
        raw_words = Words.between_spaces(block["text"])
        padded = pc.replace_substring_regex(
            raw_words.spellings, _PUNCTUATION_PATTERN, r" \1 "
        )
        words = Words.of_lists(pc.split_pattern_regex(padded, _UNICODE_SPACE_PATTERN))
        distinct_words = words.spellings.to_numpy(zero_copy_only=False)
        piece_counts = np.fromiter(
            map(broadcast_automaton.value.count, distinct_words),
            np.int64,
            len(distinct_words),
        )
        counts_per_word = (
            np.ones_like(piece_counts),
            np.maximum(piece_counts, 1),
            piece_counts == 0,
        )
        return block["doc_id"], *[
            _sum_per_text(raw_words, _sum_per_text(words, values))
            for values in counts_per_word
        ]

    return map_blocks(
        select_texts(documents),
        count_block_tokens,
        "doc_id bigint, n_words bigint, n_tokens bigint, n_unknown bigint",
    )


def _sum_per_text(words: Words, values_by_code: np.ndarray) -> np.ndarray:
    """Look up each word's value by its dictionary code and sum the values per text."""
    return np.diff(offsets(values_by_code[words.codes])[words.bounds])
