"""Byte-level BPE encoding and decoding with a SentencePiece model built directly from a rank file.

SentencePiece always merges the leftmost pair with the highest score. Mapping each byte to one character, using the
negative rank as the score and disabling normalisation makes this equivalent to byte-level BPE.
"""

import base64
import codecs
import struct
import sys
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrilake.llm.blocks import (
    Columns,
    to_binary_array,
    to_list_array,
    broadcast,
    flatten_bytes,
    map_batches,
    map_blocks,
    offsets,
)
from agrilake.llm.documents import select_texts
from agrilake.llm.words import Words

# Pre-tokenizer pattern of the public 50k vocabularies: contractions, letters, digits, other symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Map bytes to the letters starting at U+0100, none of which SentencePiece treats specially.
_BYTE_ALPHABET = "".join(chr(0x100 + byte) for byte in range(256))
_REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"
_DECODED_SCHEMA = "doc_id bigint, ids array<int>, decoded binary"


class BytePairTokenizer:
    """Byte-level BPE tokenizer. `tokens[rank]` holds a token's bytes, and the rank is also its token ID."""

    def __init__(self, tokens: Sequence[bytes], pattern: str = SPLIT_PATTERN):
        self.ranks = {_token_to_piece(token): rank for rank, token in enumerate(tokens)}
        if len(self.ranks) < len(tokens) or not self.ranks.keys() >= set(
            _BYTE_ALPHABET
        ):
            raise ValueError(
                "a vocabulary must have a token for every byte, and no token twice"
            )
        self.tokens = pa.array(tokens, pa.binary())
        self.pattern = regex.compile(pattern)
        self.too_new = _newer_unicode_char_class()
        self.merger = sentencepiece.SentencePieceProcessor(
            model_proto=serialize_model(tokens)
        )

    @classmethod
    def from_rank_file(
        cls, path: str | Path, pattern: str = SPLIT_PATTERN
    ) -> "BytePairTokenizer":
        """Load a local file with one Base64 token and its rank per line. Ranks must be contiguous from 0."""
        by_rank = {
            int(rank): token
            for token, rank in map(bytes.split, Path(path).read_bytes().splitlines())
        }
        return cls(
            [base64.b64decode(by_rank[rank]) for rank in range(len(by_rank))], pattern
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text to token IDs. Merges run once per distinct pre-token that is not in the vocabulary."""
        masked = pc.replace_substring_regex(texts, self.too_new, _REPLACEMENT_CHAR)
        words = Words.of_lists(
            pa.array(
                map(self._split, texts.to_pylist(), masked.to_pylist()),
                pa.list_(pa.string()),
            )
        )
        pieces = list(
            map(
                _token_to_piece,
                words.spellings.cast(pa.binary()).to_numpy(zero_copy_only=False),
            )
        )
        merged_ids = iter(
            self.merger.encode(
                [piece for piece in pieces if piece not in self.ranks], num_threads=1
            )
        )
        ids = [
            [self.ranks[piece]] if piece in self.ranks else next(merged_ids)
            for piece in pieces
        ]
        ids_per_word = pa.array(ids, pa.list_(pa.int32())).take(words.codes)
        return to_list_array(
            ids_per_word.offsets.to_numpy()[words.bounds], ids_per_word.values
        )

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token IDs to bytes."""
        token_offsets, token_bytes = flatten_bytes(self.tokens.take(ids.flatten()))
        return to_binary_array(
            token_offsets[offsets(ids.value_lengths().to_numpy())], token_bytes
        )

    def _split(self, text: str, masked: str) -> list[str]:
        if text == masked:
            return self.pattern.findall(text)
        return [
            text[match.start() : match.end()] for match in self.pattern.finditer(masked)
        ]


def encode(documents_df: DataFrame, tokenizer: BytePairTokenizer) -> DataFrame:
    """Return `doc_id` and the token `ids` of each row's full text. Adds no special tokens and requires no shuffle.

    A null or empty text produces no tokens. Duplicate rows and rows with a null `doc_id` are preserved.
    """
    tokenizer_bc = broadcast(documents_df.sparkSession, tokenizer)

    def encode_block(block: pa.RecordBatch) -> Columns:
        return block["doc_id"], tokenizer_bc.value.encode(block["text"])

    return map_blocks(
        select_texts(documents_df), encode_block, "doc_id bigint, ids array<int>"
    )


def decode(encoded_df: DataFrame, tokenizer: BytePairTokenizer) -> DataFrame:
    """Return `doc_id`, `ids` and the `decoded` bytes of each row. Partial sequences may decode to invalid UTF-8.

    A null array is treated as empty and a null token ID produces no bytes. An out-of-vocabulary ID fails the job.
    """
    tokenizer_bc = broadcast(encoded_df.sparkSession, tokenizer)
    ids_df = encoded_df.select("doc_id", F.coalesce("ids", F.array()).alias("ids"))
    return map_batches(
        ids_df,
        lambda batches: (
            (*batch.columns, tokenizer_bc.value.decode(batch["ids"]))
            for batch in batches
        ),
        _DECODED_SCHEMA,
    )


def round_trip(documents_df: DataFrame, tokenizer: BytePairTokenizer) -> DataFrame:
    """Encode and decode in a single step, using one Python worker per task instead of two."""
    tokenizer_bc = broadcast(documents_df.sparkSession, tokenizer)

    def round_trip_block(block: pa.RecordBatch) -> Columns:
        ids = tokenizer_bc.value.encode(block["text"])
        return block["doc_id"], ids, tokenizer_bc.value.decode(ids)

    return map_blocks(select_texts(documents_df), round_trip_block, _DECODED_SCHEMA)


def serialize_model(tokens: Sequence[bytes]) -> bytes:
    """Serialize a SentencePiece `ModelProto` with ranks as piece IDs. The required unknown piece comes last."""
    # Field numbers and enum values from sentencepiece_model.proto.
    pieces, trainer_spec, normalizer_spec = 1, 2, 3
    piece, score, piece_type, unknown = 1, 2, 3, 2
    model_type, bpe = 3, 2
    name = 1
    add_dummy_prefix = 3
    remove_extra_whitespaces = 4
    escape_whitespaces = 5

    encoded_pieces = [_token_to_piece(token).encode() for token in tokens]
    entries = [
        _encode_proto_field(piece, piece_bytes)
        + _encode_proto_field(score, -float(rank))
        for rank, piece_bytes in enumerate(encoded_pieces)
    ]
    entries.append(
        _encode_proto_field(piece, b"<unk>") + _encode_proto_field(piece_type, unknown)
    )
    flags = (add_dummy_prefix, remove_extra_whitespaces, escape_whitespaces)
    normalizer = _encode_proto_field(name, b"identity") + b"".join(
        _encode_proto_field(flag, 0) for flag in flags
    )
    specs = _encode_proto_field(
        trainer_spec, _encode_proto_field(model_type, bpe)
    ) + _encode_proto_field(normalizer_spec, normalizer)
    return b"".join(_encode_proto_field(pieces, entry) for entry in entries) + specs


def _newer_unicode_char_class() -> str:
    """Build a character class of the letters and digits known to `regex` but not to Arrow or tiktoken.

    `regex` uses a newer Unicode version. To match tiktoken, these characters are pre-tokenized as symbols.
    """
    alnum_chars = regex.findall(
        r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    code_points = np.array(list(map(ord, alnum_chars)))[
        ~pc.utf8_is_alnum(pa.array(alnum_chars)).to_numpy(zero_copy_only=False)
    ]
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return f"[{_REPLACEMENT_CHAR}{''.join(f'{chr(run[0])}-{chr(run[-1])}' for run in runs if len(run))}]"


def _token_to_piece(token: bytes) -> str:
    return codecs.charmap_decode(token, "strict", _BYTE_ALPHABET)[0]


def _encode_proto_field(field_number: int, value: int | float | bytes) -> bytes:
    """Encode a single field in the protobuf wire format."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
