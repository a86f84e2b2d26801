"""Helpers for building small synthetic test corpora."""

import os
import random
from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.tables import make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
LABELS_SCHEMA = "doc_id bigint, label int"
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "\x00",
    "a",
    "É🌱\u00a0\u2028\x1c\x85 字",
    "x" * 30_000,
]

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiouä"]
_FUNCTION_WORDS = ["la", "to", "en", "di", "mu", "of"]
# Column names that the operators use internally.
_CONFLICTING_COLUMN_NAMES = """
    score label ids kept count shard slot key row place chunk position fingerprint recipe words cuts band star
    component digest lone firsts trigger item_id overlap winner rows n_tokens predicted family
""".split()


def prose(seed: int, words: int = 80) -> str:
    """Generate a distinct, deterministic text for each seed. About a third of the words are function words."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.33:
            return rng.choice(_FUNCTION_WORDS)
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3)))

    return " ".join(generate_word() for _ in range(words))


def make_documents_df(texts: Iterable[str | None]) -> DataFrame:
    """Build a multi-partition DataFrame of documents with IDs from 0 and extra columns to expose name collisions."""
    df = make_df(DOCUMENTS_SCHEMA, list(enumerate(texts))).repartition(3)
    return df.withColumns(dict.fromkeys(_CONFLICTING_COLUMN_NAMES, F.lit("clash")))


def vocabulary_file(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)
