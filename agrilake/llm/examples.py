"""Build a size-limited sample of labelled texts for training a classifier."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrilake.llm.blocks import Columns, map_blocks
from agrilake.llm.documents import select_texts
from agrilake.llm.words import Words

_FAMILY_SHINGLE_WORDS = 5


def labelled_sample(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return up to `max_examples` rows of `doc_id`, `text` and `label`, sampled deterministically by id hash.

    `labels` has a `doc_id` and a `label` of 0 or 1. Null labels, null ids and ids with no matching document are
    ignored. For duplicate ids, the labels are averaged and the text that sorts last is used. Texts with the same label
    and minimum shingle hash (exact duplicates and most near duplicates) are reduced to one example, so that heavily
    duplicated documents are not overrepresented.
    """
    valid_labels = labels.select("doc_id", F.col("label").cast("double")).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(F.avg("label").alias("label"))
    doc_labels = doc_labels.join(
        documents.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sample_key = F.xxhash64("doc_id") / 2.0**64 + 0.5
    # Pre-filter so that only about twice the sample size reaches the task that selects the lowest keys.
    candidates = doc_labels.filter(
        sample_key <= (2 * max_examples + 100) / max(doc_labels.count(), 1)
    )
    sampled = candidates.orderBy(sample_key, "doc_id").limit(max_examples)
    examples = select_texts(documents).join(F.broadcast(sampled), "doc_id")
    examples = examples.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    hashed_examples = map_blocks(
        examples,
        _with_family,
        "doc_id bigint, label double, text string, family bigint",
    )
    representative_aggs = F.min("doc_id").alias("doc_id"), F.min_by(
        "text", "doc_id"
    ).alias("text")
    return (
        hashed_examples.groupBy("family", "label")
        .agg(*representative_aggs)
        .drop("family")
    )


def _with_family(block: pa.RecordBatch) -> Columns:
    shingle_sets = Words.between_spaces(block["text"]).shingle_sets(
        _FAMILY_SHINGLE_WORDS
    )
    min_hashes = np.array(
        [shingles[0] if len(shingles) else 0 for shingles in shingle_sets], np.uint64
    )
    return *block.columns, min_hashes.view(np.int64)
