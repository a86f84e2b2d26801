"""What the operators take a document to be."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrilake.operators.reuse import materialize


def select_texts(documents: DataFrame) -> DataFrame:
    """Every row as `doc_id` and `text`, a null text being empty."""
    return documents.select(
        F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text")
    )


def deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """One row per `doc_id`, with all columns, for operators whose results refer to documents by id.

    A row without an id cannot be referred to and is left out. Of rows that share an id, the one with the greatest text
    counts, and of those the one with the greatest hash, so that a retried task picks the same. Only the ids are
    shuffled to find out whether there are any.
    """
    documents = documents.filter(F.col("doc_id").isNotNull())
    if (
        documents.groupBy("doc_id")
        .agg(F.count("*").alias("rows"))
        .filter("rows > 1")
        .isEmpty()
    ):
        return documents
    row = F.struct("*")
    winner = F.max_by(
        row, F.struct(F.coalesce("text", F.lit("")), F.xxhash64(row.cast("string")))
    )
    return documents.groupBy("doc_id").agg(winner.alias("winner")).select("winner.*")


def exclude_documents(documents: DataFrame, unwanted: DataFrame) -> DataFrame:
    """The documents whose `doc_id` is not in `unwanted`.

    The ids are written first: where their true size allows a broadcast, the texts are not shuffled.
    """
    ids = materialize(unwanted.select("doc_id"), "unwanted")
    return documents.join(ids, documents["doc_id"] == ids["doc_id"], "left_anti")
