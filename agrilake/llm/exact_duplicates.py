"""Exact deduplication with content-defined chunking, using only Spark SQL functions.

Texts are split at content-defined boundaries, and identical chunks share an id. Each text is represented by its
manifest (the `recipe` column), the ordered list of its chunk ids. Texts are equal if and only if their manifests are.
Only chunks are shuffled, not full texts. Hash collisions cannot affect the result, because chunks with the same
fingerprint are compared byte by byte.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agrilake.functions.structs import aliased_columns, build_struct
from agrilake.llm.documents import deduplicate_by_id, select_texts
from agrilake.operators.joins import lookup
from agrilake.operators.reuse import intermediate_tables, materialize

MEAN_CHUNK_WORDS = 256


def normalized(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to one space, treating null as empty. The regex skips single spaces."""
    return F.regexp_replace(
        F.coalesce(text, F.lit("")), r"[\x09-\x0D ](?:[\x09-\x0D ]+|(?<! ))", " "
    )


def chunk_documents(
    documents: DataFrame, mean_words: int = MEAN_CHUNK_WORDS
) -> DataFrame:
    """Split documents into content-defined chunks, returning `doc_id`, `position`, `chunk` and `fingerprint`.

    A chunk ends where the hash of its last two words is divisible by `mean_words`, so an edit changes only the chunks
    it touches. Joining a document's chunks with spaces gives its normalised text. An empty text yields one empty chunk.
    """
    words, boundaries = F.col("words"), F.col("cuts")

    def is_boundary(position: Column) -> Column:
        is_content_boundary = (
            F.xxhash64(F.get(words, position - 2), F.get(words, position - 1))
            % mean_words
            == 0
        )
        return is_content_boundary | (position == 0) | (position == F.size(words))

    def extract_chunk(end: Column, index: Column) -> Column:
        return F.array_join(
            F.slice(words, boundaries[index] + 1, end - boundaries[index]), " "
        )

    df = documents.select(
        "doc_id", F.split(normalized(F.col("text")), " ").alias("words")
    )
    df = df.withColumn(
        "cuts", F.filter(F.sequence(F.lit(0), F.size(words)), is_boundary)
    )
    chunks = F.transform(F.slice(boundaries, 2, F.size(boundaries)), extract_chunk)
    df = df.select("doc_id", F.posexplode_outer(chunks).alias("position", "chunk"))
    return df.withColumn("fingerprint", F.xxhash64("chunk"))


def build_chunk_manifests(chunks: DataFrame) -> DataFrame:
    """Return each `doc_id` with its chunk manifest (`recipe`), given a materialised table of chunks.

    A chunk's id is the `doc_id` and `position` of its first occurrence, which can be used to look it up. A chunk with
    a unique fingerprint is its own first occurrence; all others are compared byte by byte.
    """
    occurrences = chunks.select(
        "fingerprint", "chunk", F.struct("doc_id", "position").alias("place")
    )
    counts = chunks.groupBy("fingerprint").agg(
        *aliased_columns(
            uses=F.count("*"), doc_id=F.min("doc_id"), position=F.min("position")
        )
    )
    location = F.struct("doc_id", "position")
    unique_chunks = counts.filter("uses = 1").select(
        *aliased_columns(place=location, chunk_id=location)
    )

    candidates = lookup(
        occurrences,
        counts.filter("uses > 1").select("fingerprint"),
        ["fingerprint"],
        "left_semi",
    )
    first_occurrences = candidates.groupBy("fingerprint", "chunk").agg(
        F.min("place").alias("chunk_id")
    )
    verified = lookup(candidates, first_occurrences, ["fingerprint", "chunk"]).select(
        "place", "chunk_id"
    )

    entries = F.sort_array(F.collect_list(build_struct("place.position", "chunk_id")))
    return (
        unique_chunks.unionByName(verified)
        .groupBy("place.doc_id")
        .agg(entries["chunk_id"].alias("recipe"))
    )


def group_exact_duplicates(
    documents: DataFrame, mean_words: int = MEAN_CHUNK_WORDS
) -> DataFrame:
    """Group exact duplicates, returning `doc_id`, `keep_id` (the group's minimum id), `group_size` and `kept`.

    Texts are compared after applying `normalized`, so null and empty texts form one group. Null and duplicate ids are
    handled by `deduplicate_by_id`. Counts are partially aggregated before the shuffle, so groups can be of any size.
    """
    with intermediate_tables(documents.sparkSession, "recipes") as persist:
        manifests = persist(
            build_chunk_manifests(
                persist(
                    chunk_documents(
                        deduplicate_by_id(select_texts(documents)), mean_words
                    )
                )
            )
        )
        groups = manifests.groupBy("recipe").agg(
            *aliased_columns(keep_id=F.min("doc_id"), group_size=F.count("*"))
        )
        members = lookup(manifests, groups, ["recipe"]).drop("recipe")
        return materialize(
            members.withColumn("kept", F.col("doc_id") == F.col("keep_id")), "copies"
        )
