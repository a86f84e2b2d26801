"""Approximate nearest neighbor search for every vector, without an all-pairs comparison.

Each vector is assigned to the few cells with the nearest centroids and compared only with their other members. There
is one cell per few dozen vectors, but each centroid combines halves of two leader vectors, so the leader count is only
the square root of the cell count. Only leaders are broadcast and scored: 50 MB for 2 * 10^11 vectors (50 TB). Total
cost is therefore O(n^1.5). The number of cells per vector is calibrated on the data using a sample of exact searches.

Column names match those in `neighbors`.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agrilake.functions.arrays import int_array_literal
from agrilake.functions.structs import aliased_columns
from agrilake.functions.vectors import nearest_cells, to_matrix
from agrilake.operators.joins import lookup
from agrilake.operators.neighbors import (
    TILE_ROWS,
    exact_neighbors,
    match_in_tiles,
    rank_matches,
)
from agrilake.operators.ranking import top_per_key
from agrilake.operators.reuse import materialize

VECTORS_PER_CELL = 25
# Enough exact searches to estimate recall within about one percentage point, regardless of dataset size.
CALIBRATION_QUERIES = 1000

# Identify duplicate vectors by a 128-bit hash, which is much cheaper to sort and shuffle than the vectors.
_FINGERPRINT = ("fingerprint_high", "fingerprint_low")


def approximate_neighbors(
    vectors: DataFrame,
    k: int,
    recall: float = 0.75,
    tile_rows: int = TILE_ROWS,
    sample_size: int = CALIBRATION_QUERIES,
) -> DataFrame:
    """Return each vector itself at rank 1, followed by `k - 1` approximate neighbors with exact distances.

    `recall` is the target fraction of true nearest neighbors. In a group of duplicate vectors, only the `k` with
    the lowest ids are searched, since they are the neighbors of all remaining duplicates.
    """
    self_matches = vectors.select(
        *aliased_columns(
            query_id=F.col("id"), neighbor_rank=1, neighbor_id=F.col("id"), distance=0.0
        )
    )
    hashed = vectors.select(
        "id",
        "vector",
        *[F.xxhash64(F.lit(name), "vector").alias(name) for name in _FINGERPRINT]
    )
    search_vectors = materialize(
        top_per_key(hashed, _FINGERPRINT, ["id"], k, "copy"), "vectors"
    )
    row_count = search_vectors.count()
    if row_count < 2 or k < 2:
        return self_matches

    members = cell_members(search_vectors, k, recall, sample_size)
    num_blocks = F.col("count") / tile_rows
    block_counts = (
        members.groupBy("cell")
        .count()
        .select("cell", F.ceil(num_blocks).cast("int").alias("query_blocks"))
    )
    members = lookup(members, block_counts, ["cell"]).withColumn(
        "candidate_blocks", F.col("query_blocks")
    )
    # A fallback cell compares every vector with the same `k` candidates, so isolated vectors get enough neighbors.
    fallback_cols = aliased_columns(
        cell=-1, query_blocks=math.ceil(row_count / tile_rows), candidate_blocks=1
    )
    fallback = search_vectors.select("id", "vector", *fallback_cols)
    queries = members.unionByName(fallback)
    candidates = members.unionByName(fallback.orderBy("id").limit(k))
    matches = match_in_tiles(
        queries, candidates, k, F.col("query_blocks"), F.col("candidate_blocks")
    )
    matches = matches.filter(F.col("query_id") != F.col("neighbor_id"))
    neighbors = rank_matches(matches, k - 1).unionByName(
        _neighbors_of_duplicates(hashed, search_vectors, k)
    )
    return self_matches.unionByName(
        neighbors.withColumn("neighbor_rank", F.col("neighbor_rank") + 1)
    )


def leader_count(row_count: int) -> int:
    """Return the number of leaders each vector is scored against in a dataset of `row_count` vectors."""
    return math.ceil(math.sqrt(row_count / VECTORS_PER_CELL))


def cell_members(
    vectors: DataFrame, k: int, recall: float, sample_size: int = CALIBRATION_QUERIES
) -> DataFrame:
    """Return (`id`, `vector`, `cell`) rows, with enough cells per vector to reach `recall` on `k - 1` neighbors."""
    row_count = vectors.count()
    leaders = to_matrix(
        _sample_by_hash(
            vectors, leader_count(row_count), row_count, "leaders"
        ).toArrow()["vector"]
    )
    cells_per_vector = _cells_for_recall(
        _sample_by_hash(vectors, sample_size, row_count, "trials"),
        vectors,
        leaders,
        k,
        recall,
    )
    assigned = materialize(
        vectors.select(
            "id", "vector", _nearest_cell_ids(leaders, cells_per_vector).alias("cells")
        ),
        "cells",
    )
    return assigned.select("id", "vector", F.explode("cells").alias("cell"))


def _sample_by_hash(
    df: DataFrame, sample_size: int, row_count: int, salt: str
) -> DataFrame:
    """Sample rows deterministically by hashing their ids.

    The filter oversamples by a safe margin and stops each task from sending `sample_size` rows to the global limit.
    """
    hash_bucket = F.pmod(F.xxhash64("id", F.lit(salt)), row_count)
    return (
        df.filter(hash_bucket < 2 * sample_size + 100)
        .orderBy(hash_bucket, "id")
        .limit(sample_size)
    )


def _nearest_cell_ids(leaders: np.ndarray, num_cells: int) -> Column:
    broadcast_leaders = SparkSession.active().sparkContext.broadcast(leaders)

    @F.arrow_udf("array<bigint>")
    def assign_cells(vectors: pa.Array) -> pa.Array:
        cells = nearest_cells(to_matrix(vectors), broadcast_leaders.value, num_cells)
        return pa.ListArray.from_arrays(
            np.arange(len(cells) + 1, dtype=np.int32) * cells.shape[1], cells.ravel()
        )

    return assign_cells("vector")


def _cells_for_recall(
    queries: DataFrame, vectors: DataFrame, leaders: np.ndarray, k: int, recall: float
) -> int:
    """Estimate the cells per vector needed for sample queries to share a cell with `recall` of their true neighbors."""
    pairs = (
        exact_neighbors(queries, vectors, k)
        .filter(F.col("query_id") != F.col("neighbor_id"))
        .collect()
    )
    ids = {pair.query_id for pair in pairs} | {pair.neighbor_id for pair in pairs}
    pair_vectors = vectors.filter(
        F.array_contains(int_array_literal(sorted(ids)), F.col("id"))
    ).toArrow()
    points = to_matrix(pair_vectors["vector"])
    num_cells = 1
    while num_cells < len(leaders) ** 2:
        cells = dict(
            zip(
                pair_vectors["id"].to_pylist(),
                map(set, nearest_cells(points, leaders, num_cells)),
                strict=True,
            )
        )
        if (
            np.mean(
                [bool(cells[pair.query_id] & cells[pair.neighbor_id]) for pair in pairs]
            )
            >= recall
        ):
            break
        num_cells += 1 + num_cells // 8
    return num_cells


def _neighbors_of_duplicates(
    hashed: DataFrame, search_vectors: DataFrame, k: int
) -> DataFrame:
    """Match each duplicate excluded from the search to the first `k - 1` identical vectors."""
    cutoffs = search_vectors.filter(F.col("copy") == k).select(
        *_FINGERPRINT, F.col("id").alias("last_id")
    )
    excluded = lookup(hashed, cutoffs, _FINGERPRINT).filter(
        F.col("id") > F.col("last_id")
    )
    candidates = search_vectors.filter(F.col("copy") < k).select(
        *_FINGERPRINT, "copy", F.col("id").alias("neighbor_id")
    )
    neighbors = lookup(excluded, candidates, _FINGERPRINT)
    return neighbors.select(
        "neighbor_id",
        *aliased_columns(
            query_id=F.col("id"), neighbor_rank=F.col("copy"), distance=0.0
        )
    )
