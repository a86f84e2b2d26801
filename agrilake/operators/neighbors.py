"""Exact nearest neighbor search over dense vectors by squared Euclidean distance.

Inputs have the columns `id` (bigint) and `vector`. Results have `query_id`, `neighbor_rank`, `neighbor_id` and
`distance`, with ties broken by lowest id. Distances are computed by matrix multiplication in tasks of bounded
size. Each task emits only its top `k` per query, so the cross join is never materialized.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from agrilake.functions.structs import aliased_columns
from agrilake.functions.vectors import nearest_rows, to_matrix

MAX_BROADCAST_QUERIES = 10_000
TILE_ROWS = 50_000

_MATCH_SCHEMA = "query_id bigint, neighbor_id bigint, distance double"


def exact_neighbors(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    max_broadcast_queries: int = MAX_BROADCAST_QUERIES,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return the `k` nearest candidates for each query.

    Up to `max_broadcast_queries` queries are broadcast, so the candidates are scanned once without a shuffle.
    Larger query sets are matched block by block.
    """
    query_batch = (
        queries.select("id", "vector").limit(max_broadcast_queries + 1).toArrow()
    )
    if query_batch.num_rows > max_broadcast_queries:
        inputs = [df.withColumn("cell", F.lit(0)) for df in (queries, candidates)]
        return rank_matches(
            match_in_tiles(
                *inputs, k, *[F.lit(1 + df.count() // tile_rows) for df in inputs]
            ),
            k,
        )

    broadcast_queries = queries.sparkSession.sparkContext.broadcast(query_batch)

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for candidate_batch in batches:
            yield from _best_matches(
                broadcast_queries.value, candidate_batch, k
            ).to_batches()

    return rank_matches(
        candidates.select("id", "vector").mapInArrow(match_batches, _MATCH_SCHEMA), k
    )


def match_in_tiles(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    query_blocks: Column,
    candidate_blocks: Column,
) -> DataFrame:
    """Split each `cell` into query and candidate blocks, and find the top `k` matches per query in each block pair."""

    def group_by_tile(
        df: DataFrame,
        block_col: str,
        num_blocks: Column,
        other_col: str,
        num_other_blocks: Column,
    ) -> GroupedData:
        blocks = {
            block_col: F.pmod(F.hash("id"), num_blocks),
            other_col: F.explode(F.sequence(F.lit(0), num_other_blocks - 1)),
        }
        # Re-alias the columns to avoid ambiguous references when both sides derive from the same DataFrame.
        input_cols = {name: F.col(name) for name in ("id", "vector", "cell")}
        return df.select(*aliased_columns(**input_cols, **blocks)).groupBy(
            "cell", "query_block", "candidate_block"
        )

    left = group_by_tile(
        queries, "query_block", query_blocks, "candidate_block", candidate_blocks
    )
    right = group_by_tile(
        candidates, "candidate_block", candidate_blocks, "query_block", query_blocks
    )

    def match_tile(tile_queries: pa.Table, tile_candidates: pa.Table) -> pa.Table:
        return _best_matches(tile_queries, tile_candidates, k)

    return left.cogroup(right).applyInArrow(match_tile, _MATCH_SCHEMA)


def rank_matches(matches: DataFrame, k: int) -> DataFrame:
    """Return the top `k` matches per query, deduplicating repeated matches."""
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy("distance", "neighbor_id")
    )
    ranked = matches.select(
        "query_id", rank.alias("neighbor_rank"), "neighbor_id", "distance"
    )
    return ranked.filter(F.col("neighbor_rank") <= k).distinct()


def _best_matches(
    queries: pa.Table, candidates: pa.Table | pa.RecordBatch, k: int
) -> pa.Table:
    if not queries.num_rows or not candidates.num_rows:
        return pa.schema(
            {
                "query_id": pa.int64(),
                "neighbor_id": pa.int64(),
                "distance": pa.float64(),
            }
        ).empty_table()
    sorted_candidates = candidates.sort_by("id")
    query_idx, candidate_idx, distances = nearest_rows(
        to_matrix(queries["vector"]), to_matrix(sorted_candidates["vector"]), k
    )
    return pa.table(
        {
            "query_id": queries["id"].take(query_idx),
            "neighbor_id": sorted_candidates["id"].take(candidate_idx),
            "distance": distances,
        }
    )
