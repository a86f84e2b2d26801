"""Operations on dense vectors stored as numeric arrays."""

from collections.abc import Sequence
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Number of distances a task holds in memory at once, sized to fit in the CPU cache.
DISTANCES_PER_BLOCK = 1 << 18


def is_valid_vector(vector: Column, dimensions: int) -> Column:
    """Check whether the vector has exactly `dimensions` elements, none of them null, NaN or infinite."""
    infinity = float("inf")
    # `array_contains` returns null for an array with a null element, and NaN sorts above infinity.
    return (
        (F.size(vector) == dimensions)
        & (F.array_max(vector) < infinity)
        & ~F.array_contains(vector, -infinity)
    )


def squared_distance(left: Sequence[Column], right: Sequence[Column | float]) -> Column:
    """Compute the squared Euclidean distance between two points given as coordinate sequences."""
    differences = [a - b for a, b in zip(left, right, strict=True)]
    return reduce(add, [difference * difference for difference in differences])


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length vectors to a float64 matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def _rows_per_block(num_columns: int) -> int:
    """Return the number of points to score per block, at least 16 to keep matrix multiplication efficient."""
    return max(16, DISTANCES_PER_BLOCK // num_columns)


def nearest_rows(
    queries: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query indices, vector indices and squared distances for each query's `k` nearest neighbours.

    A matrix product selects all candidates that could be in the top k within its rounding error. Their distances
    are then summed term by term so that they do not depend on partitioning. Ties go to the lower vector index.
    """
    squared_norms = (vectors**2).sum(axis=1)
    vectors_t = vectors.T.copy()
    weights = np.vstack([-2 * vectors_t, squared_norms])
    # The k-th smallest chunk minimum is a cheap upper bound on the k-th smallest score.
    chunk_starts = np.arange(0, len(vectors), max(1, len(vectors) // (4 * k)))
    block_size = _rows_per_block(len(vectors))
    results = []
    for start in range(0, len(queries), block_size):
        block = queries[start : start + block_size]
        scores = np.hstack([block, np.ones((len(block), 1))]) @ weights
        upper_bound = np.sort(np.minimum.reduceat(scores, chunk_starts, axis=1))[
            :, :k
        ].max(axis=1)
        tolerance = 1e-12 * (squared_norms.max() + (block**2).sum(axis=1))
        query_idx, vector_idx = np.divmod(
            np.flatnonzero(scores <= (upper_bound + tolerance)[:, None]), len(vectors)
        )
        distances = sum(
            (q[query_idx] - v[vector_idx]) ** 2
            for q, v in zip(block.T, vectors_t, strict=True)
        )
        ranks = np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
        top_k = np.lexsort((vector_idx, distances, query_idx))[ranks < k]
        results.append((start + query_idx[top_k], vector_idx[top_k], distances[top_k]))
    return tuple(np.concatenate(part) for part in zip(*results, strict=True))


def nearest_cells(points: np.ndarray, centroids: np.ndarray, k: int) -> np.ndarray:
    """Return the IDs of the `k` cells whose centres are nearest to each point, nearest first.

    The centre of cell `i * len(centroids) + j` concatenates the first half of centroid i and the second half of
    centroid j. Squared distance is additive over the halves, so only pairs of each half's nearest centroids are scored.
    """
    half = points.shape[1] // 2
    block_size = _rows_per_block(max(len(centroids), k**2))
    results = []
    for start in range(0, len(points), block_size):
        block = points[start : start + block_size]
        first_idx, first_scores = _nearest_centers(
            block[:, :half], centroids[:, :half], k
        )
        second_idx, second_scores = _nearest_centers(
            block[:, half:], centroids[:, half:], k
        )
        scores = (first_scores[:, :, None] + second_scores[:, None]).reshape(
            len(block), -1
        )
        cell_ids = (
            first_idx[:, :, None] * len(centroids) + second_idx[:, None]
        ).reshape(len(block), -1)
        results.append(
            np.take_along_axis(cell_ids, scores.argsort(stable=True)[:, :k], axis=1)
        )
    return np.concatenate(results)


def _nearest_centers(
    points: np.ndarray, centroids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and scores of each point's `k` nearest centroids.

    A score is half the squared distance, minus a per-point constant.
    """
    scores = (centroids**2).sum(axis=1) / 2 - points @ centroids.T
    top_k = scores.argpartition(min(k, len(centroids)) - 1)[:, :k]
    return top_k, np.take_along_axis(scores, top_k, axis=1)
