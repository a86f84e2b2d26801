"""Latent semantic analysis on Spark: TF-IDF vectors and their randomised singular value decomposition.

The full TF-IDF matrix A is never stored or shuffled. Each pass over the texts multiplies A^T A by a thin dense matrix,
and tasks emit only partial sums the size of that matrix (Halko, Martinsson and Tropp, "Finding structure with
randomness", 2011).
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from agrilake.llm.blocks import (
    Columns,
    to_list_array,
    broadcast,
    run_start_mask,
    map_batches,
    offsets,
    text_blocks,
)

# Number of dense matrix rows to gather at a time, sized to fit in the CPU cache.
_GATHERED_ROWS = 512
_OVERSAMPLING = 16

RowUpdate = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix with `height` rows in coordinate (COO) format, with entries sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    height: int

    @classmethod
    def counting(
        cls, rows: np.ndarray, hashes: np.ndarray, height: int, bits: int
    ) -> "SparseRows":
        """Count terms per row with feature hashing, using the top `bits` bits of each hash as the column index."""
        keys = np.sort(rows << bits | (hashes >> (64 - bits)).astype(np.int64))
        run_starts = np.flatnonzero(run_start_mask(keys))
        counts = np.diff(run_starts, append=len(keys)).astype(np.float32)
        keys = keys[run_starts]
        return cls(keys >> bits, keys & ((1 << bits) - 1), counts, height)

    def tf_idf(self, idf: np.ndarray) -> "SparseRows":
        """Convert counts to TF-IDF weights, sqrt(count) * idf, and L2-normalise each row."""
        values = np.sqrt(self.values) * idf[self.columns]
        norms = np.sqrt(np.bincount(self.rows, values * values, self.height)).astype(
            np.float32
        )
        return replace(self, values=values / norms[self.rows])

    def renumbered(self, column_map: np.ndarray) -> "SparseRows":
        """Remap column indices, dropping columns that map to a negative index."""
        columns = column_map[self.columns]
        valid_idx = np.flatnonzero(columns >= 0)
        return SparseRows(
            self.rows[valid_idx],
            columns[valid_idx],
            self.values[valid_idx],
            self.height,
        )

    def times(self, dense: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix, batching rows that have the same number of entries."""
        sizes = np.bincount(self.rows, minlength=self.height)
        row_offsets = offsets(sizes)
        product = np.zeros((self.height, dense.shape[1]), np.float32)
        for size in np.unique(sizes[sizes > 0]):
            row_idx = np.flatnonzero(sizes == size)
            entry_idx = row_offsets[row_idx, None] + np.arange(size)
            values = self.values[entry_idx][:, None, :]
            columns = self.columns[entry_idx]
            batch_size = max(1, _GATHERED_ROWS // size)
            for start in range(0, len(row_idx), batch_size):
                batch = slice(start, start + batch_size)
                product[row_idx[batch]] = (
                    values[batch] @ dense.take(columns[batch], axis=0)
                )[:, 0]
        return product

    def gram_times(self, dense: np.ndarray) -> RowUpdate:
        """Return the indices and values of the potentially non-zero rows of `A.T @ A @ dense`."""
        order = (
            np.sort(self.columns.astype(np.int64) << 32 | np.arange(len(self.columns)))
            & 0xFFFFFFFF
        )
        is_run_start = run_start_mask(self.columns[order])
        transposed = SparseRows(
            np.cumsum(is_run_start) - 1,
            self.rows[order],
            self.values[order],
            is_run_start.sum(),
        )
        return self.columns[order][is_run_start], transposed.times(self.times(dense))


def sum_row_updates(
    texts: DataFrame, update_fn: Callable[[pa.Array], RowUpdate], shape: tuple[int, int]
) -> np.ndarray:
    """Sum the row updates from all text blocks into a matrix, aggregating within each partition before the shuffle."""

    def accumulate(updates: Iterable[RowUpdate]) -> Iterator[Columns]:
        total = np.zeros(shape)
        for rows, values in updates:
            total[rows] += values
        nonzero = np.flatnonzero(total.any(axis=1))
        yield nonzero, to_list_array(
            np.arange(len(nonzero) + 1) * shape[1],
            total[nonzero].astype(np.float32).ravel(),
        )

    def merge(batch: pa.RecordBatch) -> RowUpdate:
        batch = batch.sort_by("row")
        rows = batch["row"].to_numpy()
        values = batch["values"].flatten().to_numpy().reshape(-1, shape[1])
        run_starts = np.flatnonzero(run_start_mask(rows))
        return rows[run_starts], np.add.reduceat(values, run_starts, dtype=np.float64)

    def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return accumulate(update_fn(block["text"]) for block in text_blocks(batches))

    schema = "row int, values array<float>"
    partial = map_batches(texts.select("text"), aggregate_partition, schema)
    totals = map_batches(
        partial.repartition("row"),
        lambda batches: accumulate(map(merge, batches)),
        schema,
    ).toArrow()
    matrix = np.zeros(shape, np.float32)
    matrix[totals["row"].to_numpy()] = (
        totals["values"].combine_chunks().flatten().to_numpy().reshape(-1, shape[1])
    )
    return matrix


def compute_idf(
    texts: DataFrame, count_terms: Callable[[pa.Array], SparseRows], bits: int
) -> tuple[np.ndarray, float]:
    """Return each term's smoothed IDF, log(1 + (1 + N) / (1 + rows containing the term)), and the row count N."""
    num_features = 1 << bits

    def count_document_frequencies(block: pa.Array) -> RowUpdate:
        counts = count_terms(block)
        frequencies = np.append(
            np.bincount(counts.columns, minlength=num_features), counts.height
        )
        nonzero = np.flatnonzero(frequencies)
        return nonzero, frequencies[nonzero, None]

    frequencies = sum_row_updates(
        texts, count_document_frequencies, (num_features + 1, 1)
    )[:, 0]
    return np.log1p((1 + frequencies[-1]) / (1 + frequencies[:-1])), float(
        frequencies[-1]
    )


def gram_times(
    texts: DataFrame, vectorize: Callable[[pa.Array], SparseRows], dense: np.ndarray
) -> np.ndarray:
    """Compute `A.T @ A @ dense` in one pass, where A stacks the vectorised rows of all texts."""
    broadcast_dense = broadcast(texts.sparkSession, dense)
    try:
        return sum_row_updates(
            texts,
            lambda block: vectorize(block).gram_times(broadcast_dense.value),
            dense.shape,
        )
    finally:
        broadcast_dense.unpersist()


def singular_vectors(
    operators: Iterable[Callable[[np.ndarray], np.ndarray]], width: int, rank: int
) -> np.ndarray:
    """Return up to `rank` leading right singular vectors of A as orthonormal columns.

    The `operators` are applied in order, starting from a random subspace. The last must multiply by A^T A, and its
    output gives the vectors via the Nystrom approximation. Earlier operators only refine the subspace.
    """
    product = np.random.default_rng(0).standard_normal(
        (width, min(width, rank + _OVERSAMPLING))
    )
    for multiply in operators:
        subspace = np.ascontiguousarray(np.linalg.qr(product).Q, np.float32)
        product = multiply(subspace).astype(np.float64)
    eigenvalues, eigenvectors = np.linalg.eigh(subspace.T @ product)
    is_significant = eigenvalues > 1e-6 * eigenvalues.max(initial=0)
    factor = product @ (
        eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    )
    return np.ascontiguousarray(
        np.linalg.svd(factor, full_matrices=False).U[:, :rank], np.float32
    )
