"""Helpers for running NumPy code on executors, using size-limited blocks of whole texts to bound memory usage."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from agrilake.session import configure

BLOCK_BYTES = 2 << 20

Columns = Sequence[np.ndarray | pa.Array | list]


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `mapInArrow` with a function that yields plain lists of columns in `schema` order."""
    configure(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_batches, schema)


def map_blocks(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Split the DataFrame's batches with `text_blocks` and apply `func` to each block."""
    return map_batches(df, lambda batches: map(func, text_blocks(batches)), schema)


def text_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks of at most `BLOCK_BYTES` of `text` plus one row. Individual texts are never split."""
    for batch in batches:
        byte_offsets = offsets(pc.binary_length(batch["text"]).to_numpy())[:-1]
        for start, end in pairwise(
            [*np.flatnonzero(run_start_mask(byte_offsets // BLOCK_BYTES)), len(batch)]
        ):
            yield batch.slice(start, end - start)


def broadcast(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model with its class definitions so that executors do not need this package installed."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(model),)

    return configure(spark).sparkContext.broadcast(CloudpickleWrapper())


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_run_lengths(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within that run."""
    run_idx = np.repeat(np.arange(len(lengths)), lengths)
    return run_idx, np.arange(len(run_idx)) - offsets(lengths)[run_idx]


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first value and each value that differs from the previous one."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def to_list_array(
    row_offsets: np.ndarray, values: np.ndarray | pa.Array
) -> pa.ListArray:
    """Build an Arrow list array whose row i holds `values[row_offsets[i]:row_offsets[i + 1]]`."""
    return pa.ListArray.from_arrays(pa.array(row_offsets, pa.int32()), values)


def to_binary_array(row_offsets: np.ndarray, values: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array whose row i holds the bytes of `values[row_offsets[i]:row_offsets[i + 1]]`."""
    offsets_buffer = pa.array(row_offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(row_offsets) - 1, [None, offsets_buffer, pa.py_buffer(values)]
    )


def flatten_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row offsets and concatenated bytes of a string or binary column."""
    column = column.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = column.buffers()
    row_offsets = np.frombuffer(offsets_buffer, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return (
        row_offsets - row_offsets[0],
        np.frombuffer(data_buffer or b"", np.uint8)[row_offsets[0] : row_offsets[-1]],
    )
