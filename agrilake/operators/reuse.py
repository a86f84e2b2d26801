"""Materialization and caching helpers that avoid recomputation. All of them tolerate executor loss."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agrilake.functions.structs import build_struct
from agrilake.sources.files import write_parquet
from agrilake.sources.folders import Folder, create_scratch_folder

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Truncate lineage by writing the rows to a Parquet table in the shared checkpoint folder.

    Unlike a checkpoint, the table supports column pruning and gives Spark an accurate size for deciding
    whether to broadcast it in a join.
    """
    return _write_and_release(
        rows, create_scratch_folder(rows.sparkSession, purpose) / "rows"
    )


@contextmanager
def intermediate_tables(
    spark: SparkSession, purpose: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like `materialize` whose tables are deleted when the context exits."""
    folder = create_scratch_folder(spark, purpose)
    table_ids = count()
    try:
        yield lambda rows: _write_and_release(rows, folder / str(next(table_ids)))
    finally:
        folder.remove()


def _write_and_release(rows: DataFrame, folder: Folder) -> DataFrame:
    """Write the table with eager shuffle cleanup enabled, since its shuffle files are not read after the write."""
    conf = rows.sparkSession.conf
    was_disabled = conf.get(_SHUFFLE_CLEANUP) != "true"
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return write_parquet(rows, folder.path, compression="zstd")
    finally:
        if was_disabled:
            conf.set(_SHUFFLE_CLEANUP, "false")


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame for the duration of the context. When nested, only the outermost context unpersists it."""
    if rows.is_cached:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def with_columns_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, such as parsed text, so that each is evaluated once per row.

    Catalyst inlines a projected expression into every downstream filter that references it. It cannot inline
    generator output, so a single-row generator serves as an optimization barrier.
    """
    return rows.select("*", F.inline(F.array(build_struct(**columns))))
