"""Backfill helpers that replay a stored table, unchanged, as JSON files, incremental batches or a stream."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import pairwise
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from agrilake.sources import files
from agrilake.sources.folders import Folder, ManagedFolder, create_scratch_folder


def split_into_batches(
    df: DataFrame, order_column: str, num_batches: int
) -> Iterator[DataFrame]:
    """Split `df` into `num_batches` equal-width ranges of a non-null ID or timestamp column."""
    for reaches_start, reaches_end in pairwise(
        [
            F.lit(True),
            *_range_boundary_conditions(df, order_column, num_batches),
            F.lit(False),
        ]
    ):
        yield df.filter(reaches_start & ~reaches_end)


@contextmanager
def json_files(
    spark: SparkSession, data_dir: str, name: str, arrays: bool = False
) -> Iterator[str]:
    """Yield the path of an input as JSON Lines or, with `arrays`, as files that each contain one JSON array.

    Uses `<data_dir>/<name>.json` if it exists. Otherwise, exports the Parquet table of the same name to
    a scratch folder that is deleted when the context exits.
    """
    json_input = Folder(spark, f"{data_dir}/{name}.json")
    if json_input.exists():
        yield json_input.path
        return
    scratch = create_scratch_folder(spark, "json")
    path = (scratch / name).path
    try:
        if arrays:
            files.write_json_arrays(files.read_table(spark, data_dir, name), path)
        else:
            files.write_json(files.read_table(spark, data_dir, name), path)
        yield path
    finally:
        scratch.remove()


class Backfill:
    """Incrementally copies a Parquet table into an inbox under `landing`, delivering each row exactly once."""

    def __init__(self, landing: Folder, schema: StructType):
        self.schema = schema
        self.inbox = (landing / "inbox").create()
        self._landing = landing
        self._runs = (landing / "runs").create()

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame over the inbox."""
        return files.read_file_stream(self.inbox.spark, self.inbox.path, self.schema)

    def take_new_rows(self, path: str, order_column: str, num_batches: int) -> None:
        """Stage the rows not copied by earlier runs in a single pass, batched as in `split_into_batches`."""
        staging_folder = ManagedFolder(self._landing, "upload")
        manifest_df = (
            self.inbox.spark.read.format("binaryFile").load(path).drop("content")
        )
        new_df = self._new_rows(
            path, files.write_parquet(manifest_df, (staging_folder / "files").path)
        )
        batch_index = sum(
            (
                condition.cast("int")
                for condition in _range_boundary_conditions(
                    new_df, order_column, num_batches
                )
            ),
            F.lit(0),
        )
        new_df.withColumn("part", batch_index).write.partitionBy("part").parquet(
            (staging_folder / "rows").path
        )
        staging_folder.rename_to(self._runs / f"{len(self._runs.names()):09}")

    def deliveries(self) -> Iterator[None]:
        """Move pending batches into the inbox, yielding after each one, or once if none are pending."""
        pending_batches = self._waiting()
        for name, batch_folder in pending_batches.items():
            batch_folder.rename_to(self.inbox / name)
            yield
        if not pending_batches:
            yield

    def _waiting(self) -> dict[str, Folder]:
        return {
            f"{run}-{name.removeprefix('part=')}": self._runs / run / "rows" / name
            for run in self._runs.names()
            for name in (self._runs / run / "rows").names()
            if name.startswith("part=")
        }

    def _new_rows(self, path: str, manifest_df: DataFrame) -> DataFrame:
        """Return the rows not yet copied, reading only new files if the previous manifest's files are unchanged."""
        runs = self._runs.names()
        if not runs:
            return self._read(path)
        previous_manifest_df = manifest_df.sparkSession.read.schema(
            manifest_df.schema
        ).parquet((self._runs / runs[-1] / "files").path)
        if previous_manifest_df.subtract(manifest_df).isEmpty():
            new_paths = [
                unquote(file.path)
                for file in manifest_df.subtract(previous_manifest_df).collect()
            ]
            return self._read(*new_paths, basePath=path) if new_paths else self._read()
        copied_batches = [self.inbox / name for name in self.inbox.names()] + list(
            self._waiting().values()
        )
        return self._read(path).exceptAll(
            self._read(*[batch_folder.path for batch_folder in copied_batches])
        )

    def _read(self, *paths: str, **options: str) -> DataFrame:
        return (
            self.inbox.spark.read.schema(self.schema)
            .options(**options)
            .parquet(*paths)
            .select(*self.schema.names)
        )


def _range_boundary_conditions(
    df: DataFrame, order_column: str, num_batches: int
) -> list[Column]:
    """Return an `order_column >= boundary` predicate for each boundary between `num_batches` equal-width ranges."""
    if num_batches < 1:
        raise ValueError("there must be at least one load")
    order_value = F.col(order_column).cast("bigint")
    min_value, max_value = (
        bound or 0 for bound in df.agg(F.min(order_value), F.max(order_value)).first()
    )
    boundaries = [
        min_value + (max_value + 1 - min_value) * index // num_batches
        for index in range(1, num_batches)
    ]
    return [
        F.col(order_column) >= F.lit(boundary).cast(df.schema[order_column].dataType)
        for boundary in boundaries
    ]
