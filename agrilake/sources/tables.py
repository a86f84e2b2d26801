"""Plain partitioned Parquet tables for data that is appended or overwritten in bulk.

Updates rewrite the affected partitions, so use `changes` for tables with small, frequent updates.
An interrupted run can be retried without losing or duplicating rows. Concurrent writers are not supported.
"""

import json
import secrets
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from agrilake.operators.joins import anti_join, replace_matching
from agrilake.operators.observing import observe_count
from agrilake.operators.reuse import persisted
from agrilake.sources.folders import Folder
from agrilake.sources.partitioning import Partitioning
from agrilake.sources.staging import LOAD_METADATA_FILE, Staging


@dataclass(frozen=True)
class TableSpec:
    """Table definition: directory name, DDL schema, primary key and partitioning."""

    name: str
    schema: str
    keys: Sequence[str]
    partitioning: Partitioning


@dataclass(frozen=True)
class Load:
    """Idempotency key for a write that must be applied exactly once, such as a counter increment or keyless append.

    Loads with the same name, such as a stream's micro-batches, must arrive in ascending `number` order.
    """

    name: str
    number: int = 0


class Table:
    """A partitioned Parquet table, created on first write. Reads return an empty DataFrame until then."""

    def __init__(self, spec: TableSpec, root: Folder, buckets: int):
        self.spec = spec
        self.spark = root.spark
        self.folder = root / spec.name
        self._partition_column = spec.partitioning.column
        self._staging = Staging(
            self.folder,
            root / "staging" / spec.name,
            spec.schema,
            self._partition_column,
        )
        self._buckets = buckets

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.spec.schema)

    def rows_per_partition(self, rows: DataFrame) -> dict[int, int]:
        """Count rows per partition. The collected result is bounded by the bucket count or date range."""
        return dict(rows.groupBy(self._partition).count().collect())

    def partitions_of(self, rows: DataFrame) -> list[int]:
        """Return the sorted, distinct partition values of `rows`."""
        return sorted(self.rows_per_partition(rows))

    def partitions(self) -> set[int]:
        """Return the existing partitions after recovering any interrupted commit."""
        self._staging.finish_stopped()
        prefix = f"{self._partition_column}="
        return {
            int(name.removeprefix(prefix))
            for name in self.folder.names()
            if name.startswith(prefix)
        }

    def within(self, rows: DataFrame, partitions: Collection[int]) -> DataFrame:
        """Filter `rows` to the given partitions. If `partitions` is empty, Spark skips evaluating `rows`."""
        return rows.filter(self._partition.isin(sorted(partitions)))

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing files in the others."""
        if partitions is None:
            paths = [self.folder.path] if self.folder.exists() else []
        else:
            paths = [
                (self.folder / name).path
                for name in sorted(self._stored_folders(partitions))
            ]
        if not paths:
            return self.spark.createDataFrame([], self.schema).limit(0)
        return (
            self.spark.read.schema(self.schema)
            .parquet(*paths)
            .drop(self._partition_column)
        )

    def read_around(self, rows: DataFrame) -> DataFrame:
        """Read existing rows that may share a key with `rows`, pruning by partition and key range.

        When IDs increase over time, the range filter lets the scan skip most data from earlier loads.
        """
        key = F.col(self.spec.keys[0])
        partitions, min_key, max_key = rows.agg(
            F.collect_set(self._partition), F.min(key), F.max(key)
        ).first()
        return self.read(partitions).filter(
            key.between(min_key, max_key) | key.isNull()
        )

    def finished_loads(self) -> dict[str, int]:
        """Return the last committed load number for each load name."""
        self._staging.finish_stopped()
        metadata_file = self.folder / LOAD_METADATA_FILE
        return json.loads(metadata_file.read_text()) if metadata_file.exists() else {}

    def has_load(self, load: Load) -> bool:
        """Return whether the load has already been committed."""
        return load.number <= self.finished_loads().get(load.name, -1)

    def overwrite(self, rows: DataFrame) -> int:
        """Overwrite the whole table, clearing its load metadata, and return the number of rows written."""
        self._staging.finish_stopped()
        return self._write(
            rows, self.folder, "overwrite", partitionOverwriteMode="static"
        )

    def replace_partitions(self, rows: DataFrame) -> int:
        """Overwrite only the partitions present in `rows` and return the number of rows written."""
        self._staging.finish_stopped()
        rebalance = self.spec.partitioning.is_fine
        return self._write(
            rows, self.folder, "overwrite", rebalance, partitionOverwriteMode="dynamic"
        )

    def append(self, rows: DataFrame) -> int:
        """Append rows without checking keys and return the row count. This is the only non-idempotent write."""
        self._staging.finish_stopped()
        # With the default attempt ID, the commit would include task output left behind by a killed run.
        attempt_options = {
            "mapreduce.job.application.attempt.id": str(secrets.randbits(31))
        }
        return self._write(
            rows,
            self.folder,
            "append",
            self.spec.partitioning.is_fine,
            **attempt_options,
        )

    def insert_new(self, rows: DataFrame) -> int:
        """Insert rows whose key is not in the table and return their count. `rows` must be unique by key."""
        self._staging.finish_stopped()
        if self.folder.exists():
            rows = anti_join(rows, self.read_around(rows), self.spec.keys)
        return self.append(rows)

    def upsert(self, rows: DataFrame) -> int:
        """Upsert rows and return their count. `rows` must be unique by key."""
        if not self.folder.exists():
            with self._staging.creating() as staging_dir:
                return self._write(rows, staging_dir)
        with persisted(rows):
            row_counts = self.rows_per_partition(rows)
            self.rewrite(
                row_counts,
                lambda existing: replace_matching(
                    existing, rows, rows.select(*self.spec.keys)
                ),
            )
        return sum(row_counts.values())

    def replace_slices(self, rows: DataFrame, slice_keys: DataFrame) -> None:
        """Delete existing rows that match `slice_keys` on all of its columns, and insert `rows` in their place."""
        with persisted(slice_keys.distinct()) as delete_keys:
            self.rewrite(
                self.partitions_of(delete_keys),
                lambda df: replace_matching(df, rows, delete_keys),
            )

    def compact(self, partitions: Collection[int]) -> None:
        """Compact the small files left by frequent appends in the given partitions."""
        self.rewrite(partitions, lambda df: df)

    def rewrite(
        self,
        partitions: Collection[int],
        transform: Callable[[DataFrame], DataFrame],
        load: Load | None = None,
    ) -> None:
        """Rewrite the given partitions by applying `transform`, whose output must stay within those partitions.

        If the table does not exist, create it from the full output of `transform` on an empty DataFrame.
        This is a no-op if `load` is given and has already been committed.
        """
        self._staging.finish_stopped()
        if not self.folder.exists():
            with self._staging.creating() as staging_dir:
                self._write_load(transform(self.read()), staging_dir, load)
        elif partitions and not (load and self.has_load(load)):
            with self._staging.replacing(
                self._stored_folders(partitions)
            ) as staging_dir:
                self._write_load(transform(self.read(partitions)), staging_dir, load)

    @cached_property
    def _partition(self) -> Column:
        return self.spec.partitioning.of_row(self._buckets)

    def _stored_folders(self, partitions: Collection[int]) -> set[str]:
        return {
            f"{self._partition_column}={partition}" for partition in partitions
        } & set(self.folder.names())

    def _write(
        self,
        rows: DataFrame,
        target: Folder,
        mode: str = "error",
        rebalance: bool = True,
        **options: str,
    ) -> int:
        """Write rows as partitioned Parquet and return the row count.

        `rebalance` adds a shuffle that produces one file per small partition and splits large ones across tasks.
        """
        typed = (
            rows.select(*self.schema.names).to(self.schema).select("*", self._partition)
        )
        output, get_row_count = observe_count(
            typed.hint("rebalance", self._partition_column) if rebalance else typed
        )
        output.write.mode(mode).options(**options).partitionBy(
            self._partition_column
        ).parquet(target.path)
        return get_row_count()

    def _write_load(
        self, rows: DataFrame, staging_dir: Folder, load: Load | None
    ) -> None:
        self._write(rows, staging_dir)
        if load:
            (staging_dir / LOAD_METADATA_FILE).write_text(
                json.dumps(self.finished_loads() | {load.name: load.number})
            )
