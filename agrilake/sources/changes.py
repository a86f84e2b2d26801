"""Append-only, merge-on-read keyed tables, where upsert cost scales with the change rather than the table.

Each change is a separate Parquet folder, committed by a single rename. Reads merge the rows for each key with an
aggregation, and `compact` writes the merged result as the start of a new generation. Files are immutable, so an
interrupted run leaves the table unchanged and readers never see a partial change. Concurrent writers are not supported.
"""

import json
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from agrilake.functions.structs import aliased_columns
from agrilake.operators.joins import semi_join, anti_join
from agrilake.operators.observing import observe_count
from agrilake.operators.ranking import latest_per_key
from agrilake.sources.folders import Folder, ManagedFolder
from agrilake.sources.partitioning import Partitioning
from agrilake.sources.tables import Load


@dataclass(frozen=True)
class ChangeTableSpec:
    """A change table's folder name, schema (DDL), key columns and merge strategy.

    For each key, the row with the highest `order` values wins, with ties going to the later change. Tables of totals
    or partial updates use `aggregates` instead, which must give the same result however the rows are batched.
    Tables without keys retain all rows.
    """

    name: str
    schema: str
    keys: Sequence[str]
    order: Sequence[str] = ()
    aggregates: Callable[[], Sequence[Column]] | None = None
    partitioning: Partitioning | None = None


def totals(
    **aggregates_by_column: Callable[[str], Column],
) -> Callable[[], list[Column]]:
    """Build a table's `aggregates` from one aggregate function per column, such as `F.sum`."""
    return lambda: [
        aggregate(name).alias(name) for name, aggregate in aggregates_by_column.items()
    ]


class ChangeTable:
    """A merge-on-read table stored in `<generation>/<change>` folders. It is empty until its first commit."""

    def __init__(self, spec: ChangeTableSpec, root: Folder):
        self.spec = spec
        self.spark = root.spark
        self.folder = root / spec.name
        self._staging_area = root / "staging" / spec.name

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.spec.schema)

    def read(
        self, partitions: Collection[int] | None = None, like: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, optionally pruned to `partitions` or semi-joined with `like`.

        `like` contains a subset of the key columns. It is applied before the merge, as are downstream key filters.
        """
        changes = self._changes()
        df = self._stored(changes, partitions)
        if like is not None:
            df = semi_join(df, like, like.columns)
        if len(changes) > 1:
            df = self._merged(df, F.col("_change"), ~F.col("_deleted"))
        return (df if self.spec.aggregates else df.filter(~F.col("_deleted"))).select(
            *self.schema.names
        )

    def change_count(self) -> int:
        """Return the number of changes that a read has to merge."""
        return len(self._changes())

    def last_change(self) -> DataFrame:
        """Return the rows written by the latest change, excluding tombstones."""
        return (
            self._stored(self._changes()[-1:])
            .filter(~F.col("_deleted"))
            .select(*self.schema.names)
        )

    def partitions_of(self, df: DataFrame) -> list[int]:
        """Collect the distinct partition values of `df`. Partitions are date-based, so the result stays small."""
        return sorted(df.agg(F.collect_set(self.spec.partitioning.of_row())).first()[0])

    def finished_loads(self) -> dict[str, int]:
        """Return the last committed load number for each load name."""
        changes = self._changes()
        return json.loads((changes[-1] / "loads.json").read_text()) if changes else {}

    def unseen(self, df: DataFrame, id_column: str) -> DataFrame:
        """Return the input rows whose integer ID is not recorded in the `sources` of any earlier change.

        When IDs increase over time, the range filter lets the scan skip most previously processed IDs.
        """
        if not self._changes():
            return df
        min_id, max_id = df.agg(F.min(id_column), F.max(id_column)).first()
        processed_ids_df = self._sources().filter(F.col("id").between(min_id, max_id))
        return anti_join(df, processed_ids_df.toDF(id_column), [id_column])

    def merged(self, df: DataFrame) -> DataFrame:
        """Reduce `df` to one row per key using the table's merge strategy."""
        return self._merged(df.select(*self.schema.names))

    def upsert(
        self,
        df: DataFrame,
        deleted: DataFrame | None = None,
        sources: DataFrame | None = None,
        load: Load | None = None,
    ) -> int:
        """Upsert `df`, which must be unique by key, delete the stored rows in `deleted`, and return the combined count.

        Two idempotency guards prevent double-counting in totals, and both are committed atomically with the change:
        `sources` records the input IDs for `unseen`, and a `load` that is already committed is skipped.
        """
        changes = self._changes()
        loads = self.finished_loads()
        if load:
            if load.number <= loads.get(load.name, -1):
                return 0
            loads[load.name] = load.number
        change_df = self._stamped(df, len(changes))
        if deleted is not None:
            if self.spec.aggregates or not self.spec.keys:
                raise ValueError(
                    f"rows of {self.spec.name} cannot be deleted, as they are not replaced whole"
                )
            change_df = change_df.unionByName(
                self._stamped(deleted, len(changes), is_deleted=True)
            )
        generation = max(_list_numbered_folders(self.folder), default=0)
        return self._store(change_df, sources, loads, generation, len(changes))

    def delete_where(self, condition: Column) -> int:
        """Delete the rows matching `condition` and return their count. Rows where it evaluates to null are kept."""
        current_df = self.read()
        return self.upsert(current_df.limit(0), deleted=current_df.filter(condition))

    def overwrite(self, df: DataFrame) -> int:
        """Overwrite the table with `df`, which must be unique by key, and reset its load and source history."""
        return self._start_generation(df, None, {})

    def compact(self) -> int:
        """Rewrite the current rows as a single change in a new generation. Older generations are no longer read."""
        return self._start_generation(
            self.read(), self._sources(), self.finished_loads()
        )

    def _changes(self) -> list[Folder]:
        latest_generation = self.folder / str(
            max(_list_numbered_folders(self.folder), default=0)
        )
        return [
            latest_generation / str(number)
            for number in _list_numbered_folders(latest_generation)
        ]

    def _stored(
        self, changes: Sequence[Folder], partitions: Collection[int] | None = None
    ) -> DataFrame:
        folders = [change / "rows" for change in changes]
        if partitions is not None:
            partition_names = {
                f"{self.spec.partitioning.column}={partition}"
                for partition in partitions
            }
            folders = [
                folder / name
                for folder in folders
                for name in folder.names()
                if name in partition_names
            ]
        return self._parquet(
            folders, f"{self.spec.schema}, _change int, _deleted boolean"
        )

    def _sources(self) -> DataFrame:
        return self._parquet(
            [
                path
                for change in self._changes()
                if (path := change / "sources").exists()
            ],
            "id bigint",
        )

    def _parquet(self, folders: Sequence[Folder], schema: str) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(
            *[folder.path for folder in folders], recursiveFileLookup=True
        )

    def _merged(self, df: DataFrame, *tie_breakers: Column) -> DataFrame:
        if self.spec.aggregates:
            return df.groupBy(*self.spec.keys).agg(*self.spec.aggregates())
        return (
            latest_per_key(df, self.spec.keys, [*self.spec.order, *tie_breakers])
            if self.spec.keys
            else df
        )

    def _stamped(
        self, df: DataFrame, change_number: int, is_deleted: bool = False
    ) -> DataFrame:
        return (
            df.select(*self.schema.names)
            .to(self.schema)
            .select("*", *aliased_columns(_change=change_number, _deleted=is_deleted))
        )

    def _start_generation(
        self, df: DataFrame, sources: DataFrame | None, loads: Mapping[str, int]
    ) -> int:
        return self._store(
            self._stamped(df, 0),
            sources,
            loads,
            max(_list_numbered_folders(self.folder), default=-1) + 1,
            0,
        )

    def _store(
        self,
        df: DataFrame,
        sources: DataFrame | None,
        loads: Mapping[str, int],
        generation: int,
        change_number: int,
    ) -> int:
        staging_folder = ManagedFolder(self._staging_area, "change")
        change_folder = staging_folder / str(change_number)
        partition_columns = []
        if partitioning := self.spec.partitioning:
            partition_columns = [partitioning.column]
            df = df.select("*", partitioning.of_row()).hint(
                "rebalance", *partition_columns
            )
        df, get_row_count = observe_count(df)
        df.write.partitionBy(partition_columns).parquet((change_folder / "rows").path)
        if sources is not None:
            sources.toDF("id").select(F.col("id").cast("bigint")).write.parquet(
                (change_folder / "sources").path
            )
        (change_folder / "loads.json").write_text(json.dumps(loads))
        if change_number:
            change_folder.rename_to(self.folder / str(generation) / str(change_number))
            staging_folder.remove()
        else:
            staging_folder.rename_to(self.folder.create() / str(generation))
        return get_row_count()


def _list_numbered_folders(folder: Folder) -> list[int]:
    return sorted(int(name) for name in folder.names() if name.isdigit())
