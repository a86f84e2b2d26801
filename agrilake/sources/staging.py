"""Staged writes for safely overwriting partitions with data derived from those same partitions.

Spark's dynamic partition overwrite deletes a partition before moving the new files in, so a failure at that point
would lose the data needed to recompute it. Output is therefore written to a staging folder first and then copied
into the table, so an interrupted copy can be retried.
"""

from collections.abc import Collection, Iterator
from contextlib import contextmanager

from agrilake.sources.folders import Folder, ManagedFolder

# Optional sidecar file that is staged and published with the partitions. Parquet readers ignore it.
LOAD_METADATA_FILE = "_loads.json"


class Staging:
    """Manages staged writes under `staging_area` for the table in `folder` with the given `schema` (DDL)."""

    def __init__(
        self, folder: Folder, staging_area: Folder, schema: str, partition_column: str
    ):
        self.folder = folder
        self._area = staging_area
        self._layout = f"{schema}, {partition_column} int"
        self._partition_column = partition_column

    @contextmanager
    def creating(self) -> Iterator[Folder]:
        """Yield a staging folder that is committed as the table by a single rename when the context exits."""
        staging_folder = ManagedFolder(self._area, "create")
        yield staging_folder / "rows"
        (staging_folder / "rows").rename_to(self.folder)
        staging_folder.remove()

    @contextmanager
    def replacing(self, partition_folders: Collection[str]) -> Iterator[Folder]:
        """Yield a staging folder whose partitions overwrite the matching table partitions when the context exits.

        Partitions listed in `partition_folders` that have no staged data are truncated.
        """
        staging_folder = ManagedFolder(self._area, "replace")
        yield staging_folder / "rows"
        for name in set(partition_folders) - set((staging_folder / "rows").names()):
            (staging_folder / "emptied" / name).create()
        (staging_folder / "ready").create()
        self.publish(staging_folder)
        staging_folder.remove()

    def finish_stopped(self) -> None:
        """Recover from an interrupted run by publishing any staging folder still marked ready."""
        for name in self._area.names():
            if (self._area / name / "ready").exists():
                self.publish(self._area / name)

    def publish(self, staging_folder: Folder) -> None:
        """Overwrite the affected table partitions from a staging folder that is marked ready."""
        staged_df = staging_folder.spark.read.schema(self._layout).parquet(
            (staging_folder / "rows").path
        )
        writer = staged_df.write.partitionBy(self._partition_column).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.mode("overwrite").parquet(self.folder.path)
        for name in (staging_folder / "emptied").names():
            staged_df.drop(self._partition_column).limit(0).write.mode(
                "overwrite"
            ).parquet((self.folder / name).path)
        if (metadata_file := staging_folder / "rows" / LOAD_METADATA_FILE).exists():
            (self.folder / LOAD_METADATA_FILE).write_text(metadata_file.read_text())
        (staging_folder / "ready").rename_to(staging_folder / "published")
