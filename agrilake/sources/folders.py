"""Folder operations on Hadoop-compatible file systems, and shared scratch storage."""

import tempfile
import uuid
from contextlib import closing
from functools import cached_property

from pyspark.sql import SparkSession


class Folder:
    """A path on a Hadoop-compatible file system. `folder / "name"` returns a child path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def create(self) -> "Folder":
        if not self._file_system.mkdirs(self._hadoop_path):
            raise OSError(f"could not create {self.path}")
        return self

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._file_system.listStatus(self._hadoop_path)
        )

    def write_text(self, text: str) -> None:
        """Write a small text file at this path."""
        with closing(self._file_system.create(self._hadoop_path)) as stream:
            stream.write(text.encode())

    def read_text(self) -> str:
        """Read the small text file at this path."""
        with closing(self._file_system.open(self._hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def rename_to(self, target: "Folder") -> None:
        if target.exists() or not self._file_system.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise OSError(f"could not rename {self.path} to {target.path}")


class ManagedFolder(Folder):
    """A uniquely named folder created by this run. These are the only folders that the library deletes."""

    def __init__(self, parent: Folder, prefix: str):
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{uuid.uuid4().hex}")
        self.create()

    def remove(self) -> None:
        self._file_system.delete(self._hadoop_path, True)

    def remove_at_exit(self) -> None:
        self._file_system.deleteOnExit(self._hadoop_path)


def get_shared_folder(spark: SparkSession) -> Folder:
    """The folder named by `spark.checkpoint.dir`, which every executor can reach and which outlives them.

    Only a session that runs on a single machine may leave it unset, and gets a temporary folder.
    """
    context = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not path:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="agrilake-"))
        path = context.getCheckpointDir()
    return Folder(spark, path)


def create_scratch_folder(spark: SparkSession, purpose: str) -> ManagedFolder:
    """Create a scratch folder in shared storage that is deleted when the Spark application exits."""
    folder = ManagedFolder(get_shared_folder(spark), f"agrilake-{purpose}")
    folder.remove_at_exit()
    return folder
