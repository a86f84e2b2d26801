"""Warehouse directory for tables, exports, models, streaming checkpoints and run reports."""

import json
import logging
import time

from pyspark.sql import SparkSession

from agrilake.session import configure
from agrilake.sources.changes import ChangeTable, ChangeTableSpec
from agrilake.sources.folders import Folder, create_scratch_folder
from agrilake.sources.tables import Table, TableSpec

log = logging.getLogger("agrilake")

# One hour of micro-batches at the write-behind flush interval.
COMPACT_AFTER = 1200


class Warehouse:
    """Provides access to the tables under `root`, by default a temporary directory deleted on application exit.

    Hash-partitioned tables have `buckets` partitions, by default one per cluster core. The bucket count is saved
    on first use and cannot be changed. It determines how much data a small update rewrites, but does not limit
    parallelism, since large partitions are split into multiple files.

    A stream is the only writer of its change tables, so it compacts each one after `compact_after` changes.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        buckets: int | None = None,
        compact_after: int = COMPACT_AFTER,
    ):
        self.spark = configure(spark)
        self.compact_after = compact_after
        self.root = (
            Folder(spark, root) if root else create_scratch_folder(spark, "warehouse")
        )
        bucket_markers = (self.root / "_buckets").names()
        self.buckets = (
            int(bucket_markers[0])
            if bucket_markers
            else buckets or spark.sparkContext.defaultParallelism
        )
        if buckets and buckets != self.buckets:
            raise ValueError(
                f"{root} was created with {self.buckets} buckets, not {buckets}"
            )
        if not bucket_markers:
            (self.root / "_buckets" / str(self.buckets)).create()

    def table(self, spec: TableSpec | ChangeTableSpec) -> Table | ChangeTable:
        """Return a `Table` or `ChangeTable`, depending on the type of `spec`."""
        if isinstance(spec, ChangeTableSpec):
            return ChangeTable(spec, self.root)
        return Table(spec, self.root, self.buckets)

    def path(self, name: str) -> str:
        """Return the path of an export, model or checkpoint under the warehouse root."""
        return (self.root / name).path

    def report(self, step: str, **metrics) -> dict:
        """Log a step's metrics, save them as JSON under `reports/<step>`, and return them."""
        log.info("%s: %s", step, metrics)
        (self.root / "reports" / step / f"{time.time_ns()}.json").write_text(
            json.dumps(metrics, default=str)
        )
        return metrics

    def reports(self, step: str) -> list[dict]:
        """Return the metrics from every run of a step, oldest first."""
        folder = self.root / "reports" / step
        return [json.loads((folder / name).read_text()) for name in folder.names()]
