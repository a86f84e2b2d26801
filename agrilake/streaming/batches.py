"""Micro-batch processing with `foreachBatch`."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from agrilake.sources.changes import ChangeTable
from agrilake.sources.tables import Load
from agrilake.sources.warehouse import Warehouse


def start_foreach_batch(
    stream: DataFrame,
    warehouse: Warehouse,
    job_name: str,
    process_batch: Callable[[DataFrame, Load], object],
    interval: str | None,
    tables: Sequence[ChangeTable] = (),
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `process_batch(batch, load)` for each micro-batch.

    On restart, Spark replays the unfinished batch with the same data. The checkpoint is stored in the warehouse
    because the tables track committed batch IDs: always keep or delete the checkpoint and the tables together.

    `tables` are compacted between batches once they reach the compaction threshold, so that long-running streams
    do not slow down over time.
    """

    def process_and_compact(batch: DataFrame, batch_id: int) -> None:
        process_batch(batch, Load(job_name, batch_id))
        for table in tables:
            if table.change_count() >= warehouse.compact_after:
                table.compact()

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.option(
            "checkpointLocation", warehouse.path(f"checkpoints/{job_name}")
        )
        .outputMode(output_mode)
        .trigger(**trigger)
        .foreachBatch(process_and_compact)
        .start()
    )
