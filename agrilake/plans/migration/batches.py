"""Assign readings to numbered ingest batches."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrilake.functions.text import zero_padded
from agrilake.operators.ranking import number_rows, with_duplicate_salt


def assign_batches(
    readings: DataFrame, run_date: date, batch_size: int = 10
) -> DataFrame:
    """Add `seq_no` (in reading ID order) and a batch ID to file-backed readings. Only the last batch may be partial."""
    if batch_size < 1:
        raise ValueError("batch_size must be at least 1")
    batch_number = zero_padded(F.expr(f"(seq_no - 1) div {batch_size}"), 4)
    batch_id = F.concat(F.lit(f"BATCH-{run_date.isoformat()}-"), batch_number)
    numbered = number_rows(
        with_duplicate_salt(readings, "copy"), ["reading_id", "copy"], "seq_no"
    )
    return numbered.select(
        "seq_no", *readings.columns, batch_id.alias("ingest_batch_id")
    )
