"""Audit columns for warehouse loads."""

from datetime import datetime

from pyspark.sql import DataFrame

from agrilake.functions.structs import aliased_columns

SYNC_INTERVAL_MIN = 60
AUDIT_COLUMNS = "warehouse_load_time timestamp, load_mode string, sync_interval_min int"


def with_load_audit(
    df: DataFrame,
    as_of: datetime,
    load_mode: str = "incremental",
    sync_interval_min: int = SYNC_INTERVAL_MIN,
) -> DataFrame:
    """Add audit columns for the load time, load mode and sync interval."""
    return df.select(
        "*",
        *aliased_columns(
            warehouse_load_time=as_of,
            load_mode=load_mode,
            sync_interval_min=sync_interval_min,
        )
    )
