"""Spark session settings that the jobs rely on."""

import sys

from pyspark import cloudpickle
from pyspark.sql import SparkSession

PREFERRED_SETTINGS = {
    # Duplicate keys in an object are valid JSON; the last value wins.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Optimize skewed joins even if it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Allow adaptive query execution (AQE) to coalesce and split partitions of cached DataFrames too.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Unlike INT96, this encoding has Parquet statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # The JVM does not JIT-compile larger methods, so falling back from whole-stage codegen is faster above this limit.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Rows may contain large strings, and Python workers hold several copies of each batch in memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

# These can only be set before the session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Above 2000 shuffle partitions Spark averages block sizes, which would hide data skew from AQE.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Capturing the Python call site of every column expression makes plan construction several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One load generates more classes than the default cache size of 100, which would force recompilation on every load.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the preferred settings to a session without overriding explicitly set values.

    The few Python functions that run in tasks are pickled by value, so executors do not need this package installed.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__package__])
    for name, value in PREFERRED_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. If `master` is omitted, it is left to spark-submit."""
    builder = SparkSession.builder.appName("agrilake").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())
