"""Check that tables exist, are non-empty and are readable. Failures are reported rather than raised."""

from collections.abc import Sequence

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrilake.sources import files

REPORT_SCHEMA = """
    table_name string, table_exists boolean, row_count bigint, status string, message string, sample_row string
"""


def _build_report_row(
    table_name: str,
    message: str,
    exists: bool = True,
    rows: int | None = None,
    sample: str | None = None,
) -> dict:
    return {
        "table_name": table_name,
        "table_exists": exists,
        "row_count": rows,
        "status": "success" if rows else "warning",
        "message": message,
        "sample_row": sample,
    }


def _build_error_row(table_name: str, error: PySparkException | Py4JJavaError) -> dict:
    condition = error.getCondition() if isinstance(error, PySparkException) else None
    if condition == "PATH_NOT_FOUND":
        return _build_report_row(table_name, "the table does not exist", exists=False)
    if condition == "UNABLE_TO_INFER_SCHEMA":
        return _build_report_row(table_name, "the table has no data files", rows=0)
    reason = str(getattr(error, "java_exception", error)).splitlines()[0]
    return _build_report_row(table_name, f"the table cannot be read: {reason}")


def check_table(spark: SparkSession, data_dir: str, table_name: str) -> dict:
    """Return a table's health report row. The count reads every file footer, and the sample decodes one full row."""
    try:
        df = files.read_table(spark, data_dir, table_name)
        row_count = df.count()
        sample = df.select(F.to_json(F.struct("*"), files.JSON_WITH_NULLS)).first()
    except (PySparkException, Py4JJavaError) as error:
        return _build_error_row(table_name, error)
    if sample is None:
        return _build_report_row(table_name, "the table is empty", rows=0)
    return _build_report_row(
        table_name,
        f"the table holds {row_count} rows",
        rows=row_count,
        sample=sample[0],
    )


def build_health_report(
    spark: SparkSession, data_dir: str, table_names: Sequence[str]
) -> DataFrame:
    """Build a health report with one row per expected table."""
    if not table_names:
        raise ValueError("name at least one table to check")
    report_rows = [
        check_table(spark, data_dir, name) for name in dict.fromkeys(table_names)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(report_rows), REPORT_SCHEMA)
