"""Parquet, JSON and CSV readers and writers. Writers overwrite any existing output in the target folder."""

import gzip
import io
import zlib
from collections.abc import Iterator
from itertools import batched, chain

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from agrilake.session import configure

# By default, Spark truncates timestamps to milliseconds and writes them in the session time zone.
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}
JSON_WITH_NULLS = {**JSON_OPTIONS, "ignoreNullFields": "false"}

# RFC 4180 quoting. The fixed line separator keeps carriage returns inside values from being normalised.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# JSON repeats its keys in every document, so it compresses well even at the fastest level.
GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

# JSON arrays, gzip files and multiline CSV files are not splittable (one task reads each file), so keep them small.
ROWS_PER_JSON_ARRAY = 25_000
ROWS_PER_GZIP_FILE = 50_000
ROWS_PER_CSV_FILE = 500_000


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a single Parquet file or a folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Apply the preferred session settings and read an input table."""
    return configure(spark).read.parquet(table_path(data_dir, name))


def read_file_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType | str,
    file_format: str = "parquet",
    max_batch_bytes: int = 256 << 30,
) -> DataFrame:
    """Stream files recursively from `input_dir`, processing any backlog in size-limited micro-batches."""
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxBytesPerTrigger=max_batch_bytes
    )
    return reader.format(file_format).load(input_dir)


def write_parquet(df: DataFrame, path: str, **options: str) -> DataFrame:
    """Write `df` as Parquet and return a DataFrame backed by the written files."""
    df.write.mode("overwrite").options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_json(
    spark: SparkSession, path: str, schema: StructType | str, whole_files: bool = False
) -> DataFrame:
    """Read JSON Lines or, with `whole_files`, multiline files that each contain one document or array.

    Raises FileNotFoundError if there are no files. A malformed document fails the job that reads it.
    """
    reader = spark.read.schema(schema).options(
        mode="FAILFAST", multiLine=whole_files, timeZone="UTC"
    )
    try:
        df = reader.json(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise FileNotFoundError(f"no JSON files at {path}") from error
    if not df.inputFiles():
        raise FileNotFoundError(f"no JSON files at {path}")
    return df


def write_json(
    df: DataFrame,
    path: str,
    partition_column: str | None = None,
    compressed: bool = False,
) -> None:
    """Write JSON Lines, optionally partitioned by a column and optionally gzip-compressed."""
    writer = df.write.mode("overwrite").options(
        partitionOverwriteMode="static", **JSON_OPTIONS
    )
    if compressed:
        writer = writer.options(maxRecordsPerFile=ROWS_PER_GZIP_FILE, **GZIP_OPTIONS)
    (writer.partitionBy(partition_column) if partition_column else writer).json(path)


def write_json_arrays(
    df: DataFrame, path: str, rows_per_file: int = ROWS_PER_JSON_ARRAY
) -> None:
    """Write gzip files that each contain one JSON array of at most `rows_per_file` rows, without a shuffle."""

    def build_json_arrays(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        documents = chain.from_iterable(
            batch[0].to_numpy(zero_copy_only=False) for batch in batches
        )
        for chunk in batched(documents, rows_per_file):
            yield pa.record_batch({"array": ["[" + ",\n".join(chunk) + "]"]})

    arrays_df = df.select(
        F.to_json(F.struct("*"), JSON_OPTIONS).alias("document")
    ).mapInArrow(build_json_arrays, "array string")
    arrays_df.write.mode("overwrite").options(maxRecordsPerFile=1, **GZIP_OPTIONS).text(
        path
    )


def find_corrupt_gzip_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the `path` of each gzip file under a folder that cannot be fully decompressed."""

    def is_corrupt(content: bytes) -> bool:
        try:
            gzip.open(io.BytesIO(content)).seek(0, io.SEEK_END)
        except (OSError, EOFError, zlib.error):
            return True
        return False

    def select_corrupt_paths(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.select(["path"]).filter(
                [is_corrupt(content.as_py()) for content in batch["content"]]
            )

    files_df = spark.read.format("binaryFile").load(
        path, pathGlobFilter="*.gz", recursiveFileLookup=True
    )
    return files_df.select("path", "content").mapInArrow(
        select_corrupt_paths, "path string"
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with a header, quoting all values so that text round-trips losslessly through `read_csv`."""
    df.write.mode("overwrite").options(
        quoteAll=True, maxRecordsPerFile=ROWS_PER_CSV_FILE, **CSV_OPTIONS
    ).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read files written by `write_csv`. CSV cannot represent null strings, so they are read as empty strings."""
    return (
        spark.read.schema(schema)
        .options(multiLine=True, mode="FAILFAST", **CSV_OPTIONS)
        .csv(path)
        .fillna("")
    )
