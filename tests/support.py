"""Test helpers for comparing results, running SQL over input tables and injecting failures."""

import json
import math
import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.classic import dataframe as classic

INJECTED_FAILURE_MESSAGE = "stopped by the test"


def parse_utc(text: str) -> datetime:
    """Parse a timezone-naive ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dicts of Python values, with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    rows = [tuple(row.values()) for row in collect_dicts(df.select(*columns or ["*"]))]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def read_json_lines(folder: str | Path) -> list[dict]:
    """Read the records from all JSON Lines files under a folder, in file path order."""
    files = sorted(Path(folder).rglob("*.json"))
    return [
        json.loads(line) for path in files for line in path.read_bytes().splitlines()
    ]


def list_parquet_files(folder: str) -> set[Path]:
    """List the Parquet files under a folder. Every write produces new file names."""
    return set(Path(folder).rglob("*.parquet"))


def count_parquet_rows(files: set[Path]) -> int:
    """Return the total row count of the given Parquet files."""
    return sum(pq.read_metadata(path).num_rows for path in files)


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After `collect`, this is the final adaptive (AQE) plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def find_unscalable_operators(df: DataFrame) -> list[str]:
    """Find Cartesian products, nested loop joins and row-at-a-time Python UDFs in the physical plan."""
    return re.findall(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", physical_plan(df)
    )


def reject_unscalable_writes():
    """Return a patch that fails any write whose plan is flagged by `find_unscalable_operators`."""
    get_writer = classic.DataFrame.write.fget

    def get_validated_writer(df: DataFrame):
        assert not find_unscalable_operators(df)
        return get_writer(df)

    return patch.object(classic.DataFrame, "write", property(get_validated_writer))


def inject_failure(
    owner: object,
    method: str,
    call: int = 1,
    counts: Callable[[object], bool] = lambda _: True,
):
    """Return a patch that makes a method raise instead of running on call number `call`.

    Only calls whose first argument satisfies the `counts` predicate are counted.
    """
    original = getattr(owner, method)
    call_counter = count(1)

    def fail_or_delegate(first_arg, *args, **kwargs):
        if counts(first_arg) and next(call_counter) == call:
            raise RuntimeError(INJECTED_FAILURE_MESSAGE)
        return original(first_arg, *args, **kwargs)

    return patch.object(owner, method, fail_or_delegate)


@contextmanager
def stopped_at(owner: object, method: str, call: int = 1) -> Iterator[None]:
    """Patch a method with `inject_failure` and assert that the block raises the injected error."""
    with inject_failure(owner, method, call), pytest.raises(
        RuntimeError, match=INJECTED_FAILURE_MESSAGE
    ):
        yield


def run_sql(sql: str, data_dir: str) -> list[dict]:
    """Run a DuckDB query with every Parquet table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')"
            )
        result = connection.sql(sql)
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def _flatten_values(value) -> list:
    if isinstance(value, dict):
        return [
            leaf
            for name, field in value.items()
            for leaf in (name, *_flatten_values(field))
        ]
    if isinstance(value, list):
        return [
            len(value),
            *[leaf for element in value for leaf in _flatten_values(element)],
        ]
    if isinstance(value, datetime) and value.tzinfo:
        return [value.astimezone(UTC)]
    return [value]


def _row_sort_key(leaves: list) -> tuple:
    rounded_floats = [round(leaf, 6) for leaf in leaves if isinstance(leaf, float)]
    return [
        "" if isinstance(leaf, float) else repr(leaf) for leaf in leaves
    ], rounded_floats


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return type(left) is type(right) and left == right


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that rows match in any order. Column order must match; floats are compared with a tolerance."""
    assert len(actual) == len(expected)
    sorted_results = [
        sorted(map(_flatten_values, rows), key=_row_sort_key)
        for rows in (actual, expected)
    ]
    for actual_row, expected_row in zip(*sorted_results, strict=True):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"\n   got {actual_row}\nwanted {expected_row}"
