"""Batch jobs, with one package per domain.

In each package, `queries` holds the entry points. They take a SparkSession and the input table folder, and jobs
that write output also take the warehouse folder `root` and run timestamp `as_of` as keyword arguments. `sql` holds
equivalent DuckDB reference queries, which the tests use to verify job results.
"""

from datetime import UTC, datetime

# Default run timestamp. Jobs never read the system clock, so reruns are deterministic.
DEFAULT_AS_OF = datetime(2026, 7, 1, tzinfo=UTC)
