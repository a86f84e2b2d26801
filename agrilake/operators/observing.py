"""Counting rows as they pass on their way to a write, instead of reading them a second time."""

from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


def observe_count(
    rows: DataFrame, condition: Column | bool = True
) -> tuple[DataFrame, Callable[[], int]]:
    """The rows, and a function that says how many met the condition. Call it after an action on the rows.

    If a later step leaves no rows, adaptive execution discards the counter with its stage; they are then counted anew.
    No sort may follow before the next shuffle, as its sampling would pass the rows a second time.
    """
    observation = Observation()

    def count() -> int:
        try:
            return observation.get["rows"]
        except (KeyError, Py4JJavaError):
            return rows.filter(F.lit(condition)).count()

    return rows.observe(observation, F.count_if(F.lit(condition)).alias("rows")), count
