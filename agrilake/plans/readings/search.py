"""Run multiple searches over the readings collection in a single scan."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agrilake.functions.structs import build_struct
from agrilake.functions.times import as_instant, may_be_since, parse_instant
from agrilake.operators.ranking import top_per_key
from agrilake.operators.reuse import with_columns_once
from agrilake.plans.readings.collection import (
    MEASURES,
    clock_column,
    is_of,
    with_measures,
)

# Take each search's top N per salt bucket first, so a broad search does not send all its matches to one task.
_NUM_BUCKETS = 256


@dataclass(frozen=True)
class Search:
    """A query for the latest `limit` readings by `measurement` or `ingest` time. Unset filters match every row."""

    search_id: int
    clock: str = "measurement"
    limit: int = 50
    farm_id: str | None = None
    device_id: str | None = None
    since: datetime | str | None = None
    strictly_after: bool = False

    def may_match(self) -> Column:
        """Return a pushdown predicate on stored columns that selects a superset of the matching rows."""
        id_filter = is_of(self.farm_id, self.device_id)
        if self.since is None:
            return id_filter
        start = as_instant(self.since)
        return id_filter & (
            F.col("ingested_at") >= start
            if self.clock == "ingest"
            else may_be_since(F.col("ts"), start)
        )

    def time_of_match(self) -> Column:
        """Return the timestamp selected by `clock`, or null if the reading does not match."""
        timestamp = F.col(clock_column(self.clock))
        is_match = self.may_match()
        if self.since is not None:
            is_match &= (
                timestamp > as_instant(self.since)
                if self.strictly_after
                else timestamp >= as_instant(self.since)
            )
        return F.when(is_match, timestamp)


def run_searches(readings: DataFrame, searches: Sequence[Search]) -> DataFrame:
    """Return up to `limit` matches per search, ranked from 1 by descending timestamp and id."""
    if not searches or len({search.search_id for search in searches}) < len(searches):
        raise ValueError("give at least one search, and each search an id of its own")
    candidates = readings.filter(
        reduce(or_, [search.may_match() for search in searches])
    )
    parsed = with_measures(
        with_columns_once(candidates, measured_at=parse_instant(F.col("ts")))
    )
    search_structs = [
        build_struct(
            search_id=search.search_id,
            most=search.limit,
            clock_time=search.time_of_match(),
        )
        for search in searches
    ]
    matches = parsed.select(
        "doc_id", "device_id", "farm_id", *MEASURES, F.inline(F.array(*search_structs))
    )
    matches = matches.dropna(subset="clock_time").withColumn(
        "share", F.pmod("doc_id", _NUM_BUCKETS)
    )

    order = [F.desc("clock_time"), F.desc("doc_id")]
    max_limit = max(search.limit for search in searches)
    for keys in (["search_id", "share"], ["search_id"]):
        matches = top_per_key(matches, keys, order, max_limit, "recency_rank").filter(
            "recency_rank <= most"
        )
    return matches.select(
        "search_id",
        "recency_rank",
        "doc_id",
        "device_id",
        "farm_id",
        "clock_time",
        *MEASURES
    )
