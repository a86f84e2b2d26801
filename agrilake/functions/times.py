"""Strict timestamp parsing and UTC calendar arithmetic.

All functions are independent of the session time zone. Column parsers return null for invalid input instead of raising.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
GRAINS = ("day", "week", "month")

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_DATETIME_PATTERN = rf"{_DATE_PATTERN}T\d\d:\d\d:\d\d(?:\.\d+)?"
_OFFSET_PATTERN = r"[+-](?:[01]\d|2[0-3]):[0-5]\d"


def as_instant(value: datetime | str) -> datetime:
    """Convert an ISO string or datetime parameter to a datetime, raising `ValueError` if it has no time zone."""
    instant = datetime.fromisoformat(value) if isinstance(value, str) else value
    if instant.tzinfo is None:
        raise ValueError(f"time {value!r} has no zone")
    return instant


def parse_utc_instant(text: Column) -> Column:
    """Parse `YYYY-MM-DDTHH:MM:SS[.fraction]Z` as a timestamp."""
    return F.when(text.rlike(rf"\A{_DATETIME_PATTERN}Z\z"), text.try_cast("timestamp"))


def parse_instant(text: Column) -> Column:
    """Parse `YYYY-MM-DDTHH:MM:SS[.fraction]` followed by `Z` or a UTC offset as a timestamp.

    Spark's cast rejects offsets beyond 18 hours, which the format allows, so those are subtracted separately.
    """
    local_as_utc = F.concat(F.left(text, F.length(text) - 6), F.lit("Z")).try_cast(
        "timestamp"
    )
    offset_minutes = (
        F.right(text, F.lit(6)).try_cast("interval hour to minute").cast("bigint")
    )
    adjusted = F.timestamp_micros(
        F.unix_micros(local_as_utc) - offset_minutes * (60 * MICROS_PER_SECOND)
    )
    return F.when(
        text.rlike(rf"\A{_DATETIME_PATTERN}(?:Z|{_OFFSET_PATTERN})\z"),
        F.coalesce(text.try_cast("timestamp"), adjusted),
    )


def parse_date(text: Column) -> Column:
    """Parse a strict `YYYY-MM-DD` string as a date."""
    return F.when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_local_minute(text: Column) -> Column:
    """Parse a strict `YYYY-MM-DDTHH:MM` string as a timestamp without time zone."""
    return F.when(
        text.rlike(rf"\A{_DATE_PATTERN}T\d\d:\d\d\z"), text.try_cast("timestamp_ntz")
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds elapsed from `start` to `end`, using integer arithmetic to stay exact for any span."""
    return F.call_function(
        "div", F.unix_micros(end) - F.unix_micros(start), F.lit(MICROS_PER_SECOND)
    )


def floor_instant(instant: Column, seconds: int = 1) -> Column:
    """Round the timestamp down to a multiple of `seconds` since the epoch."""
    epoch_seconds = F.unix_seconds(instant)
    return F.timestamp_seconds(epoch_seconds - F.pmod(epoch_seconds, seconds))


def utc_hour(instant: Column) -> Column:
    """Truncate the timestamp to the UTC hour."""
    return floor_instant(instant, SECONDS_PER_HOUR)


def utc_date(instant: Column) -> Column:
    """Return the timestamp's date in UTC."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def _format_iso_utc(epoch_micros: Column) -> Column:
    """Format as `YYYY-MM-DDTHH:MM:SS[.fraction]Z` without trailing zeros in the fraction.

    Avoids `date_format`, which uses the session time zone.
    """
    utc_ntz = F.timestamp_add(
        "MICROSECOND", epoch_micros, F.expr("TIMESTAMP_NTZ '1970-01-01'")
    )
    return F.concat(
        F.replace(utc_ntz.cast("string"), F.lit(" "), F.lit("T")), F.lit("Z")
    )


def iso_seconds(instant: Column) -> Column:
    """Format the timestamp as `YYYY-MM-DDTHH:MM:SSZ`, truncating to seconds."""
    return _format_iso_utc(F.unix_seconds(instant) * MICROS_PER_SECOND)


def iso_millis(instant: Column) -> Column:
    """Format the timestamp as `YYYY-MM-DDTHH:MM:SS.mmmZ`, truncating to milliseconds."""
    # Add one microsecond to preserve trailing zeros, then strip it from the formatted string.
    return F.replace(
        _format_iso_utc(F.unix_millis(instant) * 1000 + 1), F.lit("001Z"), F.lit("Z")
    )


def may_be_since(text: Column, start: datetime) -> Column:
    """Build a cheap prefilter that keeps every ISO timestamp string at or after `start`, regardless of offset.

    Unlike a comparison of parsed timestamps, this predicate is pushed down to the scan and skips old row groups.
    """
    return text >= (start.astimezone(UTC) - timedelta(days=1)).date().isoformat()


def explode_periods(day: Column) -> Column:
    """Explode a date into (grain, period_start) rows for its day, week and month. Weeks start on Monday."""
    starts = {grain: day if grain == "day" else F.trunc(day, grain) for grain in GRAINS}
    return F.inline(
        F.array(
            *[
                F.struct(F.lit(g).alias("grain"), start.alias("period_start"))
                for g, start in starts.items()
            ]
        )
    )


def year_before(day: Column) -> Column:
    """Return the same date one year earlier, mapping 29 February to 1 March."""
    return F.date_add(F.add_months(F.trunc(day, "month"), -12), F.dayofmonth(day) - 1)


def month_label(day: Column) -> Column:
    """Format the date as a month label, e.g. `Mar 2026`."""
    return F.date_format(day, "MMM yyyy")
