"""Column expressions for dates and TIMESTAMP_NTZ values.

Several built-in functions first convert TIMESTAMP_NTZ to the session time zone, which shifts
times that fall in a daylight saving gap. These expressions avoid that conversion.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    floor,
    format_string,
    hour,
    minute,
    timestamp_seconds,
    trunc,
    when,
)

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _seconds_between(start: Column, end: Column) -> Column:
    return (end - start).cast("decimal(20, 6)")


def millis_between(start: Column, end: Column) -> Column:
    """Return the milliseconds elapsed from `start` to `end`, rounded down."""
    return floor(_seconds_between(start, end) * 1000).cast("bigint")


def to_epoch_minute(timestamp: Column) -> Column:
    """Convert `timestamp` to minutes since the Unix epoch, rounded down."""
    return floor(_seconds_between(expr(_EPOCH), timestamp) / 60).cast("bigint")


def from_epoch_minute(epoch_minute: Column) -> Column:
    """Return the timestamp at the start of `epoch_minute`."""
    return expr(_EPOCH) + expr("INTERVAL 1 MINUTE") * epoch_minute


def to_utc_instant(timestamp: Column) -> Column:
    """Interpret a date or TIMESTAMP_NTZ as UTC, since watermarks require the TIMESTAMP type."""
    return timestamp_seconds(
        _seconds_between(expr(_EPOCH), timestamp.cast("timestamp_ntz"))
    )


def format_timestamp(timestamp: Column) -> Column:
    """Format `timestamp` as yyyy-MM-dd:HHmm."""
    time_suffix = format_string(":%02d%02d", hour(timestamp), minute(timestamp))
    return concat(timestamp.cast("date").cast("string"), time_suffix)


def parse_strict_date(text: Column) -> Column:
    """Parse `text` as a strict yyyy-MM-dd date, returning null for anything else."""
    return when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before `day`."""
    return trunc(day, "week")
