"""Expressions for ``timestamp_ntz`` columns.

``date_format`` and ``date_trunc`` convert through the session time zone, which shifts timestamps
that fall in a daylight saving gap. These helpers avoid that conversion.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    expr,
    hour,
    lit,
    replace,
    rpad,
    substring_index,
    timestamp_add,
    translate,
    when,
)


def to_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def timestamp_ntz_literal(dt: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal from a datetime, normalized to UTC."""
    return lit(to_utc(dt).replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def start_of_hour(time: Column) -> Column:
    return timestamp_add("HOUR", hour(time), time.cast("date").cast("timestamp_ntz"))


def format_utc(time: Column, separator: str = "T") -> Column:
    """Format a UTC timestamp as ISO 8601, with six fractional digits unless all are zero."""
    text = replace(time.cast("string"), lit(" "), lit(separator))
    padded = when(
        text.contains("."), rpad(text, len("yyyy-MM-ddTHH:mm:ss.SSSSSS"), "0")
    )
    return concat(padded.otherwise(text), lit("+00:00"))


def compact_stamp(time: Column) -> Column:
    """Format a timestamp as ``yyyyMMdd_HHmmss``, dropping fractional seconds."""
    return translate(substring_index(time.cast("string"), ".", 1), " -:", "_")


def epoch_micros(time: Column) -> Column:
    """Convert a UTC timestamp to microseconds since the Unix epoch."""
    seconds = (time - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")).cast("decimal(19,6)")
    return (seconds * 1_000_000).cast("long")


def epoch_millis(time: Column) -> Column:
    """Like :func:`epoch_micros`, but in milliseconds, truncated toward zero."""
    return call_function("div", epoch_micros(time), lit(1000))
