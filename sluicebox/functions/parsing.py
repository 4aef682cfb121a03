"""Strict string parsers that return null for invalid input instead of raising.

Spark's casts are too lenient for ingestion (``2024`` as a date, ``1e3`` as an amount), so each
parser validates the format first and relies on the cast only for calendar and range checks.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_substr, timestamp_add, when
from pyspark.sql.types import DataType

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIMESTAMP_NTZ = _DATE + r"[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
_OFFSET = r"Z|[+-](?:0\d|1[0-5]):[0-5]\d"
_INTEGER = r" *+[+-]?\d++ *+"
_PLAIN_NUMBER = r" *+[+-]?\d++(?:\.\d++)? *+"
_NUMERIC_LITERAL = r" *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+"


def matches(text: Column, pattern: str) -> Column:
    """Check for a full-string match. Avoids ``$``, which would accept a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_date(text: Column) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format."""
    return when(matches(text, _DATE), text.try_cast("date"))


def parse_month(text: Column) -> Column:
    """Extract ``yyyy-MM`` from a date string that :func:`parse_date` accepts."""
    return when(parse_date(text).isNotNull(), text.substr(1, 7))


def is_invalid_date(text: Column) -> Column:
    """Check whether the string is non-null but not a valid date."""
    return text.isNotNull() & parse_date(text).isNull()


def parse_timestamp_ntz(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as ``timestamp_ntz``.

    Accepts a ``T`` separator and up to six fractional digits. A trailing ``Z`` or UTC offset is
    accepted but ignored, as when a database loads a timestamp column without a time zone.
    """
    timestamp_str = regexp_substr(text, lit(rf"\A{_TIMESTAMP_NTZ}(?=(?:{_OFFSET})?\z)"))
    return timestamp_str.try_cast("timestamp_ntz")


def parse_timestamp_utc(text: Column) -> Column:
    """Like :func:`parse_timestamp_ntz`, but apply the offset to normalize to UTC."""
    offset_minutes = text.substr(-5, 2).try_cast("int") * 60 + text.substr(
        -2, 2
    ).try_cast("int")
    sign = text.substr(-6, 1)
    utc_adjustment = (
        when(sign == "+", -offset_minutes)
        .when(sign == "-", offset_minutes)
        .otherwise(0)
    )
    return timestamp_add("MINUTE", utc_adjustment, parse_timestamp_ntz(text))


def parse_integer(text: Column, data_type: DataType | str = "bigint") -> Column:
    """Parse an optionally signed integer that fits ``data_type``, allowing surrounding spaces."""
    return when(matches(text, _INTEGER), text.try_cast(data_type))


def is_plain_number(text: Column) -> Column:
    """Check whether the string is digits with an optional sign and optional fractional part."""
    return matches(text, _PLAIN_NUMBER)


def parse_number(text: Column, data_type: DataType | str = "double") -> Column:
    """Parse a plain number that fits ``data_type``; decimals are rounded half away from zero."""
    return when(is_plain_number(text), text.try_cast(data_type))


def is_numeric_literal(text: Column) -> Column:
    """Check whether the string is a numeric literal, including ``.5``, ``5.`` and ``5e-1``."""
    return matches(text, _NUMERIC_LITERAL)


def parse_double(text: Column) -> Column:
    """Parse a numeric literal as a double."""
    return when(is_numeric_literal(text), text.try_cast("double"))
