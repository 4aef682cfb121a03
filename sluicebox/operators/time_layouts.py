"""Parse timestamp columns whose format is unknown and may vary between files."""

import json
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    lower,
    lpad,
    min_by,
    regexp_like,
    regexp_replace,
    split,
    upper,
    when,
)

from sluicebox.functions.parsing import matches, parse_timestamp_utc
from sluicebox.operators.joins import lookup


class TimeFormat(NamedTuple):
    """A timestamp component's format, its regex, and a replacement giving pipe-delimited fields."""

    layout: str
    pattern: str
    rewrite: str


_MONTHS = "jan feb mar apr may jun jul aug sep oct nov dec".split()
_MONTH_PATTERN = f"((?i:{'|'.join(_MONTHS)}))[A-Za-z]{{0,6}}"

# Fields: year, month and day. Listed in priority order, so an ambiguous date such as 01/02/2024 is
# parsed month-first. Days, months and hours may have one or two digits.
DATE_FORMATS = (
    TimeFormat("yyyy-MM-dd", r"(\d{4})-(\d\d?)-(\d\d?)", "$1|$2|$3|"),
    TimeFormat("yyyy/MM/dd", r"(\d{4})/(\d\d?)/(\d\d?)", "$1|$2|$3|"),
    TimeFormat("yyyy.MM.dd", r"(\d{4})\.(\d\d?)\.(\d\d?)", "$1|$2|$3|"),
    TimeFormat("yyyyMMdd", r"(\d{4})(\d\d)(\d\d)", "$1|$2|$3|"),
    TimeFormat("MM/dd/yyyy", r"(\d\d?)/(\d\d?)/(\d{4})", "$3|$1|$2|"),
    TimeFormat("dd/MM/yyyy", r"(\d\d?)/(\d\d?)/(\d{4})", "$3|$2|$1|"),
    TimeFormat("MM-dd-yyyy", r"(\d\d?)-(\d\d?)-(\d{4})", "$3|$1|$2|"),
    TimeFormat("dd-MM-yyyy", r"(\d\d?)-(\d\d?)-(\d{4})", "$3|$2|$1|"),
    TimeFormat("dd.MM.yyyy", r"(\d\d?)\.(\d\d?)\.(\d{4})", "$3|$2|$1|"),
    TimeFormat("dd MMM yyyy", rf"(\d\d?) {_MONTH_PATTERN} (\d{{4}})", "$3|$2|$1|"),
    TimeFormat("MMM dd, yyyy", rf"{_MONTH_PATTERN} (\d\d?), (\d{{4}})", "$3|$1|$2|"),
)
SEPARATOR_FORMATS = (TimeFormat(" ", " ", ""), TimeFormat("'T'", "T", ""))
# Fields: hour, minutes and seconds, and AM/PM marker.
TIME_FORMATS = (
    TimeFormat("HH:mm:ss.S", r"(\d\d?)(:\d\d:\d\d\.\d{1,6})\d{0,3}()", "$4|$5|$6|"),
    TimeFormat("HH:mm:ss", r"(\d\d?)(:\d\d:\d\d)()", "$4|$5|$6|"),
    TimeFormat("HH:mm", r"(\d\d?)(:\d\d)()", "$4|$5:00|$6|"),
    TimeFormat(
        "hh:mm:ss a", r"(0?[1-9]|1[0-2])(:\d\d:\d\d) ?([AaPp])[Mm]", "$4|$5|$6|"
    ),
    TimeFormat("hh:mm a", r"(0?[1-9]|1[0-2])(:\d\d) ?([AaPp])[Mm]", "$4|$5:00|$6|"),
)
ZONE_FORMATS = (
    TimeFormat("XXX", r"(Z|[+-]\d\d:\d\d)", "$7"),
    TimeFormat("XX", r"([+-]\d\d)(\d\d)", "$7:$8"),
    TimeFormat("X", r"([+-]\d\d)", "$7:00"),
    TimeFormat("", "", ""),
)
MIDNIGHT = TimeFormat("", "", "0|:00:00||")


def infer_and_parse_timestamps(
    df: DataFrame, column: str, group_by: str, order_by: str, out_col: str
) -> DataFrame:
    """Add each group's inferred format as ``layout`` and the parsed UTC timestamp as ``out_col``.

    The format is inferred from the first value in the group that looks like a timestamp. Values in
    any other format parse to null. Timestamps without an offset are assumed to be UTC.
    """
    text = col(column)
    time_regex = f"{_alternation_pattern(SEPARATOR_FORMATS)}{_alternation_pattern(TIME_FORMATS)}{_alternation_pattern(ZONE_FORMATS)}"
    candidates = df.filter(
        matches(text, f"{_alternation_pattern(DATE_FORMATS)}(?:{time_regex})?")
    )
    first_values = candidates.groupBy(group_by).agg(
        min_by(text, order_by).alias(column)
    )
    inferred_formats = first_values.select(group_by, _guess(text).alias("_guess"))
    joined = lookup(df, inferred_formats, [group_by], nulls_match=True, derived=True)
    # Use separate projections so that each intermediate expression is evaluated only once.
    joined = joined.withColumn(out_col, _extract_fields(text, col("_guess")))
    joined = joined.withColumn(out_col, _to_iso_string(col(out_col)))
    return joined.select(
        *df.columns, "_guess.layout", parse_timestamp_utc(col(out_col)).alias(out_col)
    )


def _guess(text: Column) -> Column:
    """Return the first format that parses ``text``, or the first regex match for invalid dates."""
    times = [
        _concat_formats(sep, time, zone)
        for sep in SEPARATOR_FORMATS
        for time in TIME_FORMATS
        for zone in ZONE_FORMATS
    ]
    start = TimeFormat("", r"\A", "")
    end = TimeFormat("", r"\z", "")
    formats = [
        _concat_formats(start, date, time, end)
        for date in DATE_FORMATS
        for time in (*times, MIDNIGHT)
    ]
    schema = "array<struct<layout: string, pattern: string, rewrite: string>>"
    formats_col = from_json(lit(json.dumps([fmt._asdict() for fmt in formats])), schema)
    matching = F.filter(formats_col, lambda fmt: regexp_like(text, fmt["pattern"]))

    def can_parse(fmt: Column) -> Column:
        return parse_timestamp_utc(
            _to_iso_string(_extract_fields(text, fmt))
        ).isNotNull()

    return coalesce(get(F.filter(matching, can_parse), 0), get(matching, 0))


def _extract_fields(text: Column, fmt: Column) -> Column:
    delimited = regexp_replace(text, fmt["pattern"], fmt["rewrite"])
    return when(regexp_like(text, fmt["pattern"]), split(lower(delimited), r"\|"))


def _to_iso_string(fields: Column) -> Column:
    year, month, day, hour, mm_ss, am_pm, tz = (
        get(fields, index) for index in range(7)
    )
    month = coalesce(month.try_cast("long"), array_position(lit(_MONTHS), month))
    hour = hour.cast("int")
    hour = (
        when(am_pm == "", hour).when(am_pm == "a", hour % 12).otherwise(hour % 12 + 12)
    )
    month, day, hour = (
        lpad(number.cast("string"), 2, "0") for number in (month, day, hour)
    )
    return concat(
        year, lit("-"), month, lit("-"), day, lit(" "), hour, mm_ss, upper(tz)
    )


def _concat_formats(*parts: TimeFormat) -> TimeFormat:
    return TimeFormat(*map("".join, zip(*parts, strict=True)))


def _alternation_pattern(formats: tuple[TimeFormat, ...]) -> str:
    return f"(?:{'|'.join(fmt.pattern for fmt in formats)})"
