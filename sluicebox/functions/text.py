"""String column expressions."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    regexp_replace,
    regexp_substr,
    translate,
    when,
)


def quote_identifier(name: str) -> str:
    """Quote a column name so Spark treats it literally, including dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def empty_to_null(text: Column) -> Column:
    return when(text != "", text)


def is_null_or_empty(text: Column) -> Column:
    """Check whether the string is null or empty. Whitespace-only strings are not empty."""
    return text.isNull() | (text == "")


def first_word(text: Column) -> Column:
    """Return the first word, delimited by Unicode whitespace, or null if there is none."""
    return regexp_substr(text, lit(r"(?U)\S+"))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    lowered = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(text.rlike("[A-Z]"), lowered).otherwise(text)


def extract_digits(text: Column) -> Column:
    """Remove all characters except ASCII digits."""
    return regexp_replace(text, "[^0-9]+", "")


def fill_template(template: str) -> Column:
    """Replace each ``{column}`` placeholder with its value; nulls render as empty strings."""
    parts = []
    for text, column, _, _ in string.Formatter().parse(template):
        parts += [lit(text), col(column)] if column else [lit(text)]
    return concat_ws("", *parts)
