"""Numeric expressions and aggregates."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, nullif, when


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition, treating null conditions as false."""
    labels = [when(condition, label) for label, condition in conditions.items()]
    return coalesce(*labels, lit(otherwise).cast("string"))


def bucket_by_lower_bound(
    value: Column, lower_bounds: Mapping[str, float], otherwise: str
) -> Column:
    """Return the first bucket label where ``value >= bound``. Null maps to ``otherwise``."""
    return first_matching_label(
        {label: value >= bound for label, bound in lower_bounds.items()}, otherwise
    )


def bucket_by_upper_bound(
    value: Column, upper_bounds: Mapping[str, float], otherwise: str
) -> Column:
    """Return the first bucket label where ``value < bound``. Null maps to ``otherwise``."""
    return first_matching_label(
        {label: value < bound for label, bound in upper_bounds.items()}, otherwise
    )


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to ``[low, high]``. Preserves nulls, unlike ``greatest`` and ``least``."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return coalesce(F.sum(value), lit(0))


def rounded_mean(value: Column | str, places: int = 2) -> Column:
    """Compute a group's exact mean of integers or decimals, rounded once, half away from zero.

    ``round(avg(x), 2)`` rounds twice, because ``avg`` of a decimal adds only four digits of scale.
    Integer division avoids the intermediate rounding.
    """
    total = F.sum(value)
    count = F.count(value)
    scale = 10**places
    doubled_total = F.abs(total) * lit(2 * scale).cast(f"decimal({places + 1},0)")
    abs_scaled_mean = call_function(
        "div", doubled_total + count, nullif(count * 2, lit(0))
    )
    scaled_mean = when(total < 0, -abs_scaled_mean).otherwise(abs_scaled_mean)
    return (scaled_mean.cast("decimal(19,0)") / scale).cast(f"decimal(19,{places})")


def format_fixed(value: Column, places: int = 2) -> Column:
    """Format a double to fixed decimal places, rounding its exact binary value half to even."""
    return call_function("format_number", value, lit(f"{0:.{places}f}"))
