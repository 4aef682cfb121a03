"""Dynamic count pivots whose output columns depend on the data."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from sluicebox.errors import DataQualityError
from sluicebox.execution import checkpoint
from sluicebox.functions.text import quote_identifier


def pivot_count(
    df: DataFrame, index_col: str, pivot_col: str, value_col: str
) -> DataFrame:
    """Count non-null ``value_col`` values, grouped by ``index_col`` and pivoted on ``pivot_col``.

    Rows missing either key are dropped. A cell is 0 if all of its values are null, and null if it
    has no rows.
    """
    counts_df = df.groupBy(index_col, pivot_col).agg(count(value_col).alias("_count"))
    return pivot_wide(counts_df, index_col, pivot_col, "_count")


def pivot_wide(
    df: DataFrame, index_col: str, pivot_col: str, value_col: str
) -> DataFrame:
    """Pivot aggregated rows to wide format, with a column per ``pivot_col`` value in ascending order.

    Exceeding ``spark.sql.pivotMaxValues`` raises an error rather than dropping columns.
    """
    df = checkpoint(df.dropna(subset=[index_col, pivot_col]))
    max_values = int(df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    pivot_values = [
        row[0]
        for row in df.select(pivot_col)
        .distinct()
        .orderBy(pivot_col)
        .take(max_values + 1)
    ]
    if len(pivot_values) > max_values:
        raise DataQualityError(
            f"{pivot_col} has more than spark.sql.pivotMaxValues ({max_values}) values"
        )
    if not pivot_values:
        return df.select(index_col)
    wide_df = df.groupBy(index_col).pivot(pivot_col, pivot_values).agg(F.sum(value_col))
    return wide_df.toDF(*_unique_column_names([index_col, *pivot_values]))


def unpivot_counts(
    wide_df: DataFrame, index_col: str, pivot_col: str, value_col: str
) -> DataFrame:
    """Reverse :func:`pivot_wide` for counts, returning one row per cell, including null cells."""
    count_columns = [
        quote_identifier(name) for name in wide_df.columns if name != index_col
    ]
    if not count_columns:
        return wide_df.limit(0).selectExpr(
            index_col, f"'' AS {pivot_col}", f"0L AS {value_col}"
        )
    return wide_df.unpivot([index_col], count_columns, pivot_col, value_col)


def _unique_column_names(values: Sequence[Any]) -> list[str]:
    """Convert values to column names that are unique under Spark's case-insensitive resolution."""
    names: dict[str, str] = {}
    for value in values:
        name = str(value).removesuffix(".0") if isinstance(value, float) else str(value)
        while name.lower() in names:
            name += "_"
        names[name.lower()] = name
    return list(names.values())
