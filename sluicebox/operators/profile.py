"""Column profiling with exact statistics."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    length,
    lit,
    positive,
    unix_date,
    when,
)
from pyspark.sql.types import NumericType

from sluicebox.execution import create_small_df
from sluicebox.functions.parsing import parse_number
from sluicebox.functions.text import quote_identifier
from sluicebox.functions.times import epoch_micros
from sluicebox.operators.combine import aggregate_columns
from sluicebox.operators.quantiles import summarize_columns
from sluicebox.operators.ranking import top_per_group

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
QUARTILE_COLUMNS = [
    f"quantiles[{index}] AS {name}" for index, name in enumerate(QUARTILES)
]


def numeric_columns(df: DataFrame) -> list[str]:
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def describe(
    df: DataFrame, columns: Sequence[str] | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Return count, mean, standard deviation, min, max and exact quartiles per group and column.

    Defaults to all numeric columns and ignores null and NaN. Explicitly listed string columns are
    parsed as plain numbers, and are omitted for any group in which they contain non-numeric text.
    """
    columns = columns or [name for name in numeric_columns(df) if name not in by]
    string_columns = [
        name for name, sql_type in df.dtypes if name in columns and sql_type == "string"
    ]
    parsed_df = df.withColumns(
        {name: _number_or_nan(col(quote_identifier(name))) for name in string_columns}
    )
    summary_df = summarize_columns(parsed_df, columns, list(QUARTILES.values()), by)
    numeric_df = summary_df.filter(
        ~col("column_name").isin(string_columns) | (col("nan_count") == 0)
    )
    stat_exprs = [
        "value_count",
        "mean",
        "stddev",
        "minimum",
        *QUARTILE_COLUMNS,
        "maximum",
    ]
    return numeric_df.selectExpr(*by, "column_name", *stat_exprs)


def count_rows(df: DataFrame) -> DataFrame:
    """Return one row with ``row_count``, ``distinct_rows`` and ``missing_values`` over all columns."""
    null_count_sql = " + ".join(
        f"int({quote_identifier(name)} IS NULL)" for name in df.columns
    )
    distinct_df = df.groupBy(*map(quote_identifier, df.columns)).agg(
        F.count("*").alias("_copies")
    )
    return distinct_df.selectExpr(
        "coalesce(sum(_copies), 0) AS row_count",
        "count(*) AS distinct_rows",
        f"coalesce(sum(_copies * ({null_count_sql})), 0) AS missing_values",
    )


def count_column_values(df: DataFrame, empty_is_missing: bool = True) -> DataFrame:
    """Return the row count, non-missing count and distinct non-missing count for each column.

    Nulls and, by default, empty strings count as missing. All columns share one scan and one
    shuffle, whose rows are kept narrow by using one field per data type rather than per column.
    """
    types = list(dict.fromkeys(sql_type for _, sql_type in df.dtypes))
    slots = [f"slot_{index}" for index in range(len(types))]

    def build_struct_sql(ordinal: int, name: str, sql_type: str) -> str:
        value = quote_identifier(name)
        if sql_type == "string" and empty_is_missing:
            value = f"nullif({value}, '')"
        slot_exprs = [
            value if slot_type == sql_type else f"CAST(NULL AS {slot_type})"
            for slot_type in types
        ]
        fields = ", ".join(
            f"{expr} AS {slot}" for expr, slot in zip(slot_exprs, slots, strict=True)
        )
        return f"struct({ordinal} AS column_no, {fields})"

    structs_sql = ", ".join(
        build_struct_sql(ordinal, *column)
        for ordinal, column in enumerate(df.dtypes, 1)
    )
    not_null_sql = " OR ".join(f"{slot} IS NOT NULL" for slot in slots)
    value_counts_df = (
        df.selectExpr(f"inline(array({structs_sql}))")
        .groupBy("column_no", *slots)
        .count()
    )
    totals_df = value_counts_df.groupBy("column_no").agg(
        F.expr("sum(count) AS row_count"),
        F.expr(f"sum(if({not_null_sql}, count, 0)) AS present_count"),
        F.expr(f"count_if({not_null_sql}) AS distinct_count"),
    )
    column_ordinals = [(name, ordinal) for ordinal, name in enumerate(df.columns, 1)]
    names_df = create_small_df(
        df.sparkSession, column_ordinals, "column_name string, column_no int"
    )
    profile_df = names_df.join(totals_df, "column_no", "left").fillna(0)
    return profile_df.select("column_name", *totals_df.columns)


def compute_control_totals(df: DataFrame) -> DataFrame:
    """Return exact counts and a control total per column, for reconciling two copies of a table.

    Totals use the length of strings, days since the Unix epoch for dates, and microseconds since
    the epoch for timestamps. Empty strings are not treated as missing.
    """
    converters = {"string": length, "date": unix_date, "timestamp_ntz": epoch_micros}
    numeric_exprs = [
        converters.get(sql_type, positive)(col(quote_identifier(name)))
        .cast("decimal(28,2)")
        .alias(name)
        for name, sql_type in df.dtypes
    ]
    totals_df = aggregate_columns(
        df.select(*numeric_exprs), df.columns, total="coalesce(sum({0}), 0)"
    )
    return (
        count_column_values(df, empty_is_missing=False)
        .join(totals_df, "column_name")
        .withColumn("present_count", F.expr("row_count - present_count"))
        .withColumnRenamed("present_count", "null_count")
    )


def most_frequent_values(
    df: DataFrame, columns: Sequence[str], count: int = 5
) -> DataFrame:
    """Return each string column's ``count`` most frequent non-empty values; ties sort ascending."""
    values_df = df.unpivot([], list(columns), "column_name", "top_value").filter(
        "top_value != ''"
    )
    counts_df = values_df.groupBy("column_name", "top_value").agg(
        F.count("*").alias("frequency")
    )
    top_df = top_per_group(
        counts_df, ["column_name"], count, [desc("frequency"), "top_value"]
    )
    return top_df.select("column_name", "place", "top_value", "frequency")


def compute_iqr_bounds(
    df: DataFrame, column: str, multiplier: float = 1.5
) -> tuple[float, float] | None:
    """Return ``(Q1 - multiplier * IQR, Q3 + multiplier * IQR)``, or None if there are no values."""
    q1, q3 = describe(df, [column]).select("q25", "q75").first()
    if q1 is None:
        return None
    return q1 - multiplier * (q3 - q1), q3 + multiplier * (q3 - q1)


def _number_or_nan(text: Column) -> Column:
    return when(text != "", coalesce(parse_number(text), lit(math.nan)))
