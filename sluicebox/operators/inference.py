"""Infer the types of untyped string columns by scanning all of their values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, lit, struct, when

from sluicebox.functions.parsing import is_numeric_literal
from sluicebox.functions.text import quote_identifier
from sluicebox.operators.combine import aggregate_columns

# Maps each inferred type to its SQL storage type, ordered from narrowest to widest.
STORAGE_TYPES = {"integer": "bigint", "number": "double", "text": "string"}


def infer_types(df: DataFrame) -> DataFrame:
    """Return one row per string column with the narrowest type that fits all its non-null values.

    Columns with no non-null values are inferred as ``number``. ``total`` is a control total: the
    sum of values for a numeric column, or the sum of string lengths for a text column.
    """

    def with_type_rank(name: str) -> Column:
        value = col(quote_identifier(name))
        is_integer = ~value.contains(".") & value.try_cast("bigint").isNotNull()
        type_rank = (
            when(~is_numeric_literal(value), 2)
            .when(is_integer, 0)
            .when(value.isNotNull(), 1)
        )
        return struct(value.alias("text"), type_rank.alias("kind")).alias(name)

    # `kind` is the index of a value's type in STORAGE_TYPES, so its maximum gives the column type.
    summary_df = aggregate_columns(
        df.select(*map(with_type_rank, df.columns)),
        df.columns,
        inferred_type=f"array{tuple(STORAGE_TYPES)}[coalesce(max({{0}}.kind), 1)]",
        present_count="count({0}.text)",
        missing_count="count(*) - count({0}.text)",
        total="""if(max({0}.kind) = 2,
                    sum(length({0}.text)),
                    coalesce(sum(if({0}.kind < 2, double({0}.text), 0)), 0))""",
    )
    ordinal = array_position(lit(df.columns), col("column_name")).cast("int")
    return summary_df.select(
        "column_name", ordinal.alias("column_no"), *summary_df.columns[1:]
    )


def with_inferred_types(df: DataFrame) -> DataFrame:
    """Cast every string column to the type inferred by :func:`infer_types`."""
    inferred_types = dict(
        infer_types(df).select("column_name", "inferred_type").collect()
    )
    casts = [
        col(quote_identifier(name)).cast(STORAGE_TYPES[inferred_types[name]])
        for name in df.columns
    ]
    return df.select(*casts)
