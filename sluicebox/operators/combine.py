"""Operators that combine DataFrames and aggregates without joins."""

import functools
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    map_from_arrays,
)

from sluicebox.functions.text import quote_identifier


def union_with_label(
    dfs_by_name: Mapping[str, DataFrame], label_column: str
) -> DataFrame:
    """Union DataFrames by column name, prepending ``label_column`` with each row's source name."""
    labelled_dfs = [
        df.select(lit(name).alias(label_column), "*")
        for name, df in dfs_by_name.items()
    ]
    return functools.reduce(lambda a, b: a.unionByName(b), labelled_dfs)


def concat_columns(*dfs: DataFrame) -> DataFrame:
    """Combine the columns of single-row DataFrames into one row. Empty inputs contribute nulls."""
    union_df = functools.reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs
    )
    return union_df.selectExpr(
        *[f"max(`{name}`) AS `{name}`" for name in union_df.columns]
    )


def aggregate_columns(
    rows: DataFrame, columns: Sequence[str], by: Sequence[str] = (), **aggregations: str
) -> DataFrame:
    """Apply the same aggregations to several columns in one pass.

    Returns one row per group and ``column_name``. Each aggregation is a SQL template with ``{0}``
    as the column placeholder.
    """
    template = ", ".join(f"{sql} AS {name}" for name, sql in aggregations.items())
    structs_sql = ", ".join(
        f"struct({template.format(quote_identifier(name))})" for name in columns
    )
    results_by_column = map_from_arrays(
        lit(list(columns)), expr(f"array({structs_sql})")
    )
    wide_df = rows.groupBy(*by).agg(results_by_column.alias("_results"))
    long_df = wide_df.select(*by, explode("_results").alias("column_name", "_figures"))
    return long_df.select(*by, "column_name", "_figures.*")


def multiset_diff(dfs_by_name: Mapping[str, DataFrame]) -> DataFrame:
    """Return the distinct rows whose counts differ across DataFrames, with a count per DataFrame.

    The comparison is null-safe. A single aggregation replaces ``exceptAll`` in every direction.
    """
    columns = next(iter(dfs_by_name.values())).columns
    count_exprs = [count_if(col("_frame") == name).alias(name) for name in dfs_by_name]
    counts_df = (
        union_with_label(dfs_by_name, "_frame").groupBy(*columns).agg(*count_exprs)
    )
    return counts_df.filter(least(*dfs_by_name) != greatest(*dfs_by_name))
