"""Approximate profiling in a single scan, shuffling fixed-size sketches instead of raw values."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
)

from sluicebox.operators.combine import aggregate_columns
from sluicebox.operators.profile import QUARTILE_COLUMNS, QUARTILES, numeric_columns


def approx_describe(df: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Return the exact count, min and max, and approximate quartiles of each numeric column.

    Each quartile is a column value whose rank is off by at most ``rank_error`` times the row count.
    """
    probs = ", ".join(map(str, QUARTILES.values()))
    summary = aggregate_columns(
        df,
        numeric_columns(df),
        value_count="count({0})",
        minimum="double(min({0}))",
        maximum="double(max({0}))",
        quantiles=f"percentile_approx(double({{0}}), array({probs}), {math.ceil(2 / rank_error)})",
    )
    return summary.selectExpr(
        "column_name", "value_count", "minimum", *QUARTILE_COLUMNS, "maximum"
    )


def estimate_distinct(
    df: DataFrame, period: Column, columns: Mapping[str, str], total_label: str = "all"
) -> DataFrame:
    """Return row counts and approximate distinct counts per ``period``, plus a grand total.

    ``columns`` maps output names to the columns to count. The standard error is 0.8 percent. The
    total, reported as period ``total_label``, merges the HyperLogLog sketches of all periods,
    including the null period.
    """
    sketches = [
        hll_sketch_agg(column, 14).alias(name) for name, column in columns.items()
    ]
    per_period = df.groupBy(period.alias("period")).agg(
        count("*").alias("rows"), *sketches
    )
    placeholder = df.sparkSession.range(0, 1, 1, 1).select(col("id").alias("rows"))
    # The zero-count placeholder ensures there is a total row even when the input is empty.
    with_placeholder = per_period.unionByName(placeholder, allowMissingColumns=True)
    periods = explode(array_compact(array("period", lit(total_label))))
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in columns
    ]
    grouped = with_placeholder.withColumn("period", periods).groupBy("period")
    return grouped.agg(F.sum("rows").alias("row_count"), *estimates)


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], support: float = 0.002
) -> DataFrame:
    """Return the most frequent keys in each column, with their ``estimated_rows``.

    The columns must have the same type. Every key whose fraction of a column's non-null values
    exceeds ``support`` is returned, and none below half of that. The estimation error is less than
    a quarter of ``support``.
    """
    # A frequent-items sketch of m slots overcounts by at most 3.5 / m of its input.
    k = math.ceil(2 / support)
    max_items_tracked = math.ceil(16 / support)
    top_k_expr = f"approx_top_k({{0}}, {k}, {max_items_tracked})"
    summary = aggregate_columns(df, columns, total="count({0})", leaders=top_k_expr)
    top_items = summary.select("column_name", "total", inline("leaders"))
    frequent = top_items.filter(
        f"item IS NOT NULL AND count > {0.75 * support}D * total"
    )
    return frequent.selectExpr(
        "column_name", "item AS key_value", "count AS estimated_rows"
    )
