"""Exact quantiles and moments for groups of any size.

Groups are counted first, and small ones are sorted in memory. For large groups, an approximate
quantile sketch brackets each quantile, values outside the brackets are clamped to the bracket
bounds, and the few remaining distinct values are ranked across many tasks.

Variance uses a two-pass algorithm that sums deviations from the mean. The one-pass ``stddev`` loses
half its significant digits on large, closely spaced values, such as IDs based on epoch milliseconds.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr

from sluicebox.execution import checkpoint, checkpoint_with_metrics
from sluicebox.functions.text import quote_identifier
from sluicebox.operators.combine import aggregate_columns
from sluicebox.operators.joins import equi_join, lookup
from sluicebox.operators.ranking import running_total

# A task buffers up to 128 groups before it starts to spill, so each group must be well below a
# task's memory capacity.
MAX_IN_MEMORY_ROWS = 50_000

_SKETCH_ACCURACY = 2_000

_VALUE = "nanvl({0}, NULL)"
_MOMENTS = {
    "value_count": f"count({_VALUE})",
    "nan_count": "count_if(isnan({0}))",
    "mean": f"avg({_VALUE})",
    "minimum": f"min({_VALUE})",
    "maximum": f"max({_VALUE})",
}


def summarize_columns(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    by: Sequence[str] = (),
    in_memory_limit: int = MAX_IN_MEMORY_ROWS,
) -> DataFrame:
    """Compute summary statistics for numeric columns, with one row per group and ``column_name``.

    Returns ``value_count``, ``mean``, sample ``stddev``, ``minimum``, ``maximum`` and a ``quantiles``
    array: for each p in ``probabilities`` (ascending), the linearly interpolated value at sorted
    position p * (n - 1). Null and NaN are excluded; NaNs are counted separately in ``nan_count``.
    """
    is_large = col("count") > in_memory_limit
    group_sizes_df, metrics = checkpoint_with_metrics(
        df.groupBy(*by).count(), large=count_if(is_large), small=count_if(~is_large)
    )

    def select_values(how: str | None = None) -> DataFrame:
        casts = [
            f"double({quote_identifier(name)}) AS {quote_identifier(name)}"
            for name in columns
        ]
        values_df = df.selectExpr(*by, *casts)
        return (
            lookup(
                values_df, group_sizes_df.filter(is_large), by, how, nulls_match=True
            )
            if how
            else values_df
        )

    if not metrics["large"]:
        summary_df = _summarize_in_memory(select_values(), columns, probabilities, by)
    elif not metrics["small"]:
        summary_df = _summarize_by_bracketing(
            select_values(), columns, probabilities, by, in_memory_limit
        )
    else:
        small_df = _summarize_in_memory(
            select_values("left_anti"), columns, probabilities, by
        )
        large_df = _summarize_by_bracketing(
            select_values("left_semi"), columns, probabilities, by, in_memory_limit
        )
        summary_df = small_df.unionByName(large_df)
    variance = "(squares - drift * drift / value_count) / (value_count - 1)"
    stddev = expr(f"if(value_count > 1, sqrt(greatest({variance}, 0)), NULL)")
    return summary_df.withColumn("stddev", stddev).drop("squares", "drift")


def _summarize_in_memory(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    by: Sequence[str],
) -> DataFrame:
    sorted_values_sql = f"sort_array(collect_list({_VALUE}))"
    return aggregate_columns(
        df, columns, by, **_MOMENTS, sorted=sorted_values_sql
    ).selectExpr(
        "* EXCEPT (sorted)",
        "aggregate(sorted, 0D, (total, it) -> total + (it - mean)) AS drift",
        "aggregate(sorted, 0D, (total, it) -> total + (it - mean) * (it - mean)) AS squares",
        _quantiles_sql(probabilities, lambda index: f"get(sorted, int({index}))"),
    )


def _summarize_by_bracketing(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    by: Sequence[str],
    min_count: int,
) -> DataFrame:
    # Each bracket must cover the sketch error plus the adjacent value used for interpolation. This
    # margin suffices for columns with at least `min_count` values; sparser columns are not clamped.
    margin = 2 / _SKETCH_ACCURACY + 2 / min_count
    bounds = [
        f"{min(max(p + offset, 0), 1)}D"
        for p in probabilities
        for offset in (-margin, margin)
    ]
    sketch_sql = (
        f"percentile_approx({_VALUE}, array({', '.join(bounds)}), {_SKETCH_ACCURACY})"
    )
    moments_df = checkpoint(
        aggregate_columns(df, columns, by, **_MOMENTS, edges=sketch_sql)
    )

    # Clamping is monotonic and leaves values inside a bracket unchanged, so it preserves the quantiles.
    bracket_cases = " ".join(
        f"WHEN value <= edges[{lower_index + 1}] THEN greatest(value, edges[{lower_index}])"
        for lower_index in range(0, len(bounds), 2)
    )
    clamp_sql = f"CASE WHEN value_count < {min_count} THEN value {bracket_cases} ELSE array_max(edges) END"
    group_keys = [*by, "column_name"]
    values_df = df.unpivot(
        list(by), [quote_identifier(name) for name in columns], "column_name", "value"
    )
    bracketed_df = lookup(values_df, moments_df, group_keys, "inner", nulls_match=True)
    bracketed_df = bracketed_df.withColumn("value", expr(_VALUE.format("value")))
    bracketed_df = bracketed_df.withColumn(
        "merged", expr(f"nvl2(value, {clamp_sql}, NULL)")
    )
    counts_df = bracketed_df.groupBy(*group_keys, "value_count", "merged").agg(
        expr("count(value) AS copies"),
        expr("count_if(value < merged) AS raised"),
        expr("count_if(value > merged) AS lowered"),
        expr("sum(value - mean) AS drift"),
        expr("sum((value - mean) * (value - mean)) AS squares"),
    )
    ranked_df = running_total(counts_df, group_keys, ["merged"], "copies", "through")

    def value_at(index: str) -> str:
        # Accept only unclamped values, so exactness does not depend on the sketch's accuracy.
        is_unclamped = (
            f"{index} >= through - copies + raised AND {index} < through - lowered"
        )
        fallback_sql = "if(value_count = 0, NULL, raise_error('a quantile lies outside its bracket'))"
        return f"coalesce(min(if({is_unclamped}, merged, NULL)), {fallback_sql})"

    quantiles_df = ranked_df.groupBy(*group_keys, "value_count").agg(
        expr("sum(drift) AS drift"),
        expr("sum(squares) AS squares"),
        expr(_quantiles_sql(probabilities, value_at)),
    )
    return equi_join(
        moments_df.drop("edges", "value_count"),
        quantiles_df,
        group_keys,
        "inner",
        nulls_match=True,
    )


def _quantiles_sql(
    probabilities: Sequence[float], value_at: Callable[[str], str]
) -> str:
    """Build SQL for the quantile array. ``value_at`` returns SQL for the value at a sorted index."""

    def interpolate(probability: float) -> str:
        position = f"(value_count - 1) * {probability}D"
        lower = value_at(f"floor({position})")
        upper = value_at(f"ceil({position})")
        return f"if({lower} = {upper}, {lower}, {lower} + ({upper} - {lower}) * ({position} % 1))"

    return f"array({', '.join(map(interpolate, probabilities))}) AS quantiles"
