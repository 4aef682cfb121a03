"""Sorting, row numbering and top-k without moving a whole table or group into a single task."""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from sluicebox.execution import checkpoint, get_shuffle_partitions
from sluicebox.operators.joins import equi_join

Ordering = Sequence[Column | str]


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, using partial aggregation before the shuffle."""
    return _pick_per_key(df, keys, order_by, "min_by")


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, using partial aggregation before the shuffle."""
    return _pick_per_key(df, keys, order_by, "max_by")


def top_rows(df: DataFrame, n: int, order_by: Ordering) -> DataFrame:
    """Return the first ``n`` rows in order, with a 1-based rank in a leading ``place`` column."""
    top_n = df.orderBy(*order_by).limit(n).coalesce(1).sortWithinPartitions(*order_by)
    return top_n.selectExpr("int(monotonically_increasing_id()) + 1 AS place", "*")


def top_per_group(
    df: DataFrame, group_by: Sequence[str], n: int, order_by: Ordering
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their rank in ``place``.

    Spark applies the limit within each input partition first, so a group of any size shuffles at
    most ``n`` rows per partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def sort_for_write(
    df: DataFrame, order_by: Ordering, partitions: int | None = None
) -> DataFrame:
    """Sort rows so that the output files are globally ordered when read in file name order."""
    # Part numbers have five digits, and part-100000 would sort before part-20000.
    if (partitions or get_shuffle_partitions(df.sparkSession)) > 100_000:
        partitions = 100_000
    partition_args = [partitions] if partitions else []
    return df.repartitionByRange(*partition_args, *order_by).sortWithinPartitions(
        *order_by
    )


def add_row_numbers(
    df: DataFrame, order_by: Ordering, out_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers beginning at ``start``. ``order_by`` should have no ties.

    Rows are range-partitioned, and each partition is offset by the row count of those before it.
    """
    partitioned = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    position_cols = {
        "_range": spark_partition_id(),
        "_id": monotonically_increasing_id(),
    }
    # Range bounds are sampled, so checkpoint to fix the partitioning before counting rows.
    partitioned = checkpoint(partitioned.withColumns(position_cols))
    sizes = dict(partitioned.groupBy("_range").count().collect())
    prev_sizes = (sizes.get(index, 0) for index in range(max(sizes, default=0)))
    offsets = ", ".join(
        f"{offset}L" for offset in itertools.accumulate(prev_sizes, initial=start)
    )
    # The lower 33 bits of a monotonically increasing id are the row index within its partition.
    row_number = expr(f"array({offsets})[_range] + _id % {1 << 33}L")
    return partitioned.withColumn(out_col, row_number).drop("_range", "_id")


def running_total(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Ordering,
    value_col: str,
    out_col: str,
) -> DataFrame:
    """Add the cumulative sum of ``value_col`` within each group, including the current row.

    Large groups are split across range partitions that are summed in parallel.
    """
    partitioned = df.repartitionByRange(*group_by, *order_by)
    partitioned = checkpoint(partitioned.withColumn("_range", spark_partition_id()))
    range_keys = [*group_by, "_range"]
    range_cumsum = F.sum("_weight").over(
        Window.partitionBy(*group_by).orderBy("_range")
    )
    totals = partitioned.groupBy(*range_keys).agg(F.sum(value_col).alias("_weight"))
    offsets = totals.select(
        *range_keys, (range_cumsum - col("_weight")).alias("_earlier")
    )
    window = Window.partitionBy(*range_keys).orderBy(*order_by)
    row_cumsum = F.sum(value_col).over(window.rowsBetween(Window.unboundedPreceding, 0))
    joined = equi_join(partitioned, offsets, range_keys, "inner", nulls_match=True)
    return joined.withColumn(out_col, col("_earlier") + row_cumsum).drop(
        "_range", "_earlier"
    )


def _pick_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func: str
) -> DataFrame:
    columns = df.columns
    values = struct(*[name for name in columns if name not in keys])
    agg_expr = call_function(agg_func, values, struct(*order_by)).alias("_picked")
    projection = [name if name in keys else f"_picked.{name}" for name in columns]
    return df.groupBy(*keys).agg(agg_expr).select(*projection)
