"""Key range filters that enable data skipping when looking up a few keys in a large table.

Parquet stores min/max statistics for each row group. If a table was appended to roughly in key
order, a key range predicate prunes nearly all of its row groups.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from sluicebox.functions.text import quote_identifier

_CELLS, _RANGES = 4096, 32


def filter_by_key_ranges(
    table_df: DataFrame, keys_df: DataFrame, key: str
) -> DataFrame:
    """Filter ``table_df`` to a few ranges that cover every integer ``key`` in ``keys_df``."""
    quoted_key = quote_identifier(key)
    min_max_aggs = F.min(quoted_key), F.max(quoted_key)
    min_key, max_key = keys_df.agg(*min_max_aggs).first()
    if min_key is None:
        return table_df.limit(0)
    bucket = expr(f"{quoted_key} div {(max_key - min_key) // _CELLS + 1}")
    ranges = sorted(
        row[1:] for row in keys_df.groupBy(bucket).agg(*min_max_aggs).dropna().collect()
    )
    indices_by_gap = sorted(
        range(1, len(ranges)), key=lambda i: ranges[i - 1][1] - ranges[i][0]
    )
    splits = [0, *sorted(indices_by_gap[: _RANGES - 1]), len(ranges)]
    merged_ranges = [
        (ranges[start][0], ranges[end - 1][1]) for start, end in zip(splits, splits[1:])
    ]
    predicates = [
        f"{quoted_key} >= {lower}L AND {quoted_key} <= {upper}L"
        for lower, upper in merged_ranges
    ]
    return table_df.filter(" OR ".join(predicates))
