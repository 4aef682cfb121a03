import math
import random
import statistics

import numpy as np
import pytest

from sluicebox.operators import profile
from sluicebox.operators.quantiles import summarize_columns
from tests.support import to_multiset, get_physical_plan

QUANTILES = [0.0, 0.25, 0.5, 0.75, 1.0]


def test_describe_interpolates_quartiles_and_ignores_missing_values(frame):
    other_rows = [(value, None, None, "") for value in (2.0, 3.0, 4.0, math.nan)]
    df = frame(
        "`a.b` double, one int, none int, word string",
        [(1.0, 7, None, "x"), *other_rows],
    )
    assert to_multiset(profile.describe(df)) == to_multiset(
        [
            ("a.b", 4, 2.5, statistics.stdev([1, 2, 3, 4]), 1, 1.75, 2.5, 3.25, 4),
            ("one", 1, 7, None, 7, 7, 7, 7, 7),
            ("none", 0, *[None] * 7),
        ]
    )


@pytest.mark.parametrize("in_memory", [1, 3000])
def test_quantiles_are_exact_for_large_groups(frame, either_join, in_memory):
    rng = random.Random(1)
    groups = {
        "spread": [rng.lognormvariate(0, 9) for _ in range(20_002)],
        "tied": [
            rng.choice([5.0, 5.0, rng.random(), 10 + rng.random()]) for _ in range(9000)
        ],
        "close": [1.7e12 + rng.randrange(600) for _ in range(4000)],
        "sparse": [1.0, 2.0, *[None] * 4000, math.nan],
        None: [3.0, 1.0],
    }
    df = frame(
        "g string, v double", [(g, v) for g, values in groups.items() for v in values]
    )
    summary = summarize_columns(
        df.repartition(5), ["v"], QUANTILES, ["g"], in_memory
    ).collect()
    assert {row.g for row in summary} == set(groups)
    for row in summary:
        values = [v for v in groups[row.g] if v is not None and not math.isnan(v)]
        assert row.quantiles == pytest.approx(np.quantile(values, QUANTILES), rel=1e-15)
        assert row.stddev == pytest.approx(statistics.stdev(values), rel=1e-12)
        assert row.value_count == len(values)
        assert (row.minimum, row.maximum) == (min(values), max(values))


def test_describe_avoids_collecting_large_table_in_one_task(spark):
    summary_df = profile.describe(
        spark.range(200_001).selectExpr("id", "int(NULL) AS none")
    )
    assert "collect_list" not in get_physical_plan(summary_df)
    quartiles_df = summary_df.select("column_name", "q25", "q50", "q75")
    assert to_multiset(quartiles_df) == to_multiset(
        [("id", 50_000, 100_000, 150_000), ("none", None, None, None)]
    )


def test_describe_skips_groups_with_non_numeric_strings(frame):
    df = frame(
        "g int, v string", [(1, " 2 "), (1, ""), (2, "3"), (2, "NaN"), (3, None)]
    )
    summary_df = profile.describe(df, ["v"], by=["g"]).select(
        "g", "value_count", "mean"
    )
    assert to_multiset(summary_df) == to_multiset([(1, 1, 2.0), (3, 0, None)])
