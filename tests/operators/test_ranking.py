from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from sluicebox.operators import ranking
from tests.support import (
    to_multiset,
    largest_partition_fraction,
    get_physical_plan,
    override_conf,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_first_and_last_per_key_preserve_nulls(frame):
    rows = [(None, 1, 1), ("b", 1, 2), ("c", None, 4), (None, None, 5)]
    df = frame("v string, k int, at int", rows)
    assert to_multiset(ranking.first_per_key(df, ["k"], ["at"])) == to_multiset(
        [(None, 1, 1), ("c", None, 4)]
    )
    assert to_multiset(ranking.last_per_key(df, ["k"], ["at"])) == to_multiset(
        [("b", 1, 2), (None, None, 5)]
    )


def test_row_numbers_are_consecutive_and_distributed_across_partitions(spark):
    with override_conf(spark, NO_COALESCE_CONF):
        numbered_df = ranking.add_row_numbers(
            spark.range(5000), [desc("id")], "no", start=2**40
        )
        assert largest_partition_fraction(numbered_df) < 0.25
    assert to_multiset(numbered_df) == to_multiset(
        (value, 2**40 + 4999 - value) for value in range(5000)
    )


def test_running_total_matches_window_sum(spark):
    df = spark.range(3000).selectExpr(
        "id", "nullif(least(id % 9, 2), 2) AS k", "id % 5 AS n"
    )
    window_sum = F.sum("n").over(Window.partitionBy("k").orderBy("id"))
    with override_conf(spark, NO_COALESCE_CONF):
        totals_df = ranking.running_total(df, ["k"], ["id"], "n", "total")
    assert to_multiset(totals_df) == to_multiset(df.withColumn("total", window_sum))


def test_top_n_applies_limit_before_shuffle(spark):
    df = spark.range(100).selectExpr("id", "id % 2 AS k")
    top_per_group_df = ranking.top_per_group(df, ["k"], 2, [desc("id")])
    assert to_multiset(top_per_group_df) == to_multiset(
        [(99, 1, 1), (97, 1, 2), (98, 0, 1), (96, 0, 2)]
    )
    assert "row_number(), 2, Partial" in get_physical_plan(top_per_group_df)
    assert "TakeOrderedAndProject" in get_physical_plan(
        ranking.top_rows(df, 2, [desc("id")])
    )
