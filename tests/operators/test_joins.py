import pytest

from sluicebox.operators.joins import join_dimension, equi_join, lookup
from tests.support import (
    to_multiset,
    largest_partition_fraction,
    get_physical_plan,
    override_conf,
)

# Force shuffle joins and disable AQE so the join's output partitioning is preserved.
SHUFFLE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}

PARTITION_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def make_skewed_df(spark, value_col, hot_key="NULL"):
    """Return a DataFrame in which half the rows are exact duplicates sharing one hot key."""
    ids_df = spark.range(0, 20_000, 1, 32)
    return ids_df.selectExpr(
        f"if(id % 2 = 0, {hot_key}, id) AS key", f"id % 2 * id AS {value_col}"
    )


def test_join_dimension_follows_pandas_merge_semantics(frame, either_join):
    fact_df = frame("note string, key int", [("a", 1), ("b", None), ("c", 2), ("c", 2)])
    dim_df = frame("key int, note string", [(1, "x"), (1, "x"), (None, "y"), (3, "z")])
    enriched_df = join_dimension(fact_df, dim_df, "key")
    assert enriched_df.columns == ["note_x", "key", "note_y"]
    assert to_multiset(enriched_df) == to_multiset(
        [("a", 1, "x"), ("c", 2, None)] * 2 + [("b", None, "y")]
    )


@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salting_preserves_join_results(spark, frame, how, nulls_match):
    fact_df = make_skewed_df(spark, "fact")
    lookup_df = frame("key long, x int", [(None, 1), (1, 2), (1, 3), (2, 4)])
    with override_conf(spark, SHUFFLE_JOIN_CONF):
        salted_rows = to_multiset(
            lookup(fact_df, lookup_df, ["key"], how, nulls_match=nulls_match)
        )
    assert salted_rows == to_multiset(
        equi_join(fact_df, lookup_df, ["key"], how, nulls_match)
    )


@pytest.mark.parametrize("hot", ["NULL", "0"])
def test_distributes_hot_fact_key_across_partitions(spark, hot):
    fact_df = make_skewed_df(spark, "fact", hot)
    lookup_df = spark.range(20_000).selectExpr("id AS key", "id AS x")
    with override_conf(spark, SHUFFLE_JOIN_CONF):
        assert (
            largest_partition_fraction(equi_join(fact_df, lookup_df, ["key"], "left"))
            > 0.5
        )
        assert largest_partition_fraction(lookup(fact_df, lookup_df, ["key"])) < 0.25


def test_distributes_hot_key_from_single_input_partition(spark):
    fact_df = spark.range(0, 20_000, 1, 2).selectExpr("id div 10000 AS key", "id")
    with override_conf(spark, SHUFFLE_JOIN_CONF):
        joined_df = lookup(
            fact_df, spark.range(9).withColumnRenamed("id", "key"), ["key"]
        )
        assert largest_partition_fraction(joined_df) < 0.2


def test_distributes_hot_dimension_key_across_partitions(spark):
    fact_df = spark.range(-5, 50).withColumnRenamed("id", "key")
    dim_df = make_skewed_df(spark, "x", "0")
    with override_conf(spark, SHUFFLE_JOIN_CONF):
        enriched_df = join_dimension(fact_df, dim_df, "key")
        assert largest_partition_fraction(enriched_df) < 0.35
        assert to_multiset(enriched_df) == to_multiset(
            fact_df.join(dim_df, "key", "left")
        )


@pytest.mark.parametrize("adaptive", ["true", "false"])
@pytest.mark.parametrize(
    "own, other", [("long", "long"), ("int", "long"), ("string", "string")]
)
def test_large_dimension_join_increases_parallelism_and_preserves_results(
    spark, own, other, adaptive
):
    fact_df = (
        make_skewed_df(spark, "fact")
        .selectExpr(f"CAST(key AS {own})", "fact")
        .coalesce(4)
    )
    dim_df = make_skewed_df(spark, "x", "1").union(
        spark.sql("VALUES (NULL, 7), (4294967299, 8)")
    )
    dim_df = dim_df.where("x != 5").selectExpr(f"CAST(key AS {other})", "x").coalesce(4)
    expected = to_multiset(
        equi_join(fact_df, dim_df, ["key"], "left", nulls_match=True)
    )
    with override_conf(
        spark,
        {
            **SHUFFLE_JOIN_CONF,
            PARTITION_SIZE_SETTING: "48k",
            "spark.sql.adaptive.enabled": adaptive,
        },
    ):
        enriched_df = join_dimension(fact_df, dim_df, "key")
        assert enriched_df.dtypes == [*fact_df.dtypes, ("x", "bigint")]
        assert to_multiset(enriched_df) == expected
        assert enriched_df.rdd.getNumPartitions() >= 20


def test_salted_join_matches_keys_of_different_types(spark):
    fact_df = make_skewed_df(spark, "fact", "0").selectExpr("int(key)", "fact")
    with override_conf(spark, SHUFFLE_JOIN_CONF):
        matched_df = lookup(
            fact_df, spark.range(1).withColumnRenamed("id", "key"), ["key"], "inner"
        )
        assert matched_df.count() == 10_000


def test_small_fact_table_prefilters_large_lookup_before_shuffle(spark, frame):
    fact_df = frame("id long", [(5,), (5,), (-1,), (None,)])
    lookup_df = spark.range(100_000)
    with override_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        unmatched_df = lookup(fact_df, lookup_df, ["id"], "left_anti")
        assert "LeftSemi, BuildRight" in get_physical_plan(unmatched_df)
        assert to_multiset(unmatched_df) == to_multiset([(-1,), (None,)])


def test_broadcast_decision_uses_measured_size_instead_of_estimate(spark):
    fact_df = spark.range(10).withColumnRenamed("id", "key")

    def is_salted(width):
        lookup_df = spark.range(100).selectExpr(
            "id AS key", f"repeat(string(id % 10), {width}) AS text"
        )
        return "_salt" in get_physical_plan(lookup(fact_df, lookup_df, ["key"]))

    with override_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "12k"}):
        assert (is_salted(10), is_salted(1000)) == (False, True)
