"""Compare approximate query results with exact counts."""

import pytest
from pyspark.sql.functions import expr

from sluicebox.functions.sql import parse_month_sql
from sluicebox.operators import sketches
from sluicebox.plans.orders.queries import approx_numeric_profile
from sluicebox.plans.sales.queries import approx_distinct_counts, approx_frequent_keys
from tests.support import dataset_path, run_duckdb


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request, awkward_dataset, empty_dataset):
    paths = {
        "sample": dataset_path("sf0.1"),
        "awkward": awkward_dataset,
        "empty": empty_dataset,
    }
    return paths[request.param]


def test_approx_quartiles_are_within_rank_tolerance(spark, data_dir):
    rows = approx_numeric_profile(spark, data_dir).collect()
    assert [row.column_name for row in rows] == ["order_id", "customer_id", "amount"]
    for row in rows:
        values = run_duckdb(
            f"SELECT {row.column_name}::DOUBLE FROM order_ledger", data_dir
        )
        values, count = values.column(0).to_numpy(), values.num_rows
        if not count:
            assert row[1:] == (0, None, None, None, None, None)
            continue
        assert (row.value_count, row.minimum, row.maximum) == (
            count,
            values.min(),
            values.max(),
        )
        for quantile, estimate in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            assert estimate in values
            assert (values < estimate).sum() <= (quantile + 0.001) * count + 1
            assert (values <= estimate).sum() >= (quantile - 0.001) * count - 1


def test_distinct_estimates_are_within_five_percent(spark, data_dir):
    count_exprs = "count(*), count(DISTINCT COLUMNS('.*_id'))"
    exact = run_duckdb(
        f"""SELECT {parse_month_sql("order_date")} AS period, {count_exprs} FROM shop_orders
            WHERE period IS NOT NULL GROUP BY period
            UNION ALL SELECT 'all', {count_exprs} FROM shop_orders""",
        data_dir,
    )
    expected = sorted(tuple(row.values()) for row in exact.to_pylist())
    actual = sorted(approx_distinct_counts(spark, data_dir).collect())
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row[2:] == pytest.approx(expected_row[2:], rel=0.05, abs=2)


def test_approx_frequent_keys_includes_all_heavy_hitters_and_no_rare_keys(
    spark, data_dir
):
    rows = approx_frequent_keys(spark, data_dir).collect()
    for column in ("customer_id", "product_id"):
        sql = f"SELECT {column} AS key, count(*) FROM shop_orders WHERE key NOTNULL GROUP BY key"
        exact = dict(row.values() for row in run_duckdb(sql, data_dir).to_pylist())
        total = sum(exact.values())
        estimates = {key: estimate for name, key, estimate in rows if name == column}
        assert {key for key, count in exact.items() if count > 0.002 * total} <= set(
            estimates
        )
        for key, estimate in estimates.items():
            assert exact[key] >= 0.001 * total >= abs(estimate - exact[key])


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = "CASE WHEN id % 490 = 0 THEN -1 WHEN id % 1010 = 1 THEN -2 ELSE id END"
    df = spark.range(1_000_000).select(expr(key_expr).alias("key"))
    [row] = sketches.find_heavy_hitters(df, ["key"]).collect()
    assert (row.key_value, row.estimated_rows) == (-1, pytest.approx(2041, abs=500))
