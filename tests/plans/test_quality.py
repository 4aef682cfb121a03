import pytest

from sluicebox.errors import DataQualityError
from sluicebox.plans.quality import suite
from sluicebox.plans.quality.routing import route_inputs
from sluicebox.sources import catalog
from tests.support import to_multiset, read_output_text, write_file


@pytest.fixture
def orders(spark):
    return spark.sql(
        """SELECT id AS order_id, TIMESTAMP_NTZ'2025-01-01' AS order_ts, id AS customer_id,
                  id * 0.01 AS amount, 'NEW' AS status
           FROM range(3)"""
    )


def test_failed_blocking_check_skips_dependent_checks(spark, work, orders):
    variants = {
        "clean": orders.filter("amount > 0"),
        "reordered": orders.select(*reversed(orders.columns)),
        "empty": orders.limit(0),
        "faulty": orders.union(orders),
    }
    for name, df in variants.items():
        catalog.replace_table(df, work.table(name))
    report = suite.check_orders_tables(
        spark, {n: work.table(n) for n in [*variants, "absent"]}
    )
    statuses_by_target = {}
    for row in report.collect():
        statuses_by_target.setdefault(row.target, []).append(row.status)
    assert {
        target: " ".join(statuses) for target, statuses in statuses_by_target.items()
    } == {
        "clean": "passed passed passed passed passed passed",
        "absent": "failed skipped skipped skipped skipped failed",
        "reordered": "passed failed skipped skipped skipped failed",
        "empty": "passed passed failed skipped skipped failed",
        "faulty": "passed passed passed failed failed failed",
    }


def test_violations_are_written_and_error_lists_all_failed_checks(spark, work, orders):
    table = work.table("orders")
    catalog.replace_table(
        orders.union(orders.filter("order_id = 2")).drop("status"), table
    )
    suite.check_orders_table(spark, table, work.path("findings"), gated=False)
    assert to_multiset(
        spark.read.parquet(work.path("findings/no_duplicates"))
    ) == to_multiset([(2, 2)])
    assert to_multiset(
        spark.read.parquet(work.path("findings/amount")).select("order_id")
    ) == to_multiset([(0,)])
    with pytest.raises(DataQualityError, match="schema.*no_duplicates.*amount"):
        suite.require_valid_orders_table(spark, table)


def test_rerun_clears_resolved_violations(spark, work, orders):
    for df in (orders, orders.filter("amount > 0")):
        catalog.replace_table(df, work.table("orders"))
        suite.check_orders_table(spark, work.table("orders"), work.path("findings"))
    assert spark.read.parquet(work.path("findings/amount")).isEmpty()


@pytest.mark.parametrize(
    "customers, amounts, processed",
    [
        (1, ["0", "5"], ["customers", "orders"]),
        (1, ["0", "1"], ["customers"]),
        (0, ["0", ""], ["orders"]),
        (0, [], []),
    ],
)
def test_only_qualifying_datasets_are_routed_for_processing(
    spark, tmp_path, customers, amounts, processed
):
    write_file(
        tmp_path / "customers.csv",
        "customer_id,name,email,join_date",
        *[",,,"] * customers,
    )
    lines = [f"1,1,1,{amount}," for amount in amounts]
    write_file(
        tmp_path / "orders.csv",
        "order_id,customer_id,product_id,amount,order_date",
        *lines,
    )
    routed_names = []
    routes = route_inputs(
        spark, str(tmp_path), str(tmp_path), lambda name, _: routed_names.append(name)
    )
    assert sorted(routed_names) == processed
    selected = [row.route for row in routes.collect() if row.selected]
    assert selected == [f"process_{name}_branch" for name in processed or ["end"]]
    assert len(read_output_text(tmp_path / "routes.json").splitlines()) == 3
