"""Tests for skew handling in the sales joins. All shop and customer data is synthetic."""

import pytest

from sluicebox.plans.sales.enrichment import enrich_orders
from sluicebox.plans.sales.metrics import aggregate_sales
from sluicebox.plans.sales.model import Sales
from tests.support import (
    to_multiset,
    largest_partition_fraction,
    capture_metrics,
    override_conf,
)

# Force a shuffle join with customers, and disable AQE to preserve that join's partitioning.
SHUFFLE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "1k",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.fixture
def sales(spark, frame):
    """Return skewed data: half the orders have no customer; half the customer rows share an ID."""
    return Sales(
        orders=spark.range(0, 20_000, 1, 4).selectExpr(
            "if(id % 101 = 0, NULL, id) AS order_id",
            "if(id % 2 = 0, NULL, id % 500) AS customer_id",
            "id % 3 AS product_id",
            "id AS amount",
            "string(NULL) AS order_date",
        ),
        customers=spark.range(800).selectExpr(
            "if(id < 400, nullif(id, 0), 7) AS customer_id", "string(id) AS name"
        ),
        products=frame(
            "product_id long, product_name string", [(1, "Kiln"), (1, None)]
        ),
    )


def test_joins_detect_hot_keys_from_precomputed_aggregates(spark, sales):
    with override_conf(spark, SHUFFLE_JOIN_CONF):
        aggregates = aggregate_sales(sales)
        with capture_metrics(spark) as planning_metrics:
            enriched = enrich_orders(sales, aggregates)
        # Planning scans the customers once to get their size, plus one row per ID.
        assert planning_metrics.read < 1200
        assert largest_partition_fraction(enriched.filter("customer_id IS NULL")) < 0.25
        assert largest_partition_fraction(enriched.filter("customer_id = 7")) < 0.75
        select_exprs = "*", "spark_partition_id()"
        assert to_multiset(enriched.selectExpr(*select_exprs)) == to_multiset(
            enrich_orders(sales).selectExpr(*select_exprs)
        )


def test_join_with_aggregates_of_empty_orders_returns_no_rows(spark, sales):
    empty_sales = Sales(
        sales.orders.filter("amount < 0"), sales.customers, sales.products
    )
    with override_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert enrich_orders(empty_sales, aggregate_sales(empty_sales)).isEmpty()
