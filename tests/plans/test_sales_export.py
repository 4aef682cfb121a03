"""Tests for the enriched sales export. All shop and customer data is synthetic."""

import pytest

from sluicebox.plans.sales.enrichment import export_enriched
from sluicebox.plans.sales.model import INPUT_SCHEMAS, Sales
from tests.support import to_multiset, capture_metrics, override_conf


def test_large_exported_partition_is_read_by_multiple_tasks(spark, frame, work):
    order_exprs = (
        "1L AS customer_id",
        "10L AS product_id",
        "2L AS amount",
        "'2025-01-01' AS order_date",
    )
    sales = Sales(
        orders=spark.range(0, 600_000, 1, 1).selectExpr("id AS order_id", *order_exprs),
        customers=frame(INPUT_SCHEMAS["customers"], [(1, "Ida\nOle", None, None)]),
        products=frame(INPUT_SCHEMAS["products"], [(10, "Kiln", "Tools", 900)]),
    )
    enriched = export_enriched(sales, work.path("out"), work.path("undated"))
    with override_conf(
        spark, {"spark.sql.files.maxPartitionBytes": "1m"}
    ), capture_metrics(spark) as read_metrics:
        assert to_multiset(enriched.groupBy("name").count()) == to_multiset(
            [("Ida\nOle", 600_000)]
        )
    assert read_metrics.largest_read == 500_000


@pytest.mark.parametrize("orders", [20_000, 80_000])
def test_shuffle_read_per_join_task_stays_bounded_as_input_grows(
    spark, frame, work, orders
):
    customer_id_expr = "if(id % 10 = 0, 0, id div 10) AS customer_id"
    order_exprs = (
        customer_id_expr,
        "10L AS product_id",
        "2L AS amount",
        "'2025-01-01' AS order_date",
    )
    customer_exprs = (
        "string(id) AS name",
        "string(NULL) AS email",
        "'2024-01-01' AS join_date",
    )
    sales = Sales(
        orders=spark.range(0, orders, 1, 1).selectExpr("id AS order_id", *order_exprs),
        customers=spark.range(orders // 10).selectExpr(
            "id AS customer_id", *customer_exprs
        ),
        products=frame(INPUT_SCHEMAS["products"], [(10, "Kiln", "Tools", 900)]),
    )
    small_partition_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    with override_conf(spark, small_partition_conf), capture_metrics(
        spark
    ) as join_metrics:
        enriched = export_enriched(sales, work.path("out"), work.path("undated"))
    expected = [
        (order_id, str(order_id // 10 if order_id % 10 else 0))
        for order_id in range(orders)
    ]
    assert to_multiset(enriched.select("order_id", "name")) == to_multiset(expected)
    assert join_metrics.largest_fetch < 3_000
    assert join_metrics.shuffled < 1.5 * orders
