"""Row-level enrichment of orders with the customer and product dimensions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, inline, lit

from sluicebox.functions.parsing import parse_month
from sluicebox.operators.checks import split_by_checks
from sluicebox.operators.conform import validate_for_table
from sluicebox.operators.constraints import overwrite_with_valid_rows
from sluicebox.operators.joins import (
    JoinKeyHistogram,
    join_dimension,
    equi_join,
    lookup,
)
from sluicebox.plans.sales.metrics import SalesTotals
from sluicebox.plans.sales.model import CUSTOMER_ORDERS, VALID_ORDER_DATE_CHECK, Sales
from sluicebox.sources.catalog import get_table_location
from sluicebox.sources.delimited import export_csv


def enrich_orders(sales: Sales, totals: SalesTotals | None = None) -> DataFrame:
    """Join orders to customers and products, and add ``total_spent`` and ``order_month``.

    An order appears once per combination of matching customer and product rows. Pass the
    ``totals`` of the same sales to detect skewed join keys without recounting them.
    """
    dimensions = {"customer_id": sales.customers, "product_id": sales.products}
    key_counts, duplicate_keys = [], {}
    if totals:
        totals_by_key = {
            "customer_id": totals.by_customer_id,
            "product_id": totals.by_product_id,
        }
        key_counts = [
            df.selectExpr(key, "order_count AS count")
            for key, df in totals_by_key.items()
        ]
        duplicate_keys = totals.repeats
    histogram = JoinKeyHistogram(
        sales.orders, ["customer_id"], ["product_id"], tallies=key_counts
    )
    orders = sales.orders
    for key, dimension in dimensions.items():
        orders = join_dimension(
            orders, dimension, key, histogram, duplicate_keys.get(key)
        )
    derived_columns = {
        "total_spent": col("amount"),
        "order_month": parse_month(col("order_date")),
    }
    return orders.withColumns(derived_columns)


def export_enriched(
    sales: Sales, path: str, quarantine_path: str, strict: bool = False
) -> DataFrame:
    """Quarantine orders with invalid dates, then enrich the rest, export as CSV and return them."""
    validated = split_by_checks(sales.orders, [VALID_ORDER_DATE_CHECK])
    validated.quarantine(quarantine_path, strict)
    return export_csv(
        enrich_orders(Sales(validated.accepted, sales.customers, sales.products)), path
    )


def load_customer_orders(
    enriched: DataFrame, table: str, quarantine_path: str, strict: bool = False
) -> int:
    """Overwrite ``table`` with the orders that conform to its schema and return the row count."""
    customer_orders = as_customer_orders(enriched)
    return overwrite_with_valid_rows(
        customer_orders, table, CUSTOMER_ORDERS, quarantine_path, strict
    )


def read_large_orders(
    enriched: DataFrame, table: str, quarantine_path: str, min_amount: int | None
) -> DataFrame:
    """Read orders of at least ``min_amount`` loaded or quarantined by :func:`load_customer_orders`.

    ``min_amount`` must be positive. Both locations are Parquet, so predicate pushdown can use
    column statistics to skip smaller amounts.
    """
    spark = enriched.sparkSession
    validated = validate_for_table(as_customer_orders(enriched), CUSTOMER_ORDERS)

    def read_filtered(path: str, template_df: DataFrame) -> DataFrame:
        # A threshold that overflows the stored type is cast to null, so no rows match.
        threshold = lit(min_amount).try_cast(template_df.schema["amount"].dataType)
        large_orders = (
            spark.read.schema(template_df.schema)
            .parquet(path)
            .filter(col("amount") >= threshold)
        )
        return large_orders.selectExpr(
            "order_id",
            "string(order_date)",
            "name",
            "product AS product_name",
            "bigint(amount)",
        )

    loaded_orders = read_filtered(get_table_location(spark, table), validated.accepted)
    return loaded_orders.union(read_filtered(quarantine_path, validated.rejected))


def as_customer_orders(enriched: DataFrame) -> DataFrame:
    """Project enriched orders onto the ``CUSTOMER_ORDERS`` columns without casting to its types."""
    month = expr("int(replace(order_month, '-'))")
    mapped = enriched.withColumns(
        {"product": col("product_name"), "order_month": month}
    )
    return mapped.select(*CUSTOMER_ORDERS.names)


def reconcile_stages(sales: Sales) -> DataFrame:
    """Compute each enrichment join's effect on row count and revenue without running the full join.

    A stage passes if it is non-empty and has no join fan-out or unmatched rows.
    """
    product_counts = sales.products.groupBy("product_id").agg(
        count("*").alias("products")
    )
    customer_counts = sales.customers.groupBy("customer_id").agg(
        count("*").alias("customers")
    )
    orders = lookup(
        sales.orders, product_counts, ["product_id"], nulls_match=True, derived=True
    )
    per_customer = orders.groupBy("customer_id", "products").agg(
        count("*").alias("orders"), F.sum("amount").alias("amount")
    )
    with_fanout = equi_join(
        per_customer, customer_counts, ["customer_id"], "left", nulls_match=True
    ).selectExpr(
        "*", "coalesce(customers, 1) AS once", "once * coalesce(products, 1) AS twice"
    )

    def build_stage_sql(
        name: str, fanout_before: str, fanout_after: str, unmatched_condition: str
    ) -> str:
        return f"""struct(
            '{name}' AS stage,
            coalesce(sum(orders * {fanout_after}), 0) AS row_count,
            coalesce(sum(amount * {fanout_after}), 0) AS revenue,
            coalesce(sum(orders * ({fanout_after} - {fanout_before})), 0) AS added_rows,
            coalesce(sum(amount * ({fanout_after} - {fanout_before})), 0) AS added_revenue,
            coalesce(sum(if({unmatched_condition}, orders * {fanout_before}, 0)), 0) AS unmatched_rows)"""

    stages = [
        build_stage_sql("source", "1", "1", "false"),
        build_stage_sql("with_customers", "1", "once", "customers IS NULL"),
        build_stage_sql("with_products", "once", "twice", "products IS NULL"),
    ]
    stage_metrics = with_fanout.agg(
        expr(f"array({', '.join(stages)}) AS stages")
    ).select(inline("stages"))
    pass_condition = "row_count > 0 AND added_rows = 0 AND unmatched_rows = 0"
    return stage_metrics.withColumn(
        "status", expr(f"if({pass_condition}, 'passed', 'failed')")
    )
