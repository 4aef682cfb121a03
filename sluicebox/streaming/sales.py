"""Streaming jobs for shop orders: data quality monitoring, enrichment and monthly aggregates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, when

from sluicebox.functions.parsing import parse_date
from sluicebox.operators.checks import RowCheck, verdict
from sluicebox.plans.sales.enrichment import enrich_orders
from sluicebox.plans.sales.model import ORDER_CHECKS, Sales
from sluicebox.sources import catalog
from sluicebox.spec import TableSpec
from sluicebox.streaming.runner import run_stream
from sluicebox.streaming.running_table import RunningAggregateTable

# Maps each column validated by the sales job's order checks to its failure count column.
FAILURE_COUNTS = {
    "order_id": "missing_order_ids",
    "customer_id": "missing_customer_ids",
    "product_id": "missing_product_ids",
    "amount": "bad_amounts",
}

MONTHLY_SALES = TableSpec.of(
    "order_month string",
    "category string",
    "order_rows bigint",
    "unnamed_rows bigint",
    "revenue bigint",
)

ENRICHED_ORDERS = TableSpec.of(
    "order_id bigint",
    "customer_id bigint",
    "product_id bigint",
    "amount bigint",
    "order_date string",
    "name string",
    "email string",
    "join_date string",
    "product_name string",
    "category string",
    "base_price bigint",
    "total_spent bigint",
    "order_month string",
    "epoch bigint",
    partitioned_by="epoch",
)


def monitor_quality(
    orders: DataFrame, table: str, state_dir: str, trigger_interval: str | None = None
) -> DataFrame:
    """Maintain order check failure counts per order day in ``table`` and return the table.

    The counts are held in streaming state, one row per day. Each micro-batch overwrites the table.
    """
    date = col("order_date")
    day = (
        when(parse_date(date).isNotNull(), date).otherwise("unknown").alias("order_day")
    )
    failure_counts = [
        check.violations(orders).alias(FAILURE_COUNTS[check.column])
        for check in ORDER_CHECKS
        if isinstance(check, RowCheck)
    ]
    counts_df = orders.groupBy(day).agg(count("*").alias("row_count"), *failure_counts)
    results_df = counts_df.withColumn("verdict", verdict(*FAILURE_COUNTS.values()))

    columns = [f"{name} {sql_type}" for name, sql_type in results_df.dtypes]
    catalog.create_table(orders.sparkSession, table, TableSpec.of(*columns))

    def write_batch(rows: DataFrame, batch_id: int) -> None:
        catalog.replace_rows(rows, table)

    run_stream(results_df, write_batch, state_dir, trigger_interval, mode="complete")
    return catalog.read_table(orders.sparkSession, table)


def enrich_continuously(
    sales: Sales,
    enriched_table: str,
    monthly_table: str,
    state_dir: str,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Write enriched orders to one table and aggregate sales by month and category into another.

    ``sales.orders`` is streaming; customers and products are static. Returns the monthly table.
    """
    spark = sales.orders.sparkSession
    catalog.create_table(spark, enriched_table, ENRICHED_ORDERS)
    catalog.create_table(spark, monthly_table, MONTHLY_SALES)
    monthly_sales = RunningAggregateTable(
        monthly_table, f"{state_dir}/monthly", _merge_monthly_sales
    )

    def process_batch(orders: DataFrame, batch_id: int) -> None:
        enriched_df = enrich_orders(Sales(orders, sales.customers, sales.products))
        written_df = catalog.replace_partition(
            enriched_df, enriched_table, "epoch", batch_id
        )
        metrics = [
            "1L AS order_rows",
            "bigint(name IS NULL) AS unnamed_rows",
            "amount AS revenue",
        ]
        monthly_sales.add(
            written_df.selectExpr("order_month", "category", *metrics), batch_id
        )

    run_stream(sales.orders, process_batch, state_dir, trigger_interval)
    spark.catalog.refreshTable(enriched_table)
    return catalog.read_table(spark, monthly_table)


def _merge_monthly_sales(rows: DataFrame) -> DataFrame:
    metrics = ("order_rows", "unnamed_rows", "revenue")
    sums = [expr(f"coalesce(sum({name}), 0) AS {name}") for name in metrics]
    return rows.groupBy("order_month", "category").agg(*sums)
