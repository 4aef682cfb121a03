"""Streaming jobs over a dataset's tables. Each processes all available data, then returns."""

from pyspark.sql import DataFrame, SparkSession

from sluicebox.operators.conform import nullify_empty_strings
from sluicebox.plans.orders.queries import land_dataset
from sluicebox.plans.sales.model import Sales
from sluicebox.plans.sales.queries import read_shop
from sluicebox.sources.datasets import stream_dataset
from sluicebox.streaming import orders, sales
from sluicebox.workspace import Workspace


def stream_orders_ingest(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Land the batches as CSV, stream them into the orders table, and return the appended rows."""
    workspace = workspace or Workspace.scratch(spark)
    landing_dir, table = land_dataset(workspace, data_dir)
    return orders.ingest_continuously(
        spark, landing_dir, table, workspace.path("state/ingest")
    )


def stream_order_status(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Return the delivery count and the first and current status of each order."""
    workspace = workspace or Workspace.scratch(spark)
    deliveries_df = stream_dataset(spark, data_dir, "order_batches")
    return orders.track_status(
        deliveries_df, workspace.table("order_status"), workspace.path("state/status")
    )


def stream_hourly_order_totals(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Return order count and revenue per hour, deduplicating redelivered orders."""
    workspace = workspace or Workspace.scratch(spark)
    deliveries_df = stream_dataset(spark, data_dir, "order_batches")
    return orders.aggregate_hourly_totals(
        deliveries_df, workspace.table("hourly_totals"), workspace.path("state/hourly")
    )


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Return the failures of the sales job's order quality checks, per order date."""
    workspace = workspace or Workspace.scratch(spark)
    orders_df = stream_dataset(spark, data_dir, "shop_orders")
    return sales.monitor_quality(
        orders_df, workspace.table("daily_quality"), workspace.path("state/quality")
    )


def stream_sales_enrich(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Enrich the orders as they arrive, and return the sales per month and category."""
    workspace = workspace or Workspace.scratch(spark)
    inputs = Sales(
        orders=nullify_empty_strings(stream_dataset(spark, data_dir, "shop_orders")),
        customers=read_shop(spark, data_dir, "customers"),
        products=read_shop(spark, data_dir, "products"),
    )
    tables = workspace.table("enriched_orders"), workspace.table("monthly_sales")
    return sales.enrich_continuously(inputs, *tables, workspace.path("state/sales"))
