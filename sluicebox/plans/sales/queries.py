"""Sales queries over a dataset's ``shop_orders``, ``shop_customers`` and ``shop_products``."""

from collections.abc import Collection, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from sluicebox.execution import run_concurrently, map_concurrently, create_small_df
from sluicebox.functions.numbers import sum_or_zero
from sluicebox.functions.parsing import parse_month
from sluicebox.operators import checks, profile, sketches
from sluicebox.operators.combine import union_with_label
from sluicebox.operators.conform import nullify_empty_strings
from sluicebox.operators.pivot import unpivot_counts
from sluicebox.plans.sales import enrichment, job, metrics, reports
from sluicebox.plans.sales.model import INPUT_SCHEMAS, Sales
from sluicebox.sources import catalog, files
from sluicebox.sources.datasets import read_dataset
from sluicebox.sources.delimited import archive_csv, extract_csv, read_export, write_csv
from sluicebox.workspace import Workspace

# Two runs, the second of which is retried.
ARCHIVE_RUNS = (
    "2026-01-01T02:30:00+03:00",
    "2026-01-02T00:00:05.900Z",
    "2026-01-02T00:00:05.900Z",
)


def read_shop(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``orders``, ``customers`` or ``products``, converting empty strings to null."""
    return nullify_empty_strings(read_dataset(spark, data_dir, f"shop_{name}"))


def read_sales(spark: SparkSession, data_dir: str) -> Sales:
    return Sales(*(read_shop(spark, data_dir, name) for name in INPUT_SCHEMAS))


def land_shop(
    work: Workspace, data_dir: str, names: Collection[str] = tuple(INPUT_SCHEMAS)
) -> str:
    """Write the sales inputs to a landing directory as CSV and return its path."""
    spark = work.spark
    landing_dir = work.path("sales_input")

    def write_input(name: str) -> None:
        write_csv(read_shop(spark, data_dir, name), f"{landing_dir}/{name}.csv")

    map_concurrently(spark, names, write_input)
    return landing_dir


def sales_report(
    spark: SparkSession, data_dir: str, work: Workspace | None = None
) -> DataFrame:
    """Land the three inputs as CSV, run the sales job end to end and return its metrics."""
    work = work or Workspace.scratch(spark)
    table = work.table("customer_orders")
    return job.run_sales_job(
        spark, land_shop(work, data_dir), work.path("sales"), table
    )


def sales_input_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the eight customer and order checks, flagging the one that would abort a strict run."""
    tables = ("shop_customers", "shop_orders")
    results = job.check_inputs(
        *(read_dataset(spark, data_dir, table) for table in tables)
    )
    table_names = [
        table for table, group in zip(tables, results, strict=True) for _ in group
    ]
    gate_rows = checks.to_gate_rows([result for group in results for result in group])
    rows = [
        (check_no, table, *rest)
        for table, (check_no, *rest) in zip(table_names, gate_rows, strict=True)
    ]
    return create_small_df(
        spark, rows, f"check_no int, table_name string, {checks.GATE_SCHEMA}"
    )


def sales_enrich(
    spark: SparkSession, data_dir: str, work: Workspace | None = None
) -> DataFrame:
    """Enrich orders and export them as CSV, excluding those with an invalid date."""
    work = work or Workspace.scratch(spark)
    sales = read_sales(spark, data_dir)
    return enrichment.export_enriched(
        sales, work.path("enriched.csv"), work.path("undated_orders")
    )


def load_enriched_orders(
    spark: SparkSession, data_dir: str, work: Workspace | None = None
) -> DataFrame:
    """Load enriched orders that conform to the ``customer_orders`` schema and return the table."""
    work = work or Workspace.scratch(spark)
    enriched_df = enrichment.enrich_orders(read_sales(spark, data_dir))
    table = work.table("customer_orders")
    enrichment.load_customer_orders(enriched_df, table, work.path("misfit_orders"))
    return spark.table(table)


def sales_report_text(
    spark: SparkSession, data_dir: str, work: Workspace | None = None
) -> DataFrame:
    """Write the summary report for all orders, without validation, and return its lines."""
    work = work or Workspace.scratch(spark)
    metrics_df = metrics.sales_metrics(
        metrics.aggregate_sales(read_sales(spark, data_dir))
    )
    return reports.write_summary_report(metrics_df, work.path("summary_report.txt"))


def sales_detail_report(
    spark: SparkSession, data_dir: str, work: Workspace | None = None
) -> DataFrame:
    """Write the detail report for all orders, without validation, and return its lines."""
    work = work or Workspace.scratch(spark)
    sales = read_sales(spark, data_dir)
    totals, top_orders_df = run_concurrently(
        spark,
        lambda: metrics.aggregate_sales(sales),
        lambda: metrics.get_top_orders(sales),
    )
    return reports.write_detail_report(
        totals, top_orders_df, work.path("detail_report.txt")
    )


def top_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three orders by amount, with their date, customer and product."""
    return metrics.get_top_orders(read_sales(spark, data_dir))


def monthly_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count and revenue per calendar month."""
    return metrics.monthly_totals(read_dataset(spark, data_dir, "shop_orders"))


def customer_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total and mean order amount per customer name."""
    orders, customers = (
        read_shop(spark, data_dir, name) for name in ("orders", "customers")
    )
    return metrics.spending_by_customer(orders, customers)


def product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per product name, flagging the highest-revenue product."""
    orders, products = (
        read_shop(spark, data_dir, name) for name in ("orders", "products")
    )
    return metrics.revenue_by_product(orders, products)


def sales_stage_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts and revenue before and after each enrichment join."""
    return enrichment.reconcile_stages(read_sales(spark, data_dir))


def category_month_pivot(
    spark: SparkSession, data_dir: str, work: Workspace | None = None
) -> DataFrame:
    """Save order counts per category as a table pivoted by month, and return it unpivoted."""
    table = (work or Workspace.scratch(spark)).table("category_months")
    orders, products = (
        read_shop(spark, data_dir, name) for name in ("orders", "products")
    )
    catalog.replace_table(metrics.orders_by_category_and_month(orders, products), table)
    return unpivot_counts(spark.table(table), "category", "order_month", "order_count")


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics, including exact quartiles, for each numeric order column."""
    return profile.describe(read_dataset(spark, data_dir, "shop_orders"))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct order, customer and product counts, per month and overall."""
    columns = {
        f"unique_{name}s": f"{name}_id" for name in ("order", "customer", "product")
    }
    orders = read_dataset(spark, data_dir, "shop_orders")
    return sketches.estimate_distinct(orders, parse_month(col("order_date")), columns)


def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the customers and products that account for more than 0.2 percent of orders."""
    orders = read_dataset(spark, data_dir, "shop_orders")
    return sketches.find_heavy_hitters(orders, ["customer_id", "product_id"])


def csv_extract(
    spark: SparkSession, data_dir: str, work: Workspace | None = None
) -> DataFrame:
    """Copy the three CSV sources to a landing area and return control totals for each copy."""
    work = work or Workspace.scratch(spark)
    source_dir = land_shop(work, data_dir)

    def extract(name: str) -> DataFrame:
        target_path = work.path(f"extracted/{name}.csv")
        schema = INPUT_SCHEMAS[name]
        rows_extracted = extract_csv(
            spark, f"{source_dir}/{name}.csv", target_path, schema
        )
        return profile.count_rows(read_export(spark, target_path, schema)).selectExpr(
            f"{rows_extracted}L AS rows_extracted",
            "row_count AS rows_in_copy",
            "* EXCEPT (row_count)",
        )

    control_totals = map_concurrently(spark, INPUT_SCHEMAS, extract)
    return union_with_label(
        {f"shop_{name}": df for name, df in control_totals.items()}, "table_name"
    )


def csv_batch_sink(
    spark: SparkSession,
    data_dir: str,
    work: Workspace | None = None,
    run_timestamps: Sequence[str] = ARCHIVE_RUNS,
) -> DataFrame:
    """Archive orders once per run timestamp; return each archive's row count and total amount."""
    archive_dir = (work or Workspace.scratch(spark)).path("archive")
    orders = read_dataset(spark, data_dir, "shop_orders")
    for run_at in run_timestamps:
        archive_csv(orders, archive_dir, "orders", datetime.fromisoformat(run_at))
    agg_exprs = [
        count("*").alias("row_count"),
        sum_or_zero("amount").alias("amount_sum"),
    ]
    archive_totals = {
        name: read_export(spark, f"{archive_dir}/{name}", orders.schema).agg(*agg_exprs)
        for name in files.list_names(spark, archive_dir)
    }
    return union_with_label(archive_totals, "archive_name")
