"""Entry points that run the data quality jobs on a dataset's tables."""

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sluicebox.execution import map_concurrently
from sluicebox.operators import checks
from sluicebox.operators.combine import union_with_label
from sluicebox.operators.profile import count_column_values
from sluicebox.plans.orders.queries import ensure_ledger_table
from sluicebox.plans.quality.routing import ROUTE_FILTERS, route_inputs
from sluicebox.plans.quality.suite import (
    MIN_AMOUNT_CHECK,
    check_orders_table,
    suite_report,
)
from sluicebox.plans.sales.queries import land_shop
from sluicebox.sources import catalog
from sluicebox.sources.datasets import read_dataset
from sluicebox.workspace import Workspace

# Expected unique key of each input table.
INPUT_KEYS = {
    "shop_orders": "order_id",
    "shop_customers": "customer_id",
    "shop_products": "product_id",
    "people": "id",
}

# Child table, key column and parent table.
FOREIGN_KEYS = (
    ("enrollments", "student_id", "students"),
    ("enrollments", "course_id", "courses"),
    ("shop_orders", "customer_id", "shop_customers"),
    ("shop_orders", "product_id", "shop_products"),
)


def quality_suite(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Load the ledger into the orders table and run the gated suite on it."""
    workspace = workspace or Workspace.scratch(spark)
    results = check_orders_table(
        spark, ensure_ledger_table(workspace, data_dir), workspace.path("findings")
    )
    return suite_report(spark, results)


def quality_suite_run_all(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Load the shop orders into a table and run every check, continuing after failures."""
    table = (workspace or Workspace.scratch(spark)).table("shop_orders")
    catalog.replace_table(read_dataset(spark, data_dir, "shop_orders"), table)
    return suite_report(spark, check_orders_table(spark, table, gated=False))


def quality_route(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Land customers and orders as CSV and route each qualifying dataset to its branch."""
    workspace = workspace or Workspace.scratch(spark)
    return route_inputs(
        spark, land_shop(workspace, data_dir, ROUTE_FILTERS), workspace.path("routed")
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row, non-missing and distinct counts for every column of the input tables."""
    profiles = {
        table: count_column_values(read_dataset(spark, data_dir, table))
        for table in INPUT_KEYS
    }
    return union_with_label(profiles, "table_name")


def check_unique_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each input's duplicate keys, distinguishing exact duplicates from conflicting rows."""

    def find_duplicates(table: str) -> DataFrame:
        return checks.find_conflicting_keys(
            read_dataset(spark, data_dir, table), INPUT_KEYS[table]
        )

    violations, results = checks.collect_violations(
        map_concurrently(spark, INPUT_KEYS, find_duplicates), "table_name"
    )
    checks.log_results("unique key", results)
    return violations


def check_violating_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger and shop orders whose amount is below the minimum."""
    output_columns = [
        "order_id",
        "customer_id",
        "CAST(amount AS decimal(22,2)) AS amount",
    ]
    below_minimum = {
        table: MIN_AMOUNT_CHECK.offenders(
            read_dataset(spark, data_dir, table)
        ).selectExpr(*output_columns)
        for table in ("order_ledger", "shop_orders")
    }
    violations, results = checks.collect_violations(below_minimum, "table_name")
    checks.log_results("minimum amount", results)
    return violations


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the student, course, customer and product foreign keys that have no parent row."""
    read_table = functools.cache(functools.partial(read_dataset, spark, data_dir))
    orphan_keys = {
        f"{child}.{key}": checks.find_orphan_keys(
            read_table(child), read_table(parent), key
        )
        for child, key, parent in FOREIGN_KEYS
    }
    violations, results = checks.collect_violations(
        orphan_keys, "child_column", col("child_rows")
    )
    checks.log_results("foreign key", results)
    return violations
