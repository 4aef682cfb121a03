"""End-to-end sales job: read three CSV inputs, load a table and write two reports."""

from pyspark.sql import DataFrame, Observation, SparkSession

from sluicebox.execution import checkpoint, run_concurrently, map_concurrently
from sluicebox.operators import checks
from sluicebox.operators.checks import CheckResult
from sluicebox.operators.conform import validate_for_table
from sluicebox.operators.screening import ValidationSplit
from sluicebox.plans.sales import metrics
from sluicebox.plans.sales.enrichment import (
    as_customer_orders,
    enrich_orders,
    load_customer_orders,
    read_large_orders,
)
from sluicebox.plans.sales.inputs import SalesInput, open_input
from sluicebox.plans.sales.model import (
    CUSTOMER_CHECKS,
    CUSTOMER_ORDERS,
    ORDER_CHECKS,
    VALID_ORDER_DATE_CHECK,
    Sales,
)
from sluicebox.plans.sales.reports import write_detail_report, write_summary_report
from sluicebox.sources.delimited import export_csv, write_records

# Failures are reported in this order.
INPUT_VALIDATION_CHECKS = {
    "customers": CUSTOMER_CHECKS,
    "orders": (*ORDER_CHECKS, VALID_ORDER_DATE_CHECK),
    "products": (),
}


def run_sales_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    table: str,
    strict: bool = False,
) -> DataFrame:
    """Run the sales job and return a single row of metrics. A rerun overwrites every output.

    The inputs are parsed once, and all blocking checks run before any output is overwritten. The
    join result is written directly to ``enriched.csv``, which is read once to load the table, so
    the widest rows need no intermediate copy. Strict mode runs the join one extra time to validate
    all rows against the table schema up front.

    Args:
        input_dir: Directory containing ``orders.csv``, ``customers.csv`` and ``products.csv``, as
            files or directories. Columns are matched by header name, and extra columns are passed
            through to ``enriched.csv``.
        output_dir: Destination for ``extracted/``, ``quarantine/``, ``enriched.csv`` and the two
            reports.
        table: Target table for the enriched orders that conform to its schema.
        strict: Raise on the first failed check instead of quarantining rows. An empty customers
            or orders input fails the job in either mode.
    """

    def read_and_validate(name: str) -> tuple[SalesInput, ValidationSplit]:
        source = open_input(spark, input_dir, name)
        df = source.rows(mark_malformed=True)
        return source, checks.validate_input(df, INPUT_VALIDATION_CHECKS[name], strict)

    inputs = map_concurrently(spark, INPUT_VALIDATION_CHECKS, read_and_validate)
    sales = Sales(
        **{name: validated.accepted for name, (_, validated) in inputs.items()}
    )
    totals = metrics.aggregate_sales(sales)
    joined = enrich_orders(sales, totals)
    if strict:
        validate_for_table(as_customer_orders(joined), CUSTOMER_ORDERS).require_clean()
    export_observation = Observation()
    joined = joined.observe(
        export_observation, metrics.top_amount_lower_bound().alias("floor")
    )
    enriched = export_csv(joined, f"{output_dir}/enriched.csv")

    def publish_input(name: str) -> None:
        source, validated = inputs[name]
        write_records(
            source.records, source.schema.names, f"{output_dir}/extracted/{name}.csv"
        )
        validated.quarantine(f"{output_dir}/quarantine/{name}")

    def publish_summary() -> DataFrame:
        summary_metrics = checkpoint(metrics.sales_metrics(totals))
        write_summary_report(summary_metrics, f"{output_dir}/summary_report.txt")
        return summary_metrics

    def publish_orders() -> None:
        quarantine_path = f"{output_dir}/quarantine/customer_orders"
        load_customer_orders(enriched, table, quarantine_path)
        large_orders = read_large_orders(
            enriched, table, quarantine_path, export_observation.get["floor"]
        )
        top_orders = metrics.get_top_enriched_orders(large_orders)
        write_detail_report(totals, top_orders, f"{output_dir}/detail_report.txt")

    return run_concurrently(
        spark,
        publish_summary,
        publish_orders,
        lambda: map_concurrently(spark, inputs, publish_input),
    )[0]


def check_inputs(customers: DataFrame, orders: DataFrame) -> list[list[CheckResult]]:
    """Run the customer and order checks concurrently and return their results in that order."""
    return run_concurrently(
        orders.sparkSession,
        lambda: checks.run_checks(customers, CUSTOMER_CHECKS),
        lambda: checks.run_checks(orders, ORDER_CHECKS),
    )


def require_valid_inputs(customers: DataFrame, orders: DataFrame) -> None:
    """Raise ``DataQualityError`` for the first failed check, with customer checks reported first."""
    for results in check_inputs(customers, orders):
        checks.raise_on_failure(results, first_only=True)
