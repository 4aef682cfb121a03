"""Data quality suite for the orders table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from sluicebox.execution import map_concurrently, create_small_df
from sluicebox.operators import checks
from sluicebox.operators.checks import (
    CheckResult,
    HasRows,
    HasSchema,
    RowCheck,
    UniqueKey,
)
from sluicebox.operators.combine import union_with_label
from sluicebox.plans.orders.model import MINIMUM_AMOUNT, ORDERS
from sluicebox.sources.files import replace_output

MIN_AMOUNT_CHECK = RowCheck("amount", "amount", lambda amount: amount < MINIMUM_AMOUNT)

ORDERS_SUITE = (
    (HasSchema("schema", ORDERS),),
    (HasRows("has_rows"),),
    (UniqueKey("no_duplicates", ORDERS.key), MIN_AMOUNT_CHECK),
)


def check_orders_table(
    spark: SparkSession,
    table: str,
    violations_dir: str | None = None,
    gated: bool = True,
) -> list[CheckResult]:
    """Run the five checks and log each status and the overall result. Failed checks don't raise.

    Args:
        violations_dir: Output directory for duplicate keys and below-minimum amounts, with
            subdirectories named after the checks.
        gated: Skip the remaining stages once one fails. If false, report all failures in one run.
    """
    results = checks.run_suite(spark, table, ORDERS_SUITE, gated)
    checks.log_results(table, [*results, checks.summarize_results(results)])
    for result in results if violations_dir else ():
        if result.offenders is not None:
            replace_output(
                result.offenders, f"{violations_dir}/{result.name}", "parquet"
            )
    return results


def check_orders_tables(spark: SparkSession, tables: Mapping[str, str]) -> DataFrame:
    """Run the gated suite on each table independently; return reports labelled by ``target``."""
    results_by_target = map_concurrently(
        spark, tables, lambda target: check_orders_table(spark, tables[target])
    )
    return union_with_label(
        {
            target: suite_report(spark, results)
            for target, results in results_by_target.items()
        },
        "target",
    )


def require_valid_orders_table(spark: SparkSession, table: str) -> None:
    """Run every check and, if any fail, raise a single ``DataQualityError`` listing them."""
    checks.raise_on_failure(check_orders_table(spark, table, gated=False))


def suite_report(spark: SparkSession, results: Sequence[CheckResult]) -> DataFrame:
    """Return one row per check, followed by a summary row with the overall status."""
    rows = [
        (r.name, r.status, r.violations)
        for r in [*results, checks.summarize_results(results)]
    ]
    return create_small_df(
        spark, rows, "check_name string, status string, violations bigint"
    )
