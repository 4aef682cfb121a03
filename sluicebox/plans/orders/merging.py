"""Appends and upserts with row-level validation, and change detection for re-sent orders."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from sluicebox.execution import run_concurrently, materialize
from sluicebox.operators.conform import split_conformed
from sluicebox.operators.joins import lookup
from sluicebox.operators.loading import upsert
from sluicebox.operators.ranking import first_per_key
from sluicebox.plans.orders.model import DELIVERY_ORDER, ORDERS, stage_orders
from sluicebox.sources import catalog


def load_with_quarantine(batches: DataFrame, table: str, quarantine: str) -> DataFrame:
    """Append the first valid row of each new order, and return row counts per batch.

    Each row is counted as invalid, already stored, a duplicate of an earlier row, or inserted.
    Invalid rows are appended to ``quarantine``. Both writes are idempotent.
    """
    spark = batches.sparkSession
    catalog.create_table(spark, table, ORDERS)
    existing = catalog.read_table(spark, table).select(
        ORDERS.key, lit(True).alias("stored")
    )
    staged = materialize(
        lookup(stage_orders(batches, keep_source=True), existing, [ORDERS.key])
    )
    new_orders = staged.filter("bad_column IS NULL AND stored IS NULL")
    new_orders = new_orders.select(*DELIVERY_ORDER, *ORDERS.names)
    validated = split_conformed(staged.drop("stored"))
    inserted, _ = run_concurrently(
        spark,
        lambda: materialize(first_per_key(new_orders, [ORDERS.key], DELIVERY_ORDER)),
        lambda: validated.add_to_quarantine(quarantine, DELIVERY_ORDER),
    )
    catalog.append_rows(inserted.drop(*DELIVERY_ORDER), table)

    read_counts = staged.groupBy("batch_file").agg(
        expr("count(*) AS rows_read"),
        expr("count(bad_column) AS invalid_rows"),
        expr("count_if(bad_column IS NULL AND stored) AS stored_rows"),
    )
    insert_counts = inserted.groupBy("batch_file").agg(
        expr("count(*) AS rows_inserted")
    )
    return (
        read_counts.join(insert_counts, "batch_file", "left")
        .fillna(0)
        .selectExpr(
            "* EXCEPT (rows_inserted)",
            "rows_read - invalid_rows - stored_rows - rows_inserted AS repeated_rows",
            "rows_inserted",
        )
    )


def upsert_latest_orders(batches: DataFrame, table: str, quarantine: str) -> DataFrame:
    """Upsert the latest valid row per order, and return the table with each order's ``outcome``.

    Invalid rows are appended to ``quarantine``. The merge is idempotent.
    """
    spark = batches.sparkSession
    catalog.create_table(spark, table, ORDERS)
    validated = split_conformed(materialize(stage_orders(batches, keep_source=True)))
    merged, _ = run_concurrently(
        spark,
        lambda: upsert(validated.accepted, table, ORDERS, DELIVERY_ORDER),
        lambda: validated.add_to_quarantine(quarantine, DELIVERY_ORDER),
    )
    return merged


def find_changed_orders(batches: DataFrame, orders: DataFrame) -> DataFrame:
    """Return valid batch rows that differ from the stored order, which an append silently skips."""
    stored = orders.withColumnsRenamed(
        {name: f"stored_{name}" for name in ORDERS.value_names}
    )
    matched = stage_orders(lookup(batches, stored, [ORDERS.key], "inner"))
    diff_exprs = [
        f"if({name} <=> stored_{name}, NULL, '{name}')" for name in ORDERS.value_names
    ]
    # A separate filter on bad_column would be pushed down below the join and parse every row.
    compared = matched.selectExpr(
        *DELIVERY_ORDER,
        ORDERS.key,
        f"if(bad_column IS NULL, concat_ws(',', {', '.join(diff_exprs)}), '') AS changed_columns",
        "amount - stored_amount AS amount_change",
    )
    return compared.filter("length(changed_columns) > 0")
