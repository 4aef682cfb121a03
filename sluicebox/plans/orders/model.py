"""The orders table schema, and staging functions that cast batch rows to it.

A batch row has the table's five columns, some or all of them still as strings, and is identified by
its ``batch_file`` and ``line_no``. Batch names sort in arrival order.
"""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from sluicebox.operators.conform import conform_to_schema, split_conformed
from sluicebox.spec import TableSpec

ORDERS = TableSpec.of(
    "order_id bigint not null",
    "order_ts timestamp_ntz not null",
    "customer_id bigint not null",
    "amount decimal(12,2) not null",
    "status varchar(50)",
    key="order_id",
)

DELIVERY_ORDER = ("batch_file", "line_no")

MINIMUM_AMOUNT = Decimal("0.01")


def stage_orders(batches: DataFrame, keep_source: bool = False) -> DataFrame:
    """Cast batch rows to the orders schema; ``bad_column`` names the column failing validation."""
    is_malformed = (
        col("malformed").isNotNull() if "malformed" in batches.columns else None
    )
    return conform_to_schema(batches, ORDERS, keep_source, is_malformed)


def stage_orders_strictly(batches: DataFrame) -> DataFrame:
    """Cast batch rows to the orders schema, raising ``DataQualityError`` if any row is invalid."""
    return split_conformed(stage_orders(batches, keep_source=True)).require_clean()
