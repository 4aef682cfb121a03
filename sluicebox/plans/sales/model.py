"""Input schemas, data quality checks and target table spec for the sales job."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from sluicebox.functions.parsing import is_invalid_date
from sluicebox.operators.checks import HasRows, RowCheck, at_least, has_text, not_null
from sluicebox.spec import TableSpec

INPUT_SCHEMAS = {
    "orders": "order_id long, customer_id long, product_id long, amount long, order_date string",
    "customers": "customer_id long, name string, email string, join_date string",
    "products": "product_id long, product_name string, category string, base_price long",
}

CUSTOMER_CHECKS = (
    HasRows("customers has rows"),
    not_null("customer_id"),
    has_text("name"),
)

ORDER_CHECKS = (
    HasRows("orders has rows"),
    not_null("order_id"),
    not_null("customer_id"),
    not_null("product_id"),
    at_least("amount", 1),
)

VALID_ORDER_DATE_CHECK = RowCheck("order_date is a date", "order_date", is_invalid_date)

CUSTOMER_ORDERS = TableSpec.of(
    "order_id bigint",
    "customer_id bigint",
    "product varchar(100)",
    "amount decimal(10,2)",
    "order_date date",
    "name varchar(100)",
    "email varchar(100)",
    "join_date date",
    "total_spent decimal(10,2)",
    "order_month int",
)


@dataclass(frozen=True)
class Sales:
    """The three input DataFrames, matching :data:`INPUT_SCHEMAS`, with empty strings as null.

    IDs may be duplicated, null or unmatched in the other tables.
    """

    orders: DataFrame
    customers: DataFrame
    products: DataFrame
