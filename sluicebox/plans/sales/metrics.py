"""Metrics over the enriched orders, computed without materializing the full join.

Orders are pre-aggregated by id before being joined to the dimension names. Where a duplicate
customer or product id would cause join fan-out, the order is weighted instead. This avoids row
explosion and skew: a customer with a third of all orders is a single row by the time of the join.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    expr,
    when,
)

from sluicebox.execution import (
    checkpoint,
    checkpoint_with_metrics,
    run_concurrently,
    materialize,
)
from sluicebox.functions.draws import hash_bucket
from sluicebox.functions.numbers import sum_or_zero
from sluicebox.functions.parsing import parse_month
from sluicebox.operators.checks import find_duplicate_keys
from sluicebox.operators.combine import concat_columns
from sluicebox.operators.joins import (
    JoinKeyHistogram,
    equi_join,
    lookup,
    estimate_size_bytes,
)
from sluicebox.operators.pivot import pivot_wide
from sluicebox.operators.ranking import top_per_group, top_rows
from sluicebox.plans.sales.model import Sales

TOP_ORDER_COLUMNS = ("order_id", "order_date", "name", "product_name", "amount")

# Size in bytes of a row with an id and its three aggregates.
_TOTALS_ROW_SIZE = 40


@dataclass(frozen=True)
class SalesTotals:
    """Aggregates shared by the summary and detail reports.

    Per id, ``order_count`` counts orders before join fan-out. Per day, it counts enriched orders
    with a non-null id. ``repeats`` holds the duplicate dimension keys from :func:`add_join_fanout`.
    """

    by_customer_id: DataFrame
    by_product_id: DataFrame
    by_day: DataFrame
    by_name: DataFrame
    by_product_name: DataFrame
    repeats: Mapping[str, DataFrame]


def add_join_fanout(sales: Sales) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Add each join's fan-out factor to the orders as ``customer_copies`` and ``product_copies``.

    Also returns, for each join key, the dimension's duplicate ids and their row counts.
    """
    orders = sales.orders
    histogram = JoinKeyHistogram(sales.orders, ["customer_id"], ["product_id"])
    duplicate_keys = {}
    for entity, dimension in (
        ("customer", sales.customers),
        ("product", sales.products),
    ):
        key = f"{entity}_id"
        fanout = find_duplicate_keys(dimension, [key]).toDF(key, f"{entity}_copies")
        fanout, stats = checkpoint_with_metrics(
            fanout, size=estimate_size_bytes(fanout)
        )
        orders = lookup(
            orders,
            fanout,
            [key],
            nulls_match=True,
            size=stats["size"],
            counts=histogram,
        )
        duplicate_keys[key] = fanout
    return orders.fillna(1, ["customer_copies", "product_copies"]), duplicate_keys


def aggregate_sales(sales: Sales) -> SalesTotals:
    """Aggregate orders by customer, product and day in one pass, then roll the ids up by name."""
    orders, duplicate_keys = add_join_fanout(sales)
    weighted = orders.selectExpr(
        "order_id",
        "amount",
        """stack(3, 'customer', customer_id, NULL, NULL, product_copies,
                    'product', product_id, product_copies, NULL, customer_copies,
                    'day', NULL, NULL, order_date, customer_copies * product_copies)
           AS (kind, id, copies, day, weight)""",
    )
    order_count = expr(
        "sum(if(kind = 'day', nvl2(order_id, weight, 0), 1)) AS order_count"
    )
    totals = weighted.groupBy("kind", "id", "copies", "day").agg(
        *_weighted_aggregates("weight"), order_count
    )
    totals = totals.withColumnsRenamed(
        {"copies": "product_copies", "day": "order_date"}
    )
    observation = Observation()
    id_counts = [
        count_if(col("kind") == kind).alias(kind) for kind in ("customer", "product")
    ]
    totals = materialize(totals.observe(observation, *id_counts), by="kind")
    num_customer_ids = observation.get["customer"]
    num_product_ids = observation.get["product"]
    by_customer, by_product, by_day = (
        totals.filter(col("kind") == kind).withColumnRenamed("id", f"{kind}_id")
        for kind in ("customer", "product", "day")
    )
    name_totals = run_concurrently(
        totals.sparkSession,
        lambda: checkpoint(
            _aggregate_by_name(
                by_customer, sales.customers, "customer_id", "name", num_customer_ids
            )
        ),
        lambda: _aggregate_by_name(
            by_product, sales.products, "product_id", "product_name", num_product_ids
        ),
    )
    return SalesTotals(by_customer, by_product, by_day, *name_totals, duplicate_keys)


def sales_metrics(totals: SalesTotals) -> DataFrame:
    """Return one row with order, revenue and distinct id totals and the top customer and product.

    Customers and products are ranked by revenue per name.
    """
    overall = totals.by_product_id.selectExpr(
        "coalesce(sum(order_rows * product_copies), 0) AS total_orders",
        "coalesce(sum(revenue * product_copies), 0) AS total_revenue",
        "sum(priced_orders * product_copies) AS priced_orders",
        "count(product_id) AS unique_products",
        "coalesce(sum(nvl2(product_id, order_rows * product_copies, 0)), 0) AS total_products",
    )
    return concat_columns(
        overall,
        totals.by_customer_id.selectExpr("count(customer_id) AS unique_customers"),
        _top_by_revenue(totals.by_name, "name").toDF(
            "top_customer", "top_customer_spending"
        ),
        _top_by_revenue(totals.by_product_name, "product_name").toDF(
            "top_product", "top_product_revenue"
        ),
    ).selectExpr(
        "total_orders",
        "total_revenue",
        "try_divide(total_revenue, priced_orders) AS avg_order_value",
        "unique_customers",
        "top_customer",
        "top_customer_spending",
        "unique_products",
        "total_products",
        "top_product",
        "top_product_revenue",
    )


def get_top_orders(sales: Sales, count: int = 3) -> DataFrame:
    """Return the same result as :func:`get_top_enriched_orders` without enriching every order.

    Only the top orders are joined, each to at most ``count`` names per dimension.
    """
    rank_columns = ["amount", "order_id", "order_date"]
    sort_order = [desc("amount"), *map(asc_nulls_last, rank_columns[1:])]
    priced_orders = sales.orders.filter("amount IS NOT NULL")
    top_keys = priced_orders.select(*rank_columns).orderBy(*sort_order).limit(count)
    top_with_ties = equi_join(
        priced_orders, broadcast(top_keys), rank_columns, "left_semi", nulls_match=True
    )
    enriched = candidates = checkpoint(
        top_per_group(top_with_ties, top_with_ties.columns, count, rank_columns).drop(
            "place"
        )
    )
    for dimension, key, name in (
        (sales.customers, "customer_id", "name"),
        (sales.products, "product_id", "product_name"),
    ):
        ids = candidates.select(key).distinct()
        matched = lookup(
            dimension.select(key, name), ids, [key], "left_semi", nulls_match=True
        )
        names = top_per_group(matched, [key], count, [asc_nulls_last(name)]).drop(
            "place"
        )
        enriched = equi_join(enriched, names, [key], "left", nulls_match=True)
    return get_top_enriched_orders(enriched, count)


def get_top_enriched_orders(enriched: DataFrame, count: int = 3) -> DataFrame:
    """Return the top ``count`` orders by amount, with their rank in ``place``.

    Ties are broken by ascending order id, date, customer name and product name.
    """
    sort_order = [desc("amount"), *map(asc_nulls_last, TOP_ORDER_COLUMNS[:-1])]
    return top_rows(
        enriched.filter("amount IS NOT NULL").select(*TOP_ORDER_COLUMNS),
        count,
        sort_order,
    )


def top_amount_lower_bound(count: int = 3) -> Column:
    """Return an aggregate giving a lower bound on the amounts in :func:`get_top_enriched_orders`.

    Rows are hashed into ``count`` buckets, so at least ``count`` rows are at or above the smallest
    bucket maximum. An empty bucket falls back to the overall minimum.
    """
    bucket = hash_bucket(count, "order_id")
    amount = col("amount")
    maxima = [F.max(when(bucket == bucket_id, amount)) for bucket_id in range(count)]
    return array_min(
        array(*[coalesce(bucket_max, F.min(amount)) for bucket_max in maxima])
    )


def monthly_totals(orders: DataFrame) -> DataFrame:
    """Return the count of non-null order ids and revenue per month, excluding undated orders."""
    # Pre-aggregate by the raw date string so that only a few distinct values need parsing.
    aggregates = F.count("order_id").alias("order_count"), F.sum("amount").alias(
        "revenue"
    )
    return roll_up_to_months(orders.groupBy("order_date").agg(*aggregates))


def roll_up_to_months(daily: DataFrame) -> DataFrame:
    monthly = daily.groupBy(parse_month(col("order_date")).alias("order_month")).agg(
        F.sum("order_count").alias("order_count"),
        sum_or_zero("revenue").alias("revenue"),
    )
    return monthly.filter("order_month IS NOT NULL")


def spending_by_customer(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the count, sum and mean of non-null order amounts per customer name.

    Customers with the same name are grouped together.
    """
    by_id = _totals(orders, ["customer_id"])
    return with_mean_amount(_aggregate_by_name(by_id, customers, "customer_id", "name"))


def with_mean_amount(by_name: DataFrame) -> DataFrame:
    return by_name.selectExpr(
        "name",
        "priced_orders",
        "revenue AS total_amount",
        "try_divide(revenue, priced_orders) AS mean_amount",
    )


def revenue_by_product(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Return order count and revenue per product name; ``is_top`` flags the highest revenue."""
    by_id = _totals(orders, ["product_id"])
    totals = checkpoint(
        _aggregate_by_name(by_id, products, "product_id", "product_name")
    )
    top_product = (
        _top_by_revenue(totals, "product_name").select("product_name").scalar()
    )
    return totals.select(
        "product_name",
        "order_rows",
        "revenue",
        (col("product_name") == top_product).alias("is_top"),
    )


def orders_by_category_and_month(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Pivot the count of non-null order ids into one row per category and one column per month."""
    month = parse_month(col("order_date")).alias("order_month")
    order_counts = orders.groupBy("product_id", month).agg(
        F.count("order_id").alias("orders")
    )
    categories = products.groupBy("product_id", "category").agg(
        F.count("*").alias("copies")
    )
    joined = equi_join(
        order_counts, categories, ["product_id"], "inner", nulls_match=True
    )
    monthly_counts = joined.groupBy("category", "order_month").agg(
        expr("sum(orders * copies) AS orders")
    )
    return pivot_wide(monthly_counts, "category", "order_month", "orders")


def _totals(orders: DataFrame, keys: list[str]) -> DataFrame:
    return checkpoint(orders.groupBy(*keys).agg(*_weighted_aggregates("1L")))


def _weighted_aggregates(weight: str) -> list[Column]:
    return [
        expr(f"sum({weight}) AS order_rows"),
        expr(f"sum(nvl2(amount, {weight}, 0)) AS priced_orders"),
        expr(f"coalesce(sum(amount * {weight}), 0) AS revenue"),
    ]


def _aggregate_by_name(
    totals: DataFrame, dimension: DataFrame, key: str, name: str, ids: int | None = None
) -> DataFrame:
    """Join the per-id totals to every matching dimension row and sum them by name.

    If ``ids`` (the number of ids in ``totals``) is given, their size is estimated without a scan.
    """
    names = dimension.select(key, name).filter(col(name).isNotNull())
    measures = ("order_rows", "priced_orders", "revenue")
    id_totals = totals.select(key, *measures)
    size_bytes = None if ids is None else ids * _TOTALS_ROW_SIZE
    joined = lookup(names, id_totals, [key], "inner", nulls_match=True, size=size_bytes)
    return joined.groupBy(name).agg(
        *[expr(f"sum({measure}) AS {measure}") for measure in measures]
    )


def _top_by_revenue(totals: DataFrame, name: str) -> DataFrame:
    return totals.select(name, "revenue").orderBy(desc("revenue"), name).limit(1)
