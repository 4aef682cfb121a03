"""DuckDB reference queries for the sales jobs, using the row-level joins that the jobs avoid."""

from sluicebox.functions.sql import (
    GATE_STATUS_SQL,
    VALUE_STATS_SQL,
    count_if,
    parse_month_sql,
    parse_date_sql,
    total,
)


def _build_joined_cte(order_filter: str = "true", customer_filter: str = "true") -> str:
    return f"""
joined AS (
    SELECT o.order_id, o.customer_id, o.product_id, o.amount,
           nullif(o.order_date, '') AS order_date,
           nullif(c.name, '') AS name, nullif(c.email, '') AS email,
           nullif(c.join_date, '') AS join_date, nullif(p.product_name, '') AS product_name,
           nullif(p.category, '') AS category, p.base_price, o.amount AS total_spent,
           {parse_month_sql("o.order_date")} AS order_month
    FROM (FROM shop_orders WHERE {order_filter}) o
    LEFT JOIN (FROM shop_customers WHERE {customer_filter}) c
           ON o.customer_id IS NOT DISTINCT FROM c.customer_id
    LEFT JOIN shop_products p ON o.product_id IS NOT DISTINCT FROM p.product_id
)"""


def _is_valid_or_empty_date(column: str) -> str:
    return f"(coalesce({column}, '') = '' OR {parse_date_sql(column)} IS NOT NULL)"


JOINED_CTE = _build_joined_cte()

_VALID_JOINED_CTE = _build_joined_cte(
    "order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL AND amount >= 1 "
    f"AND {_is_valid_or_empty_date('order_date')}",
    "customer_id IS NOT NULL AND name != ''",
)

_METRICS_CTE = f"""
best_customer AS (
    SELECT name, {total("amount")} AS spent FROM joined WHERE name IS NOT NULL
    GROUP BY name ORDER BY spent DESC, name LIMIT 1
),
best_product AS (
    SELECT product_name, {total("amount")} AS earned FROM joined WHERE product_name IS NOT NULL
    GROUP BY product_name ORDER BY earned DESC, product_name LIMIT 1
),
metrics AS (
    SELECT count(*) AS total_orders, {total("amount")} AS total_revenue,
           avg(amount) AS avg_order_value, count(DISTINCT customer_id) AS unique_customers,
           (SELECT name FROM best_customer) AS top_customer,
           (SELECT spent FROM best_customer) AS top_customer_spending,
           count(DISTINCT product_id) AS unique_products, count(product_id) AS total_products,
           (SELECT product_name FROM best_product) AS top_product,
           (SELECT earned FROM best_product) AS top_product_revenue
    FROM joined
)"""

VALIDATED_METRICS = f"WITH {_VALID_JOINED_CTE}, {_METRICS_CTE} SELECT * FROM metrics"

INPUT_CHECKS = f"""
WITH c AS (
    SELECT (count(*) = 0)::BIGINT AS empty, {count_if("customer_id IS NULL")} AS ids,
           {count_if("coalesce(name, '') = ''")} AS names
    FROM shop_customers
),
o AS (
    SELECT (count(*) = 0)::BIGINT AS empty, {count_if("order_id IS NULL")} AS ids,
           {count_if("customer_id IS NULL")} AS customers,
           {count_if("product_id IS NULL")} AS products,
           {count_if("coalesce(amount, 0) < 1")} AS amounts
    FROM shop_orders
),
checks(check_no, table_name, check_name, violations) AS (
              SELECT 1, 'shop_customers', 'customers has rows', empty FROM c
    UNION ALL SELECT 2, 'shop_customers', 'customer_id is present', ids FROM c
    UNION ALL SELECT 3, 'shop_customers', 'name is present', names FROM c
    UNION ALL SELECT 4, 'shop_orders', 'orders has rows', empty FROM o
    UNION ALL SELECT 5, 'shop_orders', 'order_id is present', ids FROM o
    UNION ALL SELECT 6, 'shop_orders', 'customer_id is present', customers FROM o
    UNION ALL SELECT 7, 'shop_orders', 'product_id is present', products FROM o
    UNION ALL SELECT 8, 'shop_orders', 'amount is at least 1', amounts FROM o
)
SELECT *, {GATE_STATUS_SQL} FROM checks
"""

ENRICHED_ORDERS = f"WITH {JOINED_CTE} SELECT * FROM joined WHERE {_is_valid_or_empty_date('order_date')}"

TYPED_CUSTOMER_ORDERS = f"""
WITH {JOINED_CTE},
fitting AS (
    FROM joined
    WHERE greatest(length(product_name), length(name), length(email), 0) <= 100
      AND coalesce(abs(amount), 0) < 100000000
      AND {_is_valid_or_empty_date("order_date")} AND {_is_valid_or_empty_date("join_date")}
)
SELECT order_id, customer_id, product_name AS product, amount::DECIMAL(10,2) AS amount,
       try_cast(order_date AS DATE) AS order_date, name, email,
       try_cast(join_date AS DATE) AS join_date, total_spent::DECIMAL(10,2) AS total_spent,
       order_month[:4]::INT * 100 + order_month[6:]::INT AS order_month
FROM fitting
"""

SUMMARY_LINES = f"""
WITH {JOINED_CTE}, {_METRICS_CTE},
report AS (
    SELECT [
        'Отчет по заказам клиентов', repeat('=', 30),
        concat('Всего заказов: ', total_orders),
        concat('Общая выручка: $', total_revenue),
        concat('Средний чек: $', printf('%.2f', avg_order_value)),
        concat('Уникальных клиентов: ', unique_customers),
        concat('Лучший клиент: ', top_customer, ' ($', coalesce(top_customer_spending, 0), ')'),
        '', 'Отчет по товарам', repeat('=', 30),
        concat('Уникальных товаров: ', unique_products),
        concat('Всего товаров продана: ', total_products),
        concat('Самый дорогой товар: ', top_product, ' ($', coalesce(top_product_revenue, 0), ')')
    ] AS lines
    FROM metrics
)
SELECT generate_subscripts(lines, 1)::INT AS line_no, unnest(lines) AS line FROM report
"""

_TOP_ORDERS_CTE = """
largest AS (
    SELECT row_number() OVER (ORDER BY amount DESC, order_id, order_date, name, product_name)::INT
               AS place,
           order_id, order_date, name, product_name, amount
    FROM joined WHERE amount IS NOT NULL QUALIFY place <= 3
)"""

TOP_ORDERS = f"WITH {JOINED_CTE}, {_TOP_ORDERS_CTE} SELECT * FROM largest"

DETAIL_LINES = f"""
WITH {JOINED_CTE}, {_TOP_ORDERS_CTE}
SELECT 'top_orders' AS section, place::BIGINT AS line_no, order_id::VARCHAR AS label,
       amount::DOUBLE AS figure,
       concat(order_id, ': ', amount, ' (', order_date, ', ', name, ', ', product_name, ')') AS line
FROM largest
UNION ALL
SELECT 'monthly_orders', row_number() OVER (ORDER BY order_month), order_month, count(order_id),
       concat(order_month, ': ', count(order_id))
FROM joined WHERE order_month IS NOT NULL GROUP BY order_month
UNION ALL
SELECT 'customer_means', row_number() OVER (ORDER BY name), name, avg(amount),
       concat(name, ': ', printf('%.2f', sum(amount)::DOUBLE / nullif(count(amount), 0)))
FROM joined WHERE name IS NOT NULL GROUP BY name
"""

MONTHLY_TOTALS = f"""
SELECT {parse_month_sql("order_date")} AS order_month, count(order_id) AS order_count,
       {total("amount")} AS revenue
FROM shop_orders WHERE order_month IS NOT NULL GROUP BY order_month
"""

SPENDING_BY_CUSTOMER = f"""
SELECT name, count(amount) AS priced_orders, {total("amount")} AS total_amount,
       avg(amount) AS mean_amount
FROM shop_orders o JOIN shop_customers c ON o.customer_id IS NOT DISTINCT FROM c.customer_id
WHERE name != '' GROUP BY name
"""

REVENUE_BY_PRODUCT = f"""
SELECT product_name, count(*) AS order_rows, {total("amount")} AS revenue,
       row_number() OVER (ORDER BY revenue DESC, product_name) = 1 AS is_top
FROM shop_orders o JOIN shop_products p ON o.product_id IS NOT DISTINCT FROM p.product_id
WHERE product_name != '' GROUP BY product_name
"""

STAGE_TOTALS = f"""
WITH with_customers AS (
    SELECT o.*, c.found FROM shop_orders o
    LEFT JOIN (SELECT *, true AS found FROM shop_customers) c
           ON o.customer_id IS NOT DISTINCT FROM c.customer_id
),
with_products AS (
    SELECT o.amount, p.found FROM with_customers o
    LEFT JOIN (SELECT *, true AS found FROM shop_products) p
           ON o.product_id IS NOT DISTINCT FROM p.product_id
),
stages(step, stage, row_count, revenue, unmatched_rows) AS (
    SELECT 1, 'source', count(*), {total("amount")}, 0 FROM shop_orders
    UNION ALL
    SELECT 2, 'with_customers', count(*), {total("amount")}, {count_if("found IS NULL")}
    FROM with_customers
    UNION ALL
    SELECT 3, 'with_products', count(*), {total("amount")}, {count_if("found IS NULL")}
    FROM with_products
)
SELECT stage, row_count, revenue,
       coalesce(row_count - lag(row_count) OVER (ORDER BY step), 0) AS added_rows,
       coalesce(revenue - lag(revenue) OVER (ORDER BY step), 0) AS added_revenue,
       unmatched_rows,
       if(row_count > 0 AND added_rows = 0 AND unmatched_rows = 0, 'passed', 'failed') AS status
FROM stages
"""

CATEGORY_MONTH_CELLS = f"""
WITH cells AS (
    SELECT category, {parse_month_sql("order_date")} AS order_month, count(order_id) AS order_count
    FROM shop_orders o JOIN shop_products p ON o.product_id IS NOT DISTINCT FROM p.product_id
    WHERE category != '' AND order_month IS NOT NULL GROUP BY ALL
),
grid AS (
    SELECT category, unnest((SELECT list(DISTINCT order_month) FROM cells)) AS order_month
    FROM (SELECT DISTINCT category FROM cells)
)
SELECT * FROM grid LEFT JOIN cells USING (category, order_month)
"""

ORDER_STATISTICS = f"""
SELECT column_name, {VALUE_STATS_SQL}
FROM (
    SELECT unnest(['order_id', 'customer_id', 'product_id', 'amount']) AS column_name,
           unnest([order_id, customer_id, product_id, amount])::DOUBLE AS value
    FROM (FROM shop_orders UNION ALL BY NAME SELECT NULL AS amount)
)
GROUP BY column_name
"""

EXTRACT_CONTROL_TOTALS = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, count(*) AS rows_extracted, count(*) AS rows_in_copy,
           count(DISTINCT fields) AS distinct_rows,
           {total("len(fields) - list_count(fields)")} AS missing_values
    FROM (SELECT list_value(*COLUMNS(*)) AS fields
          FROM (SELECT nullif(COLUMNS(*)::VARCHAR, '') FROM {table}))
    """ for table in ("shop_orders", "shop_customers", "shop_products"))

ARCHIVE_TOTALS = f"""
SELECT unnest(['orders_20251231_233000', 'orders_20260102_000005']) AS archive_name,
       count(*) AS row_count, {total("amount")} AS amount_sum
FROM shop_orders
"""
