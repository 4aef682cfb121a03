"""DuckDB reference queries for the streaming jobs' output after all input is processed."""

from sluicebox.functions.sql import count_if, parse_date_sql, total
from sluicebox.plans.orders.sql import ORDER_COLUMNS, STAGED_CTE
from sluicebox.plans.sales.sql import JOINED_CTE

APPENDED_ORDERS = f"""
WITH {STAGED_CTE} SELECT {ORDER_COLUMNS}, batch_file FROM valid WHERE delivery = 1 AND NOT stored
"""

ORDER_STATUSES = """
SELECT order_id, count(*) AS deliveries,
       first(status ORDER BY batch_file, line_no) FILTER (status != '') AS first_status,
       last(status ORDER BY batch_file, line_no) FILTER (status != '') AS current_status,
       max(batch_file) AS last_batch_file
FROM order_batches WHERE order_id IS NOT NULL GROUP BY order_id
"""

HOURLY_TOTALS = f"""
WITH {STAGED_CTE}
SELECT date_trunc('hour', order_ts) AS hour_start, count(*) AS order_count,
       sum(amount)::DECIMAL(22,2) AS revenue
FROM valid WHERE delivery = 1 GROUP BY hour_start
"""

DAILY_FAILURES = f"""
SELECT if({parse_date_sql("order_date")} IS NULL, 'unknown', order_date) AS order_day,
       count(*) AS row_count, count(*) - count(order_id) AS missing_order_ids,
       count(*) - count(customer_id) AS missing_customer_ids,
       count(*) - count(product_id) AS missing_product_ids,
       count(*) - {count_if("amount >= 1")} AS bad_amounts,
       if(missing_order_ids + missing_customer_ids + missing_product_ids + bad_amounts = 0,
          'passed', 'failed') AS verdict
FROM shop_orders GROUP BY order_day
"""

MONTHLY_SALES = f"""
WITH {JOINED_CTE}
SELECT order_month, category, count(*) AS order_rows, count(*) - count(name) AS unnamed_rows,
       {total("amount")} AS revenue
FROM joined GROUP BY ALL
"""
