"""DuckDB SQL equivalents of the data quality queries."""

from sluicebox.functions.sql import count_if, verdict


def build_suite_sql(
    source_query: str, table_exists: bool = True, fits: bool = True, gated: bool = True
) -> str:
    """Build the SQL for the suite's report on the rows of ``source_query``.

    The caller supplies the outcomes of the existence (``table_exists``) and schema (``fits``) checks.
    """
    return f"""
    WITH target AS ({source_query}),
    checks(stage, check_name, found) AS (
        VALUES (1, 'table_exists', {int(not table_exists)}), (2, 'schema', {int(not fits)}),
               (3, 'has_rows', (SELECT (count(*) = 0)::BIGINT FROM target)),
               (4, 'no_duplicates',
                (SELECT count(*)
                 FROM (SELECT 1 FROM target GROUP BY order_id HAVING count(*) > 1))),
               (4, 'amount', (SELECT count(*) FROM target WHERE amount < 0.01))
    ),
    run AS (
        SELECT check_name,
               if({gated} AND stage > min(stage) FILTER (found > 0) OVER (), NULL, found)
                   AS violations
        FROM checks
    )
    SELECT check_name, if(violations IS NULL, 'skipped', {verdict("violations")}) AS status,
           violations
    FROM (FROM run UNION ALL SELECT 'summary', {count_if("violations > 0")} FROM run)
    """


LEDGER_SUITE = build_suite_sql("FROM order_ledger")

SHOP_ORDERS_SUITE = build_suite_sql("FROM shop_orders", fits=False, gated=False)

INPUT_ROUTES = f"""
WITH branches AS (
    SELECT 'process_customers_branch' AS route, count(*) AS row_count, count(*) AS qualifying_rows
    FROM shop_customers
    UNION ALL
    SELECT 'process_orders_branch', count(*), count(*) - {count_if("amount <= 1")} FROM shop_orders
)
SELECT route, qualifying_rows > 0 AS selected, row_count, qualifying_rows FROM branches
UNION ALL
SELECT 'process_end_branch', sum(qualifying_rows) = 0, NULL, NULL FROM branches
"""

# Columns of each input table. The first is the expected unique key.
_INPUTS = {
    "shop_orders": "order_id customer_id product_id amount order_date",
    "shop_customers": "customer_id name email join_date",
    "shop_products": "product_id product_name category base_price",
    "people": "id name age salary occupations address education_level department experience_years",
}

COLUMN_COUNTS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {position} AS column_no,
           count(*) AS row_count, count(nullif({column}::VARCHAR, '')) AS present_count,
           count(DISTINCT nullif({column}::VARCHAR, '')) AS distinct_count
    FROM {table}
    """
    for table, columns in _INPUTS.items()
    for position, column in enumerate(columns.split(), 1)
)

DUPLICATE_KEYS = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, {columns.split()[0]} AS key_value, count(*) AS occurrences,
           count(DISTINCT whole) AS distinct_rows
    FROM {table} whole GROUP BY ALL HAVING occurrences > 1
    """ for table, columns in _INPUTS.items())

LOW_AMOUNTS = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, order_id, customer_id, amount::DECIMAL(22,2) AS amount
    FROM {table} WHERE amount < 0.01
    """ for table in ("order_ledger", "shop_orders"))

ORPHANED_FOREIGN_KEYS = " UNION ALL ".join(
    f"""
    SELECT '{child}.{key}' AS child_column, {key} AS missing_key, count(*) AS child_rows
    FROM {child} ANTI JOIN {parent} USING ({key}) WHERE {key} IS NOT NULL GROUP BY ALL
    """
    for child, key, parent in (
        ("enrollments", "student_id", "students"),
        ("enrollments", "course_id", "courses"),
        ("shop_orders", "customer_id", "shop_customers"),
        ("shop_orders", "product_id", "shop_products"),
    )
)
