"""DuckDB SQL equivalents of the order jobs. A recursive CTE models sequential batch loading."""

from sluicebox.functions.sql import (
    VALUE_STATS_SQL,
    parse_timestamp_sql,
    count_if,
    parse_number_sql,
    verdict,
)

STAGED_CTE = f"""
typed AS (
    SELECT batch_file, line_no, order_id, {parse_timestamp_sql("order_ts")} AS order_ts, customer_id,
           {parse_number_sql("amount", "DECIMAL(30,2)")} AS rounded, status AS sent_status
    FROM order_batches
),
staged AS (
    SELECT * EXCLUDE (rounded, sent_status),
           if(abs(rounded) < 10000000000, rounded, NULL)::DECIMAL(12,2) AS amount,
           if(length(sent_status) <= 50, sent_status, NULL) AS status,
           CASE WHEN order_id IS NULL THEN 'order_id' WHEN order_ts IS NULL THEN 'order_ts'
                WHEN customer_id IS NULL THEN 'customer_id' WHEN amount IS NULL THEN 'amount'
                WHEN length(sent_status) > 50 THEN 'status' END AS bad_column
    FROM typed
),
valid AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY batch_file, line_no) AS delivery,
           count(*) OVER (PARTITION BY order_id) AS deliveries,
           order_id IN (SELECT order_id FROM order_ledger) AS stored
    FROM staged WHERE bad_column IS NULL
)"""

ORDER_COLUMNS = "order_id, order_ts, customer_id, amount, status"

SEQUENTIAL_LOAD_CTE = f"""
RECURSIVE {STAGED_CTE},
holders AS (SELECT order_id, list(batch_file) AS files FROM valid WHERE NOT stored GROUP BY ALL),
repeats AS (
    SELECT batch_file, list(files) AS suppliers
    FROM (SELECT batch_file, order_id FROM valid GROUP BY ALL HAVING count(*) > 1)
    JOIN holders USING (order_id) GROUP BY ALL
),
batches AS (
    SELECT batch_file, row_number() OVER (ORDER BY batch_file) AS turn, count(*) AS rows_read,
           count(bad_column) > 0 AS invalid
    FROM staged GROUP BY batch_file
),
walk(turn, loaded) AS (
    SELECT 0::BIGINT, []::VARCHAR[]
    UNION ALL
    SELECT b.turn,
           if(b.invalid OR len([1 FOR files IN suppliers IF NOT list_has_any(files, loaded)]) > 0,
              loaded, list_append(loaded, batch_file))
    FROM walk JOIN batches b ON b.turn = walk.turn + 1 LEFT JOIN repeats USING (batch_file)
),
loaded AS (SELECT unnest(arg_max(loaded, turn)) AS batch_file FROM walk),
final AS (
    SELECT 'ledger' AS origin, {ORDER_COLUMNS} FROM order_ledger
    UNION ALL
    SELECT batch_file, {ORDER_COLUMNS} FROM valid SEMI JOIN loaded USING (batch_file)
    WHERE NOT stored QUALIFY delivery = min(delivery) OVER (PARTITION BY order_id)
)"""

BATCH_AUDIT = f"""
WITH {SEQUENTIAL_LOAD_CTE}
SELECT batch_file,
       CASE WHEN invalid THEN 'invalid' WHEN batch_file IN (FROM loaded) THEN 'loaded'
            ELSE 'duplicate_key' END AS outcome,
       rows_read, (SELECT count(*) FROM final WHERE origin = batch_file) AS rows_inserted
FROM batches
"""

REJECTED_BATCHES = f"""
WITH {SEQUENTIAL_LOAD_CTE},
faults AS (SELECT batch_file, min(bad_column) AS bad_column FROM staged GROUP BY ALL),
clashes AS (
    SELECT batch_file, min(order_id) AS order_id
    FROM (SELECT batch_file, order_id FROM valid WHERE NOT stored GROUP BY ALL HAVING count(*) > 1)
    LEFT JOIN final USING (order_id) WHERE origin IS NULL OR origin > batch_file GROUP BY ALL
)
SELECT batch_file, if(invalid, 'invalid', 'duplicate_key') AS outcome, rows_read,
       if(invalid, 'bad value for ' || bad_column, 'repeats order_id ' || order_id) AS cause
FROM batches ANTI JOIN loaded USING (batch_file)
JOIN faults USING (batch_file) LEFT JOIN clashes USING (batch_file)
"""

DUPLICATE_BATCHES = f"""
SELECT batch_file, min(batch_file) OVER (PARTITION BY content) AS first_sent_as,
       len(content) AS row_count
FROM (
    SELECT batch_file, list_sort(list(row({ORDER_COLUMNS}))) AS content
    FROM order_batches GROUP BY batch_file
)
QUALIFY batch_file != first_sent_as
"""

LOW_AMOUNTS_BY_ORIGIN = f"""
WITH {SEQUENTIAL_LOAD_CTE}
SELECT origin, count(*) AS row_count, {count_if("amount < 0.01")} AS low_amounts,
       {verdict("low_amounts")} AS verdict
FROM final GROUP BY origin
"""

ROW_OUTCOME_COUNTS = f"""
WITH {STAGED_CTE}
SELECT batch_file, count(*) AS rows_read, {count_if("stored IS NULL")} AS invalid_rows,
       {count_if("stored")} AS stored_rows,
       {count_if("NOT stored AND delivery > 1")} AS repeated_rows,
       {count_if("NOT stored AND delivery = 1")} AS rows_inserted
FROM order_batches LEFT JOIN valid USING (batch_file, line_no) GROUP BY batch_file
"""

MERGED_ORDERS = f"""
WITH {STAGED_CTE},
latest AS (SELECT {ORDER_COLUMNS} FROM valid WHERE delivery = deliveries),
changes AS (FROM latest EXCEPT FROM order_ledger)
SELECT *, if(order_id IN (SELECT order_id FROM order_ledger), 'updated', 'inserted') AS outcome
FROM changes
UNION ALL
SELECT *, 'unchanged' FROM order_ledger ANTI JOIN changes USING (order_id)
"""

CHANGED_ORDERS = f"""
WITH {STAGED_CTE}
SELECT batch_file, line_no, order_id,
       concat_ws(',', if(v.order_ts != l.order_ts, 'order_ts', NULL),
                      if(v.customer_id != l.customer_id, 'customer_id', NULL),
                      if(v.amount != l.amount, 'amount', NULL),
                      if(v.status IS DISTINCT FROM l.status, 'status', NULL)) AS changed_columns,
       v.amount - l.amount AS amount_change
FROM valid v JOIN order_ledger l USING (order_id) WHERE changed_columns != ''
"""

NEW_ROWS = "SELECT * FROM order_batches ANTI JOIN order_ledger USING (order_id)"

STAGED_ROWS = f"WITH {STAGED_CTE} SELECT * FROM staged"

BATCH_PREVIEW = """
SELECT * FROM order_batches
QUALIFY row_number() OVER (PARTITION BY batch_file ORDER BY line_no) <= 5
"""

BATCH_STATISTICS = f"""
WITH cells AS (
    SELECT batch_file, unnest(['order_id', 'customer_id', 'amount']) AS column_name,
           unnest([order_id::DOUBLE, customer_id, {parse_number_sql("amount")}]) AS value,
           unnest([false, false, amount != '']) AS has_text
    FROM order_batches
)
SELECT batch_file, column_name, {VALUE_STATS_SQL}
FROM cells GROUP BY ALL HAVING {count_if("has_text AND value IS NULL")} = 0
"""

TIME_RANGES = rf"""
WITH instants AS (
    SELECT batch_file, regexp_extract(order_ts, '[+-]\d\d:\d\d$') AS shift,
           {parse_timestamp_sql("order_ts")}
               - if(shift = '', '00:00:00', ltrim(shift, '+') || ':00')::INTERVAL AS instant
    FROM order_batches
)
SELECT batch_file, count(instant) AS readable_rows, count(*) - count(instant) AS unreadable_rows,
       min(instant) AS earliest, max(instant) AS latest,
       replace(strftime(earliest, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS earliest_iso,
       replace(strftime(latest, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS latest_iso
FROM instants GROUP BY batch_file HAVING readable_rows > 0
"""

BATCH_SCORES = f"""
WITH {STAGED_CTE},
counted AS (SELECT *, count(*) OVER (PARTITION BY batch_file, order_id) AS copies FROM typed)
SELECT batch_file, count(*) AS row_count,
       {count_if("order_id IS NULL OR customer_id IS NULL")} AS missing_ids,
       {count_if("order_ts IS NULL")} AS bad_times,
       count(*) - {count_if("abs(rounded) < 10000000000")} AS bad_amounts,
       {count_if("rounded < 0.01 AND rounded > -10000000000")} AS low_amounts,
       {count_if("length(sent_status) > 50")} AS long_statuses,
       count(DISTINCT order_id) FILTER (copies > 1) AS repeated_ids,
       if(missing_ids + bad_times + bad_amounts + low_amounts + long_statuses + repeated_ids = 0,
          'passed', 'failed') AS verdict
FROM counted GROUP BY batch_file
"""

BATCH_ROUTES = f"""
SELECT batch_file, count(*) AS row_count, {count_if("value <= 1")} AS small_amounts,
       {count_if("value IS NULL")} AS missing_amounts,
       CASE WHEN small_amounts = row_count THEN 'reject'
            WHEN small_amounts > 0 OR missing_amounts > 0 THEN 'manual_review'
            ELSE 'process' END AS route
FROM (SELECT batch_file, {parse_number_sql("amount")} AS value FROM order_batches) GROUP BY batch_file
"""

EXPORTED_LEDGER = "SELECT * REPLACE (nullif(status, '') AS status) FROM order_ledger"

LEDGER_NEWEST_FIRST = f"""
SELECT row_number() OVER (ORDER BY order_ts DESC, order_id) AS row_no, * FROM ({EXPORTED_LEDGER})
"""

REVENUE_BY_STATUS = """
SELECT status, count(*) AS order_count, sum(amount)::DECIMAL(22,2) AS revenue,
       ((revenue * 1000)::HUGEINT // order_count * 0.001)::DECIMAL(12,2) AS mean_amount
FROM order_ledger GROUP BY status
"""

ORDER_VERSIONS = f"""
WITH {STAGED_CTE},
sent AS (
    SELECT {ORDER_COLUMNS}, NULL AS batch_file, 0 AS delivery FROM order_ledger
    UNION ALL
    SELECT {ORDER_COLUMNS}, batch_file, delivery FROM valid
),
changes AS (
    FROM sent
    QUALIFY ({ORDER_COLUMNS}) IS DISTINCT FROM
            lag(({ORDER_COLUMNS})) OVER (PARTITION BY order_id ORDER BY delivery)
)
SELECT order_id, row_number() OVER later AS version_no, order_ts, customer_id, amount, status,
       batch_file AS from_batch, lead(batch_file) OVER later AS until_batch
FROM changes WINDOW later AS (PARTITION BY order_id ORDER BY delivery)
"""

FORMATTED_TIMESTAMPS = """
SELECT order_id, strftime(order_ts, '%Y%m%d_%H%M%S') AS compact_stamp,
       replace(strftime(order_ts, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS iso_text,
       epoch_us(order_ts) // 1000 AS epoch_ms
FROM order_ledger
"""
