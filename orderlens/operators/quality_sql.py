"""Independent SQL statements (DuckDB dialect) for the data-quality checks over ``order_lines``."""

from orderlens.operators.warehouse_sql import STAGED_ORDERS_SQL
from orderlens.sources.schema import RAW_COLUMN_NAMES

_UNPARSED = """try_strptime(trim({col}),
    ['%m/%d/%Y %H:%M', '%m/%d/%Y %H:%M:%S', '%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) IS NULL"""

CHECK_NULL_KEYS_SQL = """
SELECT count(*) FILTER (WHERE order_id IS NULL) AS null_order_id,
  count(*) FILTER (WHERE order_item_id IS NULL) AS null_order_item_id,
  count(*) FILTER (WHERE order_id IS NULL OR order_item_id IS NULL) AS null_key_rows,
  count(*) FILTER (WHERE order_id IS NULL OR order_item_id IS NULL) = 0 AS passed
FROM order_lines
"""

CHECK_DUPLICATE_KEYS_SQL = f"""
SELECT order_id, order_item_id, count(*) AS n, count(*) - 1 AS surplus,
  count(DISTINCT row({", ".join(RAW_COLUMN_NAMES)})) = 1 AS identical
FROM order_lines WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL
GROUP BY order_id, order_item_id HAVING count(*) > 1
"""

CHECK_DATE_PARSE_RATE_SQL = f"""
WITH s AS (SELECT count(*) AS rows,
    count(*) FILTER (WHERE {_UNPARSED.format(col="order_date_dateorders")}) AS f1,
    count(*) FILTER (WHERE {_UNPARSED.format(col="shipping_date_dateorders")}) AS f2
  FROM order_lines)
SELECT 'order_date_dateorders' AS column_name, rows, f1 AS failed,
  CASE WHEN rows = 0 THEN NULL ELSE f1 / rows END AS rate,
  coalesce(CASE WHEN rows = 0 THEN NULL ELSE f1 / rows END <= 0.01, true) AS passed FROM s
UNION ALL
SELECT 'shipping_date_dateorders', rows, f2,
  CASE WHEN rows = 0 THEN NULL ELSE f2 / rows END,
  coalesce(CASE WHEN rows = 0 THEN NULL ELSE f2 / rows END <= 0.01, true) FROM s
"""

CHECK_NON_NEGATIVE_SQL = """
SELECT 'sales' AS column_name, count(*) FILTER (WHERE sales < 0 AND NOT (isnan(sales) OR CAST(sales AS VARCHAR) ILIKE '%nan%')) AS negative,
  min(CASE WHEN (isnan(sales) OR CAST(sales AS VARCHAR) ILIKE '%nan%') THEN NULL ELSE sales END) AS minimum,
  count(*) FILTER (WHERE sales < 0 AND NOT (isnan(sales) OR CAST(sales AS VARCHAR) ILIKE '%nan%')) = 0 AS passed FROM order_lines
UNION ALL
SELECT 'order_item_total', count(*) FILTER (WHERE order_item_total < 0 AND NOT (isnan(order_item_total) OR CAST(order_item_total AS VARCHAR) ILIKE '%nan%')),
  min(CASE WHEN (isnan(order_item_total) OR CAST(order_item_total AS VARCHAR) ILIKE '%nan%') THEN NULL ELSE order_item_total END),
  count(*) FILTER (WHERE order_item_total < 0 AND NOT (isnan(order_item_total) OR CAST(order_item_total AS VARCHAR) ILIKE '%nan%')) = 0 FROM order_lines
"""

CHECK_NOT_NULL_SQL = f"""
WITH staged AS ({STAGED_ORDERS_SQL}),
r AS (SELECT 'raw' AS relation, 'order_id' AS column_name, count(*) AS rows,
        count(*) FILTER (WHERE order_id IS NULL) AS null_rows FROM order_lines),
s AS (SELECT count(*) AS rows,
        count(*) FILTER (WHERE order_id IS NULL) AS c1,
        count(*) FILTER (WHERE order_date IS NULL) AS c2,
        count(*) FILTER (WHERE customer_id IS NULL) AS c3,
        count(*) FILTER (WHERE sales IS NULL) AS c4,
        count(*) FILTER (WHERE delivery_status IS NULL) AS c5 FROM staged),
u AS (SELECT * FROM r
  UNION ALL SELECT 'staged', 'order_id', rows, c1 FROM s
  UNION ALL SELECT 'staged', 'order_date', rows, c2 FROM s
  UNION ALL SELECT 'staged', 'customer_id', rows, c3 FROM s
  UNION ALL SELECT 'staged', 'sales', rows, c4 FROM s
  UNION ALL SELECT 'staged', 'delivery_status', rows, c5 FROM s)
SELECT relation, column_name, rows, null_rows, null_rows = 0 AS passed FROM u
"""

CHECK_UNIQUE_SQL = f"""
WITH staged AS ({STAGED_ORDERS_SQL})
SELECT 'raw' AS relation, order_id, count(*) AS n FROM order_lines
WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
UNION ALL
SELECT 'staged', order_id, count(*) FROM staged
WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
"""

CHECK_ACCEPTED_VALUES_SQL = f"""
WITH staged AS ({STAGED_ORDERS_SQL})
SELECT 'late_delivery_risk' AS column_name, CAST(late_delivery_risk AS VARCHAR) AS bad_value,
  count(*) AS n FROM staged
WHERE late_delivery_risk IS NOT NULL AND late_delivery_risk NOT IN (0, 1) GROUP BY 2
UNION ALL
SELECT 'delivery_status', delivery_status, count(*) FROM staged
WHERE delivery_status IS NOT NULL AND delivery_status NOT IN
  ('Advance shipping', 'Late delivery', 'Shipping canceled', 'Shipping on time') GROUP BY 2
"""

CHECK_ACCEPTED_RANGE_SQL = f"""
WITH staged AS ({STAGED_ORDERS_SQL})
SELECT order_id, order_item_id, sales FROM staged WHERE sales < 0
"""

CHECK_FUTURE_DATES_SQL = f"""
WITH staged AS ({STAGED_ORDERS_SQL})
SELECT order_id, order_date FROM staged WHERE order_date > DATE '2024-01-01'
"""

CHECK_DELIVERY_DAYS_SQL = f"""
WITH staged AS ({STAGED_ORDERS_SQL})
SELECT order_id, order_item_id, days_for_shipping_real, days_for_shipment_scheduled FROM staged
WHERE days_for_shipping_real < 0 OR days_for_shipment_scheduled < 0
"""

RECENCY_CHECK_SQL = f"""
WITH staged AS ({STAGED_ORDERS_SQL})
SELECT max(order_date) AS newest_order_date,
  CAST(DATE '2024-01-01' - max(order_date) AS INTEGER) AS days_old,
  coalesce(DATE '2024-01-01' - max(order_date) <= 7, false) AS passed
FROM staged
"""

RAW_GATE_SQL = f"""
WITH s AS (SELECT count(*) AS rows,
    count(*) FILTER (WHERE order_id IS NULL OR order_item_id IS NULL) AS r2,
    count(*) FILTER (WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL)
      - (SELECT count(*) FROM (SELECT DISTINCT order_id, order_item_id FROM order_lines
                               WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL)) AS r3,
    count(*) FILTER (WHERE {_UNPARSED.format(col="order_date_dateorders")}) AS r4,
    count(*) FILTER (WHERE {_UNPARSED.format(col="shipping_date_dateorders")}) AS r5,
    count(*) FILTER (WHERE sales < 0 OR order_item_total < 0) AS r6
  FROM order_lines),
u AS (
  SELECT 1 AS rule_no, 'missing_columns' AS rule, CAST(0 AS BIGINT) AS failures, CAST(NULL AS DOUBLE) AS rate FROM s
  UNION ALL SELECT 2, 'null_keys', r2, NULL FROM s
  UNION ALL SELECT 3, 'duplicate_keys', r3, NULL FROM s
  UNION ALL SELECT 4, 'order_date_unparsed', r4, CASE WHEN rows > 0 THEN r4 / rows END FROM s
  UNION ALL SELECT 5, 'shipping_date_unparsed', r5, CASE WHEN rows > 0 THEN r5 / rows END FROM s
  UNION ALL SELECT 6, 'negative_amounts', r6, NULL FROM s),
p AS (SELECT CAST(rule_no AS INTEGER) AS rule_no, rule, failures, rate,
        CASE WHEN rule_no IN (4, 5) THEN failures = 0 OR rate <= 0.01 ELSE failures = 0 END AS passed
      FROM u)
SELECT *, bool_and(passed) OVER () AS gate_passed FROM p ORDER BY rule_no
"""
