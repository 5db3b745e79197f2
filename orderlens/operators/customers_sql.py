"""Independent SQL statements (DuckDB dialect) for customer periods and anonymised lines."""

from orderlens.operators.warehouse_sql import STAGED_ORDERS_SQL

_TEXTS = "customer_fname, customer_lname, customer_segment, customer_city, customer_state, customer_country"

CUSTOMER_HISTORY_SQL = f"""
WITH l AS (SELECT customer_id, order_date, {_TEXTS}, CASE WHEN NOT isnan(customer_zipcode) THEN customer_zipcode END AS customer_zipcode
  FROM ({STAGED_ORDERS_SQL}) WHERE order_date <= DATE '2024-01-01'),
n AS (SELECT *, count(*) AS n FROM l GROUP BY ALL),
days AS (SELECT *, row({_TEXTS}, customer_zipcode) AS p FROM n QUALIFY row_number() OVER (PARTITION BY customer_id, order_date
  ORDER BY n DESC, {_TEXTS.replace(",", " NULLS FIRST,")} NULLS FIRST, customer_zipcode NULLS FIRST) = 1),
starts AS (SELECT * FROM days WINDOW w AS (PARTITION BY customer_id ORDER BY order_date)
  QUALIFY row_number() OVER w = 1 OR p IS DISTINCT FROM lag(p) OVER w)
SELECT customer_id, order_date AS valid_from, CAST(lead(order_date) OVER w - 1 AS DATE) AS valid_to, lead(order_date) OVER w IS NULL AS is_current,
  {_TEXTS}, customer_zipcode FROM starts WINDOW w AS (PARTITION BY customer_id ORDER BY order_date)
"""

ANONYMISED_ORDER_LINES_SQL = f"""
WITH l AS (SELECT *, customer_segment AS a, customer_country AS b, customer_state AS c, customer_city AS d FROM ({STAGED_ORDERS_SQL})),
s4 AS (SELECT *, count(DISTINCT customer_id) OVER (PARTITION BY a, b, c, d) AS n4 FROM l),
s3 AS (SELECT *, count(DISTINCT customer_id) OVER (PARTITION BY a, b, c) AS n3 FROM s4 WHERE n4 < 10),
s2 AS (SELECT *, count(DISTINCT customer_id) OVER (PARTITION BY a, b) AS n2 FROM s3 WHERE n3 < 10),
s1 AS (SELECT *, count(DISTINCT customer_id) OVER (PARTITION BY a) AS n1 FROM s2 WHERE n2 < 10),
kept AS (
  SELECT * EXCLUDE (n4) FROM s4 WHERE n4 >= 10
  UNION ALL SELECT * EXCLUDE (n4, n3) REPLACE (NULL AS d) FROM s3 WHERE n3 >= 10
  UNION ALL SELECT * EXCLUDE (n4, n3, n2) REPLACE (NULL AS c, NULL AS d) FROM s2 WHERE n2 >= 10
  UNION ALL SELECT * EXCLUDE (n4, n3, n2, n1) REPLACE (NULL AS b, NULL AS c, NULL AS d) FROM s1 WHERE n1 >= 10)
SELECT a AS customer_segment, b AS customer_country, c AS customer_state, d AS customer_city, strftime(order_date, '%Y-%m') AS year_month,
  market, order_region, shipping_mode, product_card_id, sales, days_for_shipping_real - days_for_shipment_scheduled AS shipping_delay_days,
  late_delivery_risk FROM kept
"""
