"""Independent SQL statements (DuckDB dialect) for history features, stock, regional demand, strict staging and the sales account."""

from orderlens.operators.warehouse_sql import PARSED_DATE_SQL, STAGED_ORDERS_SQL, STAR_FACT_SQL, WIDE_FACT_SQL

_PARSED = PARSED_DATE_SQL.format(col="order_date_dateorders")


def _earlier(key: str) -> str:
    return f"(PARTITION BY {key} ORDER BY order_date RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)"


LEAK_FREE_FEATURES_SQL = f"""
SELECT order_id, order_item_id, order_date, customer_id, order_region,
  CASE WHEN customer_id IS NOT NULL THEN count(*) OVER c END AS customer_total_orders,
  CASE WHEN customer_id IS NOT NULL THEN CAST(coalesce(sum(sales) OVER c, 0) AS DOUBLE) END AS customer_total_sales,
  CASE WHEN customer_id IS NOT NULL THEN CAST(sum(sales) OVER c AS DOUBLE) / nullif(count(sales) OVER c, 0) END AS customer_avg_order_value,
  CASE WHEN customer_id IS NOT NULL THEN avg(late_delivery_risk) OVER c END AS customer_late_delivery_rate,
  CASE WHEN order_region IS NOT NULL THEN avg(late_delivery_risk) OVER r END AS region_late_delivery_rate,
  CASE WHEN order_region IS NOT NULL THEN CAST(sum(sales) OVER r AS DOUBLE) / nullif(count(sales) OVER r, 0) END AS region_avg_sales
FROM ({WIDE_FACT_SQL}) WINDOW c AS {_earlier("customer_id")}, r AS {_earlier("order_region")}
"""

INVENTORY_REORDER_POINTS_SQL = f"""
WITH l AS (SELECT * FROM ({STAGED_ORDERS_SQL}) WHERE order_date <= DATE '2024-01-01'),
days AS (SELECT CAST(unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS DATE) AS order_date FROM l),
demand AS (SELECT g.market, g.product_card_id, d.order_date, coalesce(sum(l.order_item_quantity), 0) AS units
  FROM (SELECT DISTINCT market, product_card_id FROM l) g CROSS JOIN days d
  LEFT JOIN l ON l.market IS NOT DISTINCT FROM g.market AND l.product_card_id IS NOT DISTINCT FROM g.product_card_id
    AND l.order_date = d.order_date GROUP BY ALL),
units AS (SELECT market, product_card_id, CAST(sum(units) AS BIGINT) AS total_units, avg(units) AS avg_daily_units,
  stddev_pop(units) AS sd_daily_units FROM demand GROUP BY ALL),
lead AS (SELECT market, product_card_id, avg(days_for_shipping_real) AS avg_lead_days, stddev_pop(days_for_shipping_real) AS sd_lead_days
  FROM l WHERE days_for_shipping_real >= 0 GROUP BY ALL),
s AS (SELECT units.*, avg_lead_days, sd_lead_days,
  1.645 * sqrt(avg_lead_days * sd_daily_units ** 2 + avg_daily_units ** 2 * sd_lead_days ** 2) AS safety_stock
  FROM units LEFT JOIN lead ON units.market IS NOT DISTINCT FROM lead.market AND units.product_card_id IS NOT DISTINCT FROM lead.product_card_id)
SELECT *, avg_daily_units * avg_lead_days + safety_stock AS reorder_point FROM s
"""

REGION_DEMAND_FORECAST_INPUTS_SQL = f"""
WITH l AS (SELECT * FROM ({WIDE_FACT_SQL}) WHERE order_date <= DATE '2024-01-01'),
days AS (SELECT CAST(unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS DATE) AS d FROM l)
SELECT r.order_region, d AS order_date, count(l.order_date) AS n_lines, CAST(coalesce(sum(l.sales), 0) AS DECIMAL(20,2)) AS total_sales,
  CAST(year(d) AS INT) AS order_year, CAST(month(d) AS INT) AS order_month, CAST(quarter(d) AS INT) AS order_quarter,
  CAST(day(d) AS INT) AS order_day, CASE WHEN dayofweek(d) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend,
  CAST(dayofyear(d) AS INT) AS days_since_year_start, CASE WHEN day(d) > 25 THEN 1 ELSE 0 END AS is_end_of_month,
  CASE WHEN day(d) <= 5 THEN 1 ELSE 0 END AS is_beginning_of_month
FROM (SELECT DISTINCT order_region FROM l) r CROSS JOIN days
LEFT JOIN l ON l.order_region IS NOT DISTINCT FROM r.order_region AND l.order_date = d GROUP BY ALL
"""

SALES_RECONCILIATION_SQL = f"""
WITH l AS (SELECT *, TRY_CAST(sales AS DECIMAL(10,2)) AS money, {_PARSED} AS d FROM order_lines),
copies AS (SELECT count(*) - 1 AS n, sum(money) - max(money) AS money FROM l
  WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL AND d IS NOT NULL GROUP BY order_id, order_item_id),
staged AS (SELECT count(*) AS n, coalesce(sum(money), 0) AS money FROM l WHERE order_id IS NOT NULL AND d IS NOT NULL),
star AS (SELECT count(*) AS n, coalesce(sum(sales), 0) AS money FROM ({STAR_FACT_SQL})),
steps AS (
  SELECT 1 AS no, 'raw' AS step, count(*) AS n, sum(money) AS money FROM l
  UNION ALL SELECT 2, 'null_order_id', count(*), sum(money) FROM l WHERE order_id IS NULL
  UNION ALL SELECT 3, 'null_order_date', count(*), sum(money) FROM l WHERE order_id IS NOT NULL AND order_date_dateorders IS NULL
  UNION ALL SELECT 4, 'unreadable_order_date', count(*), sum(money) FROM l
    WHERE order_id IS NOT NULL AND order_date_dateorders IS NOT NULL AND d IS NULL
  UNION ALL SELECT 5, 'staged', n, money FROM staged
  UNION ALL SELECT 6, 'repeated', coalesce(sum(n), 0), sum(money) FROM copies
  UNION ALL SELECT 7, 'star_extra', star.n - staged.n, star.money - staged.money FROM star, staged
  UNION ALL SELECT 8, 'star', n, money FROM star)
SELECT CAST(no AS INT) AS step_no, step, CAST(n AS BIGINT) AS lines, CAST(coalesce(money, 0) AS DECIMAL(20,2)) AS sales FROM steps ORDER BY no
"""

STRICT_BATCH_STAGING_SQL = f"""
WITH m AS (SELECT DISTINCT ON (arrival_id) *, {_PARSED} AS d, order_id IS NULL OR order_date_dateorders IS NULL AS dropped FROM line_arrivals),
b AS (SELECT batch_id, count(*) AS messages, count(*) FILTER (WHERE dropped) AS dropped,
  count(*) FILTER (WHERE NOT dropped AND d IS NULL) AS unreadable,
  sum(TRY_CAST(sales AS DECIMAL(10,2))) FILTER (WHERE NOT dropped) AS sales FROM m GROUP BY batch_id)
SELECT batch_id, messages, dropped, unreadable, unreadable = 0 AS accepted,
  CASE WHEN unreadable = 0 THEN messages - dropped ELSE 0 END AS staged_lines,
  CAST(coalesce(CASE WHEN unreadable = 0 THEN sales END, 0) AS DECIMAL(20,2)) AS staged_sales FROM b
"""
