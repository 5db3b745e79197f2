"""Independent SQL statements (DuckDB dialect) for the feature table over ``order_lines``."""

from orderlens.operators.warehouse_sql import WIDE_FACT_SQL

_BASE = f"""
WITH fact AS ({WIDE_FACT_SQL}),
base AS (SELECT order_id, order_item_id, order_date, customer_id, order_year, order_month,
    order_quarter, order_day, days_for_shipping_real, days_for_shipment_scheduled,
    shipping_delay_days, late_delivery_risk, delivery_status, order_region, order_country, market,
    CAST(sales AS DOUBLE) AS sales, CAST(order_profit_per_order AS DOUBLE) AS order_profit_per_order,
    CAST(benefit_per_order AS DOUBLE) AS benefit_per_order, is_on_time, is_profitable,
    performance_score FROM fact),
cuts AS (SELECT quantile_cont(sales, 0.25) AS sales_p25, quantile_cont(sales, 0.75) AS sales_p75,
    quantile_cont(order_profit_per_order, 0.75) AS profit_p75 FROM base),
""" + ",\n".join(
    f"""code_{c} AS (SELECT {c} AS v, CAST(row_number() OVER (ORDER BY first_key, {c}) - 1 AS INTEGER) AS code
    FROM (SELECT {c}, min((order_id IS NULL, order_id, order_item_id IS NULL, order_item_id)) AS first_key
          FROM base WHERE {c} IS NOT NULL GROUP BY {c}))"""
    for c in ("delivery_status", "market", "order_region", "performance_score")
) + """,
cust AS (SELECT customer_id, count(order_id) AS customer_total_orders,
    coalesce(sum(sales), 0) AS customer_total_sales, avg(sales) AS customer_avg_order_value,
    avg(late_delivery_risk) AS customer_late_delivery_rate FROM base
    WHERE customer_id IS NOT NULL GROUP BY customer_id),
reg AS (SELECT order_region, avg(late_delivery_risk) AS region_late_delivery_rate,
    avg(sales) AS region_avg_sales FROM base WHERE order_region IS NOT NULL GROUP BY order_region),
feat AS (SELECT b.*,
  CASE WHEN dayofweek(b.order_date) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend,
  CAST(dayofyear(b.order_date) AS INTEGER) AS days_since_year_start,
  CASE WHEN day(b.order_date) > 25 THEN 1 ELSE 0 END AS is_end_of_month,
  CASE WHEN day(b.order_date) <= 5 THEN 1 ELSE 0 END AS is_beginning_of_month,
  CASE WHEN b.days_for_shipping_real + 1 = 0 THEN NULL
       ELSE b.sales / (b.days_for_shipping_real + 1) END AS revenue_per_shipping_day,
  coalesce(CASE WHEN b.sales = 0 THEN NULL ELSE b.order_profit_per_order / b.sales * 100 END, 0)
    AS profit_margin,
  cuts.sales_p25, cuts.sales_p75, cuts.profit_p75,
  CASE WHEN b.sales > cuts.sales_p75 THEN 1 ELSE 0 END AS is_high_value_order,
  CASE WHEN b.sales < cuts.sales_p25 THEN 1 ELSE 0 END AS is_low_value_order,
  CASE WHEN b.order_profit_per_order > cuts.profit_p75 THEN 1 ELSE 0 END AS is_highly_profitable,
  CASE WHEN b.days_for_shipment_scheduled + 1 = 0 THEN NULL
       ELSE CAST(b.shipping_delay_days AS DOUBLE) / (b.days_for_shipment_scheduled + 1) END
    AS delay_vs_scheduled,
  CASE WHEN b.shipping_delay_days > 7 THEN 1 ELSE 0 END AS is_severe_delay,
  coalesce(cd.code, -1) AS delivery_status_encoded, coalesce(cm.code, -1) AS market_encoded,
  coalesce(cr.code, -1) AS order_region_encoded, coalesce(cp.code, -1) AS performance_score_encoded,
  cust.customer_total_orders, cust.customer_total_sales, cust.customer_avg_order_value,
  cust.customer_late_delivery_rate, reg.region_late_delivery_rate, reg.region_avg_sales
FROM base b CROSS JOIN cuts
LEFT JOIN code_delivery_status cd ON b.delivery_status = cd.v
LEFT JOIN code_market cm ON b.market = cm.v
LEFT JOIN code_order_region cr ON b.order_region = cr.v
LEFT JOIN code_performance_score cp ON b.performance_score = cp.v
LEFT JOIN cust ON b.customer_id = cust.customer_id
LEFT JOIN reg ON b.order_region = reg.order_region)
"""

FEATURE_TABLE_SQL = _BASE + """
SELECT order_id, order_item_id, order_date, customer_id, order_year, order_month, order_quarter,
  order_day, days_for_shipping_real, days_for_shipment_scheduled, shipping_delay_days,
  late_delivery_risk, delivery_status, order_region, order_country, market, sales,
  order_profit_per_order, benefit_per_order, is_on_time, is_profitable, performance_score,
  is_weekend, days_since_year_start, is_end_of_month, is_beginning_of_month,
  revenue_per_shipping_day, profit_margin, is_high_value_order, is_low_value_order,
  is_highly_profitable, delay_vs_scheduled, is_severe_delay, delivery_status_encoded,
  market_encoded, order_region_encoded, performance_score_encoded, customer_total_orders,
  customer_total_sales, customer_avg_order_value, customer_late_delivery_rate,
  region_late_delivery_rate, region_avg_sales,
  CAST(is_high_value_order AS BIGINT) * late_delivery_risk AS high_value_late_risk,
  CAST(market_encoded * order_quarter AS INTEGER) AS market_season_interaction
FROM feat
"""

TEMPORAL_FEATURES_SQL = _BASE + """SELECT order_id, order_item_id, order_date, is_weekend,
  days_since_year_start, is_end_of_month, is_beginning_of_month FROM feat"""

FINANCIAL_FEATURES_SQL = _BASE + """SELECT order_id, order_item_id, revenue_per_shipping_day,
  profit_margin FROM feat"""

QUANTILE_FLAGS_SQL = _BASE + """SELECT order_id, order_item_id, sales_p25, sales_p75, profit_p75,
  is_high_value_order, is_low_value_order, is_highly_profitable FROM feat"""

DELAY_FEATURES_SQL = _BASE + """SELECT order_id, order_item_id, delay_vs_scheduled, is_severe_delay
  FROM feat"""

CATEGORY_CODES_SQL = _BASE + """SELECT order_id, order_item_id, delivery_status_encoded,
  market_encoded, order_region_encoded, performance_score_encoded FROM feat"""

CUSTOMER_FEATURES_SQL = _BASE + """SELECT order_id, order_item_id, customer_id,
  customer_total_orders, customer_total_sales, customer_avg_order_value,
  customer_late_delivery_rate FROM feat"""

REGION_FEATURES_SQL = _BASE + """SELECT order_id, order_item_id, order_region,
  region_late_delivery_rate, region_avg_sales FROM feat"""

INTERACTION_FEATURES_SQL = _BASE + """SELECT order_id, order_item_id,
  CAST(is_high_value_order AS BIGINT) * late_delivery_risk AS high_value_late_risk,
  CAST(market_encoded * order_quarter AS INTEGER) AS market_season_interaction FROM feat"""
