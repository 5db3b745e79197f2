"""Independent SQL statements (DuckDB dialect) for the staging, fact, dimension and KPI jobs.

Each constant states, independently of the Spark code, what one job returns
when the raw table is registered as the view ``order_lines``.  The tests run
these statements with DuckDB and compare the results with the Spark jobs.
"""

# Order and ship time texts: the same four layouts the Spark parser accepts.
PARSED_DATE_SQL = """CAST(try_strptime(trim({col}),
    ['%m/%d/%Y %H:%M', '%m/%d/%Y %H:%M:%S', '%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) AS DATE)"""


def _money(col: str, p: int = 10, s: int = 2) -> str:
    return f"TRY_CAST({col} AS DECIMAL({p},{s})) AS {col}"


STAGED_ORDERS_SQL = f"""
SELECT order_id, order_item_id, order_customer_id, customer_id,
  {PARSED_DATE_SQL.format(col="order_date_dateorders")} AS order_date,
  customer_fname, customer_lname, customer_email, customer_city, customer_state,
  customer_country, customer_zipcode, customer_segment, order_city, order_country,
  order_state, order_region, order_status, market, product_name, product_card_id,
  product_category_id, category_name, product_price, product_status,
  {_money("sales")}, {_money("order_item_discount")}, {_money("order_item_discount_rate", 5, 4)},
  {_money("order_item_product_price")}, {_money("order_item_profit_ratio", 5, 4)},
  {_money("order_item_total")}, {_money("order_profit_per_order")},
  {_money("benefit_per_order")}, {_money("sales_per_customer")},
  days_for_shipping_real, days_for_shipment_scheduled, delivery_status,
  late_delivery_risk, shipping_mode, order_item_quantity, latitude_src, longitude_src,
  department_name, department_id
FROM order_lines
WHERE order_id IS NOT NULL
  AND {PARSED_DATE_SQL.format(col="order_date_dateorders")} IS NOT NULL
"""

DELIVERY_PERFORMANCE_SQL = f"""
WITH staged AS ({STAGED_ORDERS_SQL})
SELECT order_id, order_item_id, order_date, customer_id, product_card_id,
  days_for_shipping_real, days_for_shipment_scheduled,
  days_for_shipping_real - days_for_shipment_scheduled AS shipping_delay_days,
  CASE WHEN days_for_shipping_real - days_for_shipment_scheduled <= 0 THEN 'On Time'
       WHEN days_for_shipping_real - days_for_shipment_scheduled BETWEEN 1 AND 3 THEN 'Slightly Late'
       WHEN days_for_shipping_real - days_for_shipment_scheduled BETWEEN 4 AND 7 THEN 'Late'
       ELSE 'Very Late' END AS delay_category,
  late_delivery_risk, delivery_status, shipping_mode, order_region, order_country,
  order_city, order_state, market, sales, order_profit_per_order, benefit_per_order
FROM staged
"""

WIDE_FACT_SQL = f"""
WITH delivery AS ({DELIVERY_PERFORMANCE_SQL})
SELECT order_id, order_item_id, order_date, customer_id,
  CAST(year(order_date) AS INTEGER) AS order_year,
  CAST(month(order_date) AS INTEGER) AS order_month,
  CAST(quarter(order_date) AS INTEGER) AS order_quarter,
  CAST(day(order_date) AS INTEGER) AS order_day,
  rpad(dayname(order_date), 9, ' ') AS order_day_name,
  days_for_shipping_real, days_for_shipment_scheduled, shipping_delay_days, delay_category,
  late_delivery_risk, delivery_status, order_region, order_country, order_city, market,
  sales, order_profit_per_order, benefit_per_order,
  CASE WHEN shipping_delay_days <= 0 THEN 1 ELSE 0 END AS is_on_time,
  CASE WHEN order_profit_per_order > 0 THEN 1 ELSE 0 END AS is_profitable,
  CASE WHEN shipping_delay_days <= 0 AND order_profit_per_order > 0 THEN 'Excellent'
       WHEN shipping_delay_days <= 3 AND order_profit_per_order > 0 THEN 'Good'
       WHEN shipping_delay_days <= 7 OR order_profit_per_order > 0 THEN 'Average'
       ELSE 'Poor' END AS performance_score
FROM delivery
"""

_KPI_MEASURES_SQL = """
  count(DISTINCT order_date) AS total_days_active,
  count(DISTINCT order_id) AS total_orders,
  count(DISTINCT customer_id) AS total_customers,
  CAST(sum(sales) AS DECIMAL(20,2)) AS total_revenue,
  CAST(sum(sales) AS DOUBLE) / count(sales) AS avg_order_value,
  CAST(sum(order_profit_per_order) AS DECIMAL(20,2)) AS total_profit,
  CAST(sum(order_profit_per_order) AS DOUBLE) / count(order_profit_per_order) AS avg_profit_per_order,
  CAST(sum(benefit_per_order) AS DECIMAL(20,2)) AS total_benefit,
  CAST(sum(days_for_shipping_real) AS DOUBLE) / count(days_for_shipping_real) AS avg_shipping_days,
  CAST(sum(shipping_delay_days) AS DOUBLE) / count(shipping_delay_days) AS avg_delay_days,
  CAST((20000 * count(*) FILTER (WHERE is_on_time = 1) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS on_time_delivery_rate,
  CAST((20000 * count(*) FILTER (WHERE late_delivery_risk = 1) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS late_delivery_risk_rate,
  CAST((20000 * count(*) FILTER (WHERE is_profitable = 1) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS profitable_orders_rate,
  sum(CASE WHEN performance_score = 'Excellent' THEN 1 ELSE 0 END) AS excellent_orders,
  sum(CASE WHEN performance_score = 'Good' THEN 1 ELSE 0 END) AS good_orders,
  sum(CASE WHEN performance_score = 'Average' THEN 1 ELSE 0 END) AS average_orders,
  sum(CASE WHEN performance_score = 'Poor' THEN 1 ELSE 0 END) AS poor_orders
"""

GLOBAL_KPIS_SQL = f"""
WITH fact AS ({WIDE_FACT_SQL})
SELECT min(order_date) AS first_order_date, max(order_date) AS last_order_date,
{_KPI_MEASURES_SQL}
FROM fact
"""

REGIONAL_KPIS_SQL = f"""
WITH fact AS ({WIDE_FACT_SQL})
SELECT market, order_region, min(order_date) AS first_order_date,
  max(order_date) AS last_order_date,
{_KPI_MEASURES_SQL}
FROM fact GROUP BY market, order_region
"""

MONTHLY_KPIS_SQL = f"""
WITH fact AS ({WIDE_FACT_SQL})
SELECT strftime(order_date, '%Y-%m') AS year_month,
{_KPI_MEASURES_SQL}
FROM fact GROUP BY 1
"""

SALES_BY_REGION_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total_sales DESC NULLS LAST, order_region) AS INTEGER) AS rank,
  order_region, total_sales
FROM (SELECT order_region, sum(sales) AS total_sales FROM order_lines
      WHERE order_region IS NOT NULL GROUP BY order_region)
"""

DATE_DIMENSION_SQL = f"""
WITH d AS (
  SELECT DISTINCT {PARSED_DATE_SQL.format(col="order_date_dateorders")} AS date_value
  FROM order_lines)
SELECT CAST(row_number() OVER (ORDER BY date_value) AS INTEGER) AS date_id, date_value,
  CAST(year(date_value) AS INTEGER) AS year, CAST(quarter(date_value) AS INTEGER) AS quarter,
  CAST(month(date_value) AS INTEGER) AS month, CAST(day(date_value) AS INTEGER) AS day,
  CAST(dayofweek(date_value) AS INTEGER) AS day_of_week,
  CAST(dayofyear(date_value) AS INTEGER) AS day_of_year,
  CAST(weekofyear(date_value) AS INTEGER) AS week_of_year,
  rpad(monthname(date_value), 9, ' ') AS month_name,
  rpad(dayname(date_value), 9, ' ') AS day_name,
  strftime(date_value, '%Y-%m') AS year_month,
  CAST(year(date_value) AS VARCHAR) || '-' || CAST(quarter(date_value) AS VARCHAR) AS year_quarter,
  CASE WHEN dayofweek(date_value) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend,
  CASE WHEN day(date_value) <= 5 THEN 1 ELSE 0 END AS is_month_start,
  CASE WHEN day(date_value) >= 25 THEN 1 ELSE 0 END AS is_month_end,
  CAST(year(date_value) AS INTEGER) AS fiscal_year,
  CASE WHEN month(date_value) IN (12, 1, 2) THEN 'Winter'
       WHEN month(date_value) IN (3, 4, 5) THEN 'Spring'
       WHEN month(date_value) IN (6, 7, 8) THEN 'Summer' ELSE 'Fall' END AS season
FROM d WHERE date_value IS NOT NULL
"""

CUSTOMER_DIMENSION_SQL = f"""
WITH c AS (
  SELECT customer_id, customer_fname, customer_lname, customer_segment, customer_city,
    customer_state, customer_country, customer_zipcode,
    count(DISTINCT order_id) AS total_orders, sum(sales) AS total_sales,
    avg(sales) AS avg_order_value, sum(order_profit_per_order) AS total_profit,
    count(*) FILTER (WHERE late_delivery_risk = 1) / count(*) AS late_delivery_rate,
    count(*) FILTER (WHERE delivery_status = 'Shipping canceled') / count(*) AS cancellation_rate,
    min({PARSED_DATE_SQL.format(col="order_date_dateorders")}) AS first_order_date,
    max({PARSED_DATE_SQL.format(col="order_date_dateorders")}) AS last_order_date,
    count(DISTINCT product_card_id) AS unique_products_purchased,
    count(DISTINCT category_name) AS unique_categories_purchased
  FROM order_lines WHERE customer_id IS NOT NULL
  GROUP BY customer_id, customer_fname, customer_lname, customer_segment, customer_city,
    customer_state, customer_country, customer_zipcode)
SELECT customer_id, customer_fname || ' ' || customer_lname AS customer_full_name,
  customer_segment, customer_city, customer_state, customer_country, customer_zipcode,
  total_orders, total_sales, avg_order_value, total_profit, late_delivery_rate,
  cancellation_rate, first_order_date, last_order_date,
  CAST(DATE '2024-01-01' - last_order_date AS INTEGER) AS days_since_last_order,
  unique_products_purchased, unique_categories_purchased,
  CASE WHEN total_orders >= 10 AND avg_order_value > 500 THEN 'VIP'
       WHEN total_orders >= 5 AND avg_order_value > 300 THEN 'High Value'
       WHEN total_orders >= 3 THEN 'Regular'
       WHEN total_orders >= 2 THEN 'Occasional' ELSE 'New' END AS customer_tier,
  round(total_sales, 2) AS customer_lifetime_value,
  CASE WHEN DATE '2024-01-01' - last_order_date <= 90 THEN 'Active'
       WHEN DATE '2024-01-01' - last_order_date <= 180 THEN 'At Risk'
       ELSE 'Inactive' END AS customer_status
FROM c
"""

_PRODUCT_AGG_SQL = f"""
WITH staged AS ({STAGED_ORDERS_SQL})
SELECT product_card_id, product_name, category_name, product_category_id,
  count(DISTINCT order_id) AS total_orders,
  sum(order_item_quantity) AS total_quantity_sold,
  CAST(sum(sales) AS DECIMAL(20,2)) AS total_sales,
  CAST(sum(sales) AS DOUBLE) / count(sales) AS avg_sales_per_order,
  CAST(sum(order_profit_per_order) AS DECIMAL(20,2)) AS total_profit,
  CAST(sum(order_profit_per_order) AS DOUBLE) / count(order_profit_per_order) AS avg_profit_per_order,
  CAST(sum(order_item_profit_ratio) AS DOUBLE) / count(order_item_profit_ratio) AS avg_profit_ratio,
  CAST(sum(order_item_discount_rate) AS DOUBLE) / count(order_item_discount_rate) AS avg_discount_rate,
  count(*) FILTER (WHERE late_delivery_risk = 1) AS late_delivery_count,
  count(*) FILTER (WHERE late_delivery_risk = 1) / count(*) AS late_delivery_rate,
  max(product_status) AS product_status,
  sum(product_price) / count(product_price) AS avg_product_price
FROM staged
GROUP BY product_card_id, product_name, category_name, product_category_id
"""

PRODUCT_PERFORMANCE_SQL = _PRODUCT_AGG_SQL

PRODUCT_DIMENSION_SQL = f"""
WITH p AS ({_PRODUCT_AGG_SQL}),
cuts AS (SELECT quantile_cont(CAST(total_sales AS DOUBLE), 0.8) AS p80,
                quantile_cont(CAST(total_sales AS DOUBLE), 0.5) AS p50 FROM p)
SELECT product_card_id, product_name, category_name, product_category_id, total_orders,
  total_quantity_sold, total_sales, avg_sales_per_order, total_profit, avg_profit_per_order,
  avg_profit_ratio, avg_discount_rate, late_delivery_count,
  CAST(round(CAST(late_delivery_rate * 100 AS DECIMAL(38,6)), 2) AS DOUBLE) AS late_delivery_rate_pct, product_status, avg_product_price,
  CASE WHEN CAST(total_sales AS DOUBLE) >= p80 THEN 'A'
       WHEN CAST(total_sales AS DOUBLE) >= p50 THEN 'B' ELSE 'C' END AS abc_classification,
  CASE WHEN late_delivery_rate > 0.3 THEN 'High Risk'
       WHEN late_delivery_rate > 0.15 THEN 'Medium Risk' ELSE 'Low Risk' END AS delivery_risk_level
FROM p, cuts
"""

GEOGRAPHY_DIMENSION_SQL = f"""
WITH delivery AS ({DELIVERY_PERFORMANCE_SQL}),
loc AS (SELECT DISTINCT order_city, order_state, order_country, order_region, market,
          latitude_dest, longitude_dest FROM order_lines WHERE order_country IS NOT NULL),
m AS (SELECT order_city, order_state, order_country,
        count(DISTINCT customer_id) AS total_customers, count(DISTINCT order_id) AS total_orders,
        sum(sales) AS s, count(sales) AS sn,
        count(*) FILTER (WHERE late_delivery_risk = 1) AS late, count(*) AS lines,
        CAST(sum(shipping_delay_days) AS DOUBLE) / count(shipping_delay_days) AS delay
      FROM delivery GROUP BY 1, 2, 3)
SELECT CAST(row_number() OVER (ORDER BY m.s DESC NULLS FIRST, loc.order_city NULLS FIRST,
    loc.order_state NULLS FIRST, loc.order_country NULLS FIRST, loc.order_region NULLS FIRST,
    loc.market NULLS FIRST, loc.latitude_dest NULLS FIRST, loc.longitude_dest NULLS FIRST) AS INTEGER)
    AS geography_id,
  loc.order_city AS city, loc.order_state AS state, loc.order_country AS country,
  loc.order_region AS region, loc.market, loc.latitude_dest AS latitude,
  loc.longitude_dest AS longitude,
  coalesce(m.total_customers, 0) AS total_customers, coalesce(m.total_orders, 0) AS total_orders,
  CAST(m.s AS DECIMAL(20,2)) AS total_sales,
  CAST(round(CAST(CAST(m.s AS DOUBLE) / m.sn AS DECIMAL(38,6)), 2) AS DECIMAL(20,2)) AS avg_order_value,
  coalesce(CAST((20000 * m.late + m.lines) // (2 * m.lines) AS DOUBLE) / 100, 0) AS late_delivery_rate_pct,
  round(m.delay, 2) AS avg_shipping_delay_days
FROM loc LEFT JOIN m ON loc.order_city = m.order_city AND loc.order_state = m.order_state
  AND loc.order_country = m.order_country
"""

SHIPPING_DIMENSION_SQL = f"""
WITH delivery AS ({DELIVERY_PERFORMANCE_SQL}),
s AS (SELECT shipping_mode, delivery_status, count(*) AS total_shipments,
        round(CAST(sum(days_for_shipping_real) AS DOUBLE) / count(days_for_shipping_real), 2) AS avg_delivery_days,
        round(CAST(sum(days_for_shipment_scheduled) AS DOUBLE) / count(days_for_shipment_scheduled), 2) AS avg_scheduled_days,
        round(CAST(sum(shipping_delay_days) AS DOUBLE) / count(shipping_delay_days), 2) AS avg_delay_days,
        CAST((20000 * count(*) FILTER (WHERE late_delivery_risk = 1) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS late_risk_rate_pct
      FROM delivery WHERE shipping_mode IS NOT NULL AND delivery_status IS NOT NULL
      GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY total_shipments DESC, shipping_mode, delivery_status) AS INTEGER)
    AS shipping_id,
  shipping_mode, delivery_status,
  CASE WHEN contains(shipping_mode, 'Same Day') THEN 'Express'
       WHEN contains(shipping_mode, 'First Class') THEN 'Priority'
       WHEN contains(shipping_mode, 'Second Class') THEN 'Standard'
       WHEN contains(shipping_mode, 'Standard') THEN 'Economy' ELSE 'Other' END AS shipping_class,
  CASE delivery_status WHEN 'Shipping on time' THEN 'On Time' WHEN 'Advance shipping' THEN 'Early'
       WHEN 'Late delivery' THEN 'Late' WHEN 'Shipping canceled' THEN 'Canceled'
       ELSE 'Unknown' END AS delivery_status_simple,
  total_shipments, avg_delivery_days, avg_scheduled_days, avg_delay_days, late_risk_rate_pct
FROM s
"""


def _star_fact_sql(preserve_grain: bool) -> str:
    if preserve_grain:
        geo = """(SELECT city, state, country, region, min(geography_id) AS geography_id
                  FROM geo GROUP BY 1, 2, 3, 4) g
             ON d.order_city = g.city AND d.order_state = g.state
            AND d.order_country = g.country AND d.order_region = g.region"""
    else:
        geo = """geo g ON d.order_city = g.city AND d.order_country = g.country
            AND d.order_region = g.region"""
    return f"""
WITH d AS ({DELIVERY_PERFORMANCE_SQL}),
dates AS ({DATE_DIMENSION_SQL}),
geo AS ({GEOGRAPHY_DIMENSION_SQL}),
ship AS ({SHIPPING_DIMENSION_SQL})
SELECT d.order_id, d.order_item_id, dates.date_id, d.customer_id, d.product_card_id,
  g.geography_id, ship.shipping_id, d.order_date,
  CAST(year(d.order_date) AS INTEGER) AS order_year,
  CAST(month(d.order_date) AS INTEGER) AS order_month,
  CAST(quarter(d.order_date) AS INTEGER) AS order_quarter,
  CAST(day(d.order_date) AS INTEGER) AS order_day,
  d.days_for_shipping_real, d.days_for_shipment_scheduled, d.shipping_delay_days,
  d.delay_category, d.late_delivery_risk, d.delivery_status, d.sales,
  d.order_profit_per_order, d.benefit_per_order,
  CASE WHEN d.shipping_delay_days <= 0 THEN 1 ELSE 0 END AS is_on_time,
  CASE WHEN d.order_profit_per_order > 0 THEN 1 ELSE 0 END AS is_profitable,
  CASE WHEN d.shipping_delay_days <= -2 THEN 'Excellent' WHEN d.shipping_delay_days <= 0 THEN 'Good'
       WHEN d.shipping_delay_days <= 3 THEN 'Average' WHEN d.shipping_delay_days <= 7 THEN 'Poor'
       ELSE 'Critical' END AS performance_score
FROM d
LEFT JOIN dates ON d.order_date = dates.date_value
LEFT JOIN {geo}
LEFT JOIN ship ON d.shipping_mode = ship.shipping_mode AND d.delivery_status = ship.delivery_status
"""


STAR_FACT_SQL = _star_fact_sql(False)
STAR_FACT_PRESERVED_GRAIN_SQL = _star_fact_sql(True)


SEGMENT_KPIS_SQL = f"""
WITH staged AS ({STAGED_ORDERS_SQL}),
fact AS (SELECT customer_segment, order_date, order_id, customer_id, sales, order_profit_per_order,
    benefit_per_order, days_for_shipping_real, late_delivery_risk,
    days_for_shipping_real - days_for_shipment_scheduled AS shipping_delay_days,
    CASE WHEN days_for_shipping_real - days_for_shipment_scheduled <= 0 THEN 1 ELSE 0 END AS is_on_time,
    CASE WHEN order_profit_per_order > 0 THEN 1 ELSE 0 END AS is_profitable,
    CASE WHEN days_for_shipping_real - days_for_shipment_scheduled <= 0 AND order_profit_per_order > 0 THEN 'Excellent'
         WHEN days_for_shipping_real - days_for_shipment_scheduled <= 3 AND order_profit_per_order > 0 THEN 'Good'
         WHEN days_for_shipping_real - days_for_shipment_scheduled <= 7 OR order_profit_per_order > 0 THEN 'Average'
         ELSE 'Poor' END AS performance_score
  FROM staged)
SELECT customer_segment, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
{_KPI_MEASURES_SQL}
FROM fact GROUP BY customer_segment
"""

SHIPPING_MODE_TREND_SQL = f"""
WITH d AS ({DELIVERY_PERFORMANCE_SQL})
SELECT shipping_mode, strftime(order_date, '%Y-%m') AS year_month, count(*) AS lines,
  CAST((20000 * count(*) FILTER (WHERE shipping_delay_days <= 0) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS on_time_pct,
  CAST((20000 * count(*) FILTER (WHERE late_delivery_risk = 1) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS late_pct,
  CAST(sum(shipping_delay_days) AS DOUBLE) / count(shipping_delay_days) AS avg_delay_days
FROM d GROUP BY 1, 2
"""


LATE_RISK_BY_REGION_WEEK_SQL = f"""
WITH fact AS ({WIDE_FACT_SQL})
SELECT order_region, CAST(date_trunc('week', order_date) AS DATE) AS week_start, count(*) AS lines,
  CAST((20000 * count(*) FILTER (WHERE late_delivery_risk = 1) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS late_pct
FROM fact GROUP BY 1, 2
"""


CUSTOMER_COHORTS_SQL = f"""
WITH fact AS ({WIDE_FACT_SQL}),
f AS (SELECT customer_id, min(order_date) AS first_date FROM fact WHERE customer_id IS NOT NULL GROUP BY 1),
l AS (SELECT CAST(date_trunc('month', f.first_date) AS DATE) AS cohort_month,
        CAST(date_trunc('month', fact.order_date) AS DATE) AS order_month, fact.customer_id, fact.order_id, fact.sales
      FROM fact JOIN f USING (customer_id))
SELECT cohort_month, order_month,
  CAST(date_diff('month', cohort_month, order_month) AS INTEGER) AS months_since_first,
  count(DISTINCT customer_id) AS active_customers, count(DISTINCT order_id) AS orders, count(*) AS lines,
  CAST(sum(sales) AS DECIMAL(20,2)) AS sales
FROM l GROUP BY 1, 2
"""


CARRIER_DELAY_DISTRIBUTION_SQL = f"""
WITH d AS ({DELIVERY_PERFORMANCE_SQL}),
c AS (SELECT shipping_mode, shipping_delay_days, count(*) AS lines FROM d
      WHERE shipping_mode IS NOT NULL AND shipping_delay_days IS NOT NULL GROUP BY 1, 2)
SELECT shipping_mode, shipping_delay_days, lines,
  lines * 100.0 / sum(lines) OVER (PARTITION BY shipping_mode) AS pct_of_mode
FROM c
"""


PRODUCT_RETURN_RATES_SQL = f"""
WITH staged AS ({STAGED_ORDERS_SQL})
SELECT product_card_id, product_name, count(*) AS lines,
  count(*) FILTER (WHERE sales < 0) AS returned_lines,
  CAST((20000 * count(*) FILTER (WHERE sales < 0) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS return_pct,
  CAST(coalesce(sum(CASE WHEN sales < 0 THEN sales END), 0) AS DECIMAL(20,2)) AS returned_sales
FROM staged GROUP BY 1, 2
"""


ORDER_FULFILMENT_SQL = f"""
WITH fact AS ({WIDE_FACT_SQL}),
o AS (SELECT market, strftime(order_date, '%Y-%m') AS year_month, order_id, min(is_on_time) AS all_on_time
      FROM fact WHERE order_id IS NOT NULL GROUP BY 1, 2, 3)
SELECT market, year_month, count(*) AS orders,
  count(*) FILTER (WHERE all_on_time = 1) AS fully_on_time_orders,
  CAST((20000 * count(*) FILTER (WHERE all_on_time = 1) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS fully_on_time_pct
FROM o GROUP BY 1, 2
"""


REPEAT_PURCHASE_GAP_SQL = f"""
WITH staged AS ({STAGED_ORDERS_SQL}),
o AS (SELECT DISTINCT customer_segment, customer_id, order_id, order_date FROM staged
      WHERE customer_id IS NOT NULL AND order_id IS NOT NULL),
g AS (SELECT customer_segment, order_date - lag(order_date) OVER (
        PARTITION BY customer_segment, customer_id ORDER BY order_date, order_id) AS gap_days FROM o),
c AS (SELECT customer_segment, CAST(gap_days AS INTEGER) AS gap_days, count(*) AS gaps FROM g
      WHERE gap_days IS NOT NULL GROUP BY 1, 2)
SELECT customer_segment, gap_days, gaps, gaps * 100.0 / sum(gaps) OVER (PARTITION BY customer_segment) AS pct_of_segment
FROM c
"""
