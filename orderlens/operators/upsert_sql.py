"""Independent SQL statements (DuckDB dialect) for the merged current lines and their daily metrics."""

from orderlens.operators.warehouse_sql import PARSED_DATE_SQL
from orderlens.sources.schema import LINE_KEY, RAW_COLUMN_NAMES

_PAYLOAD = [c for c in RAW_COLUMN_NAMES if c not in LINE_KEY]
_COLS = ", ".join(_PAYLOAD)
# Versions still tied are ordered by the whole row, largest first, so the
# statement always picks one row; the merge breaks such ties the same way.
_TIE_BREAK = ", ".join(f"{c} DESC NULLS LAST" for c in _PAYLOAD)

CURRENT_LINES_SQL = f"""
WITH v AS (
  SELECT order_id, order_item_id, 'base' AS version_source, CAST(NULL AS TIMESTAMPTZ) AS arrived_at,
    {_COLS}, CAST(NULL AS BIGINT) AS arrival_id, 0 AS is_arrival
  FROM order_lines WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL
  UNION ALL
  SELECT order_id, order_item_id, 'arrival', arrived_at, {_COLS}, arrival_id, 1
  FROM line_arrivals WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY is_arrival DESC,
        arrived_at DESC NULLS LAST, arrival_id DESC NULLS LAST,
        CASE WHEN is_arrival = 0 THEN days_for_shipping_real END DESC NULLS LAST,
        CASE WHEN is_arrival = 0 THEN late_delivery_risk END DESC NULLS LAST,
        CASE WHEN is_arrival = 0 THEN delivery_status END DESC NULLS LAST,
        {_TIE_BREAK}) AS rn FROM v)
SELECT order_id, order_item_id, version_source, arrived_at, {_COLS} FROM r WHERE rn = 1
"""

ARRIVALS_UPSERT_SQL = CURRENT_LINES_SQL

INCREMENTAL_DAILY_METRICS_SQL = f"""
WITH c AS ({CURRENT_LINES_SQL}),
s AS (SELECT {PARSED_DATE_SQL.format(col="order_date_dateorders")} AS order_date,
        TRY_CAST(sales AS DECIMAL(10,2)) AS sales FROM c WHERE order_id IS NOT NULL)
SELECT order_date, count(*) AS n_lines, CAST(coalesce(sum(sales), 0) AS DECIMAL(20,2)) AS total_sales
FROM s WHERE order_date IS NOT NULL GROUP BY order_date
"""
