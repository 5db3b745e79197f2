"""Independent SQL statements (DuckDB dialect) for the profile of ``order_lines``."""

from orderlens.sources.schema import RAW_COLUMNS

_NUMERIC = [c for c, t in RAW_COLUMNS if t in ("bigint", "double")]
_DOUBLE = [c for c, t in RAW_COLUMNS if t == "double"]
_STRING = [c for c, t in RAW_COLUMNS if t == "string"]


def _clean(c: str) -> str:
    # A NaN with its sign bit set escapes isnan() in DuckDB, so test the text form too.
    nan = f"(isnan({c}) OR CAST({c} AS VARCHAR) ILIKE '%nan%')"
    return f"CASE WHEN {nan} THEN NULL ELSE {c} END" if c in _DOUBLE else c


PROFILE_SHAPE_SQL = " UNION ALL ".join(
    f"SELECT CAST({i + 1} AS INTEGER) AS position, '{c}' AS column_name, '{t}' AS data_type, "
    f"(SELECT count(*) FROM order_lines) AS row_count, CAST({len(RAW_COLUMNS)} AS INTEGER) AS column_count"
    for i, (c, t) in enumerate(RAW_COLUMNS)
)

PROFILE_NULLS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {_clean(c)} IS NULL) AS missing, "
    f"CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE {_clean(c)} IS NULL) / count(*) END "
    f"AS missing_pct FROM order_lines"
    for c, _ in RAW_COLUMNS
)

PROFILE_DISTINCT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {_clean(c)}"
    + (" + 0.0" if c in _DOUBLE else "")
    + ") AS distinct FROM order_lines"
    for c, _ in RAW_COLUMNS
)

PROFILE_NUMERIC_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, "
    f"min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, "
    f"quantile_cont(v, 0.75) AS p75, max(v) AS max "
    f"FROM (SELECT CAST({_clean(c)} AS DOUBLE) AS v FROM order_lines)"
    for c in _NUMERIC
)

PROFILE_CATEGORICAL_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, (SELECT count({c}) FROM order_lines) AS count, "
    f"(SELECT count(DISTINCT {c}) FROM order_lines) AS distinct, "
    f"(SELECT {c} FROM order_lines WHERE {c} IS NOT NULL GROUP BY {c} "
    f"ORDER BY count(*) DESC, {c} LIMIT 1) AS top, "
    f"(SELECT count(*) FROM order_lines WHERE {c} IS NOT NULL GROUP BY {c} "
    f"ORDER BY count(*) DESC LIMIT 1) AS freq"
    for c in _STRING
)

SALES_HISTOGRAM_SQL = """
WITH v AS (SELECT sales AS v FROM order_lines WHERE sales IS NOT NULL AND NOT isnan(sales) AND NOT CAST(sales AS VARCHAR) ILIKE '%nan%'),
r AS (SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
             CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi FROM v),
b AS (SELECT CAST(range AS INTEGER) AS bin FROM range(50)),
e AS (SELECT bin, lo + bin * (hi - lo) / 50 AS lower, lo + (bin + 1) * (hi - lo) / 50 AS upper, hi
      FROM b, r WHERE lo IS NOT NULL)
SELECT bin, lower, upper,
  (SELECT count(*) FROM v WHERE v.v >= e.lower AND (v.v < e.upper OR (e.bin = 49 AND v.v <= e.hi))) AS n
FROM e
"""

SALES_DENSITY_SQL = """
WITH v AS (SELECT sales AS v FROM order_lines WHERE sales IS NOT NULL AND NOT isnan(sales) AND NOT CAST(sales AS VARCHAR) ILIKE '%nan%'),
s AS (SELECT count(*) AS n, min(v) AS lo, max(v) AS hi, stddev_samp(v) AS sd FROM v),
p AS (SELECT CAST(range AS INTEGER) AS point, lo + range * (hi - lo) / 199 AS x,
             sd * pow(n, -0.2) AS h, n, lo, hi FROM range(200), s WHERE n >= 2 AND sd > 0),
d AS (SELECT p.point, p.x, sum(exp(-0.5 * pow((p.x - v.v) / p.h, 2))) / (p.n * p.h * sqrt(2 * pi())) AS density,
        any_value(p.n) AS n, any_value(p.hi - p.lo) AS span
      FROM p, v GROUP BY p.point, p.x, p.n, p.h)
SELECT point, x, density, density * n * span / 50 AS scaled_count FROM d
"""

CLASS_DISTRIBUTION_SQL = """
SELECT late_delivery_risk, count(*) AS n,
  100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM order_lines WHERE late_delivery_risk IS NOT NULL GROUP BY late_delivery_risk
"""

_CORR = ["sales", "order_item_total", "order_profit_per_order", "days_for_shipping_real",
         "days_for_shipment_scheduled"]


def _corr_pair(a: str, b: str) -> str:
    r = "1.0" if a == b else f"corr({_clean(a)}, {_clean(b)})"
    ok = (f"count(*) FILTER (WHERE {_clean(a)} IS NOT NULL AND {_clean(b)} IS NOT NULL) >= 2 "
          f"AND var_pop(CASE WHEN {_clean(b)} IS NOT NULL THEN {_clean(a)} END) > 0 "
          f"AND var_pop(CASE WHEN {_clean(a)} IS NOT NULL THEN {_clean(b)} END) > 0")
    return (f"SELECT '{a}' AS column_a, '{b}' AS column_b, CASE WHEN {ok} THEN {r} END AS r, "
            f"count(*) FILTER (WHERE {_clean(a)} IS NOT NULL AND {_clean(b)} IS NOT NULL) AS n_pairs "
            f"FROM order_lines")


CORRELATION_MATRIX_SQL = " UNION ALL ".join(_corr_pair(a, b) for a in _CORR for b in _CORR)
