"""Staging, facts, dimensions and KPIs against independent SQL statements."""

from __future__ import annotations

import pytest

from orderlens.operators import warehouse_sql as S
from orderlens.plans import warehouse as W

from oracle import assert_same_rows, duck

CASES = [
    ("staged_orders", S.STAGED_ORDERS_SQL),
    ("delivery_performance", S.DELIVERY_PERFORMANCE_SQL),
    ("wide_fact", S.WIDE_FACT_SQL),
    ("global_kpis", S.GLOBAL_KPIS_SQL),
    ("regional_kpis", S.REGIONAL_KPIS_SQL),
    ("monthly_kpis", S.MONTHLY_KPIS_SQL),
    ("sales_by_region", S.SALES_BY_REGION_SQL),
    ("date_dimension", S.DATE_DIMENSION_SQL),
    ("customer_dimension", S.CUSTOMER_DIMENSION_SQL),
    ("product_performance", S.PRODUCT_PERFORMANCE_SQL),
    ("product_dimension", S.PRODUCT_DIMENSION_SQL),
    ("geography_dimension", S.GEOGRAPHY_DIMENSION_SQL),
    ("shipping_dimension", S.SHIPPING_DIMENSION_SQL),
    ("star_fact", S.STAR_FACT_SQL),
    ("star_fact_preserved_grain", S.STAR_FACT_PRESERVED_GRAIN_SQL),
    ("segment_kpis", S.SEGMENT_KPIS_SQL),
    ("shipping_mode_trend", S.SHIPPING_MODE_TREND_SQL),
    ("late_risk_by_region_week", S.LATE_RISK_BY_REGION_WEEK_SQL),
    ("customer_cohorts", S.CUSTOMER_COHORTS_SQL),
    ("carrier_delay_distribution", S.CARRIER_DELAY_DISTRIBUTION_SQL),
    ("product_return_rates", S.PRODUCT_RETURN_RATES_SQL),
    ("order_fulfilment", S.ORDER_FULFILMENT_SQL),
    ("repeat_purchase_gap", S.REPEAT_PURCHASE_GAP_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, folder, name, sql):
    data_dir = request.getfixturevalue(folder)
    df = getattr(W, name)(spark, data_dir)
    assert_same_rows(df, duck(data_dir), sql, ordered=(name == "sales_by_region"))


def test_preserved_grain_keeps_one_row_per_line(spark, odd_dir):
    lines = W.delivery_performance(spark, odd_dir).count()
    assert W.star_fact_preserved_grain(spark, odd_dir).count() == lines
    assert W.star_fact(spark, odd_dir).count() >= lines


def test_empty_fact_gives_one_kpi_row(spark, small_dir):
    from orderlens.operators import kpis

    fact = W.wide_fact(spark, small_dir).limit(0)
    row = kpis.global_kpis(fact).collect()
    assert len(row) == 1
    r = row[0]
    assert r.total_orders == 0 and r.total_days_active == 0 and r.total_customers == 0
    assert r.total_revenue is None and r.excellent_orders is None and r.on_time_delivery_rate is None


def test_published_dimensions_are_ordered(spark, small_dir):
    from orderlens.operators import dimensions as dims

    cust = dims.ordered_dimension(W.customer_dimension(spark, small_dir), "customer_dimension").collect()
    sales = [r.total_sales for r in cust]
    assert sales == sorted(sales, reverse=True)
    dates = [r.date_value for r in dims.ordered_dimension(W.date_dimension(spark, small_dir), "date_dimension").collect()]
    assert dates == sorted(dates)
