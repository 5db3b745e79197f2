"""Feature groups and the feature table against SQL; gate and partitioning laws."""

from __future__ import annotations

import pytest

from orderlens.operators import features as FE
from orderlens.operators import features_sql as FS
from orderlens.plans import features as FP
from orderlens.plans.warehouse import wide

from oracle import assert_same_rows, duck

CASES = [
    ("temporal_features", FS.TEMPORAL_FEATURES_SQL),
    ("financial_features", FS.FINANCIAL_FEATURES_SQL),
    ("quantile_flags", FS.QUANTILE_FLAGS_SQL),
    ("delay_features", FS.DELAY_FEATURES_SQL),
    ("category_codes", FS.CATEGORY_CODES_SQL),
    ("customer_features", FS.CUSTOMER_FEATURES_SQL),
    ("region_features", FS.REGION_FEATURES_SQL),
    ("interaction_features", FS.INTERACTION_FEATURES_SQL),
    ("features", FS.FEATURE_TABLE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, folder, name, sql):
    data_dir = request.getfixturevalue(folder)
    df = getattr(FP, name)(spark, data_dir)
    assert_same_rows(df, duck(data_dir), sql, rel=1e-9)


def test_repartitioning_does_not_change_features(spark, odd_dir):
    fact = wide(spark, odd_dir)
    a = sorted(map(tuple, FE.feature_table(fact).collect()), key=repr)
    b = sorted(map(tuple, FE.feature_table(fact.repartition(7, "market")).collect()), key=repr)
    assert a == b


def test_approx_flags_agree_outside_band(spark, odd_dir):
    import numpy as np

    exact = FP.quantile_flags(spark, odd_dir).collect()
    approx = FP.approx_quantile_flags(spark, odd_dir).collect()
    assert len(approx) == len(exact)
    base = FE.fact_base(wide(spark, odd_dir)).select("sales", "order_profit_per_order").toPandas()
    sales = np.sort(base["sales"].dropna().to_numpy(dtype=float))
    profit = np.sort(base["order_profit_per_order"].dropna().to_numpy(dtype=float))

    def band(vals, p):
        return np.percentile(vals, (p - 0.01) * 100), np.percentile(vals, (p + 0.01) * 100)

    s75, s25, p75 = band(sales, 0.75), band(sales, 0.25), band(profit, 0.75)
    by_key = {}
    for r in exact:
        by_key.setdefault((r.order_id, r.order_item_id), []).append(r)
    rows = FE.fact_base(wide(spark, odd_dir)).select("order_id", "order_item_id", "sales", "order_profit_per_order").collect()
    values = {(r.order_id, r.order_item_id): (r.sales, r.order_profit_per_order) for r in rows}
    checked = 0
    for a in approx:
        sv, pv = values[(a.order_id, a.order_item_id)]
        e = by_key[(a.order_id, a.order_item_id)][0]
        if sv is not None and not (s75[0] <= sv <= s75[1]):
            assert a.is_high_value_order == e.is_high_value_order
            checked += 1
        if sv is not None and not (s25[0] <= sv <= s25[1]):
            assert a.is_low_value_order == e.is_low_value_order
        if pv is not None and not (p75[0] <= pv <= p75[1]):
            assert a.is_highly_profitable == e.is_highly_profitable
    assert checked > 0


def test_feature_table_is_gated_and_replaced(spark, small_dir):
    table = "analytics.features_ml_test"
    first = FP.build_feature_table(spark, small_dir, table)
    n = first.count()
    assert len(first.columns) == 45
    again = FP.build_feature_table(spark, small_dir, table)
    assert again.count() == n
