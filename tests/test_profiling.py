"""Profile tables against SQL statements, plus bounds for the approximate ones."""

from __future__ import annotations

import pytest
from orderlens.operators import profiling_sql as P
from orderlens.plans import profile as PP

from oracle import assert_same_rows, duck

CASES = [
    ("profile_shape", P.PROFILE_SHAPE_SQL),
    ("profile_nulls", P.PROFILE_NULLS_SQL),
    ("profile_distinct", P.PROFILE_DISTINCT_SQL),
    ("profile_numeric", P.PROFILE_NUMERIC_SQL),
    ("profile_categorical", P.PROFILE_CATEGORICAL_SQL),
    ("sales_histogram", P.SALES_HISTOGRAM_SQL),
    ("sales_density", P.SALES_DENSITY_SQL),
    ("class_distribution", P.CLASS_DISTRIBUTION_SQL),
    ("correlation_matrix", P.CORRELATION_MATRIX_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, folder, name, sql):
    data_dir = request.getfixturevalue(folder)
    df = getattr(PP, name)(spark, data_dir)
    assert_same_rows(df, duck(data_dir), sql, rel=1e-7)


def test_approx_distinct_within_bounds(spark, odd_dir):
    exact = {r.column_name: r["distinct"] for r in PP.profile_distinct(spark, odd_dir).collect()}
    approx = {r.column_name: r.approx_distinct for r in PP.approx_profile_distinct(spark, odd_dir).collect()}
    assert exact.keys() == approx.keys()
    for c, e in exact.items():
        if e <= 100:
            assert approx[c] == e, c
        assert abs(approx[c] - e) <= 0.05 * e, c


def test_approx_quartiles_rank_bounds(spark, odd_dir):
    import numpy as np

    raw = PP.raw_lines(spark, odd_dir)
    got = {r.column_name: r for r in PP.approx_numeric_quartiles(spark, odd_dir).collect()}
    pdf = raw.toPandas()
    for c, r in got.items():
        vals = np.sort(pdf[c].dropna().astype(float).to_numpy())
        vals = vals[~np.isnan(vals)]
        n = len(vals)
        assert r["min"] == vals[0] and r["max"] == vals[-1]
        for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            lo_rank = np.searchsorted(vals, q, "left") + 1
            hi_rank = np.searchsorted(vals, q, "right")
            target_lo, target_hi = max(1, p * n - 0.01 * n), min(n, p * n + 0.01 * n)
            assert hi_rank >= target_lo and lo_rank <= target_hi, (c, p)
