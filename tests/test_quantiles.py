"""Distributed exact percentiles against NumPy on hand-built columns."""

from __future__ import annotations

import numpy as np
import pytest

from orderlens.operators.quantiles import exact_percentiles, long_values, percentile_cutoffs


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_exact_percentiles_match_numpy(spark, parts):
    rng = np.random.default_rng(7)
    a = rng.integers(-50, 50, size=997).astype(float)
    b = rng.normal(size=997)
    rows = [(float(x), float(y)) for x, y in zip(a, b)]
    rows += [(None, float("nan")), (3.0, None), (3.0, 2.5)]  # odd rows: null, NaN, repeats
    df = spark.createDataFrame(rows, "a double, b double").repartition(parts)
    probs = [0.0, 0.25, 0.5, 0.75, 0.8, 1.0]
    got = {(r.column_name, r.p): (r.n, r.value) for r in exact_percentiles(long_values(df, ["a", "b"]), probs, parts).collect()}
    for name in ("a", "b"):
        vals = np.array([r[0 if name == "a" else 1] for r in rows if r[0 if name == "a" else 1] is not None], dtype=float)
        vals = vals[~np.isnan(vals)]
        for p in probs:
            n, v = got[(name, p)]
            assert n == len(vals)
            assert v == pytest.approx(np.percentile(vals, p * 100), rel=1e-12, abs=1e-12)


def test_single_value_and_empty(spark):
    df = spark.createDataFrame([(5.0,), (None,)], "x double")
    cuts = percentile_cutoffs(df, ["x"], [0.25, 0.75])
    assert cuts[("x", 0.25)] == 5.0 and cuts[("x", 0.75)] == 5.0
    empty = spark.createDataFrame([(None,)], "x double")
    assert percentile_cutoffs(empty, ["x"], [0.5])[("x", 0.5)] is None
