"""Newest-version merges and incremental daily metrics against brute-force rebuilds."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from orderlens.operators.incremental import DAY_COLUMNS, _summed, staged_contributions
from orderlens.sources.tables import read_line_arrivals, read_order_lines


def _rows(df):
    def norm(v):
        return "NaN" if isinstance(v, float) and v != v else v

    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


def _brute_force(raw, arrivals):
    """Pick winners in plain Python by the stated rule."""
    best = {}

    def rank(r, is_arrival):
        if is_arrival:
            return (1, r.arrived_at, r.arrival_id, 0, 0, "")
        def nz(v, d):
            return (0, d) if v is None else (1, v)

        return (0, None, None, nz(r.days_for_shipping_real, 0), nz(r.late_delivery_risk, 0), nz(r.delivery_status, ""))

    def key(rk):
        return tuple((x is not None, x) for x in rk)

    for r in raw.collect():
        if r.order_id is None or r.order_item_id is None:
            continue
        k = (r.order_id, r.order_item_id)
        rk = rank(r, False)
        if k not in best or key(rk) > key(best[k][0]):
            best[k] = (rk, "base")
    for r in arrivals.collect():
        if r.order_id is None or r.order_item_id is None:
            continue
        k = (r.order_id, r.order_item_id)
        rk = rank(r, True)
        if k not in best or key(rk) > key(best[k][0]):
            best[k] = (rk, "arrival", r.arrival_id)
    return best


DAYS = {"derive": staged_contributions, "fold": _summed, "derive_from": DAY_COLUMNS}


class _Outage(Exception):
    """Made up for the tests: the machine stops in the middle of a run."""


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_jobs_match_sql(spark, request, folder):
    from oracle import assert_same_rows, duck

    from orderlens.operators import upsert_sql as U
    from orderlens.plans import arrivals as A

    data_dir = request.getfixturevalue(folder)
    con = duck(data_dir)
    assert_same_rows(A.arrivals_upsert(spark, data_dir), con, U.ARRIVALS_UPSERT_SQL)
    fewer = read_line_arrivals(spark, data_dir).withColumn("batch_id", (F.col("batch_id") / 15).cast("bigint"))
    assert_same_rows(A.daily_metrics(read_order_lines(spark, data_dir), fewer), con, U.INCREMENTAL_DAILY_METRICS_SQL)
