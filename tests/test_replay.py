"""The stock replay against a plain walk through the days of each product."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest

from orderlens.plans import planning as P
from orderlens.plans.warehouse import staged


def _walk(demand, point, lead):
    """One product, one day after the other, with a list of orders under way."""
    size = max(math.ceil(28 * sum(demand) / len(demand) - 1e-9), 1)
    point, lead = math.ceil(point - 1e-6), max(math.ceil(lead), 1)
    stock, under_way, lost, empty, orders, held = point + size, [], 0, 0, 0, 0
    for day, wanted in enumerate(demand):
        stock += sum(units for due, units in under_way if due == day)
        under_way = [(due, units) for due, units in under_way if due > day]
        sold = min(wanted, stock)
        stock -= sold
        lost += wanted - sold
        empty += wanted > sold
        level = stock + sum(units for _, units in under_way)
        if level <= point:
            under_way.append((day + lead, point + size - level))
            orders += 1
        held += stock
    return sum(demand), lost, empty, orders, held / len(demand)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_replay_matches_a_plain_walk(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    lines = [r for r in staged(spark, data_dir).select("market", "product_card_id", "order_date", "order_item_quantity").collect() if r.order_date <= dt.date(2024, 1, 1)]
    first, last = min(r.order_date for r in lines), max(r.order_date for r in lines)
    units = defaultdict(lambda: [0] * ((last - first).days + 1))
    for r in lines:
        units[r.market, r.product_card_id][(r.order_date - first).days] += r.order_item_quantity or 0
    points = {(r.market, r.product_card_id): r for r in P.inventory_reorder_points(spark, data_dir).collect() if r.reorder_point is not None}
    got = {(r.market, r.product_card_id): r for r in P.stock_replay(spark, data_dir).collect()}
    assert got.keys() == points.keys() and len(got) > 5
    for key, row in got.items():
        expected = _walk([max(n, 0) for n in units[key]], points[key].reorder_point, points[key].avg_lead_days)
        assert tuple(row)[2:6] == expected[:4] and row.avg_stock == pytest.approx(expected[4])
        assert row.fill_rate == (pytest.approx(1 - expected[1] / expected[0]) if expected[0] else None)
    assert any(r.lost_units for r in got.values()) or folder == "odd_dir"
