"""History features, stock, regional demand, strict staging and the sales account against SQL and their laws."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from orderlens.operators import planning, staging
from orderlens.operators import planning_sql as S
from orderlens.plans import planning as P
from orderlens.plans.warehouse import AS_OF, wide
from orderlens.sources.tables import read_line_arrivals

from oracle import assert_same_rows, duck

CASES = [
    ("leak_free_features", S.LEAK_FREE_FEATURES_SQL),
    ("inventory_reorder_points", S.INVENTORY_REORDER_POINTS_SQL),
    ("region_demand_forecast_inputs", S.REGION_DEMAND_FORECAST_INPUTS_SQL),
    ("sales_reconciliation", S.SALES_RECONCILIATION_SQL),
    ("strict_batch_staging", S.STRICT_BATCH_STAGING_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, folder, name, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(getattr(P, name)(spark, data_dir), duck(data_dir), sql, ordered=name == "sales_reconciliation", rel=1e-7)


def test_strict_staging_refuses_whole_batches(spark, odd_dir):
    messages = read_line_arrivals(spark, odd_dir)
    verdicts = {row.batch_id: row for row in P.stage_accepted_batches(messages, "staging.strict_test").collect()}
    refused = [row for row in verdicts.values() if not row.accepted]
    assert refused and len(refused) < len(verdicts)
    table = spark.table("staging.strict_test")
    assert table.columns == staging.STAGED_COLUMNS
    assert table.count() == sum(row.staged_lines for row in verdicts.values())
    bad = messages.where(F.col("batch_id") == refused[0].batch_id)
    text = staging.unreadable_dates(bad).first().order_date_dateorders
    with pytest.raises(ValueError) as raised:
        staging.strict_staged_orders(bad)
    assert "cannot be read" in str(raised.value) and isinstance(text, str)
    good = next(row.batch_id for row in verdicts.values() if row.accepted and row.staged_lines)
    assert staging.strict_staged_orders(messages.where(F.col("batch_id") == good)).count() > 0


def test_forecast_beats_the_naive_one_and_uses_no_later_day(spark, mid_dir):
    days = planning.region_days(wide(spark, mid_dir), AS_OF).cache()
    last = days.agg(F.max("order_date")).first()[0]
    rows = planning.regional_forecast(days).collect()
    regions = {row.order_region for row in rows}
    wanted = {(r, last + dt.timedelta(days=k)) for r in regions for k in range(-27, 29)}
    assert {(row.order_region, row.order_date) for row in rows} == wanted and len(rows) == len(wanted)
    assert all(math.isfinite(row.predicted_sales) and row.predicted_sales >= 0 for row in rows)
    test = [row for row in rows if row.part == "backtest"]
    assert {row.order_date <= last for row in test} == {True} and all(row.actual_sales is None for row in rows if row.part == "forecast")
    error = lambda name: sum((row.actual_sales - row[name]) ** 2 for row in test)
    assert error("predicted_sales") < error("naive_sales")
    known = {(row.order_region, row.order_date): row.total_sales for row in days.collect()}
    for row in rows[::50]:
        first = last + dt.timedelta(days=-27 if row.part == "backtest" else 1)
        same = first - dt.timedelta(days=(first - row.order_date).days % 7 or 7)
        assert row.naive_sales == float(known[row.order_region, same])

    late = F.col("order_date") > F.lit(last - dt.timedelta(days=28))
    changed = days.withColumn("total_sales", F.when(late, F.lit(0)).otherwise(F.col("total_sales")).cast("decimal(20,2)"))
    again = {(r.order_region, r.order_date): r.predicted_sales for r in planning.regional_forecast(changed).collect() if r.part == "backtest"}
    assert again == {(r.order_region, r.order_date): r.predicted_sales for r in test}
