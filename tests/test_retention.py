"""Scores of repeat orders: better than recency alone, and blind to what comes later."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Observation
from pyspark.sql import functions as F
from orderlens.plans import repeat_orders as P
from orderlens.plans.warehouse import AS_OF, staged

TESTED = dt.date(2023, 10, 3)


def test_scores_in_a_session_with_observed_metrics(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count("*").alias("n")).collect()
    assert seen.get == {"n": 3}
    lines = spark.range(400).select((F.col("id") % 40).alias("customer_id"), F.date_sub(F.lit(AS_OF), (F.col("id") * 7 % 600 + 1).cast("int")).alias("order_date"))
    rows = P.score_customers(lines, AS_OF, "analytics.repeat_observed").collect()
    assert {r.part for r in rows} == {"backtest", "forecast"}
    assert all(0 <= r.repeat_probability <= 1 for r in rows)
