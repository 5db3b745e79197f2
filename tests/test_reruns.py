"""Jobs run again: after their input changed, and after a failure half-way."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from orderlens.functions.numeric import percentage
from orderlens.plans import features, warehouse
from orderlens.sources.tables import read_order_lines


def test_results_follow_changed_input(spark, small_dir, scratch_dir):
    lines = read_order_lines(spark, small_dir)
    target = os.path.join(scratch_dir, "order_lines.parquet")
    jobs = [warehouse.wide_fact, warehouse.star_fact_preserved_grain, features.features]
    for rows in (lines, lines.where(F.col("order_item_id") % 3 == 0)):
        rows.write.mode("overwrite").parquet(target)
        expected = warehouse.staged_orders(spark, scratch_dir).count()
        assert [job(spark, scratch_dir).count() for job in jobs] == [expected] * len(jobs)


def test_percentages_round_once(spark):
    cases = [(1, 20_001, 0.0), (1, 20_000, 0.01), (2, 3, 66.67), (0, 5, 0.0), (7, 7, 100.0), (1, 0, None)]
    rows = spark.createDataFrame(cases, "part bigint, whole bigint, expected double")
    got = rows.select(percentage(F.col("part"), F.col("whole")).alias("p"), "expected").collect()
    assert [r.p for r in got] == [r.expected for r in got]
