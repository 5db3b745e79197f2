"""Results stay whole and right when one key holds a third of all rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from orderlens.operators import features as FE
from orderlens.operators.partitioning import balanced


def _raw_rows(n, hot_share=3):
    rows = []
    for i in range(n):
        hot = i % hot_share == 0
        rows.append({
            "order_id": 1 if hot else 1000 + i,
            "order_item_id": 10 if hot else 100000 + i,
            "days_for_shipping_real": i % 9,
            "late_delivery_risk": i % 2,
            "delivery_status": "Late delivery" if i % 2 else "Shipping on time",
            "sales": float(i % 50),
            "customer_id": 7 if hot else i,
        })
    return rows


def test_hot_customer_features_match_brute_force(spark):
    rows = _raw_rows(3000)
    df = spark.createDataFrame(
        [(r["order_id"], r["order_item_id"], r["customer_id"], r["sales"], r["late_delivery_risk"], "R") for r in rows],
        "order_id bigint, order_item_id bigint, customer_id bigint, sales double, late_delivery_risk bigint, order_region string",
    ).repartition(5)
    got = {r.customer_id: r for r in FE.customer_features(df).select(
        "customer_id", "customer_total_orders", "customer_total_sales", "customer_late_delivery_rate").distinct().collect()}
    hot = [r for r in rows if r["customer_id"] == 7]
    assert got[7].customer_total_orders == len(hot)
    assert abs(got[7].customer_total_sales - sum(r["sales"] for r in hot)) < 1e-6
    assert abs(got[7].customer_late_delivery_rate - sum(r["late_delivery_risk"] for r in hot) / len(hot)) < 1e-12


def test_hot_customer_is_split_across_tasks(spark):
    """The join back to the lines deals the lines of one customer to several tasks."""
    small = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    before = {name: spark.conf.get(name) for name in small}
    lines = spark.range(60_000, numPartitions=8).select(
        F.col("id").alias("order_id"),
        F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id")).alias("customer_id"),
        (F.col("id") % 50).cast("double").alias("sales"),
        (F.col("id") % 2).alias("late_delivery_risk"),
    )
    try:
        for name, value in small.items():
            spark.conf.set(name, value)
        out = FE.customer_features(lines)
        assert len(out.collect()) == 60_000
        assert "skew=true" in out._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_cached_partitions_do_not_grow_with_the_input(spark):
    for rows in (50_000, 200_000):
        lines = balanced(spark.range(rows, numPartitions=2), rows, rows_per_partition=5_000)
        sizes = [r["count"] for r in lines.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(sizes) == rows and max(sizes) < 6_000
