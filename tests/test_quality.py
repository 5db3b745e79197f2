"""Data-quality checks against SQL statements and on hand-built faulty rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orderlens.operators import quality
from orderlens.operators import quality_sql as Q
from orderlens.plans import quality as QP
from orderlens.sources.schema import RAW_SCHEMA

from oracle import assert_same_rows, duck

CASES = [
    ("raw_gate", Q.RAW_GATE_SQL),
    ("check_null_keys", Q.CHECK_NULL_KEYS_SQL),
    ("check_duplicate_keys", Q.CHECK_DUPLICATE_KEYS_SQL),
    ("check_date_parse_rate", Q.CHECK_DATE_PARSE_RATE_SQL),
    ("check_non_negative", Q.CHECK_NON_NEGATIVE_SQL),
    ("check_not_null", Q.CHECK_NOT_NULL_SQL),
    ("check_unique", Q.CHECK_UNIQUE_SQL),
    ("check_accepted_values", Q.CHECK_ACCEPTED_VALUES_SQL),
    ("check_accepted_range", Q.CHECK_ACCEPTED_RANGE_SQL),
    ("check_future_dates", Q.CHECK_FUTURE_DATES_SQL),
    ("check_delivery_days", Q.CHECK_DELIVERY_DAYS_SQL),
    ("recency_check", Q.RECENCY_CHECK_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, folder, name, sql):
    data_dir = request.getfixturevalue(folder)
    df = getattr(QP, name)(spark, data_dir)
    assert_same_rows(df, duck(data_dir), sql, ordered=(name == "raw_gate"))


def _raw(spark, rows):
    """Raw lines with only a few fields set; the rest are null."""
    full = [{c: r.get(c) for c in RAW_SCHEMA.fieldNames()} for r in rows]
    return spark.createDataFrame(full, RAW_SCHEMA)


def _deliveries(count):
    """Made-up clean lines: two a day's order, every third one sold at a loss."""
    return [
        dict(
            order_id=700 + k // 2, order_item_id=k % 2, order_customer_id=k % 7, order_country="Norge",
            order_date_dateorders=f"3/{k % 28 + 1}/2022 7:05", shipping_date_dateorders=f"2022-04-{k % 28 + 1:02d} 00:00:00",
            sales=0.0 if k == 0 else 4.25 * k, order_item_total=4.0 * k, order_profit_per_order=1.5 - 3 * (k % 3 == 0),
        )
        for k in range(count)
    ]


def _failed(spark, rows, drop=()):
    report = quality.raw_gate(_raw(spark, rows).drop(*drop))
    failed = {r.rule: r.failures for r in report.collect() if not r.passed}
    if failed:
        with pytest.raises(ValueError):
            quality.enforce_gate(report)
    else:
        quality.enforce_gate(report)
    return failed


def test_gate_verdicts(spark):
    clean = _deliveries(40)
    assert _failed(spark, clean) == {}
    assert _failed(spark, clean + clean[5:8]) == {"duplicate_keys": 3}
    assert _failed(spark, clean + [dict(clean[9], order_item_id=None)]) == {"null_keys": 1}
    assert _failed(spark, clean + [dict(clean[1], order_item_id=8, order_item_total=-0.01)]) == {"negative_amounts": 1}
    assert "missing_columns" in _failed(spark, clean, drop=["sales", "order_country"])


def test_date_rate_limit_is_inclusive(spark):
    rows = []
    for i in range(200):
        rows.append(dict(order_id=i, order_item_id=i, order_date_dateorders="1/2/2020 3:04",
                         shipping_date_dateorders="1/3/2020 3:04", sales=1.0, order_item_total=1.0))
    rows[0]["order_date_dateorders"] = "N/A"
    rows[1]["order_date_dateorders"] = "2/30/2020 1:00"
    rows[2]["shipping_date_dateorders"] = None
    rates = {r.column_name: r for r in quality.check_date_parse_rate(_raw(spark, rows)).collect()}
    assert rates["order_date_dateorders"].failed == 2 and rates["order_date_dateorders"].passed
    rows[3]["order_date_dateorders"] = ""
    rates = {r.column_name: r for r in quality.check_date_parse_rate(_raw(spark, rows)).collect()}
    assert rates["order_date_dateorders"].failed == 3 and not rates["order_date_dateorders"].passed
    assert rates["shipping_date_dateorders"].failed == 1


def test_duplicate_keys_identical_flag(spark):
    rows = _deliveries(6)
    rows += [dict(rows[2]), dict(rows[2]), dict(rows[5], sales=1e6), dict(order_item_id=1), dict(order_item_id=1)]
    found = {(r.order_id, r.order_item_id): (r.surplus, r.identical) for r in quality.check_duplicate_keys(_raw(spark, rows)).collect()}
    assert found == {(701, 0): (2, True), (702, 1): (1, False)}


def test_feature_gate_allows_exactly_one_percent(spark):
    rows = [(float(k), float("inf") if k < 2 else 0.5, None if k < 3 else k) for k in range(200)]
    features = spark.createDataFrame(rows, "steady double, edge double, over int")
    report = {r.column_name: r for r in quality.feature_gate(features, ["steady", "edge", "over", "gone"]).collect()}
    assert [report[c].bad for c in ("steady", "edge", "over", "gone")] == [0, 2, 3, None]
    assert [report[c].passed for c in ("steady", "edge", "over")] == [True, True, False]
    assert not report["gone"].present and not report["steady"].gate_passed


def test_not_empty_and_recency(spark, small_dir):
    staged = QP.staged(spark, small_dir)
    assert quality.check_not_empty(staged).count() == 0
    assert quality.check_not_empty(staged.limit(0)).collect()[0].row_count == 0
    empty = quality.recency_check(staged.limit(0)).collect()[0]
    assert empty.newest_order_date is None and empty.passed is False
    fresh = staged.withColumn("order_date", F.lit("2023-12-28").cast("date"))
    assert quality.recency_check(fresh).collect()[0].days_old == 4
