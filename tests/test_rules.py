"""Classification rules, date parts and parsing at their boundaries, on hand-built rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderlens.functions import dates as D
from orderlens.functions import rules as R
from orderlens.functions.numeric import percentage


def _col(spark, values, kind):
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


def test_delay_category_and_scores(spark):
    delays = [-3, -2, -1, 0, 1, 3, 4, 7, 8, None]
    df = _col(spark, delays, "bigint").select(
        "v", R.delay_category(F.col("v")).alias("c"), R.delay_score(F.col("v")).alias("s")
    )
    got = {r.v: (r.c, r.s) for r in df.collect()}
    assert got[0] == ("On Time", "Good") and got[-2] == ("On Time", "Excellent")
    assert got[-1] == ("On Time", "Good") and got[1] == ("Slightly Late", "Average")
    assert got[3] == ("Slightly Late", "Average") and got[4] == ("Late", "Poor")
    assert got[7] == ("Late", "Poor") and got[8] == ("Very Late", "Critical")
    assert got[None] == ("Very Late", "Critical")


@pytest.mark.parametrize(
    "delay,profit,expected",
    [
        (0, 1.0, "Excellent"), (0, 0.0, "Average"), (0, None, "Average"), (3, 1.0, "Good"),
        (4, 1.0, "Average"), (7, -1.0, "Average"), (8, -1.0, "Poor"), (8, None, "Poor"),
        (None, 1.0, "Average"), (None, None, "Poor"), (-3, -5.0, "Average"),
    ],
)
def test_delay_profit_score(spark, delay, profit, expected):
    df = spark.createDataFrame([(delay, profit)], "d bigint, p double")
    assert df.select(R.delay_profit_score(F.col("d"), F.col("p"))).first()[0] == expected


@pytest.mark.parametrize(
    "orders,avg,tier",
    [(10, 500.01, "VIP"), (10, 500.0, "High Value"), (5, 300.0, "Regular"), (5, 300.5, "High Value"),
     (3, 0.0, "Regular"), (2, 999.0, "Occasional"), (1, 999.0, "New"), (None, None, "New")],
)
def test_customer_tier(spark, orders, avg, tier):
    df = spark.createDataFrame([(orders, avg)], "o bigint, a double")
    assert df.select(R.customer_tier(F.col("o"), F.col("a"))).first()[0] == tier


def test_customer_status_and_risk_levels(spark):
    days = _col(spark, [90, 91, 180, 181, None], "int").select("v", R.customer_status(F.col("v")).alias("s"))
    assert {r.v: r.s for r in days.collect()} == {90: "Active", 91: "At Risk", 180: "At Risk", 181: "Inactive", None: "Inactive"}
    rates = _col(spark, [0.15, 0.1500001, 0.3, 0.30001], "double").select("v", R.delivery_risk_level(F.col("v")).alias("s"))
    assert [r.s for r in rates.orderBy("v").collect()] == ["Low Risk", "Medium Risk", "Medium Risk", "High Risk"]


def test_shipping_labels(spark):
    modes = ["Same Day", "First Class", "Second Class", "Standard Class", "Freight", "same day"]
    df = _col(spark, modes, "string").select("v", R.shipping_class(F.col("v")).alias("c"))
    assert [r.c for r in df.collect()] == ["Express", "Priority", "Standard", "Economy", "Other", "Other"]
    st = ["Shipping on time", "Advance shipping", "Late delivery", "Shipping canceled", "late delivery", "Shipping on time "]
    df = _col(spark, st, "string").select(R.delivery_status_simple(F.col("v")).alias("c"))
    assert [r.c for r in df.collect()] == ["On Time", "Early", "Late", "Canceled", "Unknown", "Unknown"]


def test_date_parsing_layouts(spark):
    texts = {
        "1/6/2021 17:52": dt.date(2021, 1, 6), "01/06/2021 7:05": dt.date(2021, 1, 6),
        "12/31/2022 23:59:59": dt.date(2022, 12, 31), " 2/28/2023 0:00 ": dt.date(2023, 2, 28),
        "2022-02-28 10:00:00": dt.date(2022, 2, 28), "2022-02-28": dt.date(2022, 2, 28),
        "2/29/2024 1:00": dt.date(2024, 2, 29),
        "2/29/2023 1:00": None, "2022-02-30 10:00:00": None, "31.12.2022": None, "N/A": None, "": None,
        "tbd": None, "13/1/2021 1:00": None,
    }
    df = _col(spark, list(texts), "string").select("v", D.parse_date(F.col("v")).alias("d"))
    assert {r.v: r.d for r in df.collect()} == texts


def test_calendar_parts(spark):
    days = [dt.date(2017, 1, 1), dt.date(2024, 2, 29), dt.date(2023, 3, 5), dt.date(2023, 3, 6),
            dt.date(2023, 3, 24), dt.date(2023, 3, 25), dt.date(2023, 3, 26), dt.date(2023, 12, 1)]
    df = _col(spark, days, "date").select(
        "v", D.day_of_week_sunday0(F.col("v")).alias("dow"), F.weekofyear("v").alias("wk"),
        D.padded_day_name(F.col("v")).alias("name"), D.season(F.col("v")).alias("season"),
        D.is_weekend(F.col("v")).alias("we"), D.year_quarter(F.col("v")).alias("yq"),
    )
    got = {r.v: r for r in df.collect()}
    sunday = got[dt.date(2017, 1, 1)]
    assert sunday.dow == 0 and sunday.wk == 52 and sunday.name == "Sunday   " and sunday.we == 1
    assert sunday.season == "Winter" and sunday.yq == "2017-1"
    assert got[dt.date(2023, 3, 5)].season == "Spring" and got[dt.date(2023, 12, 1)].season == "Winter"
    assert got[dt.date(2024, 2, 29)].dow == 4


def test_percentage_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(1, 8), (1, 3), (0, 0), (1, 16), (1, 20000)], "a bigint, b bigint")
    got = [r[0] for r in df.select(percentage(F.col("a"), F.col("b"))).collect()]
    assert got == [12.5, 33.33, None, 6.25, 0.01]
