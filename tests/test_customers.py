"""Customer periods and anonymised lines against SQL and their laws."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderlens.operators import customers as C
from orderlens.operators import customers_sql as S
from orderlens.plans import customers as P
from orderlens.plans.warehouse import AS_OF, staged

from oracle import assert_same_rows, duck


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name,sql", [("customer_history", S.CUSTOMER_HISTORY_SQL), ("anonymised_order_lines", S.ANONYMISED_ORDER_LINES_SQL)])
def test_matches_sql(spark, request, folder, name, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(getattr(P, name)(spark, data_dir), duck(data_dir), sql)
    lines = staged(spark, data_dir)
    if name == "customer_history":
        dated = lines.where(F.col("order_date") <= F.lit(AS_OF)).count()
        assert spark.table(P.LINE_PERIODS_TABLE).count() == dated > 0
    else:
        withheld = spark.table(P.WITHHELD_TABLE).first().withheld_lines
        assert withheld + spark.table(P.PUBLISHED_TABLE).count() == lines.count()


def test_periods_of_a_customer_who_returns(spark):
    """The people here are made up for the test."""
    day = lambda n: dt.date(2023, 1, n)
    person = lambda city, code=1.0: ("Ann", "Lee", "Consumer", city, None, "US", code)
    rows = [(1, day(1), *person("Rome")), (1, day(2), *person("Oslo")), (1, day(2), *person("Oslo")), (1, day(2), *person("Rome")),
            (1, day(5), *person("Oslo")), (1, day(9), *person("Rome")), (1, day(9), *person("Paris")),
            (2, day(3), *person(None, float("nan"))), (2, day(4), *person(None, None)), (1, dt.date(2024, 5, 1), *person("Late"))]
    lines = spark.createDataFrame(rows, "customer_id long, order_date date, " + ", ".join(f"{c} string" for c in C.PROFILE[:-1]) + ", customer_zipcode double")
    found = C.customer_periods(C.customer_days(lines, dt.date(2024, 1, 1))).orderBy("customer_id", "valid_from").collect()
    assert [(r.customer_id, r.valid_from, r.valid_to, r.is_current, r.customer_city) for r in found] == [
        (1, day(1), day(1), False, "Rome"), (1, day(2), day(8), False, "Oslo"), (1, day(9), None, True, "Paris"), (2, day(3), None, True, None),
    ]


def test_small_groups_join_wider_ones(spark):
    rows = [("A", "X", "s", "big", n) for n in range(3)] + [("A", "X", "s", f"c{n}", n) for n in range(2)]
    rows += [("A", "X", "t", "c", 7), ("A", None, None, None, 8), ("A", "Y", "u", "c", 8), ("A", "Y", "v", "c", None), ("B", "X", "s", "big", 1)]
    lines = spark.createDataFrame(rows, "customer_segment string, customer_country string, customer_state string, customer_city string, customer_id long")
    found = {tuple(r)[:4]: r.shown for r in C.published_places(lines, at_least=2).collect()}
    assert found == {
        ("A", "X", "s", "big"): 4, ("A", "X", "s", "c0"): 3, ("A", "X", "s", "c1"): 3, ("A", "X", "t", "c"): 1, ("A", None, None, None): 1,
        ("A", "Y", "u", "c"): 1, ("A", "Y", "v", "c"): 1, ("B", "X", "s", "big"): 0,
    }
