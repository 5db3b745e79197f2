"""Customers over time, and order lines that can be published without naming any."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.operators.planning import up_to

#: What makes up a customer's profile, in the order that settles ties.
PROFILE = [
    "customer_fname", "customer_lname", "customer_segment", "customer_city", "customer_state", "customer_country", "customer_zipcode",
]
#: A customer's group and place, from the widest to the narrowest.
PLACE = ["customer_segment", "customer_country", "customer_state", "customer_city"]
#: Customers that a published group holds at least.
GROUP_CUSTOMERS = 10
PUBLISHED = [
    *PLACE, "year_month", "market", "order_region", "shipping_mode", "product_card_id", "sales", "shipping_delay_days", "late_delivery_risk",
]


def customer_days(staged: DataFrame, run_date: dt.date) -> DataFrame:
    """One row per customer and day with lines: the profile on most of them, and since when it holds.

    Ties go to the smallest profile. Lines are counted before any of them meet,
    so a customer with a third of all lines has as many rows as days.
    """
    zipcode = F.when(~F.isnan("customer_zipcode"), F.col("customer_zipcode")).alias("customer_zipcode")
    lines = up_to(staged, run_date).select("customer_id", "order_date", *PROFILE[:-1], zipcode)
    counts = lines.groupBy(*lines.columns).agg((-F.count(F.lit(1))).alias("less"))
    days = counts.groupBy("customer_id", "order_date").agg(F.min(F.struct("less", F.struct(*PROFILE).alias("profile"))).alias("best"))
    days = days.select("customer_id", "order_date", "best.profile")
    by_day = Window.partitionBy("customer_id").orderBy("order_date")
    is_new = ~F.col("profile").eqNullSafe(F.lag("profile").over(by_day))
    days = days.withColumn("starts", F.when(is_new, F.col("order_date")))
    return days.withColumn("valid_from", F.last("starts", ignorenulls=True).over(by_day)).drop("starts")


def customer_periods(days: DataFrame) -> DataFrame:
    """The periods of validity of each customer's profiles, from :func:`customer_days`; a profile that returns has several."""
    following = F.lead("valid_from").over(Window.partitionBy("customer_id").orderBy("valid_from"))
    periods = days.where(F.col("order_date") == F.col("valid_from"))
    return periods.select(
        "customer_id", "valid_from", F.date_sub(following, 1).alias("valid_to"), following.isNull().alias("is_current"), "profile.*"
    )


def lines_with_periods(staged: DataFrame, days: DataFrame) -> DataFrame:
    """Each line's key with the start of the customer period that it falls into.

    The join is on customer and day, of which `days` has one row each, so no
    line ever meets the other periods of its customer.
    """
    known = days.select(F.col("customer_id").alias("c"), F.col("order_date").alias("d"), "valid_from")
    same = F.col("customer_id").eqNullSafe(F.col("c")) & (F.col("order_date") == F.col("d"))
    return staged.join(known, same).select("order_id", "order_item_id", "customer_id", "order_date", "valid_from")


def published_places(staged: DataFrame, at_least: int = GROUP_CUSTOMERS) -> DataFrame:
    """For each segment and place, how many of the PLACE columns its lines may show; 0 withholds them.

    The narrowest groups are judged first. Those too small join into the next
    wider ones, which count only what is left.
    """
    left = staged.select(*PLACE, "customer_id").distinct()
    settled = []
    for shown in range(len(PLACE), 0, -1):
        group = PLACE[:shown]
        sizes = left.groupBy(*group).agg(F.count_distinct("customer_id").alias("customers")).withColumnsRenamed({c: f"of_{c}" for c in group})
        same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in group])
        judged = left.join(sizes, same).drop(*[f"of_{c}" for c in group])
        settled.append(judged.where(F.col("customers") >= at_least).select(*PLACE, F.lit(shown).alias("shown")).distinct())
        left = judged.where(F.col("customers") < at_least).drop("customers")
    settled.append(left.select(*PLACE, F.lit(0).alias("shown")).distinct())
    return reduce(DataFrame.union, settled)


def anonymised_lines(staged: DataFrame, places: DataFrame) -> DataFrame:
    """Lines without names, addresses, coordinates or keys, with as much of the place as :func:`published_places` allows.

    Withheld lines are returned too, with `shown` 0; the caller leaves them out.
    """
    known = places.withColumnsRenamed({c: f"of_{c}" for c in PLACE})
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in PLACE])
    lines = staged.join(known, same).withColumns({
        "year_month": F.date_format("order_date", "yyyy-MM"),
        "shipping_delay_days": F.col("days_for_shipping_real") - F.col("days_for_shipment_scheduled"),
        **{c: F.when(F.col("shown") > n, F.col(c)) for n, c in enumerate(PLACE)},
    })
    return lines.select(*PUBLISHED, "shown")
