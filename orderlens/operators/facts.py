"""Facts: the wide order-line fact and the star-schema fact with surrogate keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.dates import padded_day_name
from orderlens.functions.rules import delay_profit_score, delay_score, flag
from orderlens.operators.joins import lookup_join

WIDE_FACT_COLUMNS = [
    "order_id", "order_item_id", "order_date", "customer_id", "order_year",
    "order_month", "order_quarter", "order_day", "order_day_name",
    "days_for_shipping_real", "days_for_shipment_scheduled", "shipping_delay_days",
    "delay_category", "late_delivery_risk", "delivery_status", "order_region",
    "order_country", "order_city", "market", "sales", "order_profit_per_order",
    "benefit_per_order", "is_on_time", "is_profitable", "performance_score",
]


def _date_parts(df: DataFrame) -> DataFrame:
    d = F.col("order_date")
    return df.select(
        "*",
        F.year(d).cast("int").alias("order_year"),
        F.month(d).cast("int").alias("order_month"),
        F.quarter(d).cast("int").alias("order_quarter"),
        F.dayofmonth(d).cast("int").alias("order_day"),
        flag(F.col("shipping_delay_days") <= 0).alias("is_on_time"),
        flag(F.col("order_profit_per_order") > 0).alias("is_profitable"),
    )


def wide_fact(delivery: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The wide fact: one row per delivery line with date parts, flags and a score.

    ``is_on_time`` comes from the delay, never from ``late_delivery_risk``; the
    two can disagree.  The score combines delay and profit.
    """
    df = _date_parts(delivery).withColumn("order_day_name", padded_day_name(F.col("order_date")))
    df = df.withColumn(
        "performance_score",
        delay_profit_score(F.col("shipping_delay_days"), F.col("order_profit_per_order")),
    )
    return df.select(*WIDE_FACT_COLUMNS, *keep)


STAR_FACT_COLUMNS = [
    "order_id", "order_item_id", "date_id", "customer_id", "product_card_id",
    "geography_id", "shipping_id", "order_date", "order_year", "order_month",
    "order_quarter", "order_day", "days_for_shipping_real",
    "days_for_shipment_scheduled", "shipping_delay_days", "delay_category",
    "late_delivery_risk", "delivery_status", "sales", "order_profit_per_order",
    "benefit_per_order", "is_on_time", "is_profitable", "performance_score",
]


def star_fact(
    delivery: DataFrame,
    dates: DataFrame,
    geography: DataFrame,
    shipping: DataFrame,
    preserve_grain: bool = False,
) -> DataFrame:
    """Star fact: delivery lines with date, geography and shipping surrogate keys.

    By default a line matches locations on city, country and region only, so
    a city name that exists in two states of one country repeats the line
    once per location (the source model's behaviour).  With
    ``preserve_grain=True`` the state is matched too and the lowest id among
    the matches is kept, which leaves exactly one row per line.

    Each dimension is aggregated and bounded by its own domain (days,
    locations, mode/status pairs); :func:`lookup_join` broadcasts it only
    after checking its row count.
    """
    date_keys = dates.select(F.col("date_value").alias("order_date"), "date_id")
    if preserve_grain:
        geo_keys = geography.groupBy(
            F.col("city").alias("order_city"),
            F.col("state").alias("order_state"),
            F.col("country").alias("order_country"),
            F.col("region").alias("order_region"),
        ).agg(F.min("geography_id").alias("geography_id"))
        geo_on = ["order_city", "order_state", "order_country", "order_region"]
    else:
        geo_keys = geography.select(
            F.col("city").alias("order_city"),
            F.col("country").alias("order_country"),
            F.col("region").alias("order_region"),
            "geography_id",
        )
        geo_on = ["order_city", "order_country", "order_region"]
    ship_keys = shipping.select("shipping_mode", "delivery_status", "shipping_id")

    df = lookup_join(delivery, date_keys, ["order_date"])
    df = lookup_join(df, geo_keys, geo_on)
    df = lookup_join(df, ship_keys, ["shipping_mode", "delivery_status"])
    df = _date_parts(df).withColumn("performance_score", delay_score(F.col("shipping_delay_days")))
    return df.select(*STAR_FACT_COLUMNS)
