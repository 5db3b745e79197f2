"""Dimensions of the star schema: dates, customers, products, locations, shipping.

Every dimension is an aggregate of the order lines, so its size is bounded by
its own domain (days, customers, catalogue, destinations, mode/status pairs),
not by the number of lines.  Surrogate ids are numbered over the aggregated
rows only; locations, which grow with the business, in ranges.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import dates as D
from orderlens.functions.numeric import exact_mean, percentage
from orderlens.functions.rules import (
    abc_class,
    customer_status,
    customer_tier,
    delivery_risk_level,
    delivery_status_simple,
    flag,
    shipping_class,
)
from orderlens.operators.numbering import numbered
from orderlens.operators.quantiles import percentile_cutoffs
from orderlens.sources.intermediate import stored

DEFAULT_AS_OF = dt.date(2024, 1, 1)


def observed_dates(raw: DataFrame) -> DataFrame:
    """Distinct parseable order dates of the raw lines; days without orders are absent."""
    return (
        raw.select(D.parse_date(F.col("order_date_dateorders")).alias("date_value"))
        .where(F.col("date_value").isNotNull())
        .distinct()
    )


def date_dimension(raw: DataFrame, fiscal_start_month: int = 1) -> DataFrame:
    """Calendar rows for every observed order date, numbered ascending from 1."""
    d = F.col("date_value")
    dow = D.day_of_week_sunday0(d)
    return observed_dates(raw).select(
        F.row_number().over(Window.orderBy("date_value")).cast("int").alias("date_id"),
        d,
        F.year(d).cast("int").alias("year"),
        F.quarter(d).cast("int").alias("quarter"),
        F.month(d).cast("int").alias("month"),
        F.dayofmonth(d).cast("int").alias("day"),
        dow.alias("day_of_week"),
        F.dayofyear(d).cast("int").alias("day_of_year"),
        F.weekofyear(d).cast("int").alias("week_of_year"),
        D.padded_month_name(d).alias("month_name"),
        D.padded_day_name(d).alias("day_name"),
        D.year_month(d).alias("year_month"),
        D.year_quarter(d).alias("year_quarter"),
        D.is_weekend(d).alias("is_weekend"),
        flag(F.dayofmonth(d) <= 5).alias("is_month_start"),
        flag(F.dayofmonth(d) >= 25).alias("is_month_end"),
        D.fiscal_year(d, fiscal_start_month).alias("fiscal_year"),
        D.season(d).alias("season"),
    )


CUSTOMER_PROFILE = [
    "customer_id", "customer_fname", "customer_lname", "customer_segment",
    "customer_city", "customer_state", "customer_country", "customer_zipcode",
]


def customer_rollup(raw: DataFrame) -> DataFrame:
    """Per customer profile: orders, products, sales, profit, rates and date range.

    Reads raw lines (repeated rows count), so a customer who moved has one row
    per address.  ``avg_order_value`` is a mean per line, not per order.
    """
    order_date = D.parse_date(F.col("order_date_dateorders"))
    lines = F.count(F.lit(1))
    return (
        raw.where(F.col("customer_id").isNotNull())
        .withColumn("_order_date", order_date)
        .groupBy(*CUSTOMER_PROFILE)
        .agg(
            F.countDistinct("order_id").alias("total_orders"),
            F.sum("sales").alias("total_sales"),
            F.avg("sales").alias("avg_order_value"),
            F.sum("order_profit_per_order").alias("total_profit"),
            F.try_divide(F.count_if(F.col("late_delivery_risk") == 1).cast("double"), lines).alias(
                "late_delivery_rate"
            ),
            F.try_divide(
                F.count_if(F.col("delivery_status") == "Shipping canceled").cast("double"), lines
            ).alias("cancellation_rate"),
            F.min("_order_date").alias("first_order_date"),
            F.max("_order_date").alias("last_order_date"),
            F.countDistinct("product_card_id").alias("unique_products_purchased"),
            F.countDistinct("category_name").alias("unique_categories_purchased"),
        )
    )


def customer_dimension(raw: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Customer dimension with tier, lifetime value and activity status as of a day."""
    days = F.datediff(F.lit(as_of), F.col("last_order_date")).cast("int")
    return customer_rollup(raw).select(
        "customer_id",
        F.concat(F.col("customer_fname"), F.lit(" "), F.col("customer_lname")).alias(
            "customer_full_name"
        ),
        "customer_segment",
        "customer_city",
        "customer_state",
        "customer_country",
        "customer_zipcode",
        "total_orders",
        "total_sales",
        "avg_order_value",
        "total_profit",
        "late_delivery_rate",
        "cancellation_rate",
        "first_order_date",
        "last_order_date",
        days.alias("days_since_last_order"),
        "unique_products_purchased",
        "unique_categories_purchased",
        customer_tier(F.col("total_orders"), F.col("avg_order_value")).alias("customer_tier"),
        F.round(F.col("total_sales"), 2).alias("customer_lifetime_value"),
        customer_status(days).alias("customer_status"),
    )


PRODUCT_KEY = ["product_card_id", "product_name", "category_name", "product_category_id"]


def _product_aggregates(staged: DataFrame) -> DataFrame:
    lines = F.count(F.lit(1))
    late = F.count_if(F.col("late_delivery_risk") == 1)
    return staged.groupBy(*PRODUCT_KEY).agg(
        F.countDistinct("order_id").alias("total_orders"),
        F.sum("order_item_quantity").alias("total_quantity_sold"),
        F.sum("sales").cast("decimal(20,2)").alias("total_sales"),
        exact_mean(F.col("sales")).alias("avg_sales_per_order"),
        F.sum("order_profit_per_order").cast("decimal(20,2)").alias("total_profit"),
        exact_mean(F.col("order_profit_per_order")).alias("avg_profit_per_order"),
        exact_mean(F.col("order_item_profit_ratio")).alias("avg_profit_ratio"),
        exact_mean(F.col("order_item_discount_rate")).alias("avg_discount_rate"),
        late.alias("late_delivery_count"),
        F.try_divide(late.cast("double"), lines).alias("late_delivery_rate"),
        F.max("product_status").alias("product_status"),
        exact_mean(F.col("product_price")).alias("avg_product_price"),
        lines.alias("_lines"),
    )


def product_performance(staged: DataFrame) -> DataFrame:
    """Per product: orders, quantity, exact sales and profit, means, late count and rate.

    A product holding a large share of lines is handled by partial
    aggregation; its distinct orders are first shuffled on (product, order).
    """
    return _product_aggregates(staged).drop("_lines")


def product_dimension(staged: DataFrame) -> DataFrame:
    """Product performance with an A/B/C sales class and a late-delivery risk level.

    The 80th and 50th percentiles of total sales across products are exact and
    interpolated.  The product rows are stored once, for the percentiles and
    for the result.
    """
    products = stored(_product_aggregates(staged), "products")
    cuts = percentile_cutoffs(products, ["total_sales"], [0.5, 0.8])
    cut = lambda p: F.lit(cuts["total_sales", p]).cast("double")
    return products.select(
        *PRODUCT_KEY,
        "total_orders",
        "total_quantity_sold",
        "total_sales",
        "avg_sales_per_order",
        "total_profit",
        "avg_profit_per_order",
        "avg_profit_ratio",
        "avg_discount_rate",
        "late_delivery_count",
        percentage(F.col("late_delivery_count"), F.col("_lines")).alias("late_delivery_rate_pct"),
        "product_status",
        "avg_product_price",
        abc_class(F.col("total_sales").cast("double"), cut(0.8), cut(0.5)).alias("abc_classification"),
        delivery_risk_level(F.col("late_delivery_rate")).alias("delivery_risk_level"),
    )


LOCATION = ["order_city", "order_state", "order_country", "order_region", "market", "latitude_dest", "longitude_dest"]


def geography_hierarchy(raw: DataFrame) -> DataFrame:
    """Distinct destinations (city, state, country, region, market, coordinates)."""
    return raw.where(F.col("order_country").isNotNull()).select(*LOCATION).distinct()


def location_metrics(delivery: DataFrame) -> DataFrame:
    """Per (city, state, country): customers, orders, sales, late share and delay.

    Aggregating before the join keeps the join at one row per city instead
    of one row per line.
    """
    lines = F.count(F.lit(1))
    return delivery.groupBy("order_city", "order_state", "order_country").agg(
        F.countDistinct("customer_id").alias("total_customers"),
        F.countDistinct("order_id").alias("total_orders"),
        F.sum("sales").alias("_sales"),
        F.count("sales").alias("_sales_n"),
        F.count_if(F.col("late_delivery_risk") == 1).alias("_late"),
        lines.alias("_lines"),
        exact_mean(F.col("shipping_delay_days")).alias("_delay"),
    )


def geography_dimension(raw: DataFrame, delivery: DataFrame) -> DataFrame:
    """Destination dimension with metrics, numbered by sales (largest first).

    A city with two coordinate pairs is two locations that share the metrics
    of the city.  Locations without lines get zero counts and null sales.
    """
    joined = geography_hierarchy(raw).join(
        location_metrics(delivery), ["order_city", "order_state", "order_country"], "left"
    )
    order = [F.col("_sales").desc_nulls_first()] + [F.col(c).asc_nulls_first() for c in LOCATION]
    avg_sales = F.try_divide(F.col("_sales"), F.col("_sales_n"))
    return numbered(joined, order, "geography_id").select(
        F.col("geography_id").cast("int").alias("geography_id"),
        F.col("order_city").alias("city"),
        F.col("order_state").alias("state"),
        F.col("order_country").alias("country"),
        F.col("order_region").alias("region"),
        "market",
        F.col("latitude_dest").alias("latitude"),
        F.col("longitude_dest").alias("longitude"),
        F.coalesce("total_customers", F.lit(0)).alias("total_customers"),
        F.coalesce("total_orders", F.lit(0)).alias("total_orders"),
        F.round(F.col("_sales"), 2).cast("decimal(20,2)").alias("total_sales"),
        F.round(avg_sales, 2).cast("decimal(20,2)").alias("avg_order_value"),
        F.coalesce(percentage(F.col("_late"), F.col("_lines")), F.lit(0.0)).alias("late_delivery_rate_pct"),
        F.round(F.col("_delay"), 2).alias("avg_shipping_delay_days"),
    )


def shipping_dimension(delivery: DataFrame) -> DataFrame:
    """Per (shipping mode, delivery status): volume, mean days, late share and labels."""
    lines = F.count(F.lit(1))
    stats = (
        delivery.where(F.col("shipping_mode").isNotNull() & F.col("delivery_status").isNotNull())
        .groupBy("shipping_mode", "delivery_status")
        .agg(
            lines.alias("total_shipments"),
            F.round(exact_mean(F.col("days_for_shipping_real")), 2).alias("avg_delivery_days"),
            F.round(exact_mean(F.col("days_for_shipment_scheduled")), 2).alias("avg_scheduled_days"),
            F.round(exact_mean(F.col("shipping_delay_days")), 2).alias("avg_delay_days"),
            percentage(F.count_if(F.col("late_delivery_risk") == 1), lines).alias("late_risk_rate_pct"),
        )
    )
    w = Window.orderBy(F.col("total_shipments").desc(), "shipping_mode", "delivery_status")
    return stats.select(
        F.row_number().over(w).cast("int").alias("shipping_id"),
        "shipping_mode",
        "delivery_status",
        shipping_class(F.col("shipping_mode")).alias("shipping_class"),
        delivery_status_simple(F.col("delivery_status")).alias("delivery_status_simple"),
        "total_shipments",
        "avg_delivery_days",
        "avg_scheduled_days",
        "avg_delay_days",
        "late_risk_rate_pct",
    )


# Publishing order of each dimension: largest first, dates in calendar order.
PUBLISH_ORDER = {
    "customer_dimension": [("total_sales", "desc"), ("customer_id", "asc")],
    "geography_dimension": [("geography_id", "asc")],
    "shipping_dimension": [("shipping_id", "asc")],
    "date_dimension": [("date_value", "asc")],
}


def ordered_dimension(dim: DataFrame, name: str) -> DataFrame:
    """A dimension sorted for publication (a distributed range sort)."""
    order = PUBLISH_ORDER.get(name)
    if not order:
        return dim
    cols = [F.col(c).desc_nulls_first() if how == "desc" else F.col(c).asc_nulls_first() for c, how in order]
    return dim.orderBy(*cols)
