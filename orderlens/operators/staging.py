"""Staging: typed, filtered order lines and their delivery performance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.dates import parse_date
from orderlens.functions.numeric import to_money
from orderlens.functions.rules import delay_category

# Money columns staged as decimal(10,2) and ratio columns staged as decimal(5,4).
MONEY_COLUMNS = (
    "sales",
    "order_item_discount",
    "order_item_product_price",
    "order_item_total",
    "order_profit_per_order",
    "benefit_per_order",
    "sales_per_customer",
)
RATIO_COLUMNS = ("order_item_discount_rate", "order_item_profit_ratio")

# Output columns of the staged relation, in order; ``order_date`` is derived.
STAGED_COLUMNS = [
    "order_id", "order_item_id", "order_customer_id", "customer_id", "order_date",
    "customer_fname", "customer_lname", "customer_email", "customer_city",
    "customer_state", "customer_country", "customer_zipcode", "customer_segment",
    "order_city", "order_country", "order_state", "order_region", "order_status",
    "market", "product_name", "product_card_id", "product_category_id",
    "category_name", "product_price", "product_status", "sales",
    "order_item_discount", "order_item_discount_rate", "order_item_product_price",
    "order_item_profit_ratio", "order_item_total", "order_profit_per_order",
    "benefit_per_order", "sales_per_customer", "days_for_shipping_real",
    "days_for_shipment_scheduled", "delivery_status", "late_delivery_risk",
    "shipping_mode", "order_item_quantity", "latitude_src", "longitude_src",
    "department_name", "department_id",
]


def staged_orders(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Stage raw lines; ``keep`` names further columns to carry along.

    Keeps rows with an order id and a readable order date, types the order
    date and the money columns, and keeps 44 columns.  Repeated rows stay:
    staging never deduplicates.  The filter and projection are plain
    expressions, so both reach the Parquet scan.
    """
    exprs = []
    for name in STAGED_COLUMNS:
        if name == "order_date":
            exprs.append(parse_date(F.col("order_date_dateorders")).alias("order_date"))
        elif name in MONEY_COLUMNS:
            exprs.append(to_money(F.col(name), 10, 2).alias(name))
        elif name in RATIO_COLUMNS:
            exprs.append(to_money(F.col(name), 5, 4).alias(name))
        else:
            exprs.append(F.col(name))
    return raw.select(*exprs, *keep).where(F.col("order_id").isNotNull() & F.col("order_date").isNotNull())


def unreadable_dates(raw: DataFrame) -> DataFrame:
    """Lines that staging would keep if their order date could be read; an empty text cannot."""
    text = F.col("order_date_dateorders")
    return raw.where(F.col("order_id").isNotNull() & text.isNotNull() & parse_date(text).isNull())


def strict_staged_orders(raw: DataFrame) -> DataFrame:
    """Stage raw lines, or raise ``ValueError`` with one text if any order date cannot be read.

    Lines without an order id or date text are left out, as in :func:`staged_orders`.
    """
    unreadable = unreadable_dates(raw).select("order_date_dateorders").first()
    if unreadable:
        raise ValueError(f"order date cannot be read: {unreadable[0]!r}")
    return staged_orders(raw)


def batch_verdicts(messages: DataFrame) -> DataFrame:
    """One row per batch of received lines: what strict staging makes of it.

    A batch is accepted if all its order dates can be read. Redelivered
    messages (same arrival_id) count once.
    """
    text = F.col("order_date_dateorders")
    dropped = F.col("order_id").isNull() | text.isNull()
    known = messages.select("batch_id", "arrival_id", "order_id", text, "sales").dropDuplicates(["arrival_id"])
    sums = known.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(dropped).alias("dropped"),
        F.count_if(~dropped & parse_date(text).isNull()).alias("unreadable"),
        F.sum(F.when(~dropped, to_money(F.col("sales")))).alias("sales"),
    )
    accepted = F.col("unreadable") == 0
    return sums.select(
        "batch_id", "messages", "dropped", "unreadable", accepted.alias("accepted"),
        F.when(accepted, F.col("messages") - F.col("dropped")).otherwise(0).alias("staged_lines"),
        F.coalesce(F.when(accepted, F.col("sales")), F.lit(0)).cast("decimal(20,2)").alias("staged_sales"),
    )


DELIVERY_COLUMNS = [
    "order_id", "order_item_id", "order_date", "customer_id", "product_card_id",
    "days_for_shipping_real", "days_for_shipment_scheduled", "shipping_delay_days",
    "delay_category", "late_delivery_risk", "delivery_status", "shipping_mode",
    "order_region", "order_country", "order_city", "order_state", "market",
    "sales", "order_profit_per_order", "benefit_per_order",
]


def delivery_performance(staged: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Add the shipping delay (real minus scheduled days) and its category."""
    delay = F.col("days_for_shipping_real") - F.col("days_for_shipment_scheduled")
    return (
        staged.withColumn("shipping_delay_days", delay)
        .withColumn("delay_category", delay_category(F.col("shipping_delay_days")))
        .select(*DELIVERY_COLUMNS, *keep)
    )
