"""Headline KPIs of the wide fact: globally, per market and region, per month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.dates import year_month
from orderlens.functions.numeric import exact_mean, percentage
from orderlens.functions.rules import delay_profit_score, flag
from orderlens.sources.intermediate import stored

SCORES = ("Excellent", "Good", "Average", "Poor")


def _score_count(score: str) -> Column:
    # sum(), not count_if(): an empty input must give null, not 0.
    return F.sum(F.when(F.col("performance_score") == score, 1).otherwise(0)).cast("bigint")


def kpi_measures(with_date_range: bool = True) -> list[Column]:
    """The KPI aggregate expressions, shared by every grouping.

    Averages are per line, not per order.  Money sums stay exact decimals.
    The three rates are percentages of all lines of the group.
    """
    lines = F.count(F.lit(1))
    measures: list[Column] = []
    if with_date_range:
        measures += [
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        ]
    measures += [
        F.countDistinct("order_date").alias("total_days_active"),
        F.countDistinct("order_id").alias("total_orders"),
        F.countDistinct("customer_id").alias("total_customers"),
        F.sum("sales").cast("decimal(20,2)").alias("total_revenue"),
        exact_mean(F.col("sales")).alias("avg_order_value"),
        F.sum("order_profit_per_order").cast("decimal(20,2)").alias("total_profit"),
        exact_mean(F.col("order_profit_per_order")).alias("avg_profit_per_order"),
        F.sum("benefit_per_order").cast("decimal(20,2)").alias("total_benefit"),
        exact_mean(F.col("days_for_shipping_real")).alias("avg_shipping_days"),
        exact_mean(F.col("shipping_delay_days")).alias("avg_delay_days"),
        percentage(F.count_if(F.col("is_on_time") == 1), lines).alias("on_time_delivery_rate"),
        percentage(F.count_if(F.col("late_delivery_risk") == 1), lines).alias("late_delivery_risk_rate"),
        percentage(F.count_if(F.col("is_profitable") == 1), lines).alias("profitable_orders_rate"),
    ]
    measures += [_score_count(s).alias(f"{s.lower()}_orders") for s in SCORES]
    return measures


def global_kpis(fact: DataFrame) -> DataFrame:
    """One row of headline indicators over all fact lines.

    An empty fact gives one row with zero distinct counts and nulls elsewhere.
    """
    return fact.agg(*kpi_measures())


def regional_kpis(fact: DataFrame) -> DataFrame:
    """The headline indicators per (market, order_region); null is its own group."""
    return fact.groupBy("market", "order_region").agg(*kpi_measures())


def monthly_kpis(fact: DataFrame) -> DataFrame:
    """The headline indicators per calendar month of the order date, as a trend."""
    return (
        fact.withColumn("year_month", year_month(F.col("order_date")))
        .groupBy("year_month")
        .agg(*kpi_measures(with_date_range=False))
    )


def sales_by_region(raw: DataFrame) -> DataFrame:
    """Raw sales per non-null order region, ranked largest first.

    Ties are ranked by region name.  The ranking window runs over the
    aggregated regions only, never over lines.
    """
    totals = (
        raw.where(F.col("order_region").isNotNull())
        .groupBy("order_region")
        .agg(F.sum("sales").alias("total_sales"))
    )
    w = Window.orderBy(F.col("total_sales").desc_nulls_last(), F.col("order_region").asc())
    return totals.select(
        F.row_number().over(w).cast("int").alias("rank"), "order_region", "total_sales"
    ).orderBy("rank")


def segment_kpis(staged: DataFrame) -> DataFrame:
    """The headline indicators per customer segment of the staged lines.

    The flags and score are derived exactly as in the wide fact; the
    segment is carried from staging, which the fact does not keep.
    """
    delay = F.col("days_for_shipping_real") - F.col("days_for_shipment_scheduled")
    lines = staged.select(
        "customer_segment",
        "order_date",
        "order_id",
        "customer_id",
        "sales",
        "order_profit_per_order",
        "benefit_per_order",
        "days_for_shipping_real",
        "late_delivery_risk",
        delay.alias("shipping_delay_days"),
    ).select(
        "*",
        flag(F.col("shipping_delay_days") <= 0).alias("is_on_time"),
        flag(F.col("order_profit_per_order") > 0).alias("is_profitable"),
        delay_profit_score(F.col("shipping_delay_days"), F.col("order_profit_per_order")).alias(
            "performance_score"
        ),
    )
    return lines.groupBy("customer_segment").agg(*kpi_measures())


def shipping_mode_trend(delivery: DataFrame) -> DataFrame:
    """Per shipping mode and order month: lines, on-time and late shares, mean delay.

    A carrier-performance trend: the on-time share comes from the delay, the
    late share from the late-delivery flag, both in percent of the month's
    lines for that mode.
    """
    lines = F.count(F.lit(1))
    return (
        delivery.withColumn("year_month", year_month(F.col("order_date")))
        .groupBy("shipping_mode", "year_month")
        .agg(
            lines.alias("lines"),
            percentage(F.count_if(F.col("shipping_delay_days") <= 0), lines).alias("on_time_pct"),
            percentage(F.count_if(F.col("late_delivery_risk") == 1), lines).alias("late_pct"),
            exact_mean(F.col("shipping_delay_days")).alias("avg_delay_days"),
        )
    )


def regional_weekly_late_risk(fact: DataFrame) -> DataFrame:
    """Per order region and week (starting Monday): lines and late-delivery percentage.

    Regions whose deliveries degrade show up as a rising weekly late share.
    """
    lines = F.count(F.lit(1))
    week = F.to_date(F.date_trunc("week", F.col("order_date")))
    return (
        fact.withColumn("week_start", week)
        .groupBy("order_region", "week_start")
        .agg(
            lines.alias("lines"),
            percentage(F.count_if(F.col("late_delivery_risk") == 1), lines).alias("late_pct"),
        )
    )


def customer_cohorts(fact: DataFrame) -> DataFrame:
    """Customers grouped by the month of their first order, followed month by month.

    For each cohort month and later order month: active customers, distinct
    orders, lines and exact sales, and the months since the cohort started.
    The first order date is one row per customer. It is stored before it is
    joined back to the lines, so that adaptive execution can split a customer
    with a very large share of lines.
    """
    firsts = (
        fact.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("order_date").alias("_first"))
    )
    lines = fact.where(F.col("customer_id").isNotNull()).join(stored(firsts, "first-orders"), "customer_id")
    cohort = F.date_trunc("month", F.col("_first")).cast("date")
    month = F.date_trunc("month", F.col("order_date")).cast("date")
    return (
        lines.select(cohort.alias("cohort_month"), month.alias("order_month"), "customer_id", "order_id", "sales")
        .groupBy("cohort_month", "order_month")
        .agg(
            F.countDistinct("customer_id").alias("active_customers"),
            F.countDistinct("order_id").alias("orders"),
            F.count(F.lit(1)).alias("lines"),
            F.sum("sales").cast("decimal(20,2)").alias("sales"),
        )
        .withColumn("months_since_first", F.months_between("order_month", "cohort_month").cast("int"))
        .select("cohort_month", "order_month", "months_since_first", "active_customers", "orders", "lines", "sales")
    )


def carrier_delay_distribution(delivery: DataFrame) -> DataFrame:
    """Per shipping mode, lines at each delay (real minus scheduled days) and their share.

    The shares within a mode add up to 100; they guide the delivery promise
    to make per mode.  Lines with an unknown mode or delay are left out.
    """
    counts = (
        delivery.where(F.col("shipping_mode").isNotNull() & F.col("shipping_delay_days").isNotNull())
        .groupBy("shipping_mode", "shipping_delay_days")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    per_mode = Window.partitionBy("shipping_mode")
    return counts.select(
        "shipping_mode",
        "shipping_delay_days",
        "lines",
        (F.col("lines") * 100.0 / F.sum("lines").over(per_mode)).alias("pct_of_mode"),
    )


def product_return_rates(staged: DataFrame) -> DataFrame:
    """Per product, lines, returned lines (negative sales), their share and value.

    Returns show up in the extracts as lines with negative sales; the share
    and value per product support catalogue quality reviews.
    """
    lines = F.count(F.lit(1))
    returned = F.col("sales") < 0
    return staged.groupBy("product_card_id", "product_name").agg(
        lines.alias("lines"),
        F.count_if(returned).alias("returned_lines"),
        percentage(F.count_if(returned), lines).alias("return_pct"),
        F.coalesce(F.sum(F.when(returned, F.col("sales"))), F.lit(0)).cast("decimal(20,2)").alias("returned_sales"),
    )


def order_fulfilment(fact: DataFrame) -> DataFrame:
    """Per market and order month: orders, orders with every line on time, and their share.

    Lines are first rolled up to their order (grouped with the order's
    market and month), so an order counts as on time only when all of its
    lines are.
    """
    per_order = (
        fact.where(F.col("order_id").isNotNull())
        .withColumn("year_month", year_month(F.col("order_date")))
        .groupBy("market", "year_month", "order_id")
        .agg(F.min("is_on_time").alias("_all_on_time"))
    )
    orders = F.count(F.lit(1))
    return per_order.groupBy("market", "year_month").agg(
        orders.alias("orders"),
        F.count_if(F.col("_all_on_time") == 1).alias("fully_on_time_orders"),
        percentage(F.count_if(F.col("_all_on_time") == 1), orders).alias("fully_on_time_pct"),
    )


def repeat_purchase_gap(staged: DataFrame) -> DataFrame:
    """Per customer segment, how many days pass between a customer's consecutive orders.

    Orders are first reduced to (segment, customer, day) with the number of
    distinct orders that day, so the per-customer window runs over distinct
    days (bounded by the calendar), never over a customer's raw lines.  A
    day with k orders adds k - 1 gaps of zero days.
    """
    days = (
        staged.where(F.col("customer_id").isNotNull() & F.col("order_id").isNotNull())
        .groupBy("customer_segment", "customer_id", "order_date")
        .agg(F.countDistinct("order_id").alias("orders"))
    )
    w = Window.partitionBy("customer_segment", "customer_id").orderBy("order_date")
    gaps_between = days.select(
        "customer_segment",
        F.datediff("order_date", F.lag("order_date").over(w)).alias("gap_days"),
        F.lit(1).cast("bigint").alias("n"),
    ).where(F.col("gap_days").isNotNull())
    same_day = days.where(F.col("orders") > 1).select(
        "customer_segment", F.lit(0).alias("gap_days"), (F.col("orders") - 1).cast("bigint").alias("n")
    )
    counts = gaps_between.unionByName(same_day).groupBy("customer_segment", "gap_days").agg(
        F.sum("n").alias("gaps")
    )
    return counts.select(
        "customer_segment",
        F.col("gap_days").cast("int").alias("gap_days"),
        "gaps",
        (F.col("gaps") * 100.0 / F.sum("gaps").over(Window.partitionBy("customer_segment"))).alias("pct_of_segment"),
    )
