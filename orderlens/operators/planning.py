"""Demand per day, and what follows from it: reorder points and a regional forecast.

Statistics over a calendar count its empty days without building them: sums
over the days with lines and the length of the period say all there is to know.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.operators.features import temporal_features

#: Standard deviations above the mean that cover 95% of all cases.
SERVICE_FACTOR = 1.645
#: Days that a forecast covers, and that its test holds back.
HORIZON = 28
#: Weeks before a forecast that tell its level and its weekdays.
LEVEL_WEEKS, WEEKDAY_WEEKS = 8, 26


def up_to(lines: DataFrame, run_date: dt.date) -> DataFrame:
    """Lines dated after the run date are errors."""
    return lines.where(F.col("order_date") <= F.lit(run_date))


def _mean_and_deviation(count: Column, total: Column, squares: Column) -> tuple[Column, Column]:
    """Mean and population standard deviation from exact sums of whole numbers."""
    wide = lambda c: c.cast("decimal(38,0)")
    spread = wide(count) * wide(squares) - wide(total) * wide(total)
    return F.try_divide(total.cast("double"), count), F.try_divide(F.sqrt(spread.cast("double")), count)


def reorder_points(staged: DataFrame, run_date: dt.date) -> DataFrame:
    """Per market and product: units sold, daily demand and delivery time with their variation, and when to reorder.

    Returned goods keep their quantity. Real shipping days below 0 don't count;
    without any, there is no lead time and no reorder point.
    """
    lines = up_to(staged, run_date)
    lead = F.when(F.col("days_for_shipping_real") >= 0, F.col("days_for_shipping_real"))
    days = lines.groupBy("market", "product_card_id", "order_date").agg(
        F.coalesce(F.sum("order_item_quantity"), F.lit(0)).alias("units"),
        F.count(lead).alias("n_lead"), F.sum(lead).alias("lead"), F.sum(lead * lead).alias("lead_squares"),
    )
    sums = days.groupBy("market", "product_card_id").agg(
        F.sum("units").alias("total_units"), F.sum(F.col("units") * F.col("units")).alias("unit_squares"),
        *[F.sum(c).alias(c) for c in ("n_lead", "lead", "lead_squares")],
    )
    period = lines.agg((F.datediff(F.max("order_date"), F.min("order_date")) + 1).cast("bigint").alias("days"))
    units, unit_sd = _mean_and_deviation(F.col("days"), F.col("total_units"), F.col("unit_squares"))
    lead_days, lead_sd = _mean_and_deviation(F.col("n_lead"), F.col("lead"), F.col("lead_squares"))
    found = sums.join(F.broadcast(period)).select(  # one row
        "market", "product_card_id", "total_units", units.alias("avg_daily_units"), unit_sd.alias("sd_daily_units"),
        lead_days.alias("avg_lead_days"), lead_sd.alias("sd_lead_days"),
    )
    safety = SERVICE_FACTOR * F.sqrt(
        F.col("avg_lead_days") * F.pow("sd_daily_units", F.lit(2)) + F.pow("avg_daily_units", F.lit(2)) * F.pow("sd_lead_days", F.lit(2))
    )
    return found.withColumn("safety_stock", safety).withColumn(
        "reorder_point", F.col("avg_daily_units") * F.col("avg_lead_days") + F.col("safety_stock")
    )


def region_days(fact: DataFrame, run_date: dt.date) -> DataFrame:
    """Lines and sales of every region on every day of the period, with calendar features.

    Days without lines are added as rows that count nothing, so no join is
    needed and a region without a name is kept.
    """
    lines = up_to(fact, run_date)
    sales = F.col("sales").cast("decimal(20,2)")
    sums = lines.groupBy("order_region", "order_date").agg(F.count(F.lit(1)).alias("n_lines"), F.sum(sales).alias("total_sales"))
    # At most one row for each region and day reaches the bounds of the period.
    period = sums.agg(F.min("order_date").alias("first"), F.max("order_date").alias("last"))
    every = sums.select("order_region").distinct().join(F.broadcast(period)).select(
        "order_region", F.explode(F.sequence("first", "last")).alias("order_date"), F.lit(0).alias("n_lines"), F.lit(0).alias("total_sales")
    )
    days = sums.union(every).groupBy("order_region", "order_date").agg(
        F.sum("n_lines").alias("n_lines"), F.coalesce(F.sum("total_sales"), F.lit(0)).cast("decimal(20,2)").alias("total_sales")
    )
    day = F.col("order_date")
    parts = {"order_year": F.year(day), "order_month": F.month(day), "order_quarter": F.quarter(day), "order_day": F.dayofmonth(day)}
    return temporal_features(days.withColumns({name: part.cast("int") for name, part in parts.items()}))


def _forecast(known: DataFrame, first_day: Column) -> DataFrame:
    """Sales of each region for HORIZON days from first_day on, from the days of `known` before it.

    The level is the region's daily mean of the last weeks. How much a weekday
    lies above or below it is shared by all regions, whose own weeks are few.
    """
    age = F.datediff(first_day, "order_date")
    past = known.where(age > 0).withColumn("age", age)
    mean = lambda weeks: F.coalesce(F.avg(F.when(F.col("age") <= 7 * weeks, F.col("total_sales"))).cast("double"), F.lit(0.0))
    levels = past.groupBy("order_region").agg(mean(LEVEL_WEEKS).alias("level"))
    weekdays = past.groupBy(F.weekday("order_date").alias("weekday")).agg(mean(WEEKDAY_WEEKS).alias("weekday_sales"))
    every_day = past.agg(mean(WEEKDAY_WEEKS).alias("all_sales"))
    naive = past.where("age <= 7").select("order_region", F.weekday("order_date").alias("weekday"), F.col("total_sales").cast("double").alias("naive_sales"))
    days = known.select("order_region").distinct().select(
        "order_region", F.explode(F.sequence(F.lit(0), F.lit(HORIZON - 1))).alias("ahead")
    ).select("order_region", F.date_add(first_day, F.col("ahead")).alias("order_date"))
    # All of these have a row for each region, each weekday or one row in all.
    found = (
        days.withColumn("weekday", F.weekday("order_date"))
        .join(F.broadcast(every_day))
        .join(weekdays, "weekday", "left")
        .join(levels.withColumnRenamed("order_region", "r"), F.col("order_region").eqNullSafe(F.col("r")), "left").drop("r")
        .join(naive.withColumnsRenamed({"order_region": "r", "weekday": "w"}), F.col("order_region").eqNullSafe(F.col("r")) & (F.col("weekday") == F.col("w")), "left")
    )
    factor = F.coalesce(F.try_divide("weekday_sales", "all_sales"), F.lit(1.0))
    return found.select(
        "order_region", "order_date", "naive_sales", F.greatest(F.coalesce("level", F.lit(0.0)) * factor, F.lit(0.0)).alias("predicted_sales")
    )


def regional_forecast(days: DataFrame) -> DataFrame:
    """Daily sales per region: a test over the last HORIZON days of :func:`region_days`, and a forecast for as many after them.

    The test predicts its days from those before them alone.
    """
    last = days.agg(F.max("order_date")).first()[0]
    day = F.lit(last).cast("date")
    test = _forecast(days, F.date_add(day, 1 - HORIZON)).withColumn("part", F.lit("backtest"))
    actual = days.select("order_region", "order_date", F.col("total_sales").cast("double").alias("actual_sales"))
    tested = test.join(
        actual.withColumnsRenamed({"order_region": "r", "order_date": "d"}), F.col("order_region").eqNullSafe(F.col("r")) & (F.col("order_date") == F.col("d")), "left"
    )
    ahead = _forecast(days, F.date_add(day, 1)).withColumns({"part": F.lit("forecast"), "actual_sales": F.lit(None).cast("double")})
    columns = ["order_region", "order_date", "part", "actual_sales", "naive_sales", "predicted_sales"]
    return tested.select(columns).union(ahead.select(columns))
