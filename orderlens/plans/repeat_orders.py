"""The job that scores customers by how likely they order again."""

from __future__ import annotations

import datetime as dt
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import retention
from orderlens.operators.models import save_model
from orderlens.plans.models import model_dir
from orderlens.plans.warehouse import AS_OF, staged
from orderlens.sources import warehouse_io
from orderlens.sources.intermediate import stored

SCORE_TABLE = "analytics.repeat_order_scores"


def score_customers(lines: DataFrame, as_of: dt.date, table: str = SCORE_TABLE) -> DataFrame:
    """Score all customers on a date and, as a test, on the one whose outcome was known by then.

    Each date has a model of its own, which learns from outcomes before it. The
    later one is saved. Without any earlier customers, the probability is 0.5.
    """
    spark = lines.sparkSession
    tested = as_of - dt.timedelta(days=retention.WITHIN)
    parts = {"backtest": tested, "forecast": as_of}
    dates = sorted({d for day in parts.values() for d in [day, *retention.lesson_dates(day)]})
    states = stored(retention.customer_states(lines, dates), "customer-states")
    found = []
    for part, day in parts.items():
        lessons = states.where(F.col("as_of_date").isin(retention.lesson_dates(day)))
        rows = states.where(F.col("as_of_date") == F.lit(day))
        if lessons.isEmpty():
            rows = rows.withColumn("repeat_probability", F.lit(0.5))
        else:
            model = retention.fit_repeat_orders(lessons)
            rows = retention.repeat_probabilities(model, rows)
            if part == "forecast":
                save_model(model, posixpath.join(model_dir(spark), "repeat_orders"))
        outcome = F.col("orders_again") if part == "backtest" else F.lit(None).cast("int")
        found.append(rows.select("as_of_date", "customer_id", F.lit(part).alias("part"), "repeat_probability", outcome.alias("orders_again")))
    warehouse_io.replace_table(found[0].union(found[1]), table)
    return spark.table(table)


def repeat_order_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's probability of ordering again within 90 days."""
    return score_customers(staged(spark, data_dir), AS_OF)
