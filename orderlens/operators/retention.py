"""Which customers will order again soon, judged by their orders so far."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.models import load_model, save_model, sized_for_training
from orderlens.session import work_dir

#: Days in which a customer is to order again.
WITHIN = 90
#: Earlier dates, WITHIN days apart, whose outcomes a model learns from.
LESSONS = 4
FEATURES = ["recency", "age", "days", "lines", "recent_days", "recent_lines", "rate"]


def lesson_dates(as_of: dt.date) -> list[dt.date]:
    """Dates whose outcomes are all known the day before `as_of`."""
    return [as_of - dt.timedelta(days=WITHIN * k) for k in range(1, LESSONS + 1)]


def customer_states(staged: DataFrame, dates: list[dt.date]) -> DataFrame:
    """One row per date and customer with a line before it: the history until then, and whether an order follows.

    Lines are summed per customer and day first, so a customer's rows are
    bounded by the calendar. Lines without a customer don't count.
    """
    days = staged.where(F.col("customer_id").isNotNull()).groupBy("customer_id", "order_date").agg(F.count(F.lit(1)).alias("n"))
    days = days.withColumn("as_of_date", F.explode(F.array(*[F.lit(d) for d in dates])))
    ago = F.datediff("as_of_date", "order_date")
    before, recent = ago > 0, (ago > 0) & (ago <= 2 * WITHIN)
    states = days.groupBy("as_of_date", "customer_id").agg(
        F.min(F.when(before, ago)).alias("since_last"), F.max(F.when(before, ago)).alias("since_first"),
        F.count_if(before).alias("n_days"), F.sum(F.when(before, F.col("n"))).alias("n_lines"),
        F.count_if(recent).alias("n_recent"), F.coalesce(F.sum(F.when(recent, F.col("n"))), F.lit(0)).alias("n_recent_lines"),
        F.max(((ago <= 0) & (ago > -WITHIN)).cast("int")).alias("orders_again"),
    ).where("n_days > 0")
    log = lambda name: F.log1p(F.col(name).cast("double"))
    return states.select(
        "as_of_date", "customer_id", "orders_again", log("since_last").alias("recency"), log("since_first").alias("age"), log("n_days").alias("days"),
        log("n_lines").alias("lines"), log("n_recent").alias("recent_days"), log("n_recent_lines").alias("recent_lines"),
        F.log1p(F.col("n_days") * F.lit(float(WITHIN)) / (F.col("since_first") + WITHIN)).alias("rate"),
    )


def fit_repeat_orders(lessons: DataFrame) -> PipelineModel:
    """A logistic regression of ``orders_again`` on a customer's history.

    The model is read back from storage, without its training summary. The summary
    holds the session, which can't be sent to tasks once a metric was observed in it.
    """
    rows = sized_for_training(lessons)
    try:
        model = Pipeline(stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="history"),
            StandardScaler(inputCol="history", outputCol="scaled", withMean=True),
            LogisticRegression(featuresCol="scaled", labelCol="orders_again", regParam=0.001, maxIter=100),
        ]).fit(rows)
    finally:
        rows.unpersist()
    path = work_dir(lessons.sparkSession, "repeat-order-model")
    save_model(model, path)
    return load_model(path)


def repeat_probabilities(model: PipelineModel, states: DataFrame) -> DataFrame:
    """Add ``repeat_probability``, rounded so that the order of sums leaves no trace."""
    scored = model.transform(states)
    return scored.select(*states.columns, F.round(vector_to_array("probability")[1], 6).alias("repeat_probability"))
