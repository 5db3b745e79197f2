"""Incrementally maintained daily line count and sales per order date.

The first run builds the table from the base lines. Each later run adds what
its batches change: for every day, the lines and sales that came minus those that
went, since a restated line leaves its old day and values. These changes are
committed together with the lines they come from, so none is lost or counted
twice. Readers add them up; a day without lines is hidden.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.dates import parse_date
from orderlens.functions.numeric import to_money
from orderlens.operators.upsert import LineStore

DAY_COLUMNS = ("order_date_dateorders", "sales")


def staged_contributions(lines: DataFrame) -> DataFrame:
    """Per order date, the line count and exact sales of staged lines; ``gained`` is -1 for lines that go."""
    staged = lines.where(F.col("order_id").isNotNull()).select(
        parse_date(F.col("order_date_dateorders")).alias("order_date"),
        F.col("gained").cast("bigint").alias("n_lines"),
        (to_money(F.col("sales")) * F.col("gained")).alias("total_sales"),
    )
    return _summed(staged.where(F.col("order_date").isNotNull()))


def _summed(days: DataFrame) -> DataFrame:
    return days.groupBy("order_date").agg(
        F.sum("n_lines").alias("n_lines"), F.coalesce(F.sum("total_sales"), F.lit(0)).cast("decimal(20,2)").alias("total_sales")
    )


class DailyMetrics:
    """Daily metrics table plus the current-lines store it is derived from."""

    def __init__(self, spark: SparkSession, path: str):
        self.store = LineStore(spark, path, derive=staged_contributions, fold=_summed, derive_from=DAY_COLUMNS)

    def build(self, raw: DataFrame) -> None:
        """First run: current base lines, then every day's metrics."""
        self.store.create(raw)

    def read(self) -> DataFrame:
        """The table as users see it: days with at least one line."""
        return self.store.derived().where(F.col("n_lines") > 0).select("order_date", "n_lines", "total_sales")

    def update(self, arrivals: DataFrame) -> bool:
        """Later run: take the next batch not yet applied; False when there is none."""
        return self.store.apply(arrivals, self.store.pending(arrivals)[:1])


def full_rebuild(lines: DataFrame) -> DataFrame:
    """The same metrics computed from scratch over a set of current lines."""
    return staged_contributions(lines.withColumn("gained", F.lit(1))).where(F.col("n_lines") > 0)
