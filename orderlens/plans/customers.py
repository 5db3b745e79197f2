"""Jobs on customers: their history with periods of validity, and lines for outside analysts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import customers
from orderlens.plans.warehouse import AS_OF, staged
from orderlens.sources import warehouse_io
from orderlens.sources.intermediate import stored

HISTORY_TABLE = "analytics.customer_history"
LINE_PERIODS_TABLE = "analytics.line_customer_periods"
PUBLISHED_TABLE = "published.order_lines"
WITHHELD_TABLE = "analytics.withheld_lines"


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the table of customer periods and the one that links every line to its period; return the first."""
    lines = staged(spark, data_dir)
    days = stored(customers.customer_days(lines, AS_OF), "customer-days")
    warehouse_io.replace_table(customers.customer_periods(days), HISTORY_TABLE)
    warehouse_io.replace_table(customers.lines_with_periods(lines, days), LINE_PERIODS_TABLE)
    return spark.table(HISTORY_TABLE)


def anonymised_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the published lines and the count of those withheld; return the published ones."""
    lines = staged(spark, data_dir)
    places = stored(customers.published_places(lines), "published-places")
    found = stored(customers.anonymised_lines(lines, places), "anonymised-lines")
    warehouse_io.replace_table(found.agg(F.count_if(F.col("shown") == 0).alias("withheld_lines")), WITHHELD_TABLE)
    warehouse_io.replace_table(found.where("shown > 0").drop("shown"), PUBLISHED_TABLE)
    return spark.table(PUBLISHED_TABLE)
