"""Jobs over order-line messages received after the main extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators.incremental import DailyMetrics
from orderlens.operators.upsert import OUTPUT_COLUMNS, LineStore
from orderlens.session import work_dir
from orderlens.sources.tables import read_line_arrivals, read_order_lines


def arrivals_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current lines after merging every received message into the base extract.

    The store lives below the session's checkpoint folder; the messages are
    added to it without rewriting the lines it holds.
    """
    store = LineStore(spark, work_dir(spark, "current-lines"))
    store.create(read_order_lines(spark, data_dir))
    store.apply(read_line_arrivals(spark, data_dir))
    return store.lines().select(*OUTPUT_COLUMNS)


def daily_metrics(raw: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Daily line count and sales, built from the base lines and then updated by one run for each batch."""
    metrics = DailyMetrics(raw.sparkSession, work_dir(raw.sparkSession, "daily-metrics"))
    metrics.build(raw)
    while metrics.update(arrivals):
        pass
    return metrics.read()


def incremental_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily metrics of a data folder after all its received batches."""
    return daily_metrics(read_order_lines(spark, data_dir), read_line_arrivals(spark, data_dir))
