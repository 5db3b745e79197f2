"""Jobs for planners and auditors: history features, stock, forecasts, strict staging and the sales account."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import history, planning, reconciliation, replay, staging
from orderlens.plans.warehouse import AS_OF, raw_lines, staged, wide
from orderlens.sources import warehouse_io
from orderlens.sources.intermediate import stored
from orderlens.sources.tables import read_line_arrivals

HISTORY_TABLE = "analytics.features_history"
REGION_DAYS_TABLE = "analytics.region_days"
FORECAST_TABLE = "analytics.region_forecast"
STRICT_STAGING_TABLE = "staging.strict_arrivals"


def leak_free_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer and region history of every fact line, from earlier days only."""
    keys = ["order_id", "order_item_id", "order_date", "customer_id", "order_region"]
    fact = wide(spark, data_dir).select(*keys, "sales", "late_delivery_risk")
    return history.history_features(fact).select(*keys, *history.HISTORY_FEATURES)


def inventory_reorder_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stock level at which to reorder, per market and product."""
    return planning.reorder_points(staged(spark, data_dir), AS_OF)


def stock_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each product would have run out under its reorder point."""
    lines = staged(spark, data_dir)
    return replay.stock_replay(lines, planning.reorder_points(lines, AS_OF), AS_OF)


def region_demand_forecast_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the table of daily lines and sales per region, and return it."""
    warehouse_io.replace_table(planning.region_days(wide(spark, data_dir), AS_OF), REGION_DAYS_TABLE)
    return spark.table(REGION_DAYS_TABLE)


def region_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the table of forecast sales per region and day, and return it."""
    days = stored(planning.region_days(wide(spark, data_dir), AS_OF), "region-days")
    warehouse_io.replace_table(planning.regional_forecast(days), FORECAST_TABLE)
    return spark.table(FORECAST_TABLE)


def sales_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The account from raw sales to the star fact's revenue."""
    return reconciliation.sales_reconciliation(raw_lines(spark, data_dir))


def stage_accepted_batches(messages: DataFrame, table: str = STRICT_STAGING_TABLE) -> DataFrame:
    """Write the staged lines of all accepted batches in one step, and return the verdict on every batch."""
    verdicts = stored(staging.batch_verdicts(messages), "batch-verdicts")
    accepted = messages.dropDuplicates(["arrival_id"]).join(verdicts.where("accepted").select("batch_id"), "batch_id", "left_semi")
    warehouse_io.replace_table(staging.staged_orders(accepted), table)
    return verdicts


def strict_batch_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage received lines batch by batch; a batch with an unreadable order date is refused as a whole."""
    return stage_accepted_batches(read_line_arrivals(spark, data_dir))
