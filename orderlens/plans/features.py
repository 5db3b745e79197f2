"""Feature jobs: each derived feature group per fact line, and the gated feature table."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import features as FE
from orderlens.operators import quality
from orderlens.operators.partitioning import balanced
from orderlens.plans.warehouse import wide
from orderlens.sources import warehouse_io
from orderlens.sources.tables import read_order_lines

# Inputs of the demand model, checked by the feature gate before the table is stored.
DEMAND_FEATURES = [
    "order_month", "order_quarter", "order_day", "days_for_shipment_scheduled",
    "market_encoded", "order_region_encoded", "is_high_value_order", "is_weekend",
    "customer_total_orders", "customer_avg_order_value", "customer_late_delivery_rate",
    "region_late_delivery_rate", "profit_margin", "order_year", "days_since_year_start",
    "is_end_of_month", "is_beginning_of_month", "region_avg_sales",
]

FEATURE_TABLE = "analytics.features_ml"


def _base(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.fact_base(wide(spark, data_dir))


def temporal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekend, day-of-year and month start/end flags per line."""
    return FE.temporal_features(_base(spark, data_dir)).select(
        "order_id", "order_item_id", "order_date", "is_weekend", "days_since_year_start",
        "is_end_of_month", "is_beginning_of_month",
    )


def financial_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per shipping day and profit margin per line."""
    return FE.financial_features(_base(spark, data_dir)).select(
        "order_id", "order_item_id", "revenue_per_shipping_day", "profit_margin"
    )


_QUANTILE_COLUMNS = [
    "order_id", "order_item_id", "sales_p25", "sales_p75", "profit_p75",
    "is_high_value_order", "is_low_value_order", "is_highly_profitable",
]


def quantile_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact-percentile sales and profit flags per line, with the cut-offs."""
    return FE.quantile_flags(_base(spark, data_dir), keep_cutoffs=True).select(*_QUANTILE_COLUMNS)


def approx_quantile_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same flags from approximate percentiles (rank error 1e-4)."""
    return FE.quantile_flags(_base(spark, data_dir), approx_accuracy=10_000, keep_cutoffs=True).select(
        *_QUANTILE_COLUMNS
    )


def delay_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relative delay and severe-delay flag per line."""
    return FE.delay_features(_base(spark, data_dir)).select(
        "order_id", "order_item_id", "delay_vs_scheduled", "is_severe_delay"
    )


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-appearance codes of status, market, region and score per line."""
    return FE.category_codes(_base(spark, data_dir)).select(
        "order_id", "order_item_id", *[f"{c}_encoded" for c in FE.CODED_COLUMNS]
    )


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer statistics joined to every line."""
    return FE.customer_features(_base(spark, data_dir)).select(
        "order_id", "order_item_id", "customer_id", "customer_total_orders",
        "customer_total_sales", "customer_avg_order_value", "customer_late_delivery_rate",
    )


def region_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-region statistics joined to every line."""
    return FE.region_features(_base(spark, data_dir)).select(
        "order_id", "order_item_id", "order_region", "region_late_delivery_rate", "region_avg_sales"
    )


def interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-value x late and market x quarter products per line."""
    df = FE.quantile_flags(_base(spark, data_dir))
    df = FE.category_codes(df, ("market",))
    return FE.interaction_features(df).select(
        "order_id", "order_item_id", "high_value_late_risk", "market_season_interaction"
    )


def features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 45-column feature table (not stored)."""
    return FE.feature_table(wide(spark, data_dir))


def feature_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gate report of the demand model's 18 inputs over the feature table."""
    return quality.feature_gate(features(spark, data_dir), DEMAND_FEATURES)


def build_feature_table(
    spark: SparkSession, data_dir: str, table: str = FEATURE_TABLE
) -> DataFrame:
    """Gate the features, then replace the stored feature table in full.

    The gate runs first; when it fails, ``ValueError`` is raised and nothing
    is written.  Returns the stored table.
    """
    feats = balanced(features(spark, data_dir), read_order_lines(spark, data_dir).count()).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        quality.enforce_gate(quality.feature_gate(feats, DEMAND_FEATURES), "feature gate")
        warehouse_io.replace_table(feats, table)
    finally:
        feats.unpersist()
    return spark.table(table)


def feature_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, gate and store the feature table; return the stored rows."""
    return build_feature_table(spark, data_dir)
