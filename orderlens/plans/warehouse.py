"""Warehouse jobs: staging, facts, dimensions and KPIs from the raw order lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import dimensions as dims
from orderlens.operators import facts, kpis, staging
from orderlens.sources.intermediate import stored
from orderlens.sources.tables import read_order_lines

AS_OF = dims.DEFAULT_AS_OF


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_order_lines(spark, data_dir)


def staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.staged_orders(raw_lines(spark, data_dir))


def delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.delivery_performance(staged(spark, data_dir))


def wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.wide_fact(delivery(spark, data_dir))


def staged_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, filtered order lines (44 columns)."""
    return staged(spark, data_dir)


def delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged lines with shipping delay and delay category."""
    return delivery(spark, data_dir)


def wide_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide order-line fact."""
    return wide(spark, data_dir)


def global_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of headline delivery and profit indicators."""
    return kpis.global_kpis(wide(spark, data_dir))


def regional_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline indicators per market and order region."""
    return kpis.regional_kpis(wide(spark, data_dir))


def monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline indicators per order month."""
    return kpis.monthly_kpis(wide(spark, data_dir))


def sales_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw sales per order region, ranked."""
    return kpis.sales_by_region(raw_lines(spark, data_dir))


def date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar dimension of observed order dates."""
    return dims.date_dimension(raw_lines(spark, data_dir))


def customer_dimension(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Customer dimension as of a run date."""
    return dims.customer_dimension(raw_lines(spark, data_dir), as_of)


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-product performance over staged lines."""
    return dims.product_performance(staged(spark, data_dir))


def product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product dimension with A/B/C class and risk level."""
    return dims.product_dimension(staged(spark, data_dir))


def geography_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Destination dimension with metrics."""
    return dims.geography_dimension(raw_lines(spark, data_dir), delivery(spark, data_dir))


def shipping_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipping mode and status dimension."""
    return dims.shipping_dimension(delivery(spark, data_dir))


def _star(spark: SparkSession, data_dir: str, preserve_grain: bool) -> DataFrame:
    raw = raw_lines(spark, data_dir)
    # The delivery lines feed the fact and two dimensions: compute them once.
    dlv = stored(delivery(spark, data_dir), "delivery-lines")
    return facts.star_fact(
        dlv,
        dims.date_dimension(raw),
        dims.geography_dimension(raw, dlv),
        dims.shipping_dimension(dlv),
        preserve_grain=preserve_grain,
    )


def star_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Star fact with the three-part geography match (lines can repeat)."""
    return _star(spark, data_dir, preserve_grain=False)


def star_fact_preserved_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Star fact with exactly one row per delivery line."""
    return _star(spark, data_dir, preserve_grain=True)


def segment_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline indicators per customer segment."""
    return kpis.segment_kpis(staged(spark, data_dir))


def shipping_mode_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly on-time and late shares per shipping mode."""
    return kpis.shipping_mode_trend(delivery(spark, data_dir))


def late_risk_by_region_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly late-delivery percentage per order region."""
    return kpis.regional_weekly_late_risk(wide(spark, data_dir))


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly activity of customers grouped by their first order month."""
    return kpis.customer_cohorts(wide(spark, data_dir))


def carrier_delay_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay distribution per shipping mode."""
    return kpis.carrier_delay_distribution(delivery(spark, data_dir))


def product_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returned-line share and value per product."""
    return kpis.product_return_rates(staged(spark, data_dir))


def order_fulfilment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of orders with every line on time, per market and month."""
    return kpis.order_fulfilment(wide(spark, data_dir))


def repeat_purchase_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of days between consecutive orders per customer segment."""
    return kpis.repeat_purchase_gap(staged(spark, data_dir))
